"""What accounts would score if rows that fail the quality checks were repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import in_period, month_start
from .quality import contract_bounds, dq_expansion_legitimacy
from .staging import AMOUNT, contract_months


def usage_as_given_and_repaired(usage: DataFrame, accounts: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Credits and active days of known accounts per month, with all rows and without those
    that are negative or outside the account's contracts, and the number of rows left out.

    Rows of unknown accounts, without an account or after the period never count. Usage is added
    up by day first, since all rows of a day lie inside or outside the contracts.
    """
    amount = F.col("compute_credits_consumed")
    days = usage.where(in_period("date", cfg) & F.col("account_id").isNotNull()).groupBy("account_id", "date").agg(
        F.sum(amount).alias("credits"), F.count("*").alias("rows"),
        F.sum(F.when(amount >= 0, amount)).alias("kept_credits"), F.count_if(amount >= 0).alias("kept_rows"),
    )
    known = accounts.select("account_id").distinct()
    inside = F.coalesce(F.col("date").between(F.col("earliest_start"), F.col("latest_end")), F.lit(False)) & (F.col("kept_rows") > 0)
    return (
        days.join(known, "account_id")
        .join(contract_bounds(contracts, cfg), "account_id", "left")
        .withColumn("inside", inside)
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            F.sum("credits").cast(AMOUNT).alias("given_credits"), F.count("*").alias("given_days"),
            F.sum(F.when(F.col("inside"), F.col("kept_credits"))).cast(AMOUNT).alias("repaired_credits"), F.count_if("inside").alias("repaired_days"),
            F.sum(F.col("rows") - F.when(F.col("inside"), F.col("kept_rows")).otherwise(0)).alias("removed"),
        )
    )


def view(months: DataFrame, name: str) -> DataFrame:
    """One of the two views, 'given' or 'repaired', in the form of the monthly consumption."""
    return months.where(F.col(f"{name}_days") > 0).select(
        "account_id", "month_start", F.col(f"{name}_credits").alias("actual_credits_consumed"), F.col(f"{name}_days").alias("active_days")
    )


def suspect_accounts(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Accounts with several contracts but no legitimate expansion."""
    return dq_expansion_legitimacy(contracts, cfg).select("account_id").distinct()


def repaired_contract_months(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Contract months in which suspect accounts keep one contract a month, the latest to start."""
    months = contract_months(contracts, cfg, keep=("start_date",))
    suspects = suspect_accounts(contracts, cfg)
    values = [c for c in months.columns if c not in ("account_id", "month_start", "start_date", "contract_id")]
    latest = months.join(suspects, "account_id").groupBy("account_id", "month_start").agg(
        F.max(F.struct("start_date", "contract_id", *values)).alias("latest")
    )
    single = latest.select("account_id", "month_start", "latest.*")
    return months.join(suspects, "account_id", "left_anti").unionByName(single).drop("start_date")


def score_impact(given: DataFrame, repaired: DataFrame, months: DataFrame, suspects: DataFrame) -> DataFrame:
    """Account-months whose score or status differs between the two scorings."""
    after = repaired.select("account_id", "month", F.col("health_score").alias("repaired_score"), F.col("health_status").alias("repaired_status"))
    removed = months.groupBy("account_id").agg(F.sum("removed").alias("usage_rows_removed"))
    return (
        given.select("account_id", "month", "health_score", "health_status")
        .join(after, ["account_id", "month"])
        .where("health_score <> repaired_score or health_status <> repaired_status")
        .join(removed, "account_id", "left")
        .join(suspects.withColumn("contracts_repaired", F.lit(True)), "account_id", "left")
        .fillna({"usage_rows_removed": 0, "contracts_repaired": False})
        .select("account_id", "month", "health_score", "repaired_score", "health_status", "repaired_status", "usage_rows_removed", "contracts_repaired")
    )

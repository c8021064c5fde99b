"""Stretches of the period in which an account had no contract."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from .staging import AMOUNT, daily_usage


def contract_gaps(contracts: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Each account's longest unbroken stretches of days in the period that no contract covers.

    Contracts are first merged by their first day in the period, so that an account has at most
    one row a day, however many contracts it holds. Walking through them in order, a gap opens
    where a contract starts later than the day after all earlier ones have ended. A row for the
    day after the period closes the last gap.
    """
    before, after = cfg.period_start - timedelta(days=1), cfg.period_end + timedelta(days=1)
    first_day = F.least(F.greatest("start_date", F.lit(cfg.period_start)), F.lit(after))
    covered = contracts.where("start_date <= end_date").select(
        "account_id", first_day.alias("opens"), "start_date", "end_date", F.lit(False).alias("known")
    )
    none = F.lit(None).cast("date")
    closing = accounts.select("account_id", F.lit(after).alias("opens"), none.alias("start_date"), none.alias("end_date"), F.lit(True).alias("known"))
    steps = covered.unionByName(closing).where("account_id is not null").groupBy("account_id", "opens").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.max("known").alias("known")
    )
    whole = Window.partitionBy("account_id")
    earlier = whole.orderBy("opens").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest(F.max("end_date").over(earlier), F.lit(before))
    return (
        steps.select(
            "account_id",
            F.date_add(covered_to, 1).alias("gap_start"),
            F.date_sub("opens", 1).alias("gap_end"),
            F.min("start_date").over(whole).alias("first"),
            F.max("end_date").over(whole).alias("last"),
            F.max("known").over(whole).alias("known"),
        )
        .where("known and gap_start <= gap_end")
        .select("account_id", "gap_start", "gap_end", F.coalesce(F.expr("first < gap_start and last > gap_end"), F.lit(False)).alias("between_contracts"))
    )


def usage_in_contract_gaps(usage: DataFrame, contracts: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The gaps of all accounts with the usage rows dated in them and their credits.

    Usage is added up by account and day before it meets the gaps.
    """
    days = daily_usage(usage, None, cfg).select("account_id", "date", "rows", "credits")
    gaps = contract_gaps(contracts, accounts, cfg).alias("g")
    inside = F.expr("g.account_id = d.account_id and d.date between g.gap_start and g.gap_end")
    return (
        gaps.join(days.alias("d"), inside, "left")
        .groupBy("g.account_id", "gap_start", "gap_end", "between_contracts")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("usage_rows"), F.coalesce(F.sum("credits"), F.lit(0)).cast(AMOUNT).alias("credits"))
    )

"""Usage that arrived or was corrected after its month had been closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import day_bit, in_period, month_start
from .scoring import consumption_columns, deployment_column
from .staging import AMOUNT

#: The day of the next month at whose start (UTC) a month closes.
CLOSING_DAY = 3


def closed_and_current_usage(usage: DataFrame, cfg: HealthConfig = DEFAULT, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Credits and active days per account and month, as known at the close and now.

    Each version of a log entry holds from its arrival until the next one. A month's closed
    figures take the version that held at its close, whichever account and day it names,
    and the current figures take the last one. So one pass gives both views.
    """
    month = month_start("date")
    arrived = F.unix_micros("ingested_at")
    close = F.unix_date(F.date_add(F.add_months(month, 1), closing_day - 1)).cast("long") * 86_400_000_000
    following = F.lead("_arrived").over(Window.partitionBy("log_id").orderBy("_arrived", "date", "account_id", "compute_credits_consumed"))
    versions = usage.select("log_id", "account_id", "date", "compute_credits_consumed", arrived.alias("_arrived")).withColumn("_next", following)
    current = F.col("_next").isNull()
    closed = (F.col("_arrived") < close) & (current | (F.col("_next") >= close))
    rows = versions.where(in_period("date", cfg) & F.col("account_id").isNotNull()).select(
        "account_id", month.alias("month_start"), "compute_credits_consumed", day_bit("date").alias("day"), closed.alias("closed"), current.alias("current")
    )

    def figures(view: str) -> list[Column]:
        chosen = lambda column: F.when(F.col(view), F.col(column))
        return [
            F.coalesce(F.sum(chosen("compute_credits_consumed")), F.lit(0)).cast(AMOUNT).alias(f"{view}_credits"),
            F.bit_count(F.coalesce(F.bit_or(chosen("day")), F.lit(0).cast("long"))).cast("long").alias(f"{view}_active_days"),
        ]

    return rows.where("closed or current").groupBy("account_id", "month_start").agg(*figures("closed"), *figures("current"))


def month_close_restatement(
    usage: DataFrame, accounts: DataFrame, active: DataFrame, cfg: HealthConfig = DEFAULT, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Contracted account-months of known accounts whose credits or active days changed after
    the close, with both scores before and after."""
    changed = closed_and_current_usage(usage, cfg, closing_day).where(
        "closed_credits <> current_credits or closed_active_days <> current_active_days"
    )
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    rows = changed.join(known, "account_id").join(active.select("account_id", "month_start", "committed_monthly_credits"), ["account_id", "month_start"])
    for view in ("closed", "current"):
        as_scored = rows.withColumns({"actual_credits": F.col(f"{view}_credits"), "active_days": F.col(f"{view}_active_days")})
        scores = [consumption_columns(cfg)[2].alias(f"{view}_consumption_score"), deployment_column().alias(f"{view}_deployment_score")]
        rows = as_scored.select("*", *scores).drop("actual_credits", "active_days")
    pairs = [f"{view}_{name}" for name in ("credits", "active_days", "consumption_score", "deployment_score") for view in ("closed", "current")]
    return rows.select("account_id", F.col("month_start").alias("month"), *pairs)

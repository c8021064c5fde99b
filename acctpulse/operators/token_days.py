"""Days of trifling usage, which raise deployment scores without real use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import month_start, r2, safe_ratio, score_decimal
from .extensions import payout_percent
from .scoring import account_health_monthly, composite_columns, deployment_column, dimension_scores

#: A day counts as real use from this percentage of a day's share (a thirtieth) of the commitment.
PERCENT = 2


def with_token_days(base: DataFrame, daily: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``base`` with ``token_days``: its active days whose credits are zero or less, or below
    ``percent`` of a day's share of the month's commitment."""
    months = base.select("account_id", "month_start", "committed_monthly_credits")
    # credits < percent / 100 * committed / 30, in whole numbers and cents.
    small = F.col("credits") * 3000 < F.col("committed_monthly_credits") * percent
    found = (
        daily.select("account_id", month_start("date").alias("month_start"), "credits")
        .join(months, ["account_id", "month_start"])
        .groupBy("account_id", "month_start")
        .agg(F.count_if((F.col("credits") <= 0) | small).alias("token_days"))
    )
    return base.join(found, ["account_id", "month_start"], "left").fillna({"token_days": 0})


def token_usage_payouts(
    base: DataFrame, stability: DataFrame, trend: DataFrame, accounts: DataFrame, reps: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Score and payout of each rep and month, as they are and with token days not counted as
    active. ``base`` comes from :func:`with_token_days`."""
    carried = ("current_arr", "active_days", "token_days")
    scores = account_health_monthly(dimension_scores(base, stability, trend, cfg, carry=carried), accounts, cfg, keep=carried)
    real = scores.select("*", F.col("month").alias("month_start")).withColumns(
        {"all_days": F.col("active_days"), "active_days": F.col("active_days") - F.col("token_days")}
    )
    adjusted = real.withColumn("deployment_score", deployment_column()).withColumn("adjusted", composite_columns(cfg)[1])
    mean = lambda score: r2(safe_ratio(F.sum(score_decimal(score) * F.col("current_arr")), F.sum("current_arr")))
    totals = adjusted.where("rep_id is not null").groupBy(F.col("rep_id").alias("csm_id"), "month").agg(
        F.sum("all_days").alias("active_days"), F.sum("token_days").alias("token_days"),
        mean("health_score").alias("health_score"), mean("adjusted").alias("adjusted_score"),
    )
    return totals.join(reps.select("csm_id"), "csm_id").select(
        "csm_id", "month", "active_days", "token_days", "health_score", "adjusted_score",
        payout_percent("health_score").alias("payout_pct"), payout_percent("adjusted_score").alias("adjusted_payout_pct"),
    )

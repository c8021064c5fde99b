"""The health score by ISO week, so that a falling account shows up between monthly runs.

Weeks run from Monday to Sunday; of the first and last one only the days in the period count.
Usage and snapshots after a week never change its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import as_double, colour_value, day_index, in_period, r2
from .scoring import composite_columns, consumption_columns, expansion_column
from .staging import AMOUNT, active_contracts
from .trend import EXACT, score_of_sums

_SUMS = ("n_days", "_sx", "_sxx", "_sy", "_sxy")


def _week(day: str | Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def contract_weeks(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account and week the contracts that are active on one of its days in the period."""
    first, last = F.greatest("start_date", F.lit(cfg.period_start)), F.least("end_date", F.lit(cfg.period_end))
    weeks = F.explode(F.sequence(_week(first), _week(last), F.expr("interval 7 days"))).alias("month_start")
    valid = contracts.where((F.col("start_date") <= F.col("end_date")) & (first <= last))
    columns = ("contract_id", "account_id", "annual_commit_dollars", "included_monthly_compute_credits")
    return active_contracts(valid.select(*columns, weeks)).withColumnRenamed("month_start", "week_start")


def trailing_trend_of_weeks(daily: DataFrame, weeks: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The trend band over the ``trailing_days`` up to each week's last counted day.

    One pass keeps running sums over an account's days. Each week reads them at both ends of
    its window, and the difference is the sum in between, so no day is copied to many weeks.
    """
    x, y = day_index("date", cfg).cast("long"), F.col("credits").cast(EXACT)
    values = [F.lit(1).cast("long"), x, x * x, y, (y * x.cast("decimal(10,0)")).cast(EXACT)]
    days = daily.select("account_id", "date", *(v.alias(n) for v, n in zip(values, _SUMS, strict=True)))
    ends = F.array(
        F.struct(F.col("last_day").alias("date"), F.lit(1).alias("sign")),
        F.struct(F.date_sub("last_day", cfg.trailing_days).alias("date"), F.lit(-1).alias("sign")),
    )
    reads = weeks.select("account_id", "week_start", F.inline(ends))
    # Running sums include all rows of the same date, so a read covers its own day.
    so_far = Window.partitionBy("account_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.unionByName(reads, allowMissingColumns=True)
    rows = rows.select("account_id", "week_start", "sign", *(F.sum(n).over(so_far).alias(n) for n in _SUMS)).where("sign is not null")
    between = lambda n: F.sum(F.coalesce(F.col(n), F.lit(0)) * F.col("sign"))
    exact = {"_sy": EXACT, "_sxy": EXACT}
    sums = rows.groupBy("account_id", "week_start").agg(*(between(n).cast(exact.get(n, "long")).alias(n) for n in _SUMS))
    return score_of_sums(sums.where("n_days > 0"), cfg).select("account_id", "week_start", F.col("raw_trend_score").alias("_trend"))


def weekly_health_score(
    contracts: DataFrame, daily: DataFrame, health: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """One scored row per known account and week with an active contract.

    ``daily`` is the period's usage of known accounts by day. The monthly commitment counts
    for the week's days out of 30. The trend is never halved, since the rule for anomalies
    needs the whole period.
    """
    key = ["account_id", "week_start"]
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    last = F.least(F.date_add("week_start", 6), F.lit(cfg.period_end))
    weeks = contract_weeks(contracts, cfg).join(known, "account_id").withColumn("last_day", last)
    weeks = weeks.withColumn("days", F.datediff("last_day", F.greatest("week_start", F.lit(cfg.period_start))) + 1)
    usage = daily.groupBy("account_id", _week("date").alias("week_start")).agg(
        F.sum("credits").cast(AMOUNT).alias("_credits"), F.count("*").alias("_active")
    )
    colours = health.where(F.col("account_id").isNotNull() & in_period("date", cfg)).groupBy("account_id", _week("date").alias("week_start"))
    stability = colours.agg(r2(as_double(F.sum(colour_value("health_color", cfg))) / F.count("*")).alias("_stability"))
    base = weeks.join(usage, key, "left").join(stability, key, "left").join(trailing_trend_of_weeks(daily, weeks, cfg), key, "left")
    base = base.withColumns({
        "actual_credits": F.coalesce("_credits", F.lit(0).cast(AMOUNT)),
        "committed_monthly_credits": F.col("committed_monthly_credits") * F.col("days") / 30.0,
    })
    scored = base.select(
        *key,
        *consumption_columns(cfg),
        r2(F.coalesce("_active", F.lit(0)) / F.col("days") * 100.0).alias("deployment_score"),
        F.coalesce("_stability", F.lit(cfg.default_stability)).alias("stability_score"),
        expansion_column(cfg),
        F.coalesce("_trend", F.lit(cfg.default_trend)).alias("trend_score"),
    )
    _, score, status = composite_columns(cfg)
    dimensions = [f"{name}_score" for name in ("consumption", "deployment", "stability", "expansion", "trend")]
    return scored.select(*key, score, status, *dimensions, "overage_flag", "consumption_ratio")

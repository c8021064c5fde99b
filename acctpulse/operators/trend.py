"""Usage trend and anomaly features.

Slopes are computed from exact sums (n, Sx, Sy, Sxy, Sxx) that decompose over rows,
so they come out of ordinary grouped aggregations with map-side partial aggregation;
no per-account model fit and no collection of an account's rows into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import (
    as_double,
    day_index,
    halve_if,
    month_index,
    regression_slope,
    trend_band as band,
)

EXACT = "decimal(30,2)"
EXACT4 = "decimal(34,4)"


def _monthly_sums(monthly: DataFrame, cfg: HealthConfig) -> DataFrame:
    """Per account: regression sums over observed months and the first-month figures."""
    x = month_index("month_start", cfg)
    y = F.col("actual_credits_consumed").cast(EXACT)
    return monthly.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_months"),
        F.sum(x.cast("long")).alias("_sx"),
        F.sum((x * x).cast("long")).alias("_sxx"),
        F.sum(y).cast(EXACT).alias("_sy"),
        F.sum(y * x.cast("decimal(10,0)")).cast(EXACT).alias("_sxy"),
        F.max(
            F.when(F.col("month_start") == F.lit(cfg.first_month), y).otherwise(F.lit(0).cast(EXACT))
        ).alias("_first"),
    )


def _with_monthly_trend(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "slope_per_month", regression_slope("n_months", "_sx", "_sy", "_sxy", "_sxx")
    ).withColumn("avg_monthly", as_double("_sy") / F.col("n_months").cast("double"))


def monthly_trend(monthly: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Least-squares slope of monthly credits on the month index, and the monthly mean.

    Months without usage are absent, not zero; one month gives a NULL slope.
    """
    return _with_monthly_trend(_monthly_sums(monthly, cfg)).select(
        "account_id", "n_months", "slope_per_month", "avg_monthly"
    )


def trend_ratio(slope: str, mean: str) -> F.Column:
    return F.when(F.col(slope).isNotNull() & (F.col(mean) != 0.0), F.col(slope) / F.col(mean))


def trend_band(trend: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Band slope / mean into 100, 75, 50, 25 or 0; an undefined ratio gives 0."""
    return trend.select(
        "account_id",
        trend_ratio("slope_per_month", "avg_monthly").alias("trend_ratio"),
    ).withColumn("raw_trend_score", band("trend_ratio", cfg))


def _spike(sums: DataFrame, cfg: HealthConfig) -> DataFrame:
    share = F.when(as_double("_sy") != 0.0, as_double("_first") / as_double("_sy"))
    return sums.withColumn("m1_share", share).withColumn(
        "anomaly_flag", F.col("m1_share") > F.lit(cfg.spike_share)
    )


def spike_drop_flag(monthly: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """First-month share of period usage, flagged strictly above the spike share."""
    return _spike(_monthly_sums(monthly, cfg), cfg).select("account_id", "m1_share", "anomaly_flag")


def engagement_trend(monthly: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One row per account with usage: slope, mean, first-month share, spike flag, trend score.

    All four parts come from a single aggregation of the monthly table. The trend score
    is the band, halved for spike-flagged accounts; the same row serves every month.
    """
    t = _spike(_with_monthly_trend(_monthly_sums(monthly, cfg)), cfg)
    raw = band(trend_ratio("slope_per_month", "avg_monthly"), cfg)
    return t.select(
        "account_id",
        "slope_per_month",
        "avg_monthly",
        "m1_share",
        "anomaly_flag",
        halve_if("anomaly_flag", raw, cfg).alias("trend_score"),
    )


def daily_trend(months: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Slope of credits per usage row on its day in the period, and the mean per row.

    Input is ``monthly_usage`` with its row sums, which add up to those of the period.
    Fewer than ``min_rows`` rows, or a single day, give 0.
    """
    sums = months.groupBy("account_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("sx").alias("_sx"),
        F.sum("sxx").alias("_sxx"),
        F.sum("credits").cast(EXACT).alias("_sy"),
        F.sum("sxy").cast(EXACT).alias("_sxy"),
    )
    slope = regression_slope("n_rows", "_sx", "_sy", "_sxy", "_sxx")
    return sums.select(
        "account_id",
        "n_rows",
        F.when(F.col("n_rows") < cfg.min_rows, F.lit(0.0))
        .otherwise(F.coalesce(slope, F.lit(0.0)))
        .alias("slope_per_day"),
        (as_double("_sy") / F.col("n_rows").cast("double")).alias("avg_per_row"),
    )


def daily_trend_score(daily_t: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Band of slope / mean-per-row; a zero mean gives the flat band (50)."""
    ratio = F.when(F.col("avg_per_row") != 0.0, F.col("slope_per_day") / F.col("avg_per_row"))
    return daily_t.select("account_id", band(ratio, cfg, undefined=cfg.default_trend).alias("raw_trend_score"))


def anomaly_features(months: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Four usage-shape features per account with at least ``min_rows`` in-period rows.

    Over the totals of ``monthly_usage`` (with its row sums): population variance (exact sums, one division),
    max / (mean + 1), earliest observed month / (sum + 1) and months under 1 credit.
    """
    per_month = months.select("account_id", "month_start", "rows", F.col("credits").cast(EXACT).alias("total"))
    s = per_month.groupBy("account_id").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("total").cast(EXACT).alias("sy"),
        F.sum(F.col("total") * F.col("total")).cast(EXACT4).alias("syy"),
        F.max("total").alias("mx"),
        F.min_by("total", "month_start").alias("first_total"),
        F.count_if(F.col("total") < 1).cast("long").alias("zero_months"),
    )
    n = F.col("n")
    var_num = n.cast("decimal(20,0)") * F.col("syy") - F.col("sy") * F.col("sy")
    mean = as_double("sy") / n.cast("double")
    # Refunds can bring the divisor to exactly 0; the feature is then 0.
    part = lambda amount, of: F.coalesce(F.try_divide(as_double(amount), of), F.lit(0.0))
    return s.where(F.col("n_rows") >= cfg.min_rows).select(
        "account_id",
        (var_num.cast("double") / (n * n).cast("double")).alias("variance"),
        part("mx", mean + 1.0).alias("max_mean_ratio"),
        part("first_total", (F.col("sy") + 1).cast("double")).alias("m1_share"),
        "zero_months",
    )


def trailing_trend(spans: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Point-in-time trend at each month end over the trailing ``trailing_days`` days.

    Input is ``span_usage``, whose spans lie wholly inside or outside each window. A span is
    copied to the month ends whose window contains it, then the regression sums are added up
    per account-month. Points are days with at least one row, y the day's total.
    """
    back = cfg.trailing_days - 1
    lo = F.greatest(F.trunc("span_start", "month"), F.lit(cfg.first_month))
    hi = F.least(F.trunc(F.date_add("span_start", back), "month"), F.lit(cfg.last_month))
    # Day d of the month, from 0, is day zero + d of the period.
    zero = day_index(F.trunc("span_start", "month"), cfg).cast("long")
    used = [F.getbit("day_mask", F.lit(d)).cast("long") for d in range(31)]
    total = lambda power: reduce(add, (bit * d**power for d, bit in enumerate(used)))
    summed = spans.select(
        "account_id", "span_start", "credits", "sxy", F.bit_count("day_mask").cast("long").alias("n"),
        zero.alias("zero"), total(1).alias("d"), total(2).alias("dd"), lo.alias("_lo"), hi.alias("_hi"),
    )
    exploded = summed.select(
        "account_id", "span_start", "credits", "sxy", "n",
        (F.col("zero") * F.col("n") + F.col("d")).alias("sx"),
        (F.col("zero") * F.col("zero") * F.col("n") + 2 * F.col("zero") * F.col("d") + F.col("dd")).alias("sxx"),
        # Days in the period always have a month; the outer form adds no filter of its own
        # to the usage scan, which other branches then share.
        F.explode_outer(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"),
    ).where(F.last_day("month_start") <= F.date_add("span_start", back))
    sums = exploded.groupBy("account_id", "month_start").agg(
        F.sum("n").alias("n_days"),
        F.sum("sx").alias("_sx"),
        F.sum("sxx").alias("_sxx"),
        F.sum("credits").cast(EXACT).alias("_sy"),
        F.sum("sxy").cast(EXACT).alias("_sxy"),
    )
    return score_of_sums(sums, cfg)


def score_of_sums(sums: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Slope, mean, 30-day rate and band of each row's trend, from its number of days and the
    sums over them (``n_days``, ``_sx``, ``_sxx``, ``_sy``, ``_sxy``)."""
    keys = [c for c in sums.columns if c not in ("n_days", "_sx", "_sxx", "_sy", "_sxy")]
    slope = regression_slope("n_days", "_sx", "_sy", "_sxy", "_sxx")
    out = sums.select(
        *keys,
        "n_days",
        slope.alias("slope_per_day"),
        (as_double("_sy") / F.col("n_days").cast("double")).alias("avg_daily"),
    )
    rate = F.when(
        F.col("slope_per_day").isNotNull() & (F.col("avg_daily") != 0.0),
        (F.col("slope_per_day") * 30.0) / F.col("avg_daily"),
    )
    return out.withColumn("trend_rate", rate).withColumn("raw_trend_score", band("trend_rate", cfg))


def zero_usage_streak(daily: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Longest run of days in the period without positive usage, per account.

    A used day has at least one row above 0. Gaps come from ``lag`` over an account's
    used days, which are bounded by the period length; runs touching either end of the
    period count, and an account with no used day gets the period's length.
    """
    from pyspark.sql import Window

    used = daily.where(F.col("max_credit") > 0).select("account_id", "date")
    w = Window.partitionBy("account_id").orderBy("date")
    gaps = used.withColumn("_prev", F.lag("date").over(w)).select(
        "account_id",
        F.when(F.col("_prev").isNull(), F.datediff("date", F.lit(cfg.period_start)))
        .otherwise(F.datediff("date", "_prev") - 1)
        .alias("_gap"),
        F.datediff(F.lit(cfg.period_end), "date").alias("_tail"),
    )
    per = gaps.groupBy("account_id").agg(
        F.greatest(F.max("_gap"), F.min("_tail")).cast("long").alias("_streak")
    )
    acc = accounts.select("account_id")
    return acc.join(per, "account_id", "left").select(
        "account_id", F.coalesce("_streak", F.lit(cfg.n_days)).cast("long").alias("longest_zero_streak")
    )

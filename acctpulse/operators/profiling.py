"""Run validation figures and usage-pattern detection.

The detectors aggregate usage per account (or per account-day) before any join, so a
hot account reaches the shuffle as a handful of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import in_period, month_start
from ..session import checkpoint_root
from .reports import largest_live_contract
from .selection import exact_quantile

AMOUNT = "decimal(18,2)"


def status_distribution(ahm: DataFrame) -> DataFrame:
    """Count and percentage of account-months per status over the whole period.

    The total is a window over the (at most five) status rows, not over the input.
    """
    counts = ahm.groupBy("health_status").agg(F.count(F.lit(1)).cast("long").alias("account_months"))
    total = F.sum("account_months").over(Window.partitionBy())
    return counts.select(
        "health_status",
        "account_months",
        (F.col("account_months").cast("double") * 100.0 / total.cast("double")).alias("pct"),
    )


def score_summary(ahm: DataFrame, rep_health: DataFrame) -> DataFrame:
    """One row of score ranges, overage and anomaly totals and mean ARR at risk.

    The two one-row aggregates are stacked and folded, which avoids a cartesian join.
    """
    a = ahm.agg(
        F.min("health_score").alias("min_account_score"),
        F.max("health_score").alias("max_account_score"),
        F.count_if(F.col("overage_flag") == F.lit(True)).cast("long").alias("overage_account_months"),
        F.count_if(F.col("anomaly_flag") == F.lit(True)).cast("long").alias("anomaly_account_months"),
    )
    r = rep_health.agg(
        F.min("health_score").alias("min_rep_score"),
        F.max("health_score").alias("max_rep_score"),
        F.avg(F.col("arr_at_risk").cast("double")).alias("avg_arr_at_risk"),
    )
    stacked = a.unionByName(r, allowMissingColumns=True)
    return stacked.agg(
        F.max("min_account_score").alias("min_account_score"),
        F.max("max_account_score").alias("max_account_score"),
        F.max("overage_account_months").alias("overage_account_months"),
        F.max("anomaly_account_months").alias("anomaly_account_months"),
        F.max("min_rep_score").alias("min_rep_score"),
        F.max("max_rep_score").alias("max_rep_score"),
        F.max("avg_arr_at_risk").alias("avg_arr_at_risk"),
    )


def low_consumption_status(ahm: DataFrame, below: float = 5.0) -> DataFrame:
    """Status counts among account-months whose consumption score is under ``below``."""
    return (
        ahm.where(F.col("consumption_score") < F.lit(float(below)))
        .groupBy("health_status")
        .agg(F.count(F.lit(1)).cast("long").alias("account_months"))
    )


def derive_health_colours(
    health: DataFrame, usage: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Colour per snapshot account-date from that day's logged credits against the
    account's daily commitment (largest monthly commit / 30): >= 80% Green, >= 50%
    Yellow, otherwise Red; no commitment is Red. Compared exactly in decimals."""
    pairs = health.where(F.col("account_id").isNotNull()).select("account_id", "date").distinct()
    day = usage.where(F.col("account_id").isNotNull()).groupBy("account_id", "date").agg(
        F.sum("compute_credits_consumed").alias("_credits")
    )
    commit = (
        contracts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("included_monthly_compute_credits").alias("_max_credits"))
    )
    credits = F.coalesce("_credits", F.lit(0)).cast(AMOUNT)
    mx = F.coalesce("_max_credits", F.lit(0)).cast("decimal(20,0)")
    scaled = credits * 30  # credits / (max / 30) >= t  <=>  30 credits >= t max, for max > 0
    colour = (
        F.when(mx <= 0, F.lit("Red"))
        .when(scaled >= mx * F.lit(0.80).cast("decimal(3,2)"), F.lit("Green"))
        .when(scaled >= mx * F.lit(0.50).cast("decimal(3,2)"), F.lit("Yellow"))
        .otherwise(F.lit("Red"))
    )
    return (
        pairs.join(day, ["account_id", "date"], "left")
        .join(commit, "account_id", "left")
        .select("account_id", "date", credits.alias("compute_credits_consumed"), colour.alias("health_color"))
    )


def period_usage(usage: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account id, known or not: in-period credits and rows, and the credits of the
    period's first two months. One aggregation serves all usage patterns."""
    first = cfg.first_month
    second = first.replace(month=first.month + 1) if first.month < 12 else first.replace(year=first.year + 1, month=1)
    credits = F.col("compute_credits_consumed")
    of_month = lambda m: F.sum(F.when(month_start("date") == F.lit(m), credits).otherwise(F.lit(0).cast(AMOUNT)))
    return (
        usage.where(F.col("account_id").isNotNull() & in_period("date", cfg))
        .groupBy("account_id")
        .agg(
            F.sum(credits).cast(AMOUNT).alias("total_credits"),
            F.count(F.lit(1)).alias("rows"),
            of_month(first).cast(AMOUNT).alias("month1_credits"),
            of_month(second).cast(AMOUNT).alias("month2_credits"),
        )
    )


def detect_shelfware(
    accounts: DataFrame, per_account: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Accounts with no in-period usage or a zero total; ``high_value`` when their
    largest live contract is above the portfolio median (exact, distributed).
    ``per_account`` is ``period_usage``."""
    acc = accounts.select("account_id")
    base = (
        acc.join(per_account.select("account_id", "total_credits", "rows"), "account_id", "left")
        .join(largest_live_contract(contracts, cfg), "account_id", "left")
        .select(
            "account_id",
            F.coalesce("total_credits", F.lit(0)).cast(AMOUNT).alias("total_credits"),
            (F.col("rows").isNull() | (F.coalesce("total_credits", F.lit(0)) == 0)).alias("is_shelfware"),
            F.coalesce("arr", F.lit(0)).cast(AMOUNT).alias("arr"),
        )
    )
    # The exact median takes several passes; checkpointing the one-row-per-account
    # table first keeps them from re-reading usage, and cuts the lineage there.
    checkpoint_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    median = exact_quantile(base, "arr", 0.5)
    if median is None:
        return base.withColumn("high_value", F.lit(False))
    return base.withColumn("high_value", F.col("arr") > F.lit(median).cast("decimal(20,3)"))


def detect_usage_collapse(per_account: DataFrame, factor: float = 50) -> DataFrame:
    """First period month's credits above ``factor`` times the second month's."""
    limit = F.col("month2_credits") * F.lit(str(factor)).cast("decimal(10,2)")
    return per_account.select(
        "account_id", "month1_credits", "month2_credits", (F.col("month1_credits") > limit).alias("collapsed")
    )


def detect_sustained_overage(per_account: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Accounts whose mean monthly in-period usage exceeds 1.2 x their largest monthly
    commitment (any contract), compared exactly."""
    commit = (
        contracts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("included_monthly_compute_credits").cast("long").alias("max_monthly_commit"))
    )
    months = cfg.n_months
    limit = F.col("max_monthly_commit").cast("decimal(20,0)") * F.lit(months).cast("decimal(4,0)") * F.lit("1.2").cast("decimal(2,1)")
    return (
        per_account.join(commit, "account_id", "inner")
        .where(F.col("total_credits") > limit)
        .select(
            "account_id",
            (F.col("total_credits").cast("double") / float(months)).alias("avg_monthly_credits"),
            "max_monthly_commit",
        )
    )


def detect_multi_contract(contracts: DataFrame) -> DataFrame:
    """Accounts holding more than one contract row, whatever the dates."""
    return (
        contracts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).cast("long").alias("contract_rows"))
        .where(F.col("contract_rows") > 1)
    )


def excluded_usage_counts(usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One row: all usage rows, rows of unknown accounts, future rows, and all rows the
    clean-usage step drops. Counted per account id first, then joined to accounts."""
    per = usage.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("date") > F.lit(cfg.period_end)).alias("_future"),
        F.count_if(~in_period("date", cfg) | F.col("date").isNull()).alias("_outside"),
    )
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    j = per.join(known, "account_id", "left")
    unknown = F.col("_known").isNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("long").alias("unknown_account_rows"),
        F.coalesce(F.sum("_future"), F.lit(0)).cast("long").alias("future_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_n")).otherwise(F.col("_outside"))), F.lit(0)).cast("long").alias("dropped_rows"),
    )


def account_patterns(
    accounts: DataFrame,
    shelfware: DataFrame,
    collapse: DataFrame,
    overage: DataFrame,
    multi: DataFrame,
) -> DataFrame:
    """One row per account with its pattern flags; none is NULL."""
    c = collapse.select("account_id", F.col("collapsed").alias("_collapsed"))
    o = overage.select("account_id").distinct().withColumn("_over", F.lit(True))
    m = multi.select("account_id").distinct().withColumn("_multi", F.lit(True))
    s = shelfware.select("account_id", "is_shelfware", "high_value")
    return (
        accounts.select("account_id")
        .join(s, "account_id", "left")
        .join(c, "account_id", "left")
        .join(o, "account_id", "left")
        .join(m, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("is_shelfware", F.lit(True)).alias("is_shelfware"),
            F.coalesce("high_value", F.lit(False)).alias("high_value"),
            F.coalesce("_collapsed", F.lit(False)).alias("usage_collapse"),
            F.coalesce("_over", F.lit(False)).alias("sustained_overage"),
            F.coalesce("_multi", F.lit(False)).alias("multi_contract"),
        )
    )

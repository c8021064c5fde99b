"""Dimension scores, the composite health score, status labels and the rep rollup.

All joins here are between per-account or per-account-month tables, whose keys are
unique and bounded per account (12 months a year), so no key is hot. The rollup
aggregates per rep before it looks up rep attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import (
    as_double,
    colour_value,
    days_in_month,
    hundredths,
    in_period,
    month_start,
    r2,
    safe_ratio,
    score_decimal,
    status_from_weighted,
)

DIMENSIONS = ("consumption", "deployment", "stability", "expansion", "trend")


def consumption_columns(cfg: HealthConfig = DEFAULT) -> list:
    ratio = safe_ratio("actual_credits", "committed_monthly_credits")
    overage = ratio > F.lit(cfg.overage_threshold)
    capped = F.least(ratio, F.lit(cfg.consumption_cap)) / F.lit(cfg.consumption_cap) * 100.0
    penalised = F.when(overage, capped * F.lit(cfg.overage_penalty)).otherwise(capped)
    score = F.when(ratio.isNotNull(), r2(penalised)).otherwise(F.lit(0.0))
    return [
        ratio.alias("consumption_ratio"),
        overage.alias("overage_flag"),
        score.alias("consumption_score"),
    ]


def deployment_column() -> F.Column:
    d = days_in_month("month_start")
    return r2(F.least(F.col("active_days"), d) / d * 100.0).alias("deployment_score")


def expansion_column(cfg: HealthConfig = DEFAULT) -> F.Column:
    ratio = safe_ratio("current_arr", "original_arr")
    score = r2(F.least(ratio, F.lit(cfg.expansion_cap)) / F.lit(cfg.expansion_cap) * 100.0)
    return F.when(ratio.isNotNull(), score).otherwise(F.lit(cfg.default_expansion)).alias("expansion_score")


def consumption_score(base: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Credits used against credits committed; overage above the threshold scores 85."""
    return base.select("account_id", "month_start", *consumption_columns(cfg))


def deployment_score(base: DataFrame) -> DataFrame:
    """Share of the month's days with usage, 0-100."""
    return base.select("account_id", "month_start", deployment_column())


def expansion_score(base: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Current ARR over the smallest active contract's ARR, capped; undefined gives 66.67."""
    return base.select("account_id", "month_start", expansion_column(cfg))


def stability_score(health: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Mean snapshot colour value per account-month (exact labels; anything else is Red)."""
    return (
        health.where(F.col("account_id").isNotNull() & in_period("date", cfg))
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            F.sum(colour_value("health_color", cfg)).cast("long").alias("_sum"),
            F.count(F.lit(1)).cast("long").alias("_n"),
        )
        .select(
            "account_id",
            "month_start",
            r2(as_double("_sum") / as_double("_n")).alias("stability_score"),
        )
    )


def dimension_scores(
    base: DataFrame,
    stability: DataFrame,
    trend: DataFrame,
    cfg: HealthConfig = DEFAULT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The five dimension scores and three flags per contracted account-month.

    ``trend`` holds ``trend_score`` and ``anomaly_flag`` keyed by ``account_id`` (one
    row for the whole period) or by ``account_id, month_start`` (point in time).
    Missing stability or trend default to 50; a missing flag is false. ``carry``
    names base columns passed through unchanged (``current_arr`` for the rollups).
    """
    keys = ["account_id", "month_start"] if "month_start" in trend.columns else ["account_id"]
    t = trend.select(
        *keys,
        F.col("trend_score").alias("_trend"),
        F.col("anomaly_flag").alias("_flag"),
    )
    s = stability.select("account_id", "month_start", F.col("stability_score").alias("_stab"))
    scored = base.select(
        "account_id",
        "month_start",
        "has_expansion",
        *carry,
        *consumption_columns(cfg),
        deployment_column(),
        expansion_column(cfg),
    )
    return (
        scored.join(s, ["account_id", "month_start"], "left")
        .join(t, keys, "left")
        .select(
            "account_id",
            "month_start",
            "consumption_score",
            "deployment_score",
            F.coalesce("_stab", F.lit(cfg.default_stability)).alias("stability_score"),
            "expansion_score",
            F.coalesce("_trend", F.lit(cfg.default_trend)).alias("trend_score"),
            "overage_flag",
            F.coalesce("_flag", F.lit(False)).alias("anomaly_flag"),
            F.col("has_expansion").alias("contract_overlap_flag"),
            "consumption_ratio",
            *carry,
        )
    )


def weighted_e4(cfg: HealthConfig = DEFAULT) -> F.Column:
    """The weighted sum of the rounded dimensions, exactly, in units of 1e-4."""
    terms = [F.lit(w).cast("long") * hundredths(f"{d}_score") for w, d in zip(cfg.weights_pct, DIMENSIONS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def composite_columns(cfg: HealthConfig = DEFAULT) -> list:
    w = weighted_e4(cfg)
    return [
        (w.cast("double") / 10000.0).alias("weighted_sum"),
        (F.floor((w + 50).cast("double") / 100.0).cast("double") / 100.0).alias("health_score"),
        status_from_weighted(w, cfg).alias("health_status"),
    ]


def composite_score(dims: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Weighted 0-100 score, rounded half up to two places from exact hundredths."""
    cols = composite_columns(cfg)
    return dims.select("account_id", "month_start", cols[0], cols[1])


def health_status(dims: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Status label from the unrounded weighted sum: Healthy ... Churning."""
    cols = composite_columns(cfg)
    return dims.select("account_id", "month_start", cols[1], cols[2])


AHM_COLUMNS = [
    "account_id",
    "month",
    "health_score",
    "health_status",
    "consumption_score",
    "deployment_score",
    "stability_score",
    "expansion_score",
    "trend_score",
    "overage_flag",
    "anomaly_flag",
    "contract_overlap_flag",
    "consumption_ratio",
    "industry",
    "rep_id",
]


def account_health_monthly(
    dims: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The main output: one scored row per known account and contracted month.

    ``keep`` names extra columns of ``dims`` to keep after the standard ones."""
    acc = accounts.select("account_id", "industry", "rep_id").where(F.col("account_id").isNotNull())
    cols = composite_columns(cfg)
    return (
        dims.join(acc, "account_id", "inner")
        .select("*", cols[1], cols[2])
        .withColumnRenamed("month_start", "month")
        .select(*AHM_COLUMNS, *keep)
    )


def _with_arr(ahm: DataFrame, active: DataFrame) -> DataFrame:
    """Account scores with the month's ``current_arr``: carried along when the scores
    were built with it, otherwise looked up in the active contracts."""
    if "current_arr" in ahm.columns:
        return ahm
    arr = active.select("account_id", F.col("month_start").alias("month"), "current_arr")
    return ahm.join(arr, ["account_id", "month"], "left")


def _rep_sums(ahm: DataFrame, active: DataFrame, cfg: HealthConfig) -> DataFrame:
    at_risk = F.col("health_score") < F.lit(cfg.at_risk_below)
    return (
        _with_arr(ahm.where(F.col("rep_id").isNotNull()), active)
        .groupBy(F.col("rep_id").alias("csm_id"), "month")
        .agg(
            F.sum(score_decimal("health_score") * F.col("current_arr")).alias("_num"),
            F.sum("current_arr").alias("_den"),
            F.count(F.lit(1)).cast("long").alias("total_accounts"),
            F.count_if(at_risk).cast("long").alias("accounts_at_risk"),
            F.count_if(F.col("health_status") == "Churning").cast("long").alias("accounts_churning"),
            F.sum(F.when(at_risk, F.col("current_arr")).otherwise(F.lit(0))).alias("_risk_arr"),
            F.count_if(F.col("overage_flag") == F.lit(True)).cast("long").alias("upsell_opportunities"),
            F.count_if(F.col("anomaly_flag") == F.lit(True)).cast("long").alias("anomaly_accounts"),
        )
        .withColumn("health_score", r2(safe_ratio("_num", "_den")))
    )


def rep_weighted_score(ahm: DataFrame, active: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """ARR-weighted mean account score per rep and month; NULL when the ARR sum is 0."""
    return _rep_sums(ahm, active, cfg).select("csm_id", "month", "health_score")


REP_COLUMNS = [
    "csm_id",
    "csm_name",
    "region",
    "segment",
    "month",
    "health_score",
    "total_accounts",
    "accounts_at_risk",
    "accounts_churning",
    "total_arr",
    "arr_at_risk",
    "upsell_opportunities",
    "anomaly_accounts",
]


def rep_health_monthly(
    ahm: DataFrame, active: DataFrame, reps: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Per known rep and month: weighted score, at-risk, churning, upsell and anomaly
    counts, total and at-risk ARR rounded half up to whole units."""
    r = reps.select("csm_id", F.col("name").alias("csm_name"), "region", "segment")
    return (
        _rep_sums(ahm, active, cfg)
        .join(r, "csm_id", "inner")
        .withColumn("total_arr", F.col("_den").cast("decimal(18,0)"))
        .withColumn("arr_at_risk", F.col("_risk_arr").cast("decimal(18,0)"))
        .select(*REP_COLUMNS)
    )

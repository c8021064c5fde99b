"""Portfolio reports over the monthly scores.

Each report takes one month (a date), filters the month first so that a published,
month-partitioned score table is pruned to one partition, and returns a DataFrame.
Limits appear only where the report is a top-k page, and always after an order with
a unique tie-breaker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import STATUS_LABELS, hundredths, r1

DETAIL_COLUMNS = [
    "account_id",
    "company_name",
    "industry",
    "rep_id",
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
    "arr",
]


def _month(cfg: HealthConfig, month: date | None) -> date:
    return month or cfg.last_month


def mean_score(score: str | F.Column) -> F.Column:
    """Mean of two-place scores from their exact sum in hundredths (one division)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.sum(hundredths(c)).cast("double") / F.count(c).cast("double") / 100.0


def largest_live_contract(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account: the largest ARR among contracts ending on or after the period start."""
    return (
        contracts.where(F.col("account_id").isNotNull() & (F.col("end_date") >= F.lit(cfg.period_start)))
        .groupBy("account_id")
        .agg(F.max("annual_commit_dollars").alias("arr"))
    )


def account_details(ahm: DataFrame, accounts: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Account scores of all months with company name and largest live contract value."""
    acc = accounts.select("account_id", "company_name", "industry", "rep_id").where(
        F.col("account_id").isNotNull()
    )
    return (
        ahm.drop("industry", "rep_id")
        .join(acc, "account_id", "inner")
        .join(largest_live_contract(contracts, cfg), "account_id", "left")
        .withColumn("arr", F.coalesce("arr", F.lit(0)).cast("decimal(18,2)"))
        .select("month", *DETAIL_COLUMNS)
    )


def account_detail(
    ahm: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    month: date | None = None,
    limit: int | None = 1200,
    cfg: HealthConfig = DEFAULT,
) -> DataFrame:
    """One month of account scores with company name and largest live contract value,
    in ascending account id order (first ``limit`` rows)."""
    m = ahm.where(F.col("month") == F.lit(_month(cfg, month)))
    out = account_details(m, accounts, contracts, cfg).select(*DETAIL_COLUMNS).orderBy("account_id")
    return out.limit(limit) if limit is not None else out


def rep_leaderboard(
    rep_health: DataFrame,
    month: date | None = None,
    region: str | None = None,
    segment: str | None = None,
    cfg: HealthConfig = DEFAULT,
) -> DataFrame:
    """Reps of one month, worst weighted score first (NULL first), then by id."""
    df = rep_health.where(F.col("month") == F.lit(_month(cfg, month)))
    if region is not None:
        df = df.where(F.col("region") == F.lit(region))
    if segment is not None:
        df = df.where(F.col("segment") == F.lit(segment))
    return df.drop("month").orderBy(F.col("health_score").asc_nulls_first(), F.col("csm_id").asc())


def status_groups(ahm: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per month and status: accounts, mean score (one place), accounts under 50, churning."""
    return ahm.groupBy("month", "health_status").agg(
        F.count(F.lit(1)).cast("long").alias("account_count"),
        r1(mean_score("health_score")).alias("avg_score"),
        F.count_if(F.col("health_score") < F.lit(cfg.at_risk_below)).cast("long").alias("accounts_at_risk"),
        F.count_if(F.col("health_status") == "Churning").cast("long").alias("churning"),
    )


def portfolio_by_status(ahm: DataFrame, month: date | None = None, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The status groups of one month, largest first."""
    groups = status_groups(ahm.where(F.col("month") == F.lit(_month(cfg, month))), cfg)
    return groups.drop("month").orderBy(F.col("account_count").desc(), F.col("health_status").asc())


def portfolio_kpis(ahm: DataFrame, month: date | None = None, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One row: accounts, mean score over all of them, accounts below Monitor, churning."""
    st = F.col("health_status")
    return ahm.where(F.col("month") == F.lit(_month(cfg, month))).agg(
        F.count(F.lit(1)).cast("long").alias("total_accounts"),
        r1(mean_score("health_score")).alias("portfolio_score"),
        F.count_if(st.isin("At Risk", "Critical", "Churning")).cast("long").alias("accounts_below_65"),
        F.count_if(st == "Churning").cast("long").alias("churning_accounts"),
    )


def regional_summary(rep_health: DataFrame, month: date | None = None, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per region: plain mean of rep scores (NULL as 0) and summed ARR, risk and upsell."""
    return (
        rep_health.where(F.col("month") == F.lit(_month(cfg, month)))
        .groupBy("region")
        .agg(
            r1(mean_score(F.coalesce("health_score", F.lit(0.0)))).alias("avg_score"),
            F.sum("total_arr").cast("decimal(18,0)").alias("total_arr"),
            F.sum("arr_at_risk").cast("decimal(18,0)").alias("arr_at_risk"),
            F.sum("accounts_at_risk").cast("long").alias("accounts_at_risk"),
            F.sum("upsell_opportunities").cast("long").alias("upsell_opportunities"),
        )
        .orderBy(F.col("avg_score").desc(), F.col("region").asc())
    )


def account_drilldown(
    detail: DataFrame,
    status: str | None = None,
    industry: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Filter an account detail page by status and industry; first ``limit`` by id."""
    df = detail
    if status is not None:
        df = df.where(F.col("health_status") == F.lit(status))
    if industry is not None:
        df = df.where(F.col("industry") == F.lit(industry))
    return df.orderBy("account_id").limit(limit)


def filter_values(df: DataFrame, column: str, drop_empty: bool = True) -> DataFrame:
    """Sorted distinct non-NULL values of ``column`` (and non-empty with
    ``drop_empty``), compared exactly: nothing is trimmed or case-folded."""
    c = F.col(column)
    keep = c.isNotNull() & (c != "") if drop_empty else c.isNotNull()
    return df.select(c.alias("value")).where(keep).distinct().orderBy("value")


def executive_view(scores: DataFrame, reps: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Portfolio figures per month, region and segment, with totals over each and over both
    (NULL), all in one aggregation. ``scores`` is account_health_monthly with ``current_arr``;
    accounts of unknown reps are left out."""
    known = reps.select(F.col("csm_id").alias("rep_id"), "region", "segment")
    at_risk = F.when(F.col("health_score") < F.lit(cfg.at_risk_below), F.col("current_arr")).otherwise(0)
    counts = [
        F.count_if(F.col("health_status") == label).alias(label.lower().replace(" ", "_")) for label in STATUS_LABELS
    ]
    every = [F.col("month"), F.col("region"), F.col("segment")]
    month, region, segment = every
    rows = scores.join(known, "rep_id").groupingSets([every, [month, region], [month, segment], [month]], *every)
    return rows.agg(
        F.count("*").alias("accounts"),
        r1(mean_score("health_score")).alias("portfolio_score"),
        F.sum("current_arr").cast("decimal(28,2)").alias("total_arr"),
        F.sum(at_risk).cast("decimal(28,2)").alias("arr_at_risk"),
        *counts,
    )

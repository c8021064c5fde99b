"""One job per query: each takes a Spark session and the folder holding the source
tables (``<root>/<table>.parquet``) and returns the result DataFrame with the default
configuration. The full runs publish under the session's shared checkpoint folder.

Use them as a catalogue of what the library computes, or call the operators directly
with a custom :class:`~acctpulse.config.HealthConfig`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, HealthConfig
from ..operators import (
    books, calibration, extensions, foresight, gaps, levels, monthly_books, profiling, quality, repairs, reports, restatement, scoring,
    staging, token_days, trend, weekly,
)
from ..session import checkpoint_root, shared_dir
from ..sources import Sources
from ..sources.sinks import publish_named, warehouse_folder
from . import runs
from .chain import ScoreChain

# Parameters of the registered jobs that have no library default.
TICKET_BASELINE = 10.0


def _chain(spark: SparkSession, root: str, cfg: HealthConfig = DEFAULT) -> ScoreChain:
    return ScoreChain(Sources(spark, root), cfg)


# -- staging ---------------------------------------------------------------------
def contract_months(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).contract_months


def active_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).active_contracts


def clean_usage(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).clean_usage


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).monthly_consumption


def account_month_base(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).account_month_base


# -- trend and anomalies ----------------------------------------------------------
def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).monthly_trend


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).daily_trend


def trend_band(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).trend_band


def spike_drop_flag(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).spike_drop_flag


def anomaly_features(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).anomaly_features


def isolation_forest_flags(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).isolation_forest_flags


def engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).engagement_trend


def trailing_trend(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).trailing_trend


def zero_usage_streak(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return trend.zero_usage_streak(c.daily, c.src["accounts"], c.cfg)


# -- scores -----------------------------------------------------------------------
def consumption_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.consumption_score(_chain(spark, root).account_month_base)


def deployment_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.deployment_score(_chain(spark, root).account_month_base)


def stability_score(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).stability_score


def expansion_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.expansion_score(_chain(spark, root).account_month_base)


def dimension_scores(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).dimension_scores


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.composite_score(_chain(spark, root).dimension_scores)


def health_status(spark: SparkSession, root: str) -> DataFrame:
    return scoring.health_status(_chain(spark, root).dimension_scores)


def account_health_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).account_health_monthly


def account_health_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root, DEFAULT.with_(trend_method="daily")).account_health_monthly


def account_health_forest(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root, DEFAULT.with_(anomaly_method="forest")).account_health_monthly


def account_health_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root, DEFAULT.with_(trend_method="trailing")).account_health_monthly


def rep_weighted_score(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).rep_weighted_score


def rep_health_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).rep_health_monthly


# -- data quality -----------------------------------------------------------------
def _dq_inputs(spark: SparkSession, root: str):
    s = Sources(spark, root)
    return s["usage_logs"], s["accounts"], s["contracts"], s["health_snapshots"]


def dq_orphaned_usage(spark: SparkSession, root: str) -> DataFrame:
    u, a, _, _ = _dq_inputs(spark, root)
    return quality.dq_orphaned_usage(u, a)


def dq_overlapping_contracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_overlapping_contracts(Sources(spark, root)["contracts"])


def dq_expansion_legitimacy(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_expansion_legitimacy(Sources(spark, root)["contracts"])


def dq_negative_consumption(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_negative_consumption(Sources(spark, root)["usage_logs"])


def dq_future_usage(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_future_usage(Sources(spark, root)["usage_logs"])


def dq_usage_outside_contract(spark: SparkSession, root: str) -> DataFrame:
    u, _, c, _ = _dq_inputs(spark, root)
    return quality.dq_usage_outside_contract(u, c)


def dq_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_null_keys(*_dq_inputs(spark, root))


def dq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_all(*_dq_inputs(spark, root))


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_report(*_dq_inputs(spark, root))


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_gate(quality.dq_report(*_dq_inputs(spark, root)))


# -- reports ----------------------------------------------------------------------
def account_detail(
    spark: SparkSession, root: str, month: date | None = None, limit: int | None = 1200
) -> DataFrame:
    c = _chain(spark, root)
    return reports.account_detail(c.account_health_monthly, c.src["accounts"], c.src["contracts"], month, limit)


def rep_leaderboard(
    spark: SparkSession,
    root: str,
    month: date | None = None,
    region: str | None = None,
    segment: str | None = None,
) -> DataFrame:
    return reports.rep_leaderboard(_chain(spark, root).rep_health_monthly, month, region, segment)


def portfolio_by_status(spark: SparkSession, root: str, month: date | None = None) -> DataFrame:
    return reports.portfolio_by_status(_chain(spark, root).account_health_monthly, month)


def portfolio_kpis(spark: SparkSession, root: str, month: date | None = None) -> DataFrame:
    return reports.portfolio_kpis(_chain(spark, root).account_health_monthly, month)


def regional_summary(spark: SparkSession, root: str, month: date | None = None) -> DataFrame:
    return reports.regional_summary(_chain(spark, root).rep_health_monthly, month)


def account_drilldown(
    spark: SparkSession,
    root: str,
    month: date | None = None,
    status: str | None = None,
    industry: str | None = None,
) -> DataFrame:
    """Filters apply to all accounts of the month, before the page is cut."""
    return reports.account_drilldown(account_detail(spark, root, month, limit=None), status, industry)


def filter_values(spark: SparkSession, root: str, column: str = "industry", month: date | None = None) -> DataFrame:
    if column == "industry":
        return reports.filter_values(account_detail(spark, root, month, limit=None), "industry")
    if column == "region":
        rep = reports.rep_leaderboard(_chain(spark, root).rep_health_monthly, month)
        return reports.filter_values(rep, "region", drop_empty=False)
    raise ValueError("column must be 'industry' or 'region'")


# -- profiling --------------------------------------------------------------------
def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.status_distribution(_chain(spark, root).account_health_monthly)


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return profiling.score_summary(c.account_health_monthly, c.rep_health_monthly)


def low_consumption_status(spark: SparkSession, root: str) -> DataFrame:
    return profiling.low_consumption_status(_chain(spark, root).account_health_monthly)


def derive_health_colours(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profiling.derive_health_colours(s["health_snapshots"], s["usage_logs"], s["contracts"])


def detect_shelfware(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profiling.detect_shelfware(s["accounts"], profiling.period_usage(s["usage_logs"]), s["contracts"])


def detect_usage_collapse(spark: SparkSession, root: str) -> DataFrame:
    return profiling.detect_usage_collapse(profiling.period_usage(Sources(spark, root)["usage_logs"]))


def detect_sustained_overage(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profiling.detect_sustained_overage(profiling.period_usage(s["usage_logs"]), s["contracts"])


def detect_multi_contract(spark: SparkSession, root: str) -> DataFrame:
    return profiling.detect_multi_contract(Sources(spark, root)["contracts"])


def excluded_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profiling.excluded_usage_counts(s["usage_logs"], s["accounts"])


def account_patterns(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    # One row per account, kept in the shared folder: usage is read once for all patterns.
    checkpoint_root(spark)
    per_account = profiling.period_usage(s["usage_logs"]).checkpoint()
    return profiling.account_patterns(
        s["accounts"],
        profiling.detect_shelfware(s["accounts"], per_account, s["contracts"]),
        profiling.detect_usage_collapse(per_account),
        profiling.detect_sustained_overage(per_account, s["contracts"]),
        profiling.detect_multi_contract(s["contracts"]),
    )


# -- extensions -------------------------------------------------------------------
def product_deployment(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return extensions.product_deployment(s["entitlements"], s["product_usage"])


def ticket_stability(spark: SparkSession, root: str, baseline: float = TICKET_BASELINE) -> DataFrame:
    return extensions.ticket_stability(Sources(spark, root)["tickets"], baseline)


def regional_weighted_score(spark: SparkSession, root: str) -> DataFrame:
    return extensions.regional_weighted_score(_chain(spark, root).rep_health_monthly)


def payout_tier(spark: SparkSession, root: str) -> DataFrame:
    return extensions.payout_tier(_chain(spark, root).rep_health_monthly)


def inherited_book_delta(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return extensions.inherited_book_delta(c.src["handovers"], c.rep_health_monthly)


def reconcile_usage(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return extensions.reconcile_usage(s["health_snapshots"], s["usage_logs"])


def action_queue(spark: SparkSession, root: str, month: date | None = None) -> DataFrame:
    return extensions.action_queue(_chain(spark, root).account_health_monthly, month)


def account_score_drivers(spark: SparkSession, root: str) -> DataFrame:
    return extensions.account_score_drivers(_chain(spark, root).account_health_monthly)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return extensions.status_transitions(_chain(spark, root).account_health_monthly)


def renewal_precision(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return extensions.renewal_precision(c.src["renewals"], c.account_health_monthly)


def weight_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Fitted on scores that know no usage after the month they are for."""
    c = _chain(spark, root, DEFAULT.with_(trend_method="trailing"))
    checkpoint_root(spark)
    return calibration.weight_calibration(c.src["renewals"], c.account_health_monthly)


def rep_book_history(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return books.rep_book_history(c.src["account_assignments"], c.scores_with_arr)


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return restatement.month_close_restatement(c.src["usage_logs"], c.src["accounts"], c.active_contracts)


def weekly_health_score(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return weekly.weekly_health_score(c.src["contracts"], c.daily, c.src["health_snapshots"], c.src["accounts"])


def ticket_backlog(spark: SparkSession, root: str, baseline: float = TICKET_BASELINE) -> DataFrame:
    s = Sources(spark, root)
    return monthly_books.ticket_backlog(s["tickets"], s["ticket_dates"], baseline)


def product_consumption(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return monthly_books.product_consumption(s["product_credits"], s["entitlements"])


def usage_in_contract_gaps(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return gaps.usage_in_contract_gaps(s["usage_logs"], s["contracts"], s["accounts"])


def usage_change_points(spark: SparkSession, root: str) -> DataFrame:
    return levels.usage_change_points(_chain(spark, root).daily)


def renewal_predictive_power(spark: SparkSession, root: str) -> DataFrame:
    """Judged by scores that know no usage after the month they are for."""
    c = _chain(spark, root, DEFAULT.with_(trend_method="trailing"))
    return foresight.renewal_predictive_power(c.src["renewals"], c.account_health_monthly)


def token_usage_payouts(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    # Both the months and the token days come from the daily usage, which is read once.
    c.monthly_consumption = staging.monthly_consumption_from_daily(c.daily)
    base = token_days.with_token_days(c.account_month_base, c.daily)
    return token_days.token_usage_payouts(base, c.stability_score, c.trend_dimension, c.src["accounts"], c.src["csm_reps"])


def dq_score_impact(spark: SparkSession, root: str) -> DataFrame:
    given, repaired = _chain(spark, root), _chain(spark, root)
    contracts = given.src["contracts"]
    # One row per account and month, kept in the shared folder: both scorings start from it.
    checkpoint_root(spark)
    months = repairs.usage_as_given_and_repaired(given.src["usage_logs"], given.src["accounts"], contracts).checkpoint()
    given.monthly_consumption = repairs.view(months, "given")
    repaired.monthly_consumption = repairs.view(months, "repaired")
    repaired.contract_months = repairs.repaired_contract_months(contracts)
    return repairs.score_impact(given.account_health_monthly, repaired.account_health_monthly, months, repairs.suspect_accounts(contracts))


def executive_view(spark: SparkSession, root: str) -> DataFrame:
    """Published as the table ``executive_view``; each run replaces the earlier version."""
    c = _chain(spark, root)
    return publish_named(reports.executive_view(c.scores_with_arr, c.src["csm_reps"]), "executive_view")


# -- full runs --------------------------------------------------------------------
def load_sources(spark: SparkSession, root: str) -> DataFrame:
    return runs.load_sources(spark, root, warehouse_folder(spark))


def data_quality_run(spark: SparkSession, root: str) -> DataFrame:
    outcome = runs.data_quality_run(
        Sources(spark, root), shared_dir(spark, "acctpulse", "quality", fresh=True), runs.now_utc()
    )
    return outcome.report


def health_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """The scoring run with the quality gate overridden: the run still evaluates and
    logs the gate, but scores inputs that fail it."""
    out = warehouse_folder(spark)
    return runs.health_scoring_run(
        Sources(spark, root), out + "/tables", override=True, export_dir=out + "/exports"
    )


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return runs.dashboard_refresh(Sources(spark, root), warehouse_folder(spark))


# -- incremental ------------------------------------------------------------------
def usage_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the usage table, as one delivery, into a fresh current-usage table."""
    from ..streaming import UsageTable

    table = UsageTable(spark, f"{warehouse_folder(spark)}/usage")
    table.merge(Sources(spark, root)["usage_logs"])
    return table.current()

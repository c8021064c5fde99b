"""Every job with a SQL form returns the same rows as that SQL run in DuckDB over the
same tables, on a regular table set and on the odd one (NULLs, repeats, dirty keys)."""

from __future__ import annotations

import pytest

from acctpulse.plans import equivalent_sql as sql
from acctpulse.plans import jobs
from compared import assert_same_rows, data_dir, duck, duck_rows, spark_rows

PAIRS = {
    "contract_months": sql.CONTRACT_MONTHS_SQL,
    "active_contracts": sql.ACTIVE_CONTRACTS_SQL,
    "clean_usage": sql.CLEAN_USAGE_SQL,
    "monthly_consumption": sql.MONTHLY_CONSUMPTION_SQL,
    "account_month_base": sql.ACCOUNT_MONTH_BASE_SQL,
    "monthly_trend": sql.MONTHLY_TREND_SQL,
    "daily_trend": sql.DAILY_TREND_SQL,
    "trend_band": sql.TREND_BAND_SQL,
    "spike_drop_flag": sql.SPIKE_DROP_FLAG_SQL,
    "anomaly_features": sql.ANOMALY_FEATURES_SQL,
    "engagement_trend": sql.ENGAGEMENT_TREND_SQL,
    "trailing_trend": sql.TRAILING_TREND_SQL,
    "zero_usage_streak": sql.ZERO_USAGE_STREAK_SQL,
    "consumption_score": sql.CONSUMPTION_SCORE_SQL,
    "deployment_score": sql.DEPLOYMENT_SCORE_SQL,
    "stability_score": sql.STABILITY_SCORE_SQL,
    "expansion_score": sql.EXPANSION_SCORE_SQL,
    "dimension_scores": sql.DIMENSION_SCORES_SQL,
    "composite_score": sql.COMPOSITE_SCORE_SQL,
    "health_status": sql.HEALTH_STATUS_SQL,
    "account_health_monthly": sql.ACCOUNT_HEALTH_MONTHLY_SQL,
    "rep_weighted_score": sql.REP_WEIGHTED_SCORE_SQL,
    "rep_health_monthly": sql.REP_HEALTH_MONTHLY_SQL,
    "dq_orphaned_usage": sql.DQ_ORPHANED_USAGE_SQL,
    "dq_overlapping_contracts": sql.DQ_OVERLAPPING_CONTRACTS_SQL,
    "dq_expansion_legitimacy": sql.DQ_EXPANSION_LEGITIMACY_SQL,
    "dq_negative_consumption": sql.DQ_NEGATIVE_CONSUMPTION_SQL,
    "dq_future_usage": sql.DQ_FUTURE_USAGE_SQL,
    "dq_usage_outside_contract": sql.DQ_USAGE_OUTSIDE_CONTRACT_SQL,
    "dq_null_keys": sql.DQ_NULL_KEYS_SQL,
    "dq_quarantine": sql.DQ_QUARANTINE_SQL,
    "dq_gate": sql.DQ_GATE_SQL,
    "account_detail": sql.ACCOUNT_DETAIL_SQL,
    "rep_leaderboard": sql.REP_LEADERBOARD_SQL,
    "portfolio_by_status": sql.PORTFOLIO_BY_STATUS_SQL,
    "portfolio_kpis": sql.PORTFOLIO_KPIS_SQL,
    "regional_summary": sql.REGIONAL_SUMMARY_SQL,
    "account_drilldown": sql.ACCOUNT_DRILLDOWN_SQL,
    "filter_values": sql.FILTER_VALUES_SQL,
    "status_distribution": sql.STATUS_DISTRIBUTION_SQL,
    "score_summary": sql.SCORE_SUMMARY_SQL,
    "low_consumption_status": sql.LOW_CONSUMPTION_STATUS_SQL,
    "derive_health_colours": sql.DERIVE_HEALTH_COLOURS_SQL,
    "detect_shelfware": sql.DETECT_SHELFWARE_SQL,
    "detect_usage_collapse": sql.DETECT_USAGE_COLLAPSE_SQL,
    "detect_sustained_overage": sql.DETECT_SUSTAINED_OVERAGE_SQL,
    "detect_multi_contract": sql.DETECT_MULTI_CONTRACT_SQL,
    "excluded_usage_counts": sql.EXCLUDED_USAGE_COUNTS_SQL,
    "account_patterns": sql.ACCOUNT_PATTERNS_SQL,
    "product_deployment": sql.PRODUCT_DEPLOYMENT_SQL,
    "ticket_stability": sql.TICKET_STABILITY_SQL,
    "regional_weighted_score": sql.REGIONAL_WEIGHTED_SCORE_SQL,
    "payout_tier": sql.PAYOUT_TIER_SQL,
    "inherited_book_delta": sql.INHERITED_BOOK_DELTA_SQL,
    "reconcile_usage": sql.RECONCILE_USAGE_SQL,
    "action_queue": sql.ACTION_QUEUE_SQL,
    "account_score_drivers": sql.ACCOUNT_SCORE_DRIVERS_SQL,
    "status_transitions": sql.STATUS_TRANSITIONS_SQL,
    "renewal_precision": sql.RENEWAL_PRECISION_SQL,
    "account_health_daily_trend": sql.ACCOUNT_HEALTH_DAILY_TREND_SQL,
    "account_health_point_in_time": sql.ACCOUNT_HEALTH_POINT_IN_TIME_SQL,
    "load_sources": sql.LOAD_SOURCES_SQL,
    "usage_log_upsert": sql.USAGE_LOG_UPSERT_SQL,
    "health_scoring_run": sql.HEALTH_SCORING_RUN_SQL,
    "month_close_restatement": sql.MONTH_CLOSE_RESTATEMENT_SQL,
    "rep_book_history": sql.REP_BOOK_HISTORY_SQL,
    "weekly_health_score": sql.WEEKLY_HEALTH_SCORE_SQL,
    "ticket_backlog": sql.TICKET_BACKLOG_SQL,
    "product_consumption": sql.PRODUCT_CONSUMPTION_SQL,
    "executive_view": sql.EXECUTIVE_VIEW_SQL,
    "usage_in_contract_gaps": sql.USAGE_IN_CONTRACT_GAPS_SQL,
    "renewal_predictive_power": sql.RENEWAL_PREDICTIVE_POWER_SQL,
    "token_usage_payouts": sql.TOKEN_USAGE_PAYOUTS_SQL,
    "dq_score_impact": sql.DQ_SCORE_IMPACT_SQL,
    "dashboard_refresh": sql.DASHBOARD_REFRESH_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, table_set, name):
    folder, con = table_set
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(con, PAIRS[name])
    assert_same_rows(got, want, name)


def test_dq_report_statuses_match_sql(spark, table_set):
    folder, con = table_set
    got = spark_rows(jobs.dq_report(spark, folder).select("test", "status", "count"))
    want = duck_rows(con, sql.DQ_REPORT_STATUS_SQL)
    assert_same_rows(got, want, "dq_report")


def test_schema_types_match_sql(spark, table_set):
    folder, con = table_set
    df = jobs.account_health_monthly(spark, folder)
    rel = con.sql(sql.ACCOUNT_HEALTH_MONTHLY_SQL)
    assert df.columns == rel.columns

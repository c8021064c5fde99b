"""Physical plans of every job: no cartesian product or nested-loop join, no Python
evaluation outside the isolation forest, no window without a partition key over
input rows, and filters and column pruning pushed into the usage scan."""

from __future__ import annotations

import inspect
import re

import pytest

from acctpulse.plans import jobs
from compared import data_dir

# Jobs that write tables or run several actions; their stages are planned by the
# jobs below, which they are built from.
RUNS = {"load_sources", "data_quality_run", "health_scoring_run", "usage_log_upsert", "dashboard_refresh"}
# The isolation forest and the search for change points work in Python by design.
PYTHON_JOBS = {"isolation_forest_flags", "account_health_forest", "usage_change_points"}

JOB_NAMES = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in RUNS | PYTHON_JOBS
)

# Windows whose total spans a handful of already aggregated rows (five statuses).
SMALL_TOTAL_WINDOWS = {"status_distribution"}


def plan_of(spark, name: str) -> str:
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_cross_products_or_python(spark, name):
    plan = plan_of(spark, name)
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, f"{name} plans a {op}"
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan, f"{name} evaluates Python ({op})"
    if name not in SMALL_TOTAL_WINDOWS:
        partitions = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert all(p.strip() for p in partitions), f"{name} has a window without a partition key"


def test_usage_scan_is_pruned_and_filtered(spark):
    df = jobs.account_health_monthly(spark, data_dir("sf0.001"))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b for b in text.split("\n\n") if "Scan parquet" in b and "usage_logs.parquet" in b]
    assert blocks
    for b in blocks:
        assert "ReadSchema: struct<account_id:string,date:date,compute_credits_consumed:decimal(18,2)>" in b
        assert "GreaterThanOrEqual(date,2025-01-01)" in b
        assert "LessThanOrEqual(date,2025-12-31)" in b


@pytest.mark.parametrize(
    "name",
    ["account_health_monthly", "account_health_daily_trend", "account_health_point_in_time", "rep_health_monthly"],
)
def test_scores_read_usage_once(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*compute_credits_consumed", final)) == 1


def test_account_patterns_read_usage_before_the_joins(spark):
    assert "compute_credits_consumed" not in plan_of(spark, "account_patterns")


def test_purchased_months_are_joined_with_usage_not_aggregated_again(spark):
    assert "Union" not in plan_of(spark, "product_consumption")

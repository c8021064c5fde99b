"""The stored dashboard views: equal to the reports, complete, and replaced by each refresh."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from acctpulse.plans import jobs, runs
from acctpulse.sources import Sources
from compared import data_dir, spark_rows

MARCH = date(2025, 3, 1)


def test_stored_views_equal_the_reports(spark, tmp_path):
    folder = data_dir("sf0.001")
    counts = runs.dashboard_refresh(Sources(spark, folder), str(tmp_path / "first")).collect()
    assert len(counts) == 36
    figures = {(r.view, r.month): tuple(r)[3:] for r in counts}
    assert all(figures["accounts", month] == figures["portfolio", month] for _, month in figures)
    reports = {
        "accounts": jobs.account_detail(spark, folder, MARCH, limit=None),
        "reps": jobs.rep_leaderboard(spark, folder, MARCH),
        "portfolio": jobs.portfolio_by_status(spark, folder, MARCH),
    }
    for view, report in reports.items():
        stored = runs.dashboard_view(spark, view, MARCH)
        assert stored.columns == report.columns
        assert spark_rows(stored) == spark_rows(report)

    # A refresh that stops part-way leaves the earlier views; a whole one replaces them all.
    broken = Sources(spark, folder)
    broken.override("csm_reps", broken["csm_reps"].withColumn("name", F.raise_error(F.lit("gone")).cast("string")))
    with pytest.raises(Exception, match="gone"):
        runs.dashboard_refresh(broken, str(tmp_path / "second"))
    assert spark_rows(runs.dashboard_view(spark, "accounts", MARCH)) == spark_rows(reports["accounts"])
    nothing = Sources(spark, folder)
    nothing.override("contracts", nothing["contracts"].where("false"))
    empty = runs.dashboard_refresh(nothing, str(tmp_path / "third")).collect()
    assert len(empty) == 36 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in empty)
    assert all(runs.dashboard_view(spark, view, MARCH).isEmpty() for view in reports)

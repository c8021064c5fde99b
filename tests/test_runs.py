"""End-to-end runs on small hand-built source folders: the quality gate, the
quarantine and JSON report, publishing, and source round trips through CSV."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import frames as fr
from acctpulse.operators import quality
from acctpulse.plans import data_quality_run, health_scoring_run, jobs
from acctpulse.plans.runs import DataQualityError, load_sources
from acctpulse.sources import SCHEMAS, SOURCE_NAMES, Sources, export_csv, publish_table, read_csv_source

RUN_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def write_sources(spark, usage_rows, extra_accounts=(), null_account=False) -> str:
    root = tempfile.mkdtemp(prefix="acctpulse-test-sources-")
    ids = ["A", "B", *extra_accounts]
    tables = {
        "csm_reps": fr.frame(spark, "csm_reps", [("CSM_1", "Rep One", "EMEA", "Enterprise")]),
        "accounts": fr.frame(
            spark,
            "accounts",
            [(i, f"Company {i}", "Software", "CSM_1") for i in ids] + ([(None, "No id", "Retail", "CSM_1")] if null_account else []),
        ),
        "contracts": fr.contracts(
            spark,
            [("C_A", "A", "2025-01-01", "2025-12-31", 120000, 1000), ("C_B", "B", "2025-01-01", "2025-12-31", 60000, 500)],
        ),
        "usage_logs": fr.usage(spark, usage_rows),
        "health_snapshots": fr.health(spark, [("Green", "A", "2025-03-03", 10), ("Yellow", "B", "2025-03-03", 5)]),
    }
    for name in SOURCE_NAMES:
        df = tables.get(name, fr.empty(spark, name))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


CLEAN_USAGE = [("L1", "A", "2025-03-03", 30), ("L2", "B", "2025-03-04", 20), ("L3", "A", "2025-04-01", 10)]


def test_clean_sources_pass_the_gate_and_publish_scores(spark):
    root = write_sources(spark, CLEAN_USAGE)
    out = tempfile.mkdtemp(prefix="acctpulse-test-publish-")
    ahm = health_scoring_run(Sources(spark, root), os.path.join(out, "tables"), export_dir=os.path.join(out, "exports"))
    assert ahm.count() == 24
    assert sorted(os.listdir(os.path.join(out, "tables"))) == [
        "account_health_monthly",
        "active_contracts",
        "dimension_scores",
        "engagement_trend",
        "monthly_consumption",
        "rep_health_monthly",
    ]
    parts = [p for p in os.listdir(os.path.join(out, "tables", "account_health_monthly")) if p.startswith("month=")]
    assert len(parts) == 12
    csv = spark.read.option("header", True).csv(os.path.join(out, "exports", "rep_health_monthly_csv"))
    assert csv.count() == 12


def test_failed_gate_raises_and_names_the_checks_unless_overridden(spark):
    root = write_sources(spark, CLEAN_USAGE + [("L9", "A", "2025-05-05", -4)])
    out = tempfile.mkdtemp(prefix="acctpulse-test-publish-")
    with pytest.raises(DataQualityError, match="negative_consumption_check"):
        health_scoring_run(Sources(spark, root), os.path.join(out, "tables"))
    assert not os.path.exists(os.path.join(out, "tables"))
    ahm = health_scoring_run(Sources(spark, root), os.path.join(out, "tables"), override=True)
    assert ahm.count() == 24


def test_quarantine_keeps_every_offending_row_and_the_report_is_nested_json(spark):
    usage = CLEAN_USAGE + [
        ("G1", "GHOST_1", "2025-02-02", 1),
        ("U1", "UNKNOWN_7", "2025-02-02", 1),
        ("N1", None, "2025-02-03", 1),
        ("F1", "A", "2026-03-01", 1),
    ]
    root = write_sources(spark, usage, null_account=True)
    out = tempfile.mkdtemp(prefix="acctpulse-test-quality-")
    outcome = data_quality_run(Sources(spark, root), out, RUN_AT)
    assert outcome.gate["safe"] is False
    status = {r["test"]: r["status"] for r in outcome.report.collect()}
    assert status["orphaned_usage_check"] == "FAIL"
    assert status["future_usage_check"] == "FLAGGED"
    assert status["null_account_id_check"] == "FAIL"

    q = spark.read.option("header", True).csv(outcome.quarantine_path)
    by_test = {r["dq_test"]: r["n"] for r in q.groupBy("dq_test").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Both orphans stay, the tolerated one included; both NULL ids are stored.
    assert by_test[quality.ORPHANS] == 2
    assert by_test[quality.NULL_KEYS] == 2
    assert by_test[quality.FUTURE] == 1
    # The two orphans have no contract, the NULL-id row neither.
    assert by_test[quality.OUTSIDE] == 3

    (line,) = [l for f in os.listdir(outcome.report_path) if f.endswith(".json") for l in open(os.path.join(outcome.report_path, f))]
    report = json.loads(line)
    assert report["run_timestamp"].startswith("2026-01-02T03:04:05")
    assert [t["test"] for t in report["tests"]] == list(quality.CHECK_ORDER)
    assert sum(report["summary"].values()) == 6


def test_sources_round_trip_through_csv_and_published_tables(spark):
    root = write_sources(spark, CLEAN_USAGE + [("N1", None, "2025-02-03", 1.25)])
    src = Sources(spark, root)
    out = tempfile.mkdtemp(prefix="acctpulse-test-csv-")
    for name in ("usage_logs", "contracts", "health_snapshots"):
        path = export_csv(src[name], os.path.join(out, name))
        back = read_csv_source(spark, path, name)
        assert back.schema == SCHEMAS[name]
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src[name].collect()), key=repr)

    counts = {r["table_name"]: r["row_count"] for r in load_sources(spark, root, os.path.join(out, "published")).collect()}
    assert counts["usage_logs"] == 4
    assert counts["accounts"] == 2
    assert set(counts) == set(SOURCE_NAMES)


def test_tables_are_read_by_name_and_earlier_results_stay(spark):
    small, large = write_sources(spark, CLEAN_USAGE[:1]), write_sources(spark, CLEAN_USAGE)
    first = jobs.load_sources(spark, small)
    assert spark.table("usage_logs").count() == 1
    jobs.load_sources(spark, large)
    assert spark.table("usage_logs").count() == 3
    assert {r["table_name"]: r["row_count"] for r in first.collect()}["usage_logs"] == 1

    jobs.health_scoring_run(spark, large)
    assert spark.table("account_health_monthly").count() == 24


def test_csv_with_a_malformed_date_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="acctpulse-test-badcsv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        # A made-up export with an impossible date in the second row.
        f.write("log_id,account_id,date,compute_credits_consumed,ingested_at\n")
        f.write("L1,A,2025-01-02,1.00,2025-01-02T00:00:00Z\n")
        f.write("L2,A,2025-13-45,1.00,2025-01-02T00:00:00Z\n")
    with pytest.raises(Exception):
        read_csv_source(spark, folder, "usage_logs").collect()


def test_publish_replaces_earlier_output(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="acctpulse-test-pub-"), "t")
    publish_table(spark.range(10), "t", path=path)
    publish_table(spark.range(3), "t", path=path)
    assert spark.read.parquet(path).count() == 3

"""Properties of the outputs over the regular and the odd table sets: bounded
scores, unique keys, ARR that adds up, usage that is either kept or counted as
excluded, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acctpulse.plans import ScoreChain, jobs
from acctpulse.sources import Sources
from compared import data_dir, spark_rows

SCORES = ["health_score", "consumption_score", "deployment_score", "stability_score", "expansion_score", "trend_score"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_scores_stay_within_0_and_100_for_non_negative_usage(spark):
    ahm = jobs.account_health_monthly(spark, data_dir("sf0.01"))
    row = ahm.agg(*[F.min(c).alias(f"min_{c}") for c in SCORES], *[F.max(c).alias(f"max_{c}") for c in SCORES]).first()
    for c in SCORES:
        assert 0.0 <= row[f"min_{c}"] <= row[f"max_{c}"] <= 100.0, c


@pytest.mark.parametrize(
    "name, keys",
    [
        ("account_health_monthly", ["account_id", "month"]),
        ("rep_health_monthly", ["csm_id", "month"]),
        ("active_contracts", ["account_id", "month_start"]),
        ("monthly_consumption", ["account_id", "month_start"]),
        ("engagement_trend", ["account_id"]),
        ("account_patterns", ["account_id"]),
    ],
)
def test_outputs_are_unique_on_their_keys(spark, folder, name, keys):
    df = getattr(jobs, name)(spark, folder)
    assert df.count() == df.select(*keys).distinct().count()
    assert df.where(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0


def test_rep_arr_adds_up_to_account_arr(spark, folder):
    ch = ScoreChain(Sources(spark, folder))
    reps = ch.src["csm_reps"].select(F.col("csm_id").alias("rep_id")).distinct()
    arr = ch.active_contracts.select("account_id", F.col("month_start").alias("month"), "current_arr")
    accounts = (
        ch.account_health_monthly.join(reps, "rep_id", "left_semi")
        .join(arr, ["account_id", "month"])
        .groupBy("rep_id", "month")
        .agg(F.sum("current_arr").alias("arr"))
    )
    want = {(r["rep_id"], r["month"]): r["arr"] for r in accounts.collect()}
    got = {(r["csm_id"], r["month"]): r["total_arr"] for r in ch.rep_health_monthly.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v.quantize(Decimal("1"), rounding="ROUND_HALF_UP")


def test_kept_plus_excluded_usage_is_all_usage(spark, folder):
    kept = jobs.clean_usage(spark, folder).count()
    counts = jobs.excluded_usage_counts(spark, folder).first()
    assert kept + counts["dropped_rows"] == counts["total_rows"]
    assert counts["total_rows"] == Sources(spark, folder)["usage_logs"].count()


def test_repartitioned_input_gives_the_same_scores(spark, folder):
    plain = spark_rows(jobs.account_health_monthly(spark, folder))
    src = Sources(spark, folder)
    for t in ("usage_logs", "contracts", "health_snapshots", "accounts"):
        src.override(t, src[t].repartition(13))
    shuffled = spark_rows(ScoreChain(src).account_health_monthly)
    assert shuffled == plain

"""Boundary cases of the score on small hand-built tables.

Every expected value is worked out by hand from the scoring rules in the README.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import frames as fr
from acctpulse import HealthConfig
from acctpulse.operators import quality, scoring, staging
from acctpulse.plans import ScoreChain
from acctpulse.sources import Sources

CFG = HealthConfig()


def chain(spark, **tables) -> ScoreChain:
    src = Sources(spark, "unused")
    defaults = {
        "accounts": fr.accounts(spark, ["A"]),
        "contracts": fr.empty(spark, "contracts"),
        "usage_logs": fr.empty(spark, "usage_logs"),
        "health_snapshots": fr.empty(spark, "health_snapshots"),
        "csm_reps": fr.frame(spark, "csm_reps", [("CSM_1", "Rep One", "EMEA", "Enterprise")]),
    }
    defaults.update(tables)
    for name, df in defaults.items():
        src.override(name, df)
    return ScoreChain(src, CFG)


def year_contract(account="A", arr=120000, credits=1000, cid=None, start="2025-01-01", end="2025-12-31"):
    return (cid or f"C_{account}", account, start, end, arr, credits)


def daily_rows(account, month: int, days: int, credits=10, prefix="L"):
    return [(f"{prefix}{account}{month}_{d}", account, f"2025-{month:02d}-{d:02d}", credits) for d in range(1, days + 1)]


# -- staging ---------------------------------------------------------------------


def test_contract_months_cover_each_touched_month_and_skip_other_years(spark):
    c = fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-31", "2025-02-01", 1000, 10),
            ("C2", "A", "2024-02-01", "2024-11-30", 1000, 10),
        ],
    )
    got = staging.contract_months(c, CFG).select("contract_id", "month_start").collect()
    assert sorted((r[0], r[1]) for r in got) == [("C1", date(2025, 1, 1)), ("C1", date(2025, 2, 1))]


def test_active_contracts_sum_arr_and_keep_largest_commit(spark):
    c = fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-01", "2025-12-31", 120000, 1000),
            ("C2", "A", "2025-01-01", "2025-12-31", 180000, 1500),
        ],
    )
    row = chain(spark, contracts=c).active_contracts.where("month_start = date'2025-03-01'").collect()
    assert len(row) == 1
    r = row[0]
    assert r["committed_monthly_credits"] == 1500
    assert r["original_arr"] == Decimal("120000.00")
    assert r["current_arr"] == Decimal("300000.00")
    assert r["has_expansion"] is True


def test_active_days_count_days_with_rows_including_zero_credit_rows(spark):
    u = fr.usage(
        spark,
        [
            ("L1", "A", "2025-03-04", 5),
            ("L2", "A", "2025-03-04", 7),
            ("L3", "A", "2025-03-09", 0),
        ],
    )
    rows = chain(spark, usage_logs=u).monthly_consumption.collect()
    assert [(r["month_start"], r["active_days"], r["actual_credits_consumed"]) for r in rows] == [
        (date(2025, 3, 1), 2, Decimal("12.00"))
    ]


def test_unknown_null_and_out_of_period_usage_is_not_scored(spark):
    u = fr.usage(
        spark,
        [
            ("L1", "A", "2025-03-04", 5),
            ("L2", "GHOST_1", "2025-03-04", 7),
            ("L3", None, "2025-03-05", 7),
            ("L4", "A", "2026-02-01", 9),
            ("L5", "A", "2024-12-31", 9),
        ],
    )
    rows = chain(spark, usage_logs=u).monthly_consumption.collect()
    assert [(r["account_id"], r["actual_credits_consumed"]) for r in rows] == [("A", Decimal("5.00"))]


# -- trend -----------------------------------------------------------------------


def monthly_usage(spark, account: str, totals: list[float]):
    rows = [(f"L{account}{i}", account, f"2025-{i + 1:02d}-10", t) for i, t in enumerate(totals)]
    return fr.usage(spark, rows)


@pytest.mark.parametrize(
    "totals, band",
    [
        ([100, 110, 120], 100.0),
        ([100, 100, 100], 50.0),
        ([120, 110, 100], 25.0),
        ([100], 0.0),
    ],
)
def test_trend_band_from_monthly_totals(spark, totals, band):
    ch = chain(spark, usage_logs=monthly_usage(spark, "A", totals))
    (row,) = ch.trend_band.collect()
    assert row["raw_trend_score"] == band


def test_flat_series_has_exactly_zero_slope(spark):
    # Six rows, two per month, 100 credits a month.
    u = fr.usage(spark, [(f"L{i}", "A", f"2025-0{1 + i % 3}-1{i}", 50) for i in range(6)])
    ch = chain(spark, usage_logs=u)
    (row,) = ch.monthly_trend.collect()
    assert row["slope_per_month"] == 0.0
    (band,) = ch.trend_band.collect()
    assert band["raw_trend_score"] == 50.0


@pytest.mark.parametrize("first, rest, flagged", [(70, 30, False), (71, 29, True)])
def test_spike_rule_at_the_seventy_percent_boundary(spark, first, rest, flagged):
    u = fr.usage(spark, [("L1", "A", "2025-01-05", first), ("L2", "A", "2025-02-05", rest)])
    (row,) = chain(spark, usage_logs=u).spike_drop_flag.collect()
    assert row["anomaly_flag"] is flagged


def test_spike_flag_halves_the_trend_score(spark):
    u = fr.usage(spark, [("L1", "A", "2025-01-05", 90), ("L2", "A", "2025-02-05", 5), ("L3", "A", "2025-03-05", 5)])
    (row,) = chain(spark, usage_logs=u).engagement_trend.collect()
    assert row["anomaly_flag"] is True
    assert row["trend_score"] == 0.0
    # Slope (40 - 100) / 11 over a mean of 70 is a ratio of -0.078: band 25, halved.
    u = fr.usage(spark, [("L1", "A", "2025-01-05", 100), ("L2", "A", "2025-12-05", 40)])
    (row,) = chain(spark, usage_logs=u).engagement_trend.collect()
    assert row["anomaly_flag"] is True
    assert row["trend_score"] == 12.5


def test_anomaly_features_of_two_months(spark):
    rows = [(f"L{i}", "A", f"2025-01-{i + 1:02d}", 18) for i in range(5)]
    rows += [(f"M{i}", "A", f"2025-02-{i + 1:02d}", 5) for i in range(2)]
    ch = chain(spark, usage_logs=fr.usage(spark, rows))
    (row,) = ch.anomaly_features.collect()
    assert row["variance"] == pytest.approx(1600.0)
    assert row["max_mean_ratio"] == pytest.approx(90 / 51)
    assert row["m1_share"] == pytest.approx(90 / 101)
    assert row["zero_months"] == 0


def test_anomaly_features_need_seven_rows(spark):
    rows = [(f"L{i}", "A", f"2025-01-{i + 1:02d}", 18) for i in range(6)]
    ch = chain(spark, usage_logs=fr.usage(spark, rows))
    assert ch.anomaly_features.count() == 0


# -- dimension scores ------------------------------------------------------------


@pytest.mark.parametrize(
    "used, score, overage",
    [
        (0, 0.0, False),
        (550, 50.0, False),
        (1000, 90.91, False),
        (1100, 100.0, False),
        (1200, 100.0, False),
        (1210, 85.0, True),
    ],
)
def test_consumption_score_across_the_cap_and_overage(spark, used, score, overage):
    c = fr.contracts(spark, [year_contract(credits=1000)])
    u = fr.usage(spark, [("L1", "A", "2025-05-03", used)])
    ch = chain(spark, contracts=c, usage_logs=u)
    (row,) = ch.dimension_scores.where("month_start = date'2025-05-01'").collect()
    assert row["consumption_score"] == score
    assert row["overage_flag"] is overage


def test_zero_commit_gives_null_ratio_and_zero_score(spark):
    c = fr.contracts(spark, [year_contract(credits=0)])
    u = fr.usage(spark, [("L1", "A", "2025-05-03", 10)])
    (row,) = chain(spark, contracts=c, usage_logs=u).dimension_scores.where(
        "month_start = date'2025-05-01'"
    ).collect()
    assert row["consumption_ratio"] is None
    assert row["overage_flag"] is None
    assert row["consumption_score"] == 0.0


def test_deployment_score_by_month_length(spark):
    c = fr.contracts(spark, [year_contract()])
    u = fr.usage(spark, daily_rows("A", 2, 14) + daily_rows("A", 1, 15))
    ch = chain(spark, contracts=c, usage_logs=u)
    got = {r["month_start"]: r["deployment_score"] for r in ch.dimension_scores.collect()}
    assert got[date(2025, 2, 1)] == 50.0
    assert got[date(2025, 1, 1)] == 48.39
    assert got[date(2025, 3, 1)] == 0.0


def test_stability_from_snapshot_colours(spark):
    c = fr.contracts(spark, [year_contract("A"), year_contract("B"), year_contract("C")])
    h = fr.health(
        spark,
        [
            ("Green", "A", "2025-04-01", 1),
            ("Yellow", "A", "2025-04-08", 1),
            ("Red", "A", "2025-04-15", 1),
            # An unrecognised label scores as the lowest colour.
            ("green", "B", "2025-04-01", 1),
        ],
    )
    ch = chain(spark, accounts=fr.accounts(spark, ["A", "B", "C"]), contracts=c, health_snapshots=h)
    got = {r["account_id"]: r["stability_score"] for r in ch.dimension_scores.where("month_start = date'2025-04-01'").collect()}
    assert got == {"A": 60.0, "B": 20.0, "C": 50.0}


def test_expansion_score_by_contract_count_and_zero_arr(spark):
    c = fr.contracts(
        spark,
        [
            year_contract("A", arr=100000),
            year_contract("B", arr=100000, cid="B1"),
            year_contract("B", arr=100000, cid="B2"),
            year_contract("Z", arr=0),
        ],
    )
    ch = chain(spark, accounts=fr.accounts(spark, ["A", "B", "Z"]), contracts=c)
    got = {r["account_id"]: r["expansion_score"] for r in ch.dimension_scores.where("month_start = date'2025-06-01'").collect()}
    assert got == {"A": 66.67, "B": 100.0, "Z": 66.67}


# -- composite and status --------------------------------------------------------


@pytest.mark.parametrize(
    "dims, score, status",
    [
        ((0.0, 0.0, 20.0, 66.67, 50.0), 21.5, "Churning"),
        ((0.0, 0.0, 50.0, 66.67, 50.0), 27.5, "Churning"),
        ((85.0, 100.0, 100.0, 66.67, 50.0), 83.75, "Healthy"),
        ((100.0, 79.98, 87.5, 66.67, 50.0), 80.0, "Monitor"),
        ((100.0, 100.0, 100.0, 100.0, 100.0), 100.0, "Healthy"),
        ((65.0, 65.0, 65.0, 65.0, 65.0), 65.0, "Monitor"),
        ((34.99, 34.99, 34.99, 34.99, 34.99), 34.99, "Churning"),
    ],
)
def test_composite_rounds_half_up_and_status_uses_the_unrounded_sum(spark, dims, score, status):
    df = spark.createDataFrame(
        [("A", date(2025, 1, 1), *dims)],
        "account_id string, month_start date, consumption_score double, deployment_score double, "
        "stability_score double, expansion_score double, trend_score double",
    )
    (row,) = scoring.health_status(df, CFG).collect()
    assert row["health_score"] == score
    assert row["health_status"] == status


def test_shelfware_account_scores_twenty_one_fifty(spark):
    c = fr.contracts(spark, [year_contract(arr=3000000, credits=25000)])
    h = fr.health(spark, [("Red", "A", "2025-07-02", 0)])
    ch = chain(spark, contracts=c, health_snapshots=h)
    (row,) = ch.account_health_monthly.where("month = date'2025-07-01'").collect()
    assert (row["health_score"], row["health_status"]) == (21.5, "Churning")
    (row,) = ch.account_health_monthly.where("month = date'2025-08-01'").collect()
    assert (row["health_score"], row["health_status"]) == (27.5, "Churning")


def test_unknown_account_contracts_are_not_scored(spark):
    c = fr.contracts(spark, [year_contract("A"), year_contract("GHOST_9")])
    ch = chain(spark, contracts=c)
    assert {r[0] for r in ch.account_health_monthly.select("account_id").distinct().collect()} == {"A"}
    assert ch.account_health_monthly.count() == 12


# -- rep rollup ------------------------------------------------------------------


def test_rep_score_is_arr_weighted(spark):
    month = date(2025, 1, 1)
    ahm = spark.createDataFrame(
        [("BIG", month, 20.0, "Churning", False, False, "CSM_1")]
        + [(f"S{i}", month, 90.0, "Healthy", False, False, "CSM_1") for i in range(20)],
        "account_id string, month date, health_score double, health_status string, "
        "overage_flag boolean, anomaly_flag boolean, rep_id string",
    )
    active = spark.createDataFrame(
        [("BIG", month, Decimal("10000000.00"))] + [(f"S{i}", month, Decimal("100000.00")) for i in range(20)],
        "account_id string, month_start date, current_arr decimal(18,2)",
    )
    (row,) = scoring.rep_weighted_score(ahm, active, CFG).collect()
    assert row["health_score"] == 31.67


def test_rep_score_is_null_when_arr_sums_to_zero(spark):
    month = date(2025, 1, 1)
    ahm = spark.createDataFrame(
        [("A", month, 50.0, "At Risk", False, False, "CSM_1")],
        "account_id string, month date, health_score double, health_status string, "
        "overage_flag boolean, anomaly_flag boolean, rep_id string",
    )
    active = spark.createDataFrame([("A", month, Decimal("0.00"))], "account_id string, month_start date, current_arr decimal(18,2)")
    (row,) = scoring.rep_weighted_score(ahm, active, CFG).collect()
    assert row["health_score"] is None


# -- quality checks --------------------------------------------------------------


def stepped_contracts(spark):
    return fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-01", "2025-12-31", 100, 10),
            ("C2", "A", "2025-04-01", "2025-12-31", 200, 10),
            ("C3", "A", "2025-07-01", "2025-12-31", 150, 10),
        ],
    )


def test_overlap_check_returns_the_smaller_later_contract(spark):
    got = quality.dq_overlapping_contracts(stepped_contracts(spark), CFG).collect()
    assert [(r["contract_id"], r["prior_contract_arr"]) for r in got] == [("C3", Decimal("200.00"))]


def test_expansion_legitimacy_passes_an_account_that_grew(spark):
    assert quality.dq_expansion_legitimacy(stepped_contracts(spark), CFG).count() == 0
    shrinking = fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-01", "2025-12-31", 300, 10),
            ("C2", "A", "2025-04-01", "2025-12-31", 200, 10),
        ],
    )
    assert sorted(r[0] for r in quality.dq_expansion_legitimacy(shrinking, CFG).select("contract_id").collect()) == [
        "C1",
        "C2",
    ]


def test_usage_in_a_gap_between_contracts_is_not_outside(spark):
    c = fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-01", "2025-03-31", 100, 10),
            ("C2", "A", "2025-06-01", "2025-12-31", 100, 10),
        ],
    )
    u = fr.usage(
        spark,
        [
            ("L1", "A", "2025-04-15", 5),
            ("L2", "B", "2025-04-15", 5),
            ("L3", None, "2025-04-15", 5),
        ],
    )
    got = quality.dq_usage_outside_contract(u, c, CFG).select("log_id", "failure_reason").collect()
    assert sorted((r[0], r[1]) for r in got) == [("L2", "no contract"), ("L3", "no contract")]


@pytest.mark.parametrize("n, status", [(0, "PASS"), (200, "FLAGGED"), (201, "FAIL")])
def test_future_usage_severity_at_the_tolerance(spark, n, status):
    rows = [("L0", "A", "2025-06-01", 5)] + [(f"F{i}", "A", "2026-03-01", 5) for i in range(n)]
    c = fr.contracts(spark, [year_contract()])
    report = quality.dq_report(
        fr.usage(spark, rows), fr.accounts(spark, ["A"]), c, fr.empty(spark, "health_snapshots"), CFG
    )
    (row,) = report.where(F.col("test") == "future_usage_check").collect()
    assert (row["status"], row["count"]) == (status, n)


def test_orphans_are_flagged_only_when_all_are_tolerated(spark):
    c = fr.contracts(spark, [year_contract()])
    acc = fr.accounts(spark, ["A"])
    health = fr.empty(spark, "health_snapshots")

    def status(rows):
        report = quality.dq_report(fr.usage(spark, rows), acc, c, health, CFG)
        (row,) = report.where(F.col("test") == "orphaned_usage_check").collect()
        return row["status"], row["count"]

    assert status([("L1", "A", "2025-02-01", 1)]) == ("PASS", 0)
    assert status([("L1", "GHOST_1", "2025-02-01", 1), ("L2", "GHOST_2", "2026-02-01", 1)]) == ("FLAGGED", 2)
    assert status([("L1", "GHOST_1", "2025-02-01", 1), ("L2", "UNKNOWN_2", "2025-02-01", 1)]) == ("FAIL", 1)


# -- documented decisions where the sources disagree -------------------------------


def scored_chain(spark, cfg, usage_rows, accounts=("A",), **tables):
    c = fr.contracts(spark, [year_contract(a, cid=f"C_{a}") for a in accounts])
    src = Sources(spark, "unused")
    base = {
        "accounts": fr.accounts(spark, list(accounts)),
        "contracts": c,
        "usage_logs": fr.usage(spark, usage_rows),
        "health_snapshots": fr.empty(spark, "health_snapshots"),
        "csm_reps": fr.frame(spark, "csm_reps", [("CSM_1", "Rep One", "EMEA", "Enterprise")]),
    }
    base.update(tables)
    for name, df in base.items():
        src.override(name, df)
    return ScoreChain(src, cfg)


@pytest.mark.parametrize("method", ["monthly", "daily", "trailing"])
def test_no_usage_at_all_gives_a_trend_of_fifty_for_every_method(spark, method):
    ch = scored_chain(spark, CFG.with_(trend_method=method), [], accounts=("A",))
    got = {r["trend_score"] for r in ch.account_health_monthly.collect()}
    assert got == {50.0}


def test_daily_trend_under_seven_rows_is_flat(spark):
    rows = [(f"L{i}", "A", f"2025-0{i + 1}-01", 10 * (i + 1)) for i in range(6)]
    ch = scored_chain(spark, CFG.with_(trend_method="daily"), rows)
    (row,) = ch.daily_trend.collect()
    assert row["slope_per_day"] == 0.0
    assert {r["trend_score"] for r in ch.account_health_monthly.collect()} == {50.0}


def test_sparse_accounts_get_no_forest_flag_and_no_penalty(spark):
    # 30 regular accounts with a year of steady usage, one with only three rows.
    ids = [f"R{i:02d}" for i in range(30)] + ["SPARSE"]
    rows = [(f"L{a}{m}", a, f"2025-{m:02d}-05", 100 + (i % 7)) for i, a in enumerate(ids[:-1]) for m in range(1, 13)]
    rows += [("S1", "SPARSE", "2025-01-05", 10), ("S2", "SPARSE", "2025-06-05", 20), ("S3", "SPARSE", "2025-12-05", 40)]
    ch = scored_chain(spark, CFG.with_(anomaly_method="forest", n_trees=10), rows, accounts=ids)
    got = ch.account_health_monthly.where("account_id = 'SPARSE'").select("anomaly_flag", "trend_score").distinct().collect()
    assert [(r["anomaly_flag"], r["trend_score"]) for r in got] == [(False, 100.0)]


def test_unknown_rep_is_left_out_of_the_rollup(spark):
    acc = fr.frame(spark, "accounts", [("A", "Company A", "Software", "CSM_1"), ("B", "Company B", "Software", "CSM_404")])
    c = fr.contracts(spark, [year_contract("A"), year_contract("B")])
    ch = chain(spark, accounts=acc, contracts=c)
    reps = ch.rep_health_monthly.select("csm_id", "total_accounts").distinct().collect()
    assert [(r["csm_id"], r["total_accounts"]) for r in reps] == [("CSM_1", 1)]
    assert ch.account_health_monthly.where("account_id = 'B'").count() == 12


def test_two_contracts_starting_on_the_first_day_pass_one_overlap_form_and_fail_the_other(spark):
    c = fr.contracts(
        spark,
        [
            ("C1", "A", "2025-01-01", "2025-12-31", 100, 10),
            ("C2", "A", "2025-01-01", "2025-12-31", 200, 10),
        ],
    )
    assert quality.dq_overlapping_contracts(c, CFG).count() == 0
    assert quality.dq_expansion_legitimacy(c, CFG).count() == 2


def test_null_ids_are_reported_as_null_keys_not_orphans(spark):
    u = fr.usage(spark, [("N1", None, "2025-03-01", 1), ("G1", "GHOST_1", "2025-03-01", 1)])
    acc = fr.accounts(spark, ["A"])
    orphans = [r["log_id"] for r in quality.dq_orphaned_usage(u, acc, CFG).collect()]
    assert orphans == ["G1"]
    nulls = quality.dq_null_keys(u, acc, fr.empty(spark, "contracts"), fr.empty(spark, "health_snapshots")).collect()
    assert [(r["source_table"], r["log_id"]) for r in nulls] == [("usage_logs", "N1")]


def test_portfolio_score_is_the_mean_over_all_accounts(spark):
    from acctpulse.operators import reports

    month = date(2025, 12, 1)
    ahm = spark.createDataFrame(
        [
            ("A", month, 90.0, "Healthy"),
            ("B", month, 70.0, "Monitor"),
            ("C", month, 55.0, "At Risk"),
            ("D", month, 20.0, "Churning"),
            ("E", month, 21.0, "Churning"),
        ],
        "account_id string, month date, health_score double, health_status string",
    )
    (row,) = reports.portfolio_kpis(ahm, month, CFG).collect()
    assert row["total_accounts"] == 5
    assert row["portfolio_score"] == 51.2
    assert row["accounts_below_65"] == 3
    assert row["churning_accounts"] == 2


def test_one_whole_period_trend_serves_every_month(spark):
    rows = [(f"L{m}", "A", f"2025-{m:02d}-03", 10 * m) for m in range(1, 13)]
    ch = scored_chain(spark, CFG, rows)
    assert {r["trend_score"] for r in ch.account_health_monthly.collect()} == {100.0}
    # The point-in-time form sees only the usage up to each month end: in January a
    # single day gives no slope, which bands to 0.
    pit = scored_chain(spark, CFG.with_(trend_method="trailing"), rows)
    got = {r["month"].month: r["trend_score"] for r in pit.account_health_monthly.collect()}
    assert got == {1: 0.0, **{m: 100.0 for m in range(2, 13)}}


def test_row_level_slope_of_a_very_large_account_does_not_overflow(spark):
    from acctpulse.functions import regression_slope

    # Sums of a flat fit over 3e11 rows spread evenly over a year, one credit each:
    # n * Sxx is about 1e28, beyond the 64-bit range.
    n = 300_000_000_000
    per_day = n // 365
    sx = sum(per_day * d for d in range(365))
    sxx = sum(per_day * d * d for d in range(365))
    df = spark.createDataFrame(
        [(per_day * 365, sx, sxx, Decimal(per_day * 365), Decimal(sx))],
        "n long, sx long, sxx long, sy decimal(30,2), sxy decimal(30,2)",
    )
    (row,) = df.select(regression_slope("n", "sx", "sy", "sxy", "sxx").alias("s")).collect()
    assert row["s"] == 0.0


def test_score_drivers_rank_the_weighted_shortfalls(spark):
    from acctpulse.operators import extensions

    month = date(2025, 6, 1)
    ahm = spark.createDataFrame(
        [
            ("A", month, 80.0, "Monitor", 100.0, 79.98, 87.5, 66.67, 50.0),
            ("T", month, 50.0, "At Risk", 50.0, 50.0, 50.0, 50.0, 50.0),
            ("H", month, 95.0, "Healthy", 100.0, 100.0, 100.0, 66.67, 100.0),
        ],
        "account_id string, month date, health_score double, health_status string, consumption_score double, "
        "deployment_score double, stability_score double, expansion_score double, trend_score double",
    )
    rows = extensions.account_score_drivers(ahm, CFG).orderBy("account_id", "rank").collect()
    a = [(r["rank"], r["dimension"], r["points_short"]) for r in rows if r["account_id"] == "A"]
    assert a == [
        (1, "trend", 7.5),
        (2, "deployment", 5.01),
        (3, "expansion", 5.0),
        (4, "stability", 2.5),
        (5, "consumption", 0.0),
    ]
    t = [r["dimension"] for r in rows if r["account_id"] == "T"]
    assert t == ["consumption", "deployment", "stability", "expansion", "trend"]
    assert not [r for r in rows if r["account_id"] == "H"]

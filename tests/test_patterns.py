"""Usage patterns, reconciliation and outcome reports on small tables.

Every expected value is worked out by hand from the rule it tests.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

import frames as fr
from acctpulse.config import HealthConfig
from acctpulse.operators import extensions, profiling, staging, trend


def by_key(df, key="account_id"):
    return {r[key]: r for r in df.collect()}


def test_shelfware_is_no_usage_or_a_zero_total_and_high_value_is_above_the_median(spark):
    usage = fr.usage(
        spark,
        [
            ("1", "USED", "2025-03-01", 5),
            ("2", "REFUNDED", "2025-03-01", 5),
            ("3", "REFUNDED", "2025-03-02", -5),
            ("4", "LATE", "2026-01-01", 5),
        ],
    )
    contracts = fr.contracts(
        spark,
        [
            ("c1", "USED", "2025-01-01", "2025-12-31", 100, 1),
            ("c2", "REFUNDED", "2025-01-01", "2025-12-31", 300, 1),
            ("c3", "LATE", "2024-01-01", "2024-12-31", 900, 1),
        ],
    )
    accounts = fr.accounts(spark, ["USED", "REFUNDED", "LATE", "IDLE"])
    got = by_key(profiling.detect_shelfware(accounts, profiling.period_usage(usage), contracts))
    assert {a: r["is_shelfware"] for a, r in got.items()} == {"USED": False, "REFUNDED": True, "LATE": True, "IDLE": True}
    # Contracts are worth 0, 0, 100 and 300 (one ended before the period), so the median is 50.
    assert {a for a, r in got.items() if r["high_value"]} == {"USED", "REFUNDED"}


def test_collapse_needs_more_than_fifty_times_the_second_month(spark):
    rows = [("1", "EQUAL", "2025-01-05", 50), ("2", "EQUAL", "2025-02-05", 1)]
    rows += [("3", "ABOVE", "2025-01-05", "50.01"), ("4", "ABOVE", "2025-02-05", 1)]
    rows += [("5", "STOPPED", "2025-01-31", "0.01"), ("6", "LATER", "2025-03-01", 9)]
    got = by_key(profiling.detect_usage_collapse(profiling.period_usage(fr.usage(spark, rows))))
    assert {a: r["collapsed"] for a, r in got.items()} == {"EQUAL": False, "ABOVE": True, "STOPPED": True, "LATER": False}
    assert got["LATER"]["month1_credits"] == got["LATER"]["month2_credits"] == Decimal("0.00")


def test_sustained_overage_compares_the_mean_of_all_months_with_the_largest_commitment(spark):
    contracts = fr.contracts(
        spark,
        [(f"{a}{n}", a, "2023-01-01", "2023-12-31", 1, n) for a in ("AT", "OVER") for n in (5, 10)],
    )
    # 1.2 x 10 credits x 12 months = 144 credits.
    usage = fr.usage(spark, [("1", "AT", "2025-06-01", 144), ("2", "OVER", "2025-06-01", 156), ("3", "NONE", "2025-06-01", 999)])
    (row,) = profiling.detect_sustained_overage(profiling.period_usage(usage), contracts).collect()
    assert tuple(row) == ("OVER", 13.0, 10)


def test_zero_usage_streak_counts_the_ends_of_the_period(spark):
    accounts = fr.accounts(spark, ["A", "NONE", "REFUND"])
    usage = fr.usage(
        spark, [("1", "A", "2025-01-10", 1), ("2", "A", "2025-01-20", 1), ("3", "A", "2025-06-01", 0), ("4", "REFUND", "2025-06-01", -1)]
    )
    got = by_key(trend.zero_usage_streak(staging.daily_usage(usage, accounts), accounts))
    assert {a: r["longest_zero_streak"] for a, r in got.items()} == {"A": 345, "NONE": 365, "REFUND": 365}


def test_daily_trend_fits_single_rows(spark):
    # Credits rise by 2 a day over seven days, across a month's end.
    days = ["2025-01-28", "2025-01-29", "2025-01-30", "2025-01-31", "2025-02-01", "2025-02-02", "2025-02-03"]
    accounts = fr.accounts(spark, ["A", "FEW"])
    rows = [(str(i), "A", day, 2 * i) for i, day in enumerate(days)] + [("x", "FEW", "2025-01-01", 3)]
    got = by_key(trend.daily_trend(staging.monthly_usage(fr.usage(spark, rows), accounts, row_sums=True)))
    assert tuple(got["A"]) == ("A", 7, pytest.approx(2.0), pytest.approx(6.0))
    assert tuple(got["FEW"]) == ("FEW", 1, 0.0, 3.0)


def test_reconciliation_compares_only_snapshot_dates(spark):
    health = fr.health(
        spark,
        [("Green", "A", "2025-01-01", 98), ("Green", "B", "2025-01-01", "98.01"), ("Red", "ZERO", "2025-01-01", 0), ("Red", "UNLOGGED", "2025-01-01", 1)],
    )
    usage = fr.usage(
        spark,
        [("1", "A", "2025-01-01", 60), ("2", "A", "2025-01-01", 40), ("3", "A", "2025-01-02", 500), ("4", "B", "2025-01-01", 100)],
    )
    got = by_key(extensions.reconcile_usage(health, usage))
    # A differs by exactly 2%, which is not under it.
    assert {a: r["passed"] for a, r in got.items()} == {"A": False, "B": True, "ZERO": True, "UNLOGGED": False}
    assert got["A"]["logged_credits"] == Decimal("100.00")
    assert got["UNLOGGED"]["diff_ratio"] is None


def test_inherited_book_takes_scores_from_the_month_of_the_handover_to_its_last_day(spark):
    handovers = fr.frame(spark, "handovers", [("R", date(2025, 1, 2)), ("NEW", date(2025, 1, 2))])
    # 180 days after 2 January is 1 July, so July still counts and August does not.
    scores = [("R", date(2025, 1, 1), 60.0), ("R", date(2025, 3, 1), None), ("R", date(2025, 7, 1), 72.5), ("R", date(2025, 8, 1), 10.0)]
    months = spark.createDataFrame(scores, "csm_id string, month date, health_score double")
    (row,) = extensions.inherited_book_delta(handovers, months).collect()
    assert tuple(row) == ("R", date(2025, 1, 2), date(2025, 1, 1), date(2025, 7, 1), 60.0, 72.5, 12.5)


def test_renewal_precision_looks_at_the_score_ninety_days_before(spark):
    # Ninety days before 1 May is 31 January.
    renewals = fr.frame(
        spark,
        "renewals",
        [("YES", date(2025, 5, 1), True), ("NO", date(2025, 5, 1), False), ("OPEN", date(2025, 5, 1), None), ("LOW", date(2025, 5, 1), True)],
    )
    scores = [(a, date(2025, 1, 1), 80.0) for a in ("YES", "NO", "OPEN")] + [("LOW", date(2025, 1, 1), 79.99), ("LOW", date(2025, 2, 1), 99.0)]
    scored = spark.createDataFrame(scores, "account_id string, month date, health_score double")
    (row,) = extensions.renewal_precision(renewals, scored).collect()
    assert tuple(row) == (2, 1, 0.5, False)
    (none,) = extensions.renewal_precision(renewals.limit(0), scored).collect()
    assert tuple(none) == (0, 0, None, None)


def test_reconciliation_aggregates_days_once_without_joins(spark):
    health = fr.health(spark, [("Green", "A", "2025-01-01", 5), ("Green", "A", "2025-01-01", 6), ("Red", "A", "2025-02-01", 1)])
    usage = fr.usage(spark, [("1", "A", "2025-01-01", 11), ("2", "A", "2025-02-02", 4)])
    got = extensions.reconcile_usage(health, usage)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.month_start.month, r.snapshot_credits, r.logged_credits) for r in got.collect()) == [(1, 11, 11), (2, 1, 0)]


@pytest.mark.parametrize("days", [10, 45, 120, 400])
def test_trailing_trend_adds_up_spans_of_days(spark, days):
    cfg = HealthConfig(trailing_days=days)
    first = date(2025, 1, 1)
    used = [i for i in range(365) if i % 7 not in (2, 5)]
    credits = {i: i * i % 101 - 3 for i in used}
    rows = [(f"{i}{part}", "A", (first + timedelta(i)).isoformat(), value) for i in used for part, value in (("a", credits[i] - 1), ("b", 1))]
    spans = staging.span_usage(fr.usage(spark, rows), fr.accounts(spark, "A"), cfg)
    assert spans.count() < 30
    got = {r.month_start.month: r for r in trend.trailing_trend(spans, cfg).collect()}
    assert len(got) == 12
    for month, r in got.items():
        end = (date(2025 + month // 12, month % 12 + 1, 1) - first).days
        x = [i for i in used if end - days <= i < end]
        y = [credits[i] for i in x]
        assert r.n_days == len(x)
        assert r.avg_daily == pytest.approx(sum(y) / len(y))
        assert r.slope_per_day == pytest.approx(np.polyfit(x, y, 1)[0])

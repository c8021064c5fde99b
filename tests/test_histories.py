"""Hand-worked cases of the dated histories, and the refitted weights by their optimum."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from acctpulse.config import DEFAULT
from acctpulse.operators import books, calibration, monthly_books, reports, restatement, staging, weekly
from frames import accounts, contracts, d, frame, health, money, usage

SCORES = "account_id string, month date, health_score double, current_arr decimal(18,2), rep_id string, health_status string"


def scores(spark, rows):
    """rows: (account_id, month, score, arr[, rep_id, status])"""
    return spark.createDataFrame([(a, d(m), s, money(arr), *(rest or (None, None))) for a, m, s, arr, *rest in rows], SCORES)


def test_late_and_corrected_usage_restates_a_closed_month(spark):
    deliveries = [
        ("a", "A", "2025-03-05", 10, "2025-03-06T00:00:00"),
        ("b", "A", "2025-03-05", 4, "2025-04-20T00:00:00"),  # late
        ("c", "A", "2025-04-01", 7, "2025-04-02T00:00:00"),
        ("c", "A", "2025-05-02", 7, "2025-06-10T00:00:00"),  # moved to May after both months closed
        ("d", "B", "2025-03-31", 5, "2025-04-02T23:59:59"),  # in time
        ("e", "C", "2025-03-31", 5, "2025-04-03T00:00:00"),  # at the close: late
        ("f", "B", "2025-02-01", 1, "2025-02-01T00:00:00"),
        ("f", "B", "2025-02-01", 2, "2025-03-02T00:00:00"),  # corrected in time
    ]
    active = staging.active_contracts(
        staging.contract_months(contracts(spark, [(f"k{a}", a, "2025-01-01", "2025-12-31", 100, 20) for a in "ABC"]))
    )
    for rows in (deliveries, deliveries * 2):
        got = restatement.month_close_restatement(usage(spark, rows), accounts(spark, "AB"), active).collect()
        found = {(r.account_id, r.month.month): (r.closed_credits, r.current_credits, r.closed_active_days, r.current_active_days) for r in got}
        assert found == {("A", 3): (10, 14, 1, 1), ("A", 4): (7, 0, 1, 0), ("A", 5): (0, 7, 0, 1)}
    march = next(r for r in got if r.month.month == 3)
    assert (march.closed_consumption_score, march.current_consumption_score) == (45.45, 63.64)


def test_score_change_is_split_into_kept_accounts_and_the_book(spark):
    owners = frame(spark, "account_assignments", [
        ("A", "R1", d("2024-06-01")), ("B", "R1", d("2024-06-01")), ("B", "R1", d("2024-06-01")),
        ("B", "R2", d("2025-02-28")), ("C", "R2", d("2025-01-15")), ("C", None, d("2025-03-10")),
    ])
    table = scores(spark, [("A", "2025-01-01", 60.0, 1), ("A", "2025-02-01", 70.0, 1), ("B", "2025-01-01", 90.0, 3), ("B", "2025-02-01", 90.0, 1)])
    got = {(r.csm_id, r.month.month): tuple(r)[2:] for r in books.rep_book_history(owners, table).collect()}
    assert got["R1", 1] == (2, 0, 0, 82.5, None, None, None)
    assert got["R1", 2] == (1, 0, 1, 70.0, -12.5, 10.0, -22.5)
    assert got["R2", 1] == (1, 1, 0, None, None, None, None)
    assert got["R2", 2] == (2, 1, 0, 90.0, None, None, None)
    assert got["R2", 3][:3] == (1, 0, 1)
    assert ("R1", 12) in got and len(got) == 24


def test_open_tickets_follow_opening_and_closing(spark):
    tickets = frame(spark, "tickets", [(t, a, p, None) for t, a, p in [("1", "A", 1), ("2", "A", 4), ("3", "A", 2), ("4", None, 1), ("5", "B", 1)]])
    dates = frame(spark, "ticket_dates", [
        ("1", d("2024-12-30"), d("2025-01-31")), ("2", d("2025-01-31"), None), ("3", d("2025-02-01"), d("2025-02-27")),
        ("4", d("2025-01-01"), None), ("5", d("2025-03-02"), d("2025-03-01")),
    ])
    got = {r.month.month: tuple(r)[2:] for r in monthly_books.ticket_backlog(tickets, dates, 10.0).collect()}
    assert len(got) == 12
    assert got[1] == (1, 1, 1, 0, 100.0, 0)
    assert got[2] == (1, 1, 1, 0, 100.0, 28)
    heavy = frame(spark, "ticket_dates", [("1", d("2025-01-10"), None), ("3", d("2025-01-30"), None)])
    first = next(r for r in monthly_books.ticket_backlog(tickets, heavy, 10.0).collect() if r.month.month == 1)
    assert (first.open_tickets, first.weighted_tickets, first.stability_score, first.oldest_open_days) == (2, 5, 50.0, 21)


def test_products_bought_and_used_meet(spark):
    events = [("e1", "A", "P1", d("2025-01-05"), money(30)), ("e1", "A", "P1", d("2025-01-05"), money(30)),
              ("e2", "A", None, d("2025-01-09"), money(10)), ("e3", "A", "P3", d("2024-12-31"), money(9)), ("e4", None, "P1", d("2025-01-05"), money(5))]
    bought = frame(spark, "entitlements", [("A", "P1"), ("A", "P1"), ("A", "P2")])
    got = monthly_books.product_consumption(frame(spark, "product_credits", events), bought).collect()
    january = {r.product_id: (r.entitled, r.events, r.credits, r.credit_share) for r in got if r.month.month == 1}
    assert january == {"P1": (True, 1, 30, 0.75), "P2": (True, 0, 0, 0.0), None: (False, 1, 10, 0.25)}
    assert len(got) == 25 and all(r.credit_share is None for r in got if r.month.month > 1)


def test_portfolio_totals_cover_their_parts(spark):
    reps = frame(spark, "csm_reps", [("R1", "a", "East", "S"), ("R2", "b", "East", "M"), ("R3", "c", "West", "S")])
    rows = [("A", 90.0, 10, "R1", "Healthy"), ("B", 40.0, 20, "R2", "Critical"), ("C", 50.0, 40, "R3", "At Risk"), ("D", 1.0, 80, "R9", "Churning")]
    table = scores(spark, [(a, "2025-05-01", s, arr, rep, status) for a, s, arr, rep, status in rows])
    got = {(r.region, r.segment): r for r in reports.executive_view(table, reps).collect()}
    assert set(got) == {("East", "S"), ("East", "M"), ("West", "S"), ("East", None), ("West", None), (None, "S"), (None, "M"), (None, None)}
    total = got[None, None]
    assert (total.accounts, total.portfolio_score, total.total_arr, total.arr_at_risk) == (3, 60.0, 70, 20)
    assert (total.healthy, total.at_risk, total.critical, total.churning) == (1, 1, 1, 0)
    assert (got["East", None].accounts, got["East", None].arr_at_risk, got[None, "S"].total_arr) == (2, 20, 50)


def renewal_tables(spark, outcome):
    draw = random.Random(8)
    rows = [(f"A{i}", date(2025, 6, 1), *(float(draw.randrange(101)) for _ in range(5))) for i in range(300)]
    columns = "account_id string, month date, " + ", ".join(f"{name}_score double" for name in calibration.DIMENSIONS)
    renewals = [(row[0], d("2025-09-20"), outcome(row, draw)) for row in rows] + [("A1x", d("2025-09-20"), True), ("A2", d("2025-12-20"), False)]
    return frame(spark, "renewals", renewals), spark.createDataFrame(rows, columns), rows, renewals


def test_refitted_weights_are_the_optimum(spark):
    renewals, table, rows, outcomes = renewal_tables(spark, lambda row, draw: bool(draw.random() < 1 / (1 + np.exp(2 - row[2] / 25 - row[6] / 50))))
    got = calibration.weight_calibration(renewals, table).collect()
    assert [r.dimension for r in got] == ["consumption", "deployment", "stability", "expansion", "trend"]
    assert [r.current_weight for r in got] == [0.25, 0.25, 0.2, 0.15, 0.15] and {r.renewals_used for r in got} == {300}
    x, y = np.array([row[2:] for row in rows]) / 100, np.array([float(o[2]) for o in outcomes[:300]])
    w = np.array([r.coefficient for r in got])
    low, high = -50.0, 50.0  # the intercept makes the residuals add up to 0
    for _ in range(100):
        b = (low + high) / 2
        off = 1 / (1 + np.exp(-b - x @ w)) - y
        low, high = (b, high) if off.sum() < 0 else (low, b)
    assert np.abs(off @ x + w).max() < 1e-6
    assert got[0].fitted_weight == max(r.fitted_weight for r in got) and sum(r.fitted_weight for r in got) == pytest.approx(1)


def test_one_outcome_alone_fits_no_weights(spark):
    renewals, table, *_ = renewal_tables(spark, lambda row, draw: True)
    got = calibration.weight_calibration(renewals, table, DEFAULT).collect()
    assert {(r.coefficient, r.fitted_weight, r.renewals_used) for r in got} == {(None, None, 300)}
    assert calibration.weight_calibration(renewals.where("false"), table).first().renewals_used == 0


def test_a_week_counts_its_own_days_of_the_commitment(spark):
    active = contracts(spark, [("k", "A", "2025-01-01", "2025-01-12", 100, 3_000), ("x", "X", "2025-01-01", "2025-01-12", 100, 3_000)])
    rows = [("a", "A", "2025-01-01", 100), ("b", "A", "2025-01-06", 300), ("c", "A", "2025-01-12", 50), ("d", "A", "2025-01-13", 999)]
    known, colours = accounts(spark, ["A"]), health(spark, [("Green", "A", "2025-01-05", 1), ("Red", "A", "2025-01-06", 1)])
    daily = staging.daily_usage(usage(spark, rows), known)
    got = {r.week_start.isoformat(): r for r in weekly.weekly_health_score(active, daily, colours, known).collect()}
    assert set(got) == {"2024-12-30", "2025-01-06"}
    first, second = got["2024-12-30"], got["2025-01-06"]
    # Five days of the first week lie in 2025: 500 credits are committed, of the next 700.
    assert (first.consumption_ratio, second.consumption_ratio) == (0.2, 0.5)
    assert (first.deployment_score, second.deployment_score) == (20.0, 28.57)
    assert (first.stability_score, second.stability_score) == (100.0, 20.0)
    # One used day has no slope; over three days the credits fall by about 3 a day from a mean of 150.
    assert (first.trend_score, second.trend_score) == (0.0, 0.0)
    # 0.25 x 18.18 + 0.25 x 20 + 0.2 x 100 + 0.15 x 66.67
    assert first.health_score == 39.55

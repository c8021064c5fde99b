"""Hand-worked values of the reports, run summaries and companions of the score."""

from __future__ import annotations

import pytest

from acctpulse.operators import extensions, profiling, reports
from frames import contracts, d, frame, health, money, usage

SCORED = (
    "account_id string, month date, health_score double, health_status string, consumption_score double, deployment_score double, "
    "stability_score double, expansion_score double, trend_score double, overage_flag boolean, anomaly_flag boolean, "
    "contract_overlap_flag boolean, industry string, rep_id string"
)
REPS = (
    "csm_id string, csm_name string, region string, segment string, month date, health_score double, total_accounts long, "
    "accounts_at_risk long, accounts_churning long, total_arr decimal(18,0), arr_at_risk decimal(18,0), upsell_opportunities long, anomaly_accounts long"
)
MAY = d("2025-05-01")


def scored(spark, rows):
    """rows: (account, month, score, status[, five dimension scores, overage, anomaly])"""
    full = [(a, d(m + "-01"), x, status, *(rest or ((50.0,) * 5, None, False))) for a, m, x, status, *rest in rows]
    return spark.createDataFrame([(a, m, x, s, *five, over, odd, False, "stale", "stale") for a, m, x, s, five, over, odd in full], SCORED)


def reps(spark, rows):
    """rows: (rep, region, segment, month, score, arr, arr at risk)"""
    return spark.createDataFrame([(r, r, region, seg, d(m + "-01"), x, 4, 3, 2, money(arr), money(risk), 1, 0) for r, region, seg, m, x, arr, risk in rows], REPS)


@pytest.fixture(scope="module")
def portfolio(spark):
    return scored(spark, [
        ("A", "2025-05", 90.04, "Healthy"), ("B", "2025-05", 90.05, "Healthy"), ("C", "2025-05", 49.99, "Critical"),
        ("D", "2025-05", 50.0, "At Risk"), ("E", "2025-05", 10.0, "Churning"), ("A", "2025-06", 70.0, "Monitor"),
    ])


@pytest.fixture(scope="module")
def books(spark):
    return reps(spark, [
        ("R2", "East", "S", "2025-05", 60.0, 100, 10), ("R1", "East", "M", "2025-05", 60.0, 300, 20), ("R3", "East", "S", "2025-05", None, 50, 5),
        ("R4", "east", "S", "2025-05", 80.0, 7, 0), ("R5", None, "S", "2025-05", 49.99, 0, 0), ("R1", "East", "M", "2025-06", 99.0, 1, 1),
    ])


def test_detail_takes_attributes_and_the_largest_live_contract(spark, portfolio):
    known = frame(spark, "accounts", [("A", "Ant", "Retail", "R1"), ("C", "Cat", None, None), ("D", "Dog", "Retail ", "R2"), ("X", "Xi", "Retail", "R1")])
    held = contracts(spark, [
        ("k1", "A", "2024-01-01", "2024-12-31", 900, 1), ("k2", "A", "2024-01-01", "2025-01-01", 300, 1), ("k3", "A", "2026-01-01", "2026-12-31", 400, 1),
        ("k4", "C", "2024-01-01", "2024-12-31", 900, 1),
    ])
    got = reports.account_detail(portfolio, known, held, MAY).collect()
    assert [(r.account_id, r.company_name, r.industry, r.rep_id, r.health_score, r.arr) for r in got] == [
        ("A", "Ant", "Retail", "R1", 90.04, 400), ("C", "Cat", None, None, 49.99, 0), ("D", "Dog", "Retail ", "R2", 50.0, 0),
    ]
    assert [r.account_id for r in reports.account_detail(portfolio, known, held, MAY, limit=2).collect()] == ["A", "C"]
    assert reports.account_detail(portfolio, known, held, d("2030-01-01")).isEmpty()
    assert [r.health_score for r in reports.account_detail(portfolio, known, held, d("2025-06-01")).collect()] == [70.0]

    whole = reports.account_detail(portfolio, known, held, MAY, limit=None)
    found = lambda **chosen: [r.account_id for r in reports.account_drilldown(whole, **chosen).collect()]
    assert (found(), found(industry="Retail"), found(status="At Risk"), found(status="at risk")) == (["A", "C", "D"], ["A"], ["D"], [])
    assert found(status="Critical", industry="Retail") == [] and found(limit=1) == ["A"]


def test_filters_reach_accounts_beyond_the_first_page(spark):
    ids = [f"A{i:04}" for i in range(1_300)]
    table = scored(spark, [(a, "2025-05", 90.0, "Healthy") for a in ids[:-1]] + [(ids[-1], "2025-05", 1.0, "Churning")])
    known = frame(spark, "accounts", [(a, a, "Retail" if a != ids[-1] else "Mining", "R1") for a in ids])
    whole = reports.account_detail(table, known, contracts(spark, [("k", "A0000", "2025-01-01", "2025-12-31", 1, 1)]), MAY, limit=None)
    assert [r.account_id for r in reports.account_drilldown(whole, status="Churning").collect()] == [ids[-1]]
    assert reports.account_drilldown(whole).count() == 100
    assert [r.value for r in reports.filter_values(whole, "industry").collect()] == ["Mining", "Retail"]


def test_filter_values_are_exact(spark):
    table = spark.createDataFrame([(v,) for v in ("b", "B", "b ", "", None, "b", "é")], "x string")
    assert [r.value for r in reports.filter_values(table, "x").collect()] == ["B", "b", "b ", "é"]
    assert [r.value for r in reports.filter_values(table, "x", drop_empty=False).collect()] == ["", "B", "b", "b ", "é"]


def test_reps_are_listed_worst_first(books):
    found = lambda **chosen: [r.csm_id for r in reports.rep_leaderboard(books, MAY, **chosen).collect()]
    assert found() == ["R3", "R5", "R1", "R2", "R4"]
    assert (found(region="East"), found(region="East", segment="S"), found(region="EAST")) == (["R3", "R1", "R2"], ["R3", "R2"], [])


def test_status_groups_of_a_month(portfolio):
    assert [tuple(r) for r in reports.portfolio_by_status(portfolio, MAY).collect()] == [
        ("Healthy", 2, 90.0, 0, 0), ("At Risk", 1, 50.0, 0, 0), ("Churning", 1, 10.0, 1, 1), ("Critical", 1, 50.0, 1, 0),
    ]


def test_regions_of_a_month(books):
    # East: 60, 60 and no score, which counts as 0.
    assert [tuple(r) for r in reports.regional_summary(books, MAY).collect()] == [("east", 80.0, 7, 0, 3, 1), (None, 50.0, 0, 0, 3, 1), ("East", 40.0, 450, 35, 9, 3)]


def test_regions_weighted_by_revenue(spark, books):
    more = books.union(reps(spark, [("R6", "East", "S", "2025-05", 20.01, 100, 0)]))
    got = {(r.region, r.month.month): (r.health_score, r.total_arr) for r in extensions.regional_weighted_score(more).collect()}
    # (60 x 100 + 60 x 300 + 20.01 x 100) / 500; the rep without a score adds revenue only.
    assert got == {("East", 5): (52.0, 550), ("east", 5): (80.0, 7), (None, 5): (None, 0), ("East", 6): (99.0, 1)}


def test_pay_steps(spark):
    steps = {80.0: (100, False), 79.99: (85, False), 65.0: (85, False), 64.99: (70, False), 50.0: (70, False), 49.99: (50, True), None: (None, None)}
    table = reps(spark, [(f"R{i}", "East", "S", "2025-05", x, 1, 0) for i, x in enumerate(steps)])
    assert {r.health_score: (r.payout_pct, r.improvement_plan) for r in extensions.payout_tier(table).collect()} == steps


def test_shares_of_statuses(portfolio):
    got = {r.health_status: (r.account_months, r.pct) for r in profiling.status_distribution(portfolio).collect()}
    sixth = pytest.approx(100 / 6)
    assert got == {"Healthy": (2, pytest.approx(100 / 3)), "Monitor": (1, sixth), "At Risk": (1, sixth), "Critical": (1, sixth), "Churning": (1, sixth)}


def test_summary_of_a_run(spark, books):
    flat = (50.0,) * 5
    table = scored(spark, [("A", "2025-05", 12.5, "Churning", flat, True, True), ("B", "2025-05", 88.0, "Healthy", flat, None, True), ("C", "2025-05", 60.0, "At Risk", flat, False, False)])
    assert tuple(profiling.score_summary(table, books).first()) == (12.5, 88.0, 1, 2, 49.99, 99.0, 6.0)
    assert tuple(profiling.score_summary(table.where("false"), books.where("false")).first()) == (None, None, 0, 0, None, None, None)


def test_unused_accounts_by_status(spark):
    use = lambda x: (x, 50.0, 50.0, 50.0, 50.0)
    rows = [("A", 4.99, "Churning"), ("B", 5.0, "Churning"), ("C", -3.0, "Critical"), ("D", 0.0, "Churning")]
    table = scored(spark, [(a, "2025-05", 1.0, status, use(x), False, False) for a, x, status in rows])
    assert {tuple(r) for r in profiling.low_consumption_status(table).collect()} == {("Churning", 2), ("Critical", 1)}
    assert {tuple(r) for r in profiling.low_consumption_status(table, below=0.0).collect()} == {("Critical", 1)}


def test_colours_follow_the_daily_commitment(spark):
    # 3,000 credits a month are 100 a day; the smaller and the ended contract don't matter.
    held = contracts(spark, [("k1", "A", "2020-01-01", "2020-12-31", 1, 3_000), ("k2", "A", "2025-01-01", "2025-12-31", 1, 30), ("k3", "C", "2025-01-01", "2025-12-31", 1, 0)])
    used = {"2025-01-01": (80, "Green"), "2025-01-02": (79.99, "Yellow"), "2025-01-03": (50, "Yellow"), "2025-01-04": (49.99, "Red"), "2025-01-05": (0, "Red")}
    rows = [("u", "A", day, credits) for day, (credits, _) in used.items() if credits] + [("v", "A", "2025-01-01", 5), ("w", "A", "2025-01-01", -5), ("x", "C", "2025-01-01", 9)]
    seen = [("Green", "A", day, 1) for day in used] * 2 + [("Green", "B", "2025-01-01", 1), ("Green", "C", "2025-01-01", 1), ("Green", None, "2025-01-01", 1)]
    got = {(r.account_id, r.date.isoformat()): (r.compute_credits_consumed, r.health_color) for r in profiling.derive_health_colours(health(spark, seen), usage(spark, rows), held).collect()}
    want = {("A", day): (money(credits), colour) for day, (credits, colour) in used.items()}
    assert got == want | {("B", "2025-01-01"): (0, "Red"), ("C", "2025-01-01"): (9, "Red")}


def test_contract_rows_are_counted_as_they_are(spark):
    one = ("k1", "A", "2020-01-01", "2020-12-31", 1, 1)
    held = contracts(spark, [one, one, ("k2", "B", "2025-01-01", "2025-12-31", 1, 1), ("k3", None, "2025-01-01", "2025-12-31", 1, 1), ("k4", None, "2025-01-01", "2025-12-31", 1, 1)])
    assert [tuple(r) for r in profiling.detect_multi_contract(held).collect()] == [("A", 2)]


def test_products_used_within_thirty_days(spark):
    bought = frame(spark, "entitlements", [("A", "P1"), ("A", "P1"), ("A", "P2"), ("A", "P3"), ("B", "P1")])
    used = frame(spark, "product_usage", [
        ("A", "P1", d("2025-12-02")), ("A", "P2", d("2025-12-01")), ("A", "P3", d("2025-12-31")), ("A", "P9", d("2025-12-31")), ("B", "p1", d("2025-12-31")), ("B", "P1", d("2026-01-01")),
    ])
    assert {tuple(r) for r in extensions.product_deployment(bought, used).collect()} == {("A", 3, 2, 66.67), ("B", 1, 0, 0.0)}


def test_open_tickets_weigh_by_priority(spark):
    rows = [("A", 1, True), ("A", 2, True), ("A", 3, True), ("A", 4, True), ("A", None, True), ("A", 1, False), ("A", 1, None), ("B", 1, False), ("C", 1, True), ("C", 1, True), ("C", 1, True), (None, 1, True)]
    tickets = frame(spark, "tickets", [(str(i), *row) for i, row in enumerate(rows)])
    assert {tuple(r) for r in extensions.ticket_stability(tickets, 7.0).collect()} == {("A", 1, 1, 1, 6, 14.29), ("B", 0, 0, 0, 0, 100.0), ("C", 3, 0, 0, 9, 0.0)}
    with pytest.raises(ValueError):
        extensions.ticket_stability(tickets, 0)


def test_queue_names_risk_and_weakest_dimension(spark):
    table = scored(spark, [
        ("B", "2025-05", 70.0, "Monitor", (90.0, 30.0, 30.0, 80.0, 31.0), False, False), ("A", "2025-05", 70.0, "Monitor", (9.0, 9.0, 9.0, 9.0, 9.0), False, False),
        ("C", "2025-05", 55.0, "At Risk", (50.0, 50.0, 50.0, 50.0, 0.0), False, False), ("D", "2025-05", 40.0, "Critical", (50.0, 50.0, 50.0, 5.0, 10.0), False, False),
        ("E", "2025-05", 5.0, "Churning", (50.0, 50.0, 1.0, 5.0, 1.0), False, False), ("F", "2025-05", 80.0, "Healthy"), ("G", "2025-06", 1.0, "Churning"),
    ])
    got = extensions.action_queue(table, MAY).collect()
    assert [(r.account_id, r.renewal_risk, r.weakest_dimension) for r in got] == [
        ("E", "Imminent", "stability"), ("D", "Very High", "expansion"), ("C", "High", "trend"), ("A", "Moderate", "consumption"), ("B", "Moderate", "deployment"),
    ]
    assert len({r.action for r in got}) == 4


def test_status_changes_need_neighbouring_months(spark):
    table = scored(spark, [
        ("A", "2025-01", 80.0, "Healthy"), ("A", "2025-02", 79.99, "Monitor"), ("A", "2025-03", 70.0, "Monitor"), ("A", "2025-05", 10.0, "Churning"), ("A", "2025-06", 80.5, "Healthy"),
        ("B", "2025-02", 10.0, "Churning"),
    ])
    got = {(r.account_id, r.month.month): tuple(r)[2:] for r in extensions.status_transitions(table).collect()}
    assert got == {("A", 2): ("Healthy", "Monitor", -0.01), ("A", 6): ("Churning", "Healthy", 70.5)}

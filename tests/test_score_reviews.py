"""Hand-worked cases of contract gaps, the foresight of scores, token usage and repairs."""

from __future__ import annotations

from datetime import date

from acctpulse.operators import foresight, gaps, repairs, token_days
from acctpulse.operators.scoring import DIMENSIONS
from acctpulse.plans.chain import ScoreChain
from acctpulse.sources import SCHEMAS
from frames import accounts, contracts, d, empty, frame, usage


def test_gaps_before_between_and_after_contracts(spark):
    held = [
        ("k1", "A", "2025-01-01", "2025-03-31", 1, 1), ("k2", "A", "2025-06-01", "2025-12-31", 1, 1),
        ("k3", "B", "2024-01-01", "2024-12-31", 1, 1), ("k4", "B", "2026-01-01", "2026-12-31", 1, 1),
        ("k5", "D", "2024-06-01", "2026-06-01", 1, 1), ("k6", "D", "2025-02-01", "2025-02-10", 1, 1),
        ("k7", "E", "2025-02-01", "2025-11-30", 1, 1), ("k8", "E", "2025-03-01", "2025-03-31", 1, 1), ("k9", "E", "2025-12-05", "2025-12-01", 1, 1),
        ("k0", "unknown", "2025-02-01", "2025-03-01", 1, 1),
    ]
    rows = [("a", "A", "2025-03-31", 9), ("b", "A", "2025-04-01", 1), ("b", "A", "2025-04-01", 1), ("c", "A", "2025-05-31", -4), ("e", "E", "2025-12-31", 2)]
    want = {
        ("A", d("2025-04-01"), d("2025-05-31")): (True, 3, -2),
        ("B", d("2025-01-01"), d("2025-12-31")): (True, 0, 0),
        ("C", d("2025-01-01"), d("2025-12-31")): (False, 0, 0),
        ("E", d("2025-01-01"), d("2025-01-31")): (False, 0, 0),
        ("E", d("2025-12-01"), d("2025-12-31")): (False, 1, 2),
    }
    for repeats in (1, 2):
        got = gaps.usage_in_contract_gaps(usage(spark, rows), contracts(spark, held * repeats), accounts(spark, "ABCDE")).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_scores_are_judged_by_renewals(spark):
    scores = [("A", 90.0), ("B", 70.0), ("C", 70.0), ("D", 20.0)]
    columns = "account_id string, month date, health_score double, " + ", ".join(f"{n}_score double" for n in DIMENSIONS)
    table = spark.createDataFrame([(a, date(2025, 6, 1), x, 100 - x, 50.0, 50.0, x, x) for a, x in scores], columns)
    outcomes = [("A", True), ("B", True), ("C", False), ("D", False), ("E", True), ("A", None)]
    renewals = frame(spark, "renewals", [(a, d("2025-09-20"), renewed) for a, renewed in outcomes])
    got = {r.score: tuple(r)[1:] for r in foresight.renewal_predictive_power(renewals, table).collect()}
    assert len(got) == 6
    won, lost, power, correlation, breakpoint_, separation = got["health"]
    assert (won, lost, power, breakpoint_, separation) == (2, 2, 0.875, 70.0, 0.5)
    assert round(correlation, 6) == round((80 - 45) / 2 / (sum((x - 62.5) ** 2 for _, x in scores) / 4) ** 0.5, 6)
    assert got["consumption"][2:3] == (0.125,)
    assert got["deployment"] == (2, 2, 0.5, None, 50.0, 0.0)
    for kept in ("renewed", "false"):
        one_sided = foresight.renewal_predictive_power(renewals.where(kept), table).collect()
        assert len(one_sided) == 6 and all(tuple(r)[3:] == (None,) * 4 for r in one_sided)


def chain(spark, **tables) -> ScoreChain:
    return ScoreChain({name: tables.get(name, empty(spark, name)) for name in SCHEMAS})


def test_token_days_lower_the_deployment_score_alone(spark):
    year = [("k", "A", "2025-01-01", "2025-12-31", 100, 3_000), ("l", "B", "2025-01-01", "2025-12-31", 100, 0)]
    rows = [("a", "A", "2025-01-01", 1.99), ("b", "A", "2025-01-02", 2), ("c", "A", "2025-01-03", 1), ("d", "A", "2025-01-03", 1),
            ("e", "A", "2025-02-01", 50), ("f", "B", "2025-01-01", 0), ("g", "B", "2025-01-02", 0.01)]
    known = accounts(spark, ["A"], rep="R1").union(accounts(spark, ["B"], rep="R2"))
    reps = frame(spark, "csm_reps", [("R1", "a", "East", "S"), ("R2", "b", "East", "S")])
    c = chain(spark, contracts=contracts(spark, year), usage_logs=usage(spark, rows), accounts=known)
    base = token_days.with_token_days(c.account_month_base, c.daily)
    got = {(r.csm_id, r.month.month): r for r in token_days.token_usage_payouts(base, c.stability_score, c.trend_dimension, known, reps).collect()}
    assert len(got) == 24
    january = got["R1", 1]
    assert (january.active_days, january.token_days) == (3, 1)
    # 25% of 3 and of 2 days in 31: 2.42 and 1.61 points.
    assert round(january.health_score - january.adjusted_score, 2) in (0.80, 0.81, 0.82)
    assert (got["R2", 1].active_days, got["R2", 1].token_days) == (2, 1)
    february = got["R1", 2]
    assert february.token_days == 0 and february.health_score == february.adjusted_score
    assert february.payout_pct == february.adjusted_payout_pct == 50


def test_repairs_take_out_bad_rows_and_surplus_contracts(spark):
    held = [
        ("k1", "A", "2025-01-01", "2025-06-30", 100, 1_000),
        ("k2", "B", "2024-01-01", "2025-12-31", 100, 1_000), ("k3", "B", "2025-03-01", "2025-12-31", 100, 500),  # no growth
        ("k4", "C", "2025-01-01", "2025-12-31", 100, 1_000), ("k5", "C", "2025-03-01", "2025-12-31", 200, 500),  # grows
    ]
    rows = [("a", "A", "2025-01-05", 500), ("b", "A", "2025-01-06", -100), ("c", "A", "2025-08-01", 5), ("c", "A", "2025-08-01", 5),
            ("d", "X", "2025-01-05", 5), ("e", None, "2025-01-05", 5), ("f", "C", "2025-01-05", 5), ("g", "C", "2026-01-05", 5)]
    table, held, known = usage(spark, rows), contracts(spark, held), accounts(spark, "ABC")
    months = {(r.account_id, r.month_start.month): tuple(r)[2:] for r in repairs.usage_as_given_and_repaired(table, known, held).collect()}
    assert months == {("A", 1): (400, 2, 500, 1, 1), ("A", 8): (10, 1, None, 0, 2), ("C", 1): (5, 1, 5, 1, 0)}
    assert [r.account_id for r in repairs.suspect_accounts(held).collect()] == ["B"]
    kept = repairs.repaired_contract_months(held).where("account_id = 'B'").collect()
    assert sorted((r.month_start.month, r.contract_id) for r in kept) == [(m, "k2" if m < 3 else "k3") for m in range(1, 13)]

"""Change points of usage: hand-worked series, and short ones against every possible split."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from acctpulse.config import HealthConfig
from acctpulse.operators import levels, staging
from frames import accounts, usage


def every_split(n: int, shortest: int):
    """All splits of n days, fewest cuts first, then earliest days."""
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges[:-1], edges[1:])):
                yield list(cuts)


def by_brute_force(series: list[int], shortest: int, penalty: float) -> list[int]:
    error = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    whole, best = error(series), (float("inf"), [])
    for cuts in every_split(len(series), shortest):
        edges = [0, *cuts, len(series)]
        total = sum(error(series[a:b]) for a, b in zip(edges[:-1], edges[1:])) / whole + penalty * len(cuts)
        if total < best[0] - 1e-9:
            best = total, cuts
    return best[1]


@pytest.mark.parametrize("shortest, penalty", [(1, 0.05), (2, 0.05), (3, 0.2), (5, 0.01)])
def test_cuts_equal_the_best_of_all_splits(shortest, penalty):
    draw = random.Random(shortest)
    # Few different values, so that many splits are equally good.
    rows = [[draw.choice((0, 0, 1, 5)) for _ in range(12)] for _ in range(60)]
    rows = [row for row in rows if len(set(row)) > 1]
    got = levels.best_cuts(np.array(rows, dtype=float), shortest, penalty)
    assert got == [by_brute_force(row, shortest, penalty) for row in rows]


def test_a_lasting_drop_is_dated(spark):
    first = date(2025, 1, 1)
    day = lambda i: (first + timedelta(days=i)).isoformat()
    rows = [(f"a{i}", "A", day(i), 30 if i < 100 else 6) for i in range(365)]
    rows += [(f"b{i}", "B", day(i), 7) for i in range(365)]  # never changes
    rows += [(f"c{i}", "C", day(i), 10) for i in range(200, 365)]  # starts in July
    rows += [("d", "D", "2025-05-05", 100), ("x", "X", "2025-05-05", 100)]  # one day alone; unknown account

    def found(factor: float) -> dict:
        table = usage(spark, [(log, who, when, credits * factor) for log, who, when, credits in rows])
        got = levels.usage_change_points(staging.daily_usage(table, accounts(spark, "ABCD"))).collect()
        return {(r.account_id, r.change_date): (r.level_before, r.level_after) for r in got}

    assert found(1) == {("A", date(2025, 4, 11)): (30.0, 6.0), ("C", date(2025, 7, 20)): (0.0, 10.0)}
    assert set(found(0.5)) == set(found(1))


def test_periods_too_short_to_split_and_empty_tables(spark):
    cfg = HealthConfig(period_end=date(2025, 1, 31))
    daily = staging.daily_usage(usage(spark, [("a", "A", "2025-01-03", 5)]), accounts(spark, "A"), cfg)
    assert levels.usage_change_points(daily, cfg).count() == 0
    assert levels.usage_change_points(daily.where("false")).count() == 0


def test_a_clear_split_needs_no_search_over_every_number_of_cuts(monkeypatch):
    draw = np.random.default_rng(3)
    series = np.repeat([[5.0, 60.0, 20.0]], 300, axis=0).repeat([100, 90, 175], axis=1) + draw.random((300, 365))
    monkeypatch.setattr(levels, "_first_of_equal_cuts", None)
    assert levels.best_cuts(series, 28, 0.05) == [[100, 190]] * 300

"""The isolation forest and the exact order statistics it cuts with.

The forest draws its own random trees, so it is checked by its laws: scores lie in
(0, 1], the flagged share matches the contamination, the result does not depend on
how the input is partitioned, and planted outliers score at the top.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from acctpulse import HealthConfig
from acctpulse.operators import forest
from acctpulse.operators.selection import exact_quantile, order_statistic

FEATURE_DDL = "account_id string, variance double, max_mean_ratio double, m1_share double, zero_months long"


def feature_frame(spark, n_normal=400, n_outliers=8, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_normal):
        rows.append(
            (
                f"N{i:04d}",
                float(rng.normal(1000.0, 100.0)),
                float(rng.normal(1.2, 0.05)),
                float(rng.normal(0.09, 0.01)),
                int(rng.integers(0, 2)),
            )
        )
    for i in range(n_outliers):
        rows.append((f"X{i:02d}", 90000.0 + i, 9.0 + i, 0.95, 10))
    return spark.createDataFrame(rows, FEATURE_DDL)


@pytest.fixture(scope="module")
def features(spark):
    return feature_frame(spark)


@pytest.fixture(scope="module")
def scored(spark, features):
    cfg = HealthConfig(n_trees=50)
    return {r["account_id"]: (r["anomaly_score"], r["anomaly_flag"]) for r in forest.isolation_forest_flags(features, cfg).collect()}


def test_every_account_is_scored_once_in_the_unit_interval(features, scored):
    assert len(scored) == features.count()
    assert all(0.0 < s <= 1.0 for s, _ in scored.values())


def test_flagged_share_matches_contamination(scored):
    flagged = sum(1 for _, f in scored.values() if f)
    assert flagged == pytest.approx(0.05 * len(scored), abs=2)


def test_planted_outliers_score_highest(scored):
    ranked = sorted(scored, key=lambda a: -scored[a][0])
    assert {a for a in ranked[:8]} == {f"X{i:02d}" for i in range(8)}
    assert all(scored[f"X{i:02d}"][1] for i in range(8))


def test_scores_do_not_depend_on_partitioning(spark, features):
    cfg = HealthConfig(n_trees=20)
    one = forest.isolation_forest_flags(features.coalesce(1), cfg).collect()
    many = forest.isolation_forest_flags(features.repartition(7, "account_id"), cfg).collect()
    a = {r["account_id"]: (r["anomaly_score"], r["anomaly_flag"]) for r in one}
    b = {r["account_id"]: (r["anomaly_score"], r["anomaly_flag"]) for r in many}
    assert a == b


def test_different_seeds_draw_different_forests(spark, features):
    a = forest.isolation_forest_flags(features, HealthConfig(n_trees=10, seed=1)).collect()
    b = forest.isolation_forest_flags(features, HealthConfig(n_trees=10, seed=2)).collect()
    assert {r["account_id"]: r["anomaly_score"] for r in a} != {r["account_id"]: r["anomaly_score"] for r in b}


def test_fewer_accounts_than_the_sample_size(spark):
    small = feature_frame(spark, n_normal=30, n_outliers=1)
    got = forest.isolation_forest_flags(small, HealthConfig(n_trees=10)).collect()
    assert len(got) == 31
    top = max(got, key=lambda r: r["anomaly_score"])
    assert top["account_id"] == "X00"


def test_no_accounts_gives_no_rows(spark):
    empty = spark.createDataFrame([], FEATURE_DDL)
    assert forest.isolation_forest_flags(empty, HealthConfig(n_trees=5)).count() == 0


def test_average_path_length_known_values():
    c = forest.average_path_length(np.array([1.0, 2.0, 256.0]))
    assert c[0] == 0.0
    assert c[1] == pytest.approx(1.0)
    harmonic = sum(1.0 / i for i in range(1, 256))
    assert c[2] == pytest.approx(2.0 * harmonic - 2.0 * 255.0 / 256.0)


# -- exact order statistics -------------------------------------------------------


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    # Heavy ties, a long tail and NULLs.
    xs = list(rng.integers(0, 50, 3000).astype(float)) + list(rng.exponential(1000.0, 2000))
    rows = [(float(x),) for x in xs] + [(None,)] * 17
    return spark.createDataFrame(rows, "v double").repartition(5), sorted(xs)


@pytest.mark.parametrize("rank", [0, 1, 999, 2500, 4321, 4999])
def test_order_statistic_matches_a_sort(values, rank):
    df, xs = values
    # A tiny window forces repeated bracketing around the rank.
    assert order_statistic(df, "v", rank, window=25) == xs[rank]


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.95, 0.999, 1.0])
def test_exact_quantile_matches_linear_interpolation(values, q):
    df, xs = values
    assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(np.array(xs), q)), rel=1e-12)


def test_decimal_median_stays_exact(spark):
    rows = [(Decimal("1.10"),), (Decimal("2.25"),), (Decimal("3.00"),), (Decimal("10.05"),), (None,)]
    df = spark.createDataFrame(rows, "v decimal(18,2)")
    assert exact_quantile(df, "v", 0.5) == Decimal("2.625")


def test_quantile_of_no_values_is_none(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile(df, "v", 0.5) is None
    with pytest.raises(IndexError):
        order_statistic(df, "v", 0)

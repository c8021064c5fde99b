"""Exact order statistics of a column without gathering the column in one place.

Spark's exact ``percentile`` merges every distinct value into a single task. Here an
approximate quantile sketch (bounded memory) brackets each wanted rank between two
column values ``a <= x <= b``; one counting pass then gives the number of values below
``a`` and equal to ``a`` or ``b``, and only the values strictly between them (at most a
few times n / accuracy, capped by ``window``) reach the Spark driver. Ties at the
bracket ends are counted, never collected. If a bracket misses, it is widened and the
pass repeated.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bracket(df: DataFrame, column: str, n: int, rank: int, margin: int, accuracy: int):
    lo_q = max(0.0, (rank - margin) / n)
    hi_q = min(1.0, (rank + margin) / n)
    row = df.agg(F.percentile_approx(column, [lo_q, hi_q], accuracy).alias("q")).first()
    return row["q"][0], row["q"][1]


def order_statistic(df: DataFrame, column: str, rank: int, n: int | None = None, window: int = 200_000):
    """The value at 0-based ``rank`` in ascending order of the non-NULL values."""
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = vals.count()
    if not 0 <= rank < n:
        raise IndexError(f"rank {rank} outside 0..{n - 1}")
    accuracy = max(10_000, math.ceil(8 * n / window))
    margin = max(2, math.ceil(2 * n / accuracy))
    while True:
        a, b = _bracket(vals, "v", n, rank, margin, accuracy)
        v = F.col("v")
        counts = vals.agg(
            F.count_if(v < F.lit(a)).alias("below"),
            F.count_if(v == F.lit(a)).alias("eq_a"),
            F.count_if((v > F.lit(a)) & (v < F.lit(b))).alias("mid"),
            F.count_if(v == F.lit(b)).alias("eq_b"),
        ).first()
        below, eq_a, n_mid, eq_b = counts["below"], counts["eq_a"], counts["mid"], counts["eq_b"]
        if a == b:
            eq_b = 0
        covered = below <= rank < below + eq_a + n_mid + eq_b
        if covered and n_mid <= window:
            if rank < below + eq_a:
                return a
            if rank >= below + eq_a + n_mid:
                return b
            mids = sorted(
                r["v"] for r in vals.where((v > F.lit(a)) & (v < F.lit(b))).select("v").collect()
            )
            return mids[rank - below - eq_a]
        if not covered:
            margin *= 4
        else:
            margin = max(2, margin // 4)
            accuracy *= 4


def exact_quantile(df: DataFrame, column: str, q: float):
    """Quantile ``q`` of the non-NULL values with linear interpolation between the two
    neighbouring order statistics (the usual "linear" percentile definition).
    Returns None for no values; Decimal columns give an exact Decimal."""
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_rank = int(math.floor(pos))
    hi_rank = min(lo_rank + 1, n - 1)
    frac = pos - lo_rank
    lo = order_statistic(vals, "v", lo_rank, n)
    if frac == 0 or hi_rank == lo_rank:
        return lo
    hi = order_statistic(vals, "v", hi_rank, n)
    if isinstance(lo, Decimal):
        f = Decimal("0.5") if abs(frac - 0.5) < 1e-12 else Decimal(repr(frac))
        return lo + (hi - lo) * f
    return lo + (hi - lo) * frac

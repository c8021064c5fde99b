"""Days on which an account's level of usage lastingly changed.

The best split of a series into segments needs a search over all pairs of days, which Spark's
own functions can't express. Spark gathers each account's days of the period in one row, and
numpy searches batches of such rows, so an account costs the same whatever it used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import day_index

#: Errors this close count as equal.
TOLERANCE = 1e-9
#: Most numbers in one table of segment errors (64 MB).
_AT_ONCE = 8_000_000
#: Accounts searched together.
_ACCOUNTS = 256


def _segment_errors(series: np.ndarray, shortest: int) -> np.ndarray:
    """Squared error of every segment from day i up to before day j, as a share of the whole
    series' error; infinite for segments that are too short."""
    n = series.shape[1]
    level = series - series.mean(axis=1, keepdims=True)
    level /= np.sqrt((level**2).sum(axis=1, keepdims=True))
    start = np.zeros((len(series), 1))
    total = np.concatenate([start, level.cumsum(axis=1)], axis=1)
    square = np.concatenate([start, (level**2).cumsum(axis=1)], axis=1)
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    error = total[:, None, :] - total[:, :, None]
    error *= error
    error /= -np.maximum(length, 1)
    error += square[:, None, :] - square[:, :, None]
    error[:, length < shortest] = np.inf
    return error


def best_cuts(series: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """For each row of ``series``, none of them constant, the days at which new segments begin.

    Minimises the share of the squared error that is left plus ``penalty`` for each cut. Of
    equal splits the one with the fewest cuts wins, then the one with the earliest days.
    """
    n = series.shape[1]
    if n < 2 * shortest:
        return [[] for _ in series]
    cuts, tied = _clear_cuts(series, shortest, penalty)
    some = max(1, _AT_ONCE // (n + 1) ** 2)
    for low in range(0, len(tied), some):
        rows = tied[low : low + some]
        for row, own in zip(rows, _first_of_equal_cuts(series[rows], shortest, penalty), strict=True):
            cuts[row] = own
    return cuts


def _clear_cuts(series: np.ndarray, shortest: int, penalty: float) -> tuple[list[list[int]], np.ndarray]:
    """The best cuts of each row, and the rows where other splits are about as good.

    Works backwards through the days: the best split from a day on is its first segment
    followed by the best split of the rest.
    """
    level = series.T - series.mean(axis=1)
    level /= np.sqrt((level**2).sum(axis=0))
    n, rows = level.shape
    start = np.zeros((1, rows))
    total = np.concatenate([start, level.cumsum(axis=0)])
    # ahead[j]: squares of the days before j, plus the least cost of cutting at j and going on.
    ahead = np.full((n + 1, rows), np.inf)
    ahead[n] = (level**2).sum(axis=0)
    share = 1 / np.maximum(np.arange(n + 1), 1)[:, None]
    for day in range(n - shortest, shortest - 1, -1):
        gain = total[day + shortest :] - total[day]
        gain *= gain
        gain *= share[shortest : n - day + 1]
        ahead[day] = np.subtract(ahead[day + shortest :], gain, out=gain).min(axis=0) + penalty
    cuts: list[list[int]] = [[] for _ in range(rows)]
    tied = np.zeros(rows, bool)
    left, at = np.arange(rows), np.zeros(rows, int)
    while len(left):
        length = np.arange(n + 1)[:, None] - at
        gain = (total[:, left] - total[at, left]) ** 2 / np.maximum(length, 1)
        ways = np.where(length >= shortest, ahead[:, left] - gain, np.inf)
        # Two choices may each be off by the tolerance.
        clear = (ways <= ways.min(axis=0) + 3 * TOLERANCE).sum(axis=0) == 1
        tied[left[~clear]] = True
        at = ways.argmin(axis=0)
        on = clear & (at < n)
        left, at = left[on], at[on]
        for row, day in zip(left, at, strict=True):
            cuts[row].append(int(day))
    return cuts, np.flatnonzero(tied)


def _first_of_equal_cuts(series: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """The cuts of each row by a search over every number of cuts, which can tell equal splits apart."""
    n = series.shape[1]
    error = _segment_errors(series, shortest)
    # rest[k][:, i]: least error of the days from i on, split by k cuts.
    rest = [error[:, :, n]]
    totals = [np.ones(len(series))]
    # A further cut can only help while the cuts alone cost less than the best split so far.
    while (len(rest) + 1) * shortest <= n and (len(rest) * penalty < np.min(totals, axis=0)).any():
        rest.append((error + rest[-1][:, None, :]).min(axis=2))
        totals.append(rest[-1][:, 0] + penalty * (len(rest) - 1))
    found = np.array(totals)
    fewest = (found <= found.min(axis=0) + TOLERANCE).argmax(axis=0)
    cuts = []
    for row, k in enumerate(fewest):
        own, at, spent = [], 0, 0.0
        for left in range(k - 1, -1, -1):
            ways = spent + error[row, at] + rest[left][row]
            day = int((ways <= rest[k][row, 0] + TOLERANCE).argmax())
            spent += error[row, at, day]
            own.append(day)
            at = day
        cuts.append(own)
    return cuts


def usage_change_points(
    daily: DataFrame, cfg: HealthConfig = DEFAULT, shortest: int = 28, penalty: float = 0.05
) -> DataFrame:
    """One row per account and lasting change: its first day, and the mean daily credits of the
    segments before and after it.

    ``daily`` has the credits of each account and day; days without a row count as 0. Segments
    last at least ``shortest`` days. Accounts whose usage never changes give no rows.
    """
    n = cfg.n_days
    first = np.datetime64(cfg.period_start)
    cents = (F.col("credits") * 100).cast("double")
    series = daily.groupBy("account_id").agg(F.collect_list(F.struct(day_index("date", cfg).alias("day"), cents.alias("cents"))).alias("days"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), _ACCOUNTS):
                part = batch.slice(low, _ACCOUNTS)
                days = part.column("days").flatten()
                values = np.zeros((len(part), n))
                owner = np.repeat(np.arange(len(part)), part.column("days").value_lengths().to_numpy())
                values[owner, days.field("day").to_numpy()] = days.field("cents").to_numpy()
                changing = np.flatnonzero(values.min(axis=1) < values.max(axis=1))
                if not len(changing):
                    continue
                rows = []
                for row, cuts in zip(changing, best_cuts(values[changing], shortest, penalty), strict=True):
                    edges = [0, *cuts, n]
                    levels = [values[row, a:b].sum() / (100 * (b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    rows += zip([row] * len(cuts), cuts, levels[:-1], levels[1:], strict=True)
                if rows:
                    at, cut, before, after = zip(*rows, strict=True)
                    dates = pa.array(first + np.array(cut, dtype="timedelta64[D]"))
                    ids = part.column("account_id").take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([ids, dates, pa.array(before), pa.array(after)], ["account_id", "change_date", "level_before", "level_after"])

    return series.mapInArrow(run, "account_id string, change_date date, level_before double, level_after double")

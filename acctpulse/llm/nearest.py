"""Exact top-k search by inner product: ball-tree branch and bound over shards.

Vectors are dealt into shards by a hash of their id. Each shard becomes a ball tree: a
node has a centre c and a radius r, so no vector in it scores above q.c + |q| r. A block
of queries meets the shards one after another in one task and carries each query's
current kth score along: nodes are visited in the order of that bound, and skipped for
the queries whose kth score is above it. Scores are integers, computed exactly.

Blocks and shards have a largest size, so memory doesn't grow with the table; the work
does with queries x vectors, less what the bounds save.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 32_768
BLOCK_ROWS = 8_192
LEAF_ROWS = 1_024
_LOWEST = np.iinfo(np.int64).min

PACKED = "part long, width long, ids binary, vectors binary"


def _packed(groups: DataFrame) -> DataFrame:
    """One row for each part and vector length: its ids and its vectors as one matrix."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        width = table["width"][0].as_py()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = flat.astype(np.int64).reshape(len(ids), width)[order]
        row = [[table["part"][0].as_py()], [width], [ids[order].tobytes()], [matrix.astype("<i8").tobytes()]]
        return pa.table(row, schema=pa.schema([(n, pa.int64()) for n in ("part", "width")] + [(n, pa.binary()) for n in ("ids", "vectors")]))

    return groups.groupBy("part", "width").applyInArrow(run, PACKED)


class Ball:
    """A node of the tree over the rows ``rows`` of a matrix."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.rows, self.parts = rows, ()
        self.centre = own.mean(axis=0)
        away = own - self.centre
        # Rounding must not put a vector outside its ball.
        self.radius = math.sqrt(float((away * away).sum(axis=1).max())) * (1 + 1e-9) + 1e-6
        if len(rows) > LEAF_ROWS:
            along = own @ away[np.argmax((away * away).sum(axis=1))]
            order = np.argsort(along, kind="stable")
            half = len(rows) // 2
            self.parts = Ball(vectors, rows[order[:half]]), Ball(vectors, rows[order[half:]])


class Search:
    """The best ``k`` vectors so far of each query in a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.real = queries.astype(np.float64)
        self.norms = np.sqrt((self.real * self.real).sum(axis=1)) * (1 + 1e-12)
        self.scores = np.full((len(ids), k), _LOWEST)
        self.found = np.full((len(ids), k), -1, dtype=np.int64)
        self.filled = np.zeros(len(ids), dtype=np.int64)

    def _open(self, ball: Ball, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bound = self.real[who] @ ball.centre + self.norms[who] * ball.radius
        bound += np.abs(bound) * 1e-9 + 1e-6
        return bound, (self.filled[who] < self.k) | (bound >= self.scores[who, -1])

    def visit(self, ball: Ball, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray, exact: np.ndarray) -> None:
        who = who[self._open(ball, who)[1]]
        if not len(who):
            return
        if not ball.parts:
            self._take(who, ids[ball.rows], vectors[ball.rows], exact[ball.rows])
            return
        left, right = ball.parts
        nearer = self._open(left, who)[0] >= self._open(right, who)[0]
        for first, second, group in ((left, right, who[nearer]), (right, left, who[~nearer])):
            self.visit(first, group, ids, vectors, exact)
            self.visit(second, group, ids, vectors, exact)

    def _take(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray, exact: np.ndarray) -> None:
        largest = float(np.abs(self.real).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
        if largest < 2**52:
            scores = (self.real[who] @ vectors.T).astype(np.int64)
        else:
            scores = self.queries[who] @ exact.T
        other = ids[None, :] != self.ids[who][:, None]
        least = np.where(self.filled[who] < self.k, _LOWEST, self.scores[who, -1])
        if scores.shape[1] > self.k + 1:
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, column = np.nonzero(other & (scores >= least[:, None]))
        old = np.nonzero(np.arange(self.k)[None, :] < self.filled[who][:, None])
        rows = np.concatenate([old[0], row])
        values = np.concatenate([self.scores[who][old], scores[row, column]])
        names = np.concatenate([self.found[who][old], ids[column]])
        order = np.lexsort((names, -values, rows))
        rows, values, names = rows[order], values[order], names[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < self.k
        rows, rank = rows[best], rank[best]
        self.scores[who[rows], rank], self.found[who[rows], rank] = values[best], names[best]
        self.filled[who] = np.bincount(rows, minlength=len(who))

    def result(self) -> pa.RecordBatch:
        row, rank = np.nonzero(np.arange(self.k)[None, :] < self.filled[:, None])
        columns = [self.ids[row], rank.astype(np.int32) + 1, self.found[row, rank], self.scores[row, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` best vectors: query_id, rank from 1, vec_id and score.

    Both tables have ``vec_id`` long and ``vector`` array<long> without nulls. A query's
    own id is no candidate; ties go to the smaller id; fewer candidates give fewer rows.
    Vectors of different lengths aren't compared. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    sized = lambda df: df.select("vec_id", "vector", F.size("vector").cast("long").alias("width")).where("width > 0")
    vectors, queries = sized(vectors), sized(queries)
    n, m = vectors.count(), queries.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(1, math.ceil(n / SHARD_ROWS))
    blocks = max(1, math.ceil(m / BLOCK_ROWS), min(2 * cores, m // 128))
    deal = lambda df, parts: df.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    # Each block goes to several tasks once there are more shards than one task should search.
    runs = max(1, math.ceil(shards / 64))
    met = (
        _packed(deal(queries, blocks))
        .select(F.col("part").alias("block"), "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
        .join(_packed(deal(vectors, shards)), ["part", "width"])
        .withColumn("run", F.pmod("part", F.lit(runs)))
        .repartition(blocks * runs, "block", "run")
        .sortWithinPartitions("block", "width", "run", "part")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, search = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, b=batch, r=row: b.column(b.schema.get_field_index(name))[r]
                matrix = lambda name, w: np.frombuffer(get(name).as_buffer(), "<i8").reshape(-1, w)
                now = get("block").as_py(), get("width").as_py(), get("run").as_py()
                if now != key:
                    if search:
                        yield search.result()
                    key = now
                    search = Search(np.frombuffer(get("query_ids").as_buffer(), np.int64), matrix("query_vectors", now[1]), k)
                exact = matrix("vectors", now[1])
                real = exact.astype(np.float64)
                tree = Ball(real, np.arange(len(real)))
                search.visit(tree, np.arange(len(search.ids)), np.frombuffer(get("ids").as_buffer(), np.int64), real, exact)
        if search:
            yield search.result()

    found = met.mapInArrow(run, "query_id long, rank int, vec_id long, score long")
    if runs == 1:
        return found
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    merged = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.below")).alias("score")
    )


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``floor(scale * x)`` of each component; vectors that are null, or hold a null or a
    component that isn't finite, are left out."""
    real = F.col("embedding").cast("array<double>")
    finite = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(real, lambda x: F.floor(x * F.lit(scale))).alias("vector")
    )

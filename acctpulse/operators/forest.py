"""Isolation forest over the per-account anomaly features, as a Spark job.

Method (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008): ``n_trees`` trees, each
grown on ``psi = min(max_samples, n)`` accounts drawn without replacement, with height
limit ceil(log2 psi). An account's anomaly score is 2^(-E[h] / c(psi)), where h is
the depth at which it reaches a leaf plus c(m) for a leaf holding m training accounts,
and c(m) = 2 H(m-1) - 2 (m-1) / m.

Distribution:

1. Sampling: every account gets, per tree, a uniform number from
   ``xxhash64(seed, tree, account_id)``. Rows are exploded per tree and filtered by a
   threshold a little above psi / n inside the same codegen stage, so only about psi
   rows per tree survive; the psi smallest per tree are kept by a window over those
   survivors. The draw depends only on the seed and the ids, not on partitioning.
2. Growing: ``groupBy("tree").applyInPandas`` grows one tree per task with NumPy on
   its psi rows, sorted by account id first so the result is deterministic.
3. Scoring: the model (at most n_trees x (2 psi - 1) nodes, a fixed bound) is
   broadcast and every account is scored in ``mapInPandas``, batch-vectorised.
4. Cut: accounts scoring above the exact (1 - contamination) quantile are flagged;
   the quantile is found by ``selection.exact_quantile`` without collecting scores.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, HealthConfig
from ..session import checkpoint_root
from .selection import exact_quantile

FEATURES = ("variance", "max_mean_ratio", "m1_share", "zero_months")

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
    ]
)

EULER_GAMMA = 0.5772156649015329

# The tree-growing and scoring functions run in Python workers; shipping this module
# by value means executors need nothing installed beyond NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m) = 2 H(m-1) - 2 (m-1) / m; c(1) = c(0) = 0, c(2) = 1."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    k = m[big] - 1.0
    # Exact harmonic numbers for small arguments, the asymptotic series beyond.
    small = k <= 1000
    h = np.empty_like(k)
    if small.any():
        table = np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, 1001))])
        h[small] = table[k[small].astype(int)]
    if (~small).any():
        kk = k[~small]
        h[~small] = np.log(kk) + EULER_GAMMA + 1.0 / (2 * kk) - 1.0 / (12 * kk * kk)
    out[big] = 2.0 * h - 2.0 * k / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node tuples
    (node, feature, threshold, left, right, leaf_value), feature -1 for leaves."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, 0.0])
        if depth >= height_limit or idx.size <= 1:
            nodes[node_id][5] = depth + float(average_path_length(idx.size))
            return node_id
        xs = x[idx]
        lo = xs.min(axis=0)
        hi = xs.max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if cand.size == 0:
            nodes[node_id][5] = depth + float(average_path_length(idx.size))
            return node_id
        f = int(cand[rng.integers(cand.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = xs[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][1:5] = [f, thr, left, right]
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def _grower(seed: int, height_limit: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("account_id", kind="mergesort")
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = grow_tree(x, rng, height_limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "leaf_value"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32"})

    return grow


def pack_model(rows: list, n_trees: int) -> dict[str, np.ndarray]:
    width = max(int(r["node"]) for r in rows) + 1
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.zeros((n_trees, width))
    left = np.zeros((n_trees, width), dtype=np.int64)
    right = np.zeros((n_trees, width), dtype=np.int64)
    leaf = np.zeros((n_trees, width))
    for r in rows:
        t, n = int(r["tree"]), int(r["node"])
        feat[t, n] = r["feature"]
        thr[t, n] = r["threshold"]
        left[t, n] = r["left"]
        right[t, n] = r["right"]
        leaf[t, n] = r["leaf_value"]
    return {"feature": feat, "threshold": thr, "left": left, "right": right, "leaf": leaf}


def path_lengths(model: dict[str, np.ndarray], x: np.ndarray, max_depth: int) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees, vectorised per tree."""
    feat, thr, left, right, leaf = (model[k] for k in ("feature", "threshold", "left", "right", "leaf"))
    rows = np.arange(x.shape[0])
    total = np.zeros(x.shape[0])
    for t in range(feat.shape[0]):
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(max_depth + 1):
            f = feat[t, node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = x[rows, np.maximum(f, 0)] < thr[t, node]
            node = np.where(inner, np.where(go_left, left[t, node], right[t, node]), node)
        total += leaf[t, node]
    return total / feat.shape[0]


def _scorer(bc_model, psi: int, height_limit: int):
    norm = float(average_path_length(psi)) or 1.0

    def score(batches):
        model = bc_model.value
        for pdf in batches:
            x = pdf[list(FEATURES)].to_numpy(dtype=float)
            h = path_lengths(model, x, height_limit)
            yield pd.DataFrame({"account_id": pdf["account_id"], "anomaly_score": np.power(2.0, -h / norm)})

    return score


def tree_samples(feats: DataFrame, n: int, psi: int, cfg: HealthConfig) -> DataFrame:
    """``psi`` accounts per tree, the ones with the smallest per-tree hash draw."""
    oversample = 1.0
    while True:
        p = min(1.0, oversample * (psi + 6.0 * math.sqrt(psi) + 16.0) / n)
        h = F.xxhash64(F.lit(cfg.seed), F.col("tree"), F.col("account_id"))
        u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
        cand = (
            feats.select("*", F.explode(F.sequence(F.lit(0), F.lit(cfg.n_trees - 1))).alias("tree"))
            .withColumn("_u", u)
            .where(F.col("_u") < F.lit(p))
        )
        w = Window.partitionBy("tree").orderBy("_u", "account_id")
        sample = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= psi).drop("_u", "_rn")
        if p >= 1.0:
            return sample
        full_trees = cand.groupBy("tree").count().where(F.col("count") >= psi).count()
        if full_trees == cfg.n_trees:
            return sample
        oversample *= 2.0


def isolation_forest_flags(features: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Anomaly score per account and a flag for the most isolated ``contamination``."""
    spark = features.sparkSession
    checkpoint_root(spark)
    feats = features.select(
        "account_id", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    ).checkpoint(eager=True)
    n = feats.count()
    if n == 0:
        return spark.createDataFrame([], SCORE_SCHEMA).withColumn("anomaly_flag", F.lit(None).cast("boolean"))
    psi = min(cfg.max_samples, n)
    height_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    sample = tree_samples(feats, n, psi, cfg)
    nodes = sample.groupBy("tree").applyInPandas(_grower(cfg.seed, height_limit), NODE_SCHEMA).collect()
    model = pack_model(nodes, cfg.n_trees)
    bc = spark.sparkContext.broadcast(model)
    scored = feats.mapInPandas(_scorer(bc, psi, height_limit), SCORE_SCHEMA).checkpoint(eager=True)
    cut = exact_quantile(scored, "anomaly_score", 1.0 - cfg.contamination)
    return scored.withColumn("anomaly_flag", F.col("anomaly_score") > F.lit(float(cut)))

"""Toxic passages: maximum-scoring segments over the log-odds of words.

Labelled documents give each word its log-odds of occurring in a toxic text rather than a
clean one, smoothed by a Dirichlet prior that follows the word's overall frequency; what
counts is the lower end of their credible interval, so a word seen by chance in a few
toxic texts has no weight. All words without a weight count slightly below zero. One scan then finds every maximal segment of a
text, the passages that no neighbouring words could raise.

By chance alone the best segment of a text follows an extreme-value distribution whose
location grows with the logarithm of its length. It is fitted to the texts labelled clean,
and a logistic curve over a text's tail probability and total gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from .tables import stored
from .words import NON_ALPHANUMERIC, slices

#: Most labelled documents that the model is fitted on; which ones, a hash of the id decides.
TRAINING_ROWS = 20_000
#: Strength of the prior, as a share of each word's own frequency.
PRIOR_SHARE = 0.1
#: Standard deviations between the log-odds and the lower end that counts.
INTERVAL = 2.5
#: Least weight of a word; weaker ones say too little to start a passage.
LEAST_WEIGHT = 1.0
DRIFT = 0.25
THRESHOLD = 0.7


def maximal_segments(values: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of positive values, where
    ``gaps[i]`` is the cost between value i - 1 and value i. Linear time (Ruzzo, Tompa)."""
    total, stack = 0.0, []
    for i, value in enumerate(values):
        total -= gaps[i]
        first, left, right = i, total, total + value
        total = right
        while stack:
            # The last segment that starts below this one; those after it can't be extended.
            at = len(stack) - 1
            while at >= 0 and stack[at][2] >= left:
                at = stack[at][4]
            if at < 0 or stack[at][3] >= right:
                break
            first, left = stack[at][0], stack[at][2]
            del stack[at:]
        else:
            at = -1
        stack.append((first, i, left, right, at))
    return [(first, last, right - left) for first, last, left, right, _ in stack]


@dataclass
class Lexicon:
    """Words with a positive weight, by ascending hash."""

    words: np.ndarray
    weights: np.ndarray

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that have a weight, and those weights."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hits = np.flatnonzero(self.words[at] == hashes)
        return hits, self.weights[at[hits]]


def passages(at: np.ndarray, words: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float]]:
    """Toxic passages (first word, end, score) from the places, hashes and weights of all
    occurrences of weighted words in a text.

    All occurrences shape the passages. Within one, a word then counts only where it comes
    first, so repeating a word doesn't make a passage worse.
    """

    def found(chosen: np.ndarray) -> list[tuple[int, int, float]]:
        gaps = (np.diff(at[chosen], prepend=at[chosen[0]] - 1) - 1) * DRIFT
        return maximal_segments(weights[chosen].tolist(), gaps.tolist())

    out = []
    for a, b, _ in found(np.arange(len(at))) if len(at) else ():
        first = a + np.sort(np.unique(words[a : b + 1], return_index=True)[1])
        out += [(int(at[first[i]]), int(at[first[j]]) + 1, score) for i, j, score in found(first)]
    return out


def text_segments(texts: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text its number of words and its toxic passages (first word, end, score)."""
    for part in slices(texts, NON_ALPHANUMERIC, fold_case=True):
        hits, values = lexicon(part.hashes)
        cuts = np.searchsorted(hits, part.bounds)
        for i in range(len(part.bounds) - 1):
            own = slice(cuts[i], cuts[i + 1])
            yield int(part.bounds[i + 1] - part.bounds[i]), passages(hits[own] - part.bounds[i], part.hashes[hits[own]], values[own])


@dataclass
class Model:
    lexicon: Lexicon
    location: float = 0.0
    scale: float = 1.0
    curve: tuple[float, float, float] = (-6.0, 0.0, 0.0)

    def features(self, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, float]:
        """Minus the logarithm of the tail probability of the best segment, and the total."""
        if not segments:
            return 0.0, 0.0
        best = max(score for *_, score in segments)
        x = (best - self.location) / self.scale - np.log(max(n_words, 1))
        tail = -np.expm1(-np.exp(-x)) if x < 30 else np.exp(-x)
        return min(50.0, -float(np.log(max(tail, 1e-22)))), float(np.log1p(sum(score for *_, score in segments)))

    def score(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        a, b = self.features(n_words, segments)
        return float(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * a + self.curve[2] * b))))


def log_odds(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Lower ends of the log-odds of words seen in so many toxic and clean texts."""
    prior = PRIOR_SHARE * (toxic + clean)
    whole = PRIOR_SHARE * (all_toxic + all_clean)
    odds = lambda n, of: np.log((n + prior) / (of + whole - n - prior))
    spread = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return odds(toxic, all_toxic) - odds(clean, all_clean) - INTERVAL * spread


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Null ids and labels don't count; an id labelled twice is toxic if one label says so.
    At most ``TRAINING_ROWS`` labelled documents are used. Without both kinds of text the
    model finds no passages and scores every text alike.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    # The labels are few by the limit above, so they can go to every task.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy().astype(np.int64)
            for part in slices(batch.column(0), NON_ALPHANUMERIC, fold_case=True):
                text = part.text_of_words()
                order = np.lexsort((part.hashes, text))
                words, text = part.hashes[order].view(np.int64), text[order]
                new = np.ones(len(words), dtype=bool)
                new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
                toxic = label[part.first + text[new]]
                yield pa.RecordBatch.from_arrays([pa.array(words[new]), pa.array(toxic), pa.array(1 - toxic)], ["word", "toxic", "clean"])

    counts = (
        texts.mapInArrow(count, "word long, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    whole = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    # Only words of at least two toxic texts of the bounded sample reach the Spark driver.
    seen = counts.where("toxic > 1").toArrow()
    words, toxic, clean = (seen[name].to_numpy() for name in ("word", "toxic", "clean"))
    weights = log_odds(toxic, clean, *(float(n or 0) for n in whole)) if whole[0] and whole[1] else np.zeros(len(words))
    strong = weights >= LEAST_WEIGHT
    words, weights = words.view(np.uint64)[strong], weights[strong]
    order = np.argsort(words)
    model = Model(Lexicon(words[order], weights[order]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, max((s for *_, s in found), default=0.0), sum(s for *_, s in found)) for n, found in text_segments(batch.column(0), model.lexicon)]
            columns = [np.array([r[i] for r in rows], dtype=float) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column(1).cast(pa.float64())], ["n", "best", "total", "toxic"])

    seen = texts.mapInArrow(measure, "n double, best double, total double, toxic double").toArrow()
    n, best, total, toxic = (seen[name].to_numpy() for name in ("n", "best", "total", "toxic"))
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 1e-3
        model.curve = (float(np.log(share / (1 - share))), 0.0, 0.0)
        return model
    chance = best[(toxic == 0) & (best > 0)]
    # Moments of the extreme-value distribution; texts without a segment say nothing of it.
    model.scale = max(0.25, float(np.std(chance)) * np.sqrt(6) / np.pi) if len(chance) > 9 else 0.5
    lengths = np.log(np.maximum(n[(toxic == 0) & (best > 0)], 1))
    model.location = float(np.mean(chance) - model.scale * (np.mean(lengths) + np.euler_gamma)) if len(chance) > 9 else 0.0
    segments = lambda i: [(0, 1, best[i]), (0, 1, total[i] - best[i])] if best[i] else []
    x = np.array([model.features(int(n[i]), segments(i)) for i in range(len(n))])
    model.curve = _logistic(x, toxic)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from the threshold on) and ``passages``, the
    toxic segments as first word, end and score.

    A null text counts as empty. Other columns stay; columns of those names are replaced.
    """
    names = ("score", "predicted", "passages")
    kept = docs.drop(*names)
    passage = StructType().add("start", "integer").add("end", "integer").add("score", "double")
    kinds = (DoubleType(), IntegerType(), ArrayType(passage))
    schema = StructType([*kept.schema, *(StructField(n, k) for n, k in zip(names, kinds, strict=True))])
    item = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(text_segments(batch.column(batch.schema.get_field_index("text")), model.lexicon))
            scores = np.array([model.score(*one) for one in found])
            spans = [[{"start": a, "end": b, "score": s} for a, b, s in segments] for _, segments in found]
            new = [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)), pa.array(spans, item)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    return kept.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below the threshold, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([model.score(*one) < THRESHOLD for one in text_segments(texts, model.lexicon)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    model = fit(docs, labels.where(~held_out(3)))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(held_out(3), F.lit(False)).alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages")
    )

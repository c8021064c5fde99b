"""The language model's counts against brute force, and its gain over single words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctpulse.llm import restaurants


def sentences(n: int) -> list[str]:
    """Made-up texts in which the word after a common one depends on it."""
    draw = random.Random(n)
    follow = {"the": "cat dog sun".split(), "we": "run sing eat".split(), "of": "gold iron clay".split()}
    return [" ".join(f"{w} {draw.choice(follow[w])}" for w in draw.choices(list(follow), k=draw.randint(3, 30))) for _ in range(n)]


def test_counts_and_base_scores_equal_brute_force(spark):
    texts = [None, "", " \t\n", "THE cat sat É é", "unseen words alone", "the " * 3_000, *sentences(300), "the cat", "the cat"]
    rows = [(i, t, i % 5 != 4, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seen boolean, score string").repartition(3)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: [*(t or "").translate(fold).encode().split(), None] for i, t, *_ in rows}  # None: the end
    counts = Counter(w for i, _, seen, _ in rows if seen for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    got = restaurants.text_scores(docs, F.col("seen")).collect()
    assert len(got) == len(rows)
    for r in got:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.trained) == (len(own), sum(counts[w] > 0 for w in own), total, r.doc_id % 5 != 4)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert math.isfinite(r.score) and r.score < 0
    unseen = [r for r in got if not r.trained and r.doc_id > 5]
    # Contexts must help on texts that were not learnt from.
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert restaurants.text_scores(docs.where("false"), F.col("seen")).count() == 0


def test_common_words_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(restaurants, "MARKERS", 5)
    # "local" fills one text and is missing elsewhere; "w7" is rare in every single text.
    texts = ["local " * 50] + [" ".join([*(f"u{i}x{j}" for j in range(60)), "w7", "a", "b", "c", "d"]) for i in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [restaurants.contexts(docs.repartition(n)).words.tolist() for n in (1, 3, 20)]
    assert found[0] == found[1] == found[2]
    common = restaurants.contexts(spark.createDataFrame([("w7 a b c d",)], "text string"))
    assert found[0] == common.words.tolist()


def test_every_word_is_a_context(spark):
    # Made-up words, all equally rare: each "k" is always followed by its own "v".
    draw = random.Random(7)
    texts = [(i, " ".join(f"k{n} v{n}" for n in draw.choices(range(600), k=20))) for i in range(1_500)]
    got = restaurants.text_scores(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    score, base = got.where("not trained").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.75 * base


def test_pairs_of_words_are_counted_exactly(spark):
    rows = [(t, i % 2, i % 3 != 0) for i, t in enumerate([None, "", "a", "a b a b", *sentences(80)])]
    pairs = {i: Counter() for i in (0, 1)}
    for text, block, trained in rows:
        words = [None, *(text or "").split(), None]
        for pair in zip(words, words[1:]):
            pairs[block][pair] += trained
    total = pairs[0] + pairs[1]
    docs = spark.createDataFrame(rows, "text string, block long, trained boolean").repartition(4)
    got = restaurants.pair_counts(docs, 3).collect()
    assert len(got) == 6
    for block, own in pairs.items():
        counts = np.concatenate([restaurants.unpack(bytes(r.counts), r.size) for r in got if r.block == block])
        assert sorted(counts.tolist()) == sorted(total[pair] for pair in own)


def test_probabilities_after_a_word_add_up_to_one():
    pairs, chances = np.array([5.0, 1, 0, 0]), np.array([0.1, 0.2, 0.3, 0.4])
    assert restaurants.after_word(pairs, np.full(4, 6.0), chances).sum() == pytest.approx(1)
    assert restaurants.after_word(np.zeros(4), np.zeros(4), chances) == pytest.approx(chances)

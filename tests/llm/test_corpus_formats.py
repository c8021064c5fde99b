"""Packing, search, archives, transcripts and the language model on small made-up input."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctpulse.llm import archives, nearest, packing, restaurants, transcripts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*" \n\tab'sé1.!日", "<|endoftext|>"]), max_size=40).map("".join))
def test_ids_are_those_of_the_tokenizer(text):
    if not hasattr(test_ids_are_those_of_the_tokenizer, "pair"):
        from tokenizers import Tokenizer

        path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
        test_ids_are_those_of_the_tokenizer.pair = packing.Encoder(path), Tokenizer.from_file(path)
    encoder, tokenizer = test_ids_are_those_of_the_tokenizer.pair
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once_without_padding(spark):
    texts = [None, "", "a", "b " * 5_000, *(f"word{i} " * (i * 7 % 900) for i in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs).toPandas()
    whole = pieces.groupby("doc_id").agg(n=("length", "sum"), tokens=("doc_tokens", "first"))
    assert len(whole) == len(texts) and (whole.n == whole.tokens).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert (n := own.length.sum()) <= 1024 and n & (n - 1) == 0
    assert packing.pack(docs.where("false")).count() == 0


def test_the_best_vectors_are_exact_with_ties(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (3_000, 6))
    vectors[500:1_500] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in nearest.top_k(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in range(0, 3_000, 20):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(3_000), -scores)) if j != i][:5]
        assert got[i] == [(j, scores[j]) for j in order]
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [0.5, -0.01])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.integer_vectors(odd).collect()] == [(4, [32, -1])]


def test_archives_give_back_every_page_in_order(spark):
    pages = [(i, f"http://www.h{i % 3}.org/p{i % 5}", f"body {i % 7}\r\n\r\n é") for i in range(60)]
    pages += [(90, None, None), (91, "x\r\ny", ""), (92, "https://a.b/c", "long " * 50_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    got = archives.archived(table.withColumn("captured_at", F.timestamp_seconds("page_id"))).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in got] == sorted((r.url_key, r.captured_at, r.page_id) for r in got)
    last = {html or "": max(i for i, _, h in pages if (h or "") == (html or "")) for _, _, html in pages}
    for r in got:
        body = dict((i, h or "") for i, _, h in pages)[r.page_id]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert (r.refers_to or r.page_id) == last[body] and (r.record_type == "revisit") == (r.refers_to is not None)
    assert len(got) == len(pages)


def test_runs_merge_in_order():
    runs = [sorted(np.random.default_rng(k).integers(0, 50, k * 3 + 1).tolist()) for k in range(7)]
    for k in range(8):
        assert list(archives.merge(runs[:k])) == sorted(x for run in runs[:k] for x in run)


# The chat turns below are made up for the test.
def test_speakers_are_recovered_and_long_conversations_are_one_path(spark):
    rows = []
    for conv in range(60):
        for turn in range(900 if conv == 0 else 6):
            asks = turn % 2 == 0
            label = None if conv % 3 == 0 else "user" if asks else "assistant"
            rows.append((conv, turn, label, f"What is {turn}?" if asks else f"It is a number.\n- {turn}\n- more\n" * 4))
    rows += [(99, 0, None, "User: hi there?\n### Assistant:\nhello"), (None, 1, "user", "x"), (98, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = transcripts.canonical_turns(table).collect()
    roles = {(r.conv_id, r.turn): r.role for r in got if r.conv_id < 60}
    assert roles == {(c, t): "user" if t % 2 == 0 else "assistant" for c, t, *_ in rows if c is not None and c < 60}
    mixed = sorted((r.part, r.role, r.rendered) for r in got if r.conv_id == 99)
    assert mixed == [(0, "user", "<|user|>\nhi there?\n"), (1, "assistant", "<|assistant|>\nhello\n")]


def test_the_model_beats_single_words_on_held_out_texts(spark):
    draw = np.random.default_rng(4)
    texts = []
    for i in range(400):  # two languages with their own common and rare words
        words = [f"{'ab'[i % 2]}{min(int(x), 400)}" for x in draw.zipf(1.4, 80)]
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string").repartition(3)
    got = restaurants.text_scores(docs, F.col("doc_id") % 5 != 1).toPandas()
    held = got[~got.trained]
    assert len(got) == 401 and held.score.sum() > held.base_score.sum()
    assert (got[got.doc_id == 900].n_tokens == 1).all() and np.isfinite(got.score).all()


def test_probabilities_add_up_to_one():
    counts = np.random.default_rng(3).integers(0, 6, (500, 3)).astype(float)
    counts[0] = 0
    known = (counts.sum(axis=1) > 0).sum()
    first = np.append((counts > 0).sum(axis=0), known).astype(float)
    model = restaurants.Restaurants(0.6, int(known), counts.sum(axis=0), [first])
    names = np.arange(500, dtype=np.uint64)
    *_, (_, _, chances) = model.sweeps(names, counts)
    unknown = chances[0] * (counts.sum(axis=1) == 0).sum() - chances[0]
    assert np.allclose(chances.sum(axis=0) - unknown, 1)

"""Exact duplicates against grouping whole texts, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from acctpulse.llm import copies

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_rows():
    draw = random.Random(3)
    long = " ".join(draw.choice(["née", "Über", "x9", "语言", "the", "a"]) for _ in range(30_000))
    texts = [None, "", "É", "é", "A b", "a B", "a  b", long, long.upper(), long + " ", "x" + long, "z" * 20_000, "Z" * 20_000, "z" * 20_001]
    rows = [(i, text, "r") for i, text in enumerate(texts)]
    rows += [(i, "one large group", "r") for i in range(100, 400)]
    return [*rows, (7, long, "r"), (None, "a b", "r"), (None, None, "r"), (None, "only here", "r"), (None, "only here", "r")]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: -1 if i is None else i)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[-1], len(ids), at == len(ids) - 1, digest) for at, i in enumerate(ids)]
    return sorted(out, key=str)


def test_copies_are_those_of_whole_texts(spark):
    rows = odd_rows()
    assert sorted(map(tuple, copies.exact_copies(table(spark, rows)).collect()), key=str) == expected(rows)
    assert copies.exact_copies(table(spark, rows).where("false")).count() == 0


def test_chunks_shared_by_different_texts_and_equal_identifiers(spark, monkeypatch):
    strong = copies.identifier
    weak = lambda chunk, words: strong(chunk, words) if words > 3 else F.array(F.length(chunk).cast("long"))
    monkeypatch.setattr(copies, "identifier", weak)
    rows = odd_rows()
    assert sorted(map(tuple, copies.exact_copies(table(spark, rows)).collect()), key=str) == expected(rows)


def test_one_document_of_each_group_stays_whole(spark):
    docs = table(spark, odd_rows())
    kept = copies.without_copies(docs)
    assert kept.columns == docs.columns
    want = [(i, digest) for i, _, _, stays, digest in expected(odd_rows()) if stays]
    got = [(r.doc_id, hashlib.sha256((r.text or "").translate(FOLD).encode()).hexdigest()) for r in kept.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_chunks_rebuild_the_text_and_survive_an_insertion(spark):
    draw = random.Random(4)
    text = " ".join("".join(draw.choices("etaoinshrdlué语", k=draw.randrange(1, 9))) for _ in range(30_000))
    cut = lambda t: spark.createDataFrame([(t,)], "t string").select(copies.chunks(F.col("t"))).first()[0]
    before, after = cut(text), cut("new words " + text)
    assert "".join(before).encode("latin-1").decode() == text
    assert len(set(before) & set(after)) > 0.8 * len(before) > 50

"""Source divergence against exact arithmetic over plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from acctpulse.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def odd_docs():
    draw = random.Random(11)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'é' * (i // 100)}" for i in range(400)]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "en", "fr", None]), draw.choice(["s0", "s0", "s0", "s1", "s2", None])
        text = " ".join(words[min(int(draw.expovariate(0.02)), 399)] for _ in range(draw.randrange(80)))
        rows.append((lang, source, text))
    rows += [("en", "silent", None), ("en", "silent", "12 34"), ("xx", "a", "rare"), ("xx", "b", ""), ("one", "a", "Aa aa AA_aa")]
    return [*rows, ("en", "long", "the The THE " * 40_000), *[("en", "s1", "copy copy text")] * 5]


def expected(rows, least_docs, top):
    counts, docs = {}, {}
    for lang, source, text in rows:
        found = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(found.keys())
    out = []
    f = lambda p, q: (p - q) ** 2 // q
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        whole = shares(sum(groups.values(), Counter()))
        each = {source: shares(c) for source, c in groups.items()}
        for source, p in each.items():
            pairs = [(other, sum(f(p[t], q[t]) for t in kept)) for other, q in each.items() if other != source]
            terms = [(t, f(p[t], whole[t])) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out += [(lang, source, part, *item, at + 1) for at, item in enumerate(items) if part == "pair" or at < top]
    return sorted(out)


def test_values_are_exact(spark):
    rows = odd_docs()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string").repartition(6)
    for least, top in ((3, 200), (1, 5)):
        assert sorted(map(tuple, divergence.source_divergence(docs, least, top).collect())) == expected(rows, least, top)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_small_batches_give_the_same_counts(monkeypatch):
    monkeypatch.setattr(divergence, "_TEXT_BYTES", 300)
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 50)
    names = sorted({(lang or "", source or "") for lang, source, _ in odd_docs()})
    rows = [{"lang": lang or "", "group": names.index((lang or "", source or "")), "text": text or ""} for lang, source, text in odd_docs()]
    batch = pa.RecordBatch.from_pylist(rows)
    listed = pa.Table.from_batches(divergence._count(iter([batch.slice(0, 7), batch.slice(7)]))).sort_by([("term", "ascending"), ("lang", "ascending")])
    counts = pa.Table.from_batches(divergence._merge(iter(listed.to_batches(max_chunksize=3)), 1)).to_pylist()
    want = Counter((r["group"], w.lower()) for r in rows for w in WORD.findall(r["text"]))
    assert {(r["group"], r["term"]): r["n"] for r in counts} == want and len(counts) == len(want)

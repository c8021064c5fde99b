"""How word use differs between the sources of a language, from counts held as bitmaps.

A group is one source of one language. Its share p of a term is in billionths, smoothed:
1 + floor(10^9 * (count + 1) / (N + V)), where N is the group's count of all kept terms and
V the number of terms kept for the language. The divergence of a share p from another, q,
is floor((p - q)^2 / q). A source differs from another by the sum over all kept terms, and
from its language by its most typical terms.

The sum over terms depends only on how many terms have count a in one group and count b in
the other. So terms of similar frequency are numbered together, and 64 of them share one
word of a bitmap for each (group, count). AND and a population count of two such words give
the joint cells of a pair, which are multiplied by the divergence of the two counts. Cells in
which a group has no such term follow by complement from the sizes of the others. Terms are
dealt over the cluster by language and frequency, so neither a language, a source nor a
frequent term is handled by one task alone.

Null text, lang and source count as empty. Repeated rows count each time. A language without
kept terms gives pairs with value 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SCALE = 1_000_000_000
LEAST_DOCS = 3
TOP_TERMS = 200

#: Bytes of text counted at once, and distinct counts kept before they are passed on.
_TEXT_BYTES = 12 << 20
_HELD_COUNTS = 1 << 19
#: Pairs of bitmap words compared at once.
_PAIRS = 1 << 19

#: A-Z become lower case; ASCII other than letters parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_LISTED = "lang string, term string, docs long, groups array<long>, counts array<long>"
_COUNTS = "lang string, group long, term string, n long, total long, leads boolean"
_SUMS = "group long, other long, value long"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, and for each the place of its text."""
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data is not None else b"").translate(_FOLD))
    spaced = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, folded])
    words = pc.ascii_split_whitespace(spaced)
    place = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    terms = pc.list_flatten(words)
    real = pc.not_equal(terms, "")
    return terms.filter(real), place[real.to_numpy(zero_copy_only=False)]


def _whole_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that never part the rows of one term."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            lang, term = rows["lang"][-1], rows["term"][-1]
            last = pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["term"], term))
            cut = rows.num_rows - pc.sum(last).as_py()
            if cut:
                yield rows.slice(0, cut)
            rest = rows.slice(cut)
    if rest:
        yield rest


def _codes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each distinct value, and the values by number."""
    coded = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _summed(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(["lang", "group", "term"], use_threads=False)
    return found.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(["lang", "group", "term", "n", "docs"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``_TEXT_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, "right")))
        yield batch.take(pa.array(np.arange(first, last)))  # copied, so its buffers hold these rows alone
        first = last


def _listed(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each term of a language, with its counts by group."""
    lang, langs = _codes(counts["lang"])
    term, terms = _codes(counts["term"])
    key = lang * len(terms) + term
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    ends = pa.array(np.append(first, len(key)), pa.int32())
    lists = lambda name: pa.ListArray.from_arrays(ends, pa.array(counts[name].to_numpy()[order]))
    yield from pa.table({
        "lang": langs.take(pa.array(lang[order][first])),
        "term": terms.take(pa.array(term[order][first])),
        "docs": np.add.reduceat(counts["docs"].to_numpy()[order], first),
        "groups": lists("group"),
        "counts": lists("n"),
    }).to_batches(max_chunksize=20_000)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each group, and in how many documents."""
    held: list[pa.Table] = []
    for batch in batches:
        for rows in _slices(batch):
            terms, place = _terms(rows.column("text"))
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            in_doc, n = np.unique(place * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
            groups, example, group = np.unique(rows.column("group").to_numpy(), return_index=True, return_inverse=True)
            keys, at = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True)
            held.append(pa.table({
                "lang": rows.column("lang").take(pa.array(example[keys // size])), "group": groups[keys // size],
                "term": coded.dictionary.take(pa.array(keys % size)),
                "n": np.bincount(at, n).astype(np.int64), "docs": np.bincount(at).astype(np.int64),
            }))
            if sum(len(part) for part in held) > _HELD_COUNTS:
                held = [_summed(held)]
                if len(held[0]) > _HELD_COUNTS // 2:
                    yield from _listed(held.pop())
    if held:
        yield from _listed(_summed(held) if len(held) > 1 else held[0])


def _merge(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Counts of the kept terms by group, from rows that are sorted by term and language."""
    for table in _whole_terms(batches):
        lang, term = _codes(table["lang"])[0], _codes(table["term"])[0]
        first = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
        kept = np.add.reduceat(table["docs"].to_numpy(), first) >= least_docs
        number = np.cumsum(np.isin(np.arange(len(lang)), first)) - 1
        sizes = pc.list_value_length(table["groups"]).to_numpy()
        groups, group = np.unique(pc.list_flatten(table["groups"]).to_numpy(), return_inverse=True)
        keys, at = np.unique(np.repeat(number, sizes) * len(groups) + group, return_inverse=True)
        n = np.zeros(len(keys), np.int64)
        np.add.at(n, at, pc.list_flatten(table["counts"]).to_numpy())
        number, leads = keys // len(groups), np.diff(keys // len(groups), prepend=-1) != 0
        total = np.add.reduceat(n, np.flatnonzero(leads))[number]
        stay, row = kept[number], pa.array(first[number[kept[number]]])
        yield from pa.table({
            "lang": table["lang"].take(row), "group": groups[(keys % len(groups))[stay]], "term": table["term"].take(row),
            "n": n[stay], "total": total[stay], "leads": leads[stay],
        }).to_batches()


def grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts with a number for each group, and the groups' names by number. Spark ships
    the names to all tasks as long as they are few."""
    names = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    groups = stored(docs.select(*names).distinct().withColumn("group", F.monotonically_increasing_id()), "groups")
    texts = docs.select(*names, F.coalesce("text", F.lit("")).alias("text")).join(groups, ["lang", "source"])
    return texts.select("lang", "group", "text"), groups


def term_counts(texts: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language: lang, group, term, n (count
    in this group), total (in the language) and leads (true for one group of each term)."""
    found = texts.mapInArrow(_count, _LISTED).repartition("lang", "term").sortWithinPartitions("term", "lang")
    return found.mapInArrow(lambda batches: _merge(batches, least_docs), _COUNTS)


def share(count: Column, everything: Column, terms: Column) -> Column:
    """The smoothed share in billionths; null if there are no terms. Worked out by long
    division, three digits a step, so that no product leaves 64 bits."""
    whole, rest, found = everything + terms, count + 1, F.lit(1)
    for digits in (1_000_000, 1_000, 1):
        found = found + F.call_function("div", rest * 1_000, whole) * digits
        rest = rest * 1_000 % whole
    return F.when(terms > 0, found)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _levels(term: np.ndarray, group: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bitmap words of each (group, count): word number, first row of the level, bits."""
    word, bit = term // 64, np.uint64(1) << (term % 64).astype(np.uint64)
    order = np.lexsort((p, group, word))
    word, g, level = word[order], group[order], p[order]
    new = np.ones(len(order), bool)
    new[1:] = (word[1:] != word[:-1]) | (g[1:] != g[:-1]) | (level[1:] != level[:-1])
    at = np.flatnonzero(new)
    return word[at], order[at], np.bitwise_or.reduceat(bit[order], at)


def _pair_sums(term: np.ndarray, group: np.ndarray, p: np.ndarray, zero: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For pairs of groups, the sum over terms that both have of
    f(a, b) - f(a, 0) - f(0, b) + f(0, 0), where f is the divergence of two counts."""
    word, row, bits = _levels(term, group, p)
    group, p, zero = group[row], p[row], zero[row]
    size = np.bincount(word)[word]
    first = np.searchsorted(word, word)
    f = lambda a, b: (a - b) ** 2 // b
    done = 0
    ends = np.cumsum(size)
    while done < len(word):
        last = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _PAIRS, "right")))
        i = np.repeat(np.arange(done, last), size[done:last])
        j = np.arange(len(i)) - np.repeat(np.cumsum(size[done:last]) - size[done:last], size[done:last]) + first[i]
        cell = np.bitwise_count(bits[i] & bits[j]).astype(np.int64)
        met = (cell > 0) & (group[i] != group[j])
        i, j, cell = i[met], j[met], cell[met]
        a, b, a0, b0 = p[i], p[j], zero[i], zero[j]
        value = cell * (f(a, b) - f(a, b0) - f(a0, b) + f(a0, b0))
        pairs, at = np.unique(group[i] * (group.max() + 1) + group[j], return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, at, value)
        yield pairs // (group.max() + 1), pairs % (group.max() + 1), sums
        done = last


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of pairs of groups over rows that are sorted by frequency, language and term."""
    for table in _whole_terms(batches):
        lang, langs = _codes(table["lang"])
        for number in range(len(langs)):
            rows = table.filter(pa.array(lang == number))
            groups, group = np.unique(rows["group"].to_numpy(), return_inverse=True)
            for one, other, sums in _pair_sums(_codes(rows["term"])[0], group, rows["p"].to_numpy(), rows["zero"].to_numpy()):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (groups[one], groups[other], sums)], ["group", "other", "value"])


def pair_divergence(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each group from each other group of its language, over all terms."""
    ordered = ["total", "lang", "term"]
    found = shares.select(*ordered, "group", "p", "zero").repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    found = found.select("lang", "term", "group", "p", "zero").mapInArrow(_compare, _SUMS)
    others = groups.select("lang", F.col("group").alias("other"), F.col("zero").alias("none"))
    different = F.col("group") != F.col("other")
    p, zero, none = F.col("p"), F.col("zero"), F.col("none")
    levels = shares.groupBy("lang", "group", "zero", "p").agg(F.count("*").alias("n")).join(others, "lang").where(different)
    # What a term adds if only one of both has it, counted for all terms that this one has.
    here = F.col("n") * (divergence(p, none) - divergence(zero, none))
    there = F.col("n") * (divergence(none, p) - divergence(none, zero))
    neither = F.coalesce(F.col("terms") * divergence(zero, none), F.lit(0))
    parts = [
        levels.select("group", "other", here.alias("value")),
        levels.select(F.col("other").alias("group"), F.col("group").alias("other"), there.alias("value")),
        groups.join(others, "lang").where(different).select("group", "other", neither.alias("value")),
    ]
    for part in parts:
        found = found.unionByName(part)
    return found.groupBy("group", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of a language: all others by their divergence (part ``pair``) and the
    terms most typical of it (part ``term``), as lang, source, part, item, value and rank."""
    texts, names = grouped(docs)
    counts = stored(term_counts(texts, least_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.sum("n").alias("everything"), F.sum(F.col("leads").cast("long")).alias("terms"))
    groups = names.join(counts.groupBy("group").agg(F.sum("n").alias("mine")), "group", "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["mine", "everything", "terms"])
    groups = stored(groups.withColumn("zero", share(F.lit(0), F.col("mine"), F.col("terms"))), "groups")
    shares = counts.join(groups.drop("lang", "source"), "group").withColumn("p", share(F.col("n"), F.col("mine"), F.col("terms")))
    p, q = F.col("p"), share(F.col("total"), F.col("everything"), F.col("terms"))
    typical = shares.select("group", F.col("term").alias("item"), "p", q.alias("q")).where("p > q")
    typical = typical.select("group", "item", divergence(p, F.col("q")).alias("value"))
    other = names.select(F.col("group").alias("other"), F.col("source").alias("item"))
    pairs = pair_divergence(shares, groups).join(other, "other").select("group", "item", "value")
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "item"))
    typical = typical.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumns({"part": F.lit("pair"), "rank": rank}).unionByName(typical)
    return ranked.join(names, "group").select("lang", "source", "part", "item", "value", "rank")

"""N-gram Jaccard join: which documents share at least a given part of their shingles.

Texts with the same words form a class and are represented by one document. MinHash
signatures are cut into bands, their number and length chosen for the recall asked for;
documents that agree in a band may be similar, and chains of them form candidate groups.
Within a group all pairs are compared on the full sets of shingles, block against block,
so that no task holds more than two blocks of a group and no pair becomes a row: a block
pair returns each document's number of partners and the part of the graph it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .groups import look_up, with_totals
from .tables import stored
from .words import NON_ALPHANUMERIC, Slice, slices

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9999
MOST_HASHES = 80
BLOCK = 256
_COLUMNS_AT_ONCE = 4_096


def choose_bands(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the longest bands that still find a pair at the threshold with the
    probability asked for, within so many hashes."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("more hashes are needed for this recall")
    return best


def shingles(part: Slice, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts in order, and the text of each. A text of fewer words
    than a shingle has one, of all its words."""
    values, inside = part.windows(size)
    text = part.text_of_words()[: len(values)]
    values, text = values[inside], text[inside]
    lengths = np.diff(part.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        values = np.concatenate([values, part.digests(3)[short]])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        values, text = values[order], text[order]
    return values, text


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, two hashes of the word sequence, and one hash for each band."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), NON_ALPHANUMERIC, fold_case=True):
                values, text = shingles(part)
                if not len(values):
                    continue
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                keys = np.zeros((len(starts), bands), dtype=np.uint64)
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(values * factor, starts)
                    keys[:, i // rows] = (keys[:, i // rows] ^ least) * np.uint64(0x9FB21C651E98DF25)
                    keys[:, i // rows] ^= keys[:, i // rows] >> np.uint64(31)
                own = text[starts]
                flat = pa.array(keys.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands, dtype=np.int32)), flat)
                digests = [pa.array(part.digests(salt)[own].view(np.int64)) for salt in (1, 2)]
                ids = batch.column(0).take(pa.array(part.first + own))
                yield pa.RecordBatch.from_arrays([ids, *digests, lists], ["doc_id", "a", "b", "bands"])

    return docs.mapInArrow(run, "doc_id long, a long, b long, bands array<long>")


def _linked(sets: list[np.ndarray], threshold: float, split: int) -> np.ndarray:
    """Whether each of the first ``split`` sets is similar to each of the others (all to all
    if ``split`` is their number)."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], np.cumsum(count > 1)[code[shared]] - 1
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    rest = slice(0 if split == len(sets) else split, len(sets))
    common = np.zeros((split, len(sets) - rest.start), dtype=np.float64)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS_AT_ONCE):
        own = slice(*np.searchsorted(code, (low, low + _COLUMNS_AT_ONCE)))
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE), dtype=np.float32)
        has[owner[own], code[own] - low] = 1
        common += has[:split] @ has[rest].T
    # As whole numbers, so that a similarity of exactly the threshold counts.
    return common * (1 + threshold) + 1e-6 >= threshold * (sizes[:split, None] + sizes[None, rest])


def _compared(pairs: DataFrame, threshold: float) -> DataFrame:
    """Compare the documents of each block pair: partners, and the smallest connected id."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].combine_chunks()]
        split = int((table["side"].to_numpy() == 0).sum())
        if not 0 < split:
            return out([], [], [])
        links = _linked(sets, threshold, split)
        near = np.zeros((len(ids), len(ids)), dtype=bool)
        if split == len(ids):
            near |= links
            np.fill_diagonal(near, False)
        else:
            near[:split, split:] = links
            near[split:, :split] = links.T
        partners, label = near @ copies, np.arange(len(ids))
        rank = np.argsort(np.argsort(ids))
        label = rank.copy()
        while True:
            least = np.where(near, label[None, :], len(ids)).min(axis=1, initial=len(ids))
            new = np.minimum(label, least)
            if (new == label).all():
                break
            label = new
        some = partners > 0
        return out(ids[some], np.sort(ids)[label[some]], partners[some])

    def out(*columns) -> pa.Table:
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("a", "b", "links"), columns, strict=True)})

    return pairs.groupBy("component", "low", "high").applyInArrow(run, "a long, b long, links long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """Replace the text by its sorted distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), NON_ALPHANUMERIC, fold_case=True):
                values, text = shingles(part)
                cuts = np.searchsorted(text, np.arange(len(part.bounds)))
                sets = [np.unique(values[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                rows = batch.slice(part.first, len(sets))
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *rows.columns[1:]], ["shingles", *batch.schema.names[1:]])

    return docs.mapInArrow(run, "shingles binary, doc_id long, copies long, component long, block long, blocks long")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """For every document its group and its number of partners.

    ``docs`` has doc_id (long, distinct) and text. Words are runs of letters and digits
    regardless of A-Z case, shingles five of them. Two documents are partners if their sets
    of shingles have a Jaccard similarity of at least ``threshold``; ``class_id`` is the
    smallest doc_id that a document is connected with by partners, itself included, and
    ``n_links`` counts its partners, copies among them. A text without words, or null, has
    no partners. Rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = stored(signatures(docs, *choose_bands(threshold, recall)), "signatures")
    members = with_totals(
        signed.select("doc_id", "a", "b"), ["a", "b"], F.col("doc_id"),
        [F.min("doc_id").alias("first"), F.count("*").alias("copies")],
        [F.min("first").alias("first"), F.sum("copies").alias("copies")],
    )
    members = stored(members.select("doc_id", "first", "copies"), "copies")
    chosen = members.where("doc_id = first").select("doc_id", "copies")

    keys = signed.join(chosen.select("doc_id"), "doc_id").select("doc_id", F.posexplode("bands").alias("band", "key"))
    least = keys.groupBy("band", "key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = keys.join(least, ["band", "key"]).select(F.col("doc_id").alias("a"), "b")
    groups = components(met)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.join(chosen, F.col("node") == F.col("doc_id")).select("doc_id", "copies", "component", "block", "blocks")
    sets = _shingle_sets(docs.join(dealt, "doc_id").select("text", "doc_id", "copies", "component", "block", "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "component", "doc_id", "copies", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    compared = stored(_compared(pairs, threshold), "links")
    joined = components(compared.select("a", "b")).withColumnRenamed("node", "first")
    links = compared.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    found = look_up(members, ["first"], F.col("doc_id"), joined.join(links, "first", "full")).select(
        "doc_id",
        F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each group, with all columns; rows without a doc_id stay."""
    later = similar_documents(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)

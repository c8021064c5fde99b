"""Substring dedup: passages that already stand in an earlier document, or earlier in the
same one, are removed.

Repeats are found by level-wise doubling. First come windows of half the length asked for.
Each full window is represented by the half-length window in it with the smallest hash, so
equal windows have equal representatives and only these are counted. Where a
representative is repeated, and only there, its windows are extended to the full length,
hashed and compared. What is removed depends on windows of that length alone, so the
doubling ends there.

A task first settles the repeats among its own texts and passes on the first copy of each
window only; a passage that a third of all documents share is thus shuffled once per task.
Equal windows have the same representative, so they meet under its hash, packed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import Slice, slices

WINDOW = 20
#: Windows that a task settles at once.
WINDOWS_AT_ONCE = 1 << 20


def _representatives(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``length`` words its representative hash and whether it lies in
    one text; and the hashes that repeat before a window without them could lie between."""
    half = length // 2
    grams, _ = part.windows(half)
    n = len(part.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.uint64)
    span, least, width = length - half + 1, grams, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    twice = [grams[:-d][grams[:-d] == grams[d:]] for d in range(1, span + 1)]
    _, inside = part.windows(length)
    return least, inside, np.unique(np.concatenate(twice))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Representatives of each document (word, doc_id) and how often they were met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                least, inside, twice = _representatives(part, length)
                text = part.text_of_words()[: len(least)]
                new = inside.copy()
                new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
                least, text = least[new], text[new]
                times = 1 + np.isin(least, twice).astype(np.int64)
                columns = [least.view(np.int64), ids[part.first + text], times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc_id", "times"])

    return docs.mapInArrow(run, "anchor long, doc_id long, times long")


_LATER = pa.list_(pa.int32())
_FIRST = pa.struct([("anchor", pa.int64()), ("hash", pa.int64()), ("at", pa.int32())])


def _first_copies(anchor: np.ndarray, name: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each window is the first of its kind by document and place."""
    order = np.lexsort((at, doc, name, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (name[order][1:] != name[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    first = np.zeros(len(order), dtype=bool)
    first[order[new]] = True
    return first


def _settled(docs: DataFrame, length: int) -> DataFrame:
    """Extend the windows at ``anchors``. ``later`` are starts that repeat an earlier window
    of the same task, ``first`` the other windows with their hashes."""

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        sizes = np.array([len(h[2]) for h in held])
        row = np.repeat(np.arange(len(held)), sizes)
        ids = np.array([h[0] for h in held], dtype=np.int64)
        at, anchor, name = (np.concatenate([h[i] for h in held]) for i in (2, 3, 4))
        first = _first_copies(anchor, name, ids[row], at)
        offsets = lambda keep: pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(held)))]).astype(np.int32))
        windows = pa.StructArray.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(name[first].view(np.int64)), pa.array(at[first])], fields=list(_FIRST))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([h[1] for h in held], pa.string()),
             pa.ListArray.from_arrays(offsets(~first), pa.array(at[~first])), pa.ListArray.from_arrays(offsets(first), windows)],
            ["doc_id", "text", "later", "first"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids, texts, anchors = batch.columns
            for part in slices(texts):
                least, inside, _ = _representatives(part, length)
                names = part.windows(length, 1)[0]
                own = anchors.slice(part.first, len(part.bounds) - 1).flatten().to_numpy().view(np.uint64)
                starts = np.flatnonzero(inside & np.isin(least, own))
                cuts = np.searchsorted(starts, part.bounds)
                for i in range(len(part.bounds) - 1):
                    mine = starts[cuts[i] : cuts[i + 1]]
                    if len(mine):
                        k = part.first + i
                        held.append((ids[k].as_py(), texts[k].as_py(), (mine - part.bounds[i]).astype(np.int32), least[mine], names[mine]))
                        count += len(mine)
                if count > WINDOWS_AT_ONCE:
                    yield from flush(held)
                    held, count = [], 0
        yield from flush(held)

    return docs.mapInArrow(run, "doc_id long, text string, later array<int>, first array<struct<anchor:long,hash:long,at:int>>")


def _packed(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """The stretches of ``values`` that start at ``cuts``, each as one binary value."""
    offsets = (np.append(cuts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _repeated_elsewhere(settled: DataFrame) -> DataFrame:
    """Starts of windows that stand earlier in a text of another task: doc_id and ``more``."""

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            doc = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            anchor, name, at = (lists.flatten().field(i).to_numpy() for i in range(3))
            if len(doc):
                cuts = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])]))
                columns = [pa.array(anchor[cuts]), pa.array(doc[cuts]), _packed(cuts, name), _packed(cuts, at)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "hashes", "places"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last may go on
            rest = table.slice(whole)
            yield from later(table.slice(0, whole))
        if rest is not None:
            yield from later(rest)

    def later(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        name = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.int64)
        at = [np.frombuffer(places, np.int32) for places in table["places"].to_pylist()]
        sizes, at = [len(places) for places in at], np.concatenate(at)
        anchor, doc = (np.repeat(table[c].to_numpy(), sizes) for c in ("anchor", "doc_id"))
        again = ~_first_copies(anchor, name, doc, at)
        doc, at = doc[again], at[again]
        if len(doc):
            order = np.argsort(doc, kind="stable")
            doc, at = doc[order], at[order]
            cuts = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[cuts]), pa.ListArray.from_arrays(pa.array(np.append(cuts, len(at)).astype(np.int32)), pa.array(at))], ["doc_id", "more"]
            )

    windows = settled.select("doc_id", "first").mapInArrow(by_anchor, "anchor long, doc_id long, hashes binary, places binary")
    found = windows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, more array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("more")).alias("more"))


def _without(docs: DataFrame, length: int) -> DataFrame:
    """Drop every word covered by a window that starts in ``later`` or ``more``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, *starts in zip(*(c for c in batch.columns[1:]), strict=True):
                words = text.as_py().encode().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for own in starts:
                    if own.is_valid:
                        at = own.values.to_numpy()
                        np.add.at(change, at, 1)
                        np.add.at(change, at + length, -1)
                keep = np.cumsum(change)[:-1] == 0
                texts.append(b" ".join(words[i] for i in np.flatnonzero(keep)).decode())
                removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["doc_id", "kept", "n_removed"])

    return docs.mapInArrow(run, "doc_id long, kept string, n_removed long")


def repeats_removed(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """What is left of each document that repeats earlier windows of ``length`` words.

    ``docs`` has doc_id (long, distinct) and text; a word is a run of characters other than
    blanks. "Earlier" goes by doc_id and then by place, over the texts as given. Gives
    doc_id, ``kept`` (the remaining words, joined by one space) and n_removed; documents
    that lose nothing may be missing. Null texts and null ids take no part.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = _anchors(docs, length)
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    found = anchors.select("anchor", "doc_id").join(repeated, "anchor")
    found = found.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    settled = stored(_settled(docs.join(found, "doc_id").select("doc_id", "text", "anchors"), length), "passages")

    more = _repeated_elsewhere(settled)
    return _without(settled.select("doc_id", "text", "later").join(more, "doc_id", "left"), length)


def passage_digests(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """For every document its words, how many were removed, and a digest of the others."""
    changed = repeats_removed(docs, length)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    whole = docs.select("doc_id", words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.sha2(F.array_join("words", " ").cast("binary"), 256).alias("whole")
    )
    return whole.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.sha2(F.col("kept").cast("binary"), 256), "whole").alias("kept_sha256"),
    )

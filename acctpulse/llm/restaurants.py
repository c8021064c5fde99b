"""Language-model scores from a hierarchical Pitman-Yor model.

Each context has a restaurant whose customers are the words met in it, and whose tables
are customers of the restaurant that all contexts share; that one draws on an even chance
for every known word and one for all unknown ones. These contexts are classes of the last
common word before a word. The classes are found from how common words follow each other,
by moving words between classes while the classes tell more about their successor.

Below them, every word is a context of its own for the word right after it, however rare it
is. Such a restaurant has discount 0, so it needs only exact counts of word pairs; it draws
on the class's restaurant with a strength that grows with its customers.

Given the totals of all restaurants, the seatings of different words are independent. A
Gibbs sweep therefore seats every word anew in one pass over the table of word counts,
and only the totals pass through the Spark driver. The probabilities of the last sweeps
are averaged. Texts are scored in blocks: a block asks for its distinct words and pairs once.
Pairs are counted in ranges of their hashes, which hold equal shares of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import BLANKS, mix, slices

MARKERS = 128
CLASSES = 8
SWEEPS = 4
KEPT_SWEEPS = 2
STRENGTH = 1.0
#: The strength of a word's own restaurant with n customers is the first times n to the second.
WORD_STRENGTH = 10.0, 0.7
BLOCK_ROWS = 8_192
#: Bytes of text for each range of word pairs.
RANGE_BYTES = 16 << 20
#: Word pairs are told apart by so many bits of their hash.
PAIR_BITS = 56
#: Word counts that a task gathers before it passes them on.
WAITING_WORDS = 1 << 20
#: The hash of the end of a text, counted as a word.
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Contexts:
    """Common words by ascending hash, and their classes from 1 on; 0 is the start of a text."""

    words: np.ndarray
    classes: np.ndarray

    def __call__(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The context of each word."""
        if not len(self.words) or not len(hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        own = np.where(self.words[at] == hashes, self.classes[at], 0)
        places = np.arange(1, len(hashes) + 1)
        last = np.concatenate([[0], np.maximum.accumulate(np.where(own > 0, places, 0))[:-1]])
        begins = np.repeat(bounds[:-1], np.diff(bounds))
        return np.where(last > begins, own[last - 1], 0)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, hashed words with an end after each text, and the texts' bounds."""
    for part in slices(texts, BLANKS, fold_case=True):
        yield part.first, np.insert(part.hashes, part.bounds[1:], END), part.bounds + np.arange(len(part.bounds))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """The hash of each word with the one before it; a text begins after an end."""
    before = np.concatenate([[END], hashes[:-1]])
    return mix(before * np.uint64(3) + hashes) >> np.uint64(64 - PAIR_BITS)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with all first bytes together, then all second ones, and so on up to the
    last byte that any of them needs."""
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)
    width = (int(numbers.max()).bit_length() + 7) // 8 if len(numbers) else 0
    return bytes([width]) + planes[:, :width].T.tobytes()


def unpack(data: bytes, length: int) -> np.ndarray:
    planes = np.zeros((length, 8), np.uint8)
    planes[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], length).T
    return planes.view("<u8").reshape(-1)


def pair_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """How often each pair of neighbouring words occurs in the trained texts.

    Gives block, range, size and counts: the packed counts of the block's distinct pairs in
    this range of hashes, by ascending hash.
    """
    edges = np.array([(i << PAIR_BITS) // ranges for i in range(ranges + 1)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, used = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for name in np.unique(blocks):
                rows = np.flatnonzero(blocks == name)
                own, keys = used[rows].astype(np.uint64), []
                for first, hashes, bounds in _tokens(batch.column(0).take(pa.array(rows))):
                    # The lowest bit tells whether the pair is learnt from.
                    keys.append(_pairs(hashes) << np.uint64(1) | np.repeat(own[first : first + len(bounds) - 1], np.diff(bounds)))
                keys = np.concatenate(keys)
                keys.sort()
                pairs = keys >> np.uint64(1)
                new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
                uses, pairs = np.add.reduceat(keys & np.uint64(1), new), pairs[new]
                at = np.searchsorted(pairs, edges)
                some = np.flatnonzero(np.diff(at))
                steps = [pack(np.diff(pairs[at[i] : at[i + 1]], prepend=edges[i])) for i in some]
                columns = [np.full(len(some), name), some, np.diff(at)[some], steps, [pack(uses[at[i] : at[i + 1]]) for i in some]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "range", "size", "steps", "uses"])

    def answer(asked: pa.Table) -> pa.Table:
        start = edges[asked["range"][0].as_py()]
        sizes, blocks = asked["size"].to_pylist(), asked["block"].to_numpy()
        pairs = [start + np.cumsum(unpack(d.as_py(), n), dtype=np.uint64) for d, n in zip(asked["steps"], sizes, strict=True)]
        uses = np.concatenate([unpack(d.as_py(), n) for d, n in zip(asked["uses"], sizes, strict=True)])
        every, at = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(at, uses, len(every)).astype(np.uint64)
        ends, found = np.cumsum([0, *sizes]), []
        for name in np.unique(blocks):
            # A block that lies in several batches asks several times.
            parts = [at[ends[i] : ends[i + 1]] for i in np.flatnonzero(blocks == name)]
            own = total[parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))]
            found.append((name, asked["range"][0].as_py(), len(own), pack(own)))
        return pa.table(dict(zip(("block", "range", "size", "counts"), map(pa.array, zip(*found, strict=True)), strict=True)))

    asked = docs.select("text", "block", "trained").mapInArrow(ask, "block long, range long, size long, steps binary, uses binary")
    return asked.groupBy("range").applyInArrow(answer, "block long, range long, size long, counts binary")


def after_word(pairs: np.ndarray, customers: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probabilities after a word that has so many customers, of which ``pairs`` chose the
    word in question; ``chances`` are the probabilities in the class's restaurant."""
    factor, power = WORD_STRENGTH
    strength = factor * np.maximum(customers, 1.0) ** power
    return (pairs + strength * chances) / (customers + strength)


def find_classes(follows: np.ndarray, classes: int) -> np.ndarray:
    """Classes of words from how often one follows another: words move to the class that
    raises the mutual information of neighbouring classes, until none does."""
    n = len(follows)
    own = np.arange(n) % classes
    follows = follows + 1e-9

    def information(own: np.ndarray) -> float:
        member = np.eye(classes)[own]
        joint = member.T @ follows @ member
        total, left, right = joint.sum(), joint.sum(axis=1), joint.sum(axis=0)
        return float((joint * np.log(joint * total / np.outer(left, right) + 1e-300)).sum())

    best = information(own) if n else 0.0
    for _ in range(20):
        moved = False
        for word in range(n):
            for to in range(classes):
                trial = own.copy()
                trial[word] = to
                value = information(trial)
                if value > best + 1e-9 * abs(best):
                    own, best, moved = trial, value, True
        if not moved:
            break
    return own + 1


def contexts(docs: DataFrame) -> Contexts:
    """Context classes from the common words of all texts."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, hashes, _ in _tokens(batch.column(0)):
                waiting.append(np.unique(hashes[hashes != END], return_counts=True))
                size += len(waiting[-1][0])
                if size > WAITING_WORDS:
                    yield merged(waiting)
                    waiting, size = [], 0
        if waiting:
            yield merged(waiting)

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = docs.select("text")
    most = texts.mapInArrow(common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = most.orderBy(F.desc("n"), "word").limit(MARKERS).toArrow()
    words = np.sort(found["word"].to_numpy().astype(np.int64).view(np.uint64))
    each = Contexts(words, np.arange(1, len(words) + 1))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = len(words) + 1, np.zeros((len(words) + 1) ** 2, np.int64)
        for batch in batches:
            for _, hashes, bounds in _tokens(batch.column(0)):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                own = words[at] == hashes
                total += np.bincount(each(hashes, bounds)[own] * size + at[own] + 1, minlength=size * size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    follows = np.zeros((len(words) + 1) ** 2)
    if len(words):
        pairs = texts.mapInArrow(neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        follows[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    follows = follows.reshape(len(words) + 1, -1)[1:, 1:]
    return Contexts(words, find_classes(follows, min(CLASSES, max(1, len(words)))))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables after so many customers for one dish have sat down one after another, where
    ``pull`` is the weight of a new table. From the 16th on they come in small groups."""
    tables = (customers > 0).astype(np.float64)
    who, seated = np.flatnonzero(customers > 1), 1
    while len(who):
        group = max(1, seated // 8)
        coming = np.minimum(group, customers[who] - seated)
        chance = pull[who] / (pull[who] + seated - discount * tables[who])
        tables[who] += draw.binomial(coming.astype(np.int64), np.clip(chance, 0, 1))
        seated += group
        who = who[customers[who] > seated]
    return tables


@dataclass
class Restaurants:
    """Totals of all restaurants after each sweep; the last entry of ``tables`` is the root's."""

    discount: float
    words: int
    customers: np.ndarray
    tables: list[np.ndarray] = field(default_factory=list)

    def sweeps(self, names: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Replay the sweeps for some words: tables by context, tables at the root, and the
        words' probabilities in each context under the totals before the sweep."""
        tables, root = (counts > 0).astype(float), (counts.sum(axis=1) > 0).astype(float)
        seed = int(mix(np.array([names.sum(dtype=np.uint64)]))[0]) if len(names) else 0
        draw = np.random.default_rng(seed)
        for totals in self.tables:
            shared = self._root(tables, root, totals)
            chances = self._context(counts, tables, shared, totals)
            pull = (STRENGTH + self.discount * totals[:-1])[None, :] * shared[:, None]
            tables = seat(counts.reshape(-1), pull.reshape(-1), self.discount, draw).reshape(counts.shape)
            even = np.full(len(counts), (STRENGTH + self.discount * totals[-1]) / (self.words + 1))
            root = seat(tables.sum(axis=1), even, self.discount, draw)
            yield tables, root, chances

    def _root(self, tables: np.ndarray, root: np.ndarray, totals: np.ndarray) -> np.ndarray:
        new = (STRENGTH + self.discount * totals[-1]) / (self.words + 1)
        return (tables.sum(axis=1) - self.discount * root + new) / (STRENGTH + totals[:-1].sum())

    def _context(self, counts: np.ndarray, tables: np.ndarray, shared: np.ndarray, totals: np.ndarray) -> np.ndarray:
        new = (STRENGTH + self.discount * totals[:-1])[None, :] * shared[:, None]
        return (counts - self.discount * tables + new) / (STRENGTH + self.customers)[None, :]

    def probabilities(self, names: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 of the probability in each context, averaged over the last sweeps."""
        kept = [chances for _, _, chances in self.sweeps(names, counts)][-KEPT_SWEEPS:]
        return np.log10(np.mean(kept, axis=0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def fit(words: DataFrame, places: int) -> Restaurants:
    """Sample the seating of all words (word, counts by context)."""
    counted = words.select(*[F.col("counts")[i].alias(f"c{i}") for i in range(places)], F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    row = counted.where("n > 0").agg(
        F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
        *[F.sum(f"c{i}") for i in range(places)], *[F.count_if(F.col(f"c{i}") > 0) for i in range(places)],
    ).first()
    number, once, twice = row[:3]
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    customers = np.array([n or 0 for n in row[3 : 3 + places]], dtype=float)
    model = Restaurants(discount, number, customers, [np.array([*row[3 + places :], number], dtype=float)])
    for _ in range(SWEEPS - 1):

        def sweep(batches: Iterator[pa.RecordBatch], model: Restaurants = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(places + 1)
            for batch in batches:
                *_, (tables, root, _) = model.sweeps(batch.column(0).to_numpy().view(np.uint64), _matrix(batch.column(1)))
                total += [*tables.sum(axis=0), root.sum()]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(places + 1)), pa.array(total)], ["place", "n"])

        sums = dict(words.mapInArrow(sweep, "place long, n double").groupBy("place").agg(F.sum("n")).collect())
        model = Restaurants(discount, number, customers, [*model.tables, np.array([sums.get(i, 0.0) for i in range(places + 1)])])
    return model


def text_scores(docs: DataFrame, training: Column, block: Column | None = None) -> DataFrame:
    """Score every text by a model of those where ``training`` holds.

    ``docs`` has doc_id and text; a null text is empty, and an empty one still has an end.
    Words are runs of characters other than blanks, with A-Z in lower case. ``block`` names
    some thousand rows that are stored together; without it the rows are dealt into blocks.
    Gives doc_id, trained, n_tokens, n_known, train_tokens, base_score (add-half smoothing
    of single words) and score, both as log10 probabilities of the whole text.
    """
    trained = F.coalesce(training, F.lit(True))
    docs = docs.select("doc_id", "text", trained.alias("trained"), (F.lit(None).cast("string") if block is None else block.cast("string")).alias("block"))
    if block is None:
        blocks = max(1, docs.count() // BLOCK_ROWS)
        docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("string")).repartition(blocks, "block")
    docs = docs.withColumn("block", F.xxhash64("block"))
    context = contexts(docs.where("trained"))
    places = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, used = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for name in np.unique(blocks):
                rows = np.flatnonzero(blocks == name)
                own, keys, uses = used[rows], [], []
                for first, hashes, bounds in _tokens(batch.column(0).take(pa.array(rows))):
                    text = first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                    keys.append(np.rec.fromarrays([hashes, context(hashes, bounds)]))
                    uses.append(own[text])
                hashes, place = (np.concatenate([k[f] for k in keys]) for f in ("f0", "f1"))
                order = np.lexsort((place, hashes))
                hashes, place, uses = hashes[order], place[order], np.concatenate(uses)[order]
                new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (place[1:] != place[:-1])]))
                n = np.add.reduceat(uses.astype(np.int32), new)
                columns = [np.full(len(new), name), hashes[new].view(np.int64), place[new].astype(np.int32), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "word", "place", "n"])

    asked = stored(docs.select("text", "block", "trained").mapInArrow(count, "block long, word long, place int, n int"), "words")
    sums = [F.sum(F.when(F.col("place") == i, F.col("n")).otherwise(0)).alias(f"c{i}") for i in range(places)]
    words = stored(asked.groupBy("word").agg(*sums).select("word", F.array(*[f"c{i}" for i in range(places)]).alias("counts")), "counts")
    model = fit(words, places)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _matrix(batch.column(1))
            chances = pa.array(model.probabilities(batch.column(0).to_numpy().view(np.uint64), counts).astype(np.float32).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(chances) + 1, places, dtype=np.int32)), chances)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts.sum(axis=1).astype(np.int64)), lists], ["word", "total", "chances"])

    known = words.mapInArrow(answer, "word long, total long, chances array<float>")
    # A block in several batches may ask twice for a word; it gets the same answer.
    answers = asked.select("block", "word", "place").join(known, "word")
    answers = answers.select("block", "word", "place", "total", F.get("chances", "place").alias("chance"))
    tokens, number = int(model.customers.sum()), model.words
    result = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(rows: pa.Table, table: pa.Table) -> pa.Table:
        texts, counts = rows.filter(pc.is_null(rows["range"])), rows.filter(pc.is_valid(rows["range"])).sort_by("range")
        # The context becomes part of the key, so one search finds both.
        key = lambda words, place: mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys = key(table["word"].to_numpy().view(np.uint64), table["place"].to_numpy())
        order = np.argsort(keys)
        keys, total, chance = keys[order], table["total"].to_numpy()[order], table["chance"].to_numpy()[order].astype(float)
        base = np.log10((total + 0.5) / (tokens + 0.5 * (number + 1)))
        slices = list(_tokens(texts["text"].combine_chunks())) if len(texts) else []
        pairs = np.unique(np.concatenate([np.unique(_pairs(hashes)) for _, hashes, _ in slices])) if slices else np.zeros(0)
        met = [unpack(d.as_py(), n) for d, n in zip(counts["counts"], counts["size"].to_pylist(), strict=True)]
        met = np.concatenate(met).astype(np.uint32) if met else np.zeros(0)
        parts = []
        for _, hashes, bounds in slices:
            at = np.searchsorted(keys, key(hashes, context(hashes, bounds)))
            before = np.concatenate([[0], total[at[:-1]]])
            before[bounds[:-1]] = total[at[bounds[1:] - 1]]  # as many texts begin as end
            own, place = np.unique(_pairs(hashes), return_inverse=True)
            full = np.log10(after_word(met[np.searchsorted(pairs, own)][place], before, 10.0 ** chance[at]))
            parts.append([np.diff(bounds), *(np.add.reduceat(v, bounds[:-1]) for v in ((total[at] > 0).astype(np.int64), base[at], full))])
        n, some, plain, full = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(4))
        columns = [texts["doc_id"], texts["trained"], n.astype(np.int64), some.astype(np.int64), np.full(len(n), tokens), plain, full]
        return pa.table(dict(zip((f.split()[0] for f in result.split(", ")), columns, strict=True)))

    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    counts = pair_counts(docs, 1 + size // RANGE_BYTES)
    rows = docs.select("block", "doc_id", "text", "trained").unionByName(counts, allowMissingColumns=True)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)

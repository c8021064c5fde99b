"""Packing token sequences: minimum bin slack over the multiset of remaining lengths.

Each document becomes token ids and an end id. Stretches of a full window are sequences
of their own; what remains of each document is packed with others. For each window the
longest remainder is placed, and dynamic programming over a bitset of reachable sums
picks the further lengths that come closest to the capacity; backtracking gives how many
of each length to take, and the same filling is repeated while the counts last.

Every Spark partition packs its own documents as they stream through, so nothing is
shuffled and memory stays bounded: only remainders that fill no window exactly wait for
the next rows. When too many wait, and at the end of the partition, they are cut to fill
windows, and the last one is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 1024
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
#: Encoded words kept by each Python worker; when there are more, it starts anew.
CACHED_WORDS = 500_000
ROWS_AT_ONCE = 256
#: Most tokens that wait for a window they fill exactly; beyond it, half of them are cut.
WAITING_TOKENS = 1 << 20

_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in
    their order, as the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Ids of a text as little-endian 32-bit integers.

    A space between two other characters always starts a new unit of a byte-level BPE, so
    words are encoded one by one and kept. Texts with other spacing are encoded whole, and
    so are those with an added token of the file, which has an id of its own.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        table = _byte_of_character()
        ranks = {bytes(table[c] for c in token): i for token, i in vocabulary.items() if set(token) <= table.keys()}
        self._added = {token["content"]: token["id"] for token in tokenizer.get("added_tokens") or ()}
        for token in self._added:
            ranks.pop(token.encode(), None)
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=self._added
        )
        self._encode = self._encoding.encode_ordinary

    def _ids(self, text: str) -> bytes:
        return self._bytes(self._encode(text))

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        ids = array("I", ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return self._bytes(self._encoding.encode(text, allowed_special="all"))
        if "  " in text or text.endswith(" "):
            return self._ids(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def fill_window(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take for one window: the longest, and of the rest those
    whose sum comes closest to the capacity. ``lengths`` ascend and have counts above 0."""
    longest = lengths[-1]
    left = capacity - longest
    mask = (1 << (left + 1)) - 1
    steps, reach = [], 1
    for length in reversed(lengths):
        have = min(counts[length] - (length == longest), left // length)
        if have <= 0:
            continue
        steps.append((length, have, reach))
        for _ in range(have):
            reach |= (reach << length) & mask
        if reach >> left:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, have, before in reversed(steps):
        taken = next(n for n in range(have + 1) if n * length <= total and before >> (total - n * length) & 1)
        total -= taken * length
        if taken:
            chosen[length] = chosen.get(length, 0) + taken
    return chosen


class Packer:
    """Places pieces (document, start, ids, tokens of the document) into numbered sequences."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list] = {}
        self.placed: list[tuple] = []

    def _place(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            self.placed.append((doc, start, len(ids) // 4, ids, tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        tokens, step = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), step):
            piece = (doc, at // 4, ids[at : at + step], tokens)
            if len(piece[2]) == step:
                self._place([piece])
            else:
                self.waiting.setdefault(len(piece[2]) // 4, []).append(piece)

    def fill(self) -> None:
        """Fill windows exactly, as long as the longest waiting pieces allow it."""
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        lengths = sorted(counts)
        while lengths:
            chosen = fill_window(lengths, counts, self.capacity)
            if sum(length * n for length, n in chosen.items()) < self.capacity:
                lengths.pop()  # these wait for further rows
                continue
            times = min(counts[length] // n for length, n in chosen.items())
            for _ in range(times):
                self._place([self.waiting[length].pop() for length, n in chosen.items() for _ in range(n)])
            for length, n in chosen.items():
                counts[length] -= n * times
                if not counts[length]:
                    del lengths[bisect_left(lengths, length)]
        self.waiting = {length: pieces for length, pieces in self.waiting.items() if pieces}
        if sum(length * len(pieces) for length, pieces in self.waiting.items()) > WAITING_TOKENS:
            self.cut(WAITING_TOKENS // 2)

    def cut(self, most: int = 0) -> None:
        """Cut waiting pieces into full windows, and the last of them into powers of two, until
        no more than ``most`` tokens wait."""
        pieces = [piece for length in sorted(self.waiting, reverse=True) for piece in self.waiting[length]]
        left = sum(len(piece[2]) // 4 for piece in pieces)
        self.waiting = {}
        pieces.reverse()
        while left > most:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left, window = left - room, []
            while room:
                doc, start, ids, tokens = pieces.pop()
                if len(ids) // 4 > room:
                    pieces.append((doc, start + room, ids[4 * room :], tokens))
                    ids = ids[: 4 * room]
                window.append((doc, start, ids, tokens))
                room -= len(ids) // 4
            self._place(window)
        for piece in pieces:
            self.waiting.setdefault(len(piece[2]) // 4, []).append(piece)


PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Pieces of all documents placed in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, and an empty one
    still gives the end id. ``ids`` holds little-endian unsigned 32-bit integers. The
    pieces of a sequence lie one after another from offset 0. ``tokenizer`` is the path of
    a byte-level BPE file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Repeated rows are packed as often as they come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    packer.add(doc, encoder.encode(text or "") + end)
                packer.fill()
                yield from _emit(packer)
        packer.cut()
        yield from _emit(packer)

    return docs.select("doc_id", F.col("text")).mapInArrow(run, PIECES)


def _emit(packer: Packer) -> Iterator[pa.RecordBatch]:
    if packer.placed:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = [pa.array(c, k) for c, k in zip(zip(*packer.placed, strict=True), kinds, strict=True)]
        packer.placed = []
        yield pa.RecordBatch.from_arrays(columns, names)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Per piece, a checksum of its ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Chat transcripts: who says what, recovered by a hidden Markov model.

A transcript comes in rows, each with a speaker label that may be missing or wrong, and a
text that may itself hold several turns behind markers such as ``User:`` or
``### Assistant:``. Speakers are the hidden states. Each piece of text shows a marker or
none, and features of its lines: length, questions, lists or code, number of lines. Their
frequencies and those of the next speaker are counted where markers are clear, and the
Viterbi path gives every piece a role. The pieces are then written in one canonical form.

Long conversations are cut into blocks of turns that different tasks handle. A block is
summed up by the best path between each pair of states at its ends, which gives the states
at all ends; each block then decodes its own pieces. The result is that of one path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Labels in use for each role.
LABELS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "prompter", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "gpt", "answer", "a"),
}
_STATE = {label: ROLES.index(role) for role, labels in LABELS.items() for label in labels}
_NAMES = "|".join(sorted(_STATE, key=len, reverse=True))
_MARKER = re.compile(rf"^[ \t]*(?:#+[ \t]*({_NAMES})[ \t]*:?[ \t]*$|<\|({_NAMES})\|>|\[({_NAMES})\]:?|\**({_NAMES})\**:)[ \t]*\n?", re.I | re.M)
BLOCK_TURNS = 256
#: Chance that a marker names another role than the speaker's.
WRONG_MARKER = 0.02
FEATURES = 8 * 2 * 2 * 2


def pieces(label: str | None, text: str | None) -> list[tuple[int, str]]:
    """Split a row at its markers into (marked state or -1, text)."""
    text, state = text or "", _STATE.get((label or "").strip().lower(), -1)
    found, at = [], 0
    for marker in _MARKER.finditer(text):
        if before := text[at : marker.start()].strip("\n"):
            found.append((state, before))
        state, at = _STATE[next(filter(None, marker.groups())).lower()], marker.end()
    return [*found, (state, text[at:].strip("\n"))]


def feature(text: str) -> int:
    """One number for the length, questions, lists or code, and lines of a piece."""
    size = min(7, max(0, len(text).bit_length() - 4))
    listed = bool(re.search(r"^(?:[-*] |\d+[.)] |```)", text, re.M))
    return ((size * 2 + ("?" in text)) * 2 + listed) * 2 + (text.count("\n") > 1)


@dataclass
class Model:
    """Logarithms of the chances of the first speaker, the next one and the features."""

    start: np.ndarray
    step: np.ndarray
    shows: np.ndarray

    def emission(self, marked: int, shown: int) -> np.ndarray:
        chance = self.shows[:, shown].copy()
        if marked >= 0:
            other = np.log(WRONG_MARKER / (len(ROLES) - 1))
            chance += np.where(np.arange(len(ROLES)) == marked, np.log(1 - WRONG_MARKER), other)
        return chance

    def summary(self, seen: list[tuple[int, int]], first: bool) -> np.ndarray:
        """Best score from each state before the block to each state at its end."""
        best = None
        for marked, shown in seen:
            here = self.emission(marked, shown)
            if best is None:
                best = (np.tile(self.start, (len(ROLES), 1)) if first else self.step) + here
            else:
                best = (best[:, :, None] + self.step[None]).max(axis=1) + here
        return best

    def path(self, seen: list[tuple[int, int]], before: int, end: int) -> list[int]:
        """Best states, given those before and at the end of the block (-1: free)."""
        score = (self.start if before < 0 else self.step[before]) + self.emission(*seen[0])
        back = []
        for marked, shown in seen[1:]:
            ways = score[:, None] + self.step
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.emission(marked, shown)
        state = int(score.argmax()) if end < 0 else end
        states = [state]
        for came in reversed(back):
            states.append(state := int(came[state]))
        return states[::-1]


_KEY = ("conv_id", "block")


def _dealt(turns: DataFrame) -> DataFrame:
    """Rows by conversation and block, each block in one partition and in order."""
    return turns.repartition(*_KEY).sortWithinPartitions(*_KEY, F.asc_nulls_last("turn"), "role", "text")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Keys and rows of the blocks in a partition; equal rows in a row count once."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, own in groupby(rows, key=lambda row: row[:2]):
        yield key, [row for row, _ in groupby(own)]


def _read(rows: list[tuple]) -> list[tuple]:
    """(turn, part, marked state, text) of every piece in a block."""
    return [(row[2], part, *piece) for row in rows for part, piece in enumerate(pieces(row[3], row[4]))]


def fit(turns: DataFrame) -> Model:
    """Count first speakers, next speakers and features over all marked pieces."""
    n = len(ROLES)
    size = n + n * n + n * FEATURES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for (_, block), rows in _groups(batches):
            last = None
            for _, _, state, text in _read(rows):
                if state >= 0:
                    total[n + n * n + state * FEATURES + feature(text)] += 1
                    if last is None and block == 0:
                        total[state] += 1
                    elif last is not None and last >= 0:
                        total[n + last * n + state] += 1
                last = state
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["what", "n"])

    total = np.zeros(size)
    sums = _dealt(turns).mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).toArrow()
    total[sums["what"].to_numpy()] = sums["n"].to_numpy()
    share = lambda x: np.log((x + 0.5) / (x + 0.5).sum(axis=-1, keepdims=True))
    return Model(share(total[:n]), share(total[n : n + n * n].reshape(n, n)), share(total[n + n * n :].reshape(n, FEATURES)))


def _ends(turns: DataFrame, model: Model) -> DataFrame:
    """States before and at the end of each block, for conversations of several blocks."""
    several = turns.select(*_KEY).distinct().groupBy("conv_id").count().where("count > 1").select("conv_id")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, block), rows in _groups(batches):
            seen = [(state, feature(text)) for _, _, state, text in _read(rows)]
            best = model.summary(seen, False), model.summary(seen, True)
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([block], pa.int64()), pa.array([np.concatenate(best).ravel()])], ["conv_id", "block", "best"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv, own in groupby(rows, key=lambda row: row[0]):
            blocks, back, score = [], [], None
            for _, block, best in own:
                inner, first = np.array(best).reshape(2, len(ROLES), len(ROLES))
                ways = first if score is None else score[:, None] + inner
                back.append(ways.argmax(axis=0).astype(np.int8))
                score = ways.max(axis=0)
                blocks.append(block)
            ends = [int(score.argmax())]
            for came in reversed(back[1:]):
                ends.append(int(came[ends[-1]]))
            ends.reverse()
            columns = [[conv] * len(blocks), blocks, [-1, *ends[:-1]], ends]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["conv_id", "block", "before", "last"])

    summed = _dealt(turns.join(several, "conv_id").select(turns.columns)).mapInArrow(sum_up, "conv_id long, block long, best array<double>")
    return summed.repartition("conv_id").sortWithinPartitions(*_KEY).mapInArrow(connect, "conv_id long, block long, before long, last long")


def canonical_turns(turns: DataFrame) -> DataFrame:
    """Role and canonical text of each piece of each conversation.

    ``turns`` has conv_id and turn (long), role and text; other columns are ignored. Rows
    without a conv_id are left out, those without a turn come last, and rows that are equal
    in all four count once. Gives conv_id, turn, part (from 0 within a row), role, and
    ``rendered``: a line ``<|role|>`` where the speaker changes, then the text. Joined in
    the order of conv_id, turn and part, these are the transcripts.
    """
    block = F.coalesce(F.floor(F.greatest("turn", F.lit(0)) / BLOCK_TURNS), F.lit(1 << 60)).cast("long")
    turns = turns.where("conv_id is not null").select("conv_id", block.alias("block"), "turn", "role", "text")
    model = fit(turns)
    result = "conv_id long, turn long, part int, role string, rendered string"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (conv, _), rows in _groups(batches):
            read, (before, last) = _read(rows), rows[0][5:]
            before, last = -1 if before is None else before, -1 if last is None else last
            states = model.path([(state, feature(text)) for _, _, state, text in read], before, last)
            for (turn, part, _, text), state in zip(read, states, strict=True):
                header = f"<|{ROLES[state]}|>\n" if state != before else ""
                out.append((conv, turn, part, ROLES[state], f"{header}{text}\n"))
                before = state
            if len(out) > 5_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        names = [field.split()[0] for field in result.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    known = turns.join(_ends(turns, model), list(_KEY), "left").select(*turns.columns[:2], "turn", "role", "text", "before", "last")
    return _dealt(known).mapInArrow(decode, result)

"""The packer on token counts alone: nothing is lost, padded or kept waiting without end."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from acctpulse.llm import packing


@pytest.mark.parametrize("sizes", [(600, 899), (1, 3_000), (512, 512)])
def test_pieces_fill_windows_and_few_tokens_wait(monkeypatch, sizes):
    monkeypatch.setattr(packing, "WAITING_TOKENS", 50_000)
    draw, packer, most = random.Random(1), packing.Packer(1_024, 7), 0
    lengths = [draw.randint(*sizes) for _ in range(4_000)]
    for at in range(0, len(lengths), 250):
        for doc in range(at, at + 250):
            packer.add(doc, doc.to_bytes(4, "little") * lengths[doc])
        packer.fill()
        most = max(most, sum(n * len(pieces) for n, pieces in packer.waiting.items()))
    packer.cut()
    assert most <= 50_000 and not packer.waiting
    windows, found = {}, {}
    for doc, start, length, ids, tokens, sequence, offset in packer.placed:
        assert ids == doc.to_bytes(4, "little") * length and tokens == lengths[doc]
        assert offset == windows.get(sequence, 0)
        windows[sequence] = offset + length
        found.setdefault(doc, []).append((start, length))
    for doc, pieces in found.items():
        assert [start for start, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
    assert {doc: sum(n for _, n in pieces) for doc, pieces in found.items()} == dict(enumerate(lengths))
    assert all(used & (used - 1) == 0 for used in windows.values())


def test_a_window_is_filled_as_far_as_lengths_allow():
    draw = random.Random(6)
    for _ in range(200):
        pieces = sorted(draw.choices(range(1, 30), k=7))
        counts = {n: pieces.count(n) for n in pieces}
        chosen = packing.fill_window(sorted(counts), counts, 40)
        rest = pieces[:-1]
        sums = [sum(c) for size in range(7) for c in combinations(rest, size)]
        assert sum(n * k for n, k in chosen.items()) == pieces[-1] + max(s for s in sums if s <= 40 - pieces[-1])
        assert all(k <= counts[n] for n, k in chosen.items())

"""Words of whole Arrow text batches, found and hashed with NumPy.

A word is a run of bytes outside a set of ASCII separators, so UTF-8 text can be split
bytewise. Texts are handled together in slices of about ``SLICE_BYTES``; a longer text
forms a slice of its own. Word hashes are 64-bit polynomials over the word's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RADIX = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_RADIX, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def ascii_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true on the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


BLANKS = ascii_set((0x20, 0x20), (0x09, 0x0D))
NON_ALPHANUMERIC = ascii_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_KEEP_CASE = np.arange(1, 257, dtype=np.uint64)
_FOLD_CASE = _KEEP_CASE.copy()
_FOLD_CASE[65:91] = _KEEP_CASE[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i mod 2**64`` for i < n, kept up to the size of a usual slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits; each salt gives another function."""
    x = x ^ np.uint64((salt * 0xD1B54A32D192ED03) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@dataclass
class Slice:
    """Words of texts ``first`` to ``first + len(bounds) - 1``; text i owns the words from
    ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        values = mix(self.hashes, salt + 1) * _power(_RADIX, n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        out = (sums[size:] - sums[:-size]) * _power(_INVERSE, n - size + 1)
        inside = np.ones(n - size + 1, dtype=bool)
        for back in range(1, size):
            cut = self.bounds[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        return mix(out, salt), inside

    def digests(self, salt: int = 0) -> np.ndarray:
        """Hash of each text's whole sequence of words; 0 for a text without words."""
        n = len(self.hashes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(self.hashes, salt + 1) * _power(_RADIX, n), dtype=np.uint64, out=sums[1:])
        start, end = self.bounds[:-1], self.bounds[1:]
        out = mix((sums[end] - sums[start]) * _power(_INVERSE, n + 1)[start], salt) | np.uint64(1)
        return np.where(end > start, out, np.uint64(0))

    def text_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text offsets and bytes, a null as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at.astype(np.int64), raw


def slices(texts: pa.Array, breaks: np.ndarray = BLANKS, fold_case: bool = False) -> Iterator[Slice]:
    """Hashed words of all texts, slice by slice in their order."""
    at, raw = _buffers(texts)
    table = _FOLD_CASE if fold_case else _KEEP_CASE
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        data, cuts = raw[at[first] : at[last]], at[first : last + 1] - at[first]
        yield _hashed(first, data, cuts, breaks, table)
        first = last


def _hashed(first: int, data: np.ndarray, cuts: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> Slice:
    n = len(data)
    if not n:
        return Slice(first, np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64))
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = cuts[(cuts > 0) & (cuts < n)]
    begins[edge] |= inside[edge]
    ends[edge - 1] |= inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[data] * _power(_RADIX, n), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_INVERSE, n)[start])
    return Slice(first, hashes, np.searchsorted(start, cuts))

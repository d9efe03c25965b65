"""Words of Arrow text columns as numpy arrays.

Texts arrive in tasks as Arrow batches.  The UTF-8 bytes of a slice of texts
are scanned at once: word bounds come from a table of word bytes, and every
word gets a 64-bit hash from prefix sums, so later steps work on arrays of
word hashes instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def fold_ascii(table: np.ndarray) -> np.ndarray:
    """Give A-Z the codes of a-z."""
    out = table.copy()
    out[65:91] = out[97:123]
    return out


FOLDED_CODES = fold_ascii(_BYTE_CODES)

#: Word bytes: digits, letters and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

#: Letters: the word bytes without digits.
LETTER_BYTES = WORD_BYTES.copy()
LETTER_BYTES[48:58] = False


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * SLICE_BYTES:  # tables for one very long text are not kept
            _POWERS[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows of at most ``limit`` text bytes (or one row)."""
    text = batch.column(column)
    sizes = np.diff(bounds(text)[1])
    ends = np.cumsum(sizes)
    row, n = 0, batch.num_rows
    while row < n:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def bounds(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts).

    NULL counts as an empty text.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if text.null_count:
        text = text.fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type) else np.int32
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words:
    """Words of a run of texts.

    ``start`` and ``end`` are byte positions in ``raw``; ``doc`` is the row of
    each word; ``first`` has for each row the index of its first word and one
    entry more at the end.
    """

    def __init__(self, text: pa.Array, word_bytes: np.ndarray = WORD_BYTES, cut: Callable | None = None):
        self.raw, self.at = bounds(text)
        raw, at = self.raw, self.at
        inside = word_bytes[raw]
        full = at[:-1] < at[1:]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = at[:-1][full]
        opens[heads] = inside[heads]
        if cut is not None:
            opens |= cut(raw, inside)
        self.start = np.flatnonzero(opens)
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        tails = at[1:][full] - 1
        closes[tails] = inside[tails]
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, at)
        self.doc = np.repeat(np.arange(len(at) - 1), np.diff(self.first))

    def hashes(self, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
        """A 64-bit hash of each word's bytes; A-Z count as a-z by default."""
        n = len(self.raw)
        if not len(self.start):
            return np.zeros(0, np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.raw] * _powers(_BASE, n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _powers(_INVERSE, n)[self.start])

    def text(self, i: int) -> bytes:
        return self.raw[self.start[i] : self.end[i]].tobytes()


class WordCache:
    """What was worked out for distinct words, kept from batch to batch.

    ``add(words)`` appends a row of values for each new word to a store.
    Memory is bounded: a hash has two slots to lie in, a slot that is needed
    again is overwritten, and all is emptied at ``2**bits`` rows.
    """

    def __init__(self, bits: int = 20):
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.row = np.zeros(1 << bits, np.int32)
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        raise NotImplementedError

    def clear(self) -> None:
        raise NotImplementedError

    def rows(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """Row in the store for each word; ``word(i)`` gives the bytes of word ``i``."""
        if self.size >= 1 << self.bits:
            self.keys[:] = 0
            self.size = 0
            self.clear()
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        row = self.row[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            other = (hashes[missing] & np.uint64((1 << self.bits) - 1)).astype(np.int64)
            found = self.keys[other] == hashes[missing]
            row[missing[found]] = self.row[other[found]]
            missing = missing[~found]
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            self.add([word(i) for i in missing[first]])
            row[missing] = self.size + inverse
            at = slot[missing[first]]
            at = np.where(self.keys[at] == 0, at, (new & np.uint64((1 << self.bits) - 1)).astype(np.int64))
            # where new words share a slot, the last one written stays, in both arrays
            self.keys[at] = new
            self.row[at] = np.arange(self.size, self.size + len(new))
            self.size += len(new)
        return row

"""Token ids of whole texts with a public tokenizer file.

The tokenizer treats the parts of a text between white space one by one, so a
text's ids are the ids of its parts in order.  Parts repeat a lot; each task
encodes a part once and keeps its ids in a bounded cache.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from .bytescan import _BYTE_CODES, WordCache, Words

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 32]] = False
_STOPS = np.zeros(256, bool)
_STOPS[[44, 46]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = True


def _before_stops(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Also part a text between an ASCII letter or digit and a full stop or comma.

    The tokenizer never joins a letter or digit with the punctuation behind it.
    """
    cut = _STOPS[raw]
    cut[1:] &= _ALNUM[raw[:-1]]
    cut[:1] = False
    return cut


class PartIds(WordCache):
    def __init__(self, path: str, bits: int = 20):
        super().__init__(bits)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.ids = np.zeros(1 << 16, np.uint32)
        self.at = np.zeros(1 << 12, np.int64)

    def add(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        ids = [e.ids for e in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        begin, n = int(self.at[self.size]), int(sizes.sum())
        if begin + n > len(self.ids):
            self.ids = np.concatenate([self.ids[:begin], np.zeros(begin + 2 * n, np.uint32)])
        if self.size + len(ids) + 1 > len(self.at):
            self.at = np.concatenate([self.at[: self.size + 1], np.zeros(self.size + 2 * len(ids), np.int64)])
        self.ids[begin : begin + n] = np.fromiter((i for x in ids for i in x), np.uint32, n)
        self.at[self.size + 1 : self.size + 1 + len(ids)] = begin + np.cumsum(sizes)


@functools.lru_cache(maxsize=1)
def part_ids(path: str) -> PartIds:
    """One cache for all tasks of a Python worker."""
    return PartIds(path)


def token_counts(text: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text; NULL and empty texts have none."""
    words, cache = Words(text, _SOLID, _before_stops), part_ids(path)
    rows = cache.rows(words.hashes(_BYTE_CODES), words.text)
    total = np.concatenate([[0], np.cumsum(cache.at[rows + 1] - cache.at[rows])])
    return total[words.first[1:]] - total[words.first[:-1]]


def token_ids(text: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, each closed by ``end_id``, and the number per text."""
    words, cache = Words(text, _SOLID, _before_stops), part_ids(path)
    rows = cache.rows(words.hashes(_BYTE_CODES), words.text)
    begin, sizes = cache.at[rows], cache.at[rows + 1] - cache.at[rows]
    to = np.concatenate([[0], np.cumsum(sizes)])
    counts = to[words.first[1:]] - to[words.first[:-1]]
    ends = 0 if end_id is None else 1
    out = np.empty(int(to[-1]) + ends * len(counts), np.uint32)
    shift = to[:-1] + ends * words.doc
    where = np.repeat(shift, sizes) + (step := np.arange(int(to[-1])) - np.repeat(to[:-1], sizes))
    out[where] = cache.ids[np.repeat(begin, sizes) + step]
    if ends:
        out[np.cumsum(counts + 1) - 1] = end_id
    return out, counts + ends

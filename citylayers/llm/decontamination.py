"""Find benchmark passages in documents by Wu-Manber search over words.

Benchmark items become windows of ten consecutive words (an item with fewer
words is one window).  A block is two consecutive words.  A shift table says
how far a search may move on when it has read a block; where the shift is
zero, the windows ending in that block are compared with the text byte by
byte.  The search runs over many stretches of a batch side by side, each
stretch moving on by its own shifts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import read_table
from .bytescan import Words, mix, slices

WINDOW = 10
BLOCK_ITEMS_BYTES = 16 << 20
_STRETCH = 128
_TABLE_BITS = 18


def passage(words: Words, first: int, size: int) -> bytes:
    """``size`` words from ``first`` on, A-Z in lower case, with a space behind each."""
    return b"".join(words.text(i) + b" " for i in range(first, first + size)).lower()


class WindowIndex:
    """Shift tables and buckets of the windows of one block of benchmark items.

    Windows of one length are searched together; short items give lengths
    below ten.
    """

    def __init__(self, texts: list[str | None], window: int = WINDOW):
        words = Words(pa.array(texts, pa.string()))
        hashes = words.hashes()
        self.by_length: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        passages: dict[bytes, int] = {}
        self.items: list[set[int]] = []
        ends: dict[int, list[np.ndarray]] = defaultdict(list)
        for item in range(len(texts)):
            low, high = int(words.first[item]), int(words.first[item + 1])
            size = min(window, high - low)
            for i in range(low, high - size + 1) if size else ():
                k = passages.setdefault(passage(words, i, size), len(self.items))
                if k == len(self.items):
                    self.items.append(set())
                    ends[size].append((k, hashes[i : i + size]))
                self.items[k].add(item)
        for size, found in ends.items():
            block = min(2, size)
            # a block that no window holds lets the search pass all but block - 1 words
            shift = np.full(1 << _TABLE_BITS, size - block + 1, np.uint8)
            buckets: dict[int, list[int]] = defaultdict(list)
            for k, h in found:
                keys = self.block_keys(h, block)
                np.minimum.at(shift, (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), np.arange(size - block, -1, -1).astype(np.uint8))
                buckets[int(keys[-1])].append(k)
            self.by_length[size] = (shift, dict(buckets))
        self.texts = list(passages)

    @staticmethod
    def block_keys(hashes: np.ndarray, block: int) -> np.ndarray:
        """A key for each block, by the position of its last word from ``block - 1`` on."""
        if block == 1:
            return mix(hashes)
        return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])

    def search(self, text: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Number of words of each text, and every occurrence as (row, first word in the row, passage)."""
        words = Words(text)
        counts, n = np.diff(words.first), len(words.start)
        found: list[tuple[int, int, int]] = []
        if not n or not self.by_length:
            return counts, found
        hashes = words.hashes()
        for size, (shift, buckets) in self.by_length.items():
            if n < size:
                continue
            block = min(2, size)
            keys = self.block_keys(hashes, block)
            slots = (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
            # positions are last words of windows; each stretch is searched from its first position
            place = np.arange(size - 1, n, _STRETCH)
            stop = np.minimum(place + _STRETCH, n)
            stops = []
            while len(place):
                step = shift[slots[place - (block - 1)]]
                stops.append(place[step == 0])
                place = place + np.maximum(step, 1)
                going = place < stop
                place, stop = place[going], stop[going]
            last = np.concatenate(stops)
            first = last - size + 1
            last, first = (x[words.doc[last] == words.doc[first]] for x in (last, first))
            for i, key in zip(first.tolist(), keys[last - (block - 1)].tolist(), strict=True):
                if key not in buckets:
                    continue
                here = passage(words, i, size)
                for k in buckets[key]:
                    if self.texts[k] == here:
                        row = int(words.doc[i])
                        found.append((row, i - int(words.first[row]), k))
        return counts, found


def _hits(docs: DataFrame, text: str, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """``docs`` without its text, with the word count, hit words and items of one block."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType(
        [*kept, T.StructField("_words", T.LongType()), T.StructField("_hits", T.ArrayType(T.IntegerType())), T.StructField("_items", T.ArrayType(T.StringType()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex([t for _, t in shared.value], window)
        ids = [i for i, _ in shared.value]
        lengths = [p.count(b" ") for p in index.texts]
        for whole in batches:
            for batch in slices(whole, text):
                counts, found = index.search(batch.column(text))
                hit: dict[int, set[int]] = defaultdict(set)
                named: dict[int, set[str]] = defaultdict(set)
                for row, first, k in found:
                    hit[row].update(range(first, first + lengths[k]))
                    named[row].update(ids[i] for i in index.items[k] if ids[i] is not None)
                rows = range(batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(f.name) for f in kept),
                        pa.array(counts, pa.int64()),
                        pa.array([sorted(hit[r]) if r in hit else [] for r in rows], pa.list_(pa.int32())),
                        pa.array([sorted(named[r]) if r in named else [] for r in rows], pa.list_(pa.string())),
                    ],
                    names=[f.name for f in schema.fields],
                )

    return docs.mapInArrow(run, schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_ITEMS_BYTES,
) -> DataFrame:
    """Mark documents that hold passages of benchmark items.

    Returns the columns of ``docs`` but its text, with ``n_words``, ``n_hit``
    (words inside an occurring window), ``items`` (ids of the items with an
    occurring window, sorted as strings) and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z.  A NULL or empty text has no words and is clean; a NULL or empty item
    has no window.  An item without an id still marks words but is not named.
    Repeated items and repeated documents keep their own rows.  Columns named
    ``n_words``, ``n_hit``, ``items`` or ``contaminated`` in ``docs`` are
    replaced.

    The benchmark is sent to the tasks in blocks of ``block_bytes`` of text
    (at least one item); each block is one pass over the documents.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("t")).where(F.length("t") > 0)
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for b in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == b)
        hits = _hits(docs, text, [tuple(r) for r in part.collect()], window)
        found = hits if found is None else found.unionByName(hits)
    if blocks > 1:
        # equal rows stay as many as they were: each pass returns every row once
        key = [c for c in found.columns if c not in ("_hits", "_items")]
        found = (
            found.groupBy(*key)
            .agg(F.flatten(F.collect_list("_hits")).alias("_hits"), F.flatten(F.collect_list("_items")).alias("_items"), F.count("*").alias("_n"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("_n") / blocks).cast("int"))))
            .drop("_n", "_copy")
        )
    n_hit = F.size(F.array_distinct("_hits")).cast("long")
    return found.select(
        *[c for c in docs.columns if c != text],
        F.col("_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct("_items")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every document with the benchmark, one row per document.

    ``items_sha256`` is the digest of the comma-joined ids of the items found.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )

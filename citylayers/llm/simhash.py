"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; similar texts differ in few of them.  Fingerprints
are linked when at most four bits differ.  To find such pairs, the bits form a
ring of six segments.  If four bits differ in all, then from some segment on
every stretch of n consecutive segments holds at most n * 4/6 of them.  So the
first segment of such a chain is equal, and so is one of the next three: those
two segments are the key under which fingerprints meet.  Pairs that meet are
dropped as soon as a longer stretch of the chain exceeds its budget, and the
rest are compared in full.

Equal fingerprints count as one.  Keys that many fingerprints share are split
into blocks, and a task returns links that connect what it found, not all its
pairs, so large groups of copies cost neither rows nor memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ..storage import read_table
from .components import connected_components
from .staging import staged

SHINGLE = 4
SEED = 42
DISTANCE = 4
SEGMENTS = (11, 11, 11, 11, 10, 10)
#: Fingerprints of one key in each block that a task compares with another block.
BLOCK = 2048

_STARTS = np.concatenate([[0], np.cumsum(SEGMENTS)[:-1]]).tolist()
#: First segment of a chain, and how many segments on the next equal one lies.
CHAINS = [(i, step) for i in range(len(SEGMENTS)) for step in (1, 2, 3)]


def _stretch(first: int, n: int) -> int:
    """The bits of ``n`` consecutive segments of the ring."""
    ring = [(first + k) % len(SEGMENTS) for k in range(n)]
    return sum(((1 << SEGMENTS[s]) - 1) << _STARTS[s] for s in ring)


#: By number of segments from two on: the bits of that stretch of each chain, and how many may differ.
BUDGETS = [
    (np.array([_stretch(i, n) for i, _ in CHAINS], np.uint64), n * DISTANCE // len(SEGMENTS)) for n in range(2, len(SEGMENTS) + 1)
]


def fingerprint(text: bytes) -> int:
    """SimHash of the four-word shingles of a text, repeats included; 0 for a text without words.

    Words stand between ASCII white space; A-Z count as a-z.  A text with
    fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(SHINGLE, len(words))
    firsts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    counts, n = np.zeros(64, np.int64), len(firsts)
    for k in range(0, n, 1 << 16):
        bounds = zip(firsts[k : k + (1 << 16)].tolist(), ends[size - 1 :][k : k + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""
    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("print", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"") for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def _segment(bits: Column, s: int) -> Column:
    return F.shiftrightunsigned(bits, _STARTS[s]).bitwiseAND(F.lit((1 << SEGMENTS[s]) - 1))


def _keys(bits: Column) -> Column:
    """For each chain, its number with the two segments that must be equal."""
    pairs = [(c, i, (i + step) % len(SEGMENTS)) for c, (i, step) in enumerate(CHAINS)]
    return F.array(*[F.lit(c << 22) + F.shiftleft(_segment(bits, i), 11) + _segment(bits, j) for c, i, j in pairs])


def connecting_links(prints: np.ndarray, group: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs of a group at most ``DISTANCE`` bits apart.

    ``group`` numbers the groups, which lie one after another; ``chain`` is the
    chain that brought each group together.  Fingerprints are compared with
    those 1, 2, ... places behind, in all groups at once, unless they are
    connected already.  Returns the positions of both ends of each link.
    """
    root = np.arange(len(prints))
    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[: np.searchsorted(left, len(prints) - step)]
        left = left[group[left] == group[left + step]]
        near = left[root[left] != root[left + step]]
        for bits, budget in BUDGETS:
            differ = np.bitwise_count((prints[near] ^ prints[near + step]) & bits[chain[near]])
            near = near[differ <= budget]
        a, b = near, near + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    joined = np.flatnonzero(root != np.arange(len(prints)))
    return joined, root[joined]


def _links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that connect all within ``DISTANCE``."""
    met = prints.select("print", F.explode(_keys(F.col("print"))).alias("key"))
    met = staged(met.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "simhash/met")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = met.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("print"), blocks).cast("int")})
    # every two blocks of a key meet in one group
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("print", "key", "block", other.alias("other"))
    groups = met.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = groups.agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prints").flatten().to_numpy()
            sizes = batch.column("prints").value_lengths().to_numpy()
            chain = np.repeat(batch.column("key").to_numpy() >> 22, sizes)
            a, b = connecting_links(own.view(np.uint64), np.repeat(np.arange(len(sizes)), sizes), chain)
            yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    return groups.select("key", "prints").mapInArrow(run, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint and component of every row: columns ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among all rows that links reach.
    NULL and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated.  A row without an id joins its component,
    whose id is the smallest that is not NULL, or NULL.
    """
    found = staged(fingerprints(docs, doc_id, text), "simhash/prints")
    distinct = staged(found.groupBy("print").agg(F.min("id").alias("first")), "simhash/distinct")
    joined = connected_components(_links(distinct.select("print")))
    named = distinct.join(joined, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("label", "print").alias("label"))
    firsts = named.groupBy("label").agg(F.min("first").alias("component_id"))
    named = staged(named.join(firsts, "label").select("print", "component_id"), "simhash/named")
    bits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.join(named, "print").select(F.col("id").alias(doc_id), bits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return similar_fingerprints(read_table(spark, root, "documents"))

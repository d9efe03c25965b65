"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with its
occurrence number.  A sketch takes the four shingles with the smallest hashes
and keeps them in text order, so documents share a sketch when they share
shingles in the same order.  Documents that meet in a sketch are candidates;
an alignment of their shingles within a diagonal band confirms them when the
aligned shingles make up 80% of all.

Groups that share a sketch may be very large, and near copies share most of
their sketches.  So documents travel with their shingles, tasks compare what
they hold, and only links that connect it come back, not all pairs.  First, in
each of a few rounds, every document goes to one of its groups, the same for
most of its copies; large groups are dealt out at random.  That joins most
families.  Then all groups that still hold several classes are compared, large
ones in blocks, so that no link is left out.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import output_path, read_table
from .bytescan import Words, mix, slices
from .components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
#: Two documents of similarity s share a sketch with a chance of 1 - (1 - s**4)**24, at least 99.999% from 0.8 on.
SKETCHES = 24
SKETCH_SIZE = 4
#: Rounds in which a text meets one of its groups, and texts of a group that one task compares then.
ROUNDS = 2
DEALT = 256
#: Shingles of a large group in each block that a task compares with another block.
BLOCK = 1 << 20
#: Bits that mark the rows whose texts met another one: 8 MB.
PLACE_BITS = 1 << 26

_ODD = np.random.default_rng(5).integers(1, 2**62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' occurrence-labelled shingles in order, and where each text begins.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    hashes, counts = words.hashes(), np.diff(words.first)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(many)])
    doc = np.repeat(np.arange(len(many)), many)
    start = words.first[doc] + np.arange(int(at[-1])) - at[doc]
    value = np.zeros(len(start), np.uint64)
    for k in range(size):
        there = k < counts[doc]
        value = np.where(there, mix(value * _STEP + hashes[np.minimum(start + k, max(len(hashes) - 1, 0))]), value) if len(start) else value
    key = mix(value + doc.astype(np.uint64) * _STEP)
    order = np.argsort(key, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    heads = np.flatnonzero(fresh)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return mix(value + occurrence * np.uint64(0xC2B2AE3D27D4EB4F)), at


def order_sketches(own: np.ndarray) -> np.ndarray:
    """Each sketch's key for one document's labelled shingles."""
    ranks = ((own[None, :] * _ODD[:, None]) >> np.uint64(32)).astype(np.uint32)
    if len(own) > SKETCH_SIZE:
        chosen = np.sort(np.argpartition(ranks, SKETCH_SIZE - 1, axis=1)[:, :SKETCH_SIZE], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(len(own)), (SKETCHES, len(own)))
    key = _ODD.copy()
    for k in range(chosen.shape[1]):
        key = mix(key * _STEP + own[chosen[:, k]])
    return key.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared part of two shingle sequences: aligned shingles over all shingles.

    The alignment is the longest common subsequence within the band of
    diagonals that a similarity of ``least`` allows.  Returns 0 as soon as
    ``least`` is out of reach.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not total:
        return 0.0
    order = np.argsort(b)
    place = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    to = order[place]
    i = np.flatnonzero((b[to] == a) & (np.abs(to - np.arange(len(a))) <= (1 - least) / (1 + least) * total + 1))
    to = to[i]
    if len(to) < least * (total - len(to)):
        return 0.0
    if len(to) > 1 and (np.diff(to) <= 0).any():
        ends: list[int] = []
        for j in to.tolist():
            k = bisect_left(ends, j)
            ends[k : k + 1] = [j]
        common = len(ends)
    else:
        common = len(to)
    return common / (total - common)


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder in shared storage, and read from there."""
    path = output_path(df.sparkSession, f"near_duplicates/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _word_digest(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(rows: DataFrame) -> DataFrame:
    """Digest of the words, number of shingles and sketches of every row of ``id``, ``place`` and ``text``."""
    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("place", T.LongType()),
            T.StructField("key", T.LongType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("sketches", T.ArrayType(T.LongType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = Words(batch.column("text"))
                own, at = shingles(words)
                exact = words.hashes()
                keys, sketches = [], []
                for r in range(batch.num_rows):
                    if at[r] == at[r + 1]:
                        keys.append(None), sketches.append(None)
                        continue
                    keys.append(_word_digest(exact[words.first[r] : words.first[r + 1]]))
                    sketches.append(order_sketches(own[at[r] : at[r + 1]]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("place"),
                        pa.array(keys, pa.int64()),
                        pa.array(np.diff(at), pa.int32()),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema)


def _place_bits(texts: DataFrame) -> np.ndarray:
    """``PLACE_BITS`` bits, with the bit of every ``place`` of ``texts`` set.

    Their number is fixed, so the bits fit in every task whatever the size of
    the input.  Bits that several places share let through texts that met no
    other; those cost time but change no result.
    """
    slot = F.col("place").bitwiseAND(F.lit(PLACE_BITS - 1))
    slots = texts.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32767)).alias("bit")).repartition("part")
    parts = slots.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros((PLACE_BITS >> 15, 4096), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _shingle_table(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Digest of the words and the shingles of every row of ``place`` and ``text`` whose place is in ``texts``.

    Tasks pick these rows while they read, so that whole texts are never shuffled.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_place_bits(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for every in batches:
            slot = every.column("place").to_numpy() & (PLACE_BITS - 1)
            whole = every.filter(pa.array((bits[slot >> 3] >> (slot & 7)) & 1 == 1))
            for batch in slices(whole, "text"):
                words = Words(batch.column("text"))
                own, at = shingles(words)
                short, exact = (own >> np.uint64(32)).astype("<u4"), words.hashes()
                keys = [_word_digest(exact[words.first[r] : words.first[r + 1]]) for r in range(batch.num_rows)]
                parts = [short[at[r] : at[r + 1]].tobytes() for r in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(parts, pa.binary())], names=["key", "shingles"])

    return rows.select("place", "text").mapInArrow(run, "key long, shingles binary").dropDuplicates(["key"])


def _connecting_links(table: pa.Table) -> pa.Table:
    """Links that connect the similar texts of one task; texts of one class need none.

    Texts of the same ``block`` are compared where the task holds one block only.
    """
    label, key, block = (table.column(c).to_numpy() for c in ("label", "key", "block"))
    shingled = [np.frombuffer(b, "<u4") for b in table.column("shingles").to_pylist()]
    size = np.array([len(x) for x in shingled])
    first = np.concatenate([[0], np.cumsum(size)])
    number = np.unique(np.concatenate(shingled), return_inverse=True)[1]
    one_block = block.min() == block.max()
    marked, root, links = np.zeros(len(number), bool), np.array(label), []
    for p in range(len(key) - 1):
        other = (root[p + 1 :] != root[p]) & (np.minimum(size[p + 1 :], size[p]) >= SIMILARITY * np.maximum(size[p + 1 :], size[p]))
        if not one_block:
            other &= block[p + 1 :] != block[p]
        if not other.any():
            continue
        own = number[first[p] : first[p + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[number[first[p + 1] :]], first[p + 1 : -1] - first[p + 1], dtype=np.int64)
        marked[own] = False
        for q in p + 1 + np.flatnonzero(other & (shared >= SIMILARITY * (size[p + 1 :] + size[p] - shared))):
            if root[q] != root[p] and aligned_similarity(shingled[p], shingled[q]) >= SIMILARITY:
                links.append((key[p], key[q]))
                root[root == root[q]] = root[p]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _round_links(groups: DataFrame, shingled: DataFrame, turn: int) -> DataFrame:
    """Links found when each text meets one of its groups that hold several classes.

    ``groups`` has columns ``sketch``, ``key``, ``size``, ``n`` and ``label``.
    A round ranks the sketches anew, and texts with mostly the same sketches
    mostly choose the same.
    """
    several = groups.groupBy("sketch").agg(F.min("label").alias("l1"), F.max("label").alias("l2")).where("l1 != l2")
    choice = F.min(F.struct(F.xxhash64("sketch", F.lit(turn)), "sketch", "n", "label")).alias("g")
    chosen = groups.join(several, "sketch", "left_semi").groupBy("key").agg(choice).select("key", "g.sketch", "g.n", "g.label")
    dealt = F.pmod(F.xxhash64("key", F.lit(turn)), F.ceil(F.col("n") / DEALT)).alias("block")
    met = chosen.select("sketch", dealt, "key", "label").join(shingled, "key")
    return met.groupBy("sketch", "block").applyInArrow(_connecting_links, "a long, b long")


def _remaining_links(groups: DataFrame, shingled: DataFrame) -> DataFrame:
    """Links between all similar texts that share a group but no class.

    ``groups`` has columns ``sketch``, ``key``, ``size`` and ``label``.  One
    text of such a pair is outside the group's largest class, so only these
    texts are compared with the whole group.  Blocks 0, 1, ... of a group hold
    them, the next blocks hold the largest class, and every two blocks with a
    pair to compare meet in a task.
    """
    classes = groups.groupBy("sketch", "label").agg(F.sum("size").alias("size"), F.expr("bit_xor(xxhash64(key))").alias("mark"))
    several = classes.groupBy("sketch").agg(
        F.sum("size").alias("size"), F.expr("bit_xor(mark)").alias("mark"), F.max(F.struct("size", "label")).alias("most"), F.count("*").alias("classes")
    )
    # groups with the same texts are compared once
    several = several.where("classes > 1").groupBy("size", "mark").agg(F.min(F.struct("sketch", "most")).alias("g"))
    outer, inner = (F.ceil(n / BLOCK).cast("int") for n in (F.col("size") - F.col("g.most.size"), F.col("g.most.size")))
    several = several.select("g.sketch", F.col("g.most.label").alias("main"), outer.alias("outer"), inner.alias("inner"))
    place = F.xxhash64("key", F.lit(0))
    block = F.when(F.col("label") == F.col("main"), F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int")
    # the largest class joins the other texts where both are one block
    block = F.when((F.col("outer") == 1) & (F.col("inner") == 1), 0).otherwise(block)
    members = groups.join(several, "sketch").withColumn("block", block)
    others = F.filter(F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1), lambda p: F.least(p, "block") < F.col("outer"))
    others = F.when((F.col("outer") == 1) & (F.col("inner") == 1), F.array(F.lit(0))).otherwise(others)
    members = members.select("sketch", "key", "label", "block", F.explode(others).alias("other"))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).join(shingled, "key")
    return members.groupBy("sketch", "low", "high").applyInArrow(_connecting_links, "a long, b long")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the classes that ``links`` connect; a class is named by its smallest key."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("key").alias(end), F.col("label").alias(f"class_{end}")), end)
    joined = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("to"))
    return labels.join(joined, "label", "left").select("key", F.coalesce("to", "label").alias("label"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: columns ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest id in the document's class.  Words are runs
    of digits, letters and non-ASCII characters, A-Z counting as a-z; texts
    with equal words (by a 64-bit digest) are one text.  NULL texts and texts without words are in
    a class of their own, whose id is the document's.  Repeated rows stay
    repeated.  A document without an id joins its class, whose id is the
    smallest id that is not NULL, or NULL.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("place"), F.col(text).alias("text"))
    found = _saved(_signatures(rows))
    distinct = found.where("key is not null").groupBy("key").agg(*[F.first(c).alias(c) for c in ("size", "sketches")])
    sketches = distinct.select("key", "size", F.explode(F.array_distinct("sketches")).alias("sketch"))
    several = sketches.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    groups = _saved(sketches.join(several, "sketch"))

    # only texts that met another one are compared; copies have one row
    labels = _saved(groups.select("key", F.col("key").alias("label")).distinct())
    texts = _saved(found.join(labels, "key", "left_semi").groupBy("key").agg(F.min("place").alias("place")))
    shingled = _saved(_shingle_table(rows, texts))
    for turn in range(ROUNDS):
        links = _saved(_round_links(groups.join(labels, "key"), shingled, turn))
        if links.isEmpty():
            break
        labels = _saved(_merged(labels, links))
    links = _saved(_remaining_links(groups.join(labels, "key"), shingled))
    if not links.isEmpty():
        labels = _saved(_merged(labels, links))
    classed = found.select("id", "key").join(labels, "key", "left").select("id", "key", F.coalesce("label", "key").alias("class"))
    first = classed.where("class is not null").groupBy("class").agg(F.min("id").alias("first"))
    return classed.join(first, "class", "left").select(
        F.col("id").alias(doc_id), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("first")).alias("class_id")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))

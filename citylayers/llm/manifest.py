"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per partition value (here: language), ordered
by id; every node covers eight nodes below it, and the roots of all trees are
the leaves of a last tree.  A row is proved by the siblings on its way to the
root, without any other row.

Trees are cut into aligned blocks of 4,096 leaves, each one row of the
manifest.  A block keeps its nodes in van Emde Boas order: the upper half of
its levels first, then the subtrees below one by one, each laid out alike, so
that a way from leaf to root touches few stretches of memory whatever their
size.  The roots of the blocks are the leaves of the next layer of blocks, and
so on until one root is left.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import read_table
from .staging import staged

FAN = 8
#: Levels of hashing in a block, and the leaves it holds.
BLOCK_STEPS = 4
BLOCK = FAN**BLOCK_STEPS
DIGEST = 32

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; NULL as a dash."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FAN**levels - 1) // (FAN - 1)


@functools.cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level lie, from the root's level down, in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    first = nodes_in(top) + np.arange(FAN**top) * nodes_in(levels - top)
    return addresses(top) + [np.add.outer(first, below).reshape(-1) for below in addresses(levels - top)]


def steps_to_root(n: int, most: int) -> int:
    """Levels of hashing above ``n`` leaves, at most ``most``."""
    return next((k for k in range(most) if FAN**k >= n), most)


class Block:
    """The nodes of one block: ``nodes`` holds 32 bytes for each address, zeros where there is no node."""

    def __init__(self, leaves: int, steps: int, nodes: bytes):
        self.at = addresses(steps + 1)
        self.steps = steps
        self.width = [-(-leaves // FAN ** (steps - level)) for level in range(steps + 1)]
        self.hex = nodes.hex()

    @classmethod
    def build(cls, digests: list[bytes], steps: int) -> bytes:
        """Nodes over the given leaves."""
        at = addresses(steps + 1)
        nodes = np.zeros((nodes_in(steps + 1), DIGEST), np.uint8)
        nodes[at[steps][: len(digests)]] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST)
        width = len(digests)
        for level in range(steps, 0, -1):
            for k in range(0, width, FAN):
                run = nodes[at[level][k : min(k + FAN, width)]].tobytes()
                nodes[at[level - 1][k // FAN]] = np.frombuffer(sha256(run.hex().encode()).digest(), np.uint8)
            width = -(-width // FAN)
        return nodes.tobytes()

    def ways(self, above: list[str]) -> Iterator[list[str]]:
        """For each leaf, the siblings to its left and right at every level up to the root.

        ``above`` continues the way from the block's root.
        """
        ways = [above]
        for level in range(1, self.steps + 1):
            below = []
            for k in range(0, self.width[level], FAN):
                run = "".join(self.hex[64 * a : 64 * a + 64] for a in self.at[level][k : min(k + FAN, self.width[level])].tolist())
                below += [[run[:i], run[i + 64 :], *ways[k // FAN]] for i in range(0, len(run), 64)]
            ways = below
        return iter(ways)


def fold(leaf: str, way: list[str]) -> str:
    """The root that follows from a leaf and the siblings on its way."""
    for left, right in zip(way[::2], way[1::2], strict=True):
        leaf = sha256((left + leaf + right).encode()).hexdigest()
    return leaf


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the place ``at`` of each in its tree by id, and the tree's ``size``.

    Leaves are dealt out by ranges of tree and id.  A task's run of a tree
    starts where the runs of the tasks before it end, so no task needs to see
    a whole tree.
    """
    order = ["tree", "id", "leaf"]
    own = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(rows.withColumns({"part": F.spark_partition_id(), "own": own}), "manifest/leaves")
    runs = rows.groupBy("part", "tree").agg(F.min("own").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("part").alias("_part"), F.col("tree").alias("_tree"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = rows.join(staged(runs, "manifest/runs"), (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return placed.select(*leaves.columns, (F.col("own") + F.col("shift")).alias("at"), "size")


def _blocks(placed: DataFrame) -> DataFrame:
    """One row for each block of leaves, with its nodes, and ids and shown digests by place."""
    schema = T.StructType(
        [
            T.StructField("tree", placed.schema["tree"].dataType),
            T.StructField("block", T.LongType()),
            T.StructField("size", T.LongType()),
            T.StructField("root", T.StringType()),
            T.StructField("nodes", T.BinaryType()),
            T.StructField("ids", T.ArrayType(placed.schema["id"].dataType)),
            T.StructField("shown", T.BinaryType()),
        ]
    )

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        leaves, size = table["leaf"].to_pylist(), table["size"][0].as_py()
        nodes = Block.build(leaves, steps_to_root(size, BLOCK_STEPS))
        shown = b"".join(b or a for a, b in zip(leaves, table["shown"].to_pylist(), strict=True))
        ids = table["id"].combine_chunks()
        return pa.table(
            [
                table["tree"].slice(0, 1).combine_chunks(),
                pa.array([table["at"][0].as_py() // BLOCK]),
                pa.array([size]),
                pa.array([nodes[:DIGEST].hex()]),
                pa.array([nodes]),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([shown]),
            ],
            names=schema.names,
        )

    rows = placed.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), "at", "size", "id", "leaf", "shown")
    return rows.groupBy("tree", "block").applyInArrow(build, schema)


def build_layers(leaves: DataFrame) -> list[DataFrame]:
    """The trees over ``leaves`` as layers of blocks, from the leaves up.

    ``leaves`` has columns ``tree``, ``id``, ``leaf`` and ``shown`` (digests
    of 32 bytes; ``shown`` is what a reader was given instead, or NULL).
    """
    layers, nodes = [], _placed(leaves)
    while True:
        layers.append(staged(_blocks(nodes), "manifest/blocks"))
        below = layers[-1].where(F.col("size") > BLOCK)
        if below.isEmpty():
            return layers
        size = F.ceil(F.col("size") / BLOCK)
        nodes = below.select("tree", F.col("block").alias("id"), F.unhex("root").alias("leaf"), F.lit(None).cast("binary").alias("shown"), F.col("block").alias("at"), size.alias("size"))


def tree_roots(layers: list[DataFrame]) -> DataFrame:
    """Columns ``tree`` and ``root``: a tree ends in the layer where one block holds it whole."""
    ends = [layer.where(F.col("size") <= BLOCK).select("tree", "root") for layer in layers]
    return functools.reduce(DataFrame.unionByName, ends)


def _child_ways(blocks: DataFrame) -> DataFrame:
    """For each leaf of the blocks its ``id`` and its whole way to the root."""
    kept = ["tree", "subtree_root", "dataset_root"]
    schema = T.StructType([blocks.schema["tree"], T.StructField("subtree_root", T.StringType()), T.StructField("dataset_root", T.StringType())])
    schema = T.StructType([*schema.fields, T.StructField("id", blocks.schema["ids"].dataType.elementType), T.StructField("way", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ids = batch.column("ids")[r].values
                block = Block(len(ids), steps_to_root(batch.column("size")[r].as_py(), BLOCK_STEPS), batch.column("nodes")[r].as_py())
                ways = list(block.ways(batch.column("way")[r].as_py()))
                same = [batch.column(c).take(pa.array([r] * len(ids), pa.int32())) for c in kept]
                yield pa.RecordBatch.from_arrays([*same, ids, pa.array(ways, pa.list_(pa.string()))], names=schema.names)

    return blocks.mapInArrow(run, schema)


def with_ways(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The blocks of the lowest layer with the ``way`` from each block's root to the dataset's.

    ``tops`` has for each tree (column ``top``) the way from its root on.
    """
    lower = None
    for layer in reversed(layers):
        whole = layer.where(F.col("size") <= BLOCK).join(tops, F.col("tree").eqNullSafe(F.col("top"))).drop("top")
        if lower is not None:
            lower = lower.withColumnsRenamed({"tree": "top", "id": "_block"})
            cut = layer.where(F.col("size") > BLOCK).join(lower, F.col("tree").eqNullSafe(F.col("top")) & (F.col("block") == F.col("_block")))
            whole = whole.unionByName(cut.drop("top", "_block"))
        if layer is not layers[0]:
            lower = _child_ways(whole)
    return whole


def _proofs(blocks: DataFrame, id_name: str) -> DataFrame:
    schema = T.StructType([T.StructField(id_name, blocks.schema["ids"].dataType.elementType)])
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, T.StringType())
    schema = schema.add("verified", T.BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ids = batch.column("ids")[r].values
                shown = batch.column("shown")[r].as_py().hex()
                block = Block(len(ids), steps_to_root(batch.column("size")[r].as_py(), BLOCK_STEPS), batch.column("nodes")[r].as_py())
                leaves = [block.hex[64 * a : 64 * a + 64] for a in block.at[-1][: len(ids)].tolist()]
                proofs, folded = [], []
                for i, way in enumerate(block.ways(batch.column("way")[r].as_py())):
                    proofs.append(sha256("".join(way).encode()).hexdigest())
                    folded.append(fold(shown[64 * i : 64 * i + 64], way))
                subroot, root = (batch.column(c)[r].as_py() for c in ("subtree_root", "dataset_root"))
                columns = [leaves, [subroot] * len(ids), [root] * len(ids), proofs, folded, [f == root for f in folded]]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=schema.names)

    return blocks.mapInArrow(run, schema)


def verify_rows(rows: DataFrame, tree: str, row_id: str, digest: Column, shown: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check against it what readers were shown.

    ``digest`` is a row's own digest and ``shown`` that of the row as a reader
    got it, NULL where nothing differs (both in lower-case hexadecimal).  Returns per row: its
    id, ``leaf``, ``subroot`` (of its tree), ``root`` (of the dataset),
    ``proof_sha256`` (digest of its siblings on the way to the root),
    ``folded_root`` (the root that follows from what was shown) and
    ``verified`` (whether that is the root).

    Rows whose ``tree`` is NULL have a tree of their own, which comes first.
    Rows without an id come first in their tree; rows that repeat an id are
    ordered by digest and each keep a leaf.  An empty table gives no rows.
    """
    leaves = rows.select(F.col(tree).alias("tree"), F.col(row_id).alias("id"), F.unhex(digest).alias("leaf"), F.unhex(shown).alias("shown"))
    layers = build_layers(staged(leaves, "manifest/digests"))
    roots = tree_roots(layers)
    none = F.lit(None).cast("binary").alias("shown")
    last = build_layers(roots.select(F.lit("dataset").alias("tree"), F.col("tree").alias("id"), F.unhex("root").alias("leaf"), none))
    start = tree_roots(last).select(F.col("tree").alias("top"), F.lit(None).cast("string").alias("subtree_root"), F.col("root").alias("dataset_root"), F.array().cast("array<string>").alias("way"))
    tops = _child_ways(with_ways(last, start)).select(F.col("id").alias("top"), "dataset_root", "way")
    tops = tops.join(roots, F.col("top").eqNullSafe(F.col("tree"))).select("top", F.col("root").alias("subtree_root"), "dataset_root", "way")
    return _proofs(with_ways(layers, tops), row_id)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether it exposes lower-cased texts.

    A third of the documents, chosen by the CRC-32 of their id, is shown with
    A-Z in lower case; where a text has such letters, its check must fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", _A_TO_Z, _A_TO_Z.lower())
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*fields[:-1], lower))
    return verify_rows(read_table(spark, root, "documents"), "lang", "doc_id", row_digest(*fields), changed)

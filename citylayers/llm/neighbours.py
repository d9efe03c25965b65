"""Nearest vectors by inner product with cross-polytope hashing.

A table rotates unit vectors by three rounds of random signs and a fast
Hadamard transform; a vector's cell is the signed axis nearest to it.  A query
looks into its nearest cells of every table, and the vectors found there are
compared exactly.  Vectors of unequal length get one more coordinate that
makes them unit vectors and leaves the order of inner products as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import read_table

TABLES = 8
#: Share of a table's cells that a query looks into.
PROBES = 1 / 10
#: Bytes of query vectors that a task holds at a time, and vectors compared at a time.
QUERY_BYTES = 16 << 20
ROWS_TOGETHER = 8192


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rounds of signs and Hadamard transforms; the width is a power of two."""
    n = x.shape[1]
    for s in signs:
        x = x * s
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
    return x


class CrossPolytopes:
    """Cells of vectors of up to ``width`` coordinates and a length of up to ``longest``."""

    def __init__(self, width: int, longest: float, tables: int = TABLES, probes: float = PROBES):
        self.width, self.longest = width, longest
        self.padded = 1 << int(width).bit_length()
        self.signs = np.random.default_rng(17).choice([-1.0, 1.0], (tables, 3, self.padded))
        self.probes = max(1, round(2 * self.padded * probes))

    def _unit(self, x: np.ndarray, fill: bool) -> np.ndarray:
        out = np.zeros((len(x), self.padded))
        out[:, : self.width] = x / self.longest
        if fill:
            out[:, self.width] = np.sqrt(np.maximum(0, 1 - (out**2).sum(axis=1)))
        return out

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of every vector in every table."""
        unit = self._unit(x, True)
        found = []
        for signs in self.signs:
            y = rotate(unit, signs)
            axis = np.abs(y).argmax(axis=1)
            found.append(2 * axis + (y[np.arange(len(y)), axis] < 0))
        return np.stack(found)

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """For every table, query and cell whether the query looks into it."""
        unit = self._unit(queries, False)
        out = np.zeros((len(self.signs), len(queries), 2 * self.padded), bool)
        for t, signs in enumerate(self.signs):
            y = rotate(unit, signs)
            both = np.stack([y, -y], axis=2).reshape(len(y), -1)
            near = np.argpartition(-both, self.probes - 1, axis=1)[:, : self.probes]
            np.put_along_axis(out[t], near, True, axis=1)
        return out


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def usable(vector: str) -> Column:
    """True for vectors without NULL or non-finite components that are not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows of ``vectors`` that meet ``is_query``; all other rows
    are candidates of each.  Nearest is the largest inner product, ties go to
    the smaller id.  Vectors that are NULL, all zero or hold NULL or non-finite
    components take no part, nor do rows without an id.  Shorter vectors count
    as filled up with zeros.

    Queries are sent to the tasks in blocks of bounded size; every block is
    one pass over the vectors.
    """
    rows = vectors.where(usable(vector) & F.col(vec_id).isNotNull())
    id_type = vectors.schema[vec_id].dataType.simpleString()
    rows = rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    width, longest, n = rows.agg(F.max(F.size("v")), F.max(length), F.count_if("q")).first()
    schema = f"query_id {id_type}, vec_id {id_type}, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    index = CrossPolytopes(width, longest)
    blocks = 1 + n * width * 8 // QUERY_BYTES
    found = None
    for b in range(blocks):
        asked = rows.where(F.col("q") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).select("id", "v").toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast((asked["id"].to_numpy(), _matrix(asked["v"].combine_chunks(), width)))
        part = rows.select("id", "v").mapInArrow(_searcher(index, shared, k), schema)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(index: CrossPolytopes, shared, k: int):
    def compare(ids: np.ndarray, x: np.ndarray, best: list) -> None:
        asked, queries = shared.value
        cells = index.cells(x)
        for begin in range(0, len(asked), 1024):
            probed = index.probed(queries[begin : begin + 1024])
            for q in range(probed.shape[1]):
                met = probed[0, q][cells[0]]
                for t in range(1, len(cells)):
                    met |= probed[t, q][cells[t]]
                near = np.flatnonzero(met)
                if len(near) <= k:  # too few to fill the answer: look at all of these rows
                    near = np.arange(len(x))
                near = near[ids[near] != asked[begin + q]]
                scores, names = x[near] @ queries[begin + q], ids[near]
                if (old := best[begin + q]) is not None:
                    scores, names = np.concatenate([scores, old[0]]), np.concatenate([names, old[1]])
                if len(scores) > k:
                    high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    high = high[np.lexsort((names[high], -scores[high]))[:k]]
                    scores, names = scores[high], names[high]
                best[begin + q] = (scores, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[0]
        best: list = [None] * len(asked)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(i, ROWS_TOGETHER)
                compare(part.column(0).to_numpy(), _matrix(part.column(1), index.width), best)
        for begin in range(0, len(asked), 1024):
            full = [(q, b) for q, b in zip(asked[begin : begin + 1024], best[begin : begin + 1024], strict=True) if b is not None and len(b[0])]
            if full:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _ in full], [len(b[0]) for _, b in full])),
                        pa.array(np.concatenate([b[1] for _, b in full])),
                        pa.array(np.concatenate([b[0] for _, b in full])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)

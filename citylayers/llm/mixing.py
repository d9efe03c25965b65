"""Mix sources to target amounts of words by entropy balancing.

Each source has a target number of words.  Among all rates of documents that
meet the targets, entropy balancing takes those closest to one copy of each
document: a document's rate is ``exp(x * size)``, at most the cap, where ``x``
is its source's dual variable.  Sources that must shrink therefore lose long
documents first, and keep more different ones.  Newton steps on the convex dual
find ``x``; each step sums over all documents in Spark.  Rates then become
whole copies per document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import cut_lineage, read_table

MOST_COPIES = 2
TOTAL_SHARE = 1.5
WEIGHTS = (3, 1, 2)
#: Documents whose copies are rounded together.
ROUNDED_TOGETHER = 20_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``total_share`` of all words by weight.  No target exceeds ``most`` times
    its source's size; what is over is shared by weight among the others until
    none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    left = cut_lineage(sizes.withColumn("weight", weight))
    top = most * F.col("source_size")
    share, full = 0.0, -1
    while True:
        # sources that their fair share would overfill; the next share of the others is never smaller
        above = F.col("weight") * share > top
        words, taken, weights_open, now = left.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(above, top)), F.lit(0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1)),
        ).first()
        if now == full or not weights_open:
            return left.select("source", "source_size", F.least(F.col("weight") * share, top).cast("double").alias("target"))
        share, full = (total_share * words - taken) / weights_open, now


def balance_rates(rows: DataFrame, targets: DataFrame, most: float = MOST_COPIES, steps: int = 100, near: float = 1e-6) -> DataFrame:
    """Add ``tilt`` to ``targets``: the ``x`` of each source that meets its target.

    ``rows`` has ``source`` and ``size``, one row per document.  Solves
    ``sum(size * min(most, exp(x * size / mean size))) = target`` for every source, to a relative
    miss of ``near``.  A Newton step that leaves the interval known to hold the
    solution is replaced by its middle.  Sources whose documents all reach the
    cap have no finite solution and get infinity; sources without words get 0.
    """
    # documents of a source with equal sizes have equal rates: their number is all a step needs
    alike = cut_lineage(rows.where("size > 0").groupBy(F.col("source").alias("s"), "size").agg(F.count("*").alias("alike")))
    full, infinite = F.col("target") >= most * F.col("source_size"), F.lit(float("inf"))
    found = targets.withColumns(
        {
            "tilt": F.when((F.col("source_size") > 0) & full, infinite).otherwise(0.0),
            "low": -infinite,
            "high": infinite,
            "open": (F.col("source_size") > 0) & ~full,
        }
    )
    found = cut_lineage(found)
    relative = F.col("size") / F.col("mean_size")
    rate = document_rate(relative, most)
    words = F.col("alike") * F.col("size")
    for _ in range(steps):
        if found.where("open").isEmpty():
            break
        sums = (
            alike.join(found.where("open"), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s")
            .agg(F.sum(words * rate).alias("taken"), F.sum(F.when(rate < most, words * rate * relative)).alias("slope"))
        )
        x, miss = F.col("tilt"), F.col("target") - F.col("taken")
        low, high = F.when(miss > 0, x).otherwise(F.col("low")), F.when(miss < 0, x).otherwise(F.col("high"))
        # no step is longer than a few times the way so far
        reach = 4 + 3 * F.abs(x)
        newton = x + F.greatest(-reach, F.least(reach, F.coalesce(F.try_divide(miss, F.col("slope")), F.signum(miss) * reach)))
        inside = (newton > low) & (newton < high)
        middle = F.when(F.abs(high - low) < infinite, (low + high) / 2).otherwise(newton)
        met = F.coalesce(F.abs(miss) <= near * F.col("target"), F.lit(True))
        step = {"tilt": F.when(met, x).when(inside, newton).otherwise(middle), "low": low, "high": high, "open": ~met}
        after = found.where("open").join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
        after = after.select(*[step.get(c, F.col(c)).alias(c) for c in found.columns])
        found = cut_lineage(found.where("not open").unionByName(after).coalesce(1))
    return found.drop("low", "high", "open")


def document_rate(relative: Column, most: float) -> Column:
    """Copies of a document: its size over the mean size, tilted, up to the cap."""
    return F.exp(F.least(F.col("tilt") * relative, F.lit(math.log(most))))


def _round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies near each rate, largest documents first, carrying the words over or short."""
    order = np.lexsort((group["place"].to_numpy(), -group["size"].to_numpy()))
    size, rate, most = (group[c].to_numpy()[order] for c in ("size", "rate", "most"))
    copies = np.ones(len(size), np.int64)
    owed = 0.0
    for i, (s, r, m) in enumerate(zip(size.tolist(), rate.tolist(), most.tolist(), strict=True)):
        if s:
            owed += s * r
            copies[i] = min(m, max(0, int(owed / s + 0.5)))
            owed -= s * copies[i]
    return group.iloc[order].assign(copies=copies)[["id", "place", "size", "source", "source_size", "target", "copies"]]


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most: int = MOST_COPIES,
) -> DataFrame:
    """Copies of every document in a mix whose sources have target sizes.

    Returns ``doc_id``, ``place`` (a hash of id and text), ``size`` in words,
    ``source``, ``source_size``, ``target`` and ``copies`` (0 to ``most``).
    Rows without a source form a source of their own.  NULL and empty texts
    have size 0 and stay once.  Repeated rows are mixed one by one.  The same
    input gives the same copies: groups and order depend on hashes of the rows.
    """
    place = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), place.alias("place"))
    rows = cut_lineage(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.select("source", "source_size"), weights, total_share, most)
    counts = sizes.select(F.col("source").alias("s"), "n", F.try_divide("source_size", "n").alias("mean_size"))
    targets = targets.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    tilts = balance_rates(rows, targets, most)
    joined = rows.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    joined = joined.withColumn("rate", F.when(F.col("size") > 0, document_rate(F.col("size") / F.col("mean_size"), most)).otherwise(1.0))
    # a source of many documents is rounded in parts of bounded size
    part = F.pmod("place", F.ceil(F.col("n") / ROUNDED_TOGETHER))
    id_type = docs.schema[doc_id].dataType.simpleString()
    out = (
        joined.withColumn("part", part)
        .withColumn("most", F.lit(most))
        .groupBy("source", "part")
        .applyInPandas(_round_copies, f"id {id_type}, place long, size long, source {docs.schema[source].dataType.simpleString()}, source_size long, target double, copies long")
    )
    return out.withColumnRenamed("id", doc_id)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: each one's size, its source's size and target, and the words taken."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label`` from links with columns ``a`` and ``b``.

    The label is the smallest node of the component.  Every round each node
    takes the smallest label among its neighbours and then the label of that
    label, so rounds grow with the logarithm of a component's width.  Rounds
    are checkpointed.  Only nodes with a link are returned.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("label").alias("next"))
        new = cut_lineage(moved.join(jump, "to").select("node", "old", F.least("to", "next").alias("label")))
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels

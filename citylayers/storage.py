"""Where jobs read their tables and write their results.

Tables are Parquet files named ``<root>/<table>.parquet``.  Jobs that save a
layer write under an output root: the caller's ``out_dir`` when given,
otherwise a ``citylayers`` folder inside the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives executor loss.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a store root; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; raises when unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    raise ValueError(
        "spark.checkpoint.dir is not set; pass out_dir or configure a shared folder"
    )


def output_path(
    spark: SparkSession, name: str, out_dir: str | None = None, source: str | None = None
) -> str:
    """Folder for a job's written output.

    Without ``out_dir`` the folder sits in the shared checkpoint folder, under
    a short digest of the source store, so outputs of different stores never
    mix in one table.
    """
    if out_dir:
        return os.path.join(out_dir, name)
    base = os.path.join(checkpoint_root(spark), "citylayers")
    if source:
        base = os.path.join(base, hashlib.sha1(source.encode()).hexdigest()[:12])
    return os.path.join(base, name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            os.path.join(checkpoint_root(spark), "rdd")
        )


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the count and again for the write; the cache is
    dropped as soon as the files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out

"""Intermediate tables in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..storage import output_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of ``name`` in shared storage, and read from there.

    A lost executor then repeats no earlier step, and Spark knows the table's
    size when it picks a join.
    """
    path = output_path(df.sparkSession, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

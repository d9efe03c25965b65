"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums of changes.  A batch
of changes is summed and saved in a folder of its own; a batch that is saved
already stays as it is, so a repeated or restarted batch counts once.
Reading the totals adds up all batches and never looks at documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import cut_lineage, output_path, read_table
from .bytescan import slices
from .tokenfiles import default_tokenizer
from .tokenizing import token_counts

GROUP = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``; NULL and empty texts have none."""
    docs = docs.drop("n_tokens")
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                counts = pa.array(token_counts(batch.column(text), tokenizer_file), pa.int64())
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), counts], names=[f.name for f in schema.fields])

    return docs.mapInArrow(run, schema)


def commit_batch(path: str, batch: str, changes: DataFrame) -> None:
    """Save the sums of one batch of changes, unless a batch of this name was saved whole before.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``old_tokens`` and
    ``new_tokens``.  An insert has no old count, a delete no new one, a revised
    count both; a row with neither changes nothing.  A document that moves to
    another group is a delete in the old one and an insert in the new one.
    NULL in a group column is a group of its own.
    """
    old, new = F.col("old_tokens"), F.col("new_tokens")
    sums = changes.groupBy(*GROUP).agg(
        F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("docs"),
        F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"),
    )
    done = changes.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{path}/batch={batch}/_SUCCESS")
    if not done.getFileSystem(changes.sparkSession._jsc.hadoopConfiguration()).exists(done):
        sums.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, over all batches; groups without documents are left out."""
    totals = spark.read.parquet(path).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return totals.where("docs != 0 or tokens != 0")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents, kept through the changes of a review.

    Documents arrive with an estimate of a token for every four characters,
    which the tokenizer's counts revise.  Those labelled toxic are withdrawn
    for the review and put back after it.
    """
    path = output_path(spark, f"token_totals/{uuid.uuid4().hex}", source=root)
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", (F.coalesce(F.length("text"), F.lit(0)) / 4).cast("long").alias("estimate"), "text")
    counted = cut_lineage(count_tokens(docs, default_tokenizer()).withColumn("tokenizer", F.lit("word_bpe_49k")))
    none = F.lit(None).cast("long")
    change = lambda rows, old, new: rows.select(*GROUP, old.alias("old_tokens"), new.alias("new_tokens"))
    commit_batch(path, "arrived", change(counted, none, F.col("estimate")))
    commit_batch(path, "counted", change(counted, F.col("estimate"), F.col("n_tokens")))
    toxic = read_table(spark, root, "labels").where("toxic = 1").select("doc_id").distinct()
    withdrawn = counted.join(toxic, "doc_id", "left_semi")
    commit_batch(path, "withdrawn", change(withdrawn, F.col("n_tokens"), none))
    commit_batch(path, "returned", change(withdrawn, none, F.col("n_tokens")))
    return read_totals(spark, path)

"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate class stays, documents
with benchmark passages go, sources are mixed to their target sizes, and the
result is written as token-id files.  Each stage is saved and read again, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.llm.decontamination import find_contamination
from citylayers.llm.mixing import mix_sources
from citylayers.llm.neardup import near_duplicates
from citylayers.llm.tokenfiles import default_tokenizer, token_digests
from citylayers.llm.toxicity import learn_toxicity, score_toxicity
from citylayers.storage import output_path, read_table


def _plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered names for all columns but id and text, so that no operator's own column clashes."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_c{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    plain = _plain_names(docs)
    return score_toxicity(plain, model).where("toxicity < 0.5").select(*plain.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class.

    Rows that repeat an id stay once.  Documents without an id have nothing to
    tell them from their class and stay.
    """
    first = near_duplicates(docs).where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    kept = docs.join(first, "doc_id")
    once = kept.where("_rows = 1").select(*docs.columns)
    again = kept.where("_rows > 1").select(*docs.columns)
    if not first.where("_rows > 1").isEmpty():
        once = once.unionByName(again.dropDuplicates(["doc_id"]))
    return once.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    plain = _plain_names(docs)
    found = find_contamination(plain.withColumn("_text", F.col("text")), read_table(spark, sf_dir, "benchmark"), text="_text")
    return found.where("not contaminated").select(*plain.columns).toDF(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    copies = mix_sources(docs).groupBy("doc_id", "place").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
    copies = copies.toDF("_id", "_mixed", "_copies", "_rows")
    rows = docs.withColumn("_place", F.xxhash64("doc_id", "text"))
    met = rows.join(copies, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_place") == F.col("_mixed")))
    # equal rows share their copies evenly, rounded up
    times = F.ceil(F.col("_copies") / F.col("_rows")).cast("int")
    return met.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of the corpus, described by one row per document read from them."""
    path = output_path(spark, f"corpus_tokens/{uuid.uuid4().hex}", source=sf_dir)
    return token_digests(docs, path, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each saved in a folder of this run."""
    docs, folder = read_table(spark, sf_dir, "documents"), output_path(spark, f"corpus/{uuid.uuid4().hex}", source=sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

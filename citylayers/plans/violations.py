"""Code-enforcement audits: extracts, duplicate checks, rankings and upserts.

Violation numbers are re-issued, so the same number can name several rows
that differ; about 2% of rows also repeat verbatim.  Picking "the" row of a
number is always done by an explicit order with a full tie break, through an
aggregate of ``min``/``max`` over a struct, which Spark computes map-side
before the shuffle instead of sorting whole partitions for a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as C
from ..operators import spatial as SP
from ..operators import tables as TB
from ..sources.layers import read_table_csv
from ..storage import output_path, read_table
from .store import read_layer

VIOLATION_COLUMNS = [
    "violationnumber",
    "casenumber",
    "casetype",
    "violationcode",
    "violationcodetitle",
    "address",
    "violationdate",
    "lat",
    "lng",
]

DEFAULT_CUTOFF = "2019-01-01 00:00:00"  # UTC


def utc_instant(text: str):
    """A literal timestamp for UTC wall-clock text, independent of the session
    time zone; it folds to a constant, so the filter reaches the Parquet scan."""
    from datetime import datetime, timezone

    epoch = datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()
    return F.timestamp_seconds(F.lit(int(epoch)))


def recent(violations: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows on or after the cut-off (UTC); repeats stay."""
    return violations.where(F.col("violationdate") >= utc_instant(cutoff))


def recent_violations_extract(
    spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Violations on or after the cut-off, saved as the audit's input table."""
    ex = recent(read_table(spark, root, "code_violations"), cutoff).select(*VIOLATION_COLUMNS)
    path = output_path(spark, "recent_violations", out_dir, root)
    ex.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return recent(read_table(spark, root, "code_violations")).select(*VIOLATION_COLUMNS)


VIOLATION_TYPES = "violationnumber string, casenumber string, casetype string, violationcode string, violationcodetitle string, address string, violationdate timestamp, lat double, lng double"


def ingest_violation_csv(spark: SparkSession, landing: str, out_path: str) -> DataFrame:
    """Load a CSV export of code violations into a typed table; returns the saved table."""
    read_table_csv(spark, landing, VIOLATION_TYPES).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def owner_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lots and distinct code violations of each property owner.

    Owners are told apart by name, whatever its case and white space.  A
    violation counts once for every owner with a lot that it lies in or on.
    """
    name = F.upper(F.trim(F.regexp_replace("owner_name", r"(?U)\s+", " ")))
    lots = read_layer(spark, root, "tax_lots").select(F.when(name != "", name).alias("owner"), "geom")
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    reports = read_table(spark, root, "code_violations").dropna(subset=["lng", "lat"]).select("violationnumber", "lng", "lat").distinct()
    met = SP.point_zone_pairs(reports.withColumns({"x": x, "y": y}), "violationnumber", "x", "y", lots, "owner", strict=False)
    drawn = met.distinct().groupBy(F.col("owner").alias("_owner")).agg(F.count("*").alias("violations"))
    owners = lots.groupBy("owner").agg(F.count("*").alias("lots")).join(drawn, F.col("owner").eqNullSafe(F.col("_owner")), "left")
    return owners.select("owner", "lots", F.coalesce("violations", F.lit(0)).alias("violations"))


def case_counts(ex: DataFrame) -> DataFrame:
    return ex.groupBy("casenumber").agg(F.count(F.lit(1)).alias("rows"))


def busiest_cases(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The ``k`` cases with the most violation rows (repeats counted)."""
    counts = case_counts(_extract(spark, root))
    top = TB.top_k(counts, [F.desc("rows"), F.asc("casenumber")], k)
    return top.select("rank", "casenumber", "rows")


def repeated_violation_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Violation numbers with more than one row, and their counts."""
    return TB.duplicate_keys(_extract(spark, root), ["violationnumber"], "rows")


def repeated_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row whose violation number appears more than once."""
    ex = _extract(spark, root)
    rep = TB.duplicate_keys(ex, ["violationnumber"], "rows").select("violationnumber")
    return ex.join(rep, "violationnumber", "left_semi")


def case_drilldown(spark: SparkSession, root: str, casenumber: str | None = None) -> DataFrame:
    """Rows of one case; by default the case with the most rows."""
    ex = _extract(spark, root)
    if casenumber is not None:
        pick = ex.where(F.col("casenumber") == casenumber)
    else:
        top1 = TB.top_k(case_counts(ex), [F.desc("rows"), F.asc("casenumber")], 1).select("casenumber")
        pick = ex.join(top1, "casenumber", "left_semi")
    return pick.select("casenumber", "casetype", "violationnumber", "violationcode")


def address_drilldown(spark: SparkSession, root: str, address: str) -> DataFrame:
    """Repeated-number rows at one address."""
    return repeated_violation_rows(spark, root).where(F.col("address") == address)


def earliest_per_number(ex: DataFrame) -> DataFrame:
    """One row per violation number: earliest date, then smallest title (NULL last)."""
    key = F.struct(
        F.col("violationdate").alias("d"),
        F.col("violationcodetitle").isNull().alias("n"),
        F.col("violationcodetitle").alias("t"),
        *[F.col(c).alias(f"c_{c}") for c in VIOLATION_COLUMNS],
    )
    first = ex.groupBy("violationnumber").agg(F.min(key).alias("k"))
    return first.select(*[F.col(f"k.c_{c}").alias(c) for c in VIOLATION_COLUMNS])


def top_violation_types(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent titles after keeping one row per violation number."""
    kept = earliest_per_number(_extract(spark, root))
    counts = kept.groupBy("violationcodetitle").agg(F.count(F.lit(1)).alias("violations"))
    top = TB.top_k(counts, [F.desc("violations"), F.asc_nulls_last("violationcodetitle")], k)
    return top.select("rank", "violationcodetitle", "violations")


def latest_per_number(rows: DataFrame) -> DataFrame:
    """One row per violation number: the latest by date (ties broken by the
    other columns, so the pick is deterministic)."""
    key = F.struct(
        F.col("violationdate").alias("d"), *[F.col(c).alias(f"c_{c}") for c in VIOLATION_COLUMNS]
    )
    last = rows.groupBy("violationnumber").agg(F.max(key).alias("k"))
    return last.select(*[F.col(f"k.c_{c}").alias(c) for c in VIOLATION_COLUMNS])


def merge_batch(batch: DataFrame, log_path: str, batch_id: str) -> None:
    """Merge one batch into the violation table (merge on read).

    The batch, reduced to its latest row per number, replaces only its own
    ``batch`` partition of the log, so re-running a batch changes nothing and
    a batch that failed part way is simply run again.
    """
    latest_per_number(batch.select(*VIOLATION_COLUMNS)).withColumn(
        "batch", F.lit(batch_id)
    ).write.mode("overwrite").partitionBy("batch").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(log_path)


def current_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The merged table: latest row per number over every batch merged so far."""
    return latest_per_number(spark.read.parquet(log_path).drop("batch"))


def violation_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the violation feed, one batch per calendar year, into a table
    keyed by violation number where the latest report wins; then save a
    compacted snapshot of the merged table."""
    v = read_table(spark, root, "code_violations")
    # a batch is known by its year and its content, so another batch of the same year never replaces it
    content = F.sum(F.xxhash64(*VIOLATION_COLUMNS).cast("decimal(38,0)"))
    years = v.groupBy(F.year("violationdate").alias("y")).agg(content.alias("h")).orderBy(F.desc("y")).collect()
    log_path = output_path(spark, "violations_log", out_dir, root)
    for y, h in years:
        merge_batch(v.where(F.year("violationdate").eqNullSafe(F.lit(y))), log_path, f"{y}_{h}")
    snap = output_path(spark, "violations_current", out_dir, root)
    current_table(spark, log_path).write.mode("overwrite").parquet(snap)
    return spark.read.parquet(snap)


def violations_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Violations per neighbourhood and normalised title.

    One row per violation number (the earliest, as in the title ranking) with
    both coordinates, placed in the neighbourhood whose repaired polygon
    strictly contains its projected point.
    """
    from .bikeshare import neighborhood_layer

    kept = earliest_per_number(_extract(spark, root)).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    pts = kept.select("violationnumber", F.upper(F.trim("violationcodetitle")).alias("title"), x.alias("x"), y.alias("y"))
    tagged = SP.tag_points(pts, "violationnumber", "x", "y", neighborhood_layer(spark, root), "hood_id")
    return tagged.groupBy("hood_id", "title").agg(F.count(F.lit(1)).alias("violations"))

"""The trip feed as a stream: exactly-once ingest and hourly station flows.

Both jobs read the feed with Structured Streaming's file source and write
with ``foreachBatch`` into partitioned Parquet tables on shared storage.  The
target table is its own de-duplication state: each micro-batch compares its
rows with the days of the table that it touches and appends only what is
new.  A micro-batch takes files up to a total size, so a backlog of many small
files is read in a few batches, and each batch gathers a day's rows before it
writes them, so the table grows by a few files per day and batch.  Spark's file commit protocol makes each append all-or-nothing,
so a batch replayed after a crash or a restart finds its rows already present
and adds nothing; the streaming checkpoint records which input files were
consumed, so nothing is read twice either.  Unlike stream-side
``dropDuplicates`` state, nothing grows in executor memory with the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import scalar as S
from ..plans.bikeshare import TRIP_COLUMNS, normalize_bike_type
from ..storage import output_path, table_path


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def new_rows(batch: DataFrame, path: str, keys: list[str], partition: str) -> DataFrame:
    """One row per value of ``keys`` that is in ``batch`` and not yet in the table.

    The keys on record travel with the batch, sorted by ``partition`` first, so
    a single shuffle and sort bring together a row's copies in the batch, its
    record in the table and the other rows of its file.
    """
    rows = batch.withColumn("_recorded", F.lit(False))
    table = _existing(batch.sparkSession, path, batch.schema)
    if table is not None:
        touched = [r[0] for r in batch.select(partition).distinct().collect()]
        recorded = table.where(F.col(partition).isin(touched)).select(*keys, F.lit(True).alias("_recorded"))
        rows = rows.unionByName(recorded, allowMissingColumns=True)
    order = [partition, *(k for k in keys if k != partition)]
    copies = Window.partitionBy(*order).orderBy(F.desc("_recorded"))
    first = rows.repartitionByRange(*order).withColumn("_copy", F.row_number().over(copies))
    return first.where("_copy = 1 AND NOT _recorded").select(*batch.columns)


def append_new(batch: DataFrame, path: str, keys: list[str], partition: str) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not yet in the table."""
    new_rows(batch, path, keys, partition).write.mode("append").partitionBy(partition).parquet(path)


def trip_feed(spark: SparkSession, root: str, batch_bytes: int = 2**30) -> DataFrame:
    """The trip table read as a stream of files (a landing folder of Parquet
    files, or a single Parquet file of the store), up to ``batch_bytes`` bytes
    of files at a time."""
    src = table_path(root, "bike_trips")
    schema = spark.read.parquet(src).schema
    # the file source lists a folder, or the files a glob names; a one-name
    # alternation makes the table file itself such a glob
    pattern = os.path.join(os.path.dirname(src), "{" + os.path.basename(src) + "}")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def trip_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the trip feed to a trip table exactly once per trip.

    Re-sent copies, whenever they arrive, add nothing; no trip is dropped for
    arriving late.  Running the job again (a restart) resumes from its
    checkpoint.  Returns the table.
    """
    table = output_path(spark, "trip_stream/table", out_dir, root)
    checkpoint = output_path(spark, "trip_stream/checkpoint", out_dir, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TRIP_COLUMNS).withColumns(
            {"bike_type": normalize_bike_type(), "start_date": S.utc_date("start_time")}
        )
        append_new(rows, table, ["start_date", "trip_id"], "start_date")

    _run(trip_feed(spark, root), handle, checkpoint)
    return spark.read.parquet(table).select(*TRIP_COLUMNS)


LATENESS_HOURS = 24


def flow_events(trips: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Departure and arrival events per trip, each in its UTC hour, without
    events logged more than ``lateness_hours`` after the end of their hour."""
    dep = trips.select(
        "trip_id",
        F.col("start_station").alias("station_id"),
        S.utc_hour("start_time").alias("hour_start"),
        F.lit("departure").alias("kind"),
        "logged_at",
    )
    arr = trips.where(F.col("end_station").isNotNull() & F.col("end_time").isNotNull()).select(
        "trip_id",
        F.col("end_station").alias("station_id"),
        S.utc_hour("end_time").alias("hour_start"),
        F.lit("arrival").alias("kind"),
        "logged_at",
    )
    ev = dep.unionByName(arr).where(F.col("station_id").isNotNull())
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    return ev.where(F.col("logged_at") <= deadline).withColumn("day", S.utc_date("hour_start")).drop(
        "logged_at"
    )


def hourly_station_flows(
    spark: SparkSession, root: str, lateness_hours: int = LATENESS_HOURS, out_dir: str | None = None
) -> DataFrame:
    """Departures and arrivals per station and UTC hour over the streamed feed.

    Each micro-batch turns trips into hour events, drops events logged more
    than ``lateness_hours`` after their hour ended, and appends the events not
    yet recorded (a trip's departure and arrival each count once).  The flows
    are an aggregation over the event table.
    """
    table = output_path(spark, "hourly_flows/events", out_dir, root)
    checkpoint = output_path(spark, "hourly_flows/checkpoint", out_dir, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(flow_events(batch, lateness_hours), table, ["day", "trip_id", "kind"], "day")

    _run(trip_feed(spark, root), handle, checkpoint)
    ev = spark.read.parquet(table)
    return ev.groupBy("station_id", "hour_start").agg(
        F.count_if(F.col("kind") == "departure").alias("departures"),
        F.count_if(F.col("kind") == "arrival").alias("arrivals"),
    )

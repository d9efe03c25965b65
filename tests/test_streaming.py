"""Streaming jobs: exactly-once results across reruns of the same job."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from citylayers.streaming import trips as ST
from conftest import data_dir


def test_trip_ingest_rerun_adds_nothing(spark, out_dir):
    root = data_dir("sf0.001")
    first = ST.trip_stream_ingest(spark, root, out_dir=out_dir)
    n1 = first.count()
    distinct = spark.read.parquet(f"{root}/bike_trips.parquet").select("trip_id").distinct().count()
    assert n1 == distinct
    second = ST.trip_stream_ingest(spark, root, out_dir=out_dir)
    assert second.count() == n1
    assert second.groupBy("trip_id").count().where("count > 1").count() == 0


def test_replayed_batch_is_idempotent(spark, out_dir):
    rows = spark.createDataFrame(
        [(1, "2024-07-01"), (1, "2024-07-01"), (2, "2024-07-02")], "trip_id long, d string"
    ).withColumn("start_date", F.to_date("d")).drop("d")
    table = f"{out_dir}/t"
    ST.append_new(rows, table, ["start_date", "trip_id"], "start_date")
    ST.append_new(rows, table, ["start_date", "trip_id"], "start_date")
    assert spark.read.parquet(table).count() == 2


def test_new_rows_are_found_in_one_shuffle(spark, out_dir):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "b", "y")], "id long, day string, note string")
    table = f"{out_dir}/t"
    for expected in [[(1, "a", "x"), (2, "b", "y")], [(3, "b", "z")]]:
        new = ST.new_rows(rows, table, ["day", "id"], "day")
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Aggregate" not in plan and "Join" not in plan
        assert sorted(tuple(r) for r in new.collect()) == expected
        ST.append_new(rows, table, ["day", "id"], "day")
        rows = rows.unionByName(spark.createDataFrame([(3, "b", "z")], rows.schema))
    assert spark.read.parquet(table).count() == 3


def test_hourly_flows_rerun_is_stable(spark, out_dir):
    root = data_dir("sf0.001")
    a = {tuple(r) for r in ST.hourly_station_flows(spark, root, out_dir=out_dir).collect()}
    b = {tuple(r) for r in ST.hourly_station_flows(spark, root, out_dir=out_dir).collect()}
    assert a == b and len(a) > 0


def _land_trips(spark, root: str, first: int, last: int, files: int) -> None:
    """Trips of three days, in ``files`` small files."""
    day = F.expr("make_dt_interval(cast(id % 3 as int))")
    at = lambda time: F.lit(f"2024-07-01 {time}Z").cast("timestamp") + day
    trips = spark.range(first, last).select(
        F.col("id").alias("trip_id"),
        F.lit(10).alias("duration"),
        at("08:00:00").alias("start_time"),
        at("08:10:00").alias("end_time"),
        F.lit(1).alias("start_station"),
        F.lit(2).alias("end_station"),
        F.lit("b").alias("bike_id"),
        F.lit(30).alias("plan_duration"),
        F.lit("One Way").alias("trip_route_category"),
        F.lit("Indego30").alias("passholder_type"),
        F.lit("standard").alias("bike_type"),
        at("09:00:00").alias("logged_at"),
    )
    trips.repartition(files).write.mode("append").parquet(f"{root}/bike_trips.parquet")


def test_hourly_flows_take_small_files_together(spark, out_dir):
    _land_trips(spark, out_dir, 0, 600, files=6)
    flows = ST.hourly_station_flows(spark, out_dir, out_dir=out_dir).collect()
    assert sorted((r.station_id, r.departures, r.arrivals) for r in flows) == [(1, 200, 0)] * 3 + [(2, 0, 200)] * 3
    assert len(glob.glob(f"{out_dir}/hourly_flows/checkpoint/commits/[0-9]*")) == 1
    assert len(glob.glob(f"{out_dir}/hourly_flows/events/*/*.parquet")) == 3


def test_trip_ingest_takes_small_files_together(spark, out_dir):
    _land_trips(spark, out_dir, 0, 600, files=6)
    assert ST.trip_stream_ingest(spark, out_dir, out_dir=out_dir).count() == 600
    assert len(glob.glob(f"{out_dir}/trip_stream/checkpoint/commits/[0-9]*")) == 1
    assert len(glob.glob(f"{out_dir}/trip_stream/table/*/*.parquet")) == 3
    _land_trips(spark, out_dir, 500, 700, files=2)  # half of these were ingested before
    again = ST.trip_stream_ingest(spark, out_dir, out_dir=out_dir)
    assert again.count() == again.select("trip_id").distinct().count() == 700

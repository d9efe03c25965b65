"""Jobs that write may run twice into one folder without losing or doubling rows."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from citylayers.operators import tables as TB
from citylayers.plans import census, store, violations
from citylayers.sources import shapefile


def _write(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_a_later_batch_of_the_same_year_keeps_the_earlier_one(spark, out_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "code_violations.parquet"))
    first = violations.violation_upsert(spark, data_dir("sf0.001"), out_dir).count()
    # five reports made up for the test, new numbers in a year that was merged before
    new = rows.limit(5).withColumn("violationnumber", F.concat(F.lit("NEW"), F.monotonically_increasing_id()))
    _write(new.withColumn("violationdate", F.lit("2024-05-01").cast("timestamp")), str(tmp_path), "code_violations")
    for _ in range(2):
        assert violations.violation_upsert(spark, str(tmp_path), out_dir).count() == first + 5


def test_a_layer_written_again_has_only_the_new_rows(spark, out_dir, tmp_path):
    zones = spark.read.parquet(os.path.join(data_dir("sf0.001"), "census_zones.parquet"))
    store.write_zone_layer(spark, data_dir("sf0.001"), out_dir).count()
    _write(zones.where("level = 'tract'"), str(tmp_path), "census_zones")
    assert store.write_zone_layer(spark, str(tmp_path), out_dir).count() == zones.where("level = 'tract'").count()


def test_dbase_writer_refuses_used_folders_and_long_text(spark, out_dir):
    df = spark.createDataFrame([(1, "a")], "id long, t string")
    shapefile.write_dbase(df, f"{out_dir}/t")
    with pytest.raises(FileExistsError):
        shapefile.write_dbase(df, f"{out_dir}/t")
    with pytest.raises(Exception, match="254"):
        shapefile.write_dbase(df.withColumn("t", F.repeat(F.lit("x"), 400)), f"{out_dir}/long")


def test_conform_keeps_whole_state_names(spark, out_dir):
    got = store.conform_table(spark, data_dir("sf0.001"), out_dir=out_dir)
    assert got.agg(F.max(F.length("STATENAME"))).first()[0] > 10


def test_group_share_divides_by_the_group_total_with_null_keys(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0), ("z", 0.0)], "k string, w double")
    got = sorted(((r.k or "", r.w, r.s) for r in TB.group_share(df, ["k"], "w", "s").collect()))
    assert got == [("", 2.0, 1.0), ("a", 1.0, 0.25), ("a", 3.0, 0.75), ("z", 0.0, None)]


def test_wide_pivot_takes_codes_with_and_without_the_trailing_letter(spark):
    facts = spark.createDataFrame([("1", "B01_001", 5.0, 1.0)], "geoid string, variable string, estimate double, moe double")
    for code in ("B01_001", "B01_001E"):
        assert census.pivot_wide(facts, {"pop": code}).first().popE == 5.0

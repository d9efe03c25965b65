"""Missing-value and ordering rules on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from citylayers.functions import scalar as S
from citylayers.operators import tables as TB


def test_duration_classes_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (30.0,), (30.5,), (None,)], "v double")
    got = [r.c for r in df.select(S.classify("v", [20.0, 30.0], ["short", "medium", "long"]).alias("c")).collect()]
    assert got == ["short", "medium", "medium", "long", None]


def test_group_leaders_keep_ties_and_hide_years_with_missing(spark):
    df = spark.createDataFrame(
        [(2020, "a", 9), (2020, "b", 9), (2020, "c", 3), (2021, "d", 7), (2021, "e", None)],
        "year int, s string, total int",
    )
    got = {r.s for r in TB.group_leaders(df, ["year"], "total").collect()}
    assert got == {"a", "b"}
    got = {r.s for r in TB.group_leaders(df, ["year"], "total", skip_missing=True).collect()}
    assert got == {"a", "b", "d"}


def test_bottom_two_keep_descending_order(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 1), ("d", 1)], "k string, v int")
    out = TB.top_and_bottom(df, "v", "k", 2).where("side = 'bottom'").orderBy("rank").collect()
    assert [r.k for r in out] == ["c", "d"]


def test_county_code_padding_and_null(spark):
    df = spark.createDataFrame([(1, 5), (None, 5)], "s int, c int")
    assert [r.g for r in df.select(S.geoid("s", "c").alias("g")).collect()] == ["01005", None]


def test_rate_is_null_on_zero_or_missing(spark):
    df = spark.createDataFrame([(3, 0.0), (None, 2.0), (4, 2.0)], "n int, d double")
    assert [r.r for r in df.select(S.rate("n", "d", 1000).alias("r")).collect()] == [None, None, 2000.0]


def test_unpadded_dates_parse(spark):
    df = spark.createDataFrame([("8/9/2021",), ("12/18/2015",), ("13/1/2015",), (None,)], "t string")
    got = [str(r.d) if r.d else None for r in df.select(S.parse_mdy("t").alias("d")).collect()]
    assert got == ["2021-08-09", "2015-12-18", None, None]


def test_in_list_finds_missing_key(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    got = [r.m for r in df.select(TB.in_list("k", ["a", None]).alias("m")).collect()]
    assert got == [True, True, False]


def test_sum_missing_rules(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), ("y", None)], "g string, v double")
    rows = {r.g: r for r in df.groupBy("g").agg(TB.total("v").alias("skip"), TB.total("v", False).alias("strict")).collect()}
    assert rows["x"].skip == 1.0 and rows["x"].strict is None
    assert rows["y"].skip == 0.0 and rows["y"].strict is None


def test_utc_dates_ignore_session_time_zone(spark):
    df = spark.sql("select timestamp_seconds(1720051200 - 1) as t")  # one second before 2024-07-04 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = df.select(S.utc_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(d) == "2024-07-03"

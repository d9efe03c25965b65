"""Shapefile and dBASE sources: exact round trips, split reads and odd files."""

from __future__ import annotations

import datetime as dt
import os
import struct

from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.functions import crs as C
from citylayers.functions import geom as G
from citylayers.plans.store import read_layer
from citylayers.sources import shapefile as SH


def blank_null(c):
    """Text as a dBASE field keeps it: trailing blanks dropped, blank as NULL."""
    return F.when(F.rtrim(c) != "", F.rtrim(c))


def ring(r):
    return [(v.x, v.y) for v in r]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_parcels_round_trip_across_files_and_splits(spark, out_dir):
    parcels = read_layer(spark, data_dir("sf0.001"), "parcels")
    path = os.path.join(out_dir, "parcels")
    SH.write_shapefiles(parcels.repartition(3), path, records_per_file=25)
    assert len(SH.list_files(path, ".shp")) >= 3
    back = SH.read_shapefiles(spark, path, records_per_partition=10)
    assert back.rdd.getNumPartitions() >= 6
    assert C.crs_of(back) == C.STATE_PLANE_PA_SOUTH
    want = parcels.select(
        F.col("parcel_id").cast("long"),
        blank_null("owner1").alias("owner1"),
        "sale_price",
        blank_null("description").alias("descriptio"),
        F.col("land_use_code").cast("long").alias("land_use_c"),
        "geom",
    )
    assert dict(back.dtypes)["parcel_id"] == "bigint"
    assert _same(want, back)


def _poly(rings_per_part, kind="polygon"):
    parts = [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in rings_per_part]
    xs = [v["x"] for p in parts for r in p for v in r]
    ys = [v["y"] for p in parts for r in p for v in r]
    return {"kind": kind, "xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys), "parts": parts}


def test_odd_layer_round_trip(spark, out_dir):
    ccw = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole_cw = [(2, 2), (2, 4), (4, 4), (4, 2), (2, 2)]
    cw = list(reversed(ccw))
    far = [(20, 20), (21, 20), (21, 21), (20, 21), (20, 20)]
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
        T.StructField("v", T.DoubleType()), T.StructField("day", T.DateType()),
        T.StructField("ok", T.BooleanType()), T.StructField("geom", G.GEOM),
    ])
    rows = [
        (1, "Zoë  ", 1e-7, dt.date(2024, 7, 1), True, _poly([[ccw, hole_cw]])),
        (2, "  lead", -123456.789, None, False, _poly([[ccw], [far]], "multipolygon")),
        (3, "", None, dt.date(1999, 12, 31), None, None),
        (4, None, 2.0**60, None, True, _poly([[cw]])),
    ]
    layer = C.with_crs(spark.createDataFrame(rows, schema), C.WGS84)
    path = os.path.join(out_dir, "odd")
    SH.write_shapefiles(layer.coalesce(1), path)
    back = {r.id: r for r in SH.read_shapefiles(spark, path).collect()}
    assert back[1].label == "Zoë" and back[2].label == "  lead" and back[3].label is None
    assert back[1].v == 1e-7 and back[2].v == -123456.789 and back[4].v == 2.0**60 and back[3].v is None
    assert back[1].day == dt.date(2024, 7, 1) and back[2].day is None
    assert (back[1].ok, back[2].ok, back[3].ok) == (True, False, None)
    assert back[3].geom is None
    assert [[ring(r) for r in p] for p in back[1].geom.parts] == [[ccw, hole_cw]]
    assert back[2].geom.kind == "multipolygon" and len(back[2].geom.parts) == 2
    # a clockwise shell comes back counter-clockwise
    assert [ring(r) for r in back[4].geom.parts[0]] == [ccw]


def test_points_round_trip(spark, out_dir):
    pts = spark.createDataFrame([(1, 1.5, -2.25), (2, 3.0, 4.0)], "id long, x double, y double")
    layer = C.with_crs(pts.select("id", G.point("x", "y").alias("geom")), C.WGS84)
    path = os.path.join(out_dir, "pts")
    SH.write_shapefiles(layer, path)
    assert _same(layer, SH.read_shapefiles(spark, path))


def _dbf(fields, records, ldid):
    """dBASE III bytes; ``records`` are (deleted, [cell bytes])."""
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, _, w, _ in fields)
    out = struct.pack("<BBBBIHH17xB2x", 3, 124, 1, 1, len(records), header_len, record_len, ldid)
    for name, kind, width, dec in fields:
        out += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, dec)
    out += b"\x0d"
    for deleted, cells in records:
        out += (b"*" if deleted else b" ") + b"".join(cells)
    return out + b"\x1a"


def test_dbase_code_page_deleted_rows_and_blanks(spark, out_dir):
    folder = os.path.join(out_dir, "tables", "owners")
    os.makedirs(folder)
    fields = [("NAME", "C", 8, 0), ("AMT", "N", 8, 2), ("SEEN", "D", 8, 0), ("FLAG", "L", 1, 0)]
    # made-up rows; the file names code page 1252 in its header and has no .cpg
    records = [
        (False, ["Café".encode("cp1252").ljust(8), b"   12.50", b"20240131", b"T"]),
        (True, [b"gone    ", b"    1.00", b"20240101", b"F"]),
        (False, [b"        ", b"        ", b"        ", b"?"]),
        (False, [b"Na\xefve   ", b"  -0.25 ", b"2024013x", b"n"]),
    ]
    with open(os.path.join(folder, "owners.dbf"), "wb") as f:
        f.write(_dbf(fields, records, 0x57))
    inv = SH.ingest_attribute_tables(spark, os.path.join(out_dir, "tables"), os.path.join(out_dir, "out"))
    assert [(r.layer, r.features) for r in inv.collect()] == [("owners", 3)]
    got = spark.read.parquet(os.path.join(out_dir, "out", "owners")).collect()
    assert [tuple(r) for r in got] == [
        ("Café", 12.5, dt.date(2024, 1, 31), True),
        (None, None, None, None),
        ("Naïve", -0.25, None, False),
    ]


def test_dbase_round_trip_of_a_table(spark, out_dir):
    facts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "census_facts.parquet"))
    path = os.path.join(out_dir, "facts")
    SH.write_dbase(facts.repartition(2), path, records_per_file=400)
    back = SH.read_dbase(spark, path, records_per_partition=150)
    want = facts.select(
        F.col("year").cast("long"), blank_null("survey").alias("survey"), blank_null("level").alias("level"),
        blank_null("geoid").alias("geoid"), blank_null("name").alias("name"),
        blank_null("variable").alias("variable"), "estimate", "moe",
    )
    assert _same(want, back)


def test_empty_layer_round_trip(spark, out_dir):
    parks = read_layer(spark, data_dir("sf0.001"), "parks").where("park_id < 0")
    path = os.path.join(out_dir, "none")
    SH.write_shapefiles(parks.coalesce(1), path)
    back = SH.read_shapefiles(spark, path)
    assert back.count() == 0 and "park_id" in back.columns


def test_records_are_handled_in_small_blocks(spark, out_dir, monkeypatch):
    parcels = read_layer(spark, data_dir("sf0.001"), "parcels").limit(50).toArrow()
    sizes = []
    shapes, cells = SH.geometry_array, SH._cells
    monkeypatch.setattr(SH, "RECORDS_AT_A_TIME", 8)
    monkeypatch.setattr(SH, "geometry_array", lambda s: sizes.append(len(s)) or shapes(s))
    monkeypatch.setattr(SH, "_cells", lambda column, *kind: sizes.append(len(column)) or cells(column, *kind))
    schema = read_layer(spark, data_dir("sf0.001"), "parcels").schema
    writer = SH._Writer({"path": out_dir}, schema, True)
    writer._write_set(SH._fs(out_dir)[0], f"{out_dir}/part", parcels)
    reader = SH._Reader([f"{out_dir}/part.shp"], SH._schema([f"{out_dir}/part.dbf"], True), True, 1000, None)
    batches = [b for p in reader.partitions() for b in reader.read(p)]
    assert [v for b in batches for v in b["parcel_id"].to_pylist()] == parcels["parcel_id"].to_pylist()
    assert [v for b in batches for v in b["geom"].to_pylist()] == parcels["geom"].to_pylist()
    assert max(sizes) == 8

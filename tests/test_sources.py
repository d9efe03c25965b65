"""Readers and writers of landed files: exact round trips and odd inputs."""

from __future__ import annotations

import json
import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from citylayers.functions import crs as C
from citylayers.plans.store import read_layer
from citylayers.sources.geojson import export_features, ingest_geojson_layers, property_fields


def test_property_fields_parse_quoted_and_nested_names():
    t = "OBJECT<`a b`: STRING, `x``y`: BIGINT, n: DECIMAL(10,2), o: OBJECT<k: ARRAY<VARIANT>>, z: VOID>"
    assert property_fields(t) == [
        ("a b", "STRING"),
        ("x`y", "BIGINT"),
        ("n", "DOUBLE"),
        ("o", "STRUCT<k: ARRAY<STRING>>"),
        ("z", "STRING"),
    ]
    assert property_fields("OBJECT<>") == []
    assert property_fields(None) == []


def test_geojson_layers_round_trip_exactly(spark, out_dir):
    hoods = read_layer(spark, data_dir("sf0.001"), "neighborhoods")
    feats = export_features(hoods, ["hood_id", "name"], id_col="hood_id")
    landing = os.path.join(out_dir, "landing")
    # two FeatureCollection files, split by id parity
    docs = feats.groupBy((F.col("hood_id") % 2).alias("b")).agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.collect_list("feature"), ","),
            F.lit("]}"),
        ).alias("value")
    )
    docs.select("value").write.text(os.path.join(landing, "hoods"))
    inv = ingest_geojson_layers(spark, landing, os.path.join(out_dir, "layers")).collect()
    assert [(r.layer, r.features, r.crs) for r in inv] == [("hoods", hoods.count(), C.STATE_PLANE_PA_SOUTH)]
    back = spark.read.parquet(os.path.join(out_dir, "layers", "hoods"))
    assert C.crs_of(back) == C.STATE_PLANE_PA_SOUTH
    want = hoods.select("hood_id", "name", "geom")
    got = back.select(F.col("hood_id").cast("int"), "name", "geom")
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_geojson_odd_features(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(os.path.join(landing, "odd"))
    # made-up features: mixed property types, a null geometry, no properties,
    # a name with a space, and the collection's own crs member
    features = [
        {"type": "Feature", "properties": {"id": 1, "tag": "a", "my name": "x"},
         "geometry": {"type": "Point", "coordinates": [1.5, 2.5]}},
        {"type": "Feature", "properties": {"id": 2, "tag": 7, "v": 0.25},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": None, "geometry": None},
        {"type": "Feature", "properties": {"id": 4},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]],
                                                              [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ]
    doc = {"type": "FeatureCollection",
           "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::2272"}},
           "features": features}
    with open(os.path.join(landing, "odd", "part1.geojson"), "w") as f:
        json.dump(doc, f, indent=1)
    with open(os.path.join(landing, "odd", "part2.geojsonl"), "w") as f:
        f.write(json.dumps({"type": "Feature", "properties": {"id": 5, "v": 3},
                            "geometry": {"type": "Point", "coordinates": [9, 9]},
                            "crs": {"type": "name", "properties": {"name": "EPSG:2272"}}}) + "\n\n")
    inv = ingest_geojson_layers(spark, landing, os.path.join(out_dir, "layers")).collect()
    assert inv[0].features == 5 and inv[0].crs == C.STATE_PLANE_PA_SOUTH
    assert sorted(inv[0].kinds) == ["multipolygon", "point", "polygon"]
    back = spark.read.parquet(os.path.join(out_dir, "layers", "odd"))
    types = dict(back.dtypes)
    assert types["id"] == "bigint" and types["tag"] == "string" and types["v"] == "double"
    rows = {r.id: r for r in back.collect()}
    assert rows[1]["my name"] == "x" and rows[2].tag == "7" and rows[5].v == 3.0
    assert rows[4].geom.kind == "multipolygon" and (rows[4].geom.xmax, rows[4].geom.ymax) == (6.0, 6.0)
    assert rows[None].geom is None


def test_geojson_layer_with_two_crs_is_rejected(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(os.path.join(landing, "mixed"))
    # made-up features: one names a projected system, the other none (degrees)
    with open(os.path.join(landing, "mixed", "a.json"), "w") as f:
        for crs in ("EPSG:2272", None):
            feat = {"type": "Feature", "properties": {"id": 1},
                    "geometry": {"type": "Point", "coordinates": [0, 0]}}
            if crs:
                feat["crs"] = {"type": "name", "properties": {"name": crs}}
            f.write(json.dumps(feat) + "\n")
    with pytest.raises(ValueError, match="mixes coordinate systems"):
        ingest_geojson_layers(spark, landing, os.path.join(out_dir, "layers"))


def test_geojson_empty_landing_gives_empty_inventory(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(os.path.join(landing, "nothing"))
    assert ingest_geojson_layers(spark, landing, os.path.join(out_dir, "layers")).count() == 0

"""Whole-layer operators against areas known in closed form and brute force."""

from __future__ import annotations

import math

from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.functions import crs as C
from citylayers.functions import geom as G
from citylayers.operators import layers as L
from citylayers.plans.store import read_layer


def _square(x0, y0, s):
    x0, y0, s = float(x0), float(y0), float(s)
    ring = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]
    return {"kind": "polygon", "xmin": x0, "ymin": y0, "xmax": x0 + s, "ymax": y0 + s,
            "parts": [[[{"x": float(a), "y": float(b)} for a, b in ring]]]}


def _layer(spark, rows, crs=C.STATE_PLANE_PA_SOUTH):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", G.GEOM)])
    return C.with_crs(spark.createDataFrame(rows, schema), crs)


def test_dissolve_and_erase_areas(spark):
    a = _layer(spark, [(1, _square(0, 0, 10)), (2, _square(5, 5, 10))])
    b = _layer(spark, [(7, _square(8, 0, 4))])
    for tile in (3.0, 7.0, 100.0):
        union = L.dissolve(a, "id", tile).agg(F.sum("area")).first()[0]
        assert abs(union - 175.0) < 1e-6
        # the mask covers x 8..12, y 0..4: 2 x 4 of the first square lies in it
        left = L.erase(a, "id", b, "id", tile).agg(F.sum("area")).first()[0]
        assert abs(left - (175.0 - 8.0)) < 1e-6


def test_with_area_units(spark):
    a = _layer(spark, [(1, _square(0, 0, 660.0)), (2, None)])
    got = {r.id: r.area for r in L.with_area(a, "acres").collect()}
    assert abs(got[1] - 660.0 * 660.0 / 43560.0) < 1e-9 and got[2] is None
    # a degree layer is measured in metres of the equal-area projection
    deg = _layer(spark, [(1, _square(-75.2, 39.9, 0.01))], C.WGS84)
    sq_m = L.with_area(deg, "sq_m").first().area
    approx = (0.01 * 111_000) * (0.01 * 111_000 * math.cos(math.radians(39.905)))
    assert abs(sq_m - approx) / approx < 0.01


def test_points_from_xy_needs_both_coordinates(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 2.0), (3, 1.0, None)], "id long, x double, y double")
    pts = L.points_from_xy(df, "x", "y", C.WGS84)
    assert C.crs_of(pts) == C.WGS84 and "x" not in pts.columns
    back = L.with_xy(pts).collect()
    assert [(r.id, r.x, r.y) for r in back] == [(1, 1.0, 2.0)]


def test_buffer_of_square_has_rounded_corners(spark):
    a = _layer(spark, [(1, _square(0, 0, 10))])
    r = L.buffer_layer(a, "id", 2.0, per_quarter=64).first()
    full = 100 + 4 * 10 * 2 + math.pi * 4
    assert r.id == 1 and r.geom.kind == "polygon"
    assert full * 0.999 < r.area <= full


def test_spatial_matches_and_filters_against_brute_force(spark):
    parcels = read_layer(spark, data_dir("sf0.001"), "parcels").select("parcel_id", "geom")
    parks = read_layer(spark, data_dir("sf0.001"), "parks").select("park_id", "geom")
    got = {r.parcel_id: list(r.matches) for r in L.spatial_matches(parcels, "parcel_id", parks, "park_id", 1000.0).collect()}
    pl = parcels.collect()
    pk = parks.collect()

    def dist(g, h):
        dx = max(h.xmin - g.xmax, g.xmin - h.xmax, 0.0)
        dy = max(h.ymin - g.ymax, g.ymin - h.ymax, 0.0)
        return math.hypot(dx, dy)  # rectangles: the distance of their boxes

    want = {p.parcel_id: sorted(k.park_id for k in pk if dist(p.geom, k.geom) <= 1000.0) for p in pl}
    assert got == want
    # points within 300 feet of a parcel: brute force over box distances
    pts = spark.createDataFrame(
        [(i, p.geom.xmin - 200.0 * (i % 3), p.geom.ymin) for i, p in enumerate(pl[:20])], "pid long, x double, y double"
    )
    kept = {r.parcel_id for r in L.proximity_filter(parcels, "parcel_id", pts, "pid", "x", "y", 300.0, True).collect()}
    rows = pts.collect()
    want_kept = {
        p.parcel_id for p in pl
        if any(math.hypot(max(p.geom.xmin - q.x, q.x - p.geom.xmax, 0), max(p.geom.ymin - q.y, q.y - p.geom.ymax, 0)) <= 300.0
               for q in rows)
    }
    assert kept == want_kept
    dropped = {r.parcel_id for r in L.proximity_filter(parcels, "parcel_id", pts, "pid", "x", "y", 300.0, False).collect()}
    assert dropped == {p.parcel_id for p in pl} - want_kept


def test_band_around_parks_tests_every_part(spark):
    parks = _layer(spark, [(1, _square(0, 0, 100)), (2, _square(1050, 0, 100))]).withColumnRenamed("id", "park")
    near, far, touching = _square(-50, 110, 40), _square(90000, 0, 40), _square(-600, 0, 100)
    both = {"kind": "multipolygon", "xmin": -50.0, "ymin": 0.0, "xmax": 90040.0, "ymax": 150.0, "parts": near["parts"] + far["parts"]}
    # the gap between the parks is 950 feet wide, so only what leaves it can be 500 feet from both
    gap = _square(500, 0, 100)
    rows = [(1, near), (2, far), (3, both), (4, touching), (5, gap), (6, _square(500, 100, 300)), (7, _square(-1100, 0, 100)), (8, _square(-1101, 0, 100))]
    got = L.ring_filter(_layer(spark, rows), "id", parks, "park", 500.0, 1000.0).collect()
    assert sorted(r.id for r in got) == [4, 6, 7]
    # a point between four parks, farther than any vertex of the part
    ring = [(i, _square(*at, 100)) for i, at in enumerate([(-50, 450), (-50, -550), (450, -50), (-550, -50)])]
    parks = _layer(spark, ring).withColumnRenamed("id", "park")
    middle = _layer(spark, [(1, _square(-300, -300, 600))])
    assert [L.ring_filter(middle, "id", parks, "park", inner, 1000.0).count() for inner in (440.0, 450.0, 450.1)] == [1, 1, 0]

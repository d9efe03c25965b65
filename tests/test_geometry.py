"""Geometry expressions, projections and overlay on small hand-made shapes."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citylayers.functions import crs as C
from citylayers.functions import geom as G
from citylayers.operators import overlay as O
from citylayers.operators import spatial as SP
from citylayers.operators.validity import repair, validity_reason


def poly(*rings):
    """A polygon row value from rings of (x, y) pairs."""
    parts = [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]
    xs = [x for r in rings for x, _ in r]
    ys = [y for r in rings for _, y in r]
    return {"kind": "polygon", "xmin": float(min(xs)), "ymin": float(min(ys)), "xmax": float(max(xs)),
            "ymax": float(max(ys)), "parts": parts}


def layer(spark, rows, id_type="int"):
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("id", T.IntegerType() if id_type == "int" else T.StringType()), T.StructField("geom", G.GEOM)]
    )
    return C.with_crs(spark.createDataFrame(rows, schema), C.STATE_PLANE_PA_SOUTH)


SQUARE_A = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]
SQUARE_B = [(2, 0), (4, 0), (4, 2), (2, 2), (2, 0)]
BOWTIE = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]


def test_atlas_projection_matches_saved_points(spark):
    pts = [(-107.5, 43.0, -608947.3134, -194402.4961), (-99.25, 31.25, 71811.6134, -1524950.9445),
           (-100.0, 47.5, 0.0, 277965.1342), (-105.5, 39.0, -475503.8860, -651137.3954)]
    df = spark.createDataFrame(pts, "lon double, lat double, x double, y double")
    x, y = C.laea_forward(F.col("lon"), F.col("lat"))
    lon, lat = C.laea_inverse(F.col("x"), F.col("y"))
    for r in df.select(x.alias("px"), y.alias("py"), lon.alias("plon"), lat.alias("plat"), "*").collect():
        assert abs(r.px - r.x) < 1e-3 and abs(r.py - r.y) < 1e-3
        assert abs(r.plon - r.lon) < 1e-8 and abs(r.plat - r.lat) < 1e-8


def test_conic_origin_and_round_trip(spark):
    df = spark.createDataFrame([(-77.75, 39 + 20 / 60), (-75.16, 39.95), (-74.9, 40.1)], "lon double, lat double")
    x, y = C.lcc_forward(F.col("lon"), F.col("lat"))
    back = df.select("*", x.alias("x"), y.alias("y"))
    lon, lat = C.lcc_inverse(F.col("x"), F.col("y"))
    rows = back.select("*", lon.alias("lon2"), lat.alias("lat2")).collect()
    assert abs(rows[0].x - 1968500.0) < 1e-6 and abs(rows[0].y) < 1e-6
    for r in rows:
        assert abs(r.lon2 - r.lon) < 1e-9 and abs(r.lat2 - r.lat) < 1e-9


def test_boundary_point_is_within_neither_square(spark):
    zones = layer(spark, [(1, poly(SQUARE_A)), (2, poly(SQUARE_B))])
    pts = spark.createDataFrame([(10, 2.0, 1.0), (11, 1.0, 1.0)], "pid int, x double, y double")
    strict = SP.point_zone_pairs(pts, "pid", "x", "y", zones, "id").collect()
    assert {(r.pid, r.id) for r in strict} == {(11, 1)}
    touching = SP.point_zone_pairs(pts, "pid", "x", "y", zones, "id", strict=False).collect()
    assert {(r.pid, r.id) for r in touching} == {(10, 1), (10, 2), (11, 1)}


def test_point_in_hole_is_outside(spark):
    outer = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole = [(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]
    zones = layer(spark, [(1, poly(outer, hole))])
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 1.0, 1.0)], "pid int, x double, y double")
    tagged = SP.tag_points(pts, "pid", "x", "y", zones, "id").collect()
    assert {(r.pid, r.id) for r in tagged} == {(1, None), (2, 1)}


def test_plus_sign_rectangles_intersect(spark):
    a = layer(spark, [(1, poly([(0, 4), (10, 4), (10, 6), (0, 6), (0, 4)]))])
    b = layer(spark, [(2, poly([(4, 0), (6, 0), (6, 10), (4, 10), (4, 0)]))]).withColumnRenamed("id", "bid")
    assert SP.intersecting_pairs(a, "id", b, "bid").count() == 1


def with_null_part(shape):
    return {**shape, "parts": shape["parts"] + [[None]]}


def test_intersection_of_nested_touching_and_odd_shapes(spark):
    big, small = [(0, 0), (9, 0), (9, 9), (0, 9), (0, 0)], [(4, 4), (5, 4), (5, 5), (4, 5), (4, 4)]
    hole = [(3, 3), (6, 3), (6, 6), (3, 6), (3, 3)]
    wide, tall = [(-1, 4), (10, 4), (10, 6), (-1, 6), (-1, 4)], [(4, -1), (6, -1), (6, 10), (4, 10), (4, -1)]
    low, high = [(0, 0), (9, 0), (0, 9), (0, 0)], [(9, 9), (9, 1), (1, 9), (9, 9)]
    cases = [
        (poly(small), poly(big), True),
        (poly(SQUARE_A), poly(SQUARE_B), True),  # share an edge
        (poly(small), poly(big, hole), False),
        (poly(hole), poly(big, small), True),
        (poly(wide), poly(tall), True),  # neither holds a vertex of the other
        (poly(low), poly(high), False),  # only their boxes overlap
        (poly(small), with_null_part(poly(big)), True),
        (poly(wide), with_null_part(poly(tall)), False),  # edges of a shape with a missing ring are unknown
        (None, poly(big), False),
    ]
    g = G.GEOM.simpleString()
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], f"id int, a {g}, b {g}")
    for a, b in ("ab", "ba"):
        found = df.select("id", G.intersects(a, b).alias("met")).orderBy("id").collect()
        assert [r.met for r in found] == [met for *_, met in cases]


def test_a_shape_within_another_needs_no_look_at_pairs_of_edges(spark, monkeypatch):
    monkeypatch.setattr(G, "segments_meet", lambda e, f: F.raise_error(F.lit("edges were compared")).cast("boolean"))
    a = layer(spark, [(1, poly([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]))])
    b = layer(spark, [(2, poly([(0, 0), (9, 0), (9, 9), (0, 9), (0, 0)]))]).withColumnRenamed("id", "bid")
    assert SP.intersecting_pairs(a, "id", b, "bid").count() == 1


def test_bowtie_repairs_to_two_triangles(spark):
    df = layer(spark, [(1, poly(BOWTIE)), (2, poly(SQUARE_A))])
    reasons = {r.id: r.reason for r in df.select("id", validity_reason("geom").alias("reason")).collect()}
    assert reasons[1] is not None and reasons[2] is None
    fixed = {r.id: r for r in repair(df, "id").collect()}
    assert fixed[1].geom.kind == "multipolygon" and len(fixed[1].geom.parts) == 2
    assert fixed[1].area == pytest.approx(2.0)
    assert fixed[2].geom == df.where("id = 2").first().geom
    again = repair(df, "id").select(validity_reason("geom").alias("r")).where("r is not null").count()
    assert again == 0


def _edges(rings, part, grp=0):
    rows = []
    for r in rings:
        for a, b in zip(r[:-1], r[1:]):
            rows.append((part, grp, float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    return rows


def test_dissolving_five_diamonds():
    rows = []
    for k in range(5):
        cx = 1000 + 2000 * k
        rows += _edges([[(cx - 1500, 5000), (cx, 3500), (cx + 1500, 5000), (cx, 6500), (cx - 1500, 5000)]], f"d{k}")
    tr = O.slab_trapezoids(pd.DataFrame(rows, columns=O.EDGE_FIELDS), -1000, 12000, 0, 10000)
    assert O.trapezoid_area(tr) == pytest.approx(20_500_000)
    assert len(O.stitch_rings(tr)) == 1


def test_tiled_dissolve_equals_untiled(spark):
    rows = []
    for k in range(5):
        cx = 1000 + 2000 * k
        rows += _edges([[(cx - 1500, 5000), (cx, 3500), (cx + 1500, 5000), (cx, 6500), (cx - 1500, 5000)]], f"d{k}")
    edges = spark.createDataFrame(rows, "part string, grp int, ax double, ay double, bx double, by double")
    for tile in (700.0, 2500.0, 20000.0):
        area = O.tiled_pieces(edges, tile).agg(F.sum(O.piece_area())).first()[0]
        assert area == pytest.approx(20_500_000, rel=1e-12)


def test_tiles_of_any_size_and_crowding_give_the_area_of_one_window(spark):
    rng = random.Random(5)
    rows = _edges([[(0, 0), (64, 0), (64, 4), (0, 4), (0, 0)], [(8, 1), (16, 1), (16, 4), (8, 4), (8, 1)]], "long")
    for k in range(30):  # stars that cross themselves, with corners on and off the tile lines
        corners = [(rng.randint(0, 64), rng.randint(0, 64)) if k % 2 else (rng.uniform(0, 64), rng.uniform(0, 64)) for _ in range(5)]
        rows += _edges([[*corners, corners[0]]], f"star{k}", int(k % 3 == 0))
    whole = O.slab_trapezoids(pd.DataFrame(rows, columns=O.EDGE_FIELDS), -1, 65, -1, 65)
    edges = spark.createDataFrame(rows, "part string, grp int, ax double, ay double, bx double, by double")
    for tile, crowded in ((4, 2000), (16, 10), (64, 5), (1000, 2000)):
        area = O.tiled_pieces(edges, tile, crowded).agg(F.sum(O.piece_area())).first()[0]
        assert area == pytest.approx(O.trapezoid_area(whole), rel=1e-9)


def test_a_large_polygon_sends_its_edges_only_where_they_pass(spark):
    side = 256.0
    rows = _edges([[(0, 0), (side, 0), (side, side), (0, side), (0, 0)]], "big") + _edges([[(9, 9), (11, 9), (11, 11), (9, 9)]], "cut", 1)
    edges = spark.createDataFrame(rows, "part string, grp int, ax double, ay double, bx double, by double")
    pieces = O.tiled_pieces(edges, 16.0)
    assert pieces.select("tx", "ty").distinct().count() == 256
    assert pieces.agg(F.sum(O.piece_area())).first()[0] == side * side - 2


def test_area_of_union_is_difference_plus_other():
    a = _edges([[(0, 0), (4, 0), (4, 3), (0, 3), (0, 0)]], "a")
    b = _edges([[(2, 1), (6, 1), (5, 5), (2, 4), (2, 1)]], "b")
    union = O.trapezoid_area(O.slab_trapezoids(pd.DataFrame(a + b, columns=O.EDGE_FIELDS), -1, 7, -1, 6))
    a_minus_b = O.trapezoid_area(
        O.slab_trapezoids(pd.DataFrame(a + _edges([[(2, 1), (6, 1), (5, 5), (2, 4), (2, 1)]], "b", 1),
                                       columns=O.EDGE_FIELDS), -1, 7, -1, 6)
    )
    b_only = O.trapezoid_area(O.slab_trapezoids(pd.DataFrame(b, columns=O.EDGE_FIELDS), -1, 7, -1, 6))
    assert union == pytest.approx(a_minus_b + b_only)


def test_rectangle_buffer_area_and_vertices():
    ring = [(0, 0), (300, 0), (300, 200), (0, 200), (0, 0)]
    buf = O.convex_buffer_ring(ring, 500, 30)
    exact = 300 * 200 + 1000 * (300 + 200) + 250_000 * math.pi
    assert abs(O._signed_area(buf) - exact) / exact < 1e-3
    for x, y in buf:
        dx = max(0 - x, 0, x - 300)
        dy = max(0 - y, 0, y - 200)
        assert 499.8 <= math.hypot(dx, dy) <= 500 + 1e-6


def test_grid_join_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    rects = []
    for i in range(40):
        x, y = rng.uniform(0, 100, 2)
        w, h = rng.uniform(1, 15, 2)
        rects.append((i, poly([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)])))
    a = layer(spark, rects[:20])
    b = layer(spark, rects[20:]).withColumnRenamed("id", "bid")

    def overlap(p, q):
        return p["xmin"] <= q["xmax"] and q["xmin"] <= p["xmax"] and p["ymin"] <= q["ymax"] and q["ymin"] <= p["ymax"]

    want = {(i, j) for i, p in rects[:20] for j, q in rects[20:] if overlap(p, q)}
    assert {(r.id, r.bid) for r in SP.intersecting_pairs(a, "id", b, "bid").collect()} == want


def test_distance_join_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    rects = layer(spark, [(1, poly([(10, 10), (30, 10), (30, 20), (10, 20), (10, 10)]))])
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-20, 60, (300, 2)))]
    pdf = spark.createDataFrame(pts, "pid int, x double, y double")

    def dist(x, y):
        dx = max(10 - x, 0, x - 30)
        dy = max(10 - y, 0, y - 20)
        return math.hypot(dx, dy)

    want = {i for i, x, y in pts if dist(x, y) <= 7.5}
    got = {r.pid for r in SP.near_point_pairs(rects, "id", pdf, "pid", "x", "y", 7.5).collect()}
    assert got == want


def test_boxes_of_all_sizes_meet_once_in_few_cells(spark):
    rng = np.random.default_rng(3)
    rects = []
    for i in range(120):
        x, y = rng.uniform(-1000, 1000, 2)
        w, h = 10.0 ** rng.uniform(-3, 5, 2) if i % 5 else (0.0, 0.0)
        rects.append((i, poly([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)])))
    # repeated rows on both sides must come out once per copy pair
    left, right = rects[:60] + rects[:3] + [(None, None)], rects[60:] + rects[60:62]
    a = layer(spark, left)
    b = layer(spark, right).withColumnsRenamed({"id": "bid", "geom": "bgeom"})
    for grow in (0.0, 30.0):
        want = sorted(
            (i, j)
            for i, p in left
            for j, q in right
            if p and all(p[lo] - grow <= q[hi] and q[lo] <= p[hi] + grow for lo, hi in (("xmin", "xmax"), ("ymin", "ymax")))
        )
        got = SP.candidate_pairs(a, b, "geom", "bgeom", grow).select("id", "bid")
        assert sorted(map(tuple, got.collect())) == want
    small = layer(spark, [(1, poly([(0, 0), (1, 0), (1, 1), (0, 0)]))])
    wide = layer(spark, [(2, poly([(0, 0), (90000, 0), (90000, 5), (0, 0)]))])
    names = ("own", "level", "cx", "cy")
    assert SP._explode_cells(wide, "geom", 0.0, SP._levels(small, "geom", 0.0), names).count() <= 4


def _region(*parts):
    """A shape whose parts are lists of rings."""
    one = [poly(*rings) for rings in parts]
    box = {k: f(p[k] for p in one) for k, f in (("xmin", min), ("ymin", min), ("xmax", max), ("ymax", max))}
    return {"kind": "multipolygon", **box, "parts": [p["parts"][0] for p in one]}


def _block(x, y, w, h=None):
    h = w if h is None else h
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def test_validity_of_rings_and_parts(spark):
    wheel = [(100 * math.cos(a), 100 * math.sin(a)) for a in np.linspace(0, 2 * math.pi, 1000, endpoint=False)]
    valid = [
        _region([_block(0, 0, 10), _block(2, 2, 2), _block(4, 4, 2)]),  # holes that touch at a corner
        _region([_block(0, 0, 10), _block(2, 2, 6)], [_block(3, 3, 1)]),  # a part inside a hole
        _region([_block(0, 0, 2)], [_block(2, 2, 2)]),
        _region([[*wheel, wheel[0]]]),
    ]
    invalid = [
        _region([_block(0, 0, 10), _block(1, 1, 8), _block(3, 3, 2)]),  # a hole in a hole
        _region([_block(0, 0, 10), _block(0, 0, 10)]),  # a hole equal to its shell
        _region([_block(0, 0, 10)], [_block(0, 0, 10)]),  # the same part twice
        _region([_block(0, 0, 10)], [_block(10, 2, 3)]),  # parts that share a side
        _region([_block(0, 4, 10, 2)], [_block(4, 0, 2, 10)]),  # parts that cross without a vertex inside
        _region([_block(0, 0, 10), _block(20, 20, 1)]),
        _region([[*wheel, wheel[500], wheel[0]]]),
        _region([[(0, 0), (4, 0), (2, 0), (2, 3), (0, 0)]]),  # folds back over itself
    ]
    df = layer(spark, list(enumerate(valid + invalid)))
    got = [r.reason for r in df.select("id", validity_reason("geom").alias("reason")).orderBy("id").collect()]
    assert got[: len(valid)] == [None] * len(valid) and None not in got[len(valid) :]


def test_points_near_equal_brute_force_in_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(SP, "POLYGONS_PER_GROUP", 7)
    rng = np.random.default_rng(5)
    rects = []
    for i in range(80):
        x, y = rng.uniform(-300, 300, 2)
        w, h = 10.0 ** rng.uniform(-1, 2.5, 2)
        outer = [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
        hole = [(x + w * a, y + h * b) for a, b in ((0.1, 0.1), (0.1, 0.9), (0.9, 0.9), (0.9, 0.1), (0.1, 0.1))]
        rects.append((i, poly(outer, hole) if i % 2 else poly(outer)))
    rects += [rects[3], (200, None), (201, poly([(9000, 9000), (9001, 9000), (9001, 9001), (9000, 9000)]))]
    polys = layer(spark, rects)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-400, 400, (500, 2)))] + [(900, None, 1.0)]
    points = spark.createDataFrame(pts, "pid int, x double, y double")

    want = {i: set() for i, _ in rects}
    for r in polys.crossJoin(points).where(G.within_distance("geom", "x", "y", 20.0)).select("id", "pid").collect():
        want[r.id].add(r.pid)
    got = SP.points_near(polys, "id", points, "pid", "x", "y", 20.0).collect()
    assert sorted(r.id for r in got) == sorted(i for i, _ in rects)
    # a polygon listed twice meets every point twice, as in a join
    assert all(r.ids == sorted(list(want[r.id]) * (2 if r.id == 3 else 1)) for r in got)
    near = [r.id for r in SP.ids_near_points(polys, "id", points, "x", "y", 20.0).collect()]
    assert sorted(near) == sorted(i for i, found in want.items() if found)

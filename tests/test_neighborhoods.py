"""Population sharing, flooded areas and nearest stations against plain loops over the odd tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from citylayers.functions import crs as C
from citylayers.operators import layers as L
from citylayers.operators import overlay as O
from citylayers.operators import spatial as SP
from citylayers.plans import floods, neighborhoods, sites
from citylayers.plans.bikeshare import clean_stations
from citylayers.plans.store import read_layer


def edges(geom, key="", grp=0):
    """Edge rows of a shape, each part its own fill unit."""
    return [
        (f"{key}/{k}", grp, a["x"], a["y"], b["x"], b["y"])
        for k, part in enumerate(geom["parts"])
        for ring in part
        for a, b in zip(ring[:-1], ring[1:])
    ]


def inside(geom, x, y):
    """Even-odd rule, part by part."""
    for part in geom["parts"]:
        odd = False
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                if (a["y"] > y) != (b["y"] > y) and x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                    odd = not odd
        if odd:
            return True
    return False


def distance(geom, x, y):
    if inside(geom, x, y):
        return 0.0
    best = math.inf
    for _, _, ax, ay, bx, by in edges(geom):
        dx, dy = bx - ax, by - ay
        t = min(1, max(0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        best = min(best, math.hypot(ax + t * dx - x, ay + t * dy - y))
    return best


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def population(spark, odd):
    return neighborhoods.neighborhood_population(spark, odd).collect()


def test_population_is_shared_by_units_and_area(spark, odd, population):
    pairs = floods.lot_zone_assignment(spark, odd).where("tract_geoid is not null").select("lot_id", "tract_geoid").distinct().collect()
    lots = {r.lot_id: r for r in read_layer(spark, odd, "tax_lots").join(floods.adjusted_residential_area(spark, odd), "lot_id").collect()}
    hoods = sorted(read_layer(spark, odd, "neighborhoods").collect(), key=lambda r: r.hood_id)
    facts = read_layer(spark, odd, "census_facts").where("year = 2021 and survey = 'acs5' and variable = 'B03002_001'").collect()
    people = {r.geoid: r.estimate or 0 for r in facts}
    tracts = {r.geoid: people.get(r.geoid, 0) for r in read_layer(spark, odd, "census_zones").where("level = 'tract'").collect()}
    members = defaultdict(list)
    for p in pairs:
        members[p.tract_geoid].append(lots[p.lot_id])
    want = defaultdict(float)
    for tract, total in tracts.items():
        own = members[tract]
        units, ara = sum(r.units_res or 0 for r in own), sum(r.ara or 0 for r in own)
        weight = [
            r.units_res / units if (r.units_res or 0) > 0 else r.ara / ara if r.units_res == 0 and r.res_area and ara else 0 for r in own
        ]
        for r, w in zip(own, weight):
            x, y = (r.geom.xmin + r.geom.xmax) / 2, (r.geom.ymin + r.geom.ymax) / 2
            want[next((h.hood_id for h in hoods if inside(h.geom, x, y)), None)] += total * w / sum(weight) if w else 0
        if not sum(weight):
            want[None] += total
    assert {r.hood_id: r.residents for r in population} == pytest.approx({h: want[h] for h in [None, *(h.hood_id for h in hoods)]})
    assert sum(r.residents for r in population) == pytest.approx(sum(tracts.values())) and sum(tracts.values()) > 0


def test_allocation_with_two_kinds_of_lots_keeps_the_total(spark):
    # plain allocation gives 120 people here: 100 by units, and 20 more by floor area
    lots = [("t", 1, 1, 0.0, 400.0), ("t", 2, 3, 0.0, 400.0), ("t", None, 0, 200.0, 200.0), ("u", 1, None, None, 0.0)]
    lots = spark.createDataFrame(lots, "zone string, place int, units_res int, res_area double, ara double")
    totals = spark.createDataFrame([("t", 100.0), ("u", 7.0), ("v", 5.0)], "zone string, people double")
    got = {r.place: r.people for r in floods.share_among_places(lots, "zone", "place", totals, "people").collect()}
    assert got == pytest.approx({1: 25 / 1.2, 2: 75 / 1.2, None: 20 / 1.2 + 12})


def test_profile_counts_events_in_each_neighborhood(spark, odd, population):
    hoods = read_layer(spark, odd, "neighborhoods").collect()
    stations = clean_stations(read_layer(spark, odd, "bike_stations")).where("station_id is not null")
    trips = {(r.trip_id, r.start_station) for r in read_layer(spark, odd, "bike_trips").select("trip_id", "start_station").collect()}
    points = {"trips": [], "incidents": [], "violations": []}
    feet = lambda df, lon, lat, key: df.dropna(subset=[lon, lat]).select(key, *C.lcc_forward(F.col(lon), F.col(lat))).collect()
    place = {s: (x, y) for s, x, y in feet(stations, "lon", "lat", "station_id")}
    points["trips"] = [(t, *place[s]) for t, s in trips if s in place]
    points["incidents"] = feet(read_layer(spark, odd, "crime_incidents"), "lng", "lat", "incident_id")
    points["violations"] = feet(read_layer(spark, odd, "code_violations"), "lng", "lat", "violationnumber")
    residents = {r.hood_id: r.residents for r in population}
    got = {r.hood_id: r for r in neighborhoods.neighborhood_profile(spark, odd).collect()}
    assert set(got) == {h.hood_id for h in hoods}
    for h in hoods:
        row = got[h.hood_id]
        assert row.residents == pytest.approx(residents[h.hood_id])
        for name, own in points.items():
            n = len({i for i, x, y in own if inside(h.geom, x, y)})
            assert row[name] == n, (h.hood_id, name)
            assert row[f"{name}_per_1000"] == (pytest.approx(n / row.residents * 1000) if row.residents else None)


def test_flooded_area_matches_an_overlay_of_each_lot(spark, odd):
    plain = SP.reproject(read_layer(spark, odd, "flood_zones"), C.STATE_PLANE_PA_SOUTH).collect()
    got = {r.lot_id: r for r in floods.lot_flood_share(spark, odd).collect()}
    lots = read_layer(spark, odd, "tax_lots").collect()
    assert len(got) == len(lots)
    area = lambda rows, g: O.trapezoid_area(O.slab_trapezoids(pd.DataFrame(rows, columns=O.EDGE_FIELDS), g.xmin, g.xmax, g.ymin, g.ymax))
    flooded = 0
    for lot in lots:
        row, g = got[lot.lot_id], lot.geom
        if g is None:
            assert tuple(row[1:]) == (None, None, None)
            continue
        near = [e for z in plain if z.geom.xmin <= g.xmax and z.geom.xmax >= g.xmin for e in edges(z.geom, z.zone_id)]
        own = area(edges(g, "lot"), g)
        shared = own + area(near, g) - area(edges(g, "lot") + near, g) if near else 0.0
        assert row.lot_sq_ft == pytest.approx(own, abs=0.01)
        assert row.flooded_sq_ft == pytest.approx(shared, rel=1e-4, abs=0.1)
        assert row.flooded_share == (pytest.approx(shared / own, abs=1e-4) if own else None)
        flooded += 0 < row.flooded_share < 1 if own else 0
    assert flooded > 0


def test_area_in_a_piece_with_holes_and_parts(spark):
    ring = lambda x, y, w: [{"x": x, "y": y}, {"x": x + w, "y": y}, {"x": x + w, "y": y + w}, {"x": x, "y": y + w}, {"x": x, "y": y}]
    shape = {"kind": "multipolygon", "parts": [[ring(0.0, 0.0, 10.0), ring(2.0, 2.0, 4.0)[::-1]], [ring(20.0, 0.0, 3.0)[::-1]]]}
    rng = np.random.default_rng(2)
    pieces = []
    for _ in range(40):
        xa, w, a, b, h, k = rng.uniform(-3, 20), rng.uniform(0.1, 12), *rng.uniform(-4, 9, 2), *rng.uniform(0, 8, 2)
        pieces.append((xa, xa + w, a, b, a + h, b + k))
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pieces)], "i int, xa double, xb double, bot_a double, bot_b double, top_a double, top_b double")
    one = spark.createDataFrame([(shape,)], "geom struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>")
    got = {r.i: r.a for r in df.join(one, F.lit(True)).select("i", floods.area_in_piece("geom").alias("a")).collect()}
    area = lambda rows: O.trapezoid_area(O.slab_trapezoids(pd.DataFrame(rows, columns=O.EDGE_FIELDS), -10, 50, -10, 30))
    for i, (xa, xb, ba, bb, ta, tb) in enumerate(pieces):
        corners = [(xa, ba), (xb, bb), (xb, tb), (xa, ta), (xa, ba)]
        piece = [("piece", 0, *a, *b) for a, b in zip(corners, corners[1:])]
        assert got[i] == pytest.approx(area(edges(shape)) + area(piece) - area(edges(shape) + piece), abs=1e-6)


def test_nearest_station_however_far(spark, odd):
    stations = clean_stations(read_layer(spark, odd, "bike_stations")).where("status = 'Active' and station_id is not null").dropna(subset=["lon", "lat"])
    points = stations.select("station_id", *C.lcc_forward(F.col("lon"), F.col("lat"))).collect()
    parcels = {r.parcel_id: r.geom for r in read_layer(spark, odd, "parcels").collect()}
    got = sites.parcel_station_access(spark, odd).collect()
    assert sorted(r.parcel_id for r in got) == sorted(parcels)
    for r in got:
        far, station = min((distance(parcels[r.parcel_id], x, y), s) for s, x, y in points)
        assert r.distance_ft == pytest.approx(far) and r.station_id == station
    none = spark.createDataFrame([], "pid int, x double, y double")
    layer = read_layer(spark, odd, "parcels")
    assert {tuple(r[1:]) for r in L.nearest_points(layer, "parcel_id", none, "pid", "x", "y", "d").collect()} == {(None, None)}

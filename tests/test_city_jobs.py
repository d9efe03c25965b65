"""Station layers, near repeats, owners, colleges and CSV exports against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict
from statistics import median

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_neighborhoods import distance, inside

from citylayers.functions import crs as C
from citylayers.functions import geom as G
from citylayers.operators import spatial as SP
from citylayers.plans import bikeshare, colleges, crime, violations
from citylayers.plans.store import read_layer
from citylayers.sources import geojson


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_cohorts_unite_the_points_of_a_year(spark, odd, out_dir):
    totals = {r.station_id: r.total for r in bikeshare.station_throughput(spark, odd).collect()}
    years = defaultdict(dict)
    for r in read_layer(spark, odd, "bike_stations").collect():
        try:
            month, day, year = (int(v) for v in r.go_live_date.strip().split("/"))
            dt.date(year, month, day)
        except (AttributeError, ValueError):
            continue
        if r.station_id is not None:
            years[year][r.station_id] = r
    got = bikeshare.station_cohort_layer(spark, odd, out_dir)
    assert C.crs_of(got) == C.WGS84
    rows = {r.go_live_year: r for r in got.collect()}
    assert set(rows) == set(years)
    for year, own in years.items():
        row, points = rows[year], {(r.lon, r.lat) for r in own.values() if r.lon is not None and r.lat is not None}
        trips = [totals.get(s) for s in own]
        assert (row.stations, row.trips) == (len(own), None if None in trips else sum(trips))
        assert sorted((v.x, v.y) for ((v,),) in row.geom.parts) == sorted(points) if points else row.geom is None
        assert not points or (row.geom.kind, row.geom.xmin, row.geom.ymax) == ("multipoint", min(points)[0], max(y for _, y in points))


def test_flow_lines_survive_their_export(spark, odd, out_dir):
    places = {r.station_id: (r.lon, r.lat) for r in read_layer(spark, odd, "bike_stations").collect() if None not in (r.station_id, r.lon, r.lat)}
    want = defaultdict(lambda: [0, 0])
    for _, a, b in {tuple(r) for r in read_layer(spark, odd, "bike_trips").select("trip_id", "start_station", "end_station").collect()}:
        if a != b and a in places and b in places:
            want[min(a, b), max(a, b)][a > b] += 1
    got = bikeshare.station_flow_lines(spark, odd, out_dir).collect()
    assert {(r.station_a, r.station_b): [r.a_to_b, r.b_to_a] for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.geom.kind == "linestring"
        assert [[tuple(v) for v in ring] for (ring,) in r.geom.parts] == [[places[r.station_a], places[r.station_b]]]


@pytest.mark.parametrize(
    "name, coordinates",
    [
        ("Point", [1.5, 2]),
        ("MultiPoint", [[1, 2], [3.25, 4]]),
        ("LineString", [[1, 2], [3, 4], [5, 6.125]]),
        ("MultiLineString", [[[1, 2], [3, 4]], [[5, 6], [7, 8], [9, 0]]]),
        ("Polygon", [[[0, 0], [9, 0], [9, 9], [0, 0]], [[5, 1], [6, 1], [6, 2], [5, 1]]]),
        ("MultiPolygon", [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]),
    ],
)
def test_every_geometry_type_reads_and_writes(spark, name, coordinates):
    df = spark.createDataFrame([(name, json.dumps(coordinates))], "type string, coordinates string")
    row = df.select(geojson.geometry_from_json(F.col("type"), F.col("coordinates")).alias("geom")).select("geom", geojson.geometry_json("geom").alias("text")).first()
    assert json.loads(row.text) == {"type": name, "coordinates": coordinates}
    flat = json.dumps(coordinates).replace("[", "").replace("]", "").split(",")
    assert (row.geom.kind, row.geom.xmin, row.geom.ymax) == (name.lower(), min(map(float, flat[::2])), max(map(float, flat[1::2])))


def near_repeats(rows, feet=500.0):
    """Latest earlier incident of the class within 500 feet and 14 days, from (id, class, time, x, y) rows."""
    out = {}
    for i, kind, t, x, y in rows:
        before = [(u, j) for j, k, u, a, b in rows if k == kind and (u, j) < (t, i) and t - u <= dt.timedelta(hours=336) and math.hypot(a - x, b - y) <= feet]
        if before:
            out[i] = max(before)[1]
    return out


@pytest.mark.parametrize("spread", [None, 0.004, 0.04])
def test_near_repeats_match_all_pairs(spark, odd, out_dir, spread):
    root = odd
    if spread is not None:  # made-up hot spots: several incidents at one place or time
        start = dt.datetime(2024, 1, 1)
        rows = [
            (i, start + dt.timedelta(hours=i * 37 % 900), ["Thefts", "Fraud", None][i % 7 % 3], -75.1 + (i * 31 % 97) / 97 * spread, 40.0 + (i * 17 % 89) / 89 * spread if i % 50 else None)
            for i in range(600)
        ]
        spark.createDataFrame(rows, "incident_id long, dispatch_time timestamp, text_general_code string, lng double, lat double").write.parquet(f"{out_dir}/crime_incidents.parquet")
        root = out_dir
    inc = read_layer(spark, root, "crime_incidents").dropna(subset=["lng", "lat", "text_general_code"])
    rows = inc.select("incident_id", "text_general_code", "dispatch_time", *C.lcc_forward(F.col("lng"), F.col("lat"))).collect()
    got = crime.near_repeat_crimes(spark, root).collect()
    want = near_repeats([tuple(r) for r in rows])
    assert {r.incident_id: r.previous_id for r in got} == want and len(got) == len(want)
    assert spread is None or want


def test_owners_draw_the_violations_in_their_lots(spark, odd, out_dir):
    # the tables with one more violation, made up for the test, in the middle of a lot
    os.symlink(f"{odd}/tax_lots.parquet", f"{out_dir}/tax_lots.parquet")
    lot = read_layer(spark, odd, "tax_lots").where("geom is not null").orderBy("lot_id").limit(1)
    lng, lat = C.lcc_inverse(*((F.col(f"geom.{v}min") + F.col(f"geom.{v}max")) / 2 for v in "xy"))
    lng, lat = lot.select(lng, lat).first()
    known = read_layer(spark, odd, "code_violations")
    added = known.limit(1).withColumns({"violationnumber": F.lit("made-up"), "lng": F.lit(lng), "lat": F.lit(lat)})
    known.unionByName(added).write.parquet(f"{out_dir}/code_violations.parquet")
    odd = out_dir
    lots = defaultdict(list)
    for r in read_layer(spark, odd, "tax_lots").collect():
        lots[" ".join((r.owner_name or "").upper().split()) or None].append(r.geom)
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    points = read_layer(spark, odd, "code_violations").dropna(subset=["lng", "lat"]).select("violationnumber", x, y).distinct().collect()
    want = {}
    for owner, shapes in lots.items():
        near = lambda g, x, y: g and g.xmin <= x <= g.xmax and g.ymin <= y <= g.ymax and not distance(g, x, y)
        want[owner] = (len(shapes), len({v for v, x, y in points if any(near(g, x, y) for g in shapes)}))
    got = violations.owner_violations(spark, odd).collect()
    assert {r.owner: (r.lots, r.violations) for r in got} == want and len(got) == len(want)
    assert any(n for _, n in want.values())


def test_colleges_by_risk_and_state(spark, odd):
    states = SP.reproject(C.with_crs(read_layer(spark, odd, "us_states"), C.US_NATIONAL_ATLAS), C.US_NATIONAL_ATLAS).collect()
    x, y = C.laea_forward(F.col("lon"), F.col("lat"))
    places = {r[0]: r[1:] for r in read_layer(spark, odd, "schools").select("unit_id", x, y).collect()}
    keep, groups = [s.state for s in states], defaultdict(list)
    for r in read_layer(spark, odd, "school_stats").collect():
        if r.unit_id in places:
            at = places[r.unit_id]
            own = [s.state for s in states if None not in at and inside(s.geom, *at)]
            for state in [None, *own]:
                groups[state, r.risk_category].append((r.low_inc_ug / r.total_ug if r.low_inc_ug is not None and r.total_ug else None, r.med_earn))
    for skip in (False, True):
        got = colleges.school_risk_profile(spark, odd, keep, skip_missing=skip).collect()
        assert {(r.state, r.risk_category) for r in got} == set(groups)
        for r in got:
            own = groups[r.state, r.risk_category]
            middle = lambda v: median([x for x in v if x is not None]) if any(x is not None for x in v) and (skip or None not in v) else None
            assert (r.schools, r.low_income_share, r.median_earnings) == (len(own), pytest.approx(middle([a for a, _ in own])), middle([b for _, b in own]))


def test_throughput_can_count_missing_sides_as_zero(spark):
    trips = spark.createDataFrame([(1, 10, 20), (1, 10, 20), (2, 10, 30), (3, 20, None)], "trip_id long, start_station int, end_station int")
    full = {r.station_id: r.total for r in bikeshare.throughput(trips, fill_zero=True).collect()}
    assert full == {10: 2, 20: 2, 30: 1}
    assert {r.station_id: r.total for r in bikeshare.throughput(trips).collect()} == {20: 2, 30: None}


def test_united_points_without_coordinates_are_missing(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, 1.0, 2.0), (2, 1.0, 2.0)], "k int, x double, y double")
    got = {r.k: r.g for r in df.groupBy("k").agg(G.united_points("x", "y").alias("g")).collect()}
    assert got[1] is None and len(got[2].parts) == 1

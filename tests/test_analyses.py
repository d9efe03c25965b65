"""Analyses without SQL oracles, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from conftest import data_dir
from pyspark.sql import functions as F

from citylayers.operators import tables as TB
from citylayers.plans import bikeshare, crime
from citylayers.plans.sites import crime_points_layer


def test_ranked_numbers_rows_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("v"), F.col("id").alias("k")
    )
    got = TB.ranked(df.repartition(5), [F.desc("v"), F.asc("k")]).toPandas()
    want = df.toPandas().sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    want["rank"] = range(1, len(want) + 1)
    got = got.sort_values("rank").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[["v", "k", "rank"]], want[["v", "k", "rank"]], check_dtype=False)


def _components(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """Smallest cell of the 8-connected group of each cell, by flood fill."""
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        stack, group = [start], []
        label[start] = start
        while stack:
            cx, cy = stack.pop()
            group.append((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (cx + dx, cy + dy)
                    if n in cells and n not in label:
                        label[n] = start
                        stack.append(n)
        first = min(group)
        for c in group:
            label[c] = first
    return label


def test_hotspot_clusters_match_flood_fill(spark):
    cell, minimum = 500.0, 3
    pts = crime_points_layer(spark, data_dir("sf0.01")).select("x", "y").toPandas()
    counts = defaultdict(int)
    sums = defaultdict(lambda: [0.0, 0.0])
    for x, y in zip(pts.x, pts.y):
        c = (math.floor(x / cell), math.floor(y / cell))
        counts[c] += 1
        sums[c][0] += x
        sums[c][1] += y
    dense = {c for c, n in counts.items() if n >= minimum}
    label = _components(dense)
    want = defaultdict(lambda: [0, 0])
    for c in dense:
        want[label[c]][0] += counts[c]
        want[label[c]][1] += 1
    got = crime.crime_hotspot_clusters(spark, data_dir("sf0.01"), cell=cell, min_incidents=minimum).toPandas()
    assert len(got) == len(want) and len(got) > 1
    # the cluster id is the key of its smallest cell
    assert {(r.cluster_id, r.incidents, r.cells) for r in got.itertuples()} == {
        (c[0] * (1 << 32) + c[1], n, k) for c, (n, k) in want.items()
    }
    ordered = got.sort_values("rank")
    assert list(ordered["rank"]) == list(range(1, len(got) + 1))
    assert list(ordered["incidents"]) == sorted(ordered["incidents"], reverse=True)


def test_demand_forecast_is_the_mean_of_the_same_hour_of_week(spark):
    trips = spark.read.parquet(data_dir("sf0.01") + "/bike_trips.parquet")
    forecast = bikeshare.station_demand_forecast(spark, data_dir("sf0.01"))
    got = forecast.select(
        "station_id",
        (F.unix_seconds("hour_start") / 3600).cast("long").alias("hour"),
        "expected_departures",
    ).toPandas()
    t = (
        trips.dropDuplicates(["trip_id"])
        .where("start_station is not null")
        .select("start_station", F.floor(F.unix_seconds("start_time") / 3600).alias("hour"))
        .toPandas()
    )
    first, last = int(t.hour.min()), int(t.hour.max())
    assert len(got) == t.start_station.nunique() * 168
    assert got.hour.min() == last + 1 and got.hour.max() == last + 168
    counts = t.groupby(["start_station", "hour"]).size().to_dict()
    for r in got.itertuples():
        past = range(first + (r.hour - first) % 168, last + 1, 168)
        want = sum(counts.get((r.station_id, p), 0) for p in past) / len(past)
        assert abs(r.expected_departures - want) < 1e-9


def test_pagerank_matches_dense_power_iteration(spark):
    import numpy as np

    trips = spark.read.parquet(data_dir("sf0.01") + "/bike_trips.parquet")
    t = (
        trips.dropDuplicates(["trip_id"])
        .where("start_station is not null and end_station is not null")
        .select("start_station", "end_station")
        .toPandas()
    )
    ids = sorted(set(t.start_station) | set(t.end_station))
    at = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in zip(t.start_station, t.end_station):
        w[at[a], at[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    got = bikeshare.station_pagerank(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == n
    assert abs(got["rank"].sum() - 1.0) < 1e-9
    for s, rank in zip(got.station_id, got["rank"]):
        assert abs(rank - r[at[s]]) / r[at[s]] < 1e-6

"""Bikes and docks per station and day, on made-up trips."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from citylayers.plans import bikeshare


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 7, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def store(spark, out_dir):
    trips = [
        (1, 10, at(1, 8), 20, at(1, 9)),
        (2, 10, at(1, 8), 20, at(1, 9)),  # another trip of the same instants
        (2, 10, at(1, 8), 20, at(1, 9)),  # sent twice
        (3, 20, at(1, 9), 10, at(1, 10)),  # leaves as two arrive
        (4, 10, at(1, 23), 20, at(2, 1)),  # arrives on the next day
        (5, 20, at(2, 5), None, at(2, 6)),  # never seen again
        (6, 20, at(2, 5), 30, None),
        (7, None, at(2, 7), 30, at(2, 8)),
        (None, 40, at(3, 7), 40, at(3, 7)),  # leaves and arrives at once
        (None, 40, at(3, 7), 40, at(3, 7)),
    ]
    columns = "trip_id long, start_station int, start_time timestamp, end_station int, end_time timestamp"
    spark.createDataFrame(trips, columns).write.parquet(os.path.join(out_dir, "bike_trips.parquet"))
    return out_dir


def test_events_of_an_instant_count_together(spark, store):
    found = {(r.station_id, r.day.day): (r.bikes_needed, r.docks_needed) for r in bikeshare.station_stock_needs(spark, store).collect()}
    assert found == {(10, 1): (2, 2), (20, 1): (0, 1), (20, 2): (1, 2), (30, 2): (0, 1), (40, 3): (0, 0)}


def test_events_are_shuffled_once(spark, store):
    """Trips go by their id to drop copies, then their events go to the station's day."""
    plan = bikeshare.station_stock_needs(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2

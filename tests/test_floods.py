"""Flood study on a made-up store of two block groups, a tract and a handful of lots."""

from __future__ import annotations

import os

import pytest

from citylayers.functions import crs as C
from citylayers.functions import geom as G
from citylayers.operators import spatial as SP
from citylayers.plans import floods

WEST, SOUTH = -75.2, 39.9


def box(x0: float, y0: float, x1: float, y1: float):
    """A rectangle in thousandths of a degree from the store's corner."""
    x0, x1, y0, y1 = WEST + x0 / 1000, WEST + x1 / 1000, SOUTH + y0 / 1000, SOUTH + y1 / 1000
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ("polygon", x0, y0, x1, y1, [[ring]])


@pytest.fixture
def store(spark, out_dir):
    """Two block groups of 100 people in a tract of 200; the flood covers the south of the western one."""

    def save(name: str, rows: list[tuple], columns: str, to: str | None = None) -> None:
        df = spark.createDataFrame(rows, f"{columns}" + (f", geom {G.GEOM.simpleString()}" if to else ""))
        if to:
            df = SP.reproject(C.with_crs(df, C.WGS84), to)
        df.write.parquet(os.path.join(out_dir, f"{name}.parquet"))

    zones = [("b1", "block group", box(0, 0, 10, 20)), ("b2", "block group", box(10, 0, 20, 20)), ("t", "tract", box(0, 0, 20, 20))]
    save("census_zones", zones, "geoid string, level string", C.WGS84)
    facts = [(2021, "acs5", level, geoid, floods.TOTAL_POPULATION, people) for geoid, level, people in (("b1", "block group", 100.0), ("b2", "block group", 100.0), ("t", "tract", 200.0))]
    save("census_facts", facts, "year int, survey string, level string, geoid string, variable string, estimate double")
    save("flood_zones", [(1, box(-1, -1, 9, 5)), (2, box(3, 3, 9, 6))], "zone_id int", C.WGS84)
    lots = [
        (1, 0.0, 6, 6, box(1, 1, 2, 2)),  # inside the flood
        (2, 0.0, 2, 2, box(4, 5.5, 5, 8)),  # reaches into it
        (3, 0.0, 2, 2, box(1, 10, 2, 11)),  # dry
        (4, 0.0, 5, 5, box(12, 1, 13, 2)),
        (4, 0.0, 5, 5, box(12, 1, 13, 2)),  # sent twice
        (5, 0.0, None, None, box(14, 1, 15, 2)),  # nothing known
        (6, 0.0, 4, 4, None),  # no shape
        (7, 0.0, 3, 3, box(30, 1, 31, 2)),  # outside every zone
    ]
    save("tax_lots", [(i, 1000.0, *rest) for i, *rest in lots], "lot_id long, bldg_area double, res_area double, units_res int, units_total int", C.STATE_PLANE_PA_SOUTH)
    return out_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lots_are_projected_once_for_all_joins(spark, store):
    found = floods.lot_flood_exposure(spark, store)
    assert "ATAN2" in plan_of(floods.lots_in_degrees(spark, store)).upper()
    assert "ATAN2" not in plan_of(found).upper()


def test_exposure_of_odd_lots(spark, store):
    """A lot sent twice meets itself at every join, so it stands for 16 rows of 5 units in its zones and is tagged twice."""
    rows = {r.flood_plain: (r.pop_bg_dasym, r.pop_tract_dasym) for r in floods.lot_flood_exposure(spark, store).collect()}
    assert rows == {
        "100-Year": pytest.approx((80.0, 200 * 8 / 90)),
        "Not in plain": pytest.approx((20.0 + 2 * 100, 200 * (2 + 2 * 80) / 90)),
    }

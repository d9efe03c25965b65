"""Neighbourhoods side by side: residents, and what happens per 1,000 of them.

Census counts people by tract, not by neighbourhood.  Tract populations are
shared among tax lots and added up by the neighbourhood each lot lies in, so
every resident is counted once.  Events are reduced to one row per
neighbourhood before the tables are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as C
from ..operators import spatial as SP
from ..storage import cut_lineage
from .bikeshare import clean_stations, distinct_trips, station_hoods
from .census import TOTAL_POPULATION, select_facts
from .floods import adjusted_residential_area_expr, lots_in_degrees, share_among_places, zone_pairs
from .sites import crime_points_layer
from .store import read_layer


def lot_neighborhoods(lots: DataFrame, hoods: DataFrame) -> DataFrame:
    """(lot_id, hood_id): the neighbourhood that strictly contains the centre of
    a lot's box, the one with the lowest id if several do."""
    box = F.col("geom")
    centres = lots.select("lot_id", ((box["xmin"] + box["xmax"]) / 2).alias("x"), ((box["ymin"] + box["ymax"]) / 2).alias("y"))
    inside = SP.point_zone_pairs(centres, "lot_id", "x", "y", hoods, "hood_id")
    return inside.groupBy("lot_id").agg(F.min("hood_id").alias("hood_id"))


def neighborhood_population(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Residents of each neighbourhood; a row without an id holds everyone else.

    The rows add up to the population of all census tracts.
    """
    lots, zones, hoods = (read_layer(spark, root, t) for t in ("tax_lots", "census_zones", "neighborhoods"))
    lots_deg = C.with_crs(cut_lineage(lots_in_degrees(spark, root).select("lot_id", "geom")), C.NAD83)
    measures = lots.select("lot_id", "units_res", "res_area", adjusted_residential_area_expr().cast("double").alias("ara"))
    rows = zone_pairs(lots_deg, zones, "tract", "geoid").join(measures, "lot_id").join(lot_neighborhoods(lots, hoods), "lot_id", "left")
    facts = select_facts(read_layer(spark, root, "census_facts"), year, "acs5", "tract", [TOTAL_POPULATION])
    tracts = zones.where(F.col("level") == "tract").select("geoid").join(facts.select("geoid", "estimate"), "geoid", "left")
    tracts = tracts.select("geoid", F.coalesce("estimate", F.lit(0.0)).cast("double").alias("residents"))
    shared = share_among_places(rows, "geoid", "hood_id", tracts, "residents").withColumnRenamed("hood_id", "_hood")
    places = hoods.select("hood_id", "name")
    places = places.unionByName(spark.createDataFrame([(None, None)], places.schema.simpleString()[7:-1].replace(":", " ")))
    met = places.join(shared, F.col("hood_id").eqNullSafe(F.col("_hood")), "left")
    return met.select("hood_id", "name", F.coalesce("residents", F.lit(0.0)).alias("residents"))


def neighborhood_profile(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Residents, trips started, crimes and code violations of each neighbourhood, and their rates per 1,000 residents."""
    hoods = read_layer(spark, root, "neighborhoods")

    trips = distinct_trips(read_layer(spark, root, "bike_trips").select("trip_id", "start_station"))
    trips = trips.groupBy(F.col("start_station").alias("station_id")).agg(F.count("*").alias("n"))
    stations = station_hoods(clean_stations(read_layer(spark, root, "bike_stations")), hoods)
    trips = stations.join(trips, "station_id").groupBy("hood_id").agg(F.sum("n").alias("trips"))

    crimes = SP.point_zone_pairs(crime_points_layer(spark, root), "incident_id", "x", "y", hoods, "hood_id")
    crimes = crimes.groupBy("hood_id").agg(F.count("*").alias("incidents"))

    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    reports = read_layer(spark, root, "code_violations").select("violationnumber", "lng", "lat").dropna(subset=["lng", "lat"]).distinct()
    reports = SP.point_zone_pairs(reports.withColumns({"x": x, "y": y}), "violationnumber", "x", "y", hoods, "hood_id")
    reports = reports.distinct().groupBy("hood_id").agg(F.count("violationnumber").alias("violations"))

    out = neighborhood_population(spark, root, year).where(F.col("hood_id").isNotNull())
    measures = {"trips": trips, "incidents": crimes, "violations": reports}
    for name, counts in measures.items():
        out = out.join(counts, "hood_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    rates = [F.try_divide(F.col(name), F.col("residents")) * 1000 for name in measures]
    return out.select("hood_id", "name", "residents", *measures, *[r.alias(f"{name}_per_1000") for r, name in zip(rates, measures, strict=True)])

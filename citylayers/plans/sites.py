"""Site selection for a buyer: parcels near parks, away from assaults.

Distances are planar, in state-plane feet.  Distance joins are grid joins
with boxes grown by the search distance, followed by exact point-segment and
segment-segment distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import geom as G
from ..operators import overlay as O
from ..operators import layers as L
from ..operators import spatial as SP
from ..operators import tables as TB
from ..storage import cut_lineage
from .store import SQ_FT_PER_ACRE, read_layer

ASSAULT_PATTERN = "Assault"  # offence classes containing this word (case-sensitive)


def crime_points_layer(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with both coordinates, as points in state-plane feet."""
    inc = read_layer(spark, root, "crime_incidents").where(
        F.col("lng").isNotNull() & F.col("lat").isNotNull()
    )
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    return inc.select("incident_id", "text_general_code", x.alias("x"), y.alias("y"))


def assault_points(spark: SparkSession, root: str) -> DataFrame:
    pts = crime_points_layer(spark, root)
    return pts.where(F.coalesce(F.col("text_general_code").contains(ASSAULT_PATTERN), F.lit(False)))


def parcels_touching_parks(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose shape touches or overlaps any park (each once)."""
    parcels = read_layer(spark, root, "parcels")
    parks = read_layer(spark, root, "parks")
    hit = SP.intersecting_pairs(parcels, "parcel_id", parks, "park_id")
    return parcels.select("parcel_id").join(hit, "parcel_id", "left_semi")


def assault_free_parcels(spark: SparkSession, root: str, distance: float = 1000.0) -> DataFrame:
    """Parcels with no assault within ``distance`` feet."""
    parcels = read_layer(spark, root, "parcels")
    near = SP.ids_near_points(parcels, "parcel_id", assault_points(spark, root), "x", "y", distance)
    return parcels.select("parcel_id").join(near, "parcel_id", "left_anti")


def parcel_assault_matches(spark: SparkSession, root: str, distance: float = 1000.0) -> DataFrame:
    """For each parcel, the ascending list of assaults within ``distance`` feet."""
    parcels = read_layer(spark, root, "parcels")
    lists = SP.points_near(
        parcels, "parcel_id", assault_points(spark, root), "incident_id", "x", "y", distance, ids="incident_ids"
    )
    return lists.withColumn("matches", F.size("incident_ids"))


def parcel_station_access(spark: SparkSession, root: str) -> DataFrame:
    """Distance in feet from every parcel to its nearest active bike station, however far."""
    stations = read_layer(spark, root, "bike_stations").where(F.col("status") == "Active").dropna(subset=["station_id", "lon", "lat"])
    x, y = C.lcc_forward(F.col("lon"), F.col("lat"))
    stations = stations.dropDuplicates(["station_id"]).select("station_id", x.alias("x"), y.alias("y"))
    return L.nearest_points(read_layer(spark, root, "parcels"), "parcel_id", stations, "station_id", "x", "y", "distance_ft")


def park_band_parcels(
    spark: SparkSession, root: str, inner: float = 500.0, outer: float = 1000.0
) -> DataFrame:
    """Parcels that touch the band between ``inner`` and ``outer`` feet from parks."""
    parcels = read_layer(spark, root, "parcels")
    parks = read_layer(spark, root, "parks")
    return L.band_ids(parcels, parks, inner, outer)


def park_buffers(spark: SparkSession, root: str, distance: float = 500.0, per_quarter: int = 30) -> DataFrame:
    """Every park buffered by ``distance`` feet, as one valid polygon each."""
    parks = read_layer(spark, root, "parks").select("park_id", "geom")
    return L.buffer_layer(parks, "park_id", distance, per_quarter).withColumnRenamed("area", "area_sq_ft")


def park_band_area(
    spark: SparkSession,
    root: str,
    inner: float = 500.0,
    outer: float = 1000.0,
    per_quarter: int = 64,
    tile: float = 4000.0,
) -> DataFrame:
    """Area of the band: the union of outer buffers minus the union of inner ones.

    Both unions are cut per grid tile by the slab overlay, so the band is
    never assembled in one task.
    """
    parks = read_layer(spark, root, "parks").select("park_id", "geom")
    outer_rings = O.buffer_rings(parks, "park_id", outer, per_quarter)
    inner_rings = O.buffer_rings(parks, "park_id", inner, per_quarter)
    edges = (
        O.ring_edges_table(outer_rings.withColumn("part", F.concat(F.lit("out:"), "part")), 0)
        .unionByName(O.ring_edges_table(inner_rings.withColumn("part", F.concat(F.lit("in:"), "part")), 1))
        .drop("fid")
    )
    pieces = O.tiled_pieces(edges, tile)
    return pieces.agg(F.coalesce(F.sum(O.piece_area()), F.lit(0.0)).alias("area_sq_ft"))


def parcel_acres_expr():
    return G.area("geom") / SQ_FT_PER_ACRE


def select_sites(
    spark: SparkSession,
    root: str,
    owner_pattern: str = r"^JOHN\s",
    description_prefix: str = "ROW",
    min_price_per_acre: float = 500.0,
    inner: float = 500.0,
    outer: float = 1000.0,
    assault_distance: float = 1000.0,
) -> DataFrame:
    """Parcels for a buyer: owner first name, price per acre, a row house in
    the park band, no assault nearby; with the total of their acres.

    Cheap attribute tests run first, so the distance joins only see parcels
    that already passed them.
    """
    parcels = read_layer(spark, root, "parcels")
    acres = parcel_acres_expr()
    screened = parcels.withColumn("acres", acres).withColumn(
        "price_per_acre", F.when(F.col("acres") != 0, F.col("sale_price") / F.col("acres"))
    ).where(
        TB.matches("owner1", owner_pattern)
        & F.coalesce(F.col("description").startswith(description_prefix), F.lit(False))
        & F.coalesce(F.col("price_per_acre") >= min_price_per_acre, F.lit(False))
    )
    parks = read_layer(spark, root, "parks")
    band = L.band_ids(screened.select("parcel_id", "geom"), parks, inner, outer)
    near_assault = SP.ids_near_points(screened, "parcel_id", assault_points(spark, root), "x", "y", assault_distance)
    sites = (
        screened.join(band, "parcel_id", "left_semi")
        .join(near_assault, "parcel_id", "left_anti")
        .select("parcel_id", "acres", "price_per_acre")
    )
    sites = cut_lineage(sites)
    total = sites.agg(F.sum("acres")).first()[0]
    return sites.withColumn("total_acres", F.lit(total).cast("double"))

"""Store-level jobs: profiling tables, saving and scanning layers, field maps.

The store is a folder of Parquet tables.  Coordinate systems of the layers
are a parameter of the store (``LAYER_CRS``), stamped on ``geom`` when a layer
is read, and carried in the schema of every layer written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import crs as C
from ..functions import geom as G
from ..functions import scalar as S
from ..operators import tables as TB
from ..sources.layers import write_layer
from ..storage import output_path, read_table

# Tables of the city store, and the coordinate system of each layer among them.
STORE_TABLES = [
    "bike_trips", "bike_stations", "neighborhoods", "census_zones", "census_facts", "tax_lots",
    "parcels", "parks", "flood_zones", "crime_incidents", "code_violations", "crash_persons",
]
LAYER_CRS = {
    "neighborhoods": C.STATE_PLANE_PA_SOUTH,
    "tax_lots": C.STATE_PLANE_PA_SOUTH,
    "parcels": C.STATE_PLANE_PA_SOUTH,
    "parks": C.STATE_PLANE_PA_SOUTH,
    "census_zones": C.NAD83,
    "flood_zones": C.WGS84,
}


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A store table, with its layer's coordinate system stamped on ``geom``."""
    df = read_table(spark, root, name)
    if name in LAYER_CRS and "geom" in df.columns:
        df = C.with_crs(df, LAYER_CRS[name])
    return df


def profile_table(df: DataFrame, name: str, crs: str | None) -> DataFrame:
    """One profile row: rows, sorted geometry kinds, NULL shapes, CRS."""
    if "geom" in df.columns:
        kinds = F.sort_array(F.collect_set(F.col("geom.kind")))
        nulls = F.count_if(F.col("geom").isNull())
    else:
        kinds = F.array().cast(T.ArrayType(T.StringType()))
        nulls = F.lit(0).cast("long")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        kinds.alias("kinds"),
        nulls.alias("null_geoms"),
        F.lit(crs).cast("string").alias("crs"),
    )


def layer_inventory(spark: SparkSession, root: str, tables=None, crs_map: Mapping[str, str] | None = None) -> DataFrame:
    """Profile every table of the store: rows, geometry kinds and CRS.

    Each table contributes one aggregate over its own scan (only ``geom.kind``
    is read); the union of the one-row results is the inventory.
    """
    crs_map = LAYER_CRS if crs_map is None else crs_map
    out = None
    for name in tables or STORE_TABLES:
        df = read_table(spark, root, name)
        row = profile_table(df, name, crs_map.get(name))
        out = row if out is None else out.unionByName(row)
    return out


def write_zone_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save census zones partitioned by level (overwriting) and read them back."""
    zones = read_layer(spark, root, "census_zones")
    path = output_path(spark, "census_zones", out_dir, root)
    write_layer(zones, path, mode="overwrite", partition_by=["level"])
    back = spark.read.parquet(path)
    return back.select("geoid", "level", "name", "geom")


# A field map in the style of a desktop table conversion: output name, source
# column, type and text width (names hold at most ten characters, text a hundred).
PERSON_FIELD_MAP = [
    ("ST_CASE", "st_case", "bigint", None),
    ("PER_NO", "per_no", "int", None),
    ("STATE", "state", "int", None),
    ("STATENAME", "statename", "string", 100),
    ("COUNTY", "county", "int", None),
    ("INJ_SEV", "inj_sev", "int", None),
    ("PER_TYP", "per_typ", "int", None),
    ("AGE", "age", "smallint", None),
]


def conform_table(spark: SparkSession, root: str, field_map=None, out_dir: str | None = None) -> DataFrame:
    """Copy crash persons through a field map of names, types and widths."""
    out = TB.conform(read_table(spark, root, "crash_persons"), field_map or PERSON_FIELD_MAP)
    path = output_path(spark, "crash_persons_conformed", out_dir, root)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scan_lots(
    spark: SparkSession,
    root: str,
    borough: str = "BK",
    window: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Tax lots of one borough whose box meets a window (exact borough text).

    The borough test and the box test on the nested ``geom`` fields are pushed
    to the Parquet scan.  Without a window, every lot with a shape qualifies.
    """
    lots = read_layer(spark, root, "tax_lots")
    cond = (F.col("borough") == borough) & F.col("geom").isNotNull()
    if window is not None:
        x0, y0, x1, y1 = window
        g = F.col("geom")
        cond = cond & (g["xmax"] >= x0) & (g["xmin"] <= x1) & (g["ymax"] >= y0) & (g["ymin"] <= y1)
    return lots.where(cond)


# Land-use labels for codes 1 to 9; other codes have no label.
LAND_USE_LABELS = {
    1: "Residential",
    2: "Commercial",
    3: "Industrial",
    4: "Civic/Institution",
    5: "Transportation",
    6: "Culture/Amusement",
    7: "Park/Open Space",
    8: "Water",
    9: "Vacant",
}


def land_use_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parcels labelled by land use, saved as a layer with its CRS."""
    parcels = read_layer(spark, root, "parcels")
    layer = parcels.select(
        "parcel_id", S.recode("land_use_code", LAND_USE_LABELS).alias("land_use"), "geom"
    )
    path = output_path(spark, "land_use", out_dir, root)
    write_layer(layer, path)
    return spark.read.parquet(path)


SQ_FT_PER_ACRE = 43560.0


def parcel_acres(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of each parcel in acres."""
    parcels = read_layer(spark, root, "parcels")
    return parcels.select("parcel_id", (G.area("geom") / SQ_FT_PER_ACRE).alias("acres"))

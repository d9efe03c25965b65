"""Crime incidents: point layers, neighbourhood counts and region tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import geom as G
from ..operators import spatial as SP
from ..operators import tables as TB
from ..sources.layers import write_layer
from ..storage import ensure_checkpoint_dir, output_path
from .sites import crime_points_layer
from .store import read_layer


def crime_points(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with both coordinates as points in state-plane feet."""
    return crime_points_layer(spark, root)


def crimes_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per neighbourhood (strictly inside its repaired polygon) and class."""
    pts = crime_points_layer(spark, root)
    hoods = read_layer(spark, root, "neighborhoods")
    tagged = SP.tag_points(pts, "incident_id", "x", "y", hoods, "hood_id")
    return tagged.groupBy("hood_id", "text_general_code").agg(F.count(F.lit(1)).alias("incidents"))


def assign_regions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tag crime points with the neighbourhood and tract that strictly contain
    them, save the tagged layer and return the tags."""
    inc = read_layer(spark, root, "crime_incidents").where(
        F.col("lng").isNotNull() & F.col("lat").isNotNull()
    )
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    pts = inc.select("incident_id", "text_general_code", "lng", "lat", x.alias("x"), y.alias("y"))
    hoods = read_layer(spark, root, "neighborhoods")
    tracts = read_layer(spark, root, "census_zones").where(F.col("level") == "tract")
    hp = SP.point_zone_pairs(pts, "incident_id", "x", "y", hoods, "hood_id")
    tp = SP.point_zone_pairs(
        pts, "incident_id", "lng", "lat", tracts.select(F.col("geoid").alias("tract_geoid"), "geom"), "tract_geoid"
    )
    tagged = pts.join(hp, "incident_id", "left").join(tp, "incident_id", "left")
    layer = C.with_crs(
        tagged.select("incident_id", "text_general_code", "hood_id", "tract_geoid", G.point("x", "y").alias("geom")),
        C.STATE_PLANE_PA_SOUTH,
    )
    path = output_path(spark, "crime_regions", out_dir, root)
    write_layer(layer, path)
    return spark.read.parquet(path).select("incident_id", "hood_id", "tract_geoid")


def near_repeat_crimes(spark: SparkSession, root: str, feet: float = 500.0, hours: int = 336) -> DataFrame:
    """Incidents that follow another of their class nearby, with the latest one they follow.

    Space is cut into cells so small that all points of one are within
    ``feet``.  Every incident is put into the timelines of its own cell and of
    the cells around it, and there is held against the next incident of that
    cell only: an earlier one would have to compete with a later incident that
    is surely near.  So hot spots need no more comparisons than quiet streets.
    """
    inc = read_layer(spark, root, "crime_incidents").dropna(subset=["lng", "lat", "text_general_code"])
    x, y = C.lcc_forward(F.col("lng"), F.col("lat"))
    own = F.struct(F.unix_micros("dispatch_time").alias("t"), F.col("incident_id").alias("id"), x.alias("x"), y.alias("y"))
    side = feet / 2**0.5 * (1 - 1e-9)
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-2, 3) for j in range(-2, 3)])
    rows = inc.select("text_general_code", own.alias("own")).select("*", F.inline(around))
    rows = rows.withColumns({"cx": F.floor(F.col("own.x") / side) + F.col("i"), "cy": F.floor(F.col("own.y") / side) + F.col("j")})
    later = Window.partitionBy("text_general_code", "cx", "cy").orderBy(F.desc("own.t"), F.desc("own.id")).rowsBetween(Window.unboundedPreceding, -1)
    here = F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("own"))
    met = rows.select("text_general_code", "own", F.last(here, ignorenulls=True).over(later).alias("next"))
    near = F.hypot(F.col("next.x") - F.col("own.x"), F.col("next.y") - F.col("own.y")) <= feet
    soon = F.col("next.t") - F.col("own.t") <= hours * 3_600_000_000
    latest = met.where(near & soon).groupBy(F.col("next.id").alias("incident_id"), "text_general_code").agg(F.max("own").alias("previous"))
    return latest.select("incident_id", "text_general_code", F.col("previous.id").alias("previous_id"))


def hotspot_cells(points: DataFrame, cell: float, min_incidents: int) -> DataFrame:
    """Grid cells holding at least ``min_incidents`` points: (cx, cy, incidents, sums)."""
    c = points.select(
        F.floor(F.col("x") / cell).cast("long").alias("cx"),
        F.floor(F.col("y") / cell).cast("long").alias("cy"),
        "x",
        "y",
    )
    cells = c.groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("x").alias("sx"), F.sum("y").alias("sy")
    )
    return cells.where(F.col("incidents") >= min_incidents)


def label_components(cells: DataFrame) -> DataFrame:
    """Connected components of grid cells that touch (8-neighbourhood):
    (cx, cy, label), the label being the key of the component's smallest cell.

    Each cell is one long key, ``cx * 2^32 + cy``, so a neighbour is the key
    plus one of nine constant steps.  Every round takes (1) the smallest label
    among a cell and its neighbours (explode the steps, equi-join on the key,
    min) and then (2) jumps: the label of the cell that label names, when
    smaller.  Jumping shortens label chains geometrically, so rounds grow with
    the logarithm of a cluster's width rather than with its width.  Each
    round's labels are checkpointed to the shared folder, which keeps lineage
    to one round and lets a lost executor recompute only that round.  The loop
    ends when no label changes: labels only fall and are always keys of cells
    in the same component, so the fixpoint is the component's smallest key.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    shift = 1 << 32
    keys = cells.select((F.col("cx") * F.lit(shift) + F.col("cy")).alias("k"), "cx", "cy").checkpoint(eager=True)
    steps = F.array(*[F.lit(dx * shift + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    labels = keys.select("k", F.col("k").alias("label"))
    while True:
        spread = labels.select(F.explode(steps).alias("d"), "k", "label").select(
            (F.col("k") + F.col("d")).alias("k"), "label"
        )
        m = spread.join(keys.select("k"), "k").groupBy("k").agg(F.min("label").alias("m"))
        a, b = m.alias("a"), m.alias("b")
        new = (
            a.join(b, F.col("a.m") == F.col("b.k"))
            .select(F.col("a.k").alias("k"), F.least(F.col("a.m"), F.col("b.m")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "k").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return keys.join(labels, "k").select("cx", "cy", "label")


def crime_hotspot_clusters(
    spark: SparkSession,
    root: str,
    cell: float = 500.0,
    min_incidents: int = 5,
    offence: str | None = None,
) -> DataFrame:
    """Clusters of crime incidents as hot spots for patrol planning.

    Incidents (optionally of one offence class) are projected to state-plane
    feet and counted per ``cell``-foot grid square; squares with at least
    ``min_incidents`` incidents are dense, and dense squares that touch
    (including at corners) form one hot spot.  One row per hot spot: its id
    (the smallest square key), incidents, squares, the mean incident location
    and the box of its squares, largest first by rank.
    """
    pts = crime_points_layer(spark, root)
    if offence is not None:
        pts = pts.where(F.col("text_general_code") == offence)
    cells = hotspot_cells(pts, cell, min_incidents).checkpoint(eager=True)
    labels = label_components(cells.select("cx", "cy"))
    j = cells.join(labels, ["cx", "cy"])
    g = j.groupBy(F.col("label").alias("cluster_id")).agg(
        F.sum("incidents").alias("incidents"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum("sx") / F.sum("incidents")).alias("x"),
        (F.sum("sy") / F.sum("incidents")).alias("y"),
        (F.min("cx") * cell).alias("xmin"),
        (F.min("cy") * cell).alias("ymin"),
        ((F.max("cx") + 1) * cell).alias("xmax"),
        ((F.max("cy") + 1) * cell).alias("ymax"),
    )
    return TB.ranked(g, [F.desc("incidents"), F.asc("cluster_id")])

"""Whole-layer operators: points from coordinates, areas, buffers, dissolve,
erase and the proximity filters, each composed from the grid joins and the
tiled overlay so that no step holds a whole layer in one task.

Every function takes and returns DataFrames whose ``geom`` column carries its
coordinate system, so they chain with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import geom as G
from ..storage import cut_lineage
from . import overlay as O
from . import spatial as SP

SQ_FT_PER_ACRE = 43560.0
SQ_M_PER_ACRE = 4046.8564224


def points_from_xy(df: DataFrame, x: str, y: str, crs: str, geom: str = "geom") -> DataFrame:
    """A point layer from coordinate columns; rows missing either coordinate
    are left out (both are required), and the coordinate columns are consumed."""
    out = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    out = out.withColumn(geom, G.point(x, y)).drop(x, y)
    return C.with_crs(out, crs, geom)


def with_xy(layer: DataFrame, geom: str = "geom", x: str = "x", y: str = "y") -> DataFrame:
    """X and Y columns of a point layer (NULL for a missing point)."""
    g = F.col(geom)
    return layer.withColumns({x: g["xmin"], y: g["ymin"]})


def with_area(layer: DataFrame, unit: str = "native", geom: str = "geom", out: str = "area") -> DataFrame:
    """Planar area of each feature: shells minus holes.

    ``unit`` is ``native`` (square units of the layer), ``acres`` (from US
    survey feet or metres, by the layer's system) or ``sq_m``.  Layers in
    degrees are measured in the equal-area national atlas projection first.
    """
    crs = C.require_crs(layer, geom)
    measured = layer
    g = geom
    if crs in C.GEOGRAPHIC:
        measured = C.with_crs(layer.withColumn("_area_geom", F.col(geom)), crs, "_area_geom")
        measured = SP.reproject(measured, C.US_NATIONAL_ATLAS, "_area_geom")
        g = "_area_geom"
        crs = C.US_NATIONAL_ATLAS
    metres = crs != C.STATE_PLANE_PA_SOUTH
    if unit == "native":
        factor = 1.0
    elif unit == "acres":
        factor = 1.0 / (SQ_M_PER_ACRE if metres else SQ_FT_PER_ACRE)
    elif unit == "sq_m":
        factor = 1.0 if metres else C.US_SURVEY_FOOT_M**2
    else:
        raise ValueError(f"unknown area unit {unit!r}")
    res = measured.withColumn(out, G.area(g) * F.lit(factor))
    return res.drop("_area_geom") if g == "_area_geom" else res


def dissolve(layer: DataFrame, fid: str, tile: float, geom: str = "geom") -> DataFrame:
    """The union of all features as disjoint pieces, one set per grid tile:
    (tx, ty, area, geom).  Parts are filled by the even-odd rule, so
    self-crossing rings count as repaired.  The result stays tiled; summing
    ``area`` gives the area of the union."""
    crs = C.require_crs(layer, geom)
    edges = O.explode_edges(layer.select(fid, geom), F.col(fid), F.lit(0), geom)
    pieces = O.tiled_pieces(edges, tile)
    out = pieces.select("tx", "ty", O.piece_area().alias("area"), O.piece_geom().alias("geom"))
    return C.with_crs(out, crs)


def erase(layer: DataFrame, fid: str, mask: DataFrame, mask_id: str, tile: float, geom: str = "geom") -> DataFrame:
    """The union of ``layer`` minus the union of ``mask``, as tiled pieces
    (tx, ty, area, geom).  Tiles without mask edges pass through whole."""
    crs = C.require_same_crs(layer, mask, geom, geom)
    keep = O.explode_edges(layer.select(fid, geom), F.concat(F.lit("a:"), F.col(fid).cast("string")), F.lit(0), geom)
    cut = O.explode_edges(
        mask.select(mask_id, geom), F.concat(F.lit("b:"), F.col(mask_id).cast("string")), F.lit(1), geom
    )
    fields = O.EDGE_FIELDS
    pieces = O.tiled_pieces(keep.select(*fields).unionByName(cut.select(*fields)), tile)
    out = pieces.select("tx", "ty", O.piece_area().alias("area"), O.piece_geom().alias("geom"))
    return C.with_crs(out, crs)


def buffer_layer(
    layer: DataFrame, fid: str, distance: float, per_quarter: int = 30, geom: str = "geom"
) -> DataFrame:
    """Each feature buffered by ``distance`` as one valid polygon (or
    multipolygon): (fid, geom, area).  Arcs have ``per_quarter`` segments per
    quarter circle.  A convex ring needs no overlay; other shapes are the
    union of the shape and one capsule per edge, stitched per feature."""
    crs = C.require_crs(layer, geom)
    id_type = layer.schema[fid].dataType
    rings = O.buffer_rings(layer.select(fid, geom), fid, distance, per_quarter, geom=geom)
    counts = rings.groupBy("fid").agg(F.count(F.lit(1)).alias("n"), F.first("ring").alias("ring"))
    simple = counts.where(F.col("n") == 1).select("fid", O.ring_polygon("ring").alias("geom"))
    simple = simple.withColumn("area", G.area("geom"))
    multi = counts.where(F.col("n") > 1).select("fid")
    edges = O.ring_edges_table(rings.join(multi, "fid", "left_semi"), 0)
    kind = F.when(F.size("parts") > 1, F.lit("multipolygon")).otherwise(F.lit("polygon"))
    regions = O.feature_regions(edges, "fid").select("fid", G.rebuild(kind, F.col("parts")).alias("geom"), "area")
    out = simple.unionByName(regions).select(F.col("fid").cast(id_type).alias(fid), "geom", "area")
    return C.with_crs(out, crs)


def spatial_matches(
    layer: DataFrame, fid: str, others: DataFrame, other_id: str, distance: float | None = None
) -> DataFrame:
    """For every feature, the sorted ids of the polygons it intersects (or
    comes within ``distance`` of) and their count; no match gives an empty
    list, not a missing one."""
    if distance is None:
        pairs = SP.intersecting_pairs(layer, fid, others, other_id)
    else:
        pairs = SP.near_polygon_pairs(layer, fid, others, other_id, distance)
    lists = pairs.groupBy(fid).agg(F.sort_array(F.collect_list(other_id)).alias("_ids"))
    empty = F.array().cast(f"array<{others.schema[other_id].dataType.simpleString()}>")
    ids = F.coalesce(F.col("_ids"), empty)
    return layer.select(fid).join(lists, fid, "left").select(fid, ids.alias("matches"), F.size(ids).alias("n_matches"))


def proximity_filter(
    layer: DataFrame, fid: str, points: DataFrame, point_id: str, x: str, y: str, distance: float, keep: bool
) -> DataFrame:
    """Features with (``keep``) or without (not ``keep``) a point within
    ``distance``: a search in grid cells, then a semi or anti join."""
    near = SP.ids_near_points(layer, fid, points, x, y, distance)
    return layer.join(near, fid, "left_semi" if keep else "left_anti")


def nearest_points(
    layer: DataFrame, fid: str, points: DataFrame, point_id: str, x: str, y: str, distance: str
) -> DataFrame:
    """The nearest point of every feature: ``fid``, ``point_id`` and ``distance``.

    The search starts with the mean spacing of the points and doubles its
    radius for the features that found none, so each round sees fewer of them
    and a feature's candidates stay few.  Equally near points count by lowest
    id.  Features without a shape, and all when there is no point, have NULLs.
    """
    points = cut_lineage(points.select(F.col(point_id).alias("_pid"), F.col(x).alias("_px"), F.col(y).alias("_py")))
    box = points.agg(F.count("*"), F.max("_px") - F.min("_px"), F.max("_py") - F.min("_py")).first()
    left = layer.select(fid, F.col("geom").alias("_lg"))
    found = layer.select(fid, F.lit(None).cast(points.schema["_pid"].dataType).alias(point_id), F.lit(None).cast("double").alias(distance))
    found = found.where(F.col("geom").isNull() if box[0] else F.lit(True))
    radius = max(box[1] or 0.0, box[2] or 0.0, 1.0) / max(box[0], 1) ** 0.5
    left = left.where(F.col("_lg").isNotNull() & F.lit(box[0] > 0))
    while not left.isEmpty():
        near = SP.candidate_pairs(left, points.withColumn("_pg", G.point("_px", "_py")), "_lg", "_pg", radius, right_points=True)
        near = near.select(fid, F.struct(G.point_distance("_lg", "_px", "_py").alias("d"), "_pid").alias("_near"))
        near = cut_lineage(near.where(F.col("_near.d") <= radius).groupBy(fid).agg(F.min("_near").alias("_near")))
        found = found.unionByName(near.select(fid, F.col("_near._pid").alias(point_id), F.col("_near.d").alias(distance)))
        left, radius = cut_lineage(left.join(near, fid, "left_anti")), 2 * radius
    return found


def ring_filter(
    layer: DataFrame, fid: str, sources: DataFrame, source_id: str, inner: float, outer: float
) -> DataFrame:
    """Features that share a point with the band ``inner``..``outer`` from the
    sources: within ``outer`` of some source and at least ``inner`` from all."""
    a = layer.select(F.col(fid).alias("parcel_id"), "geom")
    b = sources.select(F.col(source_id).alias("park_id"), "geom")
    ids = band_ids(a, b, inner, outer).withColumnRenamed("parcel_id", fid)
    return layer.join(ids, fid, "left_semi")


def _distances(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Distance of points to a polygon part given by its edges (ax, ay, bx, by); 0 inside."""
    ax, ay, bx, by = edges.T
    dx, dy = bx - ax, by - ay
    along = ((x[:, None] - ax) * dx + (y[:, None] - ay) * dy) / np.maximum(dx * dx + dy * dy, 1e-300)
    along = np.clip(along, 0, 1)
    far = np.hypot(ax + along * dx - x[:, None], ay + along * dy - y[:, None]).min(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        right = x[:, None] < ax + dx * ((y[:, None] - ay) / dy)
    inside = (((ay > y[:, None]) != (by > y[:, None])) & right).sum(axis=1) % 2 == 1
    return np.where(inside, 0.0, far)


def leaves_reach(part: np.ndarray, others: list[np.ndarray], reach: float, equal: float = 1e-3) -> bool:
    """Whether some point of a polygon part is at least ``reach`` away from all others.

    The part is covered with squares.  A square is dropped when it misses the
    part or is near the others as a whole, and split in four otherwise, until
    a point is found or no square is left.  Distances that differ by less than
    ``equal`` count as equal.
    """
    low, high = part.reshape(-1, 2).min(axis=0), part.reshape(-1, 2).max(axis=0)
    (x, y), half = ((low + high) / 2)[:, None], max(float((high - low).max()) / 2, equal)
    while len(x):
        off, far = _distances(x, y, part), np.min([_distances(x, y, o) for o in others], axis=0)
        if ((off <= equal) & (far >= reach - equal)).any():
            return True
        radius = half * 2**0.5
        kept = (off <= radius) & (far + radius >= reach - equal / 2)
        half /= 2
        x, y = (np.concatenate([v[kept] + i * half for i in signs]) for v, signs in ((x, (-1, -1, 1, 1)), (y, (-1, 1, -1, 1))))
    return False


def band_ids(parcels: DataFrame, parks: DataFrame, inner: float, outer: float) -> DataFrame:
    """``parcel_id`` of the features of ``parcels`` (parcel_id, geom) that share
    a point with the band ``inner``..``outer`` from the features of ``parks``
    (park_id, geom).

    Each part of a feature is tested alone.  Distance changes steadily over a
    part, so it meets the band when one of its points is within ``outer`` of a
    park and one is at least ``inner`` from all parks.  A vertex that far
    settles the second question; the few parts left are searched for a point.
    """
    kind = F.lit("polygon")
    parts = parcels.select("parcel_id", F.posexplode("geom.parts").alias("_i", "_part"))
    parts = parts.select("parcel_id", F.concat_ws("/", "parcel_id", "_i").alias("part_id"), G.rebuild(kind, F.array("_part")).alias("geom"))
    near = SP.near_polygon_pairs(parts, "part_id", parks, "park_id", outer).select("part_id").distinct()
    cand = cut_lineage(parts.join(near, "part_id", "left_semi"))
    verts = cand.select("part_id", F.posexplode(G.vertices("geom")).alias("vi", "v")).select(
        "part_id", F.concat_ws("/", "part_id", "vi").alias("vid"), F.col("v.x").alias("x"), F.col("v.y").alias("y")
    )
    too_close = SP.near_point_pairs(parks, "park_id", verts, "vid", "x", "y", inner, strict=True).select("vid").distinct()
    far = cut_lineage(verts.join(too_close, "vid", "left_anti").select("part_id").distinct())
    rest = cand.join(far, "part_id", "left_anti")
    around = SP.near_polygon_pairs(rest, "part_id", parks, "park_id", inner).join(parks, "park_id")
    edges = lambda g: F.transform(G.part_edges(g), lambda p: F.transform(p, lambda e: F.array(e["ax"], e["ay"], e["bx"], e["by"])))
    around = around.groupBy("part_id").agg(F.flatten(F.collect_list(edges("geom"))).alias("parks"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = lambda part: np.array([list(e) for e in part], float)
        for batch in batches:
            found = [leaves_reach(table(own[0]), [table(p) for p in others], inner) for own, others in zip(batch["own"], batch["parks"])]
            yield batch[["part_id"]][np.array(found, bool)]

    searched = rest.select("part_id", edges("geom").alias("own")).join(around, "part_id").mapInPandas(search, "part_id string")
    return cand.join(far.unionByName(searched), "part_id", "left_semi").select("parcel_id").distinct()

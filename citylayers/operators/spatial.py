"""Spatial joins as equi-joins on the cells of a grid with several levels.

A join on box-overlap conditions alone plans as a nested-loop join.  Instead
every bounding box, grown by any search distance, gets the grid level whose
cells are just as wide as the box, so it covers at most four of them, however
large it is.  Two boxes meet on the level of the larger one: a row is joined
on its own level and on the higher levels that the other side has.  The two
sides are equi-joined on level and cell (a hash or sort-merge join that Spark
can broadcast, shuffle and split when skewed), and a candidate pair is kept
only in the cell holding the lower-left corner of the two boxes' overlap, so
pairs are never duplicated and need no ``distinct``.  The exact predicate then
runs as a built-in expression on the surviving pairs.

Functions return id pairs or id-keyed results; attributes are joined back by
the caller, so wide rows are not dragged through the cell join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import crs as C
from ..functions import geom as G

#: Grid level of points and of the smallest boxes; cells of level n are 2**n wide.
LOWEST_LEVEL = -20

#: About how many polygons of a grid cell are compared with its points in one task.
POLYGONS_PER_GROUP = 1000


def _level(geom: str, grow: float) -> Column:
    """The lowest level whose cells are at least as wide as the grown box."""
    g = F.col(geom)
    extent = F.greatest(g["xmax"] - g["xmin"], g["ymax"] - g["ymin"]) + 2.0 * grow
    return F.when(extent > 2.0**LOWEST_LEVEL, F.ceil(F.log2(extent))).otherwise(LOWEST_LEVEL).cast("int")


def _levels(df: DataFrame, geom: str, grow: float) -> Column:
    """The levels that ``df`` has, at most a few dozen, as a subquery."""
    return df.where(F.col(geom).isNotNull()).agg(F.collect_set(_level(geom, grow))).scalar()


def _explode_cells(df: DataFrame, geom: str, grow: float, others: Column, names: tuple[str, ...]) -> DataFrame:
    """One row per cell in which a row can meet rows of the levels ``others``.

    ``names`` are those of the row's own level, the cell's level and its two indexes.
    """
    g, (own, *cell) = F.col(geom), names
    rows = df.where(g.isNotNull()).withColumns({own: _level(geom, grow), "_others": others})
    above = F.filter("_others", lambda n: n > F.col(own))
    levels = F.when(F.exists("_others", lambda n: n <= F.col(own)), F.concat(above, F.array(own))).otherwise(above)

    def cells(n: Column) -> Column:
        index = lambda v: F.floor(v / F.pow(F.lit(2.0), n))
        columns, rows = (F.sequence(index(g[lo] - grow), index(g[hi] + grow)) for lo, hi in (("xmin", "xmax"), ("ymin", "ymax")))
        return F.flatten(F.transform(columns, lambda i: F.transform(rows, lambda j: F.struct(n, i, j))))

    found = F.inline(F.flatten(F.transform(levels, cells))).alias(*cell)
    return rows.select(*df.columns, own, found)


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_geom: str = "geom",
    right_geom: str = "geom",
    grow: float = 0.0,
    left_points: bool = False,
    right_points: bool = False,
) -> DataFrame:
    """Pairs of rows whose boxes (left grown by ``grow``) overlap, each pair once.

    Both inputs must have disjoint column names; the result keeps all columns
    of both sides.  A side known to hold points only needs no look at its boxes.
    """
    lowest = F.array(F.lit(LOWEST_LEVEL))
    left_levels = lowest if left_points and not grow else _levels(left, left_geom, grow)
    right_levels = lowest if right_points else _levels(right, right_geom, 0.0)
    lc = _explode_cells(left, left_geom, grow, right_levels, ("_ll", "_ln", "_lcx", "_lcy"))
    rc = _explode_cells(right, right_geom, 0.0, left_levels, ("_rl", "_rn", "_rcx", "_rcy"))
    lg, rg = F.col(left_geom), F.col(right_geom)
    meet = (F.col("_ln") == F.col("_rn")) & (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy"))
    size = F.pow(F.lit(2.0), F.col("_ln"))
    corner = (F.floor(F.greatest(lg["xmin"] - grow, rg["xmin"]) / size) == F.col("_lcx")) & (
        F.floor(F.greatest(lg["ymin"] - grow, rg["ymin"]) / size) == F.col("_lcy")
    )
    larger = F.col("_ln") == F.greatest("_ll", "_rl")
    pairs = lc.join(rc, meet).where(larger & corner & G.boxes_overlap(lg, rg, grow))
    return pairs.select(*left.columns, *right.columns)


def point_zone_pairs(
    points: DataFrame,
    point_id: str,
    x: str,
    y: str,
    zones: DataFrame,
    zone_id: str,
    zone_geom: str = "geom",
    strict: bool = True,
) -> DataFrame:
    """(point_id, zone_id) for every zone containing the point.

    ``strict`` keeps points strictly inside (a point on an edge or in a hole is
    in no zone); otherwise boundary points count.  Zones use even-odd fill per
    part, so self-crossing rings behave as their repaired shape.
    """
    pts = points.select(
        F.col(point_id).alias("_pid"), F.col(x).alias("_px"), F.col(y).alias("_py")
    ).where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    pts = pts.withColumn("_pg", G.point("_px", "_py"))
    zs = zones.select(F.col(zone_id).alias("_zid"), F.col(zone_geom).alias("_zg"))
    cand = candidate_pairs(pts, zs, "_pg", "_zg", left_points=True)
    test = (
        G.strictly_contains("_zg", "_px", "_py") if strict else G.covers_point("_zg", "_px", "_py")
    )
    return cand.where(test).select(F.col("_pid").alias(point_id), F.col("_zid").alias(zone_id))


def tag_points(
    points: DataFrame,
    point_id: str,
    x: str,
    y: str,
    zones: DataFrame,
    zone_id: str,
    zone_geom: str = "geom",
    strict: bool = True,
) -> DataFrame:
    """Left spatial join: every point row, repeated per containing zone,
    with ``zone_id`` NULL when no zone contains it."""
    pairs = point_zone_pairs(points, point_id, x, y, zones, zone_id, zone_geom, strict)
    return points.join(pairs, on=point_id, how="left")


def intersecting_pairs(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    left_geom: str = "geom",
    right_geom: str = "geom",
) -> DataFrame:
    """(left_id, right_id) for polygons whose closed regions share a point."""
    a = left.select(F.col(left_id).alias("_lid"), F.col(left_geom).alias("_lg"))
    b = right.select(F.col(right_id).alias("_rid"), F.col(right_geom).alias("_rg"))
    cand = candidate_pairs(a, b, "_lg", "_rg")
    return cand.where(G.intersects("_lg", "_rg")).select(
        F.col("_lid").alias(left_id), F.col("_rid").alias(right_id)
    )


def near_point_pairs(
    polys: DataFrame,
    poly_id: str,
    points: DataFrame,
    point_id: str,
    x: str,
    y: str,
    distance: float,
    poly_geom: str = "geom",
    strict: bool = False,
) -> DataFrame:
    """(poly_id, point_id) where the point lies within ``distance`` of the
    polygon (closer than ``distance`` with ``strict``)."""
    a = polys.select(F.col(poly_id).alias("_lid"), F.col(poly_geom).alias("_lg"))
    p = points.select(
        F.col(point_id).alias("_pid"), F.col(x).alias("_px"), F.col(y).alias("_py")
    ).where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    p = p.withColumn("_pg", G.point("_px", "_py"))
    cand = candidate_pairs(a, p, "_lg", "_pg", float(distance), right_points=True)
    return cand.where(G.within_distance("_lg", "_px", "_py", distance, strict)).select(
        F.col("_lid").alias(poly_id), F.col("_pid").alias(point_id)
    )


def points_near(
    polys: DataFrame,
    poly_id: str,
    points: DataFrame,
    point_id: str,
    x: str,
    y: str,
    distance: float,
    poly_geom: str = "geom",
    ids: str = "ids",
) -> DataFrame:
    """Every row of ``polys`` as its id and the ascending ids of the points
    within ``distance`` of it.  Rows that share an id share their points.

    Lists are built where polygons and points meet, so no row per pair is ever shuffled.
    """
    found = _near(polys, poly_id, points.where(F.col(point_id).isNotNull()), point_id, x, y, distance, poly_geom, True)
    return found.select(F.col("_id").alias(poly_id), F.col("_near").alias(ids), F.explode(F.sequence(F.lit(1), "_rows"))).drop("col")


def ids_near_points(
    polys: DataFrame, poly_id: str, points: DataFrame, x: str, y: str, distance: float, poly_geom: str = "geom"
) -> DataFrame:
    """The ids of polygons with any point within ``distance``, each once.

    A polygon's search ends at the first point found.
    """
    found = _near(polys, poly_id, points.withColumn("_any", F.lit(0)), "_any", x, y, distance, poly_geom, False)
    return found.where(F.size("_near") > 0).select(F.col("_id").alias(poly_id))


def _near(
    polys: DataFrame, poly_id: str, points: DataFrame, point_id: str, x: str, y: str, distance: float, poly_geom: str, every: bool
) -> DataFrame:
    """``_id``, number of ``_rows`` and ids of ``_near`` points for each polygon id.

    A grown box is no wider than a cell of its level, so it reaches from the
    cell of its lower-left corner into the next ones at most.  The polygon goes
    to that cell alone and each point to the four cells whose polygons may
    reach it.  A crowded cell's polygons are dealt to several groups.
    """
    g = F.when(F.col(poly_id).isNotNull(), F.col(poly_geom))
    shapes = polys.select(F.col(poly_id).alias("_id"), g.alias("_g")).groupBy("_id").agg(
        F.count(F.lit(1)).cast("int").alias("_rows"),
        F.collect_list("_g.parts").alias("_shapes"),
        F.struct(*[f(f"_g.{c}").alias(c) for f, c in ((F.min, "xmin"), (F.min, "ymin"), (F.max, "xmax"), (F.max, "ymax"))]).alias("_box"),
    )
    cell = ["_n", "_i", "_j"]
    index = lambda v: F.coalesce(F.floor(v / F.pow(F.lit(2.0), "_n")), F.lit(0))
    # a little more than the distance, so that rounding never takes a box past the next cell
    shapes = shapes.withColumn("_n", _level("_box", 1.001 * distance)).withColumns(
        {"_i": index(F.col("_box.xmin") - distance), "_j": index(F.col("_box.ymin") - distance)}
    )
    cells = shapes.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / POLYGONS_PER_GROUP).alias("_groups"))
    left = shapes.join(cells, cell).withColumn("_group", F.pmod(F.xxhash64("_id"), "_groups")).drop("_groups")
    right = points.select(F.col(point_id).alias("_pid"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    right = right.dropna(subset=["_x", "_y"]).withColumn("_n", F.explode(cells.agg(F.collect_set("_n")).scalar()))
    for c, v in (("_i", "_x"), ("_j", "_y")):
        right = right.withColumn(c, F.explode(F.array(index(F.col(v)) - 1, index(F.col(v)))))
    right = right.join(cells, cell).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1))).drop("_groups")

    id_type = right.schema["_pid"].dataType
    schema = T.StructType([shapes.schema["_id"], shapes.schema["_rows"], T.StructField("_near", T.ArrayType(id_type))])

    def match(polygons: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("_pid")  # places in this order stand for the ids
        px, py = near["_x"].to_numpy(), near["_y"].to_numpy()
        place = np.argsort(px, kind="stable")
        px, py = px[place], py[place]
        boxes = polygons["_box"].combine_chunks()
        x0, y0, x1, y1 = (boxes.field(c).to_numpy(zero_copy_only=False).astype(float) for c in ("xmin", "ymin", "xmax", "ymax"))
        first = np.searchsorted(px, x0 - distance, "left")
        last = np.searchsorted(px, x1 + distance, "right")
        lists = []
        for k, shapes in enumerate(_shape_edges(polygons["_shapes"])):
            rows = slice(first[k], last[k])
            among = first[k] + np.flatnonzero((py[rows] >= y0[k] - distance) & (py[rows] <= y1[k] + distance))
            if not every and len(among) > 64:  # points in the middle are the likeliest
                middle = among[len(among) // 2 - 16 : len(among) // 2 + 16]
                if any(_within(px[middle], py[middle], parts, distance).any() for parts in shapes):
                    among = middle
            hits = [place[among[_within(px[among], py[among], parts, distance)]] for parts in shapes] if len(among) else []
            hits = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
            lists.append(hits if every else hits[:1])
        offsets = np.cumsum([0] + [len(h) for h in lists], dtype=np.int32)
        ids = near["_pid"].combine_chunks().take(pa.array(np.concatenate(lists + [np.zeros(0, np.int64)]).astype(np.int64)))
        return pa.table([polygons["_id"], polygons["_rows"], pa.ListArray.from_arrays(pa.array(offsets), ids)], names=["_id", "_rows", "_near"])

    keys = [*cell, "_group"]
    # points of cells without polygons are gone, so every group has polygons
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(match, schema)


def _shape_edges(column: pa.ChunkedArray) -> Iterator[list[list[np.ndarray]]]:
    """For each row its shapes, each a list of parts, each part the (4, n) ends ``ax, ay, bx, by`` of its edges."""
    array, bounds = column.combine_chunks(), []
    for _ in range(4):  # shapes of a row, parts of a shape, rings of a part, vertices of a ring
        bounds.append(array.offsets.to_numpy())
        array = array.values
    shapes, parts, rings, ends = bounds
    xy = np.stack([array.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y")])

    def edges(part: int) -> np.ndarray:
        a, b = rings[part], rings[part + 1]
        ring = xy[:, ends[a] : ends[b]]
        both = np.concatenate([ring[:, :-1], ring[:, 1:]])
        return both if b - a < 2 else np.delete(both, ends[a + 1 : b] - ends[a] - 1, axis=1)

    for row in range(len(shapes) - 1):
        yield [[edges(p) for p in range(parts[s], parts[s + 1])] for s in range(shapes[row], shapes[row + 1])]


def _within(px: np.ndarray, py: np.ndarray, parts: list[np.ndarray], distance: float) -> np.ndarray:
    """Which points are inside a polygon or within ``distance`` of it, as ``geom.within_distance`` decides."""
    found = np.zeros(len(px), dtype=bool)
    step = max(1, 2**18 // max(1, len(px)))
    for part in parts:
        odd = np.zeros(len(px), dtype=bool)
        for s in range(0, part.shape[1], step):
            ax, ay, bx, by = part[:, s : s + step, None]
            dx, dy, rx, ry = bx - ax, by - ay, px - ax, py - ay
            len2 = dx * dx + dy * dy
            t = np.clip((rx * dx + ry * dy) / np.where(len2 == 0, 1.0, len2), 0.0, 1.0)
            qx, qy = ax + np.where(len2 == 0, 0.0, t) * dx - px, ay + np.where(len2 == 0, 0.0, t) * dy - py
            found |= (qx * qx + qy * qy <= distance * distance).any(axis=0)
            crossed = ((ay > py) != (by > py)) & ((dx * ry - rx * dy > 0) == (by > ay))
            odd ^= np.count_nonzero(crossed, axis=0) % 2 == 1
        found |= odd
    return found


def near_polygon_pairs(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    distance: float,
    left_geom: str = "geom",
    right_geom: str = "geom",
) -> DataFrame:
    """(left_id, right_id) for polygons at planar distance <= ``distance``."""
    a = left.select(F.col(left_id).alias("_lid"), F.col(left_geom).alias("_lg"))
    b = right.select(F.col(right_id).alias("_rid"), F.col(right_geom).alias("_rg"))
    cand = candidate_pairs(a, b, "_lg", "_rg", float(distance))
    return cand.where(G.polygons_within("_lg", "_rg", distance)).select(
        F.col("_lid").alias(left_id), F.col("_rid").alias(right_id)
    )


def spatial_filter(layer: DataFrame, layer_id: str, mask: DataFrame, mask_id: str, **kw) -> DataFrame:
    """Whole features of ``layer`` that intersect any mask piece (no clipping)."""
    hit = intersecting_pairs(layer, layer_id, mask, mask_id, **kw).select(layer_id)
    return layer.join(hit, on=layer_id, how="left_semi")


def spatial_exclude(layer: DataFrame, layer_id: str, mask: DataFrame, mask_id: str, **kw) -> DataFrame:
    """Features of ``layer`` (with a shape) that intersect no mask piece."""
    hit = intersecting_pairs(layer, layer_id, mask, mask_id, **kw).select(layer_id)
    return layer.where(F.col(kw.get("left_geom", "geom")).isNotNull()).join(
        hit, on=layer_id, how="left_anti"
    )


def tag_by_mask(
    layer: DataFrame,
    layer_id: str,
    mask: DataFrame,
    mask_id: str,
    label: str,
    otherwise: str,
    out_col: str,
    **kw,
) -> DataFrame:
    """Label each feature once: ``label`` when it touches the mask, else ``otherwise``."""
    hit = (
        intersecting_pairs(layer, layer_id, mask, mask_id, **kw)
        .select(layer_id)
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return layer.join(hit, on=layer_id, how="left").select(
        *[c for c in layer.columns],
        F.when(F.col("_hit"), F.lit(label)).otherwise(F.lit(otherwise)).alias(out_col),
    )


def reproject(df: DataFrame, to: str, geom: str = "geom") -> DataFrame:
    """Take every vertex of ``geom`` to coordinate system ``to`` and rebuild boxes."""
    src = C.require_crs(df, geom)
    fn = C.transform_fn(src, to)
    out = df.withColumn(geom, G.map_vertices(geom, fn))
    return C.with_crs(out, to, geom)

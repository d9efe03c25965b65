"""Polygon validity as a column expression, and repair by even-odd fill.

``validity_reason`` names the first simple-feature rule a polygon breaks
(NULL when valid).  Checks are nested ``exists`` over edge pairs, so they
stay in the JVM; they are quadratic in the edges of one feature: a ring of a
thousand vertices takes about a second.

``repair`` sends only invalid features through the numpy overlay
(``feature_regions``), which rebuilds the even-odd region as valid rings;
valid features pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geom as G
from . import overlay as O


def _ring_self_intersects(ring: Column) -> Column:
    """Non-adjacent edges meet, or adjacent edges fold back over each other."""

    def folds(a, b):
        ux, uy = a["bx"] - a["ax"], a["by"] - a["ay"]
        vx, vy = b["bx"] - b["ax"], b["by"] - b["ay"]
        return ((ux * vy - uy * vx) == 0) & ((ux * vx + uy * vy) < 0)

    def test(e):
        m = F.size(e)
        at = lambda i: F.element_at(e, i.cast("int") + 1)
        # the edges behind i but for its neighbour; the last edge is a neighbour of the first
        behind = lambda i: F.slice(e, i + 3, F.greatest(m - i - 2 - (i == 0).cast("int"), F.lit(0)))
        meets = lambda a, i: F.exists(behind(i), lambda b: G.segments_meet(a, b)) | folds(a, at((i + 1) % m))
        return F.exists(F.transform(e, meets), lambda x: x) & (m > 1)

    return G.let(G.ring_edges(ring), test)


def _overlap(e, f) -> Column:
    """Two edges on one line that share more than a point."""
    line = lambda x, y: (e["bx"] - e["ax"]) * (f[y] - e["ay"]) == (e["by"] - e["ay"]) * (f[x] - e["ax"])

    def shared(a, b):
        return F.least(F.greatest(e[a], e[b]), F.greatest(f[a], f[b])) > F.greatest(F.least(e[a], e[b]), F.least(f[a], f[b]))

    return line("ax", "ay") & line("bx", "by") & (shared("ax", "bx") | shared("ay", "by"))


def _edges_conflict(a: Column, b: Column) -> Column:
    """Some edges of two arrays cross, or run along each other."""
    return F.exists(a, lambda e: F.exists(b, lambda f: G.segments_cross(e, f) | _overlap(e, f)))


def _some_pair(items: Column, test) -> Column:
    """``test(a, b)`` holds for some two different items, taken in either order."""
    at = lambda i: F.element_at(items, i + 1)
    idx = F.sequence(F.lit(0), F.size(items) - 1)
    found = F.exists(idx, lambda i: F.exists(idx, lambda j: (i != j) & test(at(i), at(j))))
    return F.when(F.size(items) > 1, found).otherwise(F.lit(False))


def _ring_covers(shell: Column, v: Column) -> Column:
    single = F.struct(
        F.lit("polygon").alias("kind"),
        F.lit(None).cast("double").alias("xmin"),
        F.lit(None).cast("double").alias("ymin"),
        F.lit(None).cast("double").alias("xmax"),
        F.lit(None).cast("double").alias("ymax"),
        F.array(F.array(shell)).alias("parts"),
    )
    return G.inside_evenodd(single, v["x"], v["y"]) | G.on_boundary(single, v["x"], v["y"])


def _part_strictly_contains(part: Column, v: Column) -> Column:
    single = F.struct(
        F.lit("polygon").alias("kind"),
        F.lit(None).cast("double").alias("xmin"),
        F.lit(None).cast("double").alias("ymin"),
        F.lit(None).cast("double").alias("xmax"),
        F.lit(None).cast("double").alias("ymax"),
        F.array(part).alias("parts"),
    )
    return G.inside_evenodd(single, v["x"], v["y"]) & ~G.on_boundary(single, v["x"], v["y"])


def validity_reason(geom) -> Column:
    """The first broken rule of a polygon, or NULL when it is valid."""
    g = F.col(geom) if isinstance(geom, str) else geom
    rings = F.flatten(g["parts"])
    parts = g["parts"]
    n_parts = F.size(parts)

    not_closed = F.exists(rings, lambda r: r[0] != F.element_at(r, -1))
    too_short = F.exists(rings, lambda r: F.size(r) < 4)
    self_cross = F.exists(rings, _ring_self_intersects)
    hole_outside = F.exists(
        parts,
        lambda p: F.exists(
            F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))),
            lambda h: F.exists(h, lambda v: ~_ring_covers(p[0], v)),
        ),
    )
    holes = lambda p: F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
    ring_edges = lambda p: F.transform(p, G.ring_edges)
    rings_cross = F.exists(parts, lambda p: G.let(ring_edges(p), lambda e: _some_pair(e, _edges_conflict)))
    inside_hole = lambda a, b: F.exists(b, lambda v: _part_strictly_contains(F.array(a), v))
    holes_nested = F.exists(parts, lambda p: _some_pair(holes(p), inside_hole))
    parts_overlap = _some_pair(parts, lambda a, b: F.exists(b[0], lambda v: _part_strictly_contains(a, v))) | G.let(
        G.part_edges(g), lambda e: _some_pair(e, _edges_conflict)
    )
    return (
        F.when(g.isNull(), F.lit("empty geometry"))
        .when(n_parts == 0, F.lit("empty geometry"))
        .when(not_closed, F.lit("ring not closed"))
        .when(too_short, F.lit("ring with fewer than 4 vertices"))
        .when(self_cross, F.lit("ring self-intersection"))
        .when(hole_outside, F.lit("hole outside shell"))
        .when(rings_cross, F.lit("rings cross or share an edge"))
        .when(holes_nested, F.lit("hole inside another hole"))
        .when((n_parts > 1) & parts_overlap, F.lit("parts overlap"))
    )


def repair(layer: DataFrame, fid: str, geom: str = "geom") -> DataFrame:
    """Every feature made valid by even-odd fill, with ``area`` of the result.

    Only invalid features go through the overlay; the others keep their
    geometry.  A repaired feature with several parts becomes a multipolygon.
    Rows without a shape stay, without an area.
    """
    checked = layer.withColumn("_reason", validity_reason(geom))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        "area", G.area(geom)
    )
    bad = checked.where(F.col("_reason").isNotNull()).drop("_reason")
    edges = O.explode_edges(bad.select(fid, geom), F.col(fid), F.lit(0), geom)
    regions = O.feature_regions(edges, fid)
    kind = F.when(F.size("parts") > 1, F.lit("multipolygon")).otherwise(F.lit("polygon"))
    fixed_geom = regions.select(
        F.col(fid).alias("_fid"), G.rebuild(kind, F.col("parts")).alias("_g"), F.col("area").alias("_a")
    )
    others = [c for c in layer.columns if c != geom]
    fixed = (
        bad.withColumn("_fid", F.col(fid).cast("string"))
        .join(fixed_geom, "_fid", "left")
        .select(*others, F.col("_g").alias(geom), F.col("_a").alias("area"))
    )
    meta = layer.schema[geom].metadata
    out = valid.select(*others, geom, "area").unionByName(fixed)
    return out.withMetadata(geom, meta)

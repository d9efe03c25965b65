"""Geometry as a plain Spark struct, and exact predicates as column expressions.

A geometry is ``struct<kind, xmin, ymin, xmax, ymax, parts>`` where ``parts``
is ``array<array<array<struct<x, y>>>>``: part > ring > vertex, ring 0 of a
part is its shell, later rings are holes, rings are closed.  All predicates
are built from Spark higher-order functions (``transform``, ``exists``,
``aggregate``), so they run in the JVM next to the scan and join that feed
them.

Polygon membership uses the even-odd rule per part and unites parts: a point
is inside a part when a ray from it crosses the part's rings an odd number of
times.  For a valid polygon this is the usual interior; for a self-crossing
ring it is the region a repair by even-odd fill would produce, so joins
against "repaired" polygons need no repair step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bound(fn, **inputs) -> Column:
    """Evaluate ``fn`` over the given columns passed in as one lambda argument.

    Predicates of a join compare columns of both sides inside nested lambdas.
    Handing those columns to a single outer higher-order function, instead of
    letting inner lambdas capture them, keeps every input a direct argument of
    the expression, so the optimizer always sees that the predicate needs both
    sides and never pushes part of it below the join.
    """
    probe = F.array(F.struct(*[_c(v).alias(k) for k, v in inputs.items()]))
    return F.exists(probe, lambda q: F.coalesce(fn(q), F.lit(False)))


# ---------------------------------------------------------------- constructors


def point(x, y) -> Column:
    """A point geometry; NULL when either coordinate is NULL."""
    x, y = _c(x).cast("double"), _c(y).cast("double")
    v = F.struct(x.alias("x"), y.alias("y"))
    g = F.struct(
        F.lit("point").alias("kind"),
        x.alias("xmin"),
        y.alias("ymin"),
        x.alias("xmax"),
        y.alias("ymax"),
        F.array(F.array(F.array(v))).alias("parts"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), g)


def let(value: Column, fn) -> Column:
    """``fn(v)`` with ``value`` evaluated once and bound to ``v``.

    Expressions inside higher-order functions are not de-duplicated, so a
    value used several times is bound through a one-element array instead.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def rebuild(kind: Column, parts: Column) -> Column:
    """A geometry from a kind and parts, with its bounding box recomputed."""

    def build(p):
        verts = F.flatten(F.flatten(p))
        xs = F.transform(verts, lambda v: v["x"])
        ys = F.transform(verts, lambda v: v["y"])
        return F.struct(
            kind.alias("kind"),
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
            p.alias("parts"),
        )

    return let(parts, build)


def united_points(x, y) -> Column:
    """Aggregate: the points of a group as one multipoint, a part for each position.

    Rows lacking a coordinate give no point; a group without points gives NULL.
    """
    x, y = _c(x).cast("double"), _c(y).cast("double")
    points = F.collect_set(F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y"))))
    return F.when(F.size(points) > 0, rebuild(F.lit("multipoint"), F.transform(points, lambda v: F.array(F.array(v)))))


def map_vertices(geom, fn) -> Column:
    """Apply ``fn(x, y) -> (x, y)`` to every vertex and rebuild the box."""
    g = _c(geom)

    def vert(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    parts = F.transform(
        g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vert))
    )
    return F.when(g.isNotNull(), rebuild(g["kind"], parts))


def vertex_x(geom) -> Column:
    """x of a point geometry."""
    return _c(geom)["xmin"]


def vertex_y(geom) -> Column:
    return _c(geom)["ymin"]


# ---------------------------------------------------------------- edges


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>``."""
    n = F.size(ring)
    m = F.greatest(n - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m),
        F.slice(ring, 2, m),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )


def geom_edges(geom) -> Column:
    """All edges of all rings of all parts."""
    g = _c(geom)
    return F.flatten(
        F.flatten(F.transform(g["parts"], lambda p: F.transform(p, ring_edges)))
    )


def ring_starts(geom) -> Column:
    """The first vertex of every ring (one probe point per ring)."""
    g = _c(geom)
    return F.flatten(F.transform(g["parts"], lambda p: F.transform(p, lambda r: r[0])))


# ---------------------------------------------------------------- point tests


def _crossings(ring: Column, px: Column, py: Column) -> Column:
    """Ray crossings to the right of (px, py) by one ring (PNPOLY rule)."""
    return _edge_crossings(ring_edges(ring), px, py)


def _edge_crossings(edges: Column, px: Column, py: Column) -> Column:
    def hit(e):
        up = e["by"] > e["ay"]
        straddle = (e["ay"] > py) != (e["by"] > py)
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])
        return straddle & ((cross > 0) == up)

    return F.size(F.filter(edges, hit))


def _on_segment(e, px: Column, py: Column) -> Column:
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])
    return (
        (cross == 0)
        & (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"]))
        & (py <= F.greatest(e["ay"], e["by"]))
    )


def inside_evenodd(geom, px, py) -> Column:
    """Point inside by even-odd per part, parts united (boundary undefined)."""
    g, px, py = _c(geom), _c(px), _c(py)
    return F.exists(
        g["parts"],
        lambda p: F.aggregate(p, F.lit(0), lambda acc, r: acc + _crossings(r, px, py)) % 2
        == 1,
    )


def on_boundary(geom, px, py) -> Column:
    """Point lies on some edge of the geometry."""
    g, px, py = _c(geom), _c(px), _c(py)
    return F.exists(geom_edges(g), lambda e: _on_segment(e, px, py))


def _in_box(g: Column, px: Column, py: Column) -> Column:
    return (px >= g["xmin"]) & (px <= g["xmax"]) & (py >= g["ymin"]) & (py <= g["ymax"])


def part_edges(geom) -> Column:
    """Edges grouped by part: ``array<array<edge>>`` (all rings of a part together)."""
    g = _c(geom)
    return F.transform(g["parts"], lambda p: F.flatten(F.transform(p, ring_edges)))


def _inside_by_part_edges(pe: Column, x: Column, y: Column) -> Column:
    return F.exists(pe, lambda es: _edge_crossings(es, x, y) % 2 == 1)


def _on_part_edges(pe: Column, x: Column, y: Column) -> Column:
    return F.exists(pe, lambda es: F.exists(es, lambda e: _on_segment(e, x, y)))


def strictly_contains(geom, px, py) -> Column:
    """Point strictly inside: even-odd inside and on no edge."""
    g = _c(geom)

    def test(q):
        x, y = q["x"], q["y"]
        return _inside_by_part_edges(q["pe"], x, y) & ~_on_part_edges(q["pe"], x, y)

    return _in_box(g, _c(px), _c(py)) & _bound(test, pe=part_edges(g), x=px, y=py)


def covers_point(geom, px, py) -> Column:
    """Point inside or on the boundary."""
    g = _c(geom)

    def test(q):
        x, y = q["x"], q["y"]
        return _on_part_edges(q["pe"], x, y) | _inside_by_part_edges(q["pe"], x, y)

    return _in_box(g, _c(px), _c(py)) & _bound(test, pe=part_edges(g), x=px, y=py)


def _seg_dist2(e, px: Column, py: Column) -> Column:
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2))
    )
    qx = e["ax"] + t * dx - px
    qy = e["ay"] + t * dy - py
    return qx * qx + qy * qy


def point_distance(geom, px, py) -> Column:
    """Planar distance from a point to a polygon (0 inside or on it)."""
    g, px, py = _c(geom), _c(px), _c(py)
    d2 = F.array_min(F.transform(geom_edges(g), lambda e: _seg_dist2(e, px, py)))
    return F.when(inside_evenodd(g, px, py), F.lit(0.0)).otherwise(F.sqrt(d2))


def within_distance(geom, px, py, dist: float, strict: bool = False) -> Column:
    """Point at distance <= ``dist`` (< with ``strict``) from a polygon; a point
    inside counts as distance 0."""
    d2 = float(dist) * float(dist)

    def test(q):
        x, y = q["x"], q["y"]

        def close(e):
            d = _seg_dist2(e, x, y)
            return d < d2 if strict else d <= d2

        pe = q["pe"]
        return F.exists(pe, lambda es: F.exists(es, close)) | _inside_by_part_edges(pe, x, y)

    return _bound(test, pe=part_edges(geom), x=px, y=py)


# ---------------------------------------------------------------- polygon tests


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def segments_meet(e, f) -> Column:
    """Closed segments share at least one point."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    boxes = (
        (F.least(e["ax"], e["bx"]) <= F.greatest(f["ax"], f["bx"]))
        & (F.least(f["ax"], f["bx"]) <= F.greatest(e["ax"], e["bx"]))
        & (F.least(e["ay"], e["by"]) <= F.greatest(f["ay"], f["by"]))
        & (F.least(f["ay"], f["by"]) <= F.greatest(e["ay"], e["by"]))
    )
    # most segments are apart, which their boxes tell at once
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def segments_cross(e, f) -> Column:
    """Segments cross at a single interior point of both."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    return (o1 * o2 < 0) & (o3 * o4 < 0)


def boxes_overlap(a, b, grow: float = 0.0) -> Column:
    a, b = _c(a), _c(b)
    return (
        (a["xmin"] - grow <= b["xmax"])
        & (b["xmin"] <= a["xmax"] + grow)
        & (a["ymin"] - grow <= b["ymax"])
        & (b["ymin"] <= a["ymax"] + grow)
    )


def intersects(a, b) -> Column:
    """Closed regions (even-odd per part) share at least one point.

    Either a ring of one lies inside the other, which the first vertex of every
    ring tells, or some pair of edges meets.  The vertices come first: they
    settle most pairs, and each needs one look at the other's edges only.
    """

    def test(q):
        pa, pb = q["pa"], q["pb"]
        a_in_b = F.exists(q["sa"], lambda v: _inside_by_part_edges(pb, v["x"], v["y"]))
        b_in_a = F.exists(q["sb"], lambda v: _inside_by_part_edges(pa, v["x"], v["y"]))
        edges_meet = let(F.flatten(pb), lambda eb: F.exists(F.flatten(pa), lambda e: F.exists(eb, lambda f: segments_meet(e, f))))
        return a_in_b | b_in_a | edges_meet

    return boxes_overlap(a, b) & _bound(
        test, pa=part_edges(a), pb=part_edges(b), sa=ring_starts(a), sb=ring_starts(b)
    )


# ---------------------------------------------------------------- measures


def _ring_area2(ring: Column) -> Column:
    """Twice the signed area of a closed ring."""
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + (e["ax"] * e["by"] - e["bx"] * e["ay"]),
    )


def area(geom) -> Column:
    """Planar area: shells minus holes, summed over parts."""
    g = _c(geom)

    def part_area(p):
        shell = F.abs(_ring_area2(p[0]))
        holes = F.aggregate(
            F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))),
            F.lit(0.0),
            lambda acc, r: acc + F.abs(_ring_area2(r)),
        )
        return (shell - holes) / 2

    return F.aggregate(F.transform(g["parts"], part_area), F.lit(0.0), lambda acc, v: acc + v)


def vertex_count(geom) -> Column:
    return F.size(F.flatten(F.flatten(_c(geom)["parts"])))


def segment_distance2(e, f) -> Column:
    """Squared distance between two closed segments (0 when they meet)."""
    d = F.least(
        _seg_dist2(f, e["ax"], e["ay"]),
        _seg_dist2(f, e["bx"], e["by"]),
        _seg_dist2(e, f["ax"], f["ay"]),
        _seg_dist2(e, f["bx"], f["by"]),
    )
    return F.when(segments_meet(e, f), F.lit(0.0)).otherwise(d)


def polygons_within(a, b, dist: float) -> Column:
    """Closed polygons at planar distance <= ``dist`` (0 when they share a point)."""
    d2 = float(dist) * float(dist)

    def test(q):
        pa, pb = q["pa"], q["pb"]
        ea, eb = F.flatten(pa), F.flatten(pb)
        near = F.exists(ea, lambda e: F.exists(eb, lambda f: segment_distance2(e, f) <= d2))
        a_in_b = F.exists(q["sa"], lambda v: _inside_by_part_edges(pb, v["x"], v["y"]))
        b_in_a = F.exists(q["sb"], lambda v: _inside_by_part_edges(pa, v["x"], v["y"]))
        return near | a_in_b | b_in_a

    return boxes_overlap(a, b, float(dist)) & _bound(
        test, pa=part_edges(a), pb=part_edges(b), sa=ring_starts(a), sb=ring_starts(b)
    )


def vertices(geom) -> Column:
    """Every vertex of every ring, closing vertices included."""
    return F.flatten(F.flatten(_c(geom)["parts"]))

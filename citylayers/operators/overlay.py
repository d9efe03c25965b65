"""Polygon overlay by vertical slabs: dissolve, difference, repair, buffers.

Spark has no geometry engine, so overlay is the one place where numpy runs on
the executors.  The plan stays a Spark plan: polygons are exploded into edge
rows, edges are cut to the grid tiles they pass through, and each tile (or
feature) is one group of ``applyInPandas``.  Inside a group the plane is cut into vertical
slabs at every vertex and edge crossing; within a slab no two edges cross, so
the edges crossing the slab are totally ordered and the region between two
consecutive edges is a trapezoid that is either wholly in or wholly out of the
result.  The fill rule decides which: a point is inside a part when an odd
number of the part's edges lie below it (even-odd), and the result keeps
points inside any part of the "add" group and no part of the "cut" group.

Trapezoids are exact pieces of the result, so areas are exact sums.  For
single features they are stitched back into valid rings: shared sides cancel,
the remaining boundary is chained with the interior on the left, and holes
are assigned to the smallest shell around them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geom as G
from ..storage import cut_lineage

# Edge rows exchanged between Spark and numpy.
EDGE_FIELDS = ["part", "grp", "ax", "ay", "bx", "by"]

SNAP = 1e-7  # vertices of stitched rings are snapped to this grid (layer units)

# A tile with more lines than this is split into narrower ones, by halving at most so often.
CROWDED = 2000
MOST_HALVINGS = 12


# ---------------------------------------------------------------- numpy core


def _crossing_xs(ax, ay, bx, by, lo, hi):
    """x of every proper or touching intersection between edges, in [lo, hi]."""
    n = len(ax)
    if n < 2:
        return np.empty(0)
    out = []
    step = max(1, 4_000_000 // max(n, 1))
    for s in range(0, n, step):
        e = slice(s, min(n, s + step))
        px, py = ax[e, None], ay[e, None]
        rx, ry = (bx - ax)[e, None], (by - ay)[e, None]
        qx, qy = ax[None, :], ay[None, :]
        sx, sy = (bx - ax)[None, :], (by - ay)[None, :]
        den = rx * sy - ry * sx
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((qx - px) * sy - (qy - py) * sx) / den
            u = ((qx - px) * ry - (qy - py) * rx) / den
        ok = (den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        xs = (px + t * rx)[ok]
        out.append(xs[(xs >= lo) & (xs <= hi)])
    return np.concatenate(out) if out else np.empty(0)


def _y_at(ax, ay, bx, by, x):
    """y of non-vertical edges at x, computed from the left endpoint."""
    return ay + (by - ay) * ((x - ax) / (bx - ax))


def slab_trapezoids(edges: pd.DataFrame, x0, x1, y0, y1) -> np.ndarray:
    """Trapezoids of the fill region inside the window [x0, x1] x [y0, y1].

    ``edges`` has columns part, grp (0 add, 1 cut), ax, ay, bx, by.  Returns
    an array of rows (xa, xb, bot_a, bot_b, top_a, top_b).
    """
    if edges.empty:
        return np.empty((0, 6))
    ax = edges["ax"].to_numpy(float)
    ay = edges["ay"].to_numpy(float)
    bx = edges["bx"].to_numpy(float)
    by = edges["by"].to_numpy(float)
    # orient every edge left to right so y(x) is computed the same way everywhere
    flip = bx < ax
    ax, bx = np.where(flip, bx, ax), np.where(flip, ax, bx)
    ay, by = np.where(flip, by, ay), np.where(flip, ay, by)
    part_codes, part = np.unique(edges["part"].to_numpy(), return_inverse=True)
    grp_of_part = np.zeros(len(part_codes), dtype=int)
    grp_of_part[part] = edges["grp"].to_numpy(int)
    add_parts = grp_of_part == 0
    cut_parts = grp_of_part == 1

    nv = bx > ax
    xs = [np.array([x0, x1]), ax[(ax > x0) & (ax < x1)], bx[(bx > x0) & (bx < x1)]]
    xs.append(_crossing_xs(ax[nv], ay[nv], bx[nv], by[nv], x0, x1))
    for yline in (y0, y1):
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (yline - ay) / (by - ay)
        ok = nv & (by != ay) & (t > 0) & (t < 1)
        xc = ax[ok] + t[ok] * (bx[ok] - ax[ok])
        xs.append(xc[(xc > x0) & (xc < x1)])
    cuts = np.unique(np.concatenate(xs))
    cuts = cuts[(cuts >= x0) & (cuts <= x1)]

    ax_n, ay_n, bx_n, by_n, part_n = ax[nv], ay[nv], bx[nv], by[nv], part[nv]
    n_parts = len(part_codes)
    rows = []
    for xa, xb in zip(cuts[:-1], cuts[1:]):
        if not xb > xa:
            continue
        act = (ax_n <= xa) & (bx_n >= xb)
        if not act.any():
            continue
        eax, eay, ebx, eby = ax_n[act], ay_n[act], bx_n[act], by_n[act]
        xm = 0.5 * (xa + xb)
        ym = _y_at(eax, eay, ebx, eby, xm)
        order = np.argsort(ym, kind="stable")
        ya = _y_at(eax, eay, ebx, eby, xa)[order]
        yb = _y_at(eax, eay, ebx, eby, xb)[order]
        p = part_n[act][order]
        onehot = np.zeros((len(p), n_parts), dtype=np.int8)
        onehot[np.arange(len(p)), p] = 1
        state = (np.cumsum(onehot, axis=0) & 1).astype(bool)
        inside = state[:, add_parts].any(axis=1)
        if cut_parts.any():
            inside &= ~state[:, cut_parts].any(axis=1)
        if len(inside) > 2:
            flat = (ya[1:] == ya[:-1]) & (yb[1:] == yb[:-1])
            bridge = np.zeros_like(inside)
            bridge[1:-1] = flat[1:] & inside[:-2] & inside[2:]
            inside = inside | bridge
        if not inside.any():
            continue
        k = 0
        n = len(inside)
        while k < n:
            if not inside[k]:
                k += 1
                continue
            s = k
            while k < n and inside[k]:
                k += 1
            top = k if k < n else n - 1
            ba, bb = max(ya[s], y0), max(yb[s], y0)
            ta, tb = min(ya[top], y1), min(yb[top], y1)
            if ta > ba or tb > bb:
                rows.append((xa, xb, ba, bb, max(ta, ba), max(tb, bb)))
    return np.array(rows, dtype=float).reshape(-1, 6)


def trapezoid_area(tr: np.ndarray) -> float:
    if len(tr) == 0:
        return 0.0
    w = tr[:, 1] - tr[:, 0]
    return float(np.sum(w * ((tr[:, 4] - tr[:, 2]) + (tr[:, 5] - tr[:, 3])) * 0.5))


def _snap(v):
    return np.round(np.asarray(v, dtype=float) / SNAP) * SNAP


def _boundary_segments(tr: np.ndarray) -> list:
    """Directed boundary pieces of a union of disjoint trapezoids, interior on
    the left; sides shared by two trapezoids cancel."""
    xa, xb = _snap(tr[:, 0]), _snap(tr[:, 1])
    ba, bb, ta, tb = _snap(tr[:, 2]), _snap(tr[:, 3]), _snap(tr[:, 4]), _snap(tr[:, 5])
    slanted: dict = {}
    vertical: dict = {}  # x -> list of (y_from, y_to, +1 up / -1 down)
    for i in range(len(tr)):
        for s in (((xa[i], ba[i]), (xb[i], bb[i])), ((xb[i], tb[i]), (xa[i], ta[i]))):
            if s[0] != s[1]:
                slanted[s] = slanted.get(s, 0) + 1
        if tb[i] > bb[i]:
            vertical.setdefault(xb[i], []).append((bb[i], tb[i], 1))
        if ta[i] > ba[i]:
            vertical.setdefault(xa[i], []).append((ba[i], ta[i], -1))
    segs = []
    for (p, q), c in slanted.items():
        net = c - slanted.get((q, p), 0)
        segs += [(p, q)] * max(net, 0)
    for x, pieces in vertical.items():
        ys = sorted({y for a, b, _ in pieces for y in (a, b)})
        pos = {y: i for i, y in enumerate(ys)}
        net = np.zeros(len(ys) - 1, dtype=int)
        for a, b, d in pieces:
            net[pos[a] : pos[b]] += d
        for i, v in enumerate(net):
            if v > 0:
                segs.append(((x, ys[i]), (x, ys[i + 1])))
            elif v < 0:
                segs.append(((x, ys[i + 1]), (x, ys[i])))
    return segs


def _chain(segs: list) -> list:
    """Closed rings from directed pieces.  At a vertex shared by several rings
    the next piece is the first one clockwise from the way back, so rings
    that touch at a point come out as separate rings."""
    out_of: dict = {}
    for a, b in segs:
        out_of.setdefault(a, []).append(b)
    used: set = set()
    rings = []
    for s in segs:
        if s in used:
            continue
        used.add(s)
        start, prev, cur = s[0], s[0], s[1]
        ring = [start, cur]
        while cur != start:
            cands = [c for c in out_of.get(cur, []) if (cur, c) not in used]
            if not cands:
                break
            back = math.atan2(prev[1] - cur[1], prev[0] - cur[0])

            def clockwise_from_back(c, back=back, cur=cur):
                d = (back - math.atan2(c[1] - cur[1], c[0] - cur[0])) % (2 * math.pi)
                return d if d > 0 else 2 * math.pi

            nxt = min(cands, key=clockwise_from_back)
            used.add((cur, nxt))
            prev, cur = cur, nxt
            ring.append(cur)
        if ring[0] == ring[-1] and len(ring) >= 4:
            ring = _simplify(ring)
            if len(ring) >= 4:
                rings.append(ring)
    return rings


def stitch_rings(tr: np.ndarray) -> list[list[list[tuple[float, float]]]]:
    """Valid polygon parts (shell first, then holes) from disjoint trapezoids."""
    if len(tr) == 0:
        return []
    rings = _chain(_boundary_segments(tr))
    shells = [r for r in rings if _signed_area(r) > 0]
    holes = [r for r in rings if _signed_area(r) < 0]
    parts = [[sh] for sh in shells]
    areas = [_signed_area(sh) for sh in shells]
    for h in holes:
        (hx0, hy0), (hx1, hy1) = h[0], h[1]
        mx, my = 0.5 * (hx0 + hx1), 0.5 * (hy0 + hy1)
        best = None
        for i, sh in enumerate(shells):
            if _point_in_ring(mx, my, sh) and (best is None or areas[i] < areas[best]):
                best = i
        if best is not None:
            parts[best].append(h)
    return parts


def _simplify(ring):
    """Drop vertices that lie on the straight line through their neighbours."""
    pts = ring[:-1]
    changed = True
    while changed and len(pts) > 3:
        changed = False
        keep = []
        n = len(pts)
        for i in range(n):
            a, b, c = pts[i - 1], pts[i], pts[(i + 1) % n]
            cross = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
            scale = abs(c[0] - a[0]) + abs(c[1] - a[1]) + 1e-300
            if abs(cross) <= 1e-12 * scale * scale and (
                (b[0] - a[0]) * (c[0] - b[0]) + (b[1] - a[1]) * (c[1] - b[1]) >= 0
            ):
                changed = True
                continue
            keep.append(b)
        pts = keep if len(keep) >= 3 else pts
        if len(keep) < 3:
            break
    return pts + [pts[0]]


def _signed_area(r) -> float:
    a = 0.0
    for (x0, y0), (x1, y1) in zip(r[:-1], r[1:]):
        a += x0 * y1 - x1 * y0
    return a / 2


def _point_in_ring(px, py, r) -> bool:
    inside = False
    for (x0, y0), (x1, y1) in zip(r[:-1], r[1:]):
        if (y0 > py) != (y1 > py):
            if px < (x1 - x0) * (py - y0) / (y1 - y0) + x0:
                inside = not inside
    return inside


# ---------------------------------------------------------------- Spark side


def explode_edges(df: DataFrame, part_key, grp, geom: str = "geom") -> DataFrame:
    """One row per edge: (part, grp, ax, ay, bx, by) plus the other columns.

    ``part_key`` is a column that is unique per feature; the part index is
    appended to it, so every part of every feature is its own fill unit.
    """
    g = F.col(geom)
    parts = F.posexplode(g["parts"]).alias("_pi", "_part")
    x = df.where(g.isNotNull()).select("*", parts)
    x = x.select(
        "*",
        F.concat_ws("/", part_key.cast("string"), F.col("_pi").cast("string")).alias("part"),
        F.explode(F.flatten(F.transform(F.col("_part"), G.ring_edges))).alias("_e"),
    )
    return x.select(
        *[c for c in df.columns if c != geom],
        "part",
        grp.cast("int").alias("grp"),
        F.col("_e.ax").alias("ax"),
        F.col("_e.ay").alias("ay"),
        F.col("_e.bx").alias("bx"),
        F.col("_e.by").alias("by"),
    )


PIECE_SCHEMA = T.StructType(
    [
        T.StructField("tx", T.LongType()),
        T.StructField("ty", T.LongType()),
        T.StructField("xa", T.DoubleType()),
        T.StructField("xb", T.DoubleType()),
        T.StructField("bot_a", T.DoubleType()),
        T.StructField("bot_b", T.DoubleType()),
        T.StructField("top_a", T.DoubleType()),
        T.StructField("top_b", T.DoubleType()),
    ]
)


def _cut_to_columns(lines: DataFrame, width: F.Column) -> DataFrame:
    """Lines (a left of b) cut at every multiple of ``width``; ``col`` numbers the columns.

    Both sides of a cut get the same computed point, so a ring stays closed
    from column to column.
    """
    first = F.floor(F.col("ax") / width)
    last = F.greatest(first, F.ceil(F.col("bx") / width) - 1)
    cut = lines.withColumn("col", F.explode(F.sequence(first, last)))
    left, right = F.col("col") * width, (F.col("col") + 1) * width
    y = lambda x: F.col("ay") + (F.col("by") - F.col("ay")) * ((x - F.col("ax")) / (F.col("bx") - F.col("ax")))
    ends = {
        "ax": F.greatest("ax", left),
        "ay": F.when(left > F.col("ax"), y(left)).otherwise(F.col("ay")),
        "bx": F.least("bx", right),
        "by": F.when(right < F.col("bx"), y(right)).otherwise(F.col("by")),
    }
    return cut.withColumns(ends)


def _tile_rows(size: float) -> F.Column:
    """The rows of tiles that a line reaches into."""
    low = F.floor(F.least("ay", "by") / size)
    return F.sequence(low, F.greatest(low, F.ceil(F.greatest("ay", "by") / size) - 1))


def _closed_in_tile(pdf: pd.DataFrame, x0: float, x1: float, y0: float, y1: float) -> pd.DataFrame:
    """The tile's lines above ``y0``, with a floor under every part that is filled at the
    tile's bottom and a ceiling over all parts, so that parity is exact inside the tile."""
    parts, code = np.unique(pdf["part"].to_numpy(), return_inverse=True)
    grp = np.zeros(len(parts), int)
    grp[code] = pdf["grp"].to_numpy()
    filled = pdf["filled"].to_numpy(bool)
    at_corner, code = code[filled], code[~filled]
    ax, ay, bx, by = (pdf[c].to_numpy(float)[~filled] for c in ("ax", "ay", "bx", "by"))
    up_a, up_b = ay > y0, by > y0
    crosses = up_a != up_b
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = np.clip(ax + (bx - ax) * ((y0 - ay) / (by - ay)), ax, bx)
    # along the bottom a part's fill changes wherever one of its lines crosses
    turn = np.concatenate([at_corner, code[crosses]])
    odd = np.flatnonzero(np.bincount(turn, minlength=len(parts)) % 2)
    turn = np.concatenate([turn, odd])
    x = np.concatenate([np.full(len(at_corner), x0), xc[crosses], np.full(len(odd), x1)])
    order = np.lexsort((x, turn))
    turn, x = turn[order][::2], x[order]
    ax, ay = np.where(crosses & ~up_a, xc, ax), np.where(crosses & ~up_a, y0, ay)
    bx, by = np.where(crosses & ~up_b, xc, bx), np.where(crosses & ~up_b, y0, by)
    kept = up_a | up_b
    every = np.arange(len(parts))
    floor, lid = np.full(len(turn), y0), np.full(len(parts), y1)
    all_parts = np.concatenate([turn, code[kept], every])
    return pd.DataFrame(
        {
            "part": all_parts,
            "grp": grp[all_parts],
            "ax": np.concatenate([x[::2], ax[kept], np.full(len(parts), x0)]),
            "ay": np.concatenate([floor, ay[kept], lid]),
            "bx": np.concatenate([x[1::2], bx[kept], np.full(len(parts), x1)]),
            "by": np.concatenate([floor, by[kept], lid]),
        }
    )


def tiled_pieces(edges: DataFrame, tile: float, crowded: int = CROWDED) -> DataFrame:
    """Trapezoid pieces of the fill region, computed per grid tile.

    Edges are cut at the sides of tile columns and go only to the tiles they
    pass through.  Whether a part is filled at the lower left corner of a tile
    follows from the number of its lines that enter the column below; only
    tiles where it is get a row that says so.  A long polygon therefore costs
    its outline and its inside, not one times the other.  Columns with a tile
    of more than ``crowded`` lines are split into narrower ones.

    ``tile`` is rounded to a power of two, which keeps tile numbers exact.
    Pieces are clipped to their tile, so the pieces of all tiles are disjoint.
    """
    size = 2.0 ** round(math.log2(tile))
    a, b = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")), F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    ordered = edges.select("part", "grp", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    lines = ordered.select("part", "grp", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"), F.col("b.x").alias("bx"), F.col("b.y").alias("by"))
    # read three times below, so the layer's own work is done once
    wide = cut_lineage(_cut_to_columns(lines, F.lit(size)).withColumnRenamed("col", "tx"))

    loads = wide.select("tx", F.explode(_tile_rows(size)).alias("ty")).groupBy("tx", "ty").agg(F.count("*").alias("n"))
    splits = F.least(F.ceil(F.log2(F.max("n") / crowded)), F.lit(MOST_HALVINGS))
    narrow = loads.groupBy("tx").agg(splits.alias("halvings")).where("halvings > 0")
    width = F.lit(size) / F.pow(F.lit(2.0), F.col("halvings"))
    cut = _cut_to_columns(wide.join(narrow, "tx", "left").fillna(0, ["halvings"]), width)
    # a line along a column's left side bounds nothing inside the column
    cut = cut.where((F.col("ax") < F.col("bx")) | (F.col("ax") > F.col("col") * width))

    column = ["tx", "halvings", "col"]
    entering = cut.where((F.col("ax") == F.col("col") * width) & (F.col("ax") < F.col("bx")))
    entering = entering.groupBy("part", "grp", *column, F.ceil(F.col("ay") / size).alias("ty")).agg(F.count("*").alias("n"))
    upward = Window.partitionBy("part", "grp", *column).orderBy("ty")
    corners = entering.select(
        "part", "grp", *column, "ty", F.sum("n").over(upward).alias("below"), F.lead("ty").over(upward).alias("next")
    ).where("below % 2 = 1 and next is not null")
    none = [F.lit(None).cast("double").alias(c) for c in ("ax", "ay", "bx", "by")]
    corners = corners.select("part", "grp", *none, *column, F.explode(F.sequence("ty", F.col("next") - 1)).alias("ty"), F.lit(True).alias("filled"))
    rows = cut.select(*EDGE_FIELDS, *column, F.explode(_tile_rows(size)).alias("ty"), F.lit(False).alias("filled")).unionByName(corners)

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        tx, halvings, col, ty = (int(pdf[c].iloc[0]) for c in (*column, "ty"))
        step = size / 2.0**halvings
        window = col * step, (col + 1) * step, ty * size, (ty + 1) * size
        tr = slab_trapezoids(_closed_in_tile(pdf, *window), *window)
        out = pd.DataFrame(tr, columns=["xa", "xb", "bot_a", "bot_b", "top_a", "top_b"])
        out.insert(0, "ty", ty)
        out.insert(0, "tx", tx)
        return out

    return rows.groupBy(*column, "ty").applyInPandas(per_tile, PIECE_SCHEMA)


def piece_area() -> F.Column:
    return (F.col("xb") - F.col("xa")) * (
        (F.col("top_a") - F.col("bot_a")) + (F.col("top_b") - F.col("bot_b"))
    ) / 2


def _vertex(x: str, y: str):
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def piece_geom() -> F.Column:
    """A polygon geometry for one trapezoid piece (a triangle when one side is 0)."""
    pts = F.array(
        _vertex("xa", "bot_a"), _vertex("xb", "bot_b"), _vertex("xb", "top_b"), _vertex("xa", "top_a")
    )
    ring = F.array_distinct(pts)
    ring = F.concat(ring, F.slice(ring, 1, 1))
    return G.rebuild(F.lit("polygon"), F.array(F.array(ring)))


VERTEX_ARRAYS = T.ArrayType(T.ArrayType(T.ArrayType(G.VERTEX)))


def feature_regions(edges: DataFrame, fid: str) -> DataFrame:
    """Per feature: the fill region as valid parts (shell, holes) and its area.

    ``edges`` carries a feature id column ``fid``; each feature is one group.
    """

    def per_feature(pdf: pd.DataFrame) -> pd.DataFrame:
        f = pdf[fid].iloc[0]
        x0 = float(min(pdf["ax"].min(), pdf["bx"].min()))
        x1 = float(max(pdf["ax"].max(), pdf["bx"].max()))
        y0 = float(min(pdf["ay"].min(), pdf["by"].min()))
        y1 = float(max(pdf["ay"].max(), pdf["by"].max()))
        tr = slab_trapezoids(pdf, x0, x1, y0 - 1.0, y1 + 1.0)
        parts = stitch_rings(tr)
        parts_out = [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]
        return pd.DataFrame({fid: [str(f)], "parts": [parts_out], "area": [trapezoid_area(tr)]})

    schema = T.StructType(
        [
            T.StructField(fid, T.StringType()),
            T.StructField("parts", VERTEX_ARRAYS),
            T.StructField("area", T.DoubleType()),
        ]
    )
    return (
        edges.select(F.col(fid).cast("string").alias(fid), *EDGE_FIELDS)
        .groupBy(fid)
        .applyInPandas(per_feature, schema)
    )


# ---------------------------------------------------------------- buffers


def convex_buffer_ring(ring: list[tuple[float, float]], r: float, per_quarter: int) -> list[tuple[float, float]]:
    """Buffer of a convex ring: offset edges joined by arcs whose vertices lie
    on the circle of radius ``r`` around each corner."""
    pts = ring[:-1] if ring[0] == ring[-1] else list(ring)
    if _signed_area(pts + [pts[0]]) < 0:
        pts = pts[::-1]
    n = len(pts)
    step = (math.pi / 2) / per_quarter
    out = []
    for i in range(n):
        px, py = pts[i - 1]
        cx, cy = pts[i]
        nx_, ny_ = pts[(i + 1) % n]
        a_in = math.atan2(cy - py, cx - px) - math.pi / 2
        a_out = math.atan2(ny_ - cy, nx_ - cx) - math.pi / 2
        sweep = (a_out - a_in) % (2 * math.pi)
        k = max(1, int(math.ceil(sweep / step - 1e-9)))
        for j in range(k + 1):
            a = a_in + sweep * j / k
            out.append((cx + r * math.cos(a), cy + r * math.sin(a)))
    out.append(out[0])
    return out


def is_convex(ring) -> bool:
    pts = ring[:-1] if ring[0] == ring[-1] else list(ring)
    n = len(pts)
    if n < 3:
        return False
    sign = 0
    for i in range(n):
        a, b, c = pts[i - 1], pts[i], pts[(i + 1) % n]
        cr = (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])
        if cr != 0:
            s = 1 if cr > 0 else -1
            if sign and s != sign:
                return False
            sign = s
    return sign != 0


BUFFER_SCHEMA = T.StructType(
    [
        T.StructField("fid", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("convex", T.BooleanType()),
        T.StructField("ring", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)


def buffer_rings(
    layer: DataFrame,
    fid: str,
    radius: float,
    per_quarter: int = 30,
    circumscribe: bool = False,
    geom: str = "geom",
) -> DataFrame:
    """Rings whose union is the ``radius`` buffer of each feature.

    A part that is one convex ring becomes one ring: offset edges joined by
    arcs.  Any other part becomes the part itself plus one capsule (an edge
    buffered at both ends) per edge.  Arc vertices lie on the circle, so the
    rings sit inside the true buffer; with ``circumscribe`` the radius is
    enlarged so that every arc chord is tangent to or outside the circle and
    the rings contain the true buffer.
    """
    g = F.col(geom)
    rings = layer.where(g.isNotNull()).select(
        F.col(fid).cast("string").alias("fid"),
        F.posexplode(
            F.transform(
                g["parts"],
                lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))),
            )
        ).alias("pi", "rings"),
    )
    r_used = radius / math.cos((math.pi / 2) / per_quarter / 2) if circumscribe else radius

    def per_batch(it):
        for pdf in it:
            out = []
            for f, pi, rs in zip(pdf["fid"], pdf["pi"], pdf["rings"]):
                rings_xy = [[(float(v[0]), float(v[1])) for v in r] for r in rs]
                key = f"{f}/{pi}"
                if len(rings_xy) == 1 and is_convex(rings_xy[0]):
                    ring = convex_buffer_ring(rings_xy[0], r_used, per_quarter)
                    out.append((f, key, True, [list(v) for v in ring]))
                    continue
                for r in rings_xy:
                    out.append((f, key, False, [list(v) for v in r]))
                n_edge = 0
                for r in rings_xy:
                    for a, b in zip(r[:-1], r[1:]):
                        if a == b:
                            continue
                        cap = convex_buffer_ring([a, b, a], r_used, per_quarter)
                        out.append((f, f"{key}/e{n_edge}", True, [list(v) for v in cap]))
                        n_edge += 1
            yield pd.DataFrame(out, columns=["fid", "part", "convex", "ring"])

    return rings.mapInPandas(per_batch, BUFFER_SCHEMA)


def ring_edges_table(rings: DataFrame, grp: int) -> DataFrame:
    """Edge rows (fid, part, grp, ax, ay, bx, by) of rings given as coordinate arrays."""
    e = rings.select(
        "fid",
        "part",
        F.explode(
            F.zip_with(
                F.slice("ring", 1, F.size("ring") - 1),
                F.slice("ring", 2, F.size("ring") - 1),
                lambda a, b: F.struct(a[0].alias("ax"), a[1].alias("ay"), b[0].alias("bx"), b[1].alias("by")),
            )
        ).alias("e"),
    )
    return e.select("fid", "part", F.lit(grp).alias("grp"), "e.ax", "e.ay", "e.bx", "e.by")


def ring_polygon(ring_col: str = "ring"):
    """A polygon geometry from one coordinate-array ring."""
    verts = F.transform(F.col(ring_col), lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))
    return G.rebuild(F.lit("polygon"), F.array(F.array(verts)))

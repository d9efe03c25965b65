"""Flood exposure: dasymetric allocation of census population to tax lots.

The study pairs every tax lot with the block groups and tracts it touches,
weights lots by residential units or adjusted residential floor area, shares
each zone's population among its lots, and compares four estimates of the
population inside and outside the flood plain: two allocated to lots and two
from whole zones touching the plain.

Plan shape: lots are taken to degrees and grid-joined to the zones of each
level; zone totals are aggregated (one shuffle per level, partial sums
map-side) and joined back, which stays cheap however many lots have no zone;
flood tagging is one more grid join against the flood polygons themselves,
since touching the dissolved plain is the same as touching any of its
polygons.  Only the plain's area needs the overlay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import geom as G
from ..operators import overlay as O
from ..operators import spatial as SP
from ..operators import tables as TB
from ..operators.validity import repair, validity_reason
from ..sources.layers import write_layer
from ..storage import cut_lineage, output_path
from .census import BLACK_NON_HISPANIC, HISPANIC, TOTAL_POPULATION, select_facts
from .store import read_layer

IN_PLAIN = "100-Year"
NOT_IN_PLAIN = "Not in plain"

POPULATION_GROUPS = {"tot_pop": TOTAL_POPULATION, "black_nh": BLACK_NON_HISPANIC, "hispanic": HISPANIC}


def adjusted_residential_area_expr() -> Column:
    """Adjusted residential floor area (ARA) of a lot.

    A lot with residential units but no residential area counts the share of
    its building area that its units make up; otherwise its residential
    area; otherwise nothing.
    """
    units_share = F.when(
        F.col("units_total") != 0, F.col("bldg_area") * F.col("units_res") / F.col("units_total")
    )
    return (
        F.when(
            (F.col("res_area") == 0) & F.col("units_res").isNotNull() & (F.col("units_res") != 0),
            units_share + F.col("res_area"),
        )
        .when(F.col("res_area") > 0, F.col("res_area"))
        .otherwise(F.lit(0.0))
    )


def adjusted_residential_area(spark: SparkSession, root: str) -> DataFrame:
    """ARA of every tax lot, the weight of area-based allocation."""
    lots = read_layer(spark, root, "tax_lots")
    return lots.select("lot_id", adjusted_residential_area_expr().cast("double").alias("ara"))


def lots_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Tax lots with shapes taken from state-plane feet to degrees, vertex by vertex."""
    return SP.reproject(read_layer(spark, root, "tax_lots"), C.NAD83)


def zone_pairs(lots_deg: DataFrame, zones: DataFrame, level: str, id_name: str) -> DataFrame:
    z = zones.where(F.col("level") == level).select(F.col("geoid").alias(id_name), "geom")
    return SP.intersecting_pairs(lots_deg, "lot_id", z, id_name)


def assign_lots(spark: SparkSession, root: str, lots_deg: DataFrame | None = None) -> DataFrame:
    """(lot_id, bg_geoid, tract_geoid): every block group x tract pair a lot touches."""
    if lots_deg is None:
        # both levels join the same projected lots: project every vertex once
        lots_deg = C.with_crs(cut_lineage(lots_in_degrees(spark, root).select("lot_id", "geom")), C.NAD83)
    lots = lots_deg
    zones = read_layer(spark, root, "census_zones")
    bg = zone_pairs(lots, zones, "block group", "bg_geoid")
    tr = zone_pairs(lots, zones, "tract", "tract_geoid")
    return lots.select("lot_id").join(bg, "lot_id", "left").join(tr, "lot_id", "left")


def lot_zone_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Pair each tax lot with every block group and tract its shape touches."""
    return assign_lots(spark, root)


def _allocate(pop: Column, zone_units: Column, zone_ara: Column) -> Column:
    by_area = F.when(zone_ara != 0, pop * F.col("ara") / zone_ara)
    by_units = F.when(zone_units != 0, pop * F.col("units_res") / zone_units)
    return (
        F.when((F.col("units_res") == 0) & (F.col("res_area") != 0), by_area)
        .when(F.col("units_res") > 0, by_units)
        .otherwise(F.lit(0.0))
    )


def _attach(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``table`` on ``key``.  Rows whose key is NULL (lots outside
    every zone of a level) match nothing; they join by their lot id instead,
    so that they don't all land in one task."""
    own = F.coalesce(F.col(key), F.concat(F.lit("lot "), F.col("lot_id").cast("string")))
    return rows.withColumn("_key", own).join(table.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")


def _zone_populations(
    spark: SparkSession, root: str, level: str, key: str, measures: Mapping[str, str], year: int
) -> DataFrame:
    facts = select_facts(
        read_layer(spark, root, "census_facts"), year, "acs5", level, list(measures.values())
    )
    aggs = [
        F.max(F.when(F.col("variable") == code, F.col("estimate"))).alias(f"{m}_{key}")
        for m, code in measures.items()
    ]
    return facts.groupBy(F.col("geoid").alias(key)).agg(*aggs)


def allocation_rows(
    spark: SparkSession,
    root: str,
    measures: Mapping[str, str] | None = None,
    year: int = 2021,
    lots_deg: DataFrame | None = None,
) -> DataFrame:
    """Lot x zone rows with ARA and, per measure, block-group and tract allocations.

    Zone sums count a lot once per row it has in that zone.  Lots without a
    zone at a level have no population to share there: their allocation at
    that level is NULL (units or area) or 0, as in the original study, where
    they form one NULL group with no census figure.  Allocations need not add
    up to the zone population.
    """
    measures = measures or {"pop": TOTAL_POPULATION}
    lots = read_layer(spark, root, "tax_lots").select(
        "lot_id", "units_res", "res_area", adjusted_residential_area_expr().cast("double").alias("ara")
    )
    # three branches read the lot x zone rows: materialise them once in the
    # shared checkpoint folder instead of repeating both grid joins
    rows = j = cut_lineage(assign_lots(spark, root, lots_deg).join(lots, "lot_id"))
    for level, prefix in (("block group", "bg"), ("tract", "tract")):
        key = f"{prefix}_geoid"
        zones = rows.where(F.col(key).isNotNull()).groupBy(key)
        zones = zones.agg(F.sum("units_res").alias(f"{prefix}_units"), F.sum("ara").alias(f"{prefix}_ara"))
        j = _attach(j, zones.join(_zone_populations(spark, root, level, key, measures, year), key, "left"), key)
    cols = [F.col(c) for c in ["lot_id", "bg_geoid", "tract_geoid", "units_res", "res_area", "ara"]]
    for m in measures:
        cols.append(_allocate(F.col(f"{m}_bg_geoid"), F.col("bg_units"), F.col("bg_ara")).alias(f"{m}_bg_alloc"))
        cols.append(
            _allocate(F.col(f"{m}_tract_geoid"), F.col("tract_units"), F.col("tract_ara")).alias(
                f"{m}_tract_alloc"
            )
        )
    return j.select(*cols)


def share_among_places(lots: DataFrame, zone: str, place: str, totals: DataFrame, amount: str) -> DataFrame:
    """Zone totals shared among the lots of each zone and added up by place, so that nothing is lost.

    ``lots`` has a row for each lot and zone, with ``units_res``, ``res_area``,
    ``ara`` and the lot's place; ``totals`` has ``zone`` and ``amount``.  Lots
    weigh as in ``allocation_rows``, but a zone's weights are scaled to add up
    to one.  What belongs to no place, and the amount of zones where no lot
    has a weight, is in the row with a NULL place.

    A place's share of a zone needs only sums over its lots there, so lots are
    added up by zone and place before anything else.
    """
    units, area = F.col("units_res") > 0, (F.col("units_res") == 0) & (F.col("res_area") != 0)
    sums = lots.groupBy(zone, place).agg(
        F.sum("units_res").alias("units"),
        F.sum("ara").alias("ara"),
        F.sum(F.when(units, F.col("units_res"))).alias("own_units"),
        F.sum(F.when(area, F.col("ara"))).alias("own_ara"),
    )
    whole = Window.partitionBy(zone)
    part = lambda own, of: F.coalesce(F.try_divide(F.col(own), F.sum(of).over(whole)), F.lit(0.0))
    weighed = sums.withColumn("weight", part("own_units", "units") + part("own_ara", "ara")).where(F.col("weight") > 0)
    shares = weighed.select(zone, place, (F.col("weight") / F.sum("weight").over(whole)).alias("share"))
    met = totals.join(shares, zone, "left")
    return met.groupBy(place).agg(F.sum(F.col(amount) * F.coalesce("share", F.lit(1.0))).alias(amount))


def dasymetric_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Block-group and tract population allocated to tax lots."""
    rows = allocation_rows(spark, root)
    return rows.select(
        "lot_id",
        "bg_geoid",
        "tract_geoid",
        "ara",
        F.col("pop_bg_alloc").alias("bg_alloc"),
        F.col("pop_tract_alloc").alias("tract_alloc"),
    )


def allocation_reconcile(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Tract totals of allocated population beside the census figure."""
    alloc = dasymetric_allocation(spark, root)
    sums = alloc.where(F.col("tract_geoid").isNotNull()).groupBy("tract_geoid").agg(
        TB.total("tract_alloc").cast("double").alias("allocated")
    )
    census = select_facts(
        read_layer(spark, root, "census_facts"), year, "acs5", "tract", [TOTAL_POPULATION]
    ).select(F.col("geoid").alias("tract_geoid"), F.col("estimate").alias("census"))
    return sums.join(census, "tract_geoid")


def residential_flags(bg_alloc: Column, tract_alloc: Column) -> tuple[Column, Column]:
    residential = F.coalesce(bg_alloc > 0, F.lit(False)) | F.coalesce(tract_alloc > 0, F.lit(False))
    non_residential = TB.missing_or_zero("res_area") & TB.missing_or_zero("units_res")
    return residential, non_residential


def split_residential(spark: SparkSession, root: str) -> DataFrame:
    """Allocation rows flagged residential and non-residential (possibly neither)."""
    rows = allocation_rows(spark, root)
    res, nonres = residential_flags(F.col("pop_bg_alloc"), F.col("pop_tract_alloc"))
    return rows.select(
        "lot_id", "bg_geoid", "tract_geoid", res.alias("residential"), nonres.alias("non_residential")
    )


# ---------------------------------------------------------------- flood plain


def flood_layer(spark: SparkSession, root: str) -> DataFrame:
    return read_layer(spark, root, "flood_zones")


def flood_mask_pieces(spark: SparkSession, root: str, tile: float = 5000.0, with_corners: bool = False) -> DataFrame:
    """The flood plain as disjoint pieces in state-plane feet.

    Each flood polygon is read by even-odd fill, part by part; the plain is
    their union.  Vertices are projected to feet first (straight edges), then
    the union is cut per grid tile, so no task ever holds the whole plain.
    """
    floods = SP.reproject(flood_layer(spark, root), C.STATE_PLANE_PA_SOUTH)
    edges = O.explode_edges(floods.select("zone_id", "geom"), F.col("zone_id"), F.lit(0))
    pieces = O.tiled_pieces(edges, tile)
    corners = O.PIECE_SCHEMA.names[2:] if with_corners else []
    out = pieces.select("tx", "ty", *corners, O.piece_area().alias("area_sq_ft"), O.piece_geom().alias("geom"))
    return C.with_crs(out, C.STATE_PLANE_PA_SOUTH)


def flood_mask(
    spark: SparkSession, root: str, tile: float = 5000.0, out_dir: str | None = None
) -> DataFrame:
    """Dissolve the flood polygons into one plain, save it, and report its area."""
    pieces = flood_mask_pieces(spark, root, tile)
    path = output_path(spark, "flood_mask", out_dir, root)
    write_layer(pieces, path)
    saved = spark.read.parquet(path)
    return saved.agg(F.lit(IN_PLAIN).alias("flood_plain"), F.sum("area_sq_ft").alias("area_sq_ft"))


def area_in_piece(geom: str) -> Column:
    """Area that a polygon shares with a trapezoid piece (columns xa, xb, bot_a, bot_b, top_a, top_b).

    Between two edges of a ring the area is the difference of the areas below
    them, so every edge adds the area between the piece's bottom and itself,
    cut off at the piece's top, with the sign of its direction.
    """
    at = lambda a, b, x: F.col(a) + (F.col(b) - F.col(a)) * ((x - F.col("xa")) / (F.col("xb") - F.col("xa")))

    def above_zero(u: Column, v: Column) -> Column:
        """Mean of the positive part of a line from ``u`` to ``v``."""
        high, low = F.greatest(u, v), F.least(u, v)
        return F.when(low >= 0, (u + v) / 2).when(high <= 0, 0.0).otherwise(high * high / (2 * (high - low)))

    def under_edge(e: Column) -> Column:
        x0, x1 = F.greatest(F.least(e["ax"], e["bx"]), F.col("xa")), F.least(F.greatest(e["ax"], e["bx"]), F.col("xb"))
        y = lambda x: e["ay"] + (e["by"] - e["ay"]) * ((x - e["ax"]) / (e["bx"] - e["ax"]))

        def area(q: Column) -> Column:
            over_top = above_zero(q["u"] - q["h0"], q["v"] - q["h1"])
            return (q["x1"] - q["x0"]) * (above_zero(q["u"], q["v"]) - over_top) * F.signum(e["ax"] - e["bx"])

        bottom, top = (lambda x: at("bot_a", "bot_b", x)), (lambda x: at("top_a", "top_b", x))
        ends = {"x0": x0, "x1": x1, "u": y(x0) - bottom(x0), "v": y(x1) - bottom(x1), "h0": top(x0) - bottom(x0), "h1": top(x1) - bottom(x1)}
        return F.when(x1 > x0, G.let(F.struct(*[c.alias(n) for n, c in ends.items()]), area)).otherwise(0.0)

    ring = lambda r: F.abs(F.aggregate(G.ring_edges(r), F.lit(0.0), lambda total, e: total + under_edge(e)))
    holes = lambda p: F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0), lambda total, r: total + ring(r))
    return F.aggregate(F.col(geom)["parts"], F.lit(0.0), lambda total, p: total + ring(p[0]) - holes(p))


def lot_flood_share(spark: SparkSession, root: str, tile: float = 5000.0, out_dir: str | None = None) -> DataFrame:
    """Area of every tax lot, and how much of it lies in the flood plain.

    The plain is cut into disjoint pieces once; a lot's flooded area is the
    sum of what it shares with the pieces near it.
    """
    lots = read_layer(spark, root, "tax_lots").select("lot_id", "geom")
    path = output_path(spark, "flood_plain", out_dir, root)
    write_layer(flood_mask_pieces(spark, root, tile, with_corners=True), path)
    pieces = spark.read.parquet(path).select(*O.PIECE_SCHEMA.names[2:], F.col("geom").alias("piece"))
    flooded = SP.candidate_pairs(lots, pieces, "geom", "piece").groupBy("lot_id").agg(F.sum(area_in_piece("geom")).alias("flooded"))
    area, none = G.area("geom"), F.when(F.col("geom").isNotNull(), 0.0)
    out = lots.select("lot_id", area.alias("lot_sq_ft"), none.alias("none")).join(flooded, "lot_id", "left")
    out = out.withColumn("flooded_sq_ft", F.least("lot_sq_ft", F.coalesce("flooded", "none")))
    return out.select("lot_id", "lot_sq_ft", "flooded_sq_ft", F.try_divide("flooded_sq_ft", "lot_sq_ft").alias("flooded_share"))


def flood_tag(layer: DataFrame, id_col: str, floods: DataFrame) -> DataFrame:
    """``flood_plain`` label per feature: touching any flood polygon or not."""
    return SP.tag_by_mask(
        layer, id_col, floods.select("zone_id", "geom"), "zone_id", IN_PLAIN, NOT_IN_PLAIN, "flood_plain"
    )


def zone_flood_exposure(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Population of zones touching the plain against those that do not."""
    return _zone_exposure(spark, root, {"pop": TOTAL_POPULATION}, year).select(
        "level", "flood_plain", F.col("pop").alias("population")
    )


def _zone_exposure(spark: SparkSession, root: str, measures: Mapping[str, str], year: int) -> DataFrame:
    zones = read_layer(spark, root, "census_zones").where(F.col("level").isin("block group", "tract"))
    tagged = flood_tag(zones.select("geoid", "level", "geom"), "geoid", flood_layer(spark, root))
    facts = read_layer(spark, root, "census_facts").where(
        (F.col("year") == year) & (F.col("survey") == "acs5") & F.col("variable").isin(list(measures.values()))
    ).dropDuplicates(["geoid", "level", "variable"])
    wide = facts.groupBy("geoid", "level").agg(
        *[F.max(F.when(F.col("variable") == code, F.col("estimate"))).alias(m) for m, code in measures.items()]
    )
    j = tagged.select("geoid", "level", "flood_plain").join(wide, ["geoid", "level"], "left")
    return j.groupBy("level", "flood_plain").agg(*[TB.total(m).cast("double").alias(m) for m in measures])


def _lot_exposure(
    rows: DataFrame, spark: SparkSession, root: str, measures, lots_deg: DataFrame | None = None
) -> DataFrame:
    """Allocated population on residential rows per flood label, for every
    measure in one aggregation (a row counts for a measure when it is
    residential under that measure's allocation)."""
    lots = (lots_deg if lots_deg is not None else lots_in_degrees(spark, root)).select("lot_id", "geom")
    tagged = flood_tag(lots, "lot_id", flood_layer(spark, root)).select("lot_id", "flood_plain")
    res = rows.join(tagged, "lot_id", "left")
    aggs = []
    for m in measures:
        is_res, _ = residential_flags(F.col(f"{m}_bg_alloc"), F.col(f"{m}_tract_alloc"))
        aggs.append(F.count_if(is_res).alias(f"{m}_rows"))
        aggs.append(TB.total(F.when(is_res, F.col(f"{m}_bg_alloc"))).cast("double").alias(f"{m}_bg_dasym"))
        aggs.append(TB.total(F.when(is_res, F.col(f"{m}_tract_alloc"))).cast("double").alias(f"{m}_tract_dasym"))
    return res.groupBy("flood_plain").agg(*aggs)


def lot_flood_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Allocated population on residential lots inside and outside the plain."""
    # the zone joins and the flood join read the same projected lots: project every vertex once
    lots_deg = C.with_crs(cut_lineage(lots_in_degrees(spark, root).select("lot_id", "geom")), C.NAD83)
    rows = allocation_rows(spark, root, lots_deg=lots_deg)
    out = _lot_exposure(rows, spark, root, ["pop"], lots_deg)
    return out.where(F.col("pop_rows") > 0).select(
        "flood_plain", F.col("pop_bg_dasym").alias("pop_bg_dasym"), F.col("pop_tract_dasym").alias("pop_tract_dasym")
    )


def _study(spark: SparkSession, root: str, measures: Mapping[str, str], year: int, out_dir, write: bool):
    # the lots in degrees feed two spatial joins and the saved layer: project
    # every vertex once and keep the result in the shared checkpoint folder
    lots = lots_in_degrees(spark, root).select("lot_id", "borough", "address", "geom")
    lots_deg = C.with_crs(cut_lineage(lots), C.NAD83)
    rows = allocation_rows(spark, root, measures, year, lots_deg)
    if write:
        layer, path = rows.join(lots_deg, "lot_id", "left"), output_path(spark, "flood_lots", out_dir, root)
        write_layer(C.with_crs(layer, C.NAD83), path)
        rows = spark.read.parquet(path).select(*rows.columns)
        pieces = flood_mask_pieces(spark, root)
        write_layer(pieces, output_path(spark, "flood_mask", out_dir, root))
    zone = _zone_exposure(spark, root, measures, year)
    zone_wide = zone.groupBy("flood_plain").agg(
        *[
            F.max(F.when(F.col("level") == lvl, F.col(m))).alias(f"{m}_{tag}")
            for m in measures
            for lvl, tag in (("block group", "zbg"), ("tract", "ztract"))
        ]
    )
    lot = _lot_exposure(rows, spark, root, list(measures), lots_deg)
    joined = lot.join(zone_wide, "flood_plain", "left")
    out = None
    for m in measures:
        one = joined.where(F.col(f"{m}_rows") > 0).select(
            F.lit(m).alias("measure"),
            "flood_plain",
            F.col(f"{m}_bg_dasym").alias("flood_pop_bg_dasym"),
            F.col(f"{m}_tract_dasym").alias("flood_pop_tract_dasym"),
            F.col(f"{m}_ztract").alias("flood_pop_tract"),
            F.col(f"{m}_zbg").alias("flood_pop_bg"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def flood_exposure(spark: SparkSession, root: str, year: int = 2021, out_dir: str | None = None) -> DataFrame:
    """The full flood study for total population: four estimates per label.

    Saves the flood mask and the lot layer with zone ids and allocations.
    """
    out = _study(spark, root, {"pop": TOTAL_POPULATION}, year, out_dir, write=True)
    return out.drop("measure")


def flood_exposure_groups(
    spark: SparkSession, root: str, measures: Mapping[str, str] | None = None, year: int = 2021
) -> DataFrame:
    """The flood study for several populations in one pass over the lots."""
    return _study(spark, root, measures or POPULATION_GROUPS, year, None, write=False)


def lots_outside_flood(spark: SparkSession, root: str) -> DataFrame:
    """Tax lots (with a shape) that touch no flood polygon."""
    lots = lots_in_degrees(spark, root).select("lot_id", "geom")
    floods = flood_layer(spark, root).select("zone_id", "geom")
    return SP.spatial_exclude(lots, "lot_id", floods, "zone_id").select("lot_id")


# ---------------------------------------------------------------- validity


def validity_report(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every neighbourhood and flood polygon, with the first broken rule."""
    hoods = read_layer(spark, root, "neighborhoods").select(
        F.lit("neighborhoods").alias("layer"), F.col("hood_id").alias("feature_id"), "geom"
    )
    floods = read_layer(spark, root, "flood_zones").select(
        F.lit("flood_zones").alias("layer"), F.col("zone_id").alias("feature_id"), "geom"
    )
    both = hoods.unionByName(floods)
    reason = validity_reason("geom")
    return both.select("layer", "feature_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


def repair_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Every neighbourhood polygon made valid (even-odd fill), with its area."""
    hoods = read_layer(spark, root, "neighborhoods")
    fixed = repair(hoods.select("hood_id", "name", "geom"), "hood_id")
    return fixed.select("hood_id", "name", "geom", F.col("area").alias("area_sq_ft"))

"""Bike-share ridership: station lists, trip counts, rankings and flows.

Only the trip feed is large.  Every job reduces trips to one row per station
(or station pair, station-day, station-hour) with partial aggregation before
any join with stations or neighbourhoods, so the spatial work runs on a table
whose size is bounded by the station list, not by the feed.

A trip is identified by ``trip_id``; the feed re-sends some rows verbatim, so
``dropDuplicates(["trip_id"])`` keeps exactly one copy of each trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import geom as G
from ..functions import scalar as S
from ..operators import spatial as SP
from ..operators import tables as TB
from ..sources.geojson import export_features, parse_features
from ..sources.layers import write_layer
from ..storage import output_path, read_table

STATION_COLUMNS = ["station_id", "station_name", "go_live_date", "status", "lon", "lat"]

# ---------------------------------------------------------------- building blocks


def clean_stations(raw: DataFrame) -> DataFrame:
    """Non-blank station rows, one per station id, with parsed dates and a point.

    Blank rows (every column NULL) are dropped; repeated rows of one station
    are copies and collapse to one; rows without an id are kept as they are.
    Names lose outer white space only.
    """
    nonblank = raw.dropna(how="all", subset=STATION_COLUMNS)
    with_id = nonblank.where(F.col("station_id").isNotNull()).dropDuplicates(["station_id"])
    without_id = nonblank.where(F.col("station_id").isNull())
    st = with_id.unionByName(without_id)
    date = S.parse_mdy("go_live_date")
    out = st.select(
        "station_id",
        F.trim(F.col("station_name")).alias("station_name"),
        date.alias("go_live_date"),
        F.year(date).alias("go_live_year"),
        "status",
        "lon",
        "lat",
        G.point("lon", "lat").alias("geom"),
    )
    return C.with_crs(out, C.WGS84)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id (re-sent rows are verbatim copies)."""
    return trips.dropDuplicates(["trip_id"])


def normalize_bike_type(col="bike_type"):
    return F.lower(F.trim(F.col(col)))


def station_activity(trips: DataFrame) -> DataFrame:
    """(station_id, starts, ends) over distinct trips, in one aggregation.

    Each trip becomes a start event and an end event; NULL stations are
    skipped.  Starts and ends are 0 where a station has none of that kind.
    """
    t = distinct_trips(trips.select("trip_id", "start_station", "end_station"))
    ev = t.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("ev")
    ).select("ev.*")
    return (
        ev.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.sum("s").cast("long").alias("starts"), F.sum("e").cast("long").alias("ends"))
    )


def station_counts(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(starts, ends) per station over distinct trips; NULL stations are skipped
    and stations with none of a kind have no row in that table."""
    act = station_activity(trips)
    starts = act.where(F.col("starts") > 0).select("station_id", "starts")
    ends = act.where(F.col("ends") > 0).select("station_id", "ends")
    return starts, ends


def throughput(trips: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Ends plus starts per station, arrival first.

    One row per station that ends a trip; ``starts`` is NULL when it starts
    none, and then so is ``total``.  A station that only starts trips has no
    row.  With ``fill_zero`` every station has a row, and missing counts are 0.
    """
    if fill_zero:
        return station_activity(trips).select("station_id", "ends", "starts", (F.col("ends") + F.col("starts")).alias("total"))
    act = station_activity(trips).where(F.col("ends") > 0)
    starts = F.when(F.col("starts") > 0, F.col("starts"))
    return act.select("station_id", "ends", starts.alias("starts"), (F.col("ends") + starts).alias("total"))


def stations_in_feet(stations: DataFrame) -> DataFrame:
    """Station points taken from degrees to state-plane feet (x, y)."""
    x, y = C.lcc_forward(F.col("lon"), F.col("lat"))
    return stations.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumns(
        {"x": x, "y": y}
    )


def neighborhood_layer(spark: SparkSession, root: str) -> DataFrame:
    return C.with_crs(read_table(spark, root, "neighborhoods"), C.STATE_PLANE_PA_SOUTH)


def station_hoods(stations: DataFrame, hoods: DataFrame) -> DataFrame:
    """(station_id, hood_id): the neighbourhood whose repaired polygon strictly
    contains the projected station point; NULL when none does."""
    pts = stations_in_feet(stations.where(F.col("station_id").isNotNull()))
    return SP.tag_points(
        pts.select("station_id", "x", "y"), "station_id", "x", "y", hoods, "hood_id"
    ).select("station_id", "hood_id")


# ---------------------------------------------------------------- jobs


def ingest_station_list(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw station export and save it; returns the saved table."""
    st = clean_stations(read_table(spark, root, "bike_stations"))
    path = output_path(spark, "stations", out_dir, root)
    write_layer(st, path)
    return spark.read.parquet(path)


TRIP_COLUMNS = [
    "trip_id",
    "duration",
    "start_time",
    "end_time",
    "start_station",
    "end_station",
    "bike_id",
    "plan_duration",
    "trip_route_category",
    "passholder_type",
    "bike_type",
    "logged_at",
]


def invalid_reason():
    """Why a trip cannot be used, or NULL for a valid trip (first rule wins)."""
    return (
        F.when(F.col("duration") <= 0, F.lit("non-positive duration"))
        .when(F.col("end_time").isNull(), F.lit("missing end time"))
        .when(F.col("end_time") < F.col("start_time"), F.lit("ends before it starts"))
        .when(F.col("end_station").isNull(), F.lit("missing end station"))
    )


def ingest_trips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the trip feed once per trip into a table partitioned by start date.

    Re-sent copies collapse to one row; invalid trips go to a quarantine table
    with a reason.  Both writes replace only the date partitions present in
    this load, so re-running the job, or finishing one that stopped part way,
    leaves the same tables.
    """
    trips = distinct_trips(read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS))
    staged = trips.withColumns(
        {
            "bike_type": normalize_bike_type(),
            "start_date": S.utc_date("start_time"),
            "reason": invalid_reason(),
        }
    )
    good_path = output_path(spark, "trips", out_dir, root)
    bad_path = output_path(spark, "trips_quarantine", out_dir, root)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").partitionBy(
        "start_date"
    ).option("partitionOverwriteMode", "dynamic").parquet(good_path)
    staged.where(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy(
        "start_date"
    ).option("partitionOverwriteMode", "dynamic").parquet(bad_path)
    back = spark.read.parquet(good_path)
    return back.select(*TRIP_COLUMNS, F.col("start_date").cast("date").alias("start_date"))


def station_rankings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` stations by trips started and by trips ended."""
    starts, ends = station_counts(read_table(spark, root, "bike_trips"))
    both = starts.select("station_id", F.lit("starts").alias("measure"), F.col("starts").alias("trips"))
    both = both.unionByName(
        ends.select("station_id", F.lit("ends").alias("measure"), F.col("ends").alias("trips"))
    )
    ranked = TB.top_and_bottom(both, "trips", "station_id", k, partition=["measure"])
    return ranked.select("measure", "side", "rank", "station_id", "trips")


def station_mean_durations(trips: DataFrame) -> DataFrame:
    t = distinct_trips(trips.select("trip_id", "start_station", "duration"))
    return t.groupBy(F.col("start_station").alias("station_id")).agg(
        F.avg("duration").alias("mean_duration"), F.count(F.lit(1)).alias("trips")
    )


def station_durations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Stations whose trips run longest (top) and shortest (bottom) on average."""
    means = station_mean_durations(read_table(spark, root, "bike_trips")).where(
        F.col("station_id").isNotNull()
    )
    ranked = TB.top_and_bottom(means, "mean_duration", "station_id", k)
    return ranked.select("side", "rank", "station_id", "mean_duration", "trips")


DURATION_BREAKS = [20.0, 30.0]  # minutes; bins are closed on the right
DURATION_LABELS = ["short", "medium", "long"]


def station_duration_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every listed station classed short, medium or long by mean trip duration."""
    raw = read_table(spark, root, "bike_stations")
    st = raw.where(F.col("station_id").isNotNull()).dropDuplicates(["station_id"])
    means = station_mean_durations(read_table(spark, root, "bike_trips"))
    j = st.join(means, "station_id", "left")
    out = j.select(
        "station_id",
        "station_name",
        "mean_duration",
        S.classify("mean_duration", DURATION_BREAKS, DURATION_LABELS).alias("duration_class"),
        G.point("lon", "lat").alias("geom"),
    )
    return C.with_crs(out, C.WGS84)


def station_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Trips ended plus trips started per station, arrival first."""
    return throughput(read_table(spark, root, "bike_trips"))


def cohort_leaders(spark: SparkSession, root: str, skip_missing: bool = False) -> DataFrame:
    """Busiest station of each go-live year by throughput; ties all appear.

    A station of the year without a total hides the whole year unless
    ``skip_missing`` is set.
    """
    st = clean_stations(read_table(spark, root, "bike_stations")).where(
        F.col("go_live_date").isNotNull()
    )
    thr = throughput(read_table(spark, root, "bike_trips")).select("station_id", "total")
    j = st.select("station_id", "station_name", "go_live_year").join(thr, "station_id", "left")
    leaders = TB.group_leaders(j, ["go_live_year"], "total", skip_missing=skip_missing)
    return leaders.select(
        F.col("go_live_year").cast("int"), "station_id", "station_name", F.col("total").cast("long")
    )


def neighborhood_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Trips, stations and trips per station for each neighbourhood.

    Stations need both coordinates and a throughput total; each is projected
    to state-plane feet and placed in the neighbourhood whose repaired polygon
    strictly contains it.  Stations in no neighbourhood form one row with NULL
    id and name.
    """
    st = clean_stations(read_table(spark, root, "bike_stations"))
    thr = throughput(read_table(spark, root, "bike_trips")).select("station_id", "total")
    rated = st.join(thr, "station_id").where(F.col("total").isNotNull())
    hoods = neighborhood_layer(spark, root)
    placed = station_hoods(st.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), hoods)
    tagged = rated.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "station_id", "total"
    ).join(placed, "station_id", "left")
    per_hood = tagged.groupBy("hood_id").agg(
        F.sum("total").alias("trips"), F.count(F.lit(1)).alias("stations")
    )
    named = per_hood.join(hoods.select("hood_id", "name"), "hood_id", "left")
    return named.select(
        "hood_id",
        "name",
        F.col("trips").cast("long"),
        "stations",
        (F.col("trips") / F.col("stations")).alias("trips_per_station"),
    )


def station_activity_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Station layer with trips started and ended, saved for mapping."""
    raw = read_table(spark, root, "bike_stations")
    st = raw.where(F.col("station_id").isNotNull()).dropDuplicates(["station_id"])
    act = station_activity(read_table(spark, root, "bike_trips"))
    j = st.join(act, "station_id", "left")
    layer = C.with_crs(
        j.select(
            "station_id",
            "station_name",
            F.coalesce("starts", F.lit(0)).alias("starts"),
            F.coalesce("ends", F.lit(0)).alias("ends"),
            G.point("lon", "lat").alias("geom"),
        ),
        C.WGS84,
    )
    path = output_path(spark, "station_activity", out_dir, root)
    write_layer(layer, path)
    return spark.read.parquet(path)


def neighborhood_od_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips between origin and destination neighbourhoods (NULL = none).

    Trips are first reduced to station pairs, so the neighbourhood lookup
    joins a table bounded by the station list squared, not the trip feed.
    """
    t = distinct_trips(
        read_table(spark, root, "bike_trips").select("trip_id", "start_station", "end_station")
    ).where(F.col("end_station").isNotNull())
    pairs = t.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips"))
    st = clean_stations(read_table(spark, root, "bike_stations"))
    sh = station_hoods(st, neighborhood_layer(spark, root))
    o = sh.select(F.col("station_id").alias("start_station"), F.col("hood_id").alias("origin_hood_id"))
    d = sh.select(F.col("station_id").alias("end_station"), F.col("hood_id").alias("dest_hood_id"))
    j = pairs.join(o, "start_station", "left").join(d, "end_station", "left")
    return j.groupBy("origin_hood_id", "dest_hood_id").agg(F.sum("trips").cast("long").alias("trips"))


def station_cohort_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stations by go-live year, as one multipoint each, with the trips of the year's stations.

    A station without a throughput total hides the trips of its year.
    """
    st = clean_stations(read_table(spark, root, "bike_stations")).where("station_id is not null and go_live_year is not null")
    met = st.join(throughput(read_table(spark, root, "bike_trips")).select("station_id", "total"), "station_id", "left")
    years = met.groupBy("go_live_year").agg(
        F.count("*").alias("stations"), TB.total("total", skip_missing=False).alias("trips"), G.united_points("lon", "lat").alias("geom")
    )
    path = output_path(spark, "station_cohorts", out_dir, root)
    write_layer(C.with_crs(years, C.WGS84), path)
    return spark.read.parquet(path)


def station_flow_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Trips each way between two stations, as straight lines exported to GeoJSON and loaded from there."""
    trips = distinct_trips(read_table(spark, root, "bike_trips").select("trip_id", "start_station", "end_station"))
    a, b = F.least("start_station", "end_station"), F.greatest("start_station", "end_station")
    forth = F.col("start_station") < F.col("end_station")
    pairs = trips.where("start_station != end_station").groupBy(a.alias("station_a"), b.alias("station_b"))
    pairs = pairs.agg(F.count_if(forth).alias("a_to_b"), F.count_if(~forth).alias("b_to_a"))
    st = clean_stations(read_table(spark, root, "bike_stations")).dropna(subset=["station_id", "lon", "lat"])
    for end in "ab":
        pairs = pairs.join(st.select(F.col("station_id").alias(f"station_{end}"), F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias(end)), f"station_{end}")
    lines = pairs.withColumn("geom", G.rebuild(F.lit("linestring"), F.array(F.array(F.array("a", "b")))))
    properties = pairs.select("station_a", "station_b", "a_to_b", "b_to_a").schema
    path = output_path(spark, "station_flow_lines", out_dir, root)
    export_features(C.with_crs(lines, C.WGS84), properties.names).write.mode("overwrite").text(path)
    return parse_features(spark.read.text(path), "value", properties)


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Trips that start at another station than the bike's previous trip ended at."""
    trips = distinct_trips(read_table(spark, root, "bike_trips")).where(F.col("bike_id").isNotNull())
    before = Window.partitionBy("bike_id").orderBy("start_time", "trip_id")
    moved = trips.select(
        "trip_id",
        "bike_id",
        F.lag("end_station").over(before).alias("from_station"),
        F.col("start_station").alias("to_station"),
        F.lag("end_time").over(before).alias("parked_at"),
        F.col("start_time").alias("taken_at"),
    )
    return moved.where("from_station != to_station")


def station_stock_needs(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and docks each station needs on each UTC day so that it never runs empty or full.

    The running stock takes in all departures and arrivals of an instant at
    once (a range frame), so only the stock after all of them counts.
    """
    trips = distinct_trips(read_table(spark, root, "bike_trips").select("trip_id", "start_station", "start_time", "end_station", "end_time"))
    event = lambda station, at, bikes: F.struct(F.col(station).alias("station_id"), F.col(at).alias("at"), F.lit(bikes).alias("bikes"))
    events = trips.select(F.inline(F.array(event("start_station", "start_time", -1), event("end_station", "end_time", 1))))
    events = events.dropna(subset=["station_id", "at"]).withColumn("day", S.utc_date("at"))
    instants = Window.partitionBy("station_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stock = F.sum("bikes").over(instants)
    days = events.withColumn("stock", stock).groupBy("station_id", "day").agg(F.min("stock").alias("low"), F.max("stock").alias("high"))
    needed = F.greatest(-F.col("low"), F.lit(0))
    return days.select("station_id", "day", needed.alias("bikes_needed"), (needed + F.greatest("high", F.lit(0))).alias("docks_needed"))


def station_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net inflow per station and UTC day.

    Departures and arrivals are unioned as events and counted in one
    aggregation (one shuffle, partial counts map-side).
    """
    t = distinct_trips(
        read_table(spark, root, "bike_trips").select(
            "trip_id", "start_station", "start_time", "end_station", "end_time"
        )
    )
    dep = t.select(
        F.col("start_station").alias("station_id"),
        S.utc_date("start_time").alias("day"),
        F.lit(1).alias("d"),
        F.lit(0).alias("a"),
    ).where(F.col("station_id").isNotNull())
    arr = t.where(F.col("end_station").isNotNull() & F.col("end_time").isNotNull()).select(
        F.col("end_station").alias("station_id"),
        S.utc_date("end_time").alias("day"),
        F.lit(0).alias("d"),
        F.lit(1).alias("a"),
    )
    g = dep.unionByName(arr).groupBy("station_id", "day").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
    )
    return g.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_distinct_bikes_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct bikes leaving each station per UTC day (HyperLogLog++).

    Sketches merge map-side, so re-sent rows and hot stations cost nothing
    extra; no trip-level de-duplication is needed.
    """
    t = read_table(spark, root, "bike_trips").select("start_station", "start_time", "bike_id")
    return t.groupBy(
        F.col("start_station").alias("station_id"), S.utc_date("start_time").alias("day")
    ).agg(F.approx_count_distinct("bike_id", rsd).alias("bikes"))


def station_duration_quantiles_approx(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile duration per start station.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, with
    rank error about ``1 / accuracy`` of the group size.
    """
    t = distinct_trips(read_table(spark, root, "bike_trips").select("trip_id", "start_station", "duration"))
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    g = t.groupBy(F.col("start_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return g.select(
        "station_id", "trips", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def trip_duration_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median trip duration by bike type and pass type.

    Spark's exact ``median`` keeps a value -> count map per group, so memory
    grows with distinct durations, not with trips.
    """
    t = distinct_trips(
        read_table(spark, root, "bike_trips").select("trip_id", "bike_type", "passholder_type", "duration")
    )
    return t.groupBy(normalize_bike_type().alias("bike_type"), "passholder_type").agg(
        F.count(F.lit(1)).alias("trips"), F.median("duration").cast("double").alias("median_duration")
    )


def trips_per_capita_by_tract(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Trips started per 1,000 residents of each census tract."""
    t = distinct_trips(read_table(spark, root, "bike_trips").select("trip_id", "start_station"))
    per_station = t.groupBy(F.col("start_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    st = clean_stations(read_table(spark, root, "bike_stations")).where(
        F.col("station_id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    zones = read_table(spark, root, "census_zones")
    tracts = zones.where(F.col("level") == "tract")
    pairs = SP.point_zone_pairs(st, "station_id", "lon", "lat", tracts, "geoid")
    per_tract = (
        per_station.join(pairs, "station_id")
        .groupBy("geoid")
        .agg(F.sum("trips").alias("trips"))
    )
    facts = read_table(spark, root, "census_facts")
    pop = facts.where(
        (F.col("year") == year)
        & (F.col("survey") == "acs5")
        & (F.col("level") == "tract")
        & (F.col("variable") == "B03002_001")
    ).select("geoid", F.col("estimate").alias("residents")).dropDuplicates(["geoid"])
    out = tracts.select("geoid").join(per_tract, "geoid", "left").join(pop, "geoid", "left")
    return out.select(
        "geoid",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        "residents",
        S.rate(F.coalesce(F.col("trips"), F.lit(0)), "residents", 1000.0).alias("rate"),
    )


def station_pagerank(
    spark: SparkSession,
    root: str,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of stations over the weighted trip graph, by power iteration.

    Edges are trip counts per station pair (the one pass over the trips).  A
    station without out-trips spreads its rank evenly over all stations, and
    teleport is uniform too; for that case the ranks are the solution of
    ``x = (1 - d) / N + d * x P`` (P without rows for those stations) scaled
    to sum 1, so a step needs no global total: it is one join and one
    aggregation over the edges, written to the shared checkpoint folder (one
    job, and a lost executor replays only that step).  Every ``check_every``
    steps one small aggregate gives the largest relative change of the step;
    iteration stops below ``tol``, when the remaining error is below
    ``tol * d / (1 - d)``.
    """
    from ..storage import cut_lineage, ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    t = distinct_trips(
        read_table(spark, root, "bike_trips").select("trip_id", "start_station", "end_station")
    ).where(F.col("end_station").isNotNull() & F.col("start_station").isNotNull())
    w = t.groupBy(F.col("start_station").alias("src"), F.col("end_station").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    out_w = w.groupBy("src").agg(F.sum("w").alias("out"))
    edges = (
        w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    )
    nodes = (
        w.select(F.col("src").alias("station_id")).union(w.select(F.col("dst").alias("station_id"))).distinct()
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("rank"))
    x = nodes.select("station_id", F.lit(1.0 / n).alias("x"))
    step = 0
    while True:
        step += 1
        contrib = (
            edges.join(x.select(F.col("station_id").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("station_id"))
            .agg(F.sum(F.col("p") * F.col("x")).alias("c"))
        )
        new = nodes.join(contrib, "station_id", "left").select(
            "station_id",
            (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"),
        )
        if step % check_every:
            x = cut_lineage(new)
            continue
        block = cut_lineage(new.join(x.withColumnRenamed("x", "old"), "station_id"))
        change = block.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        x = block.drop("old")
        if change is None or change < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("station_id", (F.col("x") / F.lit(total)).alias("rank"))


def reproject_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station points taken from degrees to state-plane feet."""
    st = clean_stations(read_table(spark, root, "bike_stations"))
    return stations_in_feet(st).select("station_id", "x", "y")


def export_neighborhoods_geojson(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Neighbourhoods as line-delimited GeoJSON features, written one per line."""
    from ..sources.geojson import export_features

    hoods = neighborhood_layer(spark, root)
    path = output_path(spark, "neighborhoods_geojson", out_dir, root)
    feats = export_features(hoods, ["hood_id", "name"], id_col="hood_id")
    feats.select("feature").write.mode("overwrite").text(path)
    return feats.select("hood_id", "feature")


HOURS_PER_WEEK = 168


def hourly_departures(trips: DataFrame) -> DataFrame:
    """(station_id, hour, departures) with ``hour`` in whole UTC hours since the epoch."""
    t = distinct_trips(trips.select("trip_id", "start_station", "start_time")).where(
        F.col("start_station").isNotNull()
    )
    hour = F.floor(F.unix_seconds("start_time") / 3600).cast("long")
    return t.groupBy(F.col("start_station").alias("station_id"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def seasonal_forecast(
    departures: DataFrame, first_hour: int, last_hour: int, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forecast departures per station for the ``horizon_hours`` after
    ``last_hour`` as the mean count of the same hour of the week over the
    history ``first_hour``..``last_hour`` (hours without trips count as 0)."""
    hist = departures.where((F.col("hour") >= first_hour) & (F.col("hour") <= last_hour))
    slot = F.col("hour") % HOURS_PER_WEEK
    sums = hist.groupBy("station_id", slot.alias("slot")).agg(F.sum("departures").alias("n"))
    # how often each hour of the week occurs in the history window
    occurrences = (
        F.floor((F.lit(last_hour) - F.col("slot")) / HOURS_PER_WEEK)
        - F.floor((F.lit(first_hour) - 1 - F.col("slot")) / HOURS_PER_WEEK)
    )
    means = sums.select("station_id", "slot", (F.col("n") / occurrences).alias("mean"))
    stations = hist.select("station_id").distinct()
    target = stations.select(
        "station_id", F.explode(F.sequence(F.lit(last_hour + 1), F.lit(last_hour + horizon_hours))).alias("hour")
    ).withColumn("slot", F.col("hour") % HOURS_PER_WEEK)
    out = target.join(means, ["station_id", "slot"], "left")
    return out.select(
        "station_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("expected_departures"),
    )


def station_demand_forecast(
    spark: SparkSession, root: str, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Expected departures per station for each hour of the week after the feed ends.

    A seasonal mean: for every station and hour of the week, the average
    number of departures in that hour over the weeks of history.  The history
    window is read from the feed (two scalars); everything else is one
    aggregation and one join.
    """
    dep = hourly_departures(read_table(spark, root, "bike_trips")).persist()
    span = dep.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return seasonal_forecast(dep, 0, -1, horizon_hours)
    return seasonal_forecast(dep, int(span[0]), int(span[1]), horizon_hours)

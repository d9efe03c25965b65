"""Census tables: wide and long extracts, indicators, rates and extracts.

Census facts arrive in long form (one row per zone, variable, year and
survey).  Wide tables are built with one conditional aggregation per output
column, a single shuffle on the zone id, and joined to the zone boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import scalar as S
from ..sources.layers import write_layer, write_table_csv
from ..storage import output_path, read_table

# Total population, and the race and ethnicity counts the flood study uses.
TOTAL_POPULATION = "B03002_001"
BLACK_NON_HISPANIC = "B03002_004"
HISPANIC = "B03002_012"
COUNTY_POPULATION = "B01003_001"
TRANSIT_COMMUTERS = "B08301_010"

# The 48 contiguous states (Alaska, Hawaii and the District of Columbia are not among them).
CONTIGUOUS_STATES = [
    "Alabama", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "Florida", "Georgia", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi",
    "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico",
    "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania",
    "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]


def select_facts(
    facts: DataFrame,
    year: int,
    survey: str,
    level: str,
    variables: Sequence[str] | None = None,
    state: str | None = None,
) -> DataFrame:
    """Facts of one vintage and level; one row per (geoid, variable)."""
    cond = (F.col("year") == year) & (F.col("survey") == survey) & (F.col("level") == level)
    if variables is not None:
        cond = cond & F.col("variable").isin([v[:-1] if v.endswith("E") else v for v in variables])
    if state is not None:
        cond = cond & F.col("geoid").startswith(state)
    return facts.where(cond).dropDuplicates(["geoid", "variable"])


def pivot_wide(facts: DataFrame, aliases: Mapping[str, str], with_moe: bool = True) -> DataFrame:
    """One row per geoid with ``<alias>E`` (and ``<alias>M``) per variable."""
    aggs = []
    for alias, code in aliases.items():
        hit = F.col("variable") == code.removesuffix("E")
        aggs.append(F.max(F.when(hit, F.col("estimate"))).alias(f"{alias}E"))
        if with_moe:
            aggs.append(F.max(F.when(hit, F.col("moe"))).alias(f"{alias}M"))
    return facts.groupBy("geoid").agg(*aggs)


def zones_at(spark: SparkSession, root: str, level: str) -> DataFrame:
    z = read_table(spark, root, "census_zones").where(F.col("level") == level)
    return C.with_crs(z, C.NAD83)


def wide_table(
    spark: SparkSession,
    root: str,
    level: str,
    aliases: Mapping[str, str],
    year: int,
    survey: str = "acs5",
) -> DataFrame:
    """Zones of a level with estimate and margin columns per aliased variable."""
    facts = select_facts(read_table(spark, root, "census_facts"), year, survey, level, list(aliases.values()))
    wide = pivot_wide(facts, aliases)
    zones = zones_at(spark, root, level)
    cols = [c for a in aliases for c in (f"{a}E", f"{a}M")]
    return zones.join(wide, "geoid", "left").select("geoid", "name", *cols, "geom")


def census_wide(spark: SparkSession, root: str) -> DataFrame:
    """Tract populations (total, Black non-Hispanic, Hispanic) with boundaries."""
    aliases = {"tot_pop": TOTAL_POPULATION, "black_nh": BLACK_NON_HISPANIC, "hispanic": HISPANIC}
    return wide_table(spark, root, "tract", aliases, 2021)


def census_long(
    spark: SparkSession,
    root: str,
    level: str = "county",
    year: int = 2022,
    survey: str = "acs5",
    state: str = "12",
    variables: Sequence[str] = (COUNTY_POPULATION, TRANSIT_COMMUTERS + "E"),
) -> DataFrame:
    """Facts for given variables of one state, in long form."""
    f = select_facts(read_table(spark, root, "census_facts"), year, survey, level, list(variables), state)
    return f.select("geoid", "name", "variable", "estimate", "moe")


def variable_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Variables available per year, survey and level, with coverage counts."""
    f = read_table(spark, root, "census_facts").dropDuplicates(["year", "survey", "geoid", "variable"])
    return f.groupBy("year", "survey", "level", "variable").agg(
        F.countDistinct("geoid").alias("zones"), F.count("estimate").alias("estimates")
    )


def tract_indicators(spark: SparkSession, root: str, year: int = 2021, out_dir: str | None = None) -> DataFrame:
    """Transit, renter and cycling shares per tract, saved as a layer.

    The transit share divides transit commuters by total population, as the
    original study does.
    """
    aliases = {
        "pop": TOTAL_POPULATION,
        "transit": TRANSIT_COMMUTERS,
        "occupied": "B25003_001",
        "renters": "B25003_003",
        "commuters": "B08301_001",
        "bikers": "B08301_018",
    }
    facts = select_facts(read_table(spark, root, "census_facts"), year, "acs5", "tract", list(aliases.values()))
    wide = pivot_wide(facts, aliases, with_moe=False)
    zones = zones_at(spark, root, "tract")
    layer = zones.join(wide, "geoid", "left").select(
        "geoid",
        "name",
        S.rate("transitE", "popE").alias("transit_prop"),
        S.rate("rentersE", "occupiedE").alias("renter_prop"),
        S.rate("bikersE", "commutersE").alias("bike_prop"),
        "geom",
    )
    path = output_path(spark, "tract_indicators", out_dir, root)
    write_layer(layer, path, mode="overwrite")
    return spark.read.parquet(path)


def person_counts(
    persons: DataFrame, condition: Column, name: str
) -> DataFrame:
    """Persons matching ``condition`` per five-digit county code, each person once."""
    p = persons.where(condition).dropDuplicates(["st_case", "per_no"])
    return p.groupBy(S.geoid("state", "county").alias("geoid")).agg(F.count(F.lit(1)).alias(name))


def county_fatality_rates(
    spark: SparkSession, root: str, year: int = 2022, out_dir: str | None = None
) -> DataFrame:
    """Traffic deaths per 1,000 residents for every county with a population
    figure; deaths are counted only in the 48 contiguous states."""
    persons = read_table(spark, root, "crash_persons")
    deaths = person_counts(
        persons, (F.col("inj_sev") == 4) & F.col("statename").isin(CONTIGUOUS_STATES), "deaths"
    )
    pop = select_facts(read_table(spark, root, "census_facts"), year, "acs5", "county", [COUNTY_POPULATION])
    out = pop.select("geoid", "estimate").join(deaths, "geoid", "left").select(
        "geoid", "estimate", "deaths", S.rate("deaths", "estimate", 1000.0).alias("rate")
    )
    path = output_path(spark, "county_fatality_rates", out_dir, root)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def state_pedestrian_rates(
    spark: SparkSession,
    root: str,
    state_name: str = "Florida",
    state_code: str = "12",
    person_type: int = 5,
    variable: str = TRANSIT_COMMUTERS,
    year: int = 2022,
) -> DataFrame:
    """Crash victims of one person type per 1,000 of a county denominator."""
    persons = read_table(spark, root, "crash_persons")
    victims = person_counts(
        persons, (F.col("per_typ") == person_type) & (F.col("statename") == state_name), "victims"
    )
    den = select_facts(read_table(spark, root, "census_facts"), year, "acs5", "county", [variable], state_code)
    return den.select("geoid", "estimate").join(victims, "geoid", "left").select(
        "geoid", "estimate", "victims", S.rate("victims", "estimate", 1000.0).alias("rate")
    )


def regional_extract(
    spark: SparkSession, root: str, state: str = "42", out_dir: str | None = None
) -> DataFrame:
    """One state's census facts, saved as CSV with a header and NA for nulls."""
    f = read_table(spark, root, "census_facts").where(F.col("geoid").startswith(state))
    path = output_path(spark, f"regional_extract_{state}", out_dir, root)
    write_table_csv(f, path)
    return f

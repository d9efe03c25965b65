"""Colleges by financial risk: whom they serve and what their students earn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as C
from ..functions import scalar as S
from ..operators import spatial as SP
from ..operators import tables as TB
from ..storage import read_table

STATES = ("Texas", "Michigan", "Illinois")
HIGH_STATE_SHARE = 0.65


def school_states(schools: DataFrame, states: DataFrame) -> DataFrame:
    """(unit_id, state): the state that strictly contains each school."""
    x, y = C.laea_forward(F.col("lon"), F.col("lat"))
    points = schools.dropna(subset=["lon", "lat"]).select("unit_id", x.alias("x"), y.alias("y"))
    return SP.point_zone_pairs(points, "unit_id", "x", "y", states, "state")


def school_risk_profile(
    spark: SparkSession, root: str, states: Sequence[str] = STATES, skip_missing: bool = False
) -> DataFrame:
    """Median low-income share and earnings of colleges by risk category, overall and in some states.

    ``state`` is NULL in the overall rows, which also count schools that lie
    in no state.  ``state_schools`` counts the schools with at least 65% of
    their students from their own state.  A median is NULL when a school of
    the group lacks the figure, unless ``skip_missing`` is set.
    """
    schools, stats = read_table(spark, root, "schools"), read_table(spark, root, "school_stats")
    placed = school_states(schools, read_table(spark, root, "us_states")).where(TB.in_list("state", list(states)))
    rated = schools.select("unit_id").join(stats, "unit_id").select(
        "unit_id",
        "risk_category",
        "med_earn",
        S.rate("low_inc_ug", "total_ug").alias("low_income"),
        S.flag(F.col("state_pop") >= HIGH_STATE_SHARE, 1, 0).alias("own_state"),
    )
    both = rated.withColumn("state", F.lit(None).cast("string")).unionByName(rated.join(placed, "unit_id"))
    return both.groupBy("state", "risk_category").agg(
        F.count("*").alias("schools"),
        TB.total("own_state").alias("state_schools"),
        TB.exact_median("low_income", skip_missing).alias("low_income_share"),
        TB.exact_median("med_earn", skip_missing).alias("median_earnings"),
    )

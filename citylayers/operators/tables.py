"""Table operators with R-style missing-value rules, as DataFrame -> DataFrame.

Where Spark's built-in call already has the wanted semantics it is used
directly by the analyses; these functions exist where the rule differs:
missing keys that match, sums that are missing when any input is, ties kept
by a max filter, first rows picked by an explicit order, top and bottom k with
deterministic tie breaks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- projection


def pick(df: DataFrame, *selectors) -> DataFrame:
    """Select columns by name, ``"a:b"`` range, 0-based position, ``"prefix*"``
    or ``{"new": "old"}`` renames; the order of selectors is kept."""
    cols = df.columns
    out: list[Column] = []
    for s in selectors:
        if isinstance(s, int):
            out.append(F.col(cols[s]))
        elif isinstance(s, Mapping):
            out += [F.col(old).alias(new) for new, old in s.items()]
        elif isinstance(s, str) and ":" in s:
            a, b = s.split(":", 1)
            i, j = cols.index(a), cols.index(b)
            out += [F.col(c) for c in cols[i : j + 1]]
        elif isinstance(s, str) and s.endswith("*"):
            out += [F.col(c) for c in cols if c.startswith(s[:-1])]
        else:
            out.append(F.col(s) if isinstance(s, str) else s)
    return df.select(*out)


def conform(df: DataFrame, field_map: Sequence[tuple[str, str, str, int | None]]) -> DataFrame:
    """Copy rows through a field map of (output name, source column, type, width).

    Values are cast with ``try_cast`` (unconvertible values become NULL) and
    text is cut to ``width`` characters, as desktop table conversions do.
    """
    out = []
    for name, src, typ, width in field_map:
        v = F.col(src).try_cast(typ)
        if width is not None and typ == "string":
            v = F.substring(v, 1, width)
        out.append(v.alias(name))
    return df.select(*out)


def in_list(col, values: Sequence) -> Column:
    """Membership that is never NULL: NULL finds a NULL in ``values``."""
    c = F.col(col) if isinstance(col, str) else col
    has_null = any(v is None for v in values)
    vals = [v for v in values if v is not None]
    m = F.coalesce(c.isin(vals), F.lit(False)) if vals else F.lit(False)
    return (m | c.isNull()) if has_null else m


def missing_or_zero(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)) == 0


def matches(col, pattern: str) -> Column:
    """Case-sensitive regex search; NULL text does not match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(pattern), F.lit(False))


# ---------------------------------------------------------------- joins


def join_keys(
    a: DataFrame,
    b: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on differently named keys (left name -> right name).

    Keys are cast to the left key's type; NULL keys match each other unless
    ``null_safe=False``.  The right keys are dropped, and other clashing names
    get ``_x`` / ``_y`` suffixes.
    """
    la, rb = a.alias("_l"), b.alias("_r")
    ltypes = dict(a.dtypes)
    conds = []
    for lk, rk in on.items():
        lc, rc = F.col(f"_l.{lk}"), F.col(f"_r.{rk}").cast(ltypes[lk])
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    j = la.join(rb, cond, how)
    right_keys = set(on.values())
    clash = (set(a.columns) & set(b.columns)) - set(on.keys())
    cols = []
    for c in a.columns:
        cols.append(F.col(f"_l.{c}").alias(c + suffixes[0] if c in clash else c))
    if how not in ("left_semi", "left_anti", "semi", "anti"):
        for c in b.columns:
            if c in right_keys and c not in clash:
                continue
            if c in right_keys:
                continue
            cols.append(F.col(f"_r.{c}").alias(c + suffixes[1] if c in clash else c))
    return j.select(*cols)


def natural_join(a: DataFrame, b: DataFrame, how: str = "left") -> DataFrame:
    """Join on every shared column name, NULLs matching NULLs."""
    shared = [c for c in a.columns if c in b.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    return join_keys(a, b, {c: c for c in shared}, how=how)


def semi_join(a: DataFrame, keys: DataFrame, on: str, anti: bool = False) -> DataFrame:
    """Rows of ``a`` whose key is (or is not) among ``keys``; NULL finds NULL."""
    k = keys.select(F.col(on).alias("_k")).distinct()
    cond = F.col(on).eqNullSafe(F.col("_k"))
    return a.join(k, cond, "left_anti" if anti else "left_semi")


# ---------------------------------------------------------------- aggregates


def total(col, skip_missing: bool = True) -> Column:
    """Sum.  Skipping missing: NULLs are ignored and a sum of nothing is 0.
    Not skipping: the sum is NULL when any input is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if skip_missing:
        return F.coalesce(F.sum(c), F.lit(0))
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def exact_median(col, skip_missing: bool = True) -> Column:
    """Exact median (mean of the two middle values); NULL when not skipping
    and any input is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.median(c)
    if skip_missing:
        return m
    return F.when(F.count(c) == F.count(F.lit(1)), m)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order_by`` (a deterministic pick)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


# ---------------------------------------------------------------- windows


def group_leaders(
    df: DataFrame, keys: Sequence[str], value: str, skip_missing: bool = False
) -> DataFrame:
    """Rows whose ``value`` equals the group maximum; ties are all kept.

    Not skipping missing values, a group with any NULL value has no maximum
    and returns nothing.
    """
    w = Window.partitionBy(*keys)
    top = F.max(value).over(w)
    if not skip_missing:
        top = F.when(F.count(value).over(w) == F.count(F.lit(1)).over(w), top)
    return df.withColumn("_top", top).where(F.col(value) == F.col("_top")).drop("_top")


def group_share(df: DataFrame, keys: Sequence[str], weight: str, out: str) -> DataFrame:
    """``weight`` over its group total (NULL on a zero or NULL total)."""
    totals = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum(weight).alias("_tot"))
    j = df.join(totals, on=[F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how="left")
    j = j.select(*df.columns, "_tot")
    return j.withColumn(out, F.when(F.col("_tot") != 0, F.col(weight) / F.col("_tot"))).drop("_tot")


# ---------------------------------------------------------------- ordering


def top_and_bottom(
    df: DataFrame, value: str, key: str, k: int, partition: Sequence[str] = ()
) -> DataFrame:
    """First and last ``k`` rows by ``value`` descending, ``key`` ascending.

    Returns the rows with ``side`` ('top' or 'bottom') and ``rank``: the
    bottom rows keep the descending order and are ranked 1..k from the first
    of them.  With fewer than 2k rows a row can appear on both sides.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]
    w = Window.partitionBy(*partition).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition))
    ranked = df.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    top = ranked.where(F.col("_rn") <= k).withColumn("side", F.lit("top")).withColumn(
        "rank", F.col("_rn").cast("int")
    )
    bottom = (
        ranked.where(F.col("_rn") > F.col("_n") - k)
        .withColumn("side", F.lit("bottom"))
        .withColumn("rank", (F.col("_rn") - F.greatest(F.col("_n") - k, F.lit(0))).cast("int"))
    )
    return top.unionByName(bottom).drop("_rn", "_n")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank (a top-k report)."""
    w = Window.orderBy(*order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order`` (ties broken by the
    caller's order), without moving all rows into one task.

    A plain ``row_number()`` over an unpartitioned window sorts the whole
    table in one task.  Here the rows are range-partitioned and sorted by
    ``order``; each row keeps its partition and its index inside it
    (``monotonically_increasing_id``); the sorted rows are checkpointed so
    those stay fixed; and one row count per partition (as many rows as there
    are partitions) gives each partition its starting offset, broadcast back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from ..storage import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
    rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_offset") + (F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)) + 1
    return (
        rows.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, position)
        .drop("_part", "_id", "_offset")
    )

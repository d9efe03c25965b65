"""Row-set comparison between a Spark DataFrame and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "bike_trips", "bike_stations", "neighborhoods", "census_zones", "census_facts", "tax_lots",
    "parcels", "parks", "flood_zones", "crime_incidents", "code_violations", "crash_persons",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def norm(v, digits: int = 9):
    """A hashable, order-free canonical form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, cols, digits: int = 9):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return names, sorted((tuple(norm(r[i], digits) for i in idx) for r in data), key=repr)


def diff(a, b, limit: int = 5) -> str:
    sa, sb = list(a), list(b)
    only_a = [r for r in sa if r not in sb][:limit]
    only_b = [r for r in sb if r not in sa][:limit]
    return f"spark {len(sa)} rows, duckdb {len(sb)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"

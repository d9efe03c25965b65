"""Every query that has reference SQL returns exactly the rows DuckDB returns."""

from __future__ import annotations

import pytest

import compare as CMP
from citylayers.plans import bikeshare, census, crime, floods, sites, store, violations
from citylayers.plans.sql import available, reference_sql
from citylayers.streaming import trips as stream_trips
from conftest import data_dir

JOBS = {}
for module in (bikeshare, census, crime, floods, sites, store, violations, stream_trips):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.fixture(scope="module")
def con():
    return CMP.duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, con, name):
    df = JOBS[name](spark, data_dir("sf0.01"))
    cols, got = CMP.spark_rows(df)
    _, want = CMP.duck_rows(con, reference_sql(name), cols)
    assert got == want, CMP.diff(got, want)

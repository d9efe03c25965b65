"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the store's tables as
views of the same names.  The test suite runs each file with DuckDB and
compares the rows with the Spark job's.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
FOLDERS = [HERE, os.path.join(os.path.dirname(os.path.dirname(HERE)), "streaming", "sql")]


def reference_sql(name: str) -> str:
    for folder in FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(f[:-4] for folder in FOLDERS for f in os.listdir(folder) if f.endswith(".sql"))

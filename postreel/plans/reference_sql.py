"""Reference SQL of the queries, one ``<query>.sql`` file beside this module.

Each file states a query's result in plain SQL over the archive tables,
registered as views under their table names (DuckDB dialect). Tests run both
and compare; the Spark jobs never read these files.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_for(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    """Every query name with reference SQL, mapped to its text."""
    out = {}
    for file_name in sorted(os.listdir(_HERE)):
        if file_name.endswith(".sql"):
            out[file_name[:-4]] = sql_for(file_name[:-4])
    return out

"""Every query with reference SQL gives the same rows as that SQL, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from conftest import data_dir
from postreel.plans import archive_jobs, harvest_jobs, reference_sql, refresh, song_jobs
from postreel.streaming import archive_stream, fetch_plan_stream


def job(name: str):
    for module, attr in ((harvest_jobs, name), (archive_jobs, f"{name}_query"),
                         (refresh, f"{name}_query"), (song_jobs, f"{name}_query"),
                         (archive_stream, f"{name}_query"), (fetch_plan_stream, f"{name}_query")):
        fn = getattr(module, attr, None)
        if fn is not None:
            return fn
    raise KeyError(name)


# Columns whose text is free beyond being null or not; compared by class.
def _error_class(v):
    return None if v is None else ("not_media" if v == "not_media" else "failed")


ADJUST = {
    "fetch_media": {"error": _error_class},
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    con = duck(base)
    columns, want = duck_rows(con, reference_sql.sql_for(name))
    df = job(name)(spark, base)
    got = spark_rows(df.select(*columns), columns)
    for col, fn in ADJUST.get(name, {}).items():
        i = columns.index(col)
        got = sorted((r[:i] + (fn(r[i]),) + r[i + 1:] for r in got), key=repr)
        want = sorted((r[:i] + (fn(r[i]),) + r[i + 1:] for r in want), key=repr)
    assert_same(f"{name}@{folder}", got, want)

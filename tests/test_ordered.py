"""Bucketed ordered computations give the same answer for any bucket width."""

from __future__ import annotations

import pytest

from compare import spark_rows
from conftest import data_dir
from postreel.functions import created_seconds
from postreel.operators import archive as A
from postreel.sources import tables


@pytest.mark.parametrize("width", [1, 600, 10**10])
def test_positions_do_not_depend_on_bucket_width(spark, width):
    base = data_dir("odd")
    recs = A.records(tables.posts(spark, base), tables.comments(spark, base))
    cols = ["kind", "seq", "position"]
    ref = spark_rows(A.order_by_time(recs, bucket_seconds=3600).select(*cols), cols)
    assert spark_rows(A.order_by_time(recs, bucket_seconds=width).select(*cols), cols) == ref


@pytest.mark.parametrize("width", [1, 7_200, 10**10])
def test_late_records_do_not_depend_on_bucket_width(spark, width):
    base = data_dir("odd")
    posts = tables.posts(spark, base).select(
        "seq", "subreddit", "retrieved_utc", created_seconds("created_utc").alias("created_s"))
    cols = ["seq", "cursor_s", "behind_s"]
    ref = spark_rows(A.late_records(posts, 86_400).select(*cols), cols)
    assert spark_rows(A.late_records(posts, width).select(*cols), cols) == ref

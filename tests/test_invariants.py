"""Results do not depend on the number of shuffle partitions or on adaptive
execution."""

from __future__ import annotations

import pytest

from compare import spark_rows
from conftest import data_dir
from postreel.plans import archive_jobs, harvest_jobs


@pytest.mark.parametrize("fn", [harvest_jobs.fetch_plan, harvest_jobs.harvest_url_list,
                                archive_jobs.order_by_time_query, archive_jobs.archive_scan_query,
                                archive_jobs.retry_budget_check_query, archive_jobs.late_records_query])
def test_same_rows_whatever_the_partitioning(spark, fn):
    base = data_dir("odd")
    results = []
    for parts, adaptive in (("1", "false"), ("13", "false"), ("8", "true")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            df = fn(spark, base)
            results.append(spark_rows(df, df.columns))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1] == results[2]

"""Incremental fetch planning: plan media fetches as new posts arrive.

Posts are read as a stream; every micro-batch is planned with the same
built-in expressions as the batch plan and looked up in the store listing
(a static table, joined stream-to-static). Rows are independent, so the
plan is a stateless append to a file sink; the sink and the checkpoint
together give each row exactly once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postreel.operators import store as S
from postreel.plans import harvest as H
from postreel.session import run_folder, save_table
from postreel.sources import tables

PLAN_OUTPUT = ["seq", "route", "fetch_url", "target_path", "reused"]


def plan_stream(posts: DataFrame, lookup: S.StoreLookup) -> DataFrame:
    """The fetch plan of a stream of posts against a fixed store lookup."""
    return H.plan_posts(posts, lookup).select(*PLAN_OUTPUT)


def saved_lookup(spark: SparkSession, listing: DataFrame) -> S.StoreLookup:
    """Present files and stem index of a listing, saved once: the static side
    of a stream-static join is evaluated again for every micro-batch."""
    lookup = S.StoreLookup.of(listing)
    return S.StoreLookup(save_table(spark, lookup.present, "store-present"),
                         save_table(spark, lookup.index, "store-stems"))


def run_plan_stream(posts: DataFrame, listing: DataFrame, sink: str, checkpoint: str) -> None:
    """Plan every post available now, append to ``sink``, then stop."""
    lookup = saved_lookup(posts.sparkSession, listing)
    query = (plan_stream(posts, lookup).writeStream
             .format("parquet")
             .option("path", sink)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_fetch_plan_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream the posts table through the planner; return the planned rows."""
    folder = run_folder(spark, "plan-stream")
    sink = os.path.join(folder, "plan")
    run_plan_stream(tables.stream(spark, base, "posts"), tables.media_files(spark, base),
                    sink, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(sink).select(*PLAN_OUTPUT)

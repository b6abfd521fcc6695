"""Export-request checks and time ranges on made-up requests and records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from postreel.operators import archive as A
from postreel.plans import archive_jobs

# Made-up archive: one community with two posts (one repeated) and one comment.
POSTS = [(1, "p1", "1704153600", "tunes", "ann"), (2, "p2", "1704240000.5", "tunes", "bob"),
         (3, "p1", "1704153600", "tunes", "ann")]
COMMENTS = [(1, "c1", None, "tunes", "[deleted]")]
SCHEMA = "seq bigint, id string, created_utc string, subreddit string, author string"


def made_up(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA).withColumn("title", F.lit(None).cast("string")) \
        .withColumn("selftext", F.lit(None).cast("string"))
    comments = spark.createDataFrame(COMMENTS, SCHEMA).withColumn("body", F.lit(None).cast("string"))
    return A.entity_records(A.records(posts, comments))


def test_checks_in_order(spark):
    reqs = spark.createDataFrame([
        (1, "subreddit", "tunes", None, None), (2, "Subreddit", "tunes", None, None),
        (3, "author ", "ann", None, None), (4, "author", "a", None, None), (5, "author", "", None, None),
        (6, "author", "nobody", None, None), (7, "subreddit", "tunes", "2024-02-30", None),
        (8, "subreddit", "tunes", "2024-2-5", None), (9, "subreddit", "tunes", "2024-02-29", "yesterday"),
        (10, "author", "ann", "2024-02-29", "2024-01-01"), (11, "author", "[deleted]", None, None),
        (12, "subreddit", "TUNES", None, None), (13, "subreddit", "x", "bad", None)],
        "request_id bigint, entity_type string, name string, start_date string, end_date string")
    got = {r.request_id: (r.status, r.earliest_s, r.n_posts, r.n_comments)
           for r in A.validate_entities(reqs, made_up(spark)).collect()}
    assert got[1] == ("ok", 1704153600, 2, 1)
    assert got[2][0] == "invalid_type" and got[3][0] == "invalid_type"
    assert got[4][0] == "too_short" and got[5][0] == "too_short" and got[13][0] == "too_short"
    assert got[6] == ("not_found", None, None, None)
    assert got[7][0] == "bad_date" and got[8][0] == "bad_date" and got[9][0] == "bad_date"
    assert got[10][0] == "ok"
    assert got[11] == ("ok", None, 0, 1)
    assert got[12][0] == "not_found"


def test_time_bounds(spark):
    reqs = spark.createDataFrame([
        (1, "subreddit", "tunes", None, None), (2, "author", "ann", "2024-02-29", "2024-01-01"),
        (3, "author", "bob", "2024-01-02", "2024-01-04")],
        "request_id bigint, entity_type string, name string, start_date string, end_date string")
    ent = made_up(spark)
    bounds = {r.request_id: (r.start_ms, r.end_ms)
              for r in A.entity_time_bounds(A.validate_entities(reqs, ent)).collect()}
    assert bounds[1] == (1704153600000, None)             # midnight of the first record's day
    assert bounds[2] == (1709164800000, 1704067200000)    # an empty range is still listed
    assert bounds[3] == (1704153600000, 1704326400000)
    rows = A.export_rows(A.entity_time_bounds(A.validate_entities(reqs, ent)), ent).collect()
    assert sorted((r.request_id, r.kind, r.seq) for r in rows) == [(1, "posts", 1), (1, "posts", 2),
                                                                   (1, "posts", 3), (3, "posts", 2)]


def test_pairs_of_requests_and_records_take_few_bytes(spark, scratch_dir):
    """One made-up community with 1,500 posts that 2,501 requests name."""
    def table(file, n, **columns):
        row = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{file}.parquet")).limit(1)
        rows = row.crossJoin(spark.range(n).withColumnRenamed("id", "_n"))
        made = rows.withColumns({c: F.expr(v).cast(row.schema[c].dataType) for c, v in columns.items()}).drop("_n")
        made.write.parquet(os.path.join(scratch_dir, f"{file}.parquet"))

    table("posts", 1_500, seq="_n", id="sha2(string(_n), 512)", title="sha2(string(-_n), 512)", subreddit="'madeup'", author="null")
    table("comments", 1, subreddit="'other'", author="null")
    table("entities", 2_501, request_id="_n", entity_type="'subreddit'", name="'madeup'", start_date="null", end_date="null")
    out = os.path.join(scratch_dir, "pairs")
    archive_jobs.filter_entity_query(spark, scratch_dir).write.parquet(out)
    pairs = spark.read.parquet(out)
    assert pairs.count() == pairs.distinct().count() == 1_500 * 2_501
    assert pairs.agg(F.count_distinct("seq"), F.count_distinct("request_id"), F.max("kind")).first()[:] == (1_500, 2_501, "posts")
    written = sum(os.path.getsize(os.path.join(out, f)) for f in os.listdir(out))
    assert written < 1_500 * 2_501 / 2

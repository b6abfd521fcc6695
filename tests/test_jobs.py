"""End-to-end properties of the jobs that write: streams, exports, fetches."""

from __future__ import annotations

import glob
import json
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from postreel import schemas
from postreel.operators import archive as A
from postreel.plans import archive_jobs, harvest, harvest_jobs
from postreel.sources import tables
from postreel.streaming import archive_stream as S
from postreel.streaming import fetch_plan_stream as FPS


def split_table(src: str, folder: str, order: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in ``order`` order, written oldest first."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
        time.sleep(0.05)
    return files


def stage(files: list[str], folder: str, names: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in names:
        os.link(f, os.path.join(folder, os.path.basename(f)))
        time.sleep(0.05)


def test_stream_fetch_plan_batches_and_restart(spark, scratch_dir):
    base = data_dir("sf0.01")
    parts = split_table(os.path.join(base, "posts.parquet"), os.path.join(scratch_dir, "all"), "seq", 5)
    incoming = os.path.join(scratch_dir, "incoming")
    sink, ckpt = os.path.join(scratch_dir, "plan"), os.path.join(scratch_dir, "ckpt")
    listing = tables.media_files(spark, base)

    def source():
        return spark.readStream.schema(schemas.POSTS).option("maxFilesPerTrigger", "1").parquet(incoming)

    stage(parts, incoming, parts[:3])
    FPS.run_plan_stream(source(), listing, sink, ckpt)
    stage(parts, incoming, parts[3:])
    FPS.run_plan_stream(source(), listing, sink, ckpt)
    cols = FPS.PLAN_OUTPUT
    want = spark_rows(harvest_jobs.fetch_plan(spark, base).select(*cols), cols)
    assert_same("stream_fetch_plan", spark_rows(spark.read.parquet(sink), cols), want)


def test_merged_ranges_cover_what_the_requests_cover(spark):
    asked = [("a", 0, 10), ("a", 5, 20), ("a", 6, 7), ("a", 20, 30), ("a", 40, 50), ("a", 45, None), ("b", 9, 3),
             ("b", None, 5), ("c", 3, None), ("c", 1, 2)]
    got = A.merged_ranges(spark.createDataFrame(asked, "name string, start_ms bigint, end_ms bigint"), ["name"])
    assert sorted(map(tuple, got.collect())) == [("a", 0, 30), ("a", 40, None), ("c", 1, 2), ("c", 3, None)]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fetch_plan", "route_counts", "harvest_url_column"])
def test_plan_steps_stay_in_the_jvm(spark, name):
    base = data_dir("sf0.001")
    if name == "harvest_url_column":
        from postreel.plans import harvest as H
        df = H.plan_posts(tables.posts(spark, base), tables.media_files(spark, base))
    else:
        df = getattr(harvest_jobs, name)(spark, base)
    plan = _physical(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_approx_entity_counts_within_five_percent(spark):
    base = data_dir("sf0.01")
    est = {r.subreddit: (r.est_posts, r.est_comments)
           for r in archive_jobs.approx_entity_counts_query(spark, base).collect()}
    con = duck(base)
    exact = dict(((s, (p, c)) for s, p, c in con.execute("""
        SELECT subreddit, count(DISTINCT id) FILTER (WHERE kind = 'p'), count(DISTINCT id) FILTER (WHERE kind = 'c')
        FROM (SELECT subreddit, id, 'p' AS kind FROM posts UNION ALL SELECT subreddit, id, 'c' FROM comments)
        WHERE subreddit IS NOT NULL GROUP BY subreddit""").fetchall()))
    assert set(est) == set(exact)
    for s, (p, c) in exact.items():
        ep, ec = est[s]
        for e, x in ((ep, p), (ec, c)):
            assert (e == 0) if x == 0 else abs(e - x) <= 0.05 * x, (s, e, x)


def test_upsert_is_order_free(spark, scratch_dir):
    base = data_dir("odd")
    cols = ["id", "seq", "retrieved_utc", "link_flair_text", "score"]
    posts = tables.posts(spark, base).select(*cols)
    late = posts.filter(F.col("seq") >= 2000)
    early = posts.filter(F.col("seq") < 2000)
    v1 = archive_jobs.upsert_posts(spark, None, late, os.path.join(scratch_dir, "v1"))
    v2 = archive_jobs.upsert_posts(spark, v1, early, os.path.join(scratch_dir, "v2"))
    v3 = archive_jobs.upsert_posts(spark, v2, late, os.path.join(scratch_dir, "v3"))
    whole = archive_jobs.upsert_posts(spark, None, posts, os.path.join(scratch_dir, "w"))
    assert_same("upsert", spark_rows(v3, cols), spark_rows(whole, cols))


def test_live_stream_windows_and_restart(spark, scratch_dir):
    base = data_dir("sf0.01")
    requests = archive_jobs.recorded_requests(spark, base)
    paths = S.ArchiveStreamPaths.under(os.path.join(scratch_dir, "live"))
    opts = {"transport": "recorded", "retry_pause": "0",
            "recorded_path": tables.table_path(base, "search_pages")}
    # Three runs with a moving horizon: each resumes from the checkpointed cursor.
    for until in ("1704067200000", "1735689600000", None):
        extra = {"until_ms": until} if until else {}
        S.run_live_archive_stream(spark, requests, paths, **opts, **extra)
    cols = ["entity_type", "name", "kind", "id", "created_s"]
    got = spark_rows(spark.read.parquet(paths.sink).select(*cols), cols)
    want = spark_rows(archive_jobs.live_archive_scan_query(spark, base).select(*cols), cols)
    assert_same("live_stream", got, want)
    commits = [f for f in os.listdir(os.path.join(paths.checkpoint, "commits")) if f.isdigit()]
    assert len(commits) == 3


def test_archive_files_list_records_oldest_first(spark, scratch_dir):
    base = data_dir("sf0.01")
    folder = os.path.join(scratch_dir, "export")
    archive_jobs.export_archive(spark, tables.posts(spark, base), tables.comments(spark, base),
                                tables.entities(spark, base), folder)
    checked = 0
    for f in glob.glob(os.path.join(folder, "archive", "*", "*", "*", "part-*")):
        times = []
        with open(f, encoding="utf-8") as fh:
            for line in fh:
                if line.strip():
                    times.append(int(float(json.loads(line)["created_utc"])))
        assert times == sorted(times), f
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("name", ["order_by_time", "late_records"])
def test_ordered_windows_are_bucketed(spark, name):
    """No window partition spans a whole community: every window is keyed by a
    time bucket as well, and the per-bucket carry is the only community-wide
    window (one row per bucket)."""
    df = getattr(archive_jobs, f"{name}_query")(spark, data_dir("sf0.001"))
    plan = _physical(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    partition_specs = [w.split("], [")[1] for w in windows]
    assert len(windows) == 2
    # The row-level window is keyed by the bucket; the carry window (one row
    # per bucket) is keyed by the community only.
    assert sum("_bucket" in spec for spec in partition_specs) == 1


def test_a_store_listed_twice_does_not_repeat_rows(spark, scratch_dir):
    from postreel.plans import harvest as H

    base = data_dir("sf0.001")
    posts, listing = tables.posts(spark, base), tables.media_files(spark, base)
    store = os.path.join(scratch_dir, "media")
    for path in [r.path for r in listing.filter("length > 0").limit(20).collect()]:
        full = os.path.join(store, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(b"x")
    twice = H.plan_posts(posts, H.store_listing(spark, listing, store))
    once = H.plan_posts(posts, listing)
    assert twice.count() == once.count() == twice.select("seq").distinct().count()


def test_archive_stream_keeps_each_record_once_when_pages_arrive_out_of_order(spark, scratch_dir):
    base = data_dir("sf0.01")
    parts = split_table(os.path.join(base, "search_pages.parquet"), os.path.join(scratch_dir, "all"), "page_id", 4)
    incoming = os.path.join(scratch_dir, "incoming")
    paths = S.ArchiveStreamPaths.under(os.path.join(scratch_dir, "run"))
    os.makedirs(incoming)
    for f in reversed(parts):  # newest pages first: copies get new modification times
        shutil.copyfile(f, os.path.join(incoming, os.path.basename(f)))
        time.sleep(0.05)
    S.run_archive_stream(spark, spark.readStream.schema(schemas.SEARCH_PAGES)
                         .option("maxFilesPerTrigger", "1").parquet(incoming), paths)
    keys = ["entity_type", "name", "kind", "id"]
    got = spark_rows(S.read_sink(spark, paths).select(*keys), keys)
    want = spark_rows(archive_jobs.archive_scan_query(spark, base).select(*keys), keys)
    assert got == want
    batches = spark.read.parquet(paths.sink).select("batch_id", "page_id").collect()
    first_batch_pages = [r.page_id for r in batches if r.batch_id == 0]
    assert first_batch_pages and min(first_batch_pages) > max(r.page_id for r in batches if r.batch_id == 3)


def _joined_report(folder):
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return json.loads("".join(open(os.path.join(folder, name), encoding="utf-8").read() for name in files))

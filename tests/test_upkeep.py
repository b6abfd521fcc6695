"""Upkeep of archive and store: refreshed records, erased users, merged song files."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from postreel.plans import erasure, harvest, harvest_jobs, refresh, song_jobs
from postreel.sources import tables

SONGS = [f"{i:08x}-0000-4000-8000-00000000000{i}" for i in range(4)]
POST_FIELDS = "id string, url string, retrieved_utc bigint, seq bigint"


def expected_erasure(spark, base):
    """Ids and files of the users among the requests, from the harvests' own plans."""
    users = {r.name for r in tables.entities(spark, base).collect() if r.entity_type == "author"} - {"[deleted]"}
    want, erased_rows = [], set()
    for kind, rows in (("post", tables.posts(spark, base).collect()), ("comment", tables.comments(spark, base).collect())):
        theirs = {r.id for r in rows if r.author in users}
        want += [(kind, i, n) for i, n in Counter(r.id for r in rows if r.id in theirs).items()]
        if kind == "post":
            erased_rows = {r.seq for r in rows if r.id in theirs}
    users_of = defaultdict(set)
    for r in harvest_jobs.fetch_plan(spark, base).filter("skip_reason IS NULL").collect():
        users_of[r.target_path].add(r.seq)
        users_of[r.reused_path].add(r.seq)
    for r in harvest_jobs.song_target_paths(spark, base).collect():
        users_of[r.target_path].add(r.seq)
    listed = harvest.song_links(tables.posts(spark, base).limit(0), tables.url_lines(spark, base))
    for r in listed.filter("song_id IS NOT NULL").collect():
        users_of[f"suno/{r.song_id}.mp3"].add("list")
    want += [("file", r.path, 1) for r in tables.media_files(spark, base).collect()
             if users_of[r.path] and users_of[r.path] <= erased_rows]
    return sorted(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_erased_users_leave_nothing_behind(spark, scratch_dir, folder):
    base = data_dir(folder)
    requests, posts, comments, lines, files = (tables.load(spark, base, t) for t in (
        "entities", "posts", "comments", "url_lines", "media_files"))
    got = erasure.erase_users(spark, requests, posts, comments, lines, files, f"{scratch_dir}/first")
    rows = sorted(map(tuple, got.collect()))
    assert rows == expected_erasure(spark, base)
    assert {kind for kind, _, _ in rows} == {"post", "comment", "file"}
    left = [spark.read.parquet(f"{scratch_dir}/first/{t}") for t in ("posts", "comments")]
    assert left[0].columns == posts.columns
    assert left[0].count() == posts.count() - sum(n for kind, _, n in rows if kind == "post")
    gone = spark.read.text(f"{scratch_dir}/first/files").withColumnRenamed("value", "path")
    again = erasure.erase_users(spark, requests, *left, lines, files.join(gone, "path", "left_anti"),
                                f"{scratch_dir}/second")
    assert again.count() == 0


def test_refreshed_records_keep_fields_that_the_answer_lacks(spark, scratch_dir):
    base = data_dir("sf0.001")
    posts = tables.posts(spark, base).limit(0).unionByName(spark.createDataFrame(
        [(1, "a", "5", 100, "old", "body", 3), (2, "b", None, 100, "untimed", None, 1), (3, "c", "7", 300, "new", None, 1)],
        "seq bigint, id string, created_utc string, retrieved_utc bigint, title string, selftext string, score bigint"),
        allowMissingColumns=True)
    records = [{"id": "a", "title": None, "score": 9, "extra": {"n": [1, "1"]}}, {"id": "c", "title": "late", "flag": True},
               {"id": "d", "created_utc": 8.5}, {"id": "e"}]
    slices = spark.createDataFrame(
        [(1, "subreddit", "s", "posts", 200, json.dumps({"data": records}), 200),
         (2, "subreddit", "s", "posts", 250, "busy", 503)],
        "page_id bigint, entity_type string, name string, kind string, at bigint, body string, http_status int"
    ).selectExpr("*", "timestamp_seconds(at) AS received_at")
    out = refresh.refresh_archive(spark, posts, tables.comments(spark, base).limit(0),
                                  tables.search_pages(spark, base).limit(0), slices, f"{scratch_dir}/new")
    got = {r.id: r for r in out.collect()}
    assert {i: (r.action, r.created_s, r.title, r.score) for i, r in got.items()} == {
        "a": ("updated", 5, "old", 9), "c": ("kept", 7, "new", 1), "d": ("added", 8, None, None)}
    a, c = (json.loads(got[i].record) for i in "ac")
    assert (a["selftext"], a["title"], a["score"], a["extra"]) == ("body", "old", 9, {"n": [1, "1"]})
    assert (c["title"], c["flag"], "author" in c) == ("new", True, True)
    lost = spark.read.parquet(f"{scratch_dir}/new/records").filter("quarantined = 'true'")
    assert sorted(r.id for r in lost.collect()) == ["b", "e"]
    assert [r.error for r in spark.read.parquet(f"{scratch_dir}/new/failed_pages").collect()] == ["http_503"]


def test_refreshing_an_empty_archive_gives_no_rows(spark, scratch_dir):
    empty = (tables.load(spark, data_dir("sf0.001"), t).limit(0) for t in ("posts", "comments", "search_pages", "slice_pages"))
    assert refresh.refresh_archive(spark, *empty, f"{scratch_dir}/new").count() == 0


def test_dataset_files_hold_null_fields(spark, scratch_dir):
    base = data_dir("odd")
    rows = song_jobs.write_song_dataset(spark, tables.posts(spark, base), tables.media_files(spark, base), scratch_dir)
    written = [json.loads(r.value) for r in spark.read.text(f"{scratch_dir}/songs").collect()]
    assert len(written) == rows.count()
    assert all(list(r) == rows.columns for r in written)

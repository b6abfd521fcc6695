"""The song library, the store audit and whole discussions, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from postreel.operators import threads
from postreel.plans import archive_jobs, harvest, harvest_jobs, store_audit
from postreel.sources import tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_song_library_counts_links_and_asks_once(spark, folder):
    base = data_dir(folder)
    links = Counter()
    for r in harvest_jobs.song_target_paths(spark, base).filter("song_id IS NOT NULL").collect():
        links[r.song_id, "posts"] += 1
    listed = harvest.song_links(tables.posts(spark, base).limit(0), tables.url_lines(spark, base))
    for r in listed.filter("song_id IS NOT NULL").collect():
        links[r.song_id, "lists"] += 1
    got = harvest_jobs.harvest_song_library(spark, base).collect()
    assert sorted(r.song_id for r in got) == sorted({s for s, _ in links})
    present = {r.path for r in harvest_jobs.scan_media_store(spark, base).collect()}
    for r in got:
        path = f"suno/{r.song_id}.mp3"
        assert (r.n_post_links, r.n_list_links) == (links[r.song_id, "posts"], links[r.song_id, "lists"])
        assert r.reused == (path in present)
        assert r.filepath == (path if r.status == "success" else None)
        assert r.status == "success" or not r.reused
    assert {r.status for r in got} == {"success", "failed"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audit_counts_every_use(spark, folder):
    base = data_dir(folder)
    uses = Counter()
    for r in harvest_jobs.fetch_plan(spark, base).filter("skip_reason IS NULL").collect():
        uses.update({r.target_path, r.reused_path})
    uses.update(r.target_path for r in harvest_jobs.song_target_paths(spark, base).collect())
    listed = harvest.song_links(tables.posts(spark, base).limit(0), tables.url_lines(spark, base))
    uses.update(f"suno/{r.song_id}.mp3" for r in listed.filter("song_id IS NOT NULL").collect())
    present = {r.path for r in harvest_jobs.scan_media_store(spark, base).collect()}
    want = sorted((r.path, r.length, "broken" if r.path not in present else "used" if uses[r.path] else "orphan",
                   uses[r.path]) for r in tables.media_files(spark, base).collect())
    got = harvest_jobs.audit_media_store(spark, base).collect()
    assert sorted(tuple(r) for r in got) == want
    assert {r.state for r in got} == {"broken", "used", "orphan"}


def test_deleting_what_the_audit_names_changes_no_plan(spark):
    base = data_dir("sf0.01")
    posts, lines, files = tables.posts(spark, base), tables.url_lines(spark, base), tables.media_files(spark, base)
    kept = files.join(store_audit.audit_store(files, posts, lines).filter("state = 'used'"), "path", "left_semi")
    columns = ["seq", "target_path", "reused", "reused_path"]
    before, after = (sorted(map(tuple, harvest.plan_posts(posts, f).select(*columns).collect())) for f in (files, kept))
    assert before == after
    again = store_audit.audit_store(kept, posts, lines)
    assert again.filter("state <> 'used'").count() == 0


def expected_threads(posts, comments):
    def newest(rows):
        best = {}
        for r in rows:
            if r.id not in best or (r.retrieved_utc, r.seq) > (best[r.id].retrieved_utc, best[r.id].seq):
                best[r.id] = r
        return best

    of_post = defaultdict(list)
    for c in newest(comments).values():
        made = None if c.created_utc is None else int(float(c.created_utc))
        of_post[c.link_id].append((c.id, c.author, made, c.body))
    out = {}
    for p in newest(posts).values():
        found = sorted(of_post[f"t3_{p.id}"], key=lambda c: (c[2] is None, c[2] or 0, c[0]))
        missing = None if p.num_comments is None else max(0, p.num_comments - len(found))
        out[p.id] = (p.title, len(found), missing, found)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_threads_hold_every_current_comment_in_order(spark, folder):
    base = data_dir(folder)
    want = expected_threads(tables.posts(spark, base).collect(), tables.comments(spark, base).collect())
    got = archive_jobs.discussion_threads_query(spark, base).collect()
    assert len(got) == len(want)
    assert {r.id: (r.title, r.n_comments, r.n_missing, [tuple(c) for c in r.comments]) for r in got} == want


def test_one_large_thread_and_lost_posts(spark):
    shuffled = random.Random(5).sample(range(5000), 5000)
    comments = spark.createDataFrame([(f"c{i:05}", "t3_p" if i % 10 else "t3_gone", "a", str(i), None, 1, i)
                                      for i in shuffled],
                                     "id string, link_id string, author string, created_utc string, body string, "
                                     "retrieved_utc bigint, seq bigint")
    posts = spark.createDataFrame([("p", "t", 9000, 1, 1), ("q", None, None, 1, 2)],
                                  "id string, title string, num_comments bigint, retrieved_utc bigint, seq bigint")
    current = threads.current_comments(comments)
    got = {r.id: r for r in threads.discussion_threads(posts, current).collect()}
    assert [c.created_s for c in got["p"].comments] == [i for i in range(5000) if i % 10]
    assert (got["p"].n_missing, got["q"].comments, got["q"].n_missing) == (4500, [], None)
    assert threads.comments_without_post(posts, current).count() == 500

"""Column expressions on small hand-made rows, including odd ones.

All rows here are made up for the tests; the expected values follow the
rules the expressions implement.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from postreel.functions import (
    count_label, created_seconds, post_link, safe_name, song_id_by_path, song_id_strict,
    strip_space, unify_domain, url_basename,
)
from postreel.operators import posts as P

U1 = "0f5c3a9e-1b2c-4d5e-8f90-a1b2c3d4e5f6"
U2 = "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee"


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_song_id_strict(spark):
    urls = [f"https://suno.com/song/{U1}", "https://suno.com/song/not-a-uuid",
            f"/playlist/{U2}/song/{U1}", f"/playlist/{U2}/song/{U1}?x=1",
            f"https://suno.com/song/{U1.upper()}", None, f"song/{U1}/", f"xsong/{U1}"]
    assert one_col(spark, urls, song_id_strict) == [U1, None, U1, U2, None, None, U1, U1]


def test_song_id_by_path(spark):
    urls = [f"https://suno.com/song/{U1}", "https://suno.com/song/not-a-uuid", "https://suno.com/song//x",
            "https://suno.com/song", f"https://suno.com/s/{U2}?q", f"https://suno.com/song/abc;v=1?x#y",
            f"HTTPS://suno.com/SONG/{U1}", None, "https://suno.com/song/a b"]
    assert one_col(spark, urls, song_id_by_path) == [
        U1, "not-a-uuid", "", None, U2, "abc", U1, None, "a b"]


def test_unify_domain(spark):
    values = ["  YouTu.be ", "m.youtube.com", "music.youtube.com", "www.youtube.com", "On.SoundCloud.com",
              "x.com", "　\t", "", None, "Suno.COM ", "v.redd.it", "zero​width"]
    assert one_col(spark, values, unify_domain) == [
        "youtube.com", "youtube.com", "youtube.com", "www.youtube.com", "soundcloud.com",
        "twitter.com", "N/A", "N/A", "N/A", "suno.com", "v.redd.it", "zero​width"]


def test_unify_domain_is_idempotent(spark):
    values = ["  YouTu.be ", "x.com", None, "Other.Example "]
    once = one_col(spark, values, unify_domain)
    assert once[2] == "N/A"
    named = [d for d in once if d != "N/A"]
    assert one_col(spark, named, unify_domain) == named


def test_strip_space_matches_python(spark):
    values = [" a ", "\t\r\nb\x1c\x1f", " c　", "​d​", "e\u0085", "\xa0"]
    assert one_col(spark, values, strip_space) == [v.strip() for v in values]


def test_safe_name_and_title_cut(spark):
    title = 'A/B: "x"?' + "é" * 60
    got = one_col(spark, [title], lambda c: F.substring(safe_name(c), 1, 50))[0]
    assert got == ('A_B_ _x__' + "é" * 41)
    assert len(got) == 50
    assert one_col(spark, ['\\/*?:"<>|'], safe_name) == ["_________"]


def test_created_seconds(spark):
    values = ["1703627329", "1703627329.0", "1703627329.250", "-5.9", "abc", None, "", "1.5e3"]
    assert one_col(spark, values, created_seconds) == [1703627329, 1703627329, 1703627329, -5, None, None, None, 1500]


def test_count_label_rounding(spark):
    values = [0, 999, 1000, 1150, 1250, 999_999, 1_000_000, 1_050_000, 12_345_678]
    assert one_col(spark, values, count_label, "bigint") == [
        "0", "999", "1.0k", "1.1k", "1.2k", "1000.0k", "1.0M", "1.1M", "12.3M"]


def test_post_link(spark):
    assert one_col(spark, ["/r/a/comments/1/x/", "", None], post_link) == [
        "https://reddit.com/r/a/comments/1/x/", "No Reddit URL", "No Reddit URL"]


def test_url_basename(spark):
    urls = ["https://h.example/a/b/song.mp3?x=1", "https://h.example/a/b/", "https://h.example",
            "https://h.example/dir/file.flac;jsessionid=1", "https://h.example/my take.flac#t"]
    assert one_col(spark, urls, url_basename) == ["song.mp3", "b", "", "file.flac", "my take.flac"]


def test_target_path_example(spark):
    df = spark.createDataFrame(
        [("p1", 'A/B: "x"?', "https://v.redd.it/abc", "v.redd.it", "Song", True, None, 1)],
        "id string, title string, url string, domain string, link_flair_text string, is_video boolean, "
        "secure_media struct<reddit_video:struct<fallback_url:string>>, seq bigint")
    row = P.plan_candidates(df).select("route", "target_path").first()
    assert (row.route, row.target_path) == ("video", 'reddit/p1_A_B_ _x__.mp4')


def test_generic_target_names(spark):
    rows = [("p.1", "https://h.example/files/take.flac?x", "soundcloud.com", 1),
            ("p:2", "https://h.example/files/noext", "youtube.com", 2),
            ("p3", "No URL", "youtube.com", 3),
            ("p4", " ", "youtube.com", 4)]
    df = (spark.createDataFrame(rows, "id string, url string, domain string, seq bigint")
          .withColumn("title", F.lit(None).cast("string"))
          .withColumn("link_flair_text", F.lit("Meme Song"))
          .withColumn("is_video", F.lit(None).cast("boolean"))
          .withColumn("secure_media", F.lit(None).cast("struct<reddit_video:struct<fallback_url:string>>")))
    got = {r.seq: (r.target_path, r.skip_reason) for r in P.plan_candidates(df).collect()}
    assert got == {1: ("others/p.1_take.flac", None), 2: ("others/p_2.mp3", None),
                   3: (None, "no_url"), 4: ("others/p4.mp3", None)}


def test_flair_is_exact(spark):
    flairs = ["Song", "song", "SONG", "Song ", None, "Meme Song", "Song - Audio Upload"]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(flairs)], "seq int, link_flair_text string")
    assert sorted(r.seq for r in P.filter_flair(df).collect()) == [0, 5, 6]

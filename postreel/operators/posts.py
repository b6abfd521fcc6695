"""Post selection, routing and fetch planning for the media harvest.

Every column here is a row-wise built-in expression, so the whole plan step
stays inside whole-stage code generation; only the store lookups
(``operators.store``) need joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postreel.functions import (
    safe_name, song_cdn_url, song_id_by_path, song_id_strict,
    unify_domain, url_basename, video_url,
)

# The category labels of song posts; matched exactly, case and spaces included.
DEFAULT_FLAIRS = ("Song - Audio Upload", "Song - Human Written Lyrics", "Song", "Meme Song")
# Unified domains whose posts are worth fetching.
MEDIA_DOMAINS = ("v.redd.it", "youtube.com", "suno.com", "cdn1.suno.ai", "soundcloud.com")
# Unified domains of each direct fetch route; everything else is generic.
VIDEO_DOMAINS = ("v.redd.it",)
SONG_DOMAINS = ("suno.com", "cdn1.suno.ai")
# URL values that mean the post has no link.
MISSING_URLS = ("", "No URL")
TITLE_CODE_POINTS = 50

SKIP_NO_URL = "no_url"


def is_flair(flairs: Sequence[str] = DEFAULT_FLAIRS) -> Column:
    return F.coalesce(F.col("link_flair_text").isin(*flairs), F.lit(False))


def filter_flair(posts: DataFrame, flairs: Sequence[str] = DEFAULT_FLAIRS) -> DataFrame:
    """Posts whose category label is one of ``flairs`` exactly."""
    return posts.filter(F.col("link_flair_text").isin(*flairs))


def with_domain(df: DataFrame) -> DataFrame:
    """Add ``domain_unified``, the routing key (``domain`` is never derived from the URL)."""
    return df.withColumn("domain_unified", unify_domain("domain"))


def is_candidate() -> Column:
    """Media candidates: a known media site, or a video post."""
    return (F.col("domain_unified").isin(*MEDIA_DOMAINS)
            | F.coalesce(F.col("is_video"), F.lit(False)))


def filter_media_candidates(df: DataFrame) -> DataFrame:
    """Keep media candidates; expects ``domain_unified``."""
    return df.filter(is_candidate())


def route() -> Column:
    d = F.col("domain_unified")
    return (F.when(d.isin(*VIDEO_DOMAINS), F.lit("video"))
            .when(d.isin(*SONG_DOMAINS), F.lit("song"))
            .otherwise(F.lit("generic")))


def missing_url() -> Column:
    """Null, empty or `No URL`; white space alone is a URL."""
    u = F.col("url")
    return u.isNull() | u.isin(*MISSING_URLS)


def target_path() -> Column:
    """Store-relative target file of a routed candidate (expects ``route``)."""
    title = F.substring(safe_name(F.coalesce(F.col("title"), F.col("id"))), 1, TITLE_CODE_POINTS)
    basename = url_basename("url")
    generic = (F.when(missing_url(), F.lit(None).cast("string"))
               .when(basename.contains("."),
                     F.concat(F.lit("others/"), safe_name("id"), F.lit("_"), basename))
               .otherwise(F.concat(F.lit("others/"), safe_name("id"), F.lit(".mp3"))))
    r = F.col("route")
    return (F.when(r == "video", F.concat(F.lit("reddit/"), F.col("id"), F.lit("_"), title, F.lit(".mp4")))
            .when(r == "song", F.concat(F.lit("suno/"), F.col("id"), F.lit(".mp3")))
            .when(r == "generic", generic))


def fetch_url() -> Column:
    """The URL to GET for a routed, non-skipped candidate, or null if unresolvable."""
    r = F.col("route")
    return (F.when(F.col("skip_reason").isNotNull(), F.lit(None).cast("string"))
            .when(r == "video", video_url())
            .when(r == "song", song_cdn_url(song_id_by_path("url")))
            .when(r == "generic", F.col("url")))


def plan_candidates(df: DataFrame, flairs: Sequence[str] | None = DEFAULT_FLAIRS,
                    keep_all: bool = False) -> DataFrame:
    """Add the harvest plan columns to posts, without touching the store.

    Adds ``domain_unified``, ``candidate``, ``route``, ``target_path``,
    ``skip_reason`` and ``fetch_url``. With ``keep_all`` every input row is
    kept and non-candidates get null plan columns; otherwise only flair
    candidates remain. ``flairs=None`` skips the flair test.
    """
    flair = is_flair(flairs) if flairs is not None else F.lit(True)
    out = with_domain(df).withColumn("candidate", flair & is_candidate())
    if not keep_all:
        out = out.filter("candidate")
    cand = F.col("candidate")
    return (out
            .withColumn("route", F.when(cand, route()))
            .withColumn("target_path", target_path())
            .withColumn("skip_reason", F.when(cand & missing_url(), F.lit(SKIP_NO_URL)))
            .withColumn("fetch_url", fetch_url()))


def domain_counts(posts: DataFrame, flairs: Sequence[str] = DEFAULT_FLAIRS) -> DataFrame:
    """Flair posts per unified domain, repeated copies included."""
    return (filter_flair(posts, flairs).select(unify_domain("domain").alias("domain_unified"))
            .groupBy("domain_unified").agg(F.count(F.lit(1)).alias("n_posts")))


def top_domains(posts: DataFrame, n: int = 10, flairs: Sequence[str] = DEFAULT_FLAIRS) -> DataFrame:
    """The ``n`` most frequent unified domains of flair posts, ties by name."""
    from pyspark.sql import Window

    top = domain_counts(posts, flairs).orderBy(F.desc("n_posts"), F.asc("domain_unified")).limit(n)
    w = Window.orderBy(F.desc("n_posts"), F.asc("domain_unified"))
    return top.select(F.row_number().over(w).alias("rank"), "domain_unified", "n_posts")


def filter_match_counts(posts: DataFrame, flairs: Sequence[str] = DEFAULT_FLAIRS) -> DataFrame:
    """One row: flair posts, flair media candidates, and song-pattern URL rows."""
    d = with_domain(posts)
    flair = is_flair(flairs)
    return d.agg(
        F.count_if(flair).alias("n_flair"),
        F.count_if(flair & is_candidate()).alias("n_candidates"),
        F.count_if(F.coalesce(F.col("url").rlike(SONG_SITE_PATTERN), F.lit(False))).alias("n_song_urls"),
    )


# The song-site test of URL-column harvests is a regular expression; `.` matches any character.
SONG_SITE_PATTERN = "suno.com"
# The song-site test of URL-list harvests is literal text.
SONG_SITE_TEXT = "suno.com"


def filter_song_urls(records: DataFrame, url_field: str = "url") -> DataFrame:
    """Rows whose URL column matches the song-site pattern (no trimming)."""
    return records.filter(F.col(url_field).rlike(SONG_SITE_PATTERN))


def song_target_path(id_field: str = "id") -> Column:
    """`suno/<id>_<song_id>.mp3`, or `suno/<song_id>.mp3` without an id."""
    sid = F.col("song_id")
    return F.when(sid.isNotNull(), F.concat(
        F.lit("suno/"), F.concat_ws("_", F.nullif(F.col(id_field), F.lit("")), sid), F.lit(".mp3")))


def with_song_ids(records: DataFrame, url_field: str = "url", strict: bool = True) -> DataFrame:
    fn = song_id_strict if strict else song_id_by_path
    return records.withColumn("song_id", fn(url_field))


def shared_songs(posts: DataFrame, flairs: Sequence[str] = DEFAULT_FLAIRS) -> DataFrame:
    """Song ids posted under at least two distinct post ids."""
    songs = (plan_candidates(posts.select("seq", "id", "url", "domain", "link_flair_text",
                                          "is_video", "title", "secure_media"), flairs)
             .filter(F.col("route") == "song")
             .withColumn("song_id", song_id_by_path("url"))
             .filter(F.col("song_id").isNotNull() & (F.col("song_id") != "")))
    per_post = songs.groupBy("song_id", "id").agg(F.min("seq").alias("first_seq"))
    return (per_post.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.min("first_seq").alias("first_seq"))
            .filter(F.col("n_posts") >= 2))

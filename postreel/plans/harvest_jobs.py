"""Media-harvest jobs over the archive tables.

Each function takes a session and the folder holding the tables
(``<base>/<table>.parquet``) and returns a DataFrame. Planning jobs are pure
DataFrame transformations. Jobs that fetch run ``plans.harvest`` into a new
store folder under the shared root, with the recorded host answers
(``http_responses``) standing in for the network, and return tables read
back from what the run saved.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postreel.functions import (
    post_link, safe_name, song_cdn_url, song_id_by_path, song_id_strict, unify_domain, video_url,
)
from postreel.operators import posts as P
from postreel.operators import reports as R
from postreel.operators import store as S
from postreel.operators.fetch import RecordedTransport
from postreel.plans import harvest as H
from postreel.plans.store_audit import audit_store
from postreel.session import run_folder
from postreel.sources import tables

# Candidates a limited harvest takes, in file order.
DEFAULT_MAX_ITEMS = 1_000


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return tables.posts(spark, base)


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return tables.media_files(spark, base)


def _candidates(spark: SparkSession, base: str) -> DataFrame:
    return P.plan_candidates(_posts(spark, base).select(*H.PLAN_COLUMNS))


def _plan(spark: SparkSession, base: str) -> DataFrame:
    return H.plan_posts(_posts(spark, base), _listing(spark, base))


# --- row-wise columns --------------------------------------------------------

def unify_domains(spark: SparkSession, base: str) -> DataFrame:
    """Unified domain of every post: the harvest's routing key."""
    return _posts(spark, base).select("seq", unify_domain("domain").alias("domain_unified"))


def song_ids_by_path(spark: SparkSession, base: str) -> DataFrame:
    """Song id of every post URL by the lenient path rule."""
    return _posts(spark, base).select("seq", song_id_by_path("url").alias("song_id"))


def song_ids_strict(spark: SparkSession, base: str) -> DataFrame:
    """Song id of every post URL by the strict rule of URL harvests."""
    return _posts(spark, base).select("seq", song_id_strict("url").alias("song_id"))


def song_fetch_urls(spark: SparkSession, base: str) -> DataFrame:
    """Song file URL on the song CDN for every post."""
    return _posts(spark, base).select("seq", song_cdn_url(song_id_by_path("url")).alias("song_url"))


def video_fetch_urls(spark: SparkSession, base: str) -> DataFrame:
    """Direct video URL of every post, where it can be had."""
    return _posts(spark, base).select("seq", video_url().alias("video_url"))


def safe_names(spark: SparkSession, base: str) -> DataFrame:
    """File-name-safe post ids and titles (titles cut to 50 code points)."""
    return _posts(spark, base).select(
        "seq", safe_name("id").alias("safe_id"),
        F.substring(safe_name("title"), 1, P.TITLE_CODE_POINTS).alias("safe_title"))


def post_links(spark: SparkSession, base: str) -> DataFrame:
    """Web link of every post."""
    return _posts(spark, base).select("seq", post_link("permalink").alias("post_link"))


# --- selection and routing -----------------------------------------------------

def filter_flair(spark: SparkSession, base: str) -> DataFrame:
    """Posts with one of the song flairs."""
    return P.filter_flair(_posts(spark, base)).select("seq", "link_flair_text")


def domain_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flair posts per unified domain."""
    return P.domain_counts(_posts(spark, base))


def top_domains(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent unified domains of flair posts."""
    return P.top_domains(_posts(spark, base))


def filter_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many posts pass each harvest filter."""
    return P.filter_match_counts(_posts(spark, base))


def filter_media_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Flair posts on a media site or flagged as video."""
    return _candidates(spark, base).select("seq", "domain_unified", "is_video")


def flag_missing_url(spark: SparkSession, base: str) -> DataFrame:
    """Media candidates without a usable URL."""
    return _candidates(spark, base).select("seq", P.missing_url().alias("missing_url"))


def route_by_domain(spark: SparkSession, base: str) -> DataFrame:
    """Fetch route of every media candidate."""
    return _candidates(spark, base).select("seq", "domain_unified", "route")


def target_paths(spark: SparkSession, base: str) -> DataFrame:
    """Store-relative target file of every media candidate."""
    return _candidates(spark, base).select("seq", "route", "target_path")


def shared_songs(spark: SparkSession, base: str) -> DataFrame:
    """Song ids posted under more than one post id."""
    return P.shared_songs(_posts(spark, base))


# --- the media store -----------------------------------------------------------

def scan_media_store(spark: SparkSession, base: str) -> DataFrame:
    """Files present in the store, with folder, name and stem."""
    return S.present_files(_listing(spark, base)).select("path", "length", "folder", "file_name", "stem")


def skip_existing_by_path(spark: SparkSession, base: str) -> DataFrame:
    """Candidates whose exact target file is present."""
    present = S.present_files(_listing(spark, base))
    cand = _candidates(spark, base).filter(F.col("target_path").isNotNull())
    return (S.mark_existing_by_path(cand, present)
            .select("seq", "target_path", F.col("path_exists").alias("exists")))


def skip_existing_by_stem(spark: SparkSession, base: str) -> DataFrame:
    """Generic candidates with a stored `<safe id>.*` file."""
    present = S.present_files(_listing(spark, base))
    cand = _candidates(spark, base).filter(F.col("route") == "generic")
    return S.mark_existing_by_stem(cand, present).select("seq", F.col("stem_path").alias("existing_path"))


def fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """Route, fetch URL, target and reuse of every media candidate."""
    return _plan(spark, base).select("seq", "id", "route", "skip_reason", "fetch_url",
                                     "target_path", "reused", "reused_path")


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per route, with skipped, reusable and unresolved rows."""
    plan = _plan(spark, base)
    live = F.col("skip_reason").isNull() & ~F.col("reused")
    return plan.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("skip_reason") == P.SKIP_NO_URL).alias("n_no_url"),
        F.count_if(F.col("reused")).alias("n_reused"),
        F.count_if(live & F.col("fetch_url").isNull()).alias("n_unresolved"))


def first_n_candidates(spark: SparkSession, base: str, n: int | None = DEFAULT_MAX_ITEMS) -> DataFrame:
    """The first ``n`` planned candidates in file order, with their position.

    The plan has one row per candidate, so the candidates' ``seq`` suffice (no
    store lookup). The top-``n`` is taken per partition and merged, so no task
    holds more than ``n`` rows; the position is numbered on those rows only.
    """
    plan = _candidates(spark, base).select("seq")
    if n is not None and n > 0:
        plan = plan.orderBy("seq").limit(n)
    return plan.select("seq", F.row_number().over(Window.orderBy("seq")).alias("position"))


# --- URL columns and URL lists -------------------------------------------------

def filter_song_urls(spark: SparkSession, base: str) -> DataFrame:
    """Post rows whose URL matches the song-site pattern."""
    return P.filter_song_urls(_posts(spark, base)).select("seq", "id", "url")


def song_target_paths(spark: SparkSession, base: str) -> DataFrame:
    """Song file names of the kept URL rows, prefixed by the record id."""
    kept = P.filter_song_urls(_posts(spark, base)).select("seq", "id", "url")
    return (P.with_song_ids(kept).withColumn("target_path", P.song_target_path("id"))
            .select("seq", "song_id", "target_path"))


def read_url_list(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank URL-list lines, stripped."""
    return H.read_url_list(tables.url_lines(spark, base))


def screen_url_list(spark: SparkSession, base: str) -> DataFrame:
    """URL-list entries with the reason they are skipped, if any."""
    return H.screen_url_list(H.read_url_list(tables.url_lines(spark, base))) \
        .select("line_id", "url", "skip_reason")


# --- jobs that fetch -----------------------------------------------------------

def _transport(spark: SparkSession, base: str) -> RecordedTransport:
    return RecordedTransport(tables.http_responses(spark, base))


def run_post_harvest(spark: SparkSession, base: str) -> H.PostHarvest:
    """Harvest every flair post into a new store folder and save the run."""
    folder = run_folder(spark, "harvest-posts")
    store = os.path.join(folder, "media")
    return H.harvest_posts(spark, _posts(spark, base), _listing(spark, base), _transport(spark, base),
                           store, output_dir=os.path.join(folder, "run"))


def harvest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of every flair post with its download outcome."""
    return run_post_harvest(spark, base).manifest.select(
        "seq", "id", "domain_unified", "download_path", "download_status", "reused")


def fetch_media(spark: SparkSession, base: str) -> DataFrame:
    """One fetch outcome per planned, missing target."""
    return run_post_harvest(spark, base).outcomes


def attach_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Harvest outcomes written back onto every post row by position."""
    manifest = run_post_harvest(spark, base).manifest
    return R.attach_outcomes(_posts(spark, base), manifest).select("seq", "download_path", "download_status")


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Manifest rows per download status text."""
    return R.status_counts(run_post_harvest(spark, base).manifest)


def manifest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Attempted candidates, successes, failures and shares of the manifest."""
    return R.manifest_summary(run_post_harvest(spark, base).manifest)


def retry_failed_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Rows the follow-up run must fetch: their target failed in the first run."""
    run = run_post_harvest(spark, base)
    failed = run.outcomes.filter(~F.col("ok")).select(F.col("target_path").alias("_t"))
    needs = (run.plan.filter(F.col("candidate") & F.col("skip_reason").isNull() & ~F.col("reused"))
             .select("seq", "target_path", "fetch_url"))
    return needs.join(failed, needs["target_path"] == failed["_t"], "left_semi")


def run_url_column_harvest(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "harvest-url-column")
    return H.harvest_url_column(spark, _posts(spark, base), _listing(spark, base),
                                _transport(spark, base), os.path.join(folder, "media"),
                                output_dir=os.path.join(folder, "run"))


def run_url_list_harvest(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "harvest-url-list")
    return H.harvest_url_list(spark, tables.url_lines(spark, base), _listing(spark, base),
                              _transport(spark, base), os.path.join(folder, "media"),
                              output_dir=os.path.join(folder, "run"))


def harvest_url_column(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every song URL in the posts' URL column."""
    return run_url_column_harvest(spark, base).select("seq", "url", "id", "status", "filepath", "reused")


def harvest_url_list(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every non-blank URL-list line."""
    return run_url_list_harvest(spark, base).select("line_id", "list_name", "url", "status",
                                                    "filepath", "reused")


def outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of both URL harvests, one row per job."""
    col = R.outcome_summary(run_url_column_harvest(spark, base), "url_column")
    lst = R.outcome_summary(run_url_list_harvest(spark, base), "url_list")
    return col.unionByName(lst)


def url_report(spark: SparkSession, base: str) -> DataFrame:
    """The run report of both URL harvests, one row per job."""
    col = R.url_report(run_url_column_harvest(spark, base), "url_column", "seq", "id")
    lst = R.url_report(run_url_list_harvest(spark, base), "url_list", "line_id", None)
    return col.unionByName(lst)


def harvest_song_library(spark: SparkSession, base: str) -> DataFrame:
    """Every song linked in posts or URL lists, fetched once into the library."""
    folder = run_folder(spark, "song-library")
    links = H.song_links(_posts(spark, base), tables.url_lines(spark, base))
    return H.harvest_song_library(spark, links, _listing(spark, base), _transport(spark, base),
                                  os.path.join(folder, "media"), os.path.join(folder, "run"))


def audit_media_store(spark: SparkSession, base: str) -> DataFrame:
    """What can be deleted from the media store, and how many harvests use the rest."""
    return audit_store(_listing(spark, base), _posts(spark, base), tables.url_lines(spark, base))

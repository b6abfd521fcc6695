"""The media harvest jobs: plan, fetch once, then report from saved outcomes.

* ``plan_posts``: posts -> fetch plan (route, fetch URL, target, reuse).
* ``harvest_posts``: posts -> files in the store + a manifest of every flair post.
* ``harvest_url_column``: any table with a URL column -> songs + per-URL outcomes.
* ``harvest_url_list``: URL lists -> songs + per-entry outcomes.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.functions import song_cdn_url, song_id_strict, strip_space
from postreel.operators import posts as P
from postreel.operators import reports as R
from postreel.operators import store as S
from postreel.operators.fetch import fetch_targets
from postreel.operators.keys import spread_null_key
from postreel.operators.songs import song_file
from postreel.sources.media_store import list_store
from postreel.session import save_table

# The harvest needs only these post columns; the scan reads nothing else.
PLAN_COLUMNS = ("seq", "id", "title", "url", "domain", "link_flair_text", "is_video", "secure_media")


def store_listing(spark: SparkSession, known: DataFrame | None, store_root: str | None) -> DataFrame:
    """Files already present: a known listing plus what the store holds now,
    one row per path (the larger length when both list it)."""
    parts = []
    if known is not None:
        parts.append(known.select("path", "length"))
    if store_root is not None:
        parts.append(list_store(spark, store_root).select("path", "length"))
    if len(parts) == 1:
        return parts[0]
    return parts[0].unionByName(parts[1]).groupBy("path").agg(F.max("length").alias("length"))


def first_n(plan: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows by ``seq``; ``None``, 0 or negative means all.

    Skipped and reused rows use up the limit. The ``n`` smallest ``seq`` come
    from a top-n (at most ``n`` rows per task, merged), and the plan keeps
    them through a semi-join, so ``seq`` may be any orderable value (a number,
    or the file-order struct of a JSON-lines export).
    """
    if n is None or n <= 0:
        return plan
    keep = plan.select("seq").orderBy("seq").limit(n)
    return plan.join(keep, "seq", "left_semi")


def plan_posts(posts: DataFrame, listing: DataFrame | S.StoreLookup, flairs: Sequence[str] = P.DEFAULT_FLAIRS,
               force: bool = False, keep_all: bool = False, max_items: int | None = None) -> DataFrame:
    """Posts -> fetch plan with reuse; see ``operators.posts.plan_candidates``.

    Only the columns planning needs are carried (not post bodies), so the
    store lookups shuffle narrow rows.
    """
    cols = [c for c in PLAN_COLUMNS if c in posts.columns]
    absent = {c: F.lit(None).cast("string") for c in ("id", "title") if c not in posts.columns}
    planned = P.plan_candidates(posts.select(*cols).withColumns(absent), flairs, keep_all)
    if max_items is not None and max_items > 0:
        limited = first_n(planned.filter("candidate"), max_items).select("seq").withColumn("_in", F.lit(True))
        planned = (planned.join(limited, "seq", "left")
                   .withColumn("candidate", F.col("candidate") & F.coalesce("_in", F.lit(False)))
                   .drop("_in"))
        for c in ("route", "target_path", "skip_reason", "fetch_url"):
            planned = planned.withColumn(c, F.when(F.col("candidate"), F.col(c)))
    return S.attach_reuse(planned, listing, force)


def fetch_requests(plan: DataFrame) -> DataFrame:
    """Rows that need a fetch: planned, not skipped, not reused."""
    return (plan.filter(F.col("candidate") & F.col("skip_reason").isNull() & ~F.col("reused"))
            .select("target_path", "fetch_url", "seq"))


def join_outcomes(df: DataFrame, outcomes: DataFrame, needs: str) -> DataFrame:
    """Attach ``ok`` of each row's target; rows where ``needs`` is false get null."""
    key = spread_null_key(F.when(F.col(needs), F.col("target_path")), F.col("seq"))
    o = outcomes.select(F.col("target_path").alias("_t"), F.col("ok"))
    return df.withColumn("_k", key).join(o, F.col("_k") == F.col("_t"), "left").drop("_k", "_t")


def _saved(spark: SparkSession, df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Save a plan once before fetching, so the fetch and every report read
    the same rows (the store changes while the fetch runs) and a lost executor
    recomputes from the saved plan."""
    if output_dir is None:
        return save_table(spark, df, name)
    folder = os.path.join(output_dir, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class PostHarvest:
    plan: DataFrame
    outcomes: DataFrame
    manifest: DataFrame


def harvest_posts(spark: SparkSession, posts: DataFrame, listing: DataFrame, transport,
                  store_root: str, flairs: Sequence[str] = P.DEFAULT_FLAIRS,
                  force: bool = False, max_items: int | None = None,
                  output_dir: str | None = None) -> PostHarvest:
    """Posts -> media files and a manifest of every flair post.

    The manifest keeps all post columns and adds ``domain_unified``,
    ``download_path``, ``download_status`` (and ``reused``); planning and
    fetching carry only the narrow plan columns. When
    ``output_dir`` is given, the manifest is written there as JSON lines with
    null fields kept, next to the status breakdown and the summary.
    """
    listing = store_listing(spark, listing, store_root)
    flair_posts = P.filter_flair(posts, flairs)
    plan = _saved(spark, plan_posts(flair_posts, listing, flairs, force, keep_all=True, max_items=max_items),
                  output_dir, "plan")
    outcomes = fetch_targets(spark, fetch_requests(plan), transport, store_root,
                             os.path.join(output_dir, "outcomes") if output_dir else None)
    needs = F.col("candidate") & F.col("skip_reason").isNull() & ~F.coalesce(F.col("reused"), F.lit(False))
    labels = (R.label_manifest(join_outcomes(plan.withColumn("_needs", needs), outcomes, "_needs"))
              .select("seq", "domain_unified", "download_path", "download_status", "reused"))
    # Every flair post has exactly one plan row (seq is unique): join the
    # whole posts back once, at the end.
    manifest = flair_posts.join(labels, "seq")
    if output_dir:
        saved = os.path.join(output_dir, "manifest_table")
        manifest.write.mode("errorifexists").parquet(saved)
        manifest = spark.read.parquet(saved)
        R.write_manifest(manifest.drop("reused"), os.path.join(output_dir, "manifest"))
        R.status_counts(manifest).write.mode("errorifexists").json(os.path.join(output_dir, "status_counts"))
        R.manifest_summary(manifest).write.mode("errorifexists").json(os.path.join(output_dir, "summary"))
    return PostHarvest(plan, outcomes, manifest)


def _song_outcomes(spark, rows: DataFrame, listing: DataFrame, transport, store_root: str,
                   outcome_dir: str | None) -> DataFrame:
    """Shared tail of the URL harvests: reuse, fetch once per target, label."""
    present = S.present_files(listing).select(F.col("path").alias("_stored"))
    key = spread_null_key(F.col("target_path"), F.col("seq"))
    marked = (rows.withColumn("_pk", key)
              .join(present, F.col("_pk") == F.col("_stored"), "left")
              .withColumn("reused", F.col("_stored").isNotNull())
              .drop("_pk", "_stored"))
    marked = _saved(spark, marked, os.path.dirname(outcome_dir) if outcome_dir else None, "plan")
    live = F.col("screened") & F.col("song_id").isNotNull()
    requests = (marked.filter(live & ~F.col("reused"))
                .select("target_path", F.col("fetch_url"), "seq"))
    outcomes = fetch_targets(spark, requests, transport, store_root, outcome_dir)
    joined = join_outcomes(marked.withColumn("_needs", live & ~F.col("reused")), outcomes, "_needs")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    status = (F.when(~F.col("screened"), F.lit("skipped"))
              .when(F.col("song_id").isNull(), F.lit("failed"))
              .when(F.col("reused") | ok, F.lit("success"))
              .otherwise(F.lit("failed")))
    return (joined.withColumn("status", status)
            .withColumn("filepath", F.when(F.col("status") == "success", F.col("target_path")))
            .withColumn("reused", F.col("status").eqNullSafe("success") & F.col("reused"))
            .drop("_needs", "ok"))


def harvest_url_column(spark: SparkSession, records: DataFrame, listing: DataFrame, transport,
                       store_root: str, url_field: str = "url", id_field: str = "id",
                       order_field: str = "seq", max_items: int | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Songs named in a table's URL column -> one outcome row per kept record.

    Keeps rows whose URL matches the song-site pattern, names each file
    ``suno/<id>_<song id>.mp3`` and fetches it from the song CDN unless it is
    present. Columns: ``seq, url, id, status, filepath, reused`` plus
    ``song_id`` and ``target_path``.
    """
    listing = store_listing(spark, listing, store_root)
    kept = (P.filter_song_urls(records, url_field)
            .select(F.col(order_field).alias("seq"), F.col(url_field).alias("url"),
                    (F.col(id_field) if id_field in records.columns else F.lit(None)).cast("string").alias("id")))
    kept = first_n(kept, max_items)
    rows = (kept.withColumn("song_id", song_id_strict("url"))
            .withColumn("target_path", P.song_target_path("id"))
            .withColumn("fetch_url", song_cdn_url("song_id"))
            .withColumn("screened", F.lit(True)))
    out = _song_outcomes(spark, rows, listing, transport, store_root,
                         os.path.join(output_dir, "outcomes") if output_dir else None).drop("screened")
    if output_dir:
        out = _write_url_reports(spark, out, "url_column", "seq", "id", output_dir)
    return out


SKIP_OTHER_SITE = "other_site"


def read_url_list(lines: DataFrame) -> DataFrame:
    """URL list lines -> ``(line_id, list_name, url)``, stripped, blanks dropped."""
    return (lines.select("line_id", "list_name", strip_space("line").alias("url"))
            .filter(F.col("url") != ""))


def screen_url_list(urls: DataFrame) -> DataFrame:
    """Add ``skip_reason``: `other_site` unless the URL holds the literal song-site text."""
    return urls.withColumn("skip_reason", F.when(~F.col("url").contains(P.SONG_SITE_TEXT),
                                                 F.lit(SKIP_OTHER_SITE)))


def harvest_url_list(spark: SparkSession, lines: DataFrame, listing: DataFrame, transport,
                     store_root: str, output_dir: str | None = None) -> DataFrame:
    """Songs named in URL lists -> one outcome row per non-blank line.

    Off-site lines are ``skipped``; the rest are named ``suno/<song id>.mp3``
    and fetched from the song CDN unless present. Columns: ``line_id,
    list_name, url, status, filepath, reused`` plus ``song_id``, ``target_path``.
    """
    listing = store_listing(spark, listing, store_root)
    screened = screen_url_list(read_url_list(lines))
    sid = F.when(F.col("skip_reason").isNull(), song_id_strict("url"))
    rows = (screened.withColumn("seq", F.col("line_id"))
            .withColumn("screened", F.col("skip_reason").isNull())
            .withColumn("song_id", sid)
            .withColumn("target_path", song_file())
            .withColumn("fetch_url", song_cdn_url("song_id")))
    out = (_song_outcomes(spark, rows, listing, transport, store_root,
                          os.path.join(output_dir, "outcomes") if output_dir else None)
           .drop("screened", "seq"))
    if output_dir:
        out = _write_url_reports(spark, out, "url_list", "line_id", None, output_dir)
    return out


def song_links(records: DataFrame, lines: DataFrame, url_field: str = "url") -> DataFrame:
    """Every song-site link of a table's URL column and of URL lists, as ``source``
    (``posts`` or ``lists``), ``url`` and ``song_id`` (null if the link names none)."""
    posted = P.filter_song_urls(records, url_field).select(F.lit("posts").alias("source"), F.col(url_field).alias("url"))
    listed = (screen_url_list(read_url_list(lines)).filter(F.col("skip_reason").isNull())
              .select(F.lit("lists").alias("source"), "url"))
    return posted.unionByName(listed).withColumn("song_id", song_id_strict("url"))


def harvest_song_library(spark: SparkSession, links: DataFrame, listing: DataFrame | None, transport,
                         store_root: str, output_dir: str | None = None) -> DataFrame:
    """Fetch every linked song once, into one file named by its id.

    ``links`` come from ``song_links``. Returns one row per song: ``song_id,
    n_post_links, n_list_links, status, filepath, reused``. With ``output_dir`` the
    links that name no song are reported there, with how often each occurs.
    """
    listing = store_listing(spark, listing, store_root)
    if output_dir:
        (links.filter(F.col("song_id").isNull()).groupBy("source", "url").agg(F.count(F.lit(1)).alias("n_links"))
         .write.mode("errorifexists").parquet(os.path.join(output_dir, "links_without_song")))
    songs = (links.filter(F.col("song_id").isNotNull()).groupBy("song_id")
             .agg(F.count_if(F.col("source") == "posts").alias("n_post_links"),
                  F.count_if(F.col("source") == "lists").alias("n_list_links"))
             .withColumn("seq", F.col("song_id")).withColumn("screened", F.lit(True))
             .withColumn("target_path", song_file()).withColumn("fetch_url", song_cdn_url("song_id")))
    out = _song_outcomes(spark, songs, listing, transport, store_root,
                         os.path.join(output_dir, "outcomes") if output_dir else None)
    return out.select("song_id", "n_post_links", "n_list_links", "status", "filepath", "reused")


def _write_url_reports(spark: SparkSession, out: DataFrame, job: str, order: str,
                       id_col: str | None, output_dir: str) -> DataFrame:
    """Save the outcome rows once, then write the summary and the report from them."""
    saved = os.path.join(output_dir, "entries")
    out.write.mode("errorifexists").parquet(saved)
    out = spark.read.parquet(saved)
    R.outcome_summary(out, job).write.mode("errorifexists").json(os.path.join(output_dir, "summary"))
    R.write_report(out, order, id_col, os.path.join(output_dir, "report"))
    return out

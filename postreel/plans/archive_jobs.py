"""Archive jobs: entity figures, request checks, exports and page streams.

Each ``*_query`` function takes a session and the folder holding the archive
tables (``<base>/<table>.parquet``) and returns a DataFrame. The export job
(``export_archive``) also writes the archive, its rejected requests, the
quarantine of records without a time and its progress figures, under a new
folder of the shared root.
"""

from __future__ import annotations

import functools
import json
import operator
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.functions import created_seconds
from postreel.operators import archive as A
from postreel.operators import pages as G
from postreel.operators.threads import comments_without_post, current_comments, discussion_threads
from postreel.session import run_folder, save_table, ship_package
from postreel.sources import tables
from postreel.sources.archive_api import ArchiveSearchSource, register_source
from postreel.sources.archive_files import write_archive

# Default range of the time-range query: the first half of 2024, in epoch ms.
HALF_YEAR_START_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z
HALF_YEAR_END_MS = 1_719_792_000_000    # 2024-07-01T00:00:00Z
DEFAULT_ELAPSED_S = 60.0
PAIRS_PER_TASK = 10_000_000


def _records(spark: SparkSession, base: str) -> DataFrame:
    return A.records(tables.posts(spark, base), tables.comments(spark, base))


def _entity_records(spark: SparkSession, base: str) -> DataFrame:
    return A.entity_records(_records(spark, base))


def _validated(spark: SparkSession, base: str) -> DataFrame:
    return A.validate_entities(tables.entities(spark, base), _entity_records(spark, base))


def _bounds(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests with their ranges, saved: the small side of the archive joins."""
    bounds = A.entity_time_bounds(_validated(spark, base)).select(
        "request_id", *A.ENTITY_KEY, "start_ms", "end_ms")
    return save_table(spark, bounds, "request-bounds")


def entity_earliest_query(spark: SparkSession, base: str) -> DataFrame:
    """Time of each entity's first archived record."""
    return A.entity_earliest(_entity_records(spark, base))


def entity_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct posts and comments per entity."""
    return A.entity_counts(_entity_records(spark, base))


def entity_count_labels_query(spark: SparkSession, base: str) -> DataFrame:
    """Short labels of each entity's post and comment counts."""
    return A.entity_count_labels(A.entity_counts(_entity_records(spark, base)))


def approx_entity_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct post and comment counts per community."""
    return A.approx_entity_counts(_records(spark, base))


def validate_entities_query(spark: SparkSession, base: str) -> DataFrame:
    """Status and figures of every export request."""
    return _validated(spark, base).select("request_id", "status", "earliest_s", "n_posts", "n_comments")


def entity_time_bounds_query(spark: SparkSession, base: str) -> DataFrame:
    """Epoch-ms range of every valid export request."""
    return _bounds(spark, base).select("request_id", "start_ms", "end_ms")


def requested_blocks(spark: SparkSession, requests: DataFrame, ent_records: DataFrame, columns: Sequence[str],
                     key: Sequence[str] = A.ENTITY_KEY) -> DataFrame:
    """The ``columns`` of the requested records in blocks to join with ``requests``; see ``record_blocks``."""
    records = ent_records.select(*A.ENTITY_KEY, "kind", *columns)
    sizes = save_table(spark, A.requested_sizes(requests, records, key), "requested-sizes")
    # Blocks are small and their pairs many, so the pairs decide the number of tasks.
    n_pairs = sizes.agg(F.sum(F.col("n_records") * F.col("n_requests"))).first()[0] or 0
    return A.record_blocks(records, sizes, 1 + n_pairs // PAIRS_PER_TASK, columns)


def filter_entity_query(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every valid request's entity, with no time bound."""
    ok = _bounds(spark, base).select("request_id", *A.ENTITY_KEY)
    blocks = requested_blocks(spark, ok, _entity_records(spark, base), ["seq"])
    return A.filter_entity(ok, blocks).select("request_id", "kind", F.inline("block"))


def filter_time_range_query(spark: SparkSession, base: str,
                            start_ms: int = HALF_YEAR_START_MS,
                            end_ms: int | None = HALF_YEAR_END_MS) -> DataFrame:
    """Posts created in ``[start_ms, end_ms)``."""
    posts = tables.posts(spark, base).select("seq", created_seconds("created_utc").alias("created_s"))
    return A.filter_time_range(posts, start_ms, end_ms)


def combine_kinds_query(spark: SparkSession, base: str) -> DataFrame:
    """Posts and comments in one record table."""
    return A.combine_kinds(tables.posts(spark, base), tables.comments(spark, base))


def order_by_time_query(spark: SparkSession, base: str) -> DataFrame:
    """Position of each record in its community's oldest-first order, per kind."""
    recs = _records(spark, base).select("kind", "seq", "id", "subreddit", "created_s")
    return A.order_by_time(recs).select("kind", "seq", "subreddit", "position")


def export_rows_query(spark: SparkSession, base: str) -> DataFrame:
    """The rows an export of all valid requests holds, without writing them."""
    return A.export_rows(_bounds(spark, base), _entity_records(spark, base)) \
        .select("request_id", "kind", "seq", "id", "created_s")


def ingest_progress_query(spark: SparkSession, base: str,
                          elapsed_s: float = DEFAULT_ELAPSED_S) -> DataFrame:
    """Items, latest time and rate per request and kind of an export."""
    return A.ingest_progress(export_rows_query(spark, base), elapsed_s)


def resume_cursors_query(spark: SparkSession, base: str) -> DataFrame:
    """Restart points of an interrupted export, per valid request and kind."""
    return A.resume_cursors(_bounds(spark, base), export_rows_query(spark, base))


def late_records_query(spark: SparkSession, base: str) -> DataFrame:
    """Posts captured after newer posts of their community."""
    posts = tables.posts(spark, base).select(
        "seq", "subreddit", "retrieved_utc", created_seconds("created_utc").alias("created_s"))
    return A.late_records(posts).select("seq", "subreddit", "created_s", "cursor_s", "behind_s")


# --- saved search responses -------------------------------------------------

def _parsed_pages(spark: SparkSession, base: str) -> DataFrame:
    return G.parse_pages(tables.search_pages(spark, base))


def unpack_pages_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every usable search response; the failed
    attempts are reported with their status and error under a new folder."""
    parsed = _parsed_pages(spark, base)
    G.failed_pages(parsed).write.mode("errorifexists").parquet(
        os.path.join(run_folder(spark, "unpack-pages"), "failed_pages"))
    return G.unpack_pages(parsed).select("page_id", "pos", "id", "created_s")


def failed_pages_query(spark: SparkSession, base: str) -> DataFrame:
    """Failed search attempts with their stream, status and error text."""
    return G.failed_pages(_parsed_pages(spark, base))


def _read_pages(spark: SparkSession, base: str) -> DataFrame:
    """The saved responses, read once for every step that follows."""
    return save_table(spark, G.read_pages(_parsed_pages(spark, base)), "read-pages")


def archive_scan(pages: DataFrame) -> DataFrame:
    """The record stream of every request, rebuilt from pages that ``read_pages`` has read.

    A stream whose retry budget ran out fails the task that reads it.
    """
    scan = G.first_occurrences(G.page_records(pages))
    return G.fail_aborted_streams(scan, G.retry_budget(pages))


def archive_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """Each request's records once, without loss or repeats at page breaks;
    records without a time go to a quarantine under a new folder."""
    pages = _read_pages(spark, base)
    G.quarantined_records(G.page_records(pages)).write.mode("errorifexists").parquet(
        os.path.join(run_folder(spark, "archive-scan"), "quarantine"))
    return archive_scan(pages).select(*G.STREAM_KEY, "id", "created_s", "page_id")


def retry_budget_check_query(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, failures and the longest failure run of every request stream."""
    attempts = _parsed_pages(spark, base).select("page_id", *G.STREAM_KEY, "usable")
    return G.retry_budget(save_table(spark, attempts, "page-attempts")).select(
        *G.STREAM_KEY, "attempts", "failed", "max_run", "aborted")


def dense_seconds_query(spark: SparkSession, base: str) -> DataFrame:
    """Seconds holding more records than any page of their stream."""
    pages = _read_pages(spark, base)
    return G.dense_seconds(archive_scan(pages), G.page_max(pages)).select(
        *G.STREAM_KEY, "created_s", "n_records", "page_max")


# --- live archive source -----------------------------------------------------

def read_service(spark: SparkSession, requests: list[dict], slices: int = 1, **options: str) -> DataFrame:
    """Every record the archive service returns for ``requests``, as the
    ``archive_search`` source yields it."""
    ship_package(spark)
    register_source(spark)
    reader = (spark.read.format(ArchiveSearchSource.name())
              .option("requests", json.dumps(requests)).option("slices", str(slices)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def live_archive_scan(spark: SparkSession, requests: list[dict], slices: int = 1,
                      **options: str) -> DataFrame:
    """Page the archive search service for ``requests`` on the executors.

    ``requests`` are ``{entity_type, name, kind, start_ms, end_ms}`` (one per
    request and kind, bounded by the number of requests); ``options`` choose
    the transport (see ``sources.archive_api``). Returns each stream's records
    once (first occurrence), with records lacking a time left out.
    """
    rows = read_service(spark, requests, slices, **options)
    first = F.min_by(F.struct("created_s", "page_no", "pos"), F.struct("page_no", "pos"))
    return (rows.filter(F.col("created_s").isNotNull() & F.col("id").isNotNull())
            .groupBy(*G.STREAM_KEY, "id").agg(first.alias("_f"))
            .select(*G.STREAM_KEY, "id", "_f.created_s"))


def recorded_requests(spark: SparkSession, base: str) -> list[dict]:
    """The request runs of the saved responses, as requests the archive
    source can replay: one per run, bounded by the number of requests made,
    not by the volume of records."""
    runs = G.recorded_runs(_parsed_pages(spark, base)).orderBy(*G.STREAM_KEY, "run_no").collect()
    return [{"entity_type": r.entity_type, "name": r.name, "kind": r.kind, "start_ms": 0, "end_ms": None,
             "first_page": r.first_page, "last_page": r.last_page} for r in runs]


def live_archive_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """Replay the saved search responses through the live archive source."""
    requests = recorded_requests(spark, base)
    return live_archive_scan(spark, requests, transport="recorded", retry_pause="0",
                             tasks=str(spark.sparkContext.defaultParallelism * 2),
                             recorded_path=tables.table_path(base, "search_pages"))


# --- export job ------------------------------------------------------------

def _whole_records(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Entity records carrying the whole source row as a struct (``_post`` or
    ``_comment``); ``with_record_text`` turns it into JSON once the rows to
    export are known, so unrequested records are never serialised."""
    post_row = F.struct(*posts.columns)
    comment_row = F.struct(*comments.columns)
    p = posts.select(F.lit("posts").alias("kind"), "seq", "id", "subreddit", "author",
                     created_seconds("created_utc").alias("created_s"),
                     post_row.alias("_post"), F.lit(None).cast(comments.schema).alias("_comment"))
    c = comments.select(F.lit("comments").alias("kind"), "seq", "id", "subreddit", "author",
                        created_seconds("created_utc").alias("created_s"),
                        F.lit(None).cast(posts.schema).alias("_post"), comment_row.alias("_comment"))
    return A.entity_records(p.unionByName(c))


def with_record_text(df: DataFrame) -> DataFrame:
    """Replace the carried source row by its JSON text ``record``, null fields kept."""
    keep_nulls = {"ignoreNullFields": "false"}
    text = F.coalesce(F.to_json("_post", keep_nulls), F.to_json("_comment", keep_nulls))
    return df.withColumn("record", text).drop("_post", "_comment")


def _without_copies(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with one row for each key in ``repeated``; only these rows are shuffled."""
    same = functools.reduce(operator.and_, [rows[c].eqNullSafe(repeated[c]) for c in repeated.columns])
    copies = rows.join(repeated, same, "left_semi")
    return rows.join(repeated, same, "left_anti").unionByName(copies.dropDuplicates(repeated.columns))


@dataclass
class Export:
    folder: str
    run: str
    validated: DataFrame
    exported: DataFrame
    progress: DataFrame


def export_archive(spark: SparkSession, posts: DataFrame, comments: DataFrame,
                   requests: DataFrame, folder: str, append: bool = False,
                   elapsed_s: float = DEFAULT_ELAPSED_S, kinds: Sequence[str] = A.KINDS) -> Export:
    """Export the records of many requested entities.

    ``kinds`` chooses what to export: posts, comments or both. The files of a
    kind that is not chosen stay as they are. Requests are checked against all
    records of an entity, whatever its kind.

    Writes ``<folder>/archive/``: whole records as JSON lines, partitioned by
    entity type, name and kind; overwrite replaces only the requested
    partitions, append adds. Every run also writes its own reports under a new
    ``<folder>/runs/<run id>/`` (nothing of an earlier run is replaced):

    * ``requests/``: every request with its status and entity figures, saved
      once; the archive joins read this small table;
    * ``rejected/``: requests that failed a check, with their status;
    * ``ranges/``: what the requests of an entity cover together;
    * ``repeated/``: keys of records that the source holds more than once, which
      the files hold once;
    * ``quarantine/``: requested records that carry no usable time;
    * ``progress/``: items, latest time and rate per request and kind.

    Every record is written once per entity, however many requests ask for it.
    ``exported``, with a row per request and record, is computed when it is read.
    """
    run = os.path.join(folder, "runs", uuid.uuid4().hex[:16])

    def save(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    unknown = set(kinds) - set(A.KINDS)
    if unknown or not kinds:
        raise ValueError(f"kinds must name some of {', '.join(A.KINDS)}, not {sorted(unknown) or 'nothing'}")
    ent = _whole_records(posts, comments)
    validated = save(A.validate_entities(requests, ent.drop("_post", "_comment")), "requests")
    save(validated.filter(F.col("status") != A.STATUS_OK), "rejected")
    bounds = A.entity_time_bounds(validated).select("request_id", *A.ENTITY_KEY, "start_ms", "end_ms")
    chosen = ent.filter(F.col("kind").isin(*kinds))
    untimed = chosen.filter(F.col("created_s").isNull()).join(bounds, A.ENTITY_KEY, "left_semi")
    save(with_record_text(untimed).select(*A.ENTITY_KEY, "kind", "seq", "record"), "quarantine")
    ranges = save(A.merged_ranges(bounds), "ranges")
    wanted = A.filter_entity(ranges, chosen).filter(A.in_time_range(F.col("created_s"), F.col("start_ms"), F.col("end_ms")))
    key = [*A.ENTITY_KEY, "kind", "seq"]
    repeated = save(wanted.groupBy(*key).count().filter("count > 1").select(*key), "repeated")
    files = with_record_text(_without_copies(wanted, repeated))
    requested = bounds.select(*A.ENTITY_KEY, F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    write_archive(files, requested, os.path.join(folder, "archive"), append=append)
    days = A.export_rows(bounds, A.daily_counts(wanted))
    progress = save(A.ingest_progress(days, elapsed_s, count="n_records"), "progress")
    exported = with_record_text(A.export_rows(bounds, chosen)).select(
        "request_id", *A.ENTITY_KEY, "kind", "seq", "id", "created_s", "record")
    return Export(folder, run, validated, exported, progress)


def export_archive_query(spark: SparkSession, base: str) -> DataFrame:
    """Run an export of every request into a new folder; return its rows."""
    job = export_archive(spark, tables.posts(spark, base), tables.comments(spark, base),
                         tables.entities(spark, base), run_folder(spark, "export"))
    return job.exported.select("request_id", "kind", "seq", "id", "created_s")


def upsert_posts(spark: SparkSession, current: DataFrame | None, incoming: DataFrame,
                 folder: str) -> DataFrame:
    """Merge ``incoming`` captures into the current keyed table of posts and
    write the result as a new table version in ``folder``.

    The merged table has one row per post id: the newest capture by
    (``retrieved_utc``, ``seq``). Because the merge keeps the newest capture
    per id, merging the same captures again, or in another order or split,
    gives the same table.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    latest = A.latest_captures(merged)
    latest.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def upsert_archive_query(spark: SparkSession, base: str) -> DataFrame:
    """Merge every capture of every post into a fresh keyed table."""
    cols = ["id", "seq", "retrieved_utc", "link_flair_text", "score"]
    incoming = tables.posts(spark, base).select(*cols)
    out = upsert_posts(spark, None, incoming, os.path.join(run_folder(spark, "current-posts"), "v1"))
    return out.select(*cols)


def discussion_threads_query(spark: SparkSession, base: str) -> DataFrame:
    """Every archived post with its comments; comments whose post is not in the
    archive are reported under a new folder."""
    posts = tables.posts(spark, base)
    comments = save_table(spark, current_comments(tables.comments(spark, base)), "current-comments")
    comments_without_post(posts, comments).write.mode("errorifexists").parquet(
        os.path.join(run_folder(spark, "discussion-threads"), "comments_without_post"))
    return discussion_threads(posts, comments)


def read_posts(spark: SparkSession, posts: DataFrame, quarantine_dir: str) -> DataFrame:
    """Posts with ``created_s``, ``created_at`` and ``fallback_url``.

    Rows without a usable time go to ``quarantine_dir`` with their ``seq``.
    """
    timed = (posts.withColumn("created_s", created_seconds("created_utc"))
             .withColumn("created_at", F.timestamp_seconds("created_s"))
             .withColumn("fallback_url", F.col("secure_media.reddit_video.fallback_url")))
    timed.filter(F.col("created_s").isNull()).write.mode("errorifexists").parquet(quarantine_dir)
    return timed.filter(F.col("created_s").isNotNull())


def read_posts_query(spark: SparkSession, base: str) -> DataFrame:
    """Posts read with a fixed schema; rows without a time are quarantined."""
    out = read_posts(spark, tables.posts(spark, base),
                     os.path.join(run_folder(spark, "read-posts"), "quarantine"))
    return out.select("seq", "id", "created_s", "created_at", "subreddit", "author", "title",
                      "url", "domain", "link_flair_text", "is_video", "fallback_url")

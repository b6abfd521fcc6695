"""Archive operators: entities, their records, time bounds and exports.

An *entity* is a community (``subreddit``) or a user (``author``); its
records are the posts and comments whose ``subreddit`` or ``author`` equals
its name exactly. Every operator here is a DataFrame transformation on the
archive tables (posts, comments, export requests).

Scale notes:

* Entity figures are two-level aggregations: first per (entity, kind, id),
  which removes repeated copies and never concentrates a hot entity in one
  task, then per entity with map-side partial aggregation.
* Request tables join the archive with no broadcast hint: Spark broadcasts
  the request side only when its size (from the files at planning time, or
  measured after its shuffle stage under adaptive execution) is under
  ``spark.sql.autoBroadcastJoinThreshold``; the archive is never broadcast.
  Jobs save request-side tables before joining, so their size is known.
* Ordered results (positions, running maxima) go through ``ordered``, which
  cuts each group into time buckets so a community holding a third of all
  records is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postreel.functions import count_label, created_seconds
from postreel.operators.ordered import NULL_BUCKET, bucket_of, positions, running_max_before

ENTITY_TYPES = ("subreddit", "author")
KINDS = ("posts", "comments")
MIN_NAME_CODE_POINTS = 2
MS_PER_DAY = 86_400_000
BLOCK_RECORDS = 256
SECONDS_PER_DAY = 86_400
ENTITY_KEY = ["entity_type", "name"]

# Request checks, in the order they are applied; the first failing one wins.
STATUS_OK = "ok"
STATUS_INVALID_TYPE = "invalid_type"
STATUS_TOO_SHORT = "too_short"
STATUS_NOT_FOUND = "not_found"
STATUS_BAD_DATE = "bad_date"

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def combine_kinds(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments as one record table with a ``kind`` column.

    ``title`` is the post title (null for comments); ``text`` is the post
    body or the comment body. Nothing is removed or merged.
    """
    p = posts.select(F.lit("posts").alias("kind"), "seq", "id", "subreddit", "author",
                     created_seconds("created_utc").alias("created_s"),
                     F.col("title"), F.col("selftext").alias("text"))
    c = comments.select(F.lit("comments").alias("kind"), "seq", "id", "subreddit", "author",
                        created_seconds("created_utc").alias("created_s"),
                        F.lit(None).cast("string").alias("title"), F.col("body").alias("text"))
    return p.unionByName(c)


def records(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """The columns entity jobs need: ``kind, seq, id, subreddit, author, created_s``."""
    p = posts.select(F.lit("posts").alias("kind"), "seq", "id", "subreddit", "author",
                     created_seconds("created_utc").alias("created_s"))
    c = comments.select(F.lit("comments").alias("kind"), "seq", "id", "subreddit", "author",
                        created_seconds("created_utc").alias("created_s"))
    return p.unionByName(c)


def entity_records(recs: DataFrame) -> DataFrame:
    """One row per (entity, record): each record belongs to its community and
    to its author. Records with a null name belong to no entity of that type."""
    pairs = F.array(
        F.struct(F.lit("subreddit").alias("entity_type"), F.col("subreddit").alias("name")),
        F.struct(F.lit("author").alias("entity_type"), F.col("author").alias("name")),
    )
    keep = [c for c in recs.columns if c not in ("subreddit", "author")]
    return (recs.select(*keep, F.explode(pairs).alias("_e"))
            .select("_e.entity_type", "_e.name", *keep)
            .filter(F.col("name").isNotNull()))


def entity_profile(ent_records: DataFrame) -> DataFrame:
    """Per entity: ``earliest_s``, ``n_posts`` and ``n_comments`` (distinct ids).

    Repeated copies collapse in the first aggregation, keyed by record id.
    """
    per_record = (ent_records.groupBy("entity_type", "name", "kind", "id")
                  .agg(F.min("created_s").alias("created_s")))
    return per_record.groupBy(*ENTITY_KEY).agg(
        F.min("created_s").alias("earliest_s"),
        F.count_if(F.col("kind") == "posts").alias("n_posts"),
        F.count_if(F.col("kind") == "comments").alias("n_comments"),
    )


def entity_earliest(ent_records: DataFrame) -> DataFrame:
    """The time of each entity's first record (null if none has a time)."""
    return ent_records.groupBy(*ENTITY_KEY).agg(F.min("created_s").alias("earliest_s"))


def entity_counts(ent_records: DataFrame) -> DataFrame:
    """Distinct posts and comments per entity, exact."""
    return entity_profile(ent_records).select(*ENTITY_KEY, "n_posts", "n_comments")


def entity_count_labels(counts: DataFrame) -> DataFrame:
    """Short labels (`1.2M`, `3.4k`, `999`) for each entity's counts."""
    return counts.select(*ENTITY_KEY, count_label("n_posts").alias("posts_label"),
                         count_label("n_comments").alias("comments_label"))


def approx_entity_counts(recs: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct posts and comments per community.

    Sketches merge map-side, so a community costs one sketch per task whatever
    its volume; that of a small community holds its few ids and is nearly exact.
    Large ones have ``2 ** log2_size`` counters, for an error of about 0.7%. A
    kind with no records gives an exact 0.
    """
    def est(kind: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(F.col("kind") == kind, F.col("id")), log2_size)
        return F.hll_sketch_estimate(sketch).cast("double")

    return (recs.filter(F.col("subreddit").isNotNull()).groupBy("subreddit")
            .agg(est("posts").alias("est_posts"), est("comments").alias("est_comments")))


def _is_real_date(s: Column) -> Column:
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return s.rlike(DATE_TEXT) & parsed.isNotNull() & (F.year(parsed) >= 1)


def invalid_type() -> Column:
    return ~F.coalesce(F.col("entity_type").isin(*ENTITY_TYPES), F.lit(False))


def too_short() -> Column:
    return F.coalesce(F.char_length("name"), F.lit(0)) < MIN_NAME_CODE_POINTS


def bad_date() -> Column:
    """A start or end date that is given but is no real date."""
    sd, ed = F.col("start_date"), F.col("end_date")
    return ((sd.isNotNull() & ~F.coalesce(_is_real_date(sd), F.lit(False)))
            | (ed.isNotNull() & ~F.coalesce(_is_real_date(ed), F.lit(False))))


def validate_entities(requests: DataFrame, ent_records: DataFrame) -> DataFrame:
    """Check every export request; adds ``status`` and the entity's figures.

    The archive is first cut down to the requested entities with a semi-join
    against the request keys, so only their records are aggregated. Figures
    are null for entities with no record.
    """
    keys = requests.select(*ENTITY_KEY).distinct()
    wanted = ent_records.join(keys, ENTITY_KEY, "left_semi")
    profile = entity_profile(wanted)
    joined = requests.join(profile, ENTITY_KEY, "left")
    status = (F.when(invalid_type(), F.lit(STATUS_INVALID_TYPE))
              .when(too_short(), F.lit(STATUS_TOO_SHORT))
              .when(F.col("n_posts").isNull(), F.lit(STATUS_NOT_FOUND))
              .when(bad_date(), F.lit(STATUS_BAD_DATE))
              .otherwise(F.lit(STATUS_OK)))
    return joined.withColumn("status", status)


def _day_start_ms(date_text: Column) -> Column:
    return F.unix_date(F.try_to_date(date_text, "yyyy-MM-dd")).cast("bigint") * F.lit(MS_PER_DAY)


def range_bounds(earliest_s: Column) -> tuple[Column, Column]:
    """Epoch-millisecond start and end of a request's dates, in UTC.

    Without a start date the range starts at midnight of the entity's first
    record's day; without an end date it is open (null).
    """
    earliest_day = F.floor(earliest_s / F.lit(SECONDS_PER_DAY)).cast("bigint") * F.lit(MS_PER_DAY)
    start = F.when(F.col("start_date").isNotNull(), _day_start_ms(F.col("start_date"))).otherwise(earliest_day)
    return start, F.when(F.col("end_date").isNotNull(), _day_start_ms(F.col("end_date")))


def entity_time_bounds(validated: DataFrame) -> DataFrame:
    """The range ``[start_ms, end_ms)`` of each ``ok`` request; see ``range_bounds``."""
    start, end = range_bounds(F.col("earliest_s"))
    return (validated.filter(F.col("status") == STATUS_OK)
            .withColumn("start_ms", start).withColumn("end_ms", end))


def filter_entity(ok_requests: DataFrame, ent_records: DataFrame) -> DataFrame:
    """Pairs of an ``ok`` request and a record of its entity.

    When the request side is under the broadcast threshold the archive side
    streams through a hash join and a hot entity needs no shuffle; above it,
    adaptive execution splits the hot entity's shuffle partition.
    """
    return ent_records.join(ok_requests, ENTITY_KEY, "inner")


def requested_sizes(ok_requests: DataFrame, ent_records: DataFrame, key: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """``n_records`` per requested entity and kind, and the ``n_requests`` that name it.

    ``key`` also holds ``kind`` if requests have one.
    """
    asked = ok_requests.groupBy(*key).agg(F.count(F.lit(1)).alias("n_requests"))
    return ent_records.groupBy(*ENTITY_KEY, "kind").agg(F.count(F.lit(1)).alias("n_records")).join(asked, list(key))


def record_blocks(ent_records: DataFrame, sizes: DataFrame, tasks: int, columns: Sequence[str] = ("seq",)) -> DataFrame:
    """The records of the entities in ``sizes`` in blocks of ``BLOCK_RECORDS`` or less:
    entity, kind and the array ``block`` of structs with their ``columns``, in that order.

    If requests are joined with blocks and not with records, a request's records come
    one after the other and each block's list repeats from request to request. Files
    store that in few bytes, however many requests name an entity.
    """
    group = F.pmod(F.xxhash64(*columns), F.ceil(F.col("n_records") / F.lit(16 * BLOCK_RECORDS)))
    key = [*ENTITY_KEY, "kind", "_group"]
    groups = (ent_records.join(sizes, [*ENTITY_KEY, "kind"]).withColumn("_group", group).repartition(tasks, *key)
              .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_all")))
    starts = F.sequence(F.lit(1), F.size("_all"), F.lit(BLOCK_RECORDS))
    return groups.select(*ENTITY_KEY, "kind", F.explode(F.transform(
        starts, lambda at: F.slice("_all", at, F.lit(BLOCK_RECORDS)))).alias("block"))


def in_time_range(created_s: Column, start_ms: Column, end_ms: Column) -> Column:
    """``created_s`` (seconds) falls in ``[start_ms, end_ms)``; an open end is null."""
    ms = created_s * F.lit(1000)
    return created_s.isNotNull() & (ms >= start_ms) & (end_ms.isNull() | (ms < end_ms))


def filter_time_range(df: DataFrame, start_ms: int, end_ms: int | None) -> DataFrame:
    """Rows whose ``created_s`` lies in ``[start_ms, end_ms)``.

    Written as a range on the column, so Catalyst can push it to the scan
    when ``created_s`` is stored.
    """
    end = F.lit(end_ms).cast("bigint") if end_ms is not None else F.lit(None).cast("bigint")
    return df.filter(in_time_range(F.col("created_s"), F.lit(start_ms).cast("bigint"), end))


def export_rows(bounds: DataFrame, ent_records: DataFrame) -> DataFrame:
    """Records each ``ok`` request exports: its entity's records in its range.

    Repeated copies stay repeated; repeated requests give separate rows.
    """
    req = bounds.select("request_id", *ENTITY_KEY, "start_ms", "end_ms")
    return (filter_entity(req, ent_records)
            .filter(in_time_range(F.col("created_s"), F.col("start_ms"), F.col("end_ms"))))


def merged_ranges(bounds: DataFrame, key: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """The time that any of the requests covers, per ``key``, in ranges that don't touch.

    A record meets at most one of them, however many requests ask for it.
    """
    open_end = F.lit((1 << 63) - 1)
    ranges = (bounds.select(*key, "start_ms", F.coalesce("end_ms", open_end).alias("_end"))
              .filter(F.col("start_ms") < F.col("_end")).distinct())
    in_order = Window.partitionBy(*key).orderBy("start_ms", "_end")
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("_begins", F.coalesce(reached < F.col("start_ms"), F.lit(True)).cast("int"))
    return (begins.withColumn("_no", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*key, "_no").agg(F.min("start_ms").alias("start_ms"), F.max("_end").alias("_end"))
            .select(*key, "start_ms", F.nullif("_end", open_end).alias("end_ms")))


def daily_counts(ent_records: DataFrame) -> DataFrame:
    """Per entity, kind and UTC day: ``n_records`` and the last ``created_s``.

    Ranges of requests begin and end at midnight, so a day is in one with all its
    records or with none: these rows give the same figures as the records.
    """
    day = F.floor(F.col("created_s") / F.lit(SECONDS_PER_DAY))
    return (ent_records.filter(F.col("created_s").isNotNull()).groupBy(*ENTITY_KEY, "kind", day.alias("_day"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.max("created_s").alias("created_s")).drop("_day"))


def ingest_progress(exported: DataFrame, elapsed_s: float = 60.0, count: str | None = None) -> DataFrame:
    """Per (request, kind): items, latest record time and items per second.

    Elapsed time is an input, so the figures are repeatable. Where a row stands
    for several items, ``count`` names the column with their number.
    """
    items = F.sum(count) if count else F.count(F.lit(1))
    return (exported.groupBy("request_id", "kind")
            .agg(items.alias("n_items"), F.max("created_s").alias("latest_s"))
            .withColumn("rate", F.col("n_items").cast("double") / F.lit(max(1.0, float(elapsed_s)))))


def resume_cursors(bounds: DataFrame, held: DataFrame) -> DataFrame:
    """Where an interrupted export restarts, per ``ok`` request and kind.

    ``resume_ms`` is the latest held record's millisecond, asked again
    inclusively (ids already held are dropped on arrival), or the range start
    when nothing is held.
    """
    per_kind = (held.groupBy("request_id", "kind")
                .agg(F.count(F.lit(1)).alias("n_held"), F.max("created_s").alias("_latest")))
    req = bounds.select("request_id", "start_ms",
                        F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    return (req.join(per_kind, ["request_id", "kind"], "left")
            .select("request_id", "kind",
                    F.coalesce(F.col("n_held"), F.lit(0)).cast("bigint").alias("n_held"),
                    F.coalesce(F.col("_latest") * F.lit(1000), F.col("start_ms")).alias("resume_ms")))


# Width of the time buckets that spread one community's ordering over tasks.
ORDER_BUCKET_SECONDS = 3_600
LATE_BUCKET_SECONDS = 3_600


def order_by_time(recs: DataFrame, group: Sequence[str] = ("subreddit", "kind"),
                  bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Dense 1-based ``position`` per group, oldest first; then id, then seq;
    records without a time come last."""
    order = [F.col("created_s").asc_nulls_last(), F.col("id").asc(), F.col("seq").asc()]
    # Records without a time are ordered by id: spread them over buckets of
    # the id's first two characters, which keeps the order (code points).
    id_prefix = (F.ascii(F.col("id")).cast("bigint") * F.lit(1 << 21)
                 + F.ascii(F.substring(F.col("id"), 2, 1)).cast("bigint"))
    bucket = F.when(F.col("created_s").isNull(), F.lit(NULL_BUCKET) + F.coalesce(id_prefix, F.lit(0))) \
        .otherwise(bucket_of(F.col("created_s"), bucket_seconds))
    return positions(recs, list(group), order, bucket)


def late_records(posts_timed: DataFrame, bucket_seconds: int = LATE_BUCKET_SECONDS) -> DataFrame:
    """Posts that a forward time cursor would miss.

    ``cursor_s`` is the latest creation time among posts of the same community
    captured strictly earlier (smaller ``retrieved_utc``); a post created
    before that was captured too late. Expects ``created_s``; rows without it
    take no part.
    """
    timed = posts_timed.filter(F.col("created_s").isNotNull())
    with_cursor = running_max_before(timed, ["subreddit"], "retrieved_utc", "created_s",
                                     bucket_seconds, "cursor_s")
    return (with_cursor.filter(F.col("created_s") < F.col("cursor_s"))
            .withColumn("behind_s", F.col("cursor_s") - F.col("created_s")))


def latest_captures(captures: DataFrame, key: str = "id",
                    version: Sequence[str] = ("retrieved_utc", "seq")) -> DataFrame:
    """One row per ``key``: the capture with the largest ``version``.

    ``max_by`` is an ordinary aggregate with map-side partial aggregation,
    and it is associative, so merging batches in any order or split gives
    the same table; an older capture can never replace a newer one.
    """
    cols = [c for c in captures.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*version))
    return captures.groupBy(key).agg(best.alias("_c")).select(key, "_c.*")

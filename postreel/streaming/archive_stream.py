"""Incremental archive ingestion from archive search responses.

Search responses arrive as a stream in receive (``page_id``) order and are
unpacked into records. A streaming aggregation keyed by (request stream,
record id) keeps each record's first occurrence (smallest page, then
position) in the state store, so a repeat at a page break, in the same
micro-batch or a later one, never wins over the first. In update mode every
micro-batch hands over only the keys it touched, with their first
occurrence and the first and last micro-batch time that saw them; a key is
new when both times are this batch's. The work per micro-batch is therefore
proportional to the batch, not to the archive. Only when the clock did not move
on since an earlier batch are the new keys compared with the ids in the sink.

Exactly once: a micro-batch writes only its own partitions (``batch_id=<n>``
of the archive and of the progress table, dynamic overwrite) and reads only
the snapshot of earlier batches, so a replayed batch rewrites the same rows
and a restart adds no duplicates. The stream stops once caught up
(``availableNow``) and resumes from its checkpoints.

``progress/batch_id=<n>`` is the running figure per request stream after
batch n (items, latest record time, high-water page). Records without a time
go to ``quarantine/`` through a second, stateless query on the same source.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.operators import pages as G
from postreel.plans.archive_jobs import recorded_requests
from postreel.session import run_folder
from postreel.sources import tables

KEY = [*G.STREAM_KEY, "id"]
SINK_COLUMNS = [*G.STREAM_KEY, "id", "created_s", "page_id"]


@dataclass
class ArchiveStreamPaths:
    sink: str
    progress: str
    quarantine: str
    checkpoint: str
    touched: str

    @classmethod
    def under(cls, folder: str) -> "ArchiveStreamPaths":
        names = ("archive", "progress", "quarantine", "checkpoint", "touched")
        return cls(*(os.path.join(folder, p) for p in names))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def _last_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The progress snapshot written by the latest batch before ``batch_id``."""
    before = _earlier(spark, path, batch_id)
    if before is None:
        return None
    last = before.agg(F.max("batch_id")).first()[0]
    return None if last is None else before.filter(F.col("batch_id") == last).drop("batch_id")


def first_occurrences(pages: DataFrame) -> DataFrame:
    """Streaming: each (stream, id) with its first occurrence so far and the
    last page it was seen on."""
    unpacked = G.unpack_pages(G.parse_pages(pages))
    first = F.min_by(F.struct("page_id", "pos", "created_s"), F.struct("page_id", "pos"))
    # In a streaming query current_timestamp() is the micro-batch's own
    # timestamp, kept in the offset log, so it is the same on a replay.
    return (unpacked.filter(F.col("created_s").isNotNull() & F.col("id").isNotNull())
            .withColumn("_batch_time", F.current_timestamp())
            .groupBy(*KEY).agg(first.alias("_f"), F.max("page_id").alias("last_page"),
                               F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))
            .select(*KEY, "_f.created_s", "_f.page_id", "_f.pos", "last_page", "first_seen", "last_seen"))


def ingest_batch(spark: SparkSession, paths: ArchiveStreamPaths):
    """The ``foreachBatch`` function: append new records, advance progress."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # Save the touched keys once: the micro-batch holds a stateful step,
        # and every later read must see the same rows.
        _write_partition(batch, paths.touched, batch_id)
        touched = spark.read.parquet(paths.touched).filter(F.col("batch_id") == batch_id).drop("batch_id")
        before = _last_snapshot(spark, paths.progress, batch_id)
        this_time = touched.agg(F.max("last_seen")).first()[0]
        times = os.path.join(os.path.dirname(paths.touched), "batch_times")
        previous = _last_snapshot(spark, times, batch_id)
        prev_time = None if previous is None else previous.agg(F.max("batch_time")).first()[0]
        if this_time is not None:
            latest = this_time if prev_time is None else max(this_time, prev_time)
            _write_partition(spark.createDataFrame([(latest,)], "batch_time timestamp"), times, batch_id)
        if before is None or prev_time is None or this_time is None or this_time > prev_time:
            # A key is new when this micro-batch is the first that saw it.
            new = touched.filter(F.col("first_seen") == F.col("last_seen"))
        else:
            # The clock stood still or stepped back, so the times cannot tell
            # new keys from old ones; the archive written so far can.
            known = _earlier(spark, paths.sink, batch_id)
            new = touched if known is None else touched.join(known.select(*KEY), KEY, "left_anti")
        _write_partition(new.select(*SINK_COLUMNS, "pos"), paths.sink, batch_id)
        added = (spark.read.parquet(paths.sink).filter(F.col("batch_id") == batch_id)
                 .groupBy(*G.STREAM_KEY)
                 .agg(F.count(F.lit(1)).alias("n_items"), F.max("created_s").alias("latest_s")))
        seen = touched.groupBy(*G.STREAM_KEY).agg(F.max("last_page").alias("last_page"))
        step = added.join(seen, G.STREAM_KEY, "full")
        if before is not None:
            step = step.unionByName(before)
        snapshot = step.groupBy(*G.STREAM_KEY).agg(
            F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
            F.max("latest_s").alias("latest_s"), F.max("last_page").alias("last_page"))
        _write_partition(snapshot, paths.progress, batch_id)

    return run


def run_archive_stream(spark: SparkSession, pages: DataFrame, paths: ArchiveStreamPaths) -> None:
    """Ingest a stream of search responses until it is caught up.

    ``pages`` is a streaming DataFrame of search responses; call this with a
    new one for each run (a streaming source is started once per query).
    """
    # Per-batch figures, reported in each micro-batch's progress event.
    pages = pages.observe("ingest_batch", F.count(F.lit(1)).alias("pages"),
                          F.count_if(F.col("http_status") != 200).alias("failed_status"),
                          F.max("page_id").alias("last_page_id"))
    records = (first_occurrences(pages).writeStream
               .outputMode("update")
               .foreachBatch(ingest_batch(spark, paths))
               .option("checkpointLocation", os.path.join(paths.checkpoint, "records"))
               .trigger(availableNow=True)
               .start())
    records.awaitTermination()


def run_quarantine_stream(spark: SparkSession, pages: DataFrame, paths: ArchiveStreamPaths) -> None:
    """Append the records without a time (or id) of a response stream to the quarantine."""
    unpacked = G.unpack_pages(G.parse_pages(pages))
    query = (G.quarantined_records(unpacked).drop("record").writeStream
             .format("parquet").option("path", paths.quarantine)
             .option("checkpointLocation", os.path.join(paths.checkpoint, "quarantine"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_sink(spark: SparkSession, paths: ArchiveStreamPaths) -> DataFrame:
    """Every record the stream has ingested."""
    return spark.read.parquet(paths.sink).select(*SINK_COLUMNS)


def read_progress(spark: SparkSession, paths: ArchiveStreamPaths) -> DataFrame:
    """The latest progress snapshot: items and latest time per request stream."""
    progress = spark.read.parquet(paths.progress)
    last = progress.agg(F.max("batch_id")).first()[0]
    return progress.filter(F.col("batch_id") == last).drop("batch_id")


def _ingest(spark: SparkSession, base: str) -> ArchiveStreamPaths:
    paths = ArchiveStreamPaths.under(run_folder(spark, "archive-stream"))
    run_archive_stream(spark, tables.stream(spark, base, "search_pages"), paths)
    run_quarantine_stream(spark, tables.stream(spark, base, "search_pages"), paths)
    return paths


def archive_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream the saved search responses into a new archive; return its records."""
    return read_sink(spark, _ingest(spark, base))


def stream_progress_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream the saved search responses; return the final running figures."""
    return read_progress(spark, _ingest(spark, base)).select(*G.STREAM_KEY, "n_items", "latest_s")


# --- ingestion straight from the archive search service ----------------------

def ingest_records_batch(spark: SparkSession, paths: ArchiveStreamPaths):
    """The ``foreachBatch`` function of the live stream: records arrive
    already paged (``sources.archive_api``); timed records go to the sink once
    per stream and id, the rest to the quarantine.

    Micro-batches cover disjoint time windows and a record has one creation
    time, so it can only arrive in one batch: deduplication within the batch
    is all that is needed, and no batch reads what earlier ones wrote.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        timed = F.col("created_s").isNotNull() & F.col("id").isNotNull()
        _write_partition(batch.filter(~timed), paths.quarantine, batch_id)
        first = F.min_by(F.struct("created_s", "record"), F.struct("page_no", "pos"))
        firsts = (batch.filter(timed).groupBy(*G.STREAM_KEY, "id").agg(first.alias("_f"))
                  .select(*G.STREAM_KEY, "id", "_f.created_s", "_f.record"))
        _write_partition(firsts, paths.sink, batch_id)

    return run


def run_live_archive_stream(spark: SparkSession, requests: list[dict], paths: ArchiveStreamPaths,
                            **options: str) -> None:
    """Ingest ``requests`` from the archive search service until caught up.

    Options go to the ``archive_search`` source (transport, ``lag_ms``,
    ``until_ms``, retry settings); the checkpoint keeps the time cursor, so a
    later run continues where this one stopped.
    """
    import json

    from postreel.session import ship_package
    from postreel.sources.archive_api import ArchiveSearchSource, register_source

    ship_package(spark)
    register_source(spark)
    reader = spark.readStream.format(ArchiveSearchSource.name()).option("requests", json.dumps(requests))
    for key, value in options.items():
        reader = reader.option(key, value)
    # Per-batch figures, reported in each micro-batch's progress event.
    records = reader.load().observe("live_batch", F.count(F.lit(1)).alias("records"),
                                    F.count_if(F.col("created_s").isNull()).alias("untimed"),
                                    F.max("created_s").alias("latest_s"))
    query = (records.writeStream
             .foreachBatch(ingest_records_batch(spark, paths))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def live_archive_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Stream every request chain of the saved responses through the live
    source (replaying them in place of the service); return the records."""
    requests = recorded_requests(spark, base)
    paths = ArchiveStreamPaths.under(run_folder(spark, "live-archive-stream"))
    run_live_archive_stream(spark, requests, paths, transport="recorded", retry_pause="0",
                            tasks=str(spark.sparkContext.defaultParallelism * 2),
                            recorded_path=tables.table_path(base, "search_pages"))
    return spark.read.parquet(paths.sink).select(*G.STREAM_KEY, "id", "created_s")

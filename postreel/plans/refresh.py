"""Bring an exported archive up to date with newer answers of the archive service."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.functions import created_seconds
from postreel.operators import pages as G
from postreel.operators.archive import latest_captures
from postreel.session import run_folder
from postreel.sources import tables

ADDED, UPDATED, KEPT = "added", "updated", "kept"
# Fields of the result that only posts have.
POST_ONLY = ("title", "score")
FIELD_TYPES = {"author": "string", "title": "string", "score": "bigint"}
REFRESHED = ("id string, action string, created_s bigint, author string, title string, score bigint, "
             "record string, quarantined boolean, kind string")


def answered_pages(search: DataFrame, slices: DataFrame) -> DataFrame:
    """Saved answers of plain and of sliced requests in one table, parsed."""
    columns = ["page_id", *G.STREAM_KEY, "http_status", "received_at", "body"]
    both = (search.select(*columns, F.lit(False).alias("sliced"))
            .unionByName(slices.select(*columns, F.lit(True).alias("sliced"))))
    return G.parse_pages(both)


def newest_answers(parsed: DataFrame, kind: str) -> DataFrame:
    """The latest answer about each record of a kind: ``id, received_at, created_s, record``."""
    found = (G.unpack_pages(parsed.filter(F.col("kind") == kind), ["received_at", "sliced"])
             .filter(F.col("id").isNotNull()).drop(*G.STREAM_KEY))
    return (latest_captures(found, version=("received_at", "sliced", "page_id", "pos"))
            .select("id", "received_at", "created_s", "record"))


def merged_record(first: Column, second: Column) -> Column:
    """Two JSON objects as one: fields of ``first``, and of ``second`` where the first
    has none or null. Values keep their JSON types."""
    fields = [F.coalesce(F.try_variant_get(F.try_parse_json(c), "$", "map<string, variant>"),
                         F.create_map().cast("map<string, variant>")) for c in (first, second)]
    value = F.map_zip_with(*fields, lambda _, a, b: F.when(a.isNull() | F.is_variant_null(a), F.coalesce(b, a))
                           .otherwise(a))
    return F.to_json(F.call_function("to_variant_object", value))


def refresh_kind(held: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """Every record that is held or answered, once: ``id, action, created_s, author,
    title, score`` and the whole ``record`` as JSON text.

    An answer later than the held copy counts before it, field by field; else the
    held copy does. Both sides are grouped by id, so their join shuffles neither
    again, and only updated records have their two texts merged.
    """
    current = latest_captures(held)
    text = F.to_json(F.struct(*held.columns), {"ignoreNullFields": "false"})
    ours = current.select("id", F.col("retrieved_utc").alias("_held_at"),
                          created_seconds("created_utc").alias("_created"), text.alias("_text"),
                          *[F.col(c).alias(f"_{c}") for c in FIELD_TYPES if c in held.columns])
    joined = ours.join(answers, "id", "full").withColumn(
        "action", F.when(F.col("_held_at").isNull(), ADDED)
        .when(F.col("received_at") > F.timestamp_seconds("_held_at"), UPDATED).otherwise(KEPT))
    kept = F.col("action") == KEPT
    answer = F.try_parse_json("record")

    def newest(ours: Column, theirs: Column) -> Column:
        return F.when(kept, F.coalesce(ours, theirs)).otherwise(F.coalesce(theirs, ours))

    def field(name: str) -> Column:
        if name in POST_ONLY and kind != "posts":
            return F.lit(None).cast(FIELD_TYPES[name]).alias(name)
        return newest(F.col(f"_{name}"), F.try_variant_get(answer, f"$.{name}", FIELD_TYPES[name])).alias(name)

    record = (F.when(F.col("action") == ADDED, F.col("record"))
              .when(F.col("record").isNull(), F.col("_text"))
              .when(kept, merged_record(F.col("_text"), F.col("record")))
              .otherwise(merged_record(F.col("record"), F.col("_text"))))
    return joined.select("id", "action", newest(F.col("_created"), F.col("created_s")).alias("created_s"),
                         *[field(name) for name in FIELD_TYPES], record.alias("record"))


def refresh_archive(spark: SparkSession, posts: DataFrame, comments: DataFrame, search: DataFrame,
                    slices: DataFrame, folder: str) -> DataFrame:
    """Write the refreshed archive under ``folder`` and return its records.

    ``<folder>/records`` holds every record once, in folders by ``kind`` and by
    ``quarantined`` (no usable time anywhere); ``<folder>/failed_pages`` the failed
    requests. The earlier archive is only read.
    """
    parsed = answered_pages(search, slices)
    (parsed.filter(~F.col("usable")).select("sliced", "page_id", *G.STREAM_KEY, "http_status", "error")
     .write.mode("errorifexists").parquet(os.path.join(folder, "failed_pages")))
    path = os.path.join(folder, "records")
    for kind, held in (("posts", posts), ("comments", comments)):
        (refresh_kind(held, newest_answers(parsed, kind), kind)
         .withColumn("quarantined", F.col("created_s").isNull())
         .write.mode("errorifexists").partitionBy("quarantined").parquet(os.path.join(path, f"kind={kind}")))
    return spark.read.schema(REFRESHED).parquet(path).filter(~F.col("quarantined")).drop("quarantined")


def refresh_archive_query(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the archive with all saved answers; return what became of each record."""
    records = refresh_archive(spark, *(tables.load(spark, base, name) for name in
                                       ("posts", "comments", "search_pages", "slice_pages")),
                              run_folder(spark, "refresh-archive"))
    return records.select("kind", "id", "action", "created_s", "author", "title", "score")

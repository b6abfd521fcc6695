"""Erase users who ask for it, from the archive and from the media store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.plans.store_audit import file_uses
from postreel.session import run_folder, save_table
from postreel.sources import tables

# What the archive writes in place of an author who is gone: no user's name.
NO_AUTHOR = "[deleted]"


def users_to_erase(requests: DataFrame) -> DataFrame:
    """The distinct users among the requests, as ``author``."""
    return (requests.filter((F.col("entity_type") == "author") & (F.col("name") != NO_AUTHOR))
            .select(F.col("name").alias("author")).distinct())


def records_of(users: DataFrame, records: DataFrame) -> DataFrame:
    """``id`` and ``n_rows`` of every record with a copy by one of the users, other
    copies included.

    The users' own rows are found first. They are few beside the archive, which
    then needs no shuffle to find the other copies.
    """
    ids = save_table(records.sparkSession, records.join(users, "author", "left_semi").select("id").distinct(),
                     "erased-ids")
    return records.join(ids, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))


def files_only_of(erased: DataFrame, posts: DataFrame, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Paths of the listed files that erased posts use, and no other post or URL list."""
    uses = save_table(posts.sparkSession, file_uses(listing, posts, lines), "file-uses")
    rows = posts.join(erased, "id", "left_semi").select("seq", F.lit(True).alias("_theirs"))
    posted = uses.filter(F.col("seq").isNotNull()).join(rows, "seq", "left")
    return (posted.select("path", F.col("_theirs").isNotNull().alias("theirs"))
            .unionByName(uses.filter(F.col("seq").isNull()).select("path", F.lit(False).alias("theirs")))
            .groupBy("path").agg(F.bool_and("theirs").alias("only_theirs")).filter("only_theirs")
            .join(listing, "path", "left_semi").select("path"))


def erase_users(spark: SparkSession, requests: DataFrame, posts: DataFrame, comments: DataFrame,
                lines: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """Write the archive anew without the users' records; return what is to erase.

    ``<folder>/posts`` and ``<folder>/comments`` are the new archive, whole rows in
    the form of the old one, which is only read. ``<folder>/files`` lists the
    media files to delete, one path a line: they and the old archive are for
    whoever runs the store to remove. Returns ``kind, ref, n_rows``.
    """
    users = save_table(spark, users_to_erase(requests), "users-to-erase")
    erased = {}
    for kind, name, records in (("post", "posts", posts), ("comment", "comments", comments)):
        erased[kind] = save_table(spark, records_of(users, records.select("id", "author")), f"erased-{name}")
        (records.join(erased[kind], "id", "left_anti").select(records.columns)
         .write.mode("errorifexists").parquet(os.path.join(folder, name)))
    files = save_table(spark, files_only_of(erased["post"], posts, lines, listing), "erased-files")
    files.write.mode("errorifexists").text(os.path.join(folder, "files"))
    found = [rows.select(F.lit(kind).alias("kind"), F.col("id").alias("ref"), "n_rows")
             for kind, rows in erased.items()]
    one = files.select(F.lit("file").alias("kind"), F.col("path").alias("ref"), F.lit(1).cast("bigint").alias("n_rows"))
    return found[0].unionByName(found[1]).unionByName(one)


def erase_users_query(spark: SparkSession, base: str) -> DataFrame:
    """Posts, comments and media files to erase for every user among the requests."""
    return erase_users(spark, *(tables.load(spark, base, name) for name in
                                ("entities", "posts", "comments", "url_lines", "media_files")),
                       run_folder(spark, "erase-users"))

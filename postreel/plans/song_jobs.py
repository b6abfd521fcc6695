"""Jobs on posted songs: the finished dataset, and one stored file per song."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.operators import songs as S
from postreel.operators.store import present_files
from postreel.session import run_folder, save_table
from postreel.sources import tables
from postreel.sources.media_store import copy_files, list_store


def write_song_dataset(spark: SparkSession, posts: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """Write the dataset to ``<folder>/songs`` as JSON lines, null fields kept, and return it.

    The songs' posts are saved first, as three steps read them.
    """
    posted = save_table(spark, S.posted_songs(posts), "posted-songs")
    dataset = save_table(spark, S.song_dataset(posted, present_files(listing)), "song-dataset")
    dataset.write.mode("errorifexists").option("ignoreNullFields", "false").json(os.path.join(folder, "songs"))
    return dataset


def merge_plan(posts: DataFrame, listing: DataFrame) -> DataFrame:
    """What becomes of each present song file; see ``operators.songs.merge_song_copies``."""
    return S.merge_song_copies(S.identify_song_files(present_files(listing), posts))


def merge_store(spark: SparkSession, posts: DataFrame, store_root: str, folder: str) -> DataFrame:
    """Give every song of a store its file in the library, without fetching.

    Files to rename are copied to their new names (an empty file there is
    replaced). Only then ``<folder>/redundant`` lists the paths that can go, one a
    line. Nothing is deleted here, so a run that stops halfway loses no song;
    the next one goes on from what the store holds. Returns the plan.
    """
    plan = save_table(spark, merge_plan(posts, list_store(spark, store_root)), "merge-plan")
    renames = plan.filter(F.col("action") == S.RENAME).repartition("path")
    copy_files(spark, renames, store_root).write.mode("errorifexists").parquet(os.path.join(folder, "copied"))
    (plan.filter(F.col("action") != S.KEEP).select("path")
     .write.mode("errorifexists").text(os.path.join(folder, "redundant")))
    return plan


def song_dataset_query(spark: SparkSession, base: str) -> DataFrame:
    """Every posted song once, with its stored file and what its posts say about it."""
    return write_song_dataset(spark, tables.posts(spark, base), tables.media_files(spark, base),
                              run_folder(spark, "song-dataset"))


def merge_song_copies_query(spark: SparkSession, base: str) -> DataFrame:
    """Which stored song files stay, get the song's name, or can go."""
    return merge_plan(tables.posts(spark, base), tables.media_files(spark, base))

"""Whole discussions: each post with its comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postreel.functions import created_seconds
from postreel.operators.archive import latest_captures

# What a comment's ``link_id`` puts before the id of its post.
POST_PREFIX = "t3_"
# Parts that a thread is gathered in before it becomes one row.
THREAD_PARTS = 64


def current_comments(comments: DataFrame) -> DataFrame:
    """The newest copy of each comment, with ``created_s``."""
    narrow = comments.select("id", "link_id", "author", "body", "retrieved_utc", "seq",
                             created_seconds("created_utc").alias("created_s"))
    return latest_captures(narrow)


def discussion_threads(posts: DataFrame, comments: DataFrame, parts: int = THREAD_PARTS) -> DataFrame:
    """One row per post id: ``id, title, n_comments, n_missing, comments``.

    ``comments`` come from ``current_comments``; of posts the newest copy counts.
    They are ordered by time, those without one last, then by id. ``n_missing`` is
    how many the post's own count has above that (null without a count).

    A thread is gathered and sorted in parts by a hash of the comment id, on as
    many tasks. Only sorted runs meet in the task that builds its row, where
    sorting them again is a merge.
    """
    order = F.struct(F.col("created_s").isNull().alias("untimed"), "created_s", "id", "author", "body")
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    runs = (comments.filter(F.col("link_id").startswith(POST_PREFIX))
            .groupBy("link_id", part.alias("part")).agg(F.sort_array(F.collect_list(order)).alias("run")))
    threads = (runs.groupBy(F.substring("link_id", len(POST_PREFIX) + 1, 1 << 30).alias("id"))
               .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("_all"))
               .select("id", F.transform("_all", lambda c: F.struct(
                   c["id"].alias("id"), c["author"].alias("author"), c["created_s"].alias("created_s"),
                   c["body"].alias("body"))).alias("_comments")))
    current = latest_captures(posts.select("id", "title", "num_comments", "retrieved_utc", "seq"))
    joined = current.join(threads, "id", "left").withColumn("comments", F.coalesce("_comments", F.array()))
    n = F.size("comments").cast("bigint")
    missing = F.when(F.col("num_comments").isNotNull(), F.greatest(F.col("num_comments") - n, F.lit(0)))
    return joined.select("id", "title", n.alias("n_comments"), missing.cast("bigint").alias("n_missing"), "comments")


def comments_without_post(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments whose post is not in the archive."""
    held = posts.select(F.concat(F.lit(POST_PREFIX), F.col("id")).alias("link_id")).distinct()
    return comments.join(held, "link_id", "left_anti")

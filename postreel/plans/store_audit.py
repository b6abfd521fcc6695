"""Which stored media files are still of use, and which can go.

The harvests look from a plan row to the file it can reuse. This is the way
back: from each stored file to the plan rows that would reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postreel.operators import posts as P
from postreel.operators import store as S
from postreel.plans import harvest as H

BROKEN, USED, ORPHAN = "broken", "used", "orphan"


def file_uses(listing: DataFrame, posts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per use of a path: ``path``, and ``seq`` of the post or null for a URL list.

    A planned post uses its target and the file it reuses in its place, a row of a
    URL column its own song file, and an entry of a URL list the song's.
    """
    plan = H.plan_posts(posts, listing).filter(F.col("skip_reason").isNull())
    planned = plan.select("seq", F.explode(F.array_distinct(F.array_compact(
        F.array("target_path", "reused_path")))).alias("path"))
    column = (P.with_song_ids(P.filter_song_urls(posts).select("seq", "id", "url"))
              .select("seq", P.song_target_path("id").alias("path")))
    listed = (H.screen_url_list(H.read_url_list(lines)).filter(F.col("skip_reason").isNull())
              .select(F.lit(None).cast(posts.schema["seq"].dataType).alias("seq"),
                      H.song_id_strict("url").alias("song_id"))
              .select("seq", H.song_file().alias("path")))
    return planned.unionByName(column).unionByName(listed).filter(F.col("path").isNotNull())


def audit_store(listing: DataFrame, posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file of the listing with ``n_uses`` and ``state``: ``broken`` (empty,
    hidden or temporary, so never reused), ``used`` or ``orphan``.

    Deleting the broken and the orphaned files changes no later harvest. Uses are
    counted per path before they meet the listing, so a file that many rows share
    is one row there.
    """
    uses = file_uses(listing, posts, lines).groupBy("path").agg(F.count(F.lit(1)).alias("n_uses"))
    n_uses = F.coalesce("n_uses", F.lit(0))
    state = F.when(~S.is_present(), BROKEN).when(n_uses > 0, USED).otherwise(ORPHAN)
    return (listing.select("path", "length").join(uses, "path", "left")
            .select("path", "length", state.alias("state"), n_uses.alias("n_uses")))

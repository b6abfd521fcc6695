"""Lookups against the media store listing: what is present, and what a
planned target can reuse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postreel.functions import safe_name
from postreel.operators.keys import spread_null_key


def is_present() -> Column:
    """A listed file that a harvest can reuse: not empty, hidden or temporary."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (F.col("length") > 0) & ~name.startswith(".") & ~name.startswith("_")


def present_files(listing: DataFrame) -> DataFrame:
    """Files that count as present: non-empty, and not hidden or temporary.

    Adds ``folder`` (first path segment), ``file_name`` (after the last
    ``/``) and ``stem`` (file name up to its first ``.``).
    """
    return (listing
            .filter(is_present())
            .withColumn("file_name", F.regexp_extract("path", r"([^/]*)$", 1))
            .withColumn("folder", F.split("path", "/").getItem(0))
            .withColumn("stem", F.split("file_name", r"\.", 2).getItem(0)))


def stem_index(present: DataFrame, folder: str = "others") -> DataFrame:
    """Every id stem a stored file can answer for: ``(stem_key, stem_path)``.

    A file ``a.b.m4a`` answers for ids ``a`` and ``a.b`` (ids may hold dots),
    so the name is cut at each dot. Each stem keeps its smallest path; the
    partial aggregation runs before the shuffle.
    """
    parts = F.split("file_name", r"\.")
    n = F.size(parts)
    prefixes = F.when(n > 1, F.transform(F.sequence(F.lit(1), n - 1),
                                         lambda i: F.array_join(F.slice(parts, 1, i), ".")))
    return (present.filter(F.col("folder") == folder)
            .select("path", F.explode(prefixes).alias("stem_key"))
            .groupBy("stem_key").agg(F.min("path").alias("stem_path")))


def mark_existing_by_path(plan: DataFrame, present: DataFrame, force: bool = False) -> DataFrame:
    """Add ``path_exists``: the exact target file is present (never with force)."""
    if force:
        return plan.withColumn("path_exists", F.lit(False))
    stored = present.select(F.col("path").alias("_stored"))
    key = spread_null_key(F.col("target_path"), F.col("seq"))
    return (plan.withColumn("_path_key", key)
            .join(stored, F.col("_path_key") == F.col("_stored"), "left")
            .withColumn("path_exists", F.col("_stored").isNotNull())
            .drop("_path_key", "_stored"))


def mark_existing_by_stem(plan: DataFrame, present: DataFrame, force: bool = False,
                          index: DataFrame | None = None) -> DataFrame:
    """Add ``stem_path``: for generic rows, a stored ``others/<safe id>.*`` file.

    ``index`` is ``stem_index(present)`` when the caller has it saved already.
    """
    if force:
        return plan.withColumn("stem_path", F.lit(None).cast("string"))
    index = stem_index(present) if index is None else index
    key = spread_null_key(F.when(F.col("route") == "generic", safe_name("id")), F.col("seq"))
    return (plan.withColumn("_stem_key", key)
            .join(index, F.col("_stem_key") == F.col("stem_key"), "left")
            .drop("_stem_key", "stem_key"))


@dataclass
class StoreLookup:
    """The present files and their stem index, computed once for many plans."""

    present: DataFrame
    index: DataFrame

    @classmethod
    def of(cls, listing: DataFrame) -> "StoreLookup":
        present = present_files(listing)
        return cls(present, stem_index(present))


def attach_reuse(plan: DataFrame, listing: DataFrame | StoreLookup, force: bool = False) -> DataFrame:
    """Add ``reused`` and ``reused_path`` to a fetch plan.

    A non-skipped row is reused when a stem match (generic route) or the exact
    target is present; the stem match wins. The stem lookup runs first, as
    the harvest checks it before the exact path. ``listing`` is the store
    listing, or a ``StoreLookup`` saved beforehand (a stream plans every
    micro-batch against the same lookup).
    """
    lookup = listing if isinstance(listing, StoreLookup) else StoreLookup.of(listing)
    present = lookup.present
    marked = mark_existing_by_path(mark_existing_by_stem(plan, present, force, lookup.index),
                                   present, force)
    live = F.col("candidate") & F.col("skip_reason").isNull()
    found = F.coalesce(F.col("stem_path"),
                       F.when(F.col("path_exists"), F.col("target_path")))
    return (marked
            .withColumn("reused_path", F.when(live, found))
            .withColumn("reused", F.when(F.col("candidate"), live & found.isNotNull()))
            .drop("stem_path", "path_exists"))

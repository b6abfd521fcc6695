"""Ordered computations inside groups, spread over the cluster.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task. Archive groups are very uneven (one community can hold a third of
all records), so these helpers cut each group into ordered buckets of a
numeric key (a day of seconds, a range of page ids):

1. a per-(group, bucket) aggregate, which is small: one row per bucket;
2. a running total of that aggregate over the earlier buckets of the group,
   computed on the small table;
3. the local result inside each (group, bucket), joined with its carry.

Every bucket is its own window partition, so no task sees more than one
bucket of one group, and the result is exactly the whole-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket key for rows whose ordering key is null; sorts after every real bucket.
NULL_BUCKET = (1 << 62)


def bucket_of(key: Column, width: int) -> Column:
    """The bucket of a numeric ordering key; nulls go to a last bucket."""
    return F.coalesce(F.floor(key / F.lit(width)).cast("bigint"), F.lit(NULL_BUCKET))


def _carry(df: DataFrame, group: Sequence[str], bucket: str, value: Column,
           combine: str, name: str) -> DataFrame:
    """Per-bucket aggregate, then its running total over earlier buckets."""
    agg_fn = {"sum": F.sum, "max": F.max}[combine]
    per_bucket = df.groupBy(*group, bucket).agg(agg_fn(value).alias("_v"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*group, bucket, agg_fn("_v").over(earlier).alias(name))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column],
              bucket: Column, name: str = "position") -> DataFrame:
    """Add a dense 1-based position inside each group, in ``order``.

    ``bucket`` must be monotone in ``order`` (equal or larger for later
    rows); then the position is the number of rows of earlier buckets plus the
    row number inside the bucket.
    """
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    carry = _carry(tagged, group, b, F.lit(1), "sum", "_before")
    local = Window.partitionBy(*group, b).orderBy(*order)
    return (tagged.withColumn("_local", F.row_number().over(local))
            .join(carry, [*group, b], "left")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop(b, "_local", "_before"))


def running_max_before(df: DataFrame, group: Sequence[str], key: str, value: str,
                       width: int, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same group whose
    integer ``key`` is strictly smaller (null when there is none)."""
    b = "_bucket"
    tagged = df.withColumn(b, bucket_of(F.col(key), width))
    carry = _carry(tagged, group, b, F.col(value), "max", "_carry")
    inside = (Window.partitionBy(*group, b).orderBy(F.col(key))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_inside", F.max(value).over(inside))
            .join(carry, [*group, b], "left")
            .withColumn(name, F.greatest("_carry", "_inside"))
            .drop(b, "_carry", "_inside"))


def running_count_before(df: DataFrame, group: Sequence[str], key: str, flag: Column,
                         width: int, name: str) -> DataFrame:
    """Add ``name``: how many rows of the same group with a smaller integer
    ``key`` have ``flag`` true."""
    b = "_bucket"
    tagged = df.withColumn(b, bucket_of(F.col(key), width)).withColumn("_flag", flag.cast("int"))
    carry = _carry(tagged, group, b, F.col("_flag"), "sum", "_carry")
    inside = (Window.partitionBy(*group, b).orderBy(F.col(key))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_inside", F.sum("_flag").over(inside))
            .join(carry, [*group, b], "left")
            .withColumn(name, (F.coalesce("_carry", F.lit(0)) + F.coalesce("_inside", F.lit(0))).cast("bigint"))
            .drop(b, "_carry", "_inside", "_flag"))

"""Plain-text URL lists: one URL per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_url_files(spark: SparkSession, path: str) -> DataFrame:
    """Read URL list files into ``(line_id, list_name, line)``.

    ``line_id`` is a struct that sorts by file path, split and position, so
    list order survives within and across files.
    """
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_id"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("list_name"),
        F.col("value").alias("line"),
    )

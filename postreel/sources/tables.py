"""Loading the archive and media-store tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files) and
is read with its fixed schema, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postreel import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table by name from a folder of tables."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def posts(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "posts")


def comments(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "comments")


def entities(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "entities")


def search_pages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "search_pages")


def url_lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "url_lines")


def media_files(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "media_files")


def http_responses(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "http_responses")


def export_requests(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "export_requests")


def service_lookups(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "service_lookups")


def slice_pages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "slice_pages")


def stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, oldest first.

    A table that is a folder grows by new files; each micro-batch takes the
    files that arrived since the last one (at most ``max_files_per_trigger``).
    A table stored as a single file is matched through a one-file glob,
    because the file stream source lists folders.
    """
    path = table_path(base, name)
    if os.path.isfile(path):
        folder, file_name = os.path.split(path)
        dot = file_name.rfind(".")
        path = os.path.join(folder, f"{file_name[:dot]}[.]{file_name[dot + 1:]}")
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)

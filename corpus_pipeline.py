"""Prepare a text corpus for training: from raw documents to packed batches.

Each stage takes (spark, docs, tables) and returns what it keeps with the
columns of documents; the last one returns the packed pieces. ``run`` saves
every stage's result, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.llm.decontaminate import drop_contaminated
from postreel.llm.near_documents import keep_first_copies
from postreel.llm.near_lines import clean_lines
from postreel.llm.pack_lengths import pack_documents
from postreel.llm.quality_rules import keep_good
from postreel.session import save_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    cleaned = clean_lines(docs, drop_emptied=True)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_copies(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into batches."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("lines", lines), ("near_copies", near_copies),
          ("benchmarks", benchmarks), ("packing", packing)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(spark, stage(spark, docs, tables), f"corpus-{name}")
    return docs

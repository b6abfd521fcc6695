"""Pack documents into training batches with little padding.

Texts are cut into pieces of at most ``max_tokens`` tokens. The histogram of
piece lengths (at most one row per length, so its size is bounded) goes to a
dynamic program that chooses the bucket lengths with the least padding in
total. Each piece goes to the smallest bucket that holds it, and the pieces of
a bucket form batches of as many rows as fit into ``batch_tokens``. Every
batch but a bucket's last is full.

A token is what stands between single spaces, so the pieces of a document
joined by a space are its text again. Pieces are dealt to batches by a hash of
their document, which mixes the sources; the numbering runs in hash ranges of
bounded size, so that no task holds a whole bucket.

Defined results: a null or empty text has no tokens and gives one row without
bucket and batch; repeated rows are packed each for itself; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.operators.ordered import positions

MAX_TOKENS = 2048
N_BUCKETS = 12
BATCH_TOKENS = 65_536
RANGE_ROWS = 20_000


def best_buckets(counts: Mapping[int, int], n_buckets: int) -> list[int]:
    """Bucket lengths that pad least, for so many pieces of each length.

    least[j] is the smallest padding of the j shortest lengths in the buckets
    so far; one more bucket ends at length j and starts after length i < j.
    """
    if not counts:
        return []
    lengths = np.array(sorted(counts), np.int64)
    number = np.concatenate([[0], np.cumsum([counts[int(x)] for x in lengths])])
    tokens = np.concatenate([[0], np.cumsum([counts[int(x)] * int(x) for x in lengths])])
    n = len(lengths)
    least, choices = np.full(n + 1, np.inf), []
    least[0] = 0
    for _ in range(min(n_buckets, n)):
        after, chosen = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            padding = least[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            chosen[j] = np.argmin(padding)
            after[j] = padding[chosen[j]]
        least = after
        choices.append(chosen)
    bounds, j = [], n
    for chosen in reversed(choices):
        bounds.append(int(lengths[j - 1]))
        j = chosen[j]
    return bounds[::-1]


def cut_pieces(docs: DataFrame, max_tokens: int) -> DataFrame:
    """doc_id, piece (from 0), text and n_tokens; one row without text for an empty document."""
    words = F.split("text", " ")
    starts = F.sequence(F.lit(1), F.size(words), F.lit(max_tokens))
    texts = F.when(F.length("text") > 0, F.transform(
        starts, lambda start: F.struct(F.array_join(F.slice(words, start, max_tokens), " ").alias("text"),
                                       F.least(F.lit(max_tokens), F.size(words) - start + 1).alias("n_tokens"))))
    return docs.select("doc_id", F.posexplode_outer(texts).alias("piece", "cut")).select(
        "doc_id", F.coalesce("piece", F.lit(0)).alias("piece"), "cut.text",
        F.coalesce("cut.n_tokens", F.lit(0)).alias("n_tokens"))


def pack_documents(docs: DataFrame, max_tokens: int = MAX_TOKENS, n_buckets: int = N_BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece with its bucket (padded length), batch in the bucket and row in the batch."""
    pieces = cut_pieces(docs, max_tokens)
    counts = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    n_pieces = sum(counts.values())
    counts.pop(0, None)
    bounds = best_buckets(counts, n_buckets)
    bucket = F.lit(None).cast("int")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens").between(1, bound), F.lit(bound)).otherwise(bucket)
    n_ranges = 1 + n_pieces // RANGE_ROWS
    order = F.xxhash64("doc_id", "piece", "n_tokens")
    numbered = positions(pieces.withColumn("bucket", bucket), ["bucket"], [order, F.col("doc_id"), F.col("piece")],
                         F.floor((order / F.lit(float(1 << 64)) + 0.5) * n_ranges).cast("bigint"), "number")
    rows = F.when(F.col("bucket") <= batch_tokens, F.floor(F.lit(batch_tokens) / F.col("bucket"))).when(
        F.col("bucket").isNotNull(), F.lit(1))
    return numbered.select(
        "doc_id", "piece", "text", "n_tokens", "bucket",
        F.floor((F.col("number") - 1) / rows).alias("batch"),
        ((F.col("number") - 1) % rows).alias("row"))


def pack_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into batches."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))

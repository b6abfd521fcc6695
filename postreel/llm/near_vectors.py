"""Link embeddings with a cosine of at least 0.95 and group them.

Unit vectors with that cosine differ by a squared distance of at most 0.1.
After a fixed rotation the vectors are cut into four blocks of dimensions. If
each block exceeded its share of that distance, the sum would exceed the
whole; so linked vectors are close in at least one block. Each block is joined
by range: bins along its first direction hold their own vectors and those of
the next bin that are near enough, so that each close pair meets in one bin
only. Bins are packed into chunks of bounded size, and each pair of chunks is
compared once: first within the block, then, for the few candidates, by the
cosine of the whole vectors in double precision. A pair counts in the first
block in which it is close.

The method loses no link. Where vectors have no direction that tells them
apart, bins overlap and the comparisons grow with the square of their number.

Defined results: vectors that are null, zero, or hold null, NaN or infinite
components link with nothing, and so do vectors of different lengths; rows
that share an id are one vector with several embeddings; rows without an id
are left out; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.llm.components import connected_components
from postreel.session import save_table, ship_package

COSINE = 0.95
BLOCKS = 4
CHUNK = 4096
STRIP = 128
CANDIDATES = 50_000  # compared at a time, which bounds memory where all vectors of two chunks are alike
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHARE = (2 - 2 * COSINE) / BLOCKS + 1e-9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each vector into its own bin of every block, and into the bin before if that is near enough."""
    width = 2 * np.sqrt(SHARE)
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column("vector")])
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            part = batch.take(pa.array(rows))
            vectors = np.array(part.column("vector").to_pylist(), np.float64).reshape(len(rows), size)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(int(size))
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            for block, first in enumerate(np.linspace(0, size, BLOCKS + 1).astype(int)[:-1]):
                place = vectors[:, min(first, size - 1)] / width
                own = np.floor(place).astype(np.int64)
                near = np.flatnonzero(place - own <= 0.5)
                for home, chosen, cell in ((True, np.arange(len(rows)), own), (False, near, own[near] - 1)):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id").take(pa.array(chosen)), packed.take(pa.array(chosen)),
                         pa.array(np.full(len(chosen), size)), pa.array(np.full(len(chosen), block)),
                         pa.array(cell), pa.array(np.full(len(chosen), home))],
                        ["vec_id", "vector", "size", "block", "cell", "home"])


def _unpack(chunk: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = chunk.values.flatten()
    return ids.to_numpy(zero_copy_only=False), np.frombuffer(b"".join(vectors.to_pylist())).reshape(len(ids), -1)


def _candidates(a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs whose product is small enough, in portions; a strip of the product fits into the cache."""
    for top in range(0, len(a), STRIP):
        done = top if same else 0
        near = np.flatnonzero(a[top:top + STRIP] @ b[done:].T <= np.float32(SHARE + 1e-4))
        for start in range(0, len(near), CANDIDATES):
            i, j = np.divmod(near[start:start + CANDIDATES], len(b) - done)
            i, j = i + top, j + done
            yield (i[i < j], j[i < j]) if same else (i, j)


def close_pairs(left: np.ndarray, right: np.ndarray, block: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows of two arrays of unit vectors, if this is the first block in which they are close.

    If both are the ``same`` array, each pair comes once.
    """
    bounds = np.linspace(0, left.shape[1], BLOCKS + 1).astype(int)
    a, b = (x[:, bounds[block]:bounds[block + 1]] for x in (left, right))
    # One product gives |a|^2 + |b|^2 - 2ab. Single precision finds candidates,
    # with a margin far above its rounding; double precision decides.
    a = np.column_stack([a, (a * a).sum(1), np.ones(len(a))]).astype(np.float32)
    b = np.column_stack([-2 * b, np.ones(len(b)), (b * b).sum(1)]).astype(np.float32)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for i, j in _candidates(a, b, same):
        linked = np.einsum("ij,ij->i", left[i], right[j]) >= COSINE
        i, j = i[linked], j[linked]
        for other in range(block + 1):
            part = slice(bounds[other], bounds[other + 1])
            close = ((left[i, part] - right[j, part]) ** 2).sum(1) <= SHARE
            i, j = i[close == (other == block)], j[close == (other == block)]
        found.append((i, j))
    return tuple(np.concatenate(side) for side in zip(*found))


def local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a link list and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return nodes, nodes[label]
        label = after


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, same, ours, theirs in zip(*(batch.column(name) for name in ("block", "same", "own", "other"))):
            (own, left), (other, right) = _unpack(ours), _unpack(theirs)
            i, j = close_pairs(left, right, block.as_py(), same.as_py())
            i, j = i[own[i] != other[j]], j[own[i] != other[j]]
            ids, counts = np.unique(np.concatenate([own[i], other[j]]), return_counts=True)
            nodes, groups = local_groups(own[i], other[j])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids, nodes])), pa.array(np.concatenate([counts, np.zeros(len(nodes), int)])),
                 pa.array(np.concatenate([ids, groups]))], ["vec_id", "n_links", "reaches"])


def group_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id (smallest id in reach) and kept, one row per vector."""
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = F.col("embedding").cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    named = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    binned = save_table(spark, named.where(usable).select("vec_id", vector.alias("vector")).distinct().mapInArrow(
        _bin_batches, "vec_id bigint, vector binary, size bigint, block bigint, cell bigint, home boolean"), "vector-bins")
    bins = ["size", "block", "cell"]
    parts = binned.groupBy(*bins).agg(F.ceil(F.count("*") / CHUNK).alias("parts"))
    chunks = binned.join(parts, bins).groupBy(*bins, "home", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("chunk"))
    chunks = save_table(spark, chunks, "vector-chunks")
    pairs = chunks.where("home").select(*bins, F.col("part").alias("own_part"), F.col("chunk").alias("own")).join(
        chunks.select(*bins, "home", "part", F.col("chunk").alias("other")), bins).where(
        "not home or own_part <= part").select("block", F.expr("home and own_part = part").alias("same"), "own", "other")
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "4")  # a row holds two chunks
    try:
        found = save_table(spark, pairs.mapInArrow(
            _compare_batches, "vec_id bigint, n_links bigint, reaches bigint"), "vector-links")
    finally:
        spark.conf.set(BATCH_ROWS, before)
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reaches").alias("b")))
    return (named.select("vec_id").distinct().join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))


def near_vectors_query(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding."""
    return group_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))

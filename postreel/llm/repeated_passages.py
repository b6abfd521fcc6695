"""Remove passages that repeat an earlier document.

Runs of 13 consecutive words are the edges of a De Bruijn graph (its nodes are
runs of 12). A word goes when an edge over it also occurs in a document with a
smaller doc_id.

0. A document whose text a smaller doc_id has too repeats it as a whole, and
   takes no part in the graph.
1. Each edge has an anchor: of its six-word runs the one with the smallest
   hash. Equal edges have equal anchors, and neighbouring edges mostly share
   theirs, so the anchors are few. Those that occur in one document only are
   ruled out by a bit map of fixed size.
2. Only edges with an anchor in the bit map are shuffled. A full bit map lets
   more edges through, at most all of them, and never changes the result.
3. The first occurrence of a repeated edge is its source. Joined with their
   sources, consecutive edges of a document whose sources are consecutive too
   form a path without branches, which becomes one span with the coordinates
   of its source.

Runs of words are compared by 64-bit hashes.

Defined results: a null or empty text has no words; a document without an id
stays as it is and is no source; rows that share an id are one document, each
judged against smaller ids; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postreel.llm.words import hash_windows, hash_words, slices, spaced_words
from postreel.session import save_table, ship_package

EDGE = 13
ANCHOR = 6
MAP_BITS = 27  # 16 MB
TEXT_PART = 1 << 32  # word positions of the texts that share an id don't overlap


def edges_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, hash, anchor hash and anchor place of each edge in a slice of texts."""
    words, first = hash_words(column, spaced_words())
    n = max(0, len(words) - EDGE + 1)
    owner = np.repeat(np.arange(len(column)), np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) + EDGE <= first[owner + 1])
    if not len(inside):
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64), nothing
    anchors = hash_windows(words, ANCHOR)
    nearest = np.lib.stride_tricks.sliding_window_view(anchors, EDGE - ANCHOR + 1).argmin(axis=1)
    place = inside + nearest[inside]
    owner = owner[inside]
    return owner, inside - first[owner], hash_windows(words, EDGE)[inside], anchors[place], place


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            owner, _, _, anchor, place = edges_of(part.column("text"))
            _, new = np.unique(place, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)),
                                              part.column("doc_id").take(pa.array(owner[new]))], ["anchor", "doc_id"])


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bit map of the leading bits of all anchors that occur in several documents."""
    found = docs.mapInArrow(_anchor_batches, "anchor bigint, doc_id bigint").groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")).where("least < greatest")
    lead = F.shiftrightunsigned("anchor", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - MAP_BITS}) & 63 as int))")
    rows = found.groupBy(F.shiftrightunsigned(lead, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (MAP_BITS - 6), np.int64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return words.view(np.uint64)


def _edges(docs: DataFrame, anchors: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                owner, position, edge, anchor, _ = edges_of(part.column("text"))
                lead = anchor >> np.uint64(64 - MAP_BITS)
                kept = np.flatnonzero((known[lead >> np.uint64(6)] >> (lead & np.uint64(63))) & np.uint64(1))
                rows = pa.array(owner[kept])
                place = part.column("part").to_numpy()[owner[kept]] * TEXT_PART + position[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge[kept].view(np.int64)), part.column("doc_id").take(rows), pa.array(place)],
                    ["edge", "doc_id", "position"])

    return docs.mapInArrow(run, "edge bigint, doc_id bigint, position bigint")


def find_repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans that repeat an earlier document: doc_id, position, n_words, source_id and source_position.

    ``docs`` has doc_id, part (which of the texts with this id) and text.
    """
    edges = _edges(docs, _repeated_anchors(docs))
    sources = edges.groupBy("edge").agg(F.min(F.struct("doc_id", "position")).alias("source"))
    repeats = edges.join(sources, "edge").where("source.doc_id < doc_id").select(
        "doc_id", "position", F.col("source.doc_id").alias("source_id"), F.col("source.position").alias("source_position"))
    # Along a path, position and source advance together.
    shift = F.col("source_position") - F.col("position")
    order = Window.partitionBy("doc_id").orderBy("position")
    goes_on = ((F.lag("position").over(order) == F.col("position") - 1)
               & (F.lag("source_id").over(order) == F.col("source_id")) & (F.lag(shift).over(order) == shift))
    starts = repeats.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    path = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return starts.withColumn("path", path).groupBy("doc_id", "path").agg(
        F.min("position").alias("position"), (F.count("*") + EDGE - 1).alias("n_words"),
        F.first("source_id").alias("source_id"), F.min("source_position").alias("source_position")).drop("path")


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans, whole in zip(*(batch.column(c) for c in ("text", "spans", "whole")), strict=True):
            words = (text.as_py() or b"").split()  # at spaces, tabs and line breaks only
            kept = np.full(len(words), not whole.as_py() or len(words) < EDGE)
            for span in spans.as_py() or ():
                kept[span["position"]:span["position"] + span["n_words"]] = False
            texts.append(b" ".join(w for w, k in zip(words, kept, strict=True) if k))
            counts.append(len(words))
            removed.append(len(words) - int(kept.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def _later_copies(docs: DataFrame) -> DataFrame:
    """doc_id of the documents whose every text also belongs to a smaller doc_id."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("copy"))
    first = texts.groupBy("copy").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = texts.join(first, "copy", "left").groupBy("doc_id").agg(
        F.every(F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))).alias("later"))
    return save_table(docs.sparkSession, later.where("later").select("doc_id"), "later-copies")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text (the words left, joined by a space), n_words before and n_removed."""
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = save_table(spark, named.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.xxhash64("text"))).alias("copies"))
                        .where("size(copies) > 1 and doc_id is not null"), "shared-ids")
    parted = named.join(shared, "doc_id", "left").select(
        "doc_id", "text", F.coalesce(F.array_position("copies", F.xxhash64("text")) - 1, F.lit(0)).alias("part"))
    copies = _later_copies(named)
    spans = find_repeated_spans(parted.where("doc_id is not null and text is not null").join(copies, "doc_id", "left_anti"))
    part = F.floor(F.col("position") / TEXT_PART)
    found = spans.groupBy("doc_id", part.alias("part")).agg(F.collect_list(F.struct(
        (F.col("position") % TEXT_PART).alias("position"), "n_words")).alias("spans"))
    texts = parted.withColumn("text", F.col("text").cast("binary")).join(
        copies.withColumn("whole", F.lit(True)), "doc_id", "left")
    cut = texts.join(found, ["doc_id", "part"], "left").mapInArrow(
        _cut_batches, "doc_id bigint, text binary, n_words bigint, n_removed bigint")
    return cut.withColumn("text", F.col("text").cast("string"))


def repeated_passages_query(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

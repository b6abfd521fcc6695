"""Find passages of evaluation benchmarks in training documents.

Every run of 13 consecutive words of a benchmark item is a test string (an
item with fewer words is one string as a whole). Documents are searched for
all strings at once with the Wu-Manber method on words: a shift table keyed by
word pairs tells how far the search can jump without missing a string; where
it can't jump, the pair selects a bucket of strings that end in it, and a
direct comparison of the words confirms the occurrence.

The benchmark is searched in blocks of bounded size (``block_bytes``), each
sent to the executors by itself, so a benchmark of any size fits. Documents
are read once for each block; only digests are shuffled.

Defined results: a null or empty text has no words and is clean; rows that
repeat both doc_id and text count as one document; items without words or
without an id are never found; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.session import ship_package

WINDOW = 13
BLOCK_BYTES = 32 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FOUND = ("doc_id bigint, copy bigint, n_words bigint, "
         "ranges array<struct<first: bigint, stop: bigint>>, items array<string>")


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: only A-Z are folded to lower case."""
    return WORD.findall(text.lower()) if text else []


class PhraseSearch:
    """Search for word strings of one length (Wu-Manber)."""

    def __init__(self, length: int, phrases: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.pair = min(2, length)
        self.jump = length - self.pair + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for phrase, items in phrases.items():
            for stop in range(self.pair, length + 1):
                key = phrase[stop - self.pair:stop]
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - stop)
            self.buckets.setdefault(phrase[length - self.pair:], {})[phrase] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence, in order."""
        shifts, jump, pair, length = self.shifts, self.jump, self.pair, self.length
        stop = length
        while stop <= len(words):
            key = tuple(words[stop - pair:stop])
            shift = shifts.get(key, jump)
            if shift:
                stop += shift
                continue
            items = self.buckets[key].get(tuple(words[stop - length:stop]))
            if items:
                yield stop - length, items
            stop += 1


def build_searches(items: list[tuple[str, bytes]]) -> list[PhraseSearch]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[first:first + length]), set()).add(item_id)
    return [PhraseSearch(length, phrases) for length, phrases in by_length.items()]


def find_all(searches: list[PhraseSearch], words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
    """Ranges of words inside any occurrence, merged, and the items found."""
    spans, items = [], set()
    for search in searches:
        for first, found in search.find(words):
            spans.append((first, first + search.length))
            items |= found
    merged: list[tuple[int, int]] = []
    for first, stop in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((first, stop))
    return merged, sorted(items)


def _search_block(docs: DataFrame, items: list[tuple[str, bytes]], every: bool) -> DataFrame:
    """Search all documents for one block; ``every``: also return those without a find."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(shared.value)
        for batch in batches:
            ids, copies, out = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for doc_id, copy, text in zip(ids, copies, batch.column(2), strict=True):
                words = words_of(text.as_py())
                ranges, found = find_all(searches, words)
                if ranges or every:
                    out.append({"doc_id": doc_id, "copy": copy, "n_words": len(words), "items": found,
                                "ranges": [{"first": a, "stop": b} for a, b in ranges]})
            yield pa.RecordBatch.from_pylist(out, schema=RESULT)

    return docs.mapInArrow(search, FOUND)


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("copy", pa.int64()), ("n_words", pa.int64()),
    ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string()))])


def _text_copy() -> Column:
    return F.xxhash64("text")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items (ids as strings) and contaminated.

    ``copy`` is a hash of the text; with doc_id it names the document. A
    document is contaminated when at least a twentieth of its words lie inside
    an occurrence of a benchmark string.
    """
    spark = docs.sparkSession
    ship_package(spark)
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _text_copy().alias("copy"),
                         F.col("text").cast("binary").alias("text"))
    known = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = known.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    found = None
    for block in range(n_blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = [(r.item_id, bytes(r.text)) for r in part.toLocalIterator()]
        rows = _search_block(narrow, items, every=block == 0)
        found = rows if found is None else found.unionByName(rows)
    spans = F.array_sort(F.flatten(F.collect_set("ranges")))
    merged = found.groupBy("doc_id", "copy").agg(
        F.max("n_words").alias("n_words"), spans.alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("stop"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate("ranges", nothing, lambda seen, r: F.struct(
        F.greatest(seen.stop, r.stop).alias("stop"),
        (seen.n + F.greatest(F.lit(0), r.stop - F.greatest(seen.stop, r.first))).alias("n"))).n
    counted = merged.select("doc_id", "copy", "n_words", covered.alias("n_hit"),
                            F.size("items").cast("bigint").alias("n_items"), "items")
    return counted.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that benchmark passages contaminate, all columns kept."""
    dirty = find_benchmark_passages(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("dirty_id"), F.col("copy").alias("dirty_copy"))
    return docs.join(dirty, docs.doc_id.eqNullSafe(dirty.dirty_id)
                     & (_text_copy() == dirty.dirty_copy), "left_anti")


def benchmark_passages_query(spark: SparkSession, tables: str) -> DataFrame:
    """Contamination of every document, with a digest of the benchmark items found."""
    found = find_benchmark_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                                    spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

"""Group documents that are exact or near copies of each other.

Two documents are near copies when their sets of five-word shingles have a
Jaccard similarity of at least 0.8.

1. Equal texts are one text from here on.
2. ProbMinHash sketches each text: every shingle is a Poisson process whose
   arrivals fall on random components of the sketch, the first arrival wins a
   component, and a shingle stops once its next arrival comes later than all
   winners. Two texts agree in a component with the probability Jaccard
   similarity of their weighted shingles. With equal weights, the default,
   that is the similarity of the sets; with ``counted`` a shingle weighs as
   often as it occurs.
3. Bands of four components give the buckets in which texts meet.
4. Each bucket compares its members with one head, the member that meets most
   texts over all buckets: n copies cost n comparisons.
5. Members that stay outside their head's group can still be linked to other
   members. Such a pair must have more than half of one text's differences
   from the head in common, so it meets in one of that text's rarest
   differences. Only pairs that do are compared, which loses no link.
6. Candidates are verified on their whole shingle sets.

Defined results: words are runs of digits, letters and characters beyond
ASCII, with A-Z folded; a text of one to four words is one shingle; a text
without words is a copy of equal texts only, and a null text of nothing;
documents without an id are returned without a class; rows that share an id
are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postreel.llm.components import connected_components
from postreel.llm.words import BASE, folded_words, hash_windows, hash_words, mix, slices
from postreel.session import save_table, ship_package

SHINGLE = 5
SIMILARITY = 0.8
TOLERANCE = (1 - SIMILARITY) / (1 + SIMILARITY)
BANDS, ROWS = 24, 4


def hash_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice of texts, and the text of each shingle."""
    words, first = hash_words(column, folded_words())
    n_words = np.diff(first)
    starts, owners = [], []
    for size in range(1, SHINGLE + 1):
        texts = np.flatnonzero(n_words == size if size < SHINGLE else n_words >= size)
        windows = hash_windows(words, size)
        if size < SHINGLE:
            starts.append(windows[first[texts]])
            owners.append(texts)
        elif len(windows):
            owner = np.repeat(np.arange(len(n_words)), n_words)[:len(windows)]
            inside = np.arange(len(windows)) + size <= first[owner + 1]
            starts.append(windows[inside])
            owners.append(owner[inside])
    return np.concatenate(starts), np.concatenate(owners)


def sketch(shingles: np.ndarray, owners: np.ndarray, weights: np.ndarray | None, n_texts: int,
           size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash of each text: the winning shingle of every component (0: none)."""
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    time = np.zeros(len(shingles))
    step = 0
    while len(shingles):
        step = (step + BASE) % (1 << 64)
        draw = mix(shingles + np.uint64(step))
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53))
        time = time + (wait if weights is None else wait / weights)
        component = ((draw & np.uint64(2047)) * np.uint64(size)) >> np.uint64(11)
        place = owners * size + component.astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingles[won]
        going = time < first.reshape(n_texts, size).max(axis=1)[owners]
        shingles, owners, time = shingles[going], owners[going], time[going]
        weights = None if weights is None else weights[going]
    return winner.reshape(n_texts, size)


def count_shingles(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their number."""
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    return shingles[at], owners[at], np.diff(np.append(at, len(shingles)))


def _band_batches(counted: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                shingles, owners = hash_shingles(part.column("text"))
                weights = None
                if counted:
                    shingles, owners, weights = count_shingles(shingles, owners)
                won = sketch(shingles, owners, weights, len(part)).reshape(len(part), BANDS, ROWS)
                keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(part), 1), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(BASE) + won[:, :, row])
                used = np.bincount(owners, minlength=len(part)) > 0
                bands = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(used * BANDS)]).astype(np.int32),
                    pa.array(keys[used].reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("copy"), bands],
                                                 ["doc_id", "copy", "bands"])
    return run


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            shingles, owners, _ = count_shingles(*hash_shingles(part.column("text")))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(part)))])
            sets = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), sets], ["node", "shingles"])


def _similar(common: Column, left: Column, right: Column) -> Column:
    return common >= SIMILARITY * (left + right - common)


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(
        _similar(F.size(F.array_intersect("left", "right")), F.size("left"), F.size("right"))).select("a", "b")


def _compare_with_heads(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each (head, node): whether they are linked, and how the node's set differs from the head's.

    With t = (1 - s) / (1 + s), sets x and y have similarity s or more exactly
    if they differ in at most t (|x| + |y|) elements. Their ``weight`` is
    |difference from the head| - t |set|: linked sets have at least half the
    sum of their weights in common as differences from the head.
    """
    heads = sets.select(F.col("node").alias("head"), F.col("shingles").alias("of_head"))
    extra, missing = F.array_except("shingles", "of_head"), F.array_except("of_head", "shingles")
    compared = pairs.join(sets, "node").join(heads, "head").select(
        "head", "node", F.size("shingles").alias("n"), F.size("of_head").alias("n_head"),
        F.size(missing).alias("n_missing"), F.concat(extra, F.transform(missing, F.bitwise_not)).alias("differences"))
    return compared.select(
        "head", "node", "differences", (F.size("differences") - TOLERANCE * F.col("n")).alias("weight"),
        (F.lit(TOLERANCE) * F.col("n_head")).alias("least_weight"),
        _similar(F.col("n_head") - F.col("n_missing"), F.col("n_head"), F.col("n")).alias("linked"))


def _remaining_pairs(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups that can be linked though one of them is outside their head's group."""
    of_head = groups.select(F.col("node").alias("head"), F.col("component").alias("head_group"))
    members = (compared.join(groups, "node", "left").join(of_head, "head", "left")
               .withColumn("component", F.coalesce("component", "node"))
               .withColumn("outside", F.col("component") != F.coalesce("head_group", "head")))
    open_heads = members.where("outside").select("head").distinct()
    each = members.join(open_heads, "head").select(
        "head", "node", "component", "outside", "weight", "least_weight",
        F.size("differences").alias("n"), F.explode("differences").alias("difference"))
    counts = each.groupBy("head", "difference").agg(F.count("*").alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("head", "node").orderBy("texts", "difference")
    # A difference that no other member has can't meet one, but it counts among the rarest.
    ranked = each.join(counts, ["head", "difference"], "left").withColumn(
        "late", F.col("n") - F.row_number().over(rarest) + 1).where("texts > 1")
    # Two sets with m elements in common meet in an element that has m - 1 later ones at least in both.
    # A text that isn't linked to the head weighs more than least_weight.
    left = ranked.where("late >= (weight + least_weight) / 2 - 1e-6")
    right = ranked.where("outside").select(
        "head", "difference", F.col("node").alias("other"), F.col("component").alias("other_component"),
        F.col("weight").alias("other_weight"), F.col("late").alias("other_late"))
    meet = left.join(right, ["head", "difference"]).where(
        "component <> other_component and least(late, other_late) >= (weight + other_weight) / 2 - 1e-6")
    return meet.select(*_ordered("node", "other")).distinct()


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def group_near_copies(docs: DataFrame, counted: bool = False) -> DataFrame:
    """doc_id, copy (digest of the text) and class_id: the smallest doc_id among the copies."""
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.md5("text").alias("copy"),
                        F.col("text").cast("string").alias("text"))
    known = named.where("doc_id is not null and text is not null")
    sketches = save_table(spark, known.mapInArrow(
        _band_batches(counted), "doc_id bigint, copy string, bands array<bigint>"), "sketches")
    texts = save_table(spark, sketches.groupBy("copy").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-texts")
    copies = sketches.join(texts.select("copy", "node"), "copy").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")

    met = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = save_table(spark, met.join(sizes, "bucket"), "bucket-members")
    central = members.groupBy("node").agg(F.sum("size").alias("meets"))
    heads = members.join(central, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("meets", -F.col("node"))).alias("head"))
    pairs = members.join(heads, "bucket").where("node <> head").select("head", "node").distinct()
    wanted = known.join(texts.join(members.select("node").distinct(), "node").select(
        F.col("node").alias("doc_id"), "copy", "node"), ["doc_id", "copy"]).select("node", "text")
    sets = save_table(spark, wanted.mapInArrow(_set_batches, "node bigint, shingles array<bigint>"), "shingle-sets")
    compared = save_table(spark, _compare_with_heads(pairs, sets), "compared-with-heads")
    links = compared.where("linked").select(F.col("head").alias("a"), F.col("node").alias("b"))
    remaining = _remaining_pairs(compared, connected_components(links))
    links = links.unionByName(_verify(remaining, sets)).unionByName(copies)
    classes = connected_components(links)
    return named.select("doc_id", "copy").join(
        classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "doc_id", "copy", F.coalesce("component", "doc_id").alias("class_id"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, all columns kept; so stay those without an id."""
    later = group_near_copies(docs).where("class_id <> doc_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs.doc_id == later.later_id, "left_anti")


def near_copies_query(spark: SparkSession, tables: str) -> DataFrame:
    """The class of every document, and whether it is the one to keep."""
    grouped = group_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return grouped.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))

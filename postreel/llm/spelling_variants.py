"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

A rare word next to a much more frequent one is taken as a slip of it, its
*form*; following forms to the last one gives the root of the group.

The near words are found with an index of grams of variable length. A gram starts
as two letters and grows while it is frequent, so common beginnings are told apart
by longer grams and rare ones stay short. The frequent grams are the dictionary,
and its size is bounded by the share that makes a gram frequent.

Every place of a word has one gram, which depends on no other letters than its
own (and on the word's end, if that kept it from growing). So one edit can only
affect the grams over one place. Their largest number, ``k``, is counted for each
word: two near words share all grams but the affected ones, hence one of the
``k + 1`` rarest grams of each. Only the lists of those are merged. As there is a
single edit, the words also agree in everything before such a gram or in
everything after it, which goes into the key of the list. The candidates' distance
is then computed exactly.

Defined results: null words are left out, repeated rows are occurrences, and
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postreel.session import save_table, ship_package

MIN_LENGTH = 6
MIN_COUNT = 5
# How much more frequent than a word its form must be.
FORM_RATIO = 5
LONGEST_GRAM = 4
# A gram is frequent if it makes up more than this share of all grams of its length.
FREQUENT_SHARE = 1 / 5000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters, A-Z in small letters."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(r"[a-z\x{C0}-\x{FF}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_grams(words: DataFrame, longest: int = LONGEST_GRAM, share: float = FREQUENT_SHARE) -> dict[str, int]:
    """How often each frequent gram of two to ``longest`` letters occurs in distinct
    words: at most ``1 / share`` grams of each length."""
    found: dict[str, int] = {}
    for size in range(2, longest + 1):
        starts = F.sequence(F.lit(1), F.length("word") - size + 1)
        counts = words.where(F.length("word") >= size).select(
            F.explode(F.transform(starts, lambda at: F.substring("word", at, F.lit(size)))).alias("gram")
        ).groupBy("gram").count()
        counts = save_table(words.sparkSession, counts, "gram-counts")
        total = counts.agg(F.sum("count")).first()[0] or 0
        found |= {r.gram: r["count"] for r in counts.where(F.col("count") > total * share).collect()}
    return found


def guiding_grams(word: str, frequent: Mapping[str, int], longest: int = LONGEST_GRAM) -> list[tuple[int, int]]:
    """Start and end of the rarest grams of a word, as many as one edit cannot all affect."""
    n = len(word)
    grams, edges = [], [0] * (n + 2)
    for at in range(n - 1):
        end = at + 2
        while end < n and end - at < longest and word[at:end] in frequent:
            end += 1
        # The word's end is looked at like a letter if the gram would have grown there.
        at_end = end == n and end - at < longest and word[at:end] in frequent
        edges[at] += 1
        edges[end + at_end] -= 1
        grams.append((frequent.get(word[at:end], 0), word[at:end], at, end))
    affected = most = 0
    for edge in edges:
        affected += edge
        most = max(most, affected)
    grams.sort()
    # Of the last gram taken, all places count.
    last = grams[min(most, len(grams) - 1)][1]
    taken = most + 1
    while taken < len(grams) and grams[taken][1] == last:
        taken += 1
    return [(at, end) for _, _, at, end in grams[:taken]]


def _with_grams(frequent: Mapping[str, int], longest: int) -> Callable:
    kind = pa.list_(pa.struct([("at", pa.int32()), ("end", pa.int32())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            grams = [[{"at": at, "end": end} for at, end in guiding_grams(word, frequent, longest)]
                     for word in words.to_pylist()]
            yield pa.RecordBatch.from_arrays([words, batch.column("n"), pa.array(grams, kind)], ["word", "n", "grams"])

    return add


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, share: float = FREQUENT_SHARE) -> DataFrame:
    """Pairs of words (``a`` before ``b``, with ``n_a`` and ``n_b``) one edit apart.

    ``words`` is a saved table of distinct words of ``min_length`` letters or more,
    with their number ``n``.
    """
    # One edit must leave a gram of the shortest words alone.
    longest = min(LONGEST_GRAM, min_length - 2)
    if longest < 2:
        raise ValueError("words need at least four letters")
    ship_package(words.sparkSession)
    listed = words.mapInArrow(_with_grams(frequent_grams(words, longest, share), longest),
                              "word string, n bigint, grams array<struct<at: int, end: int>>")
    length = F.length("word")
    before = F.substring(F.col("word"), F.lit(1), F.col("gram.end"))
    after = F.substring(F.col("word"), F.col("gram.at") + 1, length)

    def keys(side: str, text: Column) -> list[Column]:
        # Lengths differ by one at most: near words share at least one of two keys.
        return [F.xxhash64(F.lit(side), text, length + more) for more in (0, 1)]

    lists = listed.select("word", "n", F.explode("grams").alias("gram")).select(
        "word", "n", F.explode(F.array(*keys("before", before), *keys("after", after))).alias("key")).distinct()
    lists = save_table(words.sparkSession, lists, "gram-lists")
    other = lists.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    pairs = lists.select("key", F.col("word").alias("a"), F.col("n").alias("n_a")).join(other, "key")
    return (pairs.where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b", "n_a", "n_b").distinct())


def group_spellings(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """Every word (``word``: one row per occurrence) of enough letters and occurrences:
    ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if
    it occurs at least ``ratio`` times as often, else null.
    """
    spark = occurrences.sparkSession
    words = save_table(spark, occurrences.where(F.length("word") >= min_length).groupBy("word")
                       .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    pairs = save_table(spark, near_words(words, min_length), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n_near")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_near"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    form_n = -F.col("best.col1")
    has_form = form_n >= ratio * F.col("n")
    found = save_table(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, form_n).alias("form_n")), "word-forms")
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """The last form that following forms from a word leads to.

    Each form is ``ratio`` times as frequent as the one before, so a chain is short,
    and each join doubles the steps taken.
    """
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps, most = 1, found.agg(F.max("n")).first()[0] or 1
    while ratio ** steps <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = save_table(found.sparkSession, roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word-roots")
        steps *= 2
    return roots

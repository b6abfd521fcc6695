r"""Find personal data, and the terms that give it away.

Built-in patterns find e-mail and IP addresses, card and phone numbers. Other
words can disclose the same entity: a term is disclosing if it stands near an
entity in several different contexts, and a text that holds the term holds that
entity, near it or not, with a probability of at least ``disclosure``, estimated
over the distinct texts of the whole corpus. Such terms are spans of the kind ``term`` wherever they occur.
The sanitised text has a label such as ``[email]`` in place of each span.

Defined results: a null text counts as empty; positions count characters from
0, the end is exclusive; spans of different kinds may overlap, and then the
first one gives the label; rows that share id and text get the same result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.session import save_table

# Possessive forms match the same text without recursion on long runs; the
# look-behind keeps a search from starting again inside a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = r"\p{L}{4,}"
CONTEXT = 60  # characters on either side of an entity
CONTEXTS = 3
DISCLOSURE = 0.5
MAP_BITS = 20


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(
            F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        digits = F.regexp_replace(match, "[ -]", "")
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark computes once, however often it is used."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _spans(kind: str, order: int, matches: Column, gaps: Column) -> Column:
    """The valid matches with their places; a gap is the text before a match."""
    nothing = F.struct(F.lit(0).alias("place"), F.array().cast(
        "array<struct<start: int, kind_order: int, kind: string, stop: int, value: string>>").alias("found"))

    def add(seen: Column, i: Column) -> Column:
        match, start = F.get(matches, i - 1), seen.place + F.length(F.get(gaps, i - 1))
        stop = start + F.length(match)
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), match.alias("value"))
        return F.struct(stop.alias("place"), F.when(_valid(kind, match), F.array_append(seen.found, span))
                        .otherwise(seen.found).alias("found"))

    return F.when(F.size(matches) > 0, F.aggregate(F.sequence(F.lit(1), F.size(matches)), nothing, add).found
                  ).otherwise(nothing.found)


def find_base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: the spans of all patterns, by start and kind."""
    found = _once(docs, "matches", F.struct(*[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()]))
    found = _once(found, "gaps", F.struct(*[
        F.when(F.size(F.col("matches")[k]) > 0, F.split("text", p)).alias(k) for k, p in PATTERNS.items()]))
    spans = [_spans(k, i, F.col("matches")[k], F.col("gaps")[k]) for i, k in enumerate(PATTERNS)]
    return _once(found, "base", F.array_sort(F.concat(*spans))).drop("matches", "gaps")


def find_disclosing_terms(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """doc_id, copy and terms: the disclosing terms that each document holds."""
    spark = docs.sparkSession
    entity = find_base_spans(docs).select("copy", "text", F.explode("base").alias("span"))
    start = F.greatest(F.col("span.start") - CONTEXT, F.lit(0))
    around = F.concat_ws(" | ", F.substring("text", start + 1, F.col("span.start") - start),
                         F.substring("text", F.col("span.stop") + 1, F.lit(CONTEXT)))
    entities = save_table(spark, entity.select("copy", F.xxhash64("span.value").alias("entity"), around.alias("around")),
                          "entities")
    near = entities.select("entity", "around").distinct().select(
        "entity", F.explode(F.array_distinct(F.regexp_extract_all("around", F.lit(TERM), F.lit(0)))).alias("term"))
    terms = save_table(spark, near.groupBy("entity", "term").agg(F.count("*").alias("contexts"))
                       .where(F.col("contexts") >= CONTEXTS), "terms-near-entities")

    words = docs.select("doc_id", "copy", F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("term"))
    holders = save_table(spark, _among(words, terms).select("copy", "term").distinct(), "texts-with-terms")
    named = entities.select("copy", "entity").distinct()
    # A term in too many texts for its entity can't disclose it: that keeps common words out of the join by text.
    possible = save_table(spark, terms.join(holders.groupBy("term").agg(F.count("*").alias("texts")), "term").join(
        named.groupBy("entity").agg(F.count("*").alias("named")), "entity").where(
        F.col("named") >= disclosure * F.col("texts")).select("entity", "term", "texts"), "possible-terms")
    both = (holders.join(possible.select("term").distinct(), "term", "left_semi")
            .join(named.join(possible.select("entity").distinct(), "entity", "left_semi"), "copy")
            .join(possible, ["entity", "term"]).groupBy("entity", "term", "texts").agg(F.count("*").alias("with_entity")))
    telling = save_table(spark, both.where(F.col("with_entity") >= disclosure * F.col("texts")).select("term").distinct(),
                         "disclosing-terms")
    return _among(words, telling).join(telling, "term").groupBy("doc_id", "copy").agg(
        F.array_sort(F.collect_set("term")).alias("terms"))


def _among(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The words that may be among the terms, by a bit map of fixed size; few others pass."""
    place = F.shiftrightunsigned(F.xxhash64("term"), 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    bits = terms.groupBy(F.shiftrightunsigned(place, 6).alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = words.sparkSession.range(1 << (MAP_BITS - 6)).join(bits, "id", "left")
    listed = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("map"))
    word = F.get(listed.select(F.col("map.bits")).scalar(), F.shiftrightunsigned(place, 6).cast("int"))
    held = F.call_function("shiftrightunsigned", word, place.bitwiseAND(F.lit(63)).cast("int"))
    return words.where(held.bitwiseAND(F.lit(1)) == 1)


def find_private_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text, base and spans (with the disclosing terms) of every document."""
    named = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "copy", F.xxhash64("text"))
    terms = find_disclosing_terms(named).select(F.col("doc_id").alias("holder"), F.col("copy").alias("held"), "terms")
    joined = named.join(terms, named.doc_id.eqNullSafe(terms.holder) & (named.copy == terms.held), "left")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    found = _once(find_base_spans(joined), "marks", F.when(F.col("terms").isNotNull(), F.struct(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("matches"), F.split("text", pattern).alias("gaps"))))
    extra = F.when(F.col("marks").isNotNull(), _spans("term", len(PATTERNS), F.col("marks.matches"), F.col("marks.gaps")))
    return _once(found, "spans", F.array_sort(F.concat("base", F.coalesce(extra, F.slice("base", 1, 0))))).select(
        "doc_id", "text", "base", "spans")


def sanitise(found: DataFrame) -> DataFrame:
    """doc_id and text with a label in place of each span."""
    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("text"))
    written = F.aggregate("spans", start, lambda done, s: F.when(s.start < done.place, F.struct(
        F.greatest(done.place, s.stop).alias("place"), done.text.alias("text"))).otherwise(F.struct(
            s.stop.alias("place"), F.concat(done.text, F.substring(F.col("text"), done.place + 1, s.start - done.place),
                                            F.lit("["), s.kind, F.lit("]")).alias("text"))))
    return _once(found, "written", written).select("doc_id", F.concat("written.text", F.substring(
        F.col("text"), F.col("written.place") + 1, F.length("text"))).alias("text"))


def private_spans_query(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_spans(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    counts = [F.size(F.array_remove(F.transform("base", _is_kind(kind)), 0)).cast("bigint").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _is_kind(kind: str):
    return lambda span: (span.kind == kind).cast("int")

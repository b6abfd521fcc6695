"""Score the quality of texts with a sparse ensemble of rules.

Statistics of the whole text (lengths, shares of symbols, capitals, digits,
repeated words) are computed with built-in functions. A random forest over
labelled texts proposes rules: each path from a root is a conjunction of
bounds on statistics. A lasso logistic regression gives most rules weight 0;
the rest are compiled into one Spark expression, so scoring needs no Python.

The fit uses at most ``max_labelled`` labelled documents, those with the
smallest hash of doc_id; every document is scored.

Defined results: a null text counts as empty; labels without quality are
ignored; with no labels, or labels of one kind, every score is the share of
label 1 (0.5 without labels); a doc_id with several labels counts once for
each; other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.session import save_table

MAX_LABELLED = 40_000
ACCEPT = 0.7
N_TREES = 24
DEPTH = 3
LASSO = 0.0005

Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", bound)
SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)$")


def text_statistics(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"[ \n]+")
    n_chars, n_words = F.length(text), F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(n_chars, F.lit(1))

    return {
        "log_chars": F.log1p(n_chars), "word_length": n_chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": share(r"\p{Lu}"), "digits": share(r"[0-9]"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"), "stops": share(r"[.,]"), "line_breaks": share(r"\n")}


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score as an expression over the columns of statistics."""
        terms = [F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items()]
        return F.lit(1.0) / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _holds(rule: Rule) -> Column:
    bounds = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    return reduce(Column.__and__, bounds)


def _rules(description: str, names: list[str]) -> set[Rule]:
    """Every path of a tree from its root to an inner or leaf node."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        if found := SPLIT.match(line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            rules.add(tuple(step for _, step in path))
    return rules


def fit_rules(labelled: DataFrame, names: list[str]) -> RuleModel:
    """Fit rules to rows of statistics with ``label`` 0 or 1."""
    labelled = save_table(labelled.sparkSession, labelled, "labelled-texts")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = next(iter(counts), 0.5)
        return RuleModel({0.0: -40.0, 1.0: 40.0}.get(share, 0.0), {})
    table = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=DEPTH, maxBins=64, seed=7).fit(table)
    rules = sorted(set().union(*(_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleModel(0.0, {})
    held = F.array(*[_holds(rule).cast("double") for rule in rules])
    marks = save_table(labelled.sparkSession, labelled.select("label", held.alias("rules")), "rule-marks")
    fit = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(
        marks.select("label", array_to_vector("rules").alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fit.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(fit.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """doc_id, copy (hash of the text), held_out, score and predicted for every document."""
    statistics = text_statistics(F.col("text"))
    table = save_table(docs.sparkSession, docs.select(
        "doc_id", F.xxhash64("text").alias("copy"), *[c.cast("double").alias(n) for n, c in statistics.items()]),
        "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_labelled)
    model = fit_rules(table.join(sample, table.doc_id == sample.labelled_id).select("label", *statistics),
                      list(statistics))
    scored = table.select("doc_id", "copy", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules accept, all columns kept."""
    poor = score_quality(docs, labels).where("predicted = 0").select(
        F.col("doc_id").alias("poor_id"), F.col("copy").alias("poor_copy")).distinct()
    return docs.join(poor, docs.doc_id.eqNullSafe(poor.poor_id)
                     & (F.xxhash64("text") == poor.poor_copy), "left_anti")


def quality_query(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(spark.read.parquet(f"{tables}/documents.parquet"),
                         spark.read.parquet(f"{tables}/labels.parquet")).drop("copy")

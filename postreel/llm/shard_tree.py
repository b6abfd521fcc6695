"""Place documents in shards through a weighted tree of regions, racks and shards.

At each level every child draws a number from the hash of the document id and
the child's name, divided by the child's weight; the smallest draw wins. A
child's draw depends on nothing but its own name and weight, so a change of
weight moves documents only into or out of the subtrees whose weight changed,
and a new region takes documents only into itself.

Inside a shard the documents are numbered without gaps. The numbering runs in
buckets of hashed ids, so that no task holds a whole shard.

Defined results: documents without an id share one shard; rows that repeat an
id go to the same shard, each with its own number; a null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.operators.ordered import positions

# A tree is a sequence of regions, a region of racks, a rack of shard weights.
Tree = Sequence[Sequence[Sequence[float]]]

RACKS = 2
SHARDS_IN_RACK = 4
ROW_OVERHEAD = 8
BUCKET_ROWS = 100_000


def even_tree(n_shards: int) -> Tree:
    """Regions of two racks of four shards with weight 1; the last region holds the rest."""
    in_region = RACKS * SHARDS_IN_RACK
    tree = []
    for first in range(0, n_shards, in_region):
        left = min(in_region, n_shards - first)
        tree.append([[1.0] * min(SHARDS_IN_RACK, left - rack) for rack in range(0, left, SHARDS_IN_RACK)])
    return tree


def _weights(tree: Tree) -> tuple[Column, Column, Column, Column]:
    """Literal arrays: weights of regions, racks and shards, and each rack's first shard number."""
    def listed(value: object) -> Column:
        return F.array(*[listed(v) for v in value]) if isinstance(value, list) else F.lit(value)

    racks = [[float(sum(rack)) for rack in region] for region in tree]
    firsts, number = [], 0
    for region in tree:
        firsts.append([])
        for rack in region:
            firsts[-1].append(number)
            number += len(rack)
    return (listed([sum(region) for region in racks]), listed(racks),
            listed([[[float(w) for w in rack] for rack in region] for region in tree]), listed(firsts))


def _choose(key: Column, parent: Column, weights: Column) -> Column:
    """The child with the smallest draw; a child of weight 0 gets nothing.

    A draw is exponential with the child's weight as its rate, and the same
    for the same key, parent and child.
    """
    def draw(weight: Column, child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, parent, child), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct(F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf"))).alias("draw"),
                        child.alias("child"))

    return F.array_min(F.transform(weights, draw)).child


def add_shard(df: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add the number of each row's shard, counted through the tree from 0.

    Only the children on a row's own path draw, so the work grows with the
    depth and the fan-out of the tree, not with the number of shards.
    """
    regions, racks, shards, firsts = _weights(tree)
    region, rack, shard = "_region", "_rack", "_shard"
    return (df.withColumn(region, _choose(F.col(key), F.lit("root"), regions))
            .withColumn(rack, _choose(F.col(key), F.concat(F.lit("region "), region), racks[F.col(region)]))
            .withColumn(shard, _choose(F.col(key), F.concat_ws("/", F.lit("rack"), region, rack),
                                       shards[F.col(region)][F.col(rack)]))
            .withColumn(name, firsts[F.col(region)][F.col(rack)] + F.col(shard))
            .drop(region, rack, shard))


def place_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0 to the shard's count less one)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = add_shard(narrow, "doc_id", tree, "shard")
    n_buckets = 1 + docs.count() // BUCKET_ROWS
    order = F.xxhash64("doc_id", "text_crc32")
    bucket = F.floor((order / F.lit(float(1 << 64)) + 0.5) * n_buckets).cast("bigint")
    numbered = positions(placed, ["shard"], [order, F.col("doc_id"), F.col("size")], bucket, "slot")
    return numbered.withColumn("slot", F.col("slot") - 1)


def shard_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards, and where each would go with one shard more."""
    placed = place_documents(spark.read.parquet(f"{tables}/documents.parquet"), even_tree(24))
    grown = add_shard(placed, "doc_id", even_tree(25), "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

"""Shards by a weighted hash tree of regions, racks and shards.

A document's id draws a number for each region, the lowest draw wins, and the
same happens among the racks of that region and the shards of that rack.  A
draw is exponential with the child's weight as its rate, so a child wins in
proportion to its weight, and a child that gets heavier only ever gains rows.
Rows move between regions only if a region's weight changes, and within a
region only if one of its racks' weights does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.sources.tables import read_table

#: A tree: for each region, for each of its racks, weights by shard number.
Tree = list[list[dict[int, float]]]

#: Slices of a shard that are numbered side by side.
SLICES = 256


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """``shards`` shards of equal weight; regions are filled one after another.

    With the default sizes a region holds eight shards.  One shard more than
    a multiple of eight opens a region of its own, so it takes rows from all
    others and no row moves between those.
    """
    numbers = list(range(shards))
    cut = lambda xs, n: [xs[i : i + n] for i in range(0, len(xs), n)]
    return cut([{s: 1.0 for s in rack} for rack in cut(numbers, per_rack)], racks)


def _lowest(key: Column, place: str, weights: list[float]) -> Column:
    """Position of the child that wins the draw among those at ``place``."""
    draws = []
    for i, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{place}/{i}")), 11)
        draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each row, from its key and the tree alone."""
    weight = lambda racks: sum(sum(rack.values()) for rack in racks)

    def choose(place: str, weights: list[float], below: list[Column]) -> Column:
        if len(below) == 1:
            return below[0]
        child = _lowest(key, place, weights)
        return reduce(lambda rest, x: F.when(child == x[0], x[1]).otherwise(rest), list(enumerate(below))[:-1], below[-1])

    regions = []
    for r, racks in enumerate(tree):
        inner = [choose(f"{r}/{k}", list(rack.values()), [F.lit(s) for s in rack]) for k, rack in enumerate(racks)]
        regions.append(choose(str(r), [weight([rack]) for rack in racks], inner))
    return choose("", [weight(racks) for racks in tree], regions)


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, size, checksum, shard, place there and shard in a grown tree.

    ``size`` is the text's UTF-8 bytes plus one and a null text has none.
    Slots of a shard count up from 0 without gaps: rows are numbered within
    slices of a shard, after the counts of the slices before them.  Rows with
    the same key share a shard; a null key counts as one key.  Other columns
    are ignored; an empty table gives no rows.
    """
    k = docs[key]
    place = [shard_of(k, tree).alias("shard"), F.pmod(F.xxhash64(k, F.lit("slice")), F.lit(SLICES)).alias("slice")]
    body = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(k.alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), *place)
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.select(*place).groupBy("shard", "slice").count()
    starts = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "slice").orderBy("key", "size", "text_crc32")
    numbered = rows.withColumn("rank", F.row_number().over(inside) - 1)
    # At most SLICES rows for each shard of the tree.
    return numbered.join(F.broadcast(starts), ["shard", "slice"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.col("rank")).cast("long").alias("slot"), shard_of(F.col("key"), grown).cast("int").alias("grown_shard"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards, with the shard each would have among 17."""
    return assign_shards(read_table(spark, folder, "documents"), even_tree(16), even_tree(17))

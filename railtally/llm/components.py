"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.util import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until the edges form stars that no longer change.  The
    number of rounds grows with the logarithm of the longest path.
    """
    x, y = F.col(a), F.col(b)
    links = edges.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(joined.unionAll(smallest.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("u"), "v")
    return links.unionAll(roots).distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))


def with_blocks(members: DataFrame, group: list[str], key: str, weight: Column, capacity: int) -> DataFrame:
    """``members`` with ``blocks``, the parts their group is cut into, and ``block``, their own part.

    A part holds about ``capacity`` in ``weight``; most groups are a single part.
    """
    blocks = members.groupBy(*group).agg(F.ceil(F.sum(weight) / capacity).cast("int").alias("blocks"))
    return members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal each member to every pair ``(i, j)`` of blocks that its own is in.

    Grouped by the group, ``i`` and ``j``, any two members of a group meet in some
    task, and no task holds more than two blocks.
    """
    dealt = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("i", F.least("block", "_other")).withColumn("j", F.greatest("block", "_other")).drop("_other")

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import materialise


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    # Written first, so that adaptive execution can split the join at a node with very many links.
    least = materialise(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "least-links")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b: bigint); a component is named by its least node.

    Large-star and small-star steps alternate until every node links straight to
    the least one, which takes about the logarithm of the longest chain. Each
    round is written, and nothing but two totals reaches the driver.
    """
    links, before = links.where("a <> b").distinct(), None
    while True:
        links = materialise(_small_star(_large_star(links)), "components")
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)

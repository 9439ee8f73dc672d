"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sinks.tables import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("root", "node").toDF("node", "root"))
    low = both.groupBy("node").agg(F.min("root").alias("low"))
    return (both.join(low.hint("merge"), "node").filter("root > node")
                .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(low.hint("merge"), "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low.toDF("node", "root")).filter("node <> root").distinct()


def connected_components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns, any order) whose root is another node.

    The root is the smallest node of the component. Alternating star contractions halve the
    depth of every tree each round, and no step gathers a component in one task. Each round is
    written to the checkpoint folder, so a lost executor repeats one round at most. Joins sort both
    sides, so that no table of nodes goes through the driver.
    """
    links = links.toDF("a", "b").filter("a <> b") \
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    mark = None
    for _ in range(most_rounds):
        links = materialize(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == mark or not now[0]:
            return links
        mark = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")

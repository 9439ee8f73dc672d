"""Breadth-first search over an edge table with DataFrame joins.

Each level joins the frontier with the edges and removes nodes already reached.
Several levels are planned together before one action; the reached set is then
written to the checkpoint folder, which cuts the plan's lineage, survives the loss
of an executor and gives the size used to detect that the search has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def hops_from(spark: SparkSession, nodes: DataFrame, edges: DataFrame, source,
              node: str = "station_id", levels_per_round: int = 4) -> DataFrame:
    """Shortest hop count from ``source`` to every node reachable over ``edges`` (src, dst).

    Returns (``node``, hops INT); unreachable nodes give no row.
    """
    checkpoint_root(spark)
    known = nodes.select(F.col(node).alias("src")).dropDuplicates()
    links = edges.join(known, "src", "left_semi").select("src", "dst").dropDuplicates().checkpoint()
    reached = nodes.filter(F.col(node) == F.lit(source)).select(node).dropDuplicates() \
                   .withColumn("hops", F.lit(0)).checkpoint()
    size = reached.count()
    level = 0
    frontier = reached
    while size > 0:
        for _ in range(levels_per_round):
            level += 1
            step = (frontier.join(links, frontier[node] == links["src"])
                            .select(F.col("dst").alias(node)).dropDuplicates())
            new = step.join(reached.select(node), node, "left_anti").withColumn("hops", F.lit(level))
            reached = reached.unionByName(new)
            frontier = new
        reached = reached.checkpoint()
        grown = reached.count()
        if grown == size:
            break
        size = grown
        frontier = reached.filter(F.col("hops") == level).select(node, "hops")
    return reached.select(node, F.col("hops").cast("int").alias("hops"))


def hops_on_routes(spark: SparkSession, routes: DataFrame, source, route: str = "line",
                   position: str = "position", node: str = "station_id", max_rounds: int | None = None) -> DataFrame:
    """Fewest hops from ``source`` over a network made of routes (paths of nodes numbered by
    ``position``), where a node on several routes joins them at no cost.

    Along one route the hop count between two nodes is the difference of their positions, so
    only the anchors (nodes on more than one route, and the source) need an iterative search.
    It runs on the small graph of consecutive anchors, one relaxation per round, and stops when
    no distance improves. Every node then takes the better of the nearest reached anchor before
    and after it on each of its routes. Returns (``node``, hops INT) for reachable nodes.
    """
    checkpoint_root(spark)
    stops = routes.select(route, node, position)
    shared = stops.groupBy(node).agg(F.count_distinct(route).alias("_routes"))
    anchors = (stops.join(shared, node)
                    .filter((F.col("_routes") > 1) | (F.col(node) == F.lit(source)))
                    .select(route, node, position).checkpoint())
    along = Window.partitionBy(route).orderBy(position)
    hops = (anchors.withColumn("_next", F.lead(node).over(along))
                   .withColumn("_gap", F.lead(position).over(along) - F.col(position))
                   .filter(F.col("_next").isNotNull()))
    links = (hops.select(F.col(node).alias("src"), F.col("_next").alias("dst"), F.col("_gap").alias("w"))
                 .unionByName(hops.select(F.col("_next").alias("src"), F.col(node).alias("dst"),
                                          F.col("_gap").alias("w")))
                 .groupBy("src", "dst").agg(F.min("w").alias("w")).checkpoint())
    best = (anchors.select(node).dropDuplicates()
                   .withColumn("dist", F.when(F.col(node) == F.lit(source), F.lit(0)).cast("bigint"))
                   .checkpoint())
    limit = max_rounds if max_rounds is not None else best.count()
    for _ in range(limit):
        offers = (best.filter(F.col("dist").isNotNull())
                      .join(links, best[node] == links["src"])
                      .select(F.col("dst").alias(node), (F.col("dist") + F.col("w")).alias("offer"))
                      .groupBy(node).agg(F.min("offer").alias("offer")))
        relaxed = (best.join(offers, node, "left")
                       .select(node, F.least("dist", "offer").alias("dist"),
                               F.coalesce(F.col("offer") < F.col("dist"), F.lit(False)).alias("_better"),
                               (F.col("dist").isNull() & F.col("offer").isNotNull()).alias("_found"))
                       .checkpoint())
        changed = relaxed.filter(F.col("_better") | F.col("_found")).count()
        best = relaxed.select(node, "dist")
        if changed == 0:
            break
    reached = best.filter(F.col("dist").isNotNull())
    placed = stops.join(reached.withColumnRenamed("dist", "_anchor_dist"), node, "left")
    before = along.rowsBetween(Window.unboundedPreceding, 0)
    after = along.rowsBetween(0, Window.unboundedFollowing)
    anchor_pos = F.when(F.col("_anchor_dist").isNotNull(), F.col(position))
    anchor_val = F.when(F.col("_anchor_dist").isNotNull(), F.col("_anchor_dist"))
    placed = (placed.withColumn("_prev_pos", F.last(anchor_pos, ignorenulls=True).over(before))
                    .withColumn("_prev_dist", F.last(anchor_val, ignorenulls=True).over(before))
                    .withColumn("_next_pos", F.first(anchor_pos, ignorenulls=True).over(after))
                    .withColumn("_next_dist", F.first(anchor_val, ignorenulls=True).over(after)))
    via_prev = F.col("_prev_dist") + (F.col(position) - F.col("_prev_pos"))
    via_next = F.col("_next_dist") + (F.col("_next_pos") - F.col(position))
    per_route = placed.select(node, F.least(via_prev, via_next).alias("_hops")).filter(F.col("_hops").isNotNull())
    return per_route.groupBy(node).agg(F.min("_hops").cast("int").alias("hops"))

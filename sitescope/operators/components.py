"""Connected components of an edge list by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does the same for the smaller neighbours. Both keep
what is connected and shorten every path, so a long chain takes about as many
rounds as its length has digits in base two. Each step is an aggregation with
map-side partial minima and a join, written to the checkpoint folder, so the
plan does not grow; the driver only compares two sums per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.session import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a, b) with a > b, after linking neighbours of each node to its smallest one."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = edges.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = (linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b"))))
    return cut_lineage(linked.where("a != b").distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id connected to it.

    ``edges`` holds undirected links between ids of any orderable type; nodes
    without links to other nodes do not appear.
    """
    links = cut_lineage(edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, links = state, _star(_star(links, True), False)
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components of a graph that no single machine has to hold.

Alternates two joins until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then its smaller ones. The graph ends as
stars around the smallest node of each component, after a number of passes
that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.common import stored, to_join


def components(links: DataFrame, max_passes: int = 60) -> DataFrame:
    """Returns ``(node, component_id)`` for every node of ``links (a, b)``;
    ``component_id`` is the smallest node that can be reached.

    Links may repeat, run either way or join a node to itself; links with a
    null end are ignored. Nodes without links are not returned.
    """
    ends = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = stored(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(*ends).distinct(), "links")
    seen = None
    for _ in range(max_passes):
        # The edge set is settled when a whole pass leaves its digest as it was.
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            break
        seen = digest
        stars = stored(_small_star(_large_star(stars, digest[0]), digest[0]), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_passes} passes")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component_id")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component_id")).distinct()
    )


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it; there are
    at most ``count`` edges."""
    lowest = (
        edges.select(F.col("high").alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("root"))
    )
    # A node without smaller neighbours is its own root: its edges stay.
    return (
        edges.withColumnRenamed("low", "node")
        .join(to_join(lowest, count), "node", "left")
        .select(F.coalesce("root", "node").alias("low"), "high")
        .distinct()
    )


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(to_join(lowest, count), "high").where("low <> root").select(F.col("root").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(lowest.select(F.col("root").alias("low"), "high")).distinct()

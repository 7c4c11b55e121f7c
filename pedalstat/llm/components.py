"""Connected components of a table of links, by joins and aggregation only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links (a, b)``: the smallest node that it is linked to.

    Each round points every node to the smallest one it knows of, first for
    its larger neighbours and then for its smaller ones, until each node has
    one link to the smallest of its component (the alternating star method).
    No node ever gathers its neighbours in one place: both steps are a minimum
    and a join. The links of a round are written to the checkpoint folder,
    which also cuts the plan.
    """
    edges = stored(_ordered(links), "links")
    while not _only_stars(edges):
        edges = stored(_star(_star(edges, larger_only=True), larger_only=False), "links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has a single link, to a centre."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(0).alias("leaf"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(1).alias("leaf"))))
    uses = ends.groupBy("node").agg(F.min("leaf").alias("least"), F.sum("leaf").alias("links"))
    return uses.where((F.col("links") > 1) | ((F.col("links") == 1) & (F.col("least") == 0))).isEmpty()


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of a node to the smallest of them and the node itself.

    With ``larger_only`` only the node's larger neighbours move, else the
    node and its smaller neighbours.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(flipped) if larger_only else flipped
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("low").alias("a"), "b")
    else:
        moved = joined.select(F.col("low").alias("a"), "b").unionByName(
            least.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return _ordered(moved)

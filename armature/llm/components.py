"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.session import ensure_checkpoint_dir


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node that has an edge (a, b): node and the smallest node it can reach.

    Rounds of two steps point nodes at ever smaller neighbours until each points at
    the smallest of its component; they need about as many rounds as the logarithm
    of the number of nodes. Loops, repeated and reversed edges make no difference,
    a NULL end drops the edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") - F.col("b")).alias("d"))
    ends = edges.where("d IS NOT NULL").select("a", "b").distinct().checkpoint()
    edges, before = ends.where("a <> b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = _with_least_neighbour(both).where("b > a")
        edges = higher.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        lower = _with_least_neighbour(edges)
        edges = (
            lower.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.session import stored


def _attach_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``: the smallest of ``u`` and its neighbours ``v``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _attach_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _attach_smallest(edges.filter("u > v"))
    return near.select(
        F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
    ).select("e.u", "e.v").filter("u <> v").distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, component being the smallest
    node reachable.  Null ends and self-links are ignored; a node without a link to
    another has no row.

    Alternating large-star and small-star steps shrink every component to a star; the
    number of rounds grows with the logarithm of the component's size, not with its
    diameter.  Each round is stored below the checkpoint folder.
    """
    graph = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))
    )
    graph = stored(graph.distinct(), "components")
    before = None
    while True:
        mark = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                graph.select("v", "v").distinct()
            )
        before = mark
        graph = stored(_small_star(_large_star(graph)), "components")

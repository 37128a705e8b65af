"""Connected components of a link table, with plain DataFrame operations.

The method alternates two steps on an edge list (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every vertex first hooks its larger
neighbours to its least neighbour, then its smaller ones. Edges never grow in
number, and the loop ends when they form stars around the least vertex of each
component. Least neighbours are found with a partial aggregation and joined
back, so a vertex with very many links is never gathered in one task: adaptive
execution splits the join where one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfuse.session import cut_lineage


def _hooked(edges: DataFrame) -> DataFrame:
    """Link each row's ``v`` to the least vertex around its ``u`` (``u`` itself included)."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    moved = edges.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("u").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(own).filter("a <> b")


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked vertex to the least vertex of its component.

    Links are undirected; null ends and links of a vertex to itself are ignored.
    Returns one row (``vertex``, ``component``) for each vertex that has a link
    to another one, the least vertex of each component included.
    """
    links = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    last = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            break
        last = state
        both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours (and the vertex itself) hook to the least neighbour ...
        large = _hooked(both).filter("a > b").distinct()
        # ... then the smaller neighbours of each vertex hook to the least of them.
        small = _hooked(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        links = cut_lineage(small.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    members = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())

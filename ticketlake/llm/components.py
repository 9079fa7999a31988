"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two columns ``a, b``).

    The component is the smallest node reachable.  Each round points all
    neighbours of a node to the smallest of them, first the larger ones, then
    the smaller ones, until every node points straight at its component; the
    number of rounds grows with the logarithm of the longest path.  Rounds are
    checkpointed, so a lost executor costs one round.  Null nodes are ignored.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a is not null and b is not null and a != b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both).where("larger").select("a", "b").distinct()
        edges = _to_smallest(edges, own=True).select("a", "b").where("a != b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _to_smallest(edges: DataFrame, own: bool = False) -> DataFrame:
    """Link each neighbour of ``a`` (and ``a`` itself if ``own``) to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    if not own:
        least = least.select("a", F.least("a", "least").alias("least"))
    near = edges.join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b"), (F.col("b") > F.col("a")).alias("larger"))
    if own:
        near = near.unionByName(least.select("a", F.col("least").alias("b"), F.lit(True).alias("larger")))
    return near

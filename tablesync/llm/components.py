"""Connected components of a graph given as links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.frames import saved


def _to_smallest(links: DataFrame, among_larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them and the node itself.

    With ``among_larger`` only the larger neighbours are moved, otherwise the smaller ones and the node.
    The smallest neighbour is combined before the shuffle, so a node with very many links is no burden.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.union(back) if among_larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(smallest, "a")
    if among_larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node; ``root`` is the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``. Alternately moves each node's larger and smaller
    neighbours to the smallest one until nothing changes; the number of rounds grows with the logarithm
    of the number of nodes.
    """
    links = saved(links.select("a", "b").filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, True), False), "links")
        checks = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        before, state = state, tuple(links.agg(*checks).first())
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

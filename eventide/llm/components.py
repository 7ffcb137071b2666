"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    `links` has long columns a and b; null ends and self-links are ignored.
    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the node's smallest neighbour, then do the same for smaller
    neighbours. That takes a logarithmic number of rounds even for long
    chains. Least neighbours are stored before they are joined back, so
    adaptive execution can split a node with very many links.
    """
    ends = F.col("a") != F.col("b")
    links = stored(links.where(ends).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(far.distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        near = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(near.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component").distinct())

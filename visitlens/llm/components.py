"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the nodes ``a`` and ``b``. Returns ``node`` and ``component`` for every
    node but the smallest of each component. Each step hangs the larger neighbours of a node, then its
    smaller ones, on the smallest of them, until every component is a star; the number of
    steps grows with the logarithm of the longest path. Each step is stored.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger, "links")
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(root.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

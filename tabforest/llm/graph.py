"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.session import checkpoint_root


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with.

    Every round links each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars are
    left; a path of n nodes takes about log(n) rounds.  Each round is a pair
    of grouped minima joined back to the edges, so a node with very many
    neighbours is never gathered in one task, and each is written to the
    checkpoint folder.  Nodes without an edge to another node, and null
    nodes, are not returned.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    state = None
    while (now := _state(links)) != state:
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b: long) with the smallest node it can reach.

    Returns (node, component), without nodes that are their own component's smallest. Every
    round first links each larger neighbour of a node to the node's smallest neighbour, then
    does the same for the smaller neighbours, which halves the distance to the smallest node.
    Both steps are an aggregate by node and a join with it, so a node with very many links is
    pre-aggregated before the shuffle and its join partition can be split. The rounds end when
    the links no longer change. Links of a node with itself and null ends are ignored.
    """
    edges = stored(_downward(links.select("a", "b")))
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = (both.groupBy("a").agg(F.min("b").alias("low"))
                 .select("a", F.least("a", "low").alias("low")))
        larger = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                      F.col("low").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"),
                                                                  F.col("low").alias("b"))
        edges = stored(_downward(smaller.union(least.select("a", F.col("low").alias("b")))))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller end."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]

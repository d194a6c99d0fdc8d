"""Connected components of a graph of links that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import checkpoint_root


def _to_smallest(links: DataFrame, keep: F.Column) -> DataFrame:
    """Join every neighbour that ``keep`` selects to the smallest node of its neighbourhood.

    The smallest neighbour is found by an aggregation and joined back, so that the links of a node
    with very many neighbours are never gathered in one place.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of the links ``a``, ``b``.

    Links are turned by turns toward the smallest node they can reach: first every larger neighbour of a
    node is tied to the node's smallest neighbour, then every smaller one. The number of rounds grows with
    the logarithm of the number of nodes. Each round is written to the checkpoint folder, which
    keeps the plan short and survives a lost executor. Null ends and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)

    def settled(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = rows.where("a > b").distinct().checkpoint()
        return rows, rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links, state = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        downward = larger.where("a > b")
        smaller = _to_smallest(downward, F.lit(True)).union(downward.groupBy("a").agg(F.min("b").alias("b")))
        links, after = settled(smaller)
        if after == state:
            break
        state = after
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

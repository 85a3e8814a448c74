"""Connected components of a table of links, by alternating stars.

Every node is hung below the smallest node it can see, first over its larger and
then over its smaller neighbours, until the links are stars around the smallest
node of each component. The number of links never grows, and each step is a
grouped minimum and a join, so a node with very many links is no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each neighbour ``b`` of a node ``a``, with the smallest of ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Links to the node
    itself, repeated links and nulls are ignored; no links give an empty result.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_smallest(large)
        small = near.select("a", F.col("m").alias("b")).unionByName(
            near.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        links = staged(small, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

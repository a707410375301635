"""Connected components of large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import saved


def _digest(links: DataFrame) -> tuple:
    """Tells whether a round changed the links, which are distinct."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component of each node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type. Rows with
    a null end and loops link nothing. Each round first ties a node's larger
    neighbours to the smallest node next to it, then does the same for its
    smaller ones, until only stars are left: about log(n) rounds. A node's
    neighbours are only ever reduced to their minimum, so a node with many
    links needs no task of its own.
    """
    links = saved(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (links.select(F.col("b").alias("n"), F.col("a").alias("b")).join(least.withColumnRenamed("a", "n"), "n")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Now every link points from a larger to a smaller node.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct())
        links = saved(small, "components")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

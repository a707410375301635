"""Strongly connected components of large directed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import materialize


def _least_labels(links: DataFrame, seed: int) -> DataFrame:
    """(slot, label): the least label among all slots that lead to each slot, itself included.

    Labels are random orders of the nodes. In each round a slot takes the least
    label of its neighbours, and then the label that the bearer of its own label
    has, so that labels cover twice the distance from round to round.
    """
    node = F.shiftright("slot", 1)
    state = materialize(links.select(F.explode(F.array("a", "b")).alias("slot")).distinct().select(
        "slot", F.struct(F.xxhash64(node, F.lit(seed)).alias("order"), node.alias("node")).alias("label")))
    while True:
        heard = (links.join(state.withColumnRenamed("slot", "a"), "a").groupBy(F.col("b").alias("slot"))
                 .agg(F.min("label").alias("heard")))
        near = state.join(heard, "slot", "left").select(
            "slot", F.col("label").alias("old"), F.least("label", F.coalesce("heard", "label")).alias("label"))
        bearers = state.select(F.col("slot").alias("bearer"), F.col("label").alias("further"))
        bearer = F.shiftleft(F.col("label.node"), 1) + F.col("slot") % 2
        after = materialize(near.withColumn("bearer", bearer).join(bearers, "bearer").select(
            "slot", "old", F.least("label", "further").alias("label")))
        state = after.select("slot", "label")
        if after.where(F.col("label") != F.col("old")).isEmpty():
            return state


def strong_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on a cycle of two or more nodes; a component is named by one of its nodes.

    ``edges`` has src and dst, both non-negative and below 2**62. Each node learns
    the least label that reaches it and the least that it reaches. Where the two
    are equal, the node shares a component with the bearer. Edges between nodes
    whose labels differ lie on no cycle and go. What is left is labelled anew in
    another random order, which splits long chains into ever shorter ones, so the
    number of rounds grows with the logarithm of their length.
    """
    found = edges.sparkSession.createDataFrame([], "node long, component long")
    edges = materialize(edges.where("src <> dst").distinct())
    seed = 0
    while not edges.isEmpty():
        # Each node has an even slot for what reaches it, and an odd one, with edges reversed, for what it reaches.
        to, back = F.shiftleft("src", 1), F.shiftleft("dst", 1)
        links = materialize(edges.select(F.inline(F.array(
            F.struct(to.alias("a"), back.alias("b")), F.struct((back + 1).alias("a"), (to + 1).alias("b"))))))
        even = F.col("slot") % 2 == 0
        labels = materialize(_least_labels(links, seed).groupBy(F.shiftright("slot", 1).alias("node")).agg(
            F.min(F.when(even, F.col("label.node"))).alias("first"), F.min(F.when(~even, F.col("label.node"))).alias("last")))
        found = found.unionByName(labels.where("first = last").select("node", F.col("first").alias("component")))
        rest = labels.where("first <> last")
        edges = materialize(
            edges.join(rest.withColumnRenamed("node", "src"), "src")
            .join(rest.withColumnRenamed("node", "dst"), ["dst", "first", "last"]).select("src", "dst"))
        seed += 1
    shared = found.groupBy("component").count().where("count > 1").select("component")
    return found.join(shared, "component").select("node", "component")

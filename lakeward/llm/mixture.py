"""Mixing sources to target weights with Pareto order sampling.

A source that is to give 1.3 times its words gives each document once for
certain, and a sample with inclusion probability 0.3 once more. The sample has
a fixed size in words: documents are ranked by random odds divided by their
inclusion odds, and the first ones are taken until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeward.llm.storage import read, row_key, saved

# Steps into which ranks are counted before the exact cut is found inside one of them.
STEPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target) from source, source_size and weight.

    The targets add up to ``share`` of all words, by weight, and none is above
    ``most`` times its source's size. One level serves all sources below their
    limit, and the sources reach their limits in the order of limit by weight.
    """
    filled = W.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source"))
    everything = W.partitionBy()
    limit, total = F.col("source_size") * most, F.sum("source_size").over(everything) * share
    # What is left for a source and those after it, if all before it are at their limit.
    left = total - (F.sum(limit).over(filled) - limit)
    weights = F.sum("weight").over(everything) - (F.sum("weight").over(filled) - F.col("weight"))
    level = sizes.withColumn("level", left / weights).withColumn("limit", limit).withColumn("place", F.row_number().over(filled))
    level = level.withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    first = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(everything)
    return level.withColumn("first", first).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("first.level") * F.col("weight"), F.col("limit"))).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document a mixture of all sources takes.

    ``docs`` has doc_id, text and source; ``weights`` has source and a positive
    weight for each source, null included. Returns doc_id, size (words; 0 for a
    null text), source_size, target (words that its source is to give), copies
    (times that the document is taken), taken (copies * size) and row (its
    ``row_key``). Documents are taken whole, so a source comes as near to its
    target as its documents allow. The same documents give the same mixture.
    Rows that repeat both doc_id and text are taken or left together.
    """
    sized = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        row_key().alias("row")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (sources.join(weights, sources["source"].eqNullSafe(weights["source"]))
               .select(sources["source"], "source_size", "weight"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = saved(source_targets(sources, share, most).withColumn("whole", F.floor(ratio))
                  .withColumn("chance", ratio - F.col("whole"))
                  .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
                  .withColumn("key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())).drop("source"), "goals")
    # Random odds by inclusion odds, brought to the range from 0 to 1.
    draw = (F.shiftrightunsigned(F.xxhash64("row", F.lit(seed)), 11) + 0.5) / 2.0**53
    odds = draw / (1 - draw) / (F.col("chance") / (1 - F.col("chance")))
    # Saved after each join with the sources, so that sums by source start from even parts of the rows.
    ranked = saved(sized.withColumn("key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
              .join(goals, "key").withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0))
              .withColumn("step", F.least(F.floor(F.col("rank") * STEPS), F.lit(STEPS - 1))), "ranked")

    # The step in which each source's running total passes what it needs.
    running = W.partitionBy("key").orderBy("step")
    steps = (ranked.where("chance > 0").groupBy("key", "step").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
             .withColumn("before", F.sum("words").over(running) - F.col("words"))
             .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
             .select("key", "step", "before"))
    inside = W.partitionBy("key").orderBy("rank")
    cuts = (ranked.join(steps, ["key", "step"]).groupBy("key", "rank")
            .agg(F.sum("size").alias("words"), F.first("before").alias("before"), F.first("need").alias("need"))
            .withColumn("upto", F.col("before") + F.sum("words").over(inside))
            .where(F.col("upto") > F.col("need")).groupBy("key").agg(
                F.min("rank").alias("cut"), F.min(F.col("upto") - F.col("words")).alias("got")))
    cut = saved(ranked.join(cuts, "key", "left").withColumn(
        "drawn", (F.col("chance") > 0) & (F.col("rank") < F.coalesce("cut", F.lit(2.0)))), "cut")
    # One more document closes the gap that the cut leaves, if it brings the source nearer to its target.
    gap = F.col("need") - F.col("got")
    closing = (cut.where(~F.col("drawn") & F.col("cut").isNotNull() & (F.abs(gap - F.col("size")) < gap))
               .groupBy("key").agg(F.min(F.struct(F.abs(gap - F.col("size")).alias("off"), "rank", "row")).alias("best"))
               .select("key", F.col("best.row").alias("closing")))
    copies = F.col("whole") + (F.col("drawn") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))).cast("long")
    return (cut.join(closing, "key", "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in order of code point, null last, repeating ``cycle``."""
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).cast("double").alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to half as many words again, with sources weighing 5, 2 and 1 in turn."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs)).drop("copies", "row")

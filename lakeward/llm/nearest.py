"""Exact nearest vectors by inner product, block by block.

Vectors lie in blocks, each with the largest and smallest value of every
component. For a query, these give a bound on any score in the block. Blocks
are scored from the highest bound down until no bound reaches the query's
current k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeward.llm.storage import read, saved

BLOCK = 256
# Rows of the candidates and of the queries that one task holds at once.
PART, GROUP = 1 << 14, 1 << 12


def scores(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can lose a digit."""
    most = np.abs(queries).max(initial=0) * float(np.abs(block).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (queries.astype(kind) @ block.astype(kind).T).astype(np.int64)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, a query's own row left out; ties go to smaller ids."""
    starts = range(0, len(ids), BLOCK)
    high = np.array([vectors[s:s + BLOCK].max(0) for s in starts])
    low = np.array([vectors[s:s + BLOCK].min(0) for s in starts])
    bounds = scores(np.maximum(queries, 0), high) + scores(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = -np.iinfo(np.int64).max
    top, top_ids = np.full((len(queries), k), none), np.full((len(queries), k), np.iinfo(np.int64).max)
    waiting = np.arange(len(queries))
    for turn in range(len(bounds[0])):
        # A bound equal to the k-th score may still hide a tie with a smaller id.
        waiting = waiting[bounds[waiting, order[waiting, turn]] >= top[waiting, -1]]
        if not len(waiting):
            break
        blocks = order[waiting, turn]
        for b in np.unique(blocks):
            q = waiting[blocks == b]
            own = ids[b * BLOCK:(b + 1) * BLOCK]
            found = scores(queries[q], vectors[b * BLOCK:(b + 1) * BLOCK])
            found[query_ids[q][:, None] == own[None, :]] = none
            all_scores = np.hstack([top[q], found])
            all_ids = np.hstack([top_ids[q], np.broadcast_to(own, found.shape)])
            pick = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            top[q], top_ids[q] = np.take_along_axis(all_scores, pick, 1), np.take_along_axis(all_ids, pick, 1)
    real = top != none
    return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": top_ids[real], "score": top[real]})


def nearest(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all candidates.

    Both frames have vec_id and vector (array of long, all of one length in
    which neither is null). A candidate with the query's vec_id is left out, and
    ties go to the smaller vec_id. Vectors of another length than most are not
    comparable and take no part. Each task scores a group of queries against a
    range of candidates, so neither side is ever held whole.
    """
    n = candidates.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    size = n["n"] if n else 0
    rows = candidates.where(F.size("vector") == size)
    asked = queries.where(F.size("vector") == size)
    parts, groups = -(-max(1, rows.count()) // PART), -(-max(1, asked.count()) // GROUP)
    # Similar vectors share a range, so that its bounds are tight: order by the signs of the first components.
    signs = F.concat(*[F.when(F.col("vector")[i] > 0, "1").otherwise("0") for i in range(min(size, 12))], F.lit(""))
    placed = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).alias("part"), signs.alias("signs"))
    grid = (placed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("query", F.lit(False))
            .unionByName(asked.select("vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                                      F.lit("").alias("signs"),
                                      F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(groups)).cast("int").alias("group"),
                                      F.lit(True).alias("query"))))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        q = cell[cell["query"]].drop_duplicates("vec_id")
        c = cell[~cell["query"]].sort_values(["signs", "vec_id"])
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_of(q["vec_id"].to_numpy(), np.stack(q["vector"]), c["vec_id"].to_numpy(), np.stack(c["vector"]), k)

    found = grid.groupBy("part", "group").applyInPandas(search, "query_id long, vec_id long, score long")
    return (found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by inner product in steps of 1/64."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = saved(read(spark, folder, "embeddings").where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")), "vectors")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)

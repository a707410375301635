"""Finding near copies by MinHash signatures.

Each text's set of word shingles is hashed by many universal hash functions;
the least values form its signature. Two sets agree in each value with a
probability equal to their Jaccard similarity, so texts that agree in all
values of a band are likely to be near copies:

* The values are cut into bands of ``ROWS``. With ``BANDS`` of them, a pair at a
  similarity of 0.8 has no band in common once in 130,000 cases, one at 0.9 once in
  10^14 cases, while few pairs below 0.4 meet.
* Texts that meet are compared by their signatures, one byte for each value.
  What agrees in too few of them is parted again, before any set is sent.
* What is left is confirmed on the full sets.
* Components come from alternating large-star and small-star steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.groups import full_sets, one_of_each_set, possible_groups, sets_alike, split_groups, with_groups
from lakeward.llm.storage import read, row_key, saved
from lakeward.llm.words import chunks, mix, shingle_sets

BANDS, ROWS = 50, 7
# How far the share of equal values may stay below the threshold: six standard deviations at 0.8.
MARGIN = 0.13
# Shingles hashed at once.
STEP = 128

_rng = np.random.default_rng(20)
# Hash i of x is the 32-bit number FACTORS[i] * x.
FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of 64-bit shingles."""
    short = (mix(shingles, 31) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), STEP):
        np.minimum(least, (short[start:start + STEP, None] * FACTORS).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mix(key ^ column.astype(np.uint64), 32)
    return key


def _signatures(words: int):
    def run(batches):
        for batch in batches:
            for piece in chunks(batch):
                sizes, first, second, keys, signatures = [], [], [], [], []
                for s in shingle_sets(piece.column(piece.schema.get_field_index("text")), words):
                    least = minima(s)
                    sizes.append(len(s))
                    first.append(int(mix(s, 33).sum(dtype=np.uint64).astype(np.int64)))
                    second.append(int(mix(s, 34).sum(dtype=np.uint64).astype(np.int64)))
                    keys.append(band_keys(least).view(np.int64) if len(s) else [])
                    signatures.append((mix(least, 35) >> np.uint64(56)).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(piece.schema.get_field_index("doc_id")), piece.column(piece.schema.get_field_index("row")),
                     pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                    ["doc_id", "row", "n", "h1", "h2", "keys", "data"])
    return run


def signatures_alike(share: float):
    """Links signatures that agree in ``share`` of their values, or more."""
    def links(data: pa.Array) -> np.ndarray:
        values = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in data])
        return np.stack([(values == one).sum(1) for one in values]) >= share * values.shape[1]
    return links


def near_copies(docs: DataFrame, words: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Groups of texts linked by similarities of ``num / den`` (0.8 or more) over ``words``-word shingles.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row for each document:
    doc_id, n_shingles (size of its set), component_id (the smallest doc_id that links reach from
    it), kept (whether it is that document), row (its ``row_key``) and key (one for each group). A
    text with fewer words is one shingle; a null text, or one without words, has an empty set, links to nothing and is kept.
    Rows that repeat a doc_id count as documents of their own.
    """
    texts = docs.select("doc_id", "text").withColumn("row", row_key())
    signed = saved(texts.mapInArrow(
        _signatures(words), "doc_id long, row long, n long, h1 long, h2 long, keys array<long>, data binary"), "signatures")
    classes = one_of_each_set(signed)
    one = signed.join(classes.select("row"), "row", "left_semi").dropDuplicates(["row"])
    meeting = saved(one.select("row", "data").join(possible_groups(one.select("row", "keys")), "row"), "meeting")
    alike = saved(split_groups(meeting, signatures_alike(num / den - MARGIN)), "alike")
    linked = split_groups(full_sets(texts, alike, words), sets_alike(num, den))
    return with_groups(signed, classes, linked).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_without_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles, and which document of each stays."""
    return near_copies(read(spark, folder, "documents"), words=2).select("doc_id", "n_shingles", "component_id", "kept")

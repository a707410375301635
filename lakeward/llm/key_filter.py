"""A filter of fixed size for sets of 64-bit keys of any size.

It may let keys through that are not in the set, never the other way round.
With more keys than bits it lets most through: later steps then have more to
do, but find the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import saved

# 16 MB, sent to every task.
FILTER_BITS = 1 << 27
# Bits that Spark collects in one bitmap.
PART_BITS = 1 << 15


def key_filter(keys: DataFrame) -> Broadcast:
    """The filter of a frame's only column."""
    at = F.col(keys.columns[0]).bitwiseAND(FILTER_BITS - 1)
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    parts = keys.groupBy(F.shiftright(at, 15).alias("part")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(PART_BITS - 1)).alias("bits"))
    for r in saved(parts, "key_filter").toLocalIterator():
        start = r["part"] * PART_BITS // 8
        bits[start:start + PART_BITS // 8] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set."""
    at = keys.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

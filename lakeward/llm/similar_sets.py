"""Finding texts that share most of their word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. No linked pair is missed, and no group of copies is expanded into
all of its pairs:

* Texts with equal sets form one class, and only classes are joined.
* Small sets are joined on subsets of a fixed size: two linked sets of given
  sizes have a common subset of the least size that links them, so each set
  lists its own. Large sets are joined on inverted lists. A list is kept for
  each block of shingles rather than for each shingle: hashes deal a set into
  more blocks than shingles can differ, so linked sets have several blocks in
  common, while texts that only share a passage do not meet. The size where one
  way ends is the last one at which it lists fewer keys than the other.
* What meets in some list, directly or through others, forms a possible group.
  Its members are compared exactly, each set being sent to its group once.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.groups import full_sets, one_of_each_set, possible_groups, sets_alike, split_groups, with_groups
from lakeward.llm.storage import read, row_key, saved
from lakeward.llm.words import chunks, mix, shingle_sets

# Largest size considered for joining on subsets.
SMALL = 40
# Sizes whose sets are dealt into the same number of blocks differ by this factor at most.
STEP = 1.3
# The keys of a set, and how many of a list its partners share at least.
LISTS = pa.list_(pa.struct([("keys", pa.list_(pa.int64())), ("least", pa.int64())]))


class Threshold:
    """Similarity of ``num / den`` or more, in whole numbers."""

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den

    def links(self, n: int, m: int, common: int) -> bool:
        return self.den * common >= self.num * (n + m - common)

    def least_common(self, n: int, m: int) -> int:
        """Shingles that linked sets of these sizes share at least."""
        return -(-self.num * (n + m) // (self.num + self.den))

    def partners(self, n: int) -> range:
        """Sizes of sets that can link to one of ``n``."""
        return range(-(-self.num * n // self.den), self.den * n // self.num + 1)

    def differing(self, n: int) -> int:
        """Shingles that only one of two linked sets has, one of them of size ``n``."""
        most = n + self.partners(n)[-1]
        return most - 2 * -(-self.num * most // (self.num + self.den))


def size_class(n: int) -> int:
    return int(np.log(n + 0.5) / np.log(STEP))


def blocks_of(t: Threshold, group: int) -> tuple[int, int]:
    """Number of blocks for pairs whose smaller set is in a size class, and how many of them can differ."""
    differing = t.differing(int(STEP ** (group + 1)) + 1)
    # Some more than needed, since empty blocks tell nothing.
    return differing + differing // 12 + 3, differing


def classes_of(t: Threshold, n: int) -> range:
    """Size classes of the smaller set in pairs with a set of ``n``."""
    return range(size_class(t.partners(n)[0]), size_class(n) + 1)


def choose_border(t: Threshold) -> int:
    """The largest size up to which sets list no more subsets than blocks."""
    def subsets(n: int, border: int) -> int:
        return sum(comb(n, t.least_common(n, m)) for m in t.partners(n) if m <= border)
    border = 0
    while border < SMALL and subsets(border + 1, border + 1) <= sum(blocks_of(t, g)[0] for g in classes_of(t, border + 1)):
        border += 1
    return border


def _block_keys(shingles: np.ndarray, t: Threshold) -> list[tuple[np.ndarray, int]]:
    """Hashes of a set's blocks for each size class that its partners can be in, and how many each of them shares at least."""
    placed, keys = mix(shingles, 14), []
    for group in classes_of(t, len(shingles)):
        n, differing = blocks_of(t, group)
        block = (placed >> np.uint64(32)) % np.uint64(n)
        order = np.argsort(block, kind="stable")
        used, first = np.unique(block[order], return_index=True)
        with np.errstate(over="ignore"):
            own = mix(np.add.reduceat(mix(shingles, 15)[order], first) + used, 16 + group)
        least = len(used) - differing
        if least <= 0:
            # So many blocks are empty that none of the others has to agree.
            own = np.append(own, mix(np.zeros(1, np.uint64), 16 + group))
        keys.append((own.view(np.int64), max(least, 1)))
    return keys


def _subset_keys(shingles: np.ndarray, t: Threshold, border: int) -> list[int]:
    each = [int(x) for x in mix(shingles, 11)]
    total, n, keys = sum(each), len(each), []
    for m in t.partners(n):
        if m <= border:
            salt = min(n, m) * (SMALL + 1) + max(n, m)
            keys += [hash((salt, (total - sum(out)) % 2**64)) for out in combinations(each, n - t.least_common(n, m))]
    return keys


def _signatures(words: int, t: Threshold, border: int):
    """Size and hash of each text's set, and the keys that it is joined on."""
    def run(batches):
        for batch in batches:
            for piece in chunks(batch):
                sizes, first, second, lists = [], [], [], []
                for s in shingle_sets(piece.column(piece.schema.get_field_index("text")), words):
                    n = len(s)
                    sizes.append(n)
                    with np.errstate(over="ignore"):
                        first.append(int(mix(s, 12).sum(dtype=np.uint64).astype(np.int64)))
                        second.append(int(mix(s, 13).sum(dtype=np.uint64).astype(np.int64)))
                    own = [(_subset_keys(s, t, border), 1)] if 0 < n <= border else []
                    if n and t.partners(n)[-1] > border:
                        own += _block_keys(s, t)
                    lists.append([{"keys": keys, "least": least} for keys, least in own])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(piece.schema.get_field_index("doc_id")), piece.column(piece.schema.get_field_index("row")),
                     pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                     pa.array(lists, LISTS)], ["doc_id", "row", "n", "h1", "h2", "lists"])
    return run


def similar_texts(docs: DataFrame, words: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Groups of texts linked by similarities of ``num / den`` or more over ``words``-word shingles.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row for
    each document: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id that links reach from it, row (its ``row_key``) and key (the
    same for all documents of a group, null for an empty set). A text with fewer words is one
    shingle; a null text, or one without words, has an empty set and links to
    nothing. Rows that repeat a doc_id count as documents of their own.
    """
    t = Threshold(num, den)
    texts = docs.select("doc_id", "text").withColumn("row", row_key())
    signed = saved(texts.mapInArrow(_signatures(words, t, choose_border(t)),
                                    "doc_id long, row long, n long, h1 long, h2 long, lists array<struct<keys: array<long>, least: long>>"),
                   "signatures")
    classes = one_of_each_set(signed)
    possible = saved(possible_groups(signed.select("row", F.inline("lists")), classes, "least"), "possible")
    return with_groups(signed, classes, split_groups(full_sets(texts, possible, words), sets_alike(num, den)))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_texts(read(spark, folder, "documents"), words=3, num=90, den=100).drop("row", "key")

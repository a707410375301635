"""Splitting groups of rows that may be alike into groups that are.

Candidate search yields groups in which any two rows may be alike. Here each
group's members meet in one task, which compares all of them exactly and
returns one group for each set of rows that links connect. No pair of rows is
ever written.

A group too large for one task is dealt into pieces. Some of its rows, the
pivots, are in every piece, so that what is alike across pieces joins through
them. Only rows that stay apart from the group's largest part are compared
again, with all pieces.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.graph import components
from lakeward.llm.key_filter import key_filter, may_hold
from lakeward.llm.storage import saved
from lakeward.llm.words import chunks, shingle_sets

# Most rows and bytes that one task compares, more or less.
PIECE_ROWS, PIECE_BYTES = 1000, 8 << 20
# Rows of a large group that are in each of its pieces.
PIVOTS = 64
# Columns of a comparison that are in memory at once.
COLUMNS = 4096

Links = Callable[[pa.Array], np.ndarray]


def _listed(repeated):
    """(key, row) of keys that several rows may have, without those that no partner needs to be found by."""
    def run(batches):
        for batch in batches:
            rows, lists, least = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            keys, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            kept = may_hold(repeated.value, keys)
            keys, owner = keys[kept], owner[kept]
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            held = np.bincount(owner, minlength=len(rows))
            place = np.arange(len(keys)) - np.repeat(np.cumsum(held) - held, held)
            needed = place <= (held - np.maximum(least, 1))[owner]
            yield pa.RecordBatch.from_arrays([pa.array(keys[needed]), pa.array(rows[owner[needed]])], ["key", "row"])
    return run


def possible_groups(keyed: DataFrame, among: DataFrame | None = None, least: str = "1") -> DataFrame:
    """(row, root): rows that share keys, directly or through others; rows that share none are left out.

    ``keyed`` has row and keys (a list of different 64-bit numbers); a row may have several lists. With ``among``,
    only its rows count. Most keys belong to one row only; they are counted, but not dealt out again with their rows.

    ``least`` is an expression over ``keyed``: how many keys of a list each partner shares at least. A list with
    fewer keys that others have is passed over. Of the rest, partners that share c keys also share one among
    all but the c - 1 greatest of each, so those are left out.
    """
    counted = keyed if among is None else keyed.join(among.select("row"), "row", "left_semi")
    repeated = key_filter(counted.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("key"))
    listed = keyed.select("row", "keys", F.expr(least).cast("long").alias("least")).mapInArrow(
        _listed(repeated), "key long, row long")
    listed = saved(listed if among is None else listed.join(among.select("row"), "row", "left_semi"), "listed")
    lists = (listed.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last"))
             .where(F.col("first") != F.col("last")).select("key", "first"))
    edges = listed.join(lists, "key").select(F.col("row").alias("a"), F.col("first").alias("b"))
    return components(edges).select(F.col("node").alias("row"), "root")


def one_of_each_set(signed: DataFrame) -> DataFrame:
    """(n, h1, h2, row, doc_id): one row for all texts with equal sets, known by size and two hashes."""
    return saved(signed.where("n > 0").groupBy("n", "h1", "h2").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row")), "classes")


def _wanted_sets(words: int, wanted):
    def run(batches):
        for batch in batches:
            rows = batch.column(batch.schema.get_field_index("row")).to_numpy()
            batch = batch.filter(pa.array(may_hold(wanted.value, rows)))
            for piece in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [piece.column(piece.schema.get_field_index("row")),
                     pa.array([s.tobytes() for s in shingle_sets(piece.column(piece.schema.get_field_index("text")), words)],
                              pa.binary())], ["row", "data"])
    return run


def full_sets(texts: DataFrame, possible: DataFrame, words: int) -> DataFrame:
    """(root, row, data): the members of possible groups with their sets of shingles.

    Only texts that are in a group, give or take a few, leave the task that reads them.
    """
    return saved(texts.select("row", "text").mapInArrow(_wanted_sets(words, key_filter(possible.select("row"))), "row long, data binary")
                 .join(possible, "row").dropDuplicates(["row"]).select("root", "row", "data"), "sets")


def with_groups(signed: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Every text with its group: doc_id, n_shingles, component_id, row and key.

    ``groups`` has (row, root) for the classes that link to another. key is the same for all texts of
    a group and null for empty sets; component_id is the smallest doc_id of the group.
    """
    grouped = classes.join(groups, "row", "left").withColumn("key", F.coalesce("root", "row"))
    least = grouped.groupBy("key").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(least, "key").select("n", "h1", "h2", "key", "component_id")
    return (signed.select("doc_id", "row", "n", "h1", "h2").join(found, ["n", "h1", "h2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "row", "key"))


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of some sets share."""
    sizes = [len(s) for s in sets]
    common = np.zeros((len(sets), len(sets)), np.float32)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    row, keep = np.repeat(np.arange(len(sets)), sizes), shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common.astype(np.int64)


def sets_alike(num: int, den: int) -> Links:
    """Links sets of 64-bit numbers whose shared part is ``num / den`` of both together, or more."""
    def links(data: pa.Array) -> np.ndarray:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in data]
        sizes = np.array([len(s) for s in sets])
        common = common_elements(sets)
        return den * common >= num * (sizes[:, None] + sizes - common)
    return links


def least_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that they reach from it."""
    label = np.arange(len(links))
    while True:
        reached = np.minimum(label, np.where(links, label, len(label)).min(1))
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def _compared(links: Links):
    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks().sort_by("row")
        rows = members["row"].to_numpy()
        first = least_linked(links(members["data"].combine_chunks()))
        return pa.table({"root": members["root"], "row": rows, "first": rows[first]})
    return run


def _meet(members: DataFrame, links: Links) -> DataFrame:
    return members.select("root", "part", "row", "data").groupBy("root", "part").applyInArrow(
        _compared(links), "root long, row long, first long")


def _dealt(parts: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("row", F.lit(salt)), parts)


def split_groups(members: DataFrame, links: Links) -> DataFrame:
    """(row, root): the members that links connect, each with the smallest row among them.

    ``members`` has root (a group), row (a number, once in each group) and data, which ``links``
    compares. Rows that link to no other are left out.
    """
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("members"), F.sum(F.octet_length("data")).alias("bytes"))
    parts = F.ceil(F.greatest(F.col("members") / PIECE_ROWS, F.col("bytes") / PIECE_BYTES))
    sizes = saved(sizes.where("members > 1").select("root", "members", parts.alias("parts")), "group_sizes")
    small = _meet(members.join(sizes.where("parts = 1"), "root").withColumn("part", F.lit(0)), links)
    found = small.select("row", F.col("first").alias("root"))
    large = sizes.where("parts > 1")
    if not large.isEmpty():
        found = found.unionByName(_split_large(saved(members.join(large, "root"), "large_groups"), links))
    found = saved(found, "split_groups")
    several = found.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("root")
    return found.join(several, "root").select("row", "root")


def _split_large(members: DataFrame, links: Links) -> DataFrame:
    pivot = F.pmod(F.xxhash64("row", F.lit(1)), F.col("members")) < PIVOTS
    own = F.array(_dealt(F.col("parts"), 2))
    dealt = members.withColumn("part", F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own)))
    near = saved(_meet(dealt, links), "pieces")
    edges = near.select(F.col("row").alias("a"), F.col("first").alias("b"))
    joined = saved(members.select("root", "row", "parts").join(
        components(edges).withColumnRenamed("root", "part_of").withColumnRenamed("node", "row"), "row", "left")
        .withColumn("part_of", F.coalesce("part_of", "row")), "joined")

    # The largest part of each group, and what is apart from it.
    counts = joined.groupBy("root", "part_of").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("root").agg(F.max(F.struct("n", "part_of")).alias("top"), F.sum("n").alias("all"))
    apart = largest.select("root", F.col("top.part_of").alias("largest"), (F.col("all") - F.col("top.n")).alias("apart"),
                           "all").where("apart > 0")
    again = joined.join(apart, "root")
    inside = F.col("part_of") == F.col("largest")
    # Pieces of the rest are numbered from 0, those of the largest part from there on.
    rest = F.ceil(F.col("apart") * F.col("parts") / F.col("all"))
    first, last = F.lit(0).cast("long"), rest + F.col("parts") - 1
    piece = F.when(inside, rest + _dealt(F.col("parts"), 3)).otherwise(_dealt(rest, 3))
    others = F.when(inside, F.sequence(first, rest - 1)).otherwise(F.sequence(first, last))
    again = (again.select("root", "row", "parts", piece.alias("piece"), F.explode(others).alias("other"))
             .withColumn("part", F.least("piece", "other") * 1_000_000 + F.greatest("piece", "other")))
    far = _meet(again.select("root", "row", "part").join(members.select("root", "row", "data"), ["root", "row"]), links)
    edges = edges.unionByName(far.select(F.col("row").alias("a"), F.col("first").alias("b")))
    return components(edges).select(F.col("node").alias("row"), "root")

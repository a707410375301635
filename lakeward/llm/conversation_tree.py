"""The tree of shared conversation starts.

Conversations that start with the same turns need to be processed only once up
to where they part. The tree has a node for each distinct sequence of first
turns, with what its reuse saves:

* Equal conversations are counted once, and the rest is sorted by turns and cut
  into ranges, so that no shared start, however common, needs a task of its own.
* In each range, the common prefix of two neighbours is an edge. Edges are taken
  in descending depth; joining the components on both sides by union-find makes
  the node where they part. Turns between two such nodes form a chain.
* A range only knows part of the nodes that reach over its borders. These are
  few, the starts of its first and last conversation, and are added up at the end.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import saved

NOTHING = hashlib.sha256(b"").hexdigest()
FOREST = ("depth long, conv_id long, parent_conv_id long, node_key long, parent_key long, n_convs long, n_children long, "
          "n_leaves long, weighted long, once long, ends_sha256 string")


def turn_keys(turns: DataFrame) -> DataFrame:
    """conv_id, turn, content (a hash of role and text) and size (bytes of text); nulls count as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", F.xxhash64(role, text).alias("content"), F.octet_length(text).cast("long").alias("size"))


def _ends(batches):
    """(key, n_convs, conv_id, ends_sha256) of each key, from rows sorted by key and conv_id."""
    key, n, first, digest = None, 0, None, None
    for batch in batches:
        found = []
        for k, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key or not n:
                if n:
                    found.append((key, n, first, digest.hexdigest()))
                key, n, first, digest = k, 0, conv, hashlib.sha256()
            digest.update(f",{conv}".encode() if n else str(conv).encode())
            n += 1
        if found:
            yield _ends_batch(found)
    if n:
        yield _ends_batch([(key, n, first, digest.hexdigest())])


def _ends_batch(rows):
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                                      ["key", "n_convs", "conv_id", "ends_sha256"])


def common_start(a: list, b: list) -> int:
    """How many first elements two lists share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def start_keys(contents: list[int]) -> list[int]:
    """A 64-bit key for each start of a sequence, the empty one first."""
    keys = [1]
    for c in contents:
        x = ((keys[-1] ^ c) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64
        keys.append(((x ^ x >> 29) * 0xBF58476D1CE4E5B9) % 2**64 - 2**63)
    return keys


def branching_nodes(contents: list[list[int]]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Depth, parent, first and last member of each node where sorted, distinct sequences end or part.

    Node i is where sequence i ends; the last one without a parent is the root.
    """
    n = len(contents)
    depth, parent, low, high = [len(c) for c in contents], [-1] * n, [*range(n)], [*range(n)]
    component, top = [*range(n)], [*range(n)]

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = component[component[i]]
            i = component[i]
        return i

    def above(d: int, i: int, j: int) -> int:
        depth.append(d)
        parent.append(-1)
        low.append(i)
        high.append(j)
        return len(depth) - 1

    common = [common_start(a, b) for a, b in zip(contents, contents[1:])]
    # Equal depths go from left to right, so only the left side can already end at the common depth.
    for i in sorted(range(n - 1), key=lambda i: -common[i]):
        a, b = find(i), find(i + 1)
        left, right = top[a], top[b]
        node = left if depth[left] == common[i] else above(common[i], low[left], high[right])
        for side in {left, right} - {node}:
            parent[side] = node
        high[node] = high[right]
        component[b], top[a] = a, node
    root = top[find(0)]
    if depth[root]:
        parent[root] = above(0, 0, n - 1)
    return depth, parent, low, high


def _forest(borders: dict[int, tuple[int, int]]):
    """The nodes of one range; borders has how many turns it shares with the ranges before and after."""
    def run(part: pa.Table) -> pa.Table:
        before, after = borders[part["part"][0].as_py()]
        rows = sorted(part.select(["contents", "sizes", "n_convs", "conv_id", "ends_sha256"]).to_pylist(), key=lambda r: r["contents"])
        contents = [r["contents"] for r in rows]
        depth, parent, low, high = branching_nodes(contents)
        n, last = len(depth), len(rows) - 1
        more = n - len(rows)
        convs = [r["n_convs"] for r in rows] + [0] * more
        least = [r["conv_id"] for r in rows] + [None] * more
        ends = [r["ends_sha256"] for r in rows] + [None] * more
        children, leaves, weighted, once, found = [0] * n, [0] * n, [0] * n, [0] * n, []
        order = sorted(range(n), key=lambda i: -depth[i])
        for node in order:
            up = parent[node]
            if up >= 0:
                convs[up] += convs[node]
                least[up] = least[node] if least[up] is None else min(least[up], least[node])
        keys = {0: start_keys(contents[0][:max(before, after)]), last: start_keys(contents[last][:max(before, after)])}

        def key_at(node: int, d: int) -> int | None:
            """The key of a node that reaches over a border, else null."""
            if low[node] == 0 and d <= before:
                return keys[0][d]
            return keys[last][d] if high[node] == last and d <= after else None

        for node in order:
            up, d = parent[node], depth[node]
            if not children[node] and not (high[node] == last and d <= after):
                leaves[node] = 1
            sizes = rows[low[node]]["sizes"]
            kids, total, single = children[node], weighted[node], once[node]
            for at in range(d, depth[up] if up >= 0 else -1, -1):
                # What the range before has too is counted there.
                new = not (low[node] == 0 and at <= before)
                if at:
                    total += convs[node] * sizes[at - 1]
                    single += new * sizes[at - 1]
                over = node if at - 1 > (depth[up] if up >= 0 else -1) else up
                found.append((at, least[node], least[over] if at else None, key_at(node, at), key_at(over, at - 1) if at else None,
                              convs[node], kids, leaves[node], total, single, ends[node] if at == d else None))
                kids = int(new)
            if up >= 0:
                children[up] += kids
                leaves[up] += leaves[node]
                weighted[up] += total
                once[up] += single
        names = [c.split()[0] for c in FOREST.split(", ")]
        return pa.table({name: pa.array(c, pa.string() if name == "ends_sha256" else pa.int64()) for name, c in zip(names, zip(*found))})
    return run


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns.

    ``turns`` is as ``turn_keys`` returns it; turns of a conversation are in the order of turn, nulls
    first, equal ones by content. ``conversations``, with a column conv_id, adds conversations
    without turns. Other columns are ignored, and so are null conv_ids; without any conversation there is no row.

    Columns: conv_id (the smallest conversation that starts so) and depth tell the node;
    parent_conv_id, n_convs (conversations that start so), n_children, n_leaves (nodes without
    children from here on), saved_tokens (bytes of text from here on that needn't be processed
    again) and ends_sha256 (hash of the ascending conv_ids that end here, joined by commas).
    """
    steps = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "content", "size"))).alias("steps"))
    if conversations is not None:
        steps = conversations.select("conv_id").where("conv_id is not null").distinct().join(steps, "conv_id", "left")
    empty = F.array().cast("array<long>")
    lists = saved(steps.select("conv_id", F.coalesce("steps.content", empty).alias("contents"), F.coalesce("steps.size", empty).alias("sizes"))
                  .withColumn("key", F.xxhash64("contents")), "conversations")
    ends = (lists.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_ends, "key long, n_convs long, conv_id long, ends_sha256 string"))
    distinct = lists.groupBy("key").agg(F.first("contents").alias("contents"), F.first("sizes").alias("sizes")).join(ends, "key")
    placed = saved(distinct.repartitionByRange("contents").withColumn("part", F.spark_partition_id()), "ranges")

    # Two sequences for each range.
    ranges = placed.groupBy("part").agg(F.min("contents").alias("first"), F.max("contents").alias("last")).orderBy("part").collect()
    shared = [0, *(common_start(a["last"], b["first"]) for a, b in zip(ranges, ranges[1:])), 0]
    borders = {r["part"]: (shared[i], shared[i + 1]) for i, r in enumerate(ranges)}
    nodes = saved(placed.groupBy("part").applyInArrow(_forest(borders), FOREST), "nodes")

    over = saved(nodes.where("node_key is not null").groupBy("depth", "node_key").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("weighted").alias("weighted"),
        F.sum("once").alias("once"), F.max("ends_sha256").alias("ends_sha256")), "border_nodes")
    parents = over.select((F.col("depth") + 1).alias("depth"), F.col("node_key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    return (nodes.where("node_key is null").drop("node_key").unionByName(over.drop("node_key"), allowMissingColumns=True)
            .join(parents, ["depth", "parent_key"], "left")
            .select("conv_id", "depth", F.coalesce("of_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    (F.col("weighted") - F.col("once")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))

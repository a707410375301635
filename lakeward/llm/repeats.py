"""Removing long passages that stood in the corpus before.

Every string of 100 bytes that starts at an earlier place is a repeat. Equal
strings are brought together by their anchor, the 48-byte part with the lowest
hash, which is the same part in each of them. Neighbouring strings share
anchors, so texts fall into short segments, and only segments whose anchor
occurs twice need a closer look. Equal segments are compared by hash. Different
segments with a common anchor go through a suffix array: the Burrows-Wheeler
transform of all segments is built column by column, from their ends to their
starts. Each round adds one symbol of each segment and updates the transform and
the common prefixes of neighbouring suffixes, in one sequential pass over both.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.key_filter import key_filter, may_hold
from lakeward.llm.storage import read, row_key, saved
from lakeward.llm.words import chunks, mix, text_bytes

LENGTH, ANCHOR = 100, 48
# Bytes of text whose hashes are computed together; more would not fit a processor's cache.
PIECE = 1 << 17
# Segments that one suffix array holds. An anchor with more different ones is settled string by string.
TOGETHER = 4000
# Bytes that UTF-8 never uses; four of them stand for an anchor in a suffix array.
UNUSED = (0xC0, 0xC1, *range(0xF5, 0xFF))
CODE = 4

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LETTER = mix(np.arange(256, dtype=np.uint64), 31)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, for texts of up to ``n`` bytes."""
    powers, undo = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, _INVERSE, np.uint64)
    powers[0] = undo[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(powers), np.cumprod(undo)


class Segments:
    """Segments of the texts of a column: strings that start in a row and have one anchor."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        self.start = self.end = self.row = self.at = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        if n < LENGTH:
            return
        powers, self._undo = _powers(1 << n.bit_length())
        self._sums = np.zeros(n + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(_LETTER[self.data] * powers[:n], out=self._sums[1:])
            parts = (self._sums[ANCHOR:] - self._sums[:n - ANCHOR + 1]) * self._undo[:n - ANCHOR + 1]
        # The lowest part of each string, the first of equals, by doubling the width.
        low = parts & np.uint64(0xFFFFFFFF00000000) | np.arange(len(parts), dtype=np.uint64)
        width, want = 1, LENGTH - ANCHOR + 1
        while width < want:
            step = min(width, want - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(place))
        row = np.repeat(np.arange(len(column)), np.diff(self.offsets))[:len(place)]
        inside = starts + LENGTH <= self.offsets[row + 1]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
        self.start = np.flatnonzero(new & inside)
        last = np.append(new[1:] | ~inside[1:], True)
        self.end = np.flatnonzero(last & inside) + LENGTH
        self.row, self.anchor, self.at = row[self.start], mix(parts[place[self.start]], 32), place[self.start] - self.start

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[end] - self._sums[start]) * self._undo[start], 32)


def _anchors(batches):
    for batch in batches:
        for piece in chunks(batch, limit=PIECE):
            found, n = np.unique(Segments(piece.column(0)).anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])


def _suspects(repeated):
    """Segments whose anchor may occur elsewhere."""
    def run(batches):
        for batch in batches:
            for piece in chunks(batch, limit=PIECE):
                s = Segments(piece.column(piece.schema.get_field_index("text")))
                hit = np.flatnonzero(may_hold(repeated.value, s.anchor))
                start, end, row = s.start[hit], s.end[hit], s.row[hit]
                content = s.hashes(start, end) if len(hit) else np.zeros(0, np.uint64)
                lengths = end - start
                ends = np.cumsum(lengths)
                taken = np.repeat(start - (ends - lengths), lengths) + np.arange(lengths.sum())
                strings = pa.Array.from_buffers(pa.binary(), len(hit), [
                    None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(s.data[taken].tobytes())])
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.anchor[hit].view(np.int64)), pa.array(content.view(np.int64)),
                     piece.column(piece.schema.get_field_index("doc_id")).take(rows), piece.column(piece.schema.get_field_index("row")).take(rows),
                     pa.array(start - s.offsets[row]), pa.array(lengths), pa.array(s.at[hit]), strings],
                    ["anchor", "content", "doc_id", "row", "start", "length", "at", "bytes"])
    return run


SEGMENT = "anchor long, content long, doc_id long, row long, start long, length long, at long, bytes binary"


def _segments_in(wanted):
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column(batch.num_columns - 1).to_numpy())))
    return run


def collection_suffixes(strings: list[bytes], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of a collection in order: string, length, and bytes in common with the one before, up to ``most``.

    The strings hold no byte 255. The transform has, for each suffix, the symbol
    before it, or 0 where that is not added yet. A suffix of round j + 1 stands
    among all suffixes as its symbol does among those of the transform.
    """
    n = len(strings)
    lengths = np.array([len(s) for s in strings])
    table = np.zeros((n, int(lengths.max(initial=0))), np.uint8)
    for i, s in enumerate(strings):
        table[i, :len(s)] = np.frombuffer(s[::-1], np.uint8) + 1
    symbols, common = np.zeros(n, np.uint8), np.zeros(n + 1, np.uint8)
    owner, size = np.arange(n, dtype=np.int32), np.zeros(n, np.int16)
    place, active = np.arange(n), np.arange(n)
    for j in range(table.shape[1]):
        going = lengths[active] > j
        active, place = active[going], place[going]
        # In order of place, so that the pass below goes forward only.
        forward = np.argsort(place)
        active, place = active[forward], place[forward]
        symbols[place] = table[active, j]
        order = np.argsort(symbols, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        mine = rank[place]
        moved = mine + n - np.count_nonzero(symbols == 0)
        # Common prefixes with the neighbours: one more than the least between their suffixes of the last round.
        before, after = order[np.maximum(mine - 1, 0)], order[np.minimum(mine + 1, len(order) - 1)]
        with_before = (mine > 0) & (symbols[before] == symbols[place])
        with_after = (mine + 1 < len(order)) & (symbols[after] == symbols[place])
        shared_before, shared_after = np.zeros(len(place), np.uint8), np.zeros(len(place), np.uint8)
        for flags, low, high, out in ((with_before, before, place, shared_before), (with_after, place, after, shared_after)):
            if flags.any():
                spans = np.stack([low[flags] + 1, high[flags] + 1], 1).ravel()
                out[flags] = np.minimum(np.minimum.reduceat(common, spans)[::2], most - 1) + 1
        old = np.ones(len(symbols) + len(place), bool)
        old[moved] = False

        def merged(values: np.ndarray, new) -> np.ndarray:
            out = np.empty(len(old), values.dtype)
            out[old], out[moved] = values, new
            return out
        symbols, owner, size = merged(symbols, 0), merged(owner, active), merged(size, j + 1)
        common = np.append(merged(common[:-1], shared_before), 0)
        common[moved + 1] = shared_after
        common[-1] = 0
        place = moved
    return owner, size, common[:-1]


def repeated_spans(segments: pa.Table) -> pa.RecordBatch:
    """Spans of segments (anchor, doc_id, row, start, at, bytes) that stand earlier in another one.

    Each anchor, which starts ``at`` bytes into its segment, is replaced by a
    short code, so that the suffix array has no more symbols than it needs.
    """
    known = np.unique(segments.column("anchor").to_numpy(), return_inverse=True)[1]
    codes = np.array(UNUSED, np.uint8)[known[:, None] // len(UNUSED) ** np.arange(CODE) % len(UNUSED)]
    strings = [b[:at] + code.tobytes() + b[at + ANCHOR:] for b, at, code in zip(
        segments.column("bytes").to_pylist(), segments.column("at").to_pylist(), codes)]
    least = LENGTH - ANCHOR + CODE
    owner, size, common = collection_suffixes(strings, least)
    group = np.cumsum(common < least)
    whole = np.flatnonzero(size >= least)
    owner, size, group = owner[whole], size[whole].astype(np.int64), group[whole]
    lengths = np.array([len(s) for s in strings])
    start = segments.column("start").to_numpy()[owner] + lengths[owner] - size
    doc = segments.column("doc_id").combine_chunks()
    order = np.lexsort((start, segments.column("row").to_numpy()[owner], doc.fill_null(0).to_numpy()[owner],
                        np.asarray(doc.is_valid())[owner], group))
    later = order[1:][group[order[1:]] == group[order[:-1]]]
    # Neighbouring strings of a segment make one span.
    later = later[np.lexsort((start[later], owner[later]))]
    owner, start = owner[later], start[later]
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)) if len(later) else np.zeros(0, bool)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(later)) - 1
    return pa.RecordBatch.from_arrays(
        [segments.column("row").combine_chunks().take(pa.array(owner[first])), pa.array(start[first]),
         pa.array(start[last] + LENGTH if len(later) else start)], ["row", "start", "end"])


def _by_suffixes(batches):
    """Runs whole anchors through suffix arrays of bounded size; rows come sorted by anchor."""
    waiting: list[pa.Table] = []
    held, last = 0, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        anchors = table.column("anchor").to_numpy()
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if held and anchors[0] != last:
            cuts = np.append(0, cuts)
        done, last = 0, anchors[-1]
        for cut in cuts:
            if held + cut - done >= TOGETHER:
                yield repeated_spans(pa.concat_tables([*waiting, table.slice(done, cut - done)]))
                waiting, held, done = [], 0, cut
        waiting.append(table.slice(done))
        held += table.num_rows - done
    if held:
        yield repeated_spans(pa.concat_tables(waiting))


def _cut_out(batches):
    """What is left of each text without its repeated spans."""
    for batch in batches:
        for piece in chunks(batch, limit=PIECE):
            data, offsets = text_bytes(piece.column(1))
            lists = piece.column(2)
            start, end = (x.to_numpy() + np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                          for x in lists.flatten().flatten())
            # Spans that are open at each byte.
            gone = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] > 0
            before = np.append(False, gone)
            before[offsets] = False
            removed, runs = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, gone & ~before[:-1]))
            lengths = np.diff(offsets)
            ends = np.cumsum(lengths - removed)
            left = data[~gone].tobytes()
            kept = [left[a:b] for a, b in zip(ends - lengths + removed, ends)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(lengths), pa.array(removed), pa.array(runs), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                 pa.array([k.decode("utf-8", "replace") for k in kept], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(row, start, end): bytes of repeated strings; ``texts`` has doc_id, text and row."""
    repeated = (texts.select("text").mapInArrow(_anchors, "anchor long, n long")
                .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    suspects = saved(texts.mapInArrow(_suspects(key_filter(repeated.select("anchor"))), SEGMENT), "suspects")

    place = [F.col("doc_id").isNotNull().alias("known"), "doc_id", "row", "start"]
    firsts = saved(suspects.groupBy("anchor", "content").agg(
        F.min(F.struct(*place)).alias("first"), F.count(F.lit(1)).alias("n")), "first_segments")
    known = firsts.where("n > 1").select("anchor", "content", F.col("first.row").alias("r"), F.col("first.start").alias("s"))
    elsewhere = (F.col("row") != F.col("r")) | (F.col("start") != F.col("s"))
    copies = (suspects.select("anchor", "content", "row", "start", "length").join(known, ["anchor", "content"]).where(elsewhere)
              .select("row", "start", (F.col("start") + F.col("length")).alias("end")))

    shared = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    unlike = saved(firsts.join(shared, "anchor").select(F.xxhash64("first.row", "first.start").alias("segment"), "different"),
                   "unlike_segments")

    # Only these are needed with their bytes. The filter spares most others the join.
    unlike = saved(suspects.withColumn("segment", F.xxhash64("row", "start"))
                   .mapInArrow(_segments_in(key_filter(unlike.select("segment"))), SEGMENT + ", segment long").join(unlike, "segment"),
                   "unlike_bytes")
    sorted_out = (unlike.where(F.col("different") <= TOGETHER).select("anchor", "doc_id", "row", "start", "at", "bytes")
                  .repartition("anchor").dropDuplicates(["anchor", "row", "start"]).sortWithinPartitions("anchor")
                  .mapInArrow(_by_suffixes, "row long, start long, end long"))
    # So many different segments around one anchor stem from a passage in as many surroundings.
    single = (unlike.where(F.col("different") > TOGETHER).withColumn("known", F.col("doc_id").isNotNull())
              .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - LENGTH)))
              .withColumn("string", F.substring("bytes", (F.col("i") + 1).cast("int"), F.lit(LENGTH)))
              .select("known", "doc_id", "row", (F.col("start") + F.col("i")).alias("start"),
                      F.xxhash64("string").alias("h1"), F.xxhash64("string", F.lit(1)).alias("h2")))
    string_firsts = (single.groupBy("h1", "h2").agg(F.min(F.struct("known", "doc_id", "row", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("h1", "h2", F.col("first.row").alias("r"), F.col("first.start").alias("s")))
    one_by_one = (single.join(string_firsts, ["h1", "h2"]).where(elsewhere)
                  .select("row", "start", (F.col("start") + LENGTH).alias("end")))
    return copies.unionByName(sorted_out).unionByName(one_by_one)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of any 100-byte string that starts earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller place in the same text; null
    doc_ids come first, and rows that share a doc_id are ordered by a hash of
    their text. Strings are taken from the texts as they are, not as what is
    left of them, and never reach from one text into the next. Returns doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 (of the
    bytes that are left) and kept (these as text; a character that a cut
    divides is shown as U+FFFD). A null text is empty. Rows that repeat both
    doc_id and text are one text here, and all of them keep the same bytes.
    """
    texts = docs.select("doc_id", "text").withColumn("row", row_key())
    spans = repeated_passages(texts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (texts.join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages, as sizes and a hash."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")

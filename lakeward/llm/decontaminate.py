"""Finding benchmark passages in training texts, with some words replaced.

Each mask reads six of up to eight neighbouring words. A hash of these, taken at
every word of every text, meets the same hash of a benchmark item, whichever two
words between them were changed. The text and the item are then laid side by
side there, and their equal words are counted, replaced ones passed over.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeward.llm.key_filter import key_filter, may_hold
from lakeward.llm.storage import read, row_key, saved
from lakeward.llm.words import ALNUM, chunks, mix, word_hashes

SPAN, READ = 8, 6
# All ways to read six words out of eight; those that differ only in where they start are one.
MASKS = tuple((0, *rest) for rest in combinations(range(1, SPAN), READ - 1))
FACTORS = mix(np.arange(SPAN), 20) | np.uint64(1)
# Words of a text times words of an item that are compared at once.
CELLS = 1 << 22


def _seed_rows(key: str, bits=None):
    """Rows (key, seed) of each text; with ``bits``, only those that the filter lets through."""
    def run(batches):
        for batch in batches:
            for piece in chunks(batch):
                words, bounds = word_hashes(piece.column(piece.schema.get_field_index("text")), ALNUM)
                # Masks run over all texts at once; those across two texts are left out.
                left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
                with np.errstate(over="ignore"):
                    parts = [words * f for f in FACTORS]
                places, seeds = [], []
                for mask in MASKS:
                    n = max(0, len(words) - mask[-1])
                    seed = parts[0][:n].copy()
                    for k in mask[1:]:
                        seed += parts[k][k:k + n]
                    keep = left[:n] > mask[-1]
                    if bits is not None:
                        keep &= may_hold(bits.value, seed)
                    at = np.flatnonzero(keep)
                    places.append(at)
                    seeds.append(seed[at])
                row = np.searchsorted(bounds, np.concatenate(places), "right") - 1
                yield pa.RecordBatch.from_arrays([piece.column(piece.schema.get_field_index(key)).take(pa.array(row)),
                                                  pa.array(np.concatenate(seeds).view(np.int64))], [key, "seed"])
    return run


def _among(rows):
    """The texts whose row the filter lets through."""
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(rows.value, batch.column(batch.schema.get_field_index("row")).to_numpy())))
    return run


def aligned_words(text: np.ndarray, item: np.ndarray) -> int:
    """How many words of an item one place of a text holds, with others replaced, added or left out between them.

    The two are aligned where six of eight words are equal. From there on, equal
    words count as long as four of eight are.
    """
    order = np.argsort(item, kind="stable")
    step, best = max(4 * len(item), CELLS // max(1, len(item))), 0
    for start in range(0, len(text), step):
        # The next part begins inside this one, so that no copy is cut.
        part = text[start:start + step + 2 * len(item)]
        low = np.searchsorted(item, part, "left", sorter=order)
        n = np.searchsorted(item, part, "right", sorter=order) - low
        place = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shift = np.repeat(np.arange(len(part)), n) - place
        by_shift = np.lexsort((place, shift))
        place, shift = place[by_shift], shift[by_shift]

        def dense(k: int) -> np.ndarray:
            """Where ``k`` equal words of one alignment begin that lie within eight."""
            a, b = slice(None, max(0, len(place) - k + 1)), slice(k - 1, None)
            return np.flatnonzero((shift[a] == shift[b]) & (place[b] - place[a] < SPAN))
        sure = np.unique(shift[dense(READ)])
        if not len(sure):
            continue
        counted = np.zeros(len(place), bool)
        for k in range(SPAN // 2):
            counted[dense(SPAN // 2) + k] = True
        counted &= np.isin(shift, sure)
        place, shift = place[counted], shift[counted]
        # Words added or left out move the alignment, by less than the item's length.
        for a, b in zip(np.searchsorted(shift, sure), np.searchsorted(shift, sure + len(item))):
            best = max(best, len(np.unique(place[a:b])))
            if best == len(item):
                return best
    return best


def _aligned(batches):
    for batch in batches:
        for piece in chunks(batch):
            words, bounds = word_hashes(piece.column(piece.schema.get_field_index("text")), ALNUM)
            items = piece.column(piece.schema.get_field_index("items"))
            row, each = pc.list_parent_indices(items).to_numpy(), pc.list_flatten(items)
            item_words, ends = word_hashes(pc.struct_field(each, "text"), ALNUM)
            found = [aligned_words(words[bounds[r]:bounds[r + 1]], item_words[a:b]) for r, a, b in zip(row, ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column(piece.schema.get_field_index("doc_id")).take(pa.array(row)), pc.struct_field(each, "item_id"),
                 pa.array(np.diff(ends).astype(np.int32)), pa.array(np.array(found, np.int32)),
                 piece.column(piece.schema.get_field_index("row")).take(pa.array(row))],
                ["doc_id", "item_id", "item_words", "matched_words", "row"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, enough: int = 13) -> DataFrame:
    """Documents that hold a benchmark item, or a long part of it, up to replaced words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    (doc_id, item_id, item_words, matched_words, row) for each pair in which one
    place of the document has at least ``share`` of the item's words, or
    ``enough`` of them. ``row`` is the document's ``row_key``. Words are runs of
    letters and digits, whatever their case. Items with fewer than eight words
    are too short to tell a copy from chance and match nothing, as do null
    texts. Repeated items are searched once, under their smallest item_id.
    """
    spark = docs.sparkSession
    items = saved(benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
                  .withColumn("item", F.xxhash64("text")).select("item", "item_id", "text"), "items")
    wanted = saved(items.select("item", "text").mapInArrow(_seed_rows("item"), "item long, seed long").distinct(), "item_seeds")
    keyed = docs.select("doc_id", "text", row_key().alias("row"))
    hits = keyed.select("row", "text").mapInArrow(_seed_rows("row", key_filter(wanted.select("seed"))), "row long, seed long")
    pairs = saved(hits.distinct().join(wanted, "seed").select("row", "item").distinct(), "possible_leaks")
    texts = keyed.mapInArrow(_among(key_filter(pairs.select("row"))), keyed.schema).dropDuplicates(["row"])
    by_row = pairs.join(items, "item").groupBy("row").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"], StructField("item_words", IntegerType()),
                         StructField("matched_words", IntegerType()), StructField("row", LongType())])
    return (texts.join(by_row, "row").mapInArrow(_aligned, schema)
            .where((F.col("item_words") >= SPAN) & ((F.col("matched_words") >= share * F.col("item_words")) | (F.col("matched_words") >= enough))))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("row")

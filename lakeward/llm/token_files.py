"""Writing tokenised texts as compact binary files, and reading them back.

Tokens are numbered by frequency, so that most take one byte. Each document
has two byte strings: one with the bytes of its numbers, smallest first and
without leading zeros, and one of control bytes with the lengths of four
numbers each, two bits a length. A reader finds all lengths of a document with
one table lookup, and then all numbers at once.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeward.llm.storage import read, row_key, saved
from lakeward.llm.words import chunks

# Lengths of the four numbers that each control byte describes.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.int64)
# Words whose tokens a worker remembers, and bytes of text that it splits at once.
REMEMBERED, BYTES = 1_000_000, 8 << 20
# The tokenizer splits a letter from a sign after it. A blank in between changes no token, and lets
# words be remembered without their punctuation. Apostrophes are left alone: they can belong to a word.
SIGNS = r"([a-z])([!-&(-/:-@\[-`{-~])"
# Stands between words that are encoded together. As a word of its own it has a token that only words holding it share.
MARK, TOGETHER = "\x01", 1000


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers below 2**32."""
    numbers = numbers.astype("<u4")
    length = 1 + (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.append(np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)).astype(np.uint32)
    numbers = np.zeros(n, np.uint32)
    for i in range(int(lengths.max(initial=0))):
        numbers += np.where(lengths > i, padded[np.minimum(starts + i, len(padded) - 1)] << np.uint32(8 * i), 0).astype(np.uint32)
    return numbers


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places that lie in spans of some lengths, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


def word_tokens(tokenizer, words: list[str], width: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and how many each has; many words are encoded at once, with a mark between them."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    ids, lengths = [np.zeros(0, width)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), TOGETHER):
        group = words[i:i + TOGETHER]
        found = np.array(tokenizer.encode_batch_fast([f" {MARK} ".join(group)], add_special_tokens=False)[0].ids, width)
        marks = np.flatnonzero(found == mark[0]) if len(mark) == 1 else found
        if len(mark) == 1 and len(marks) == len(group) - 1:
            ids.append(np.delete(found, marks))
            lengths.append(np.diff(marks, prepend=-1, append=len(found)) - 1)
        else:
            # Some word holds the mark itself.
            each = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, width) for w in group]
            ids += each
            lengths.append(np.array([len(x) for x in each], np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


class Words:
    """Words seen so far and their token ids, in arrays, which take far less room than an object for each word."""

    def __init__(self, tokenizer, width: str):
        self.tokenizer, self.width = tokenizer, width
        self.words, self.ids, self.lengths = pa.array([], pa.large_string()), np.zeros(0, width), np.zeros(0, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of some different words stands among those known, after adding the new ones."""
        words = words.cast(pa.large_string())
        at = pc.index_in(words, value_set=self.words)
        new, at = at.is_null().to_numpy(zero_copy_only=False), at.fill_null(0).to_numpy().astype(np.int64)
        added = words.filter(pa.array(new))
        if len(self.words) + len(added) > REMEMBERED:
            # Frequent words are in every chunk, so what this one needs is worth keeping.
            kept = at[~new]
            self.ids = self.ids[spans(self.starts()[kept], self.lengths[kept])]
            self.words, self.lengths = self.words.take(pa.array(kept)), self.lengths[kept]
            at[~new] = np.arange(len(kept))
        at[new] = len(self.words) + np.arange(len(added))
        ids, lengths = word_tokens(self.tokenizer, added.to_pylist(), self.width)
        self.words = pa.concat_arrays([self.words, added])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return at

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer, a pattern of the tokens that it finds in the text itself, and the words seen so far."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values() if t.content]
    return tokenizer, "|".join(added), Words(tokenizer, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _encode(path: str, end: int):
    """Token ids of each text, two bytes each if the tokenizer has no more, else four.

    The tokenizer ignores case and never joins characters across white space,
    so each part between white space is encoded once and remembered. Texts with
    special tokens, such as an end of text, are encoded as a whole.
    """
    def run(batches):
        tokenizer, special, known = _tokenizer(os.path.expandvars(path))
        width = known.width
        last = np.array([end], width).tobytes()
        for batch in batches:
            for piece in chunks(batch, limit=BYTES):
                texts = piece.column(piece.schema.get_field_index("text")).fill_null("")
                whole = {}
                if special:
                    has = pc.match_substring_regex(texts, special, ignore_case=True)
                    whole = {int(i): texts[i].as_py() for i in np.flatnonzero(has.to_numpy(zero_copy_only=False))}
                    texts = pc.if_else(has, pa.scalar("", texts.type), texts)
                parts = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), SIGNS, r"\1 \2"))
                places = parts.flatten().dictionary_encode()
                at = known.places(places.dictionary)[places.indices.to_numpy()]
                # The tokens of all places of words, one after the other.
                n = known.lengths[at]
                flat = known.ids[spans(known.starts()[at], n)]
                ends = np.concatenate([[0], np.cumsum(n)])
                bounds = ends[parts.offsets.to_numpy()]
                ids = [flat[s:e].tobytes() + last for s, e in zip(bounds[:-1], bounds[1:])]
                for i, t in whole.items():
                    ids[i] = np.array(tokenizer.encode(t, add_special_tokens=False).ids, width).tobytes() + last
                yield pa.RecordBatch.from_arrays(
                    [piece.column(piece.schema.get_field_index("doc_id")), piece.column(piece.schema.get_field_index("row")),
                     pa.array(np.full(len(ids), int(width[-1]), np.int32)), pa.array(ids, pa.binary())], ["doc_id", "row", "width", "ids"])
        pa.default_memory_pool().release_unused()
    return run


def _tally(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for width, ids in zip(*batch.columns):
            one = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"))
            if len(one) > len(total):
                one, total = total, one
            total[:len(one)] += one
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _pack(ranks):
    def run(batches):
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), f"<u{w}") for w, x in zip(*batch.columns[2:4])]
            packed = [pack(ranks.value[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                ["doc_id", "row", "n_tokens", "control", "data"])
    return run


def _place(batches):
    """Number the shard, and count the tokens before each document in it."""
    shard, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        lengths = batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(lengths), shard, np.int32)), batch.column(0), pa.array(start + np.cumsum(lengths) - lengths),
             *batch.columns[1:]], ["shard", "doc_id", "start", "n_tokens", "control", "data"])
        start += int(lengths.sum())


FILE = "shard int, doc_id long, start long, n_tokens long, control binary, data binary"
# The row that holds the vocabulary has this in place of a shard.
VOCABULARY = -1


def write_tokens(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Tokenise all texts and write them in order of doc_id; returns the written files.

    ``docs`` has doc_id and text. ``tokenizer`` is the path of a file of the
    tokenizers library, in which environment variables are resolved where it is
    read; it must ignore case, and split at white space and between letters and signs. Each text is followed by
    the id ``end``; a null text is empty. The files hold a row for each
    document, shard by shard: shard, doc_id, start (tokens before it in its
    shard), n_tokens, control and data. One more row holds the ids from frequent
    to rare, which the numbers in the others point to. Null doc_ids come first,
    and rows that share a doc_id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    ids = saved(docs.select("doc_id", "text").withColumn("row", row_key())
                .mapInArrow(_encode(tokenizer, end), "doc_id long, row long, width int, ids binary"), "token_ids")
    # One row for each id that occurs, at most as many as the tokenizer has.
    known = np.array([r["id"] for r in ids.select("width", "ids").mapInArrow(_tally, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "id").collect()], np.int64)
    ranks = np.zeros(int(known.max(initial=0)) + 1, np.uint32)
    ranks[known] = np.arange(len(known))
    control, data = pack(known)
    vocabulary = spark.createDataFrame([(VOCABULARY, None, 0, len(known), control, data)], FILE)
    written = (ids.mapInArrow(_pack(spark.sparkContext.broadcast(ranks)),
                              "doc_id long, row long, n_tokens long, control binary, data binary")
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
               .select("doc_id", "n_tokens", "control", "data").mapInArrow(_place, FILE))
    return saved(written.unionByName(vocabulary), "tokens")


def _digest(ids):
    def run(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.value[unpack(c.as_py(), d.as_py(), n.as_py())].tobytes())
                    for n, c, d in zip(*batch.columns[3:6])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())],
                                             ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def token_digests(files: DataFrame) -> DataFrame:
    """Read token files back: each document's place among all tokens, their number, and a checksum of its ids."""
    known = files.where(F.col("shard") == VOCABULARY).first()
    ids = unpack(bytes(known["control"]), bytes(known["data"]), known["n_tokens"]).astype("<u4")
    rows = files.where(F.col("shard") != VOCABULARY)
    read_back = rows.select("shard", "doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        _digest(files.sparkSession.sparkContext.broadcast(ids)),
        "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return read_back.join(shards, "shard").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    return token_digests(write_tokens(read(spark, folder, "documents"), TOKENIZER, end=1))

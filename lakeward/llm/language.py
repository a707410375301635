"""Telling the language of a text, related languages last.

A first round of linear support vector machines votes for the language family,
one machine for each pair of families. Machines for each pair of languages
inside the family then vote for the language, so that closely related
languages are told apart by what differs between just those two.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeward.llm.storage import read, row_key
from lakeward.llm.words import byte_classes, chunks, text_bytes

# Families by language code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ta te ur",
    "uralic": "et fi hu",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
FEATURES = 1 << 12
# Texts whose vectors a task holds at once; each takes 64 kB while it is made.
ROWS = 256
UNDETERMINED = "und"
# Letters only: ASCII letters and all non-ASCII characters.
LETTERS = byte_classes(lambda b: b >= 128 or chr(b).isalpha())


class Machine(NamedTuple):
    """A linear machine that votes for ``first`` where its margin is positive, else for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


class Model(NamedTuple):
    """Machines between families, and inside each family."""

    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def features(column: pa.Array) -> np.ndarray:
    """Hashed counts of two to four neighbouring bytes of each text, as vectors of length 1."""
    data, offsets = text_bytes(column)
    folded = LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    total = np.zeros(len(column) * FEATURES)
    code = folded
    for n in (2, 3, 4):
        if len(folded) < n:
            break
        code = code[:-1] | folded[n - 1:] << np.uint32(8 * (n - 1))
        # Runs of white space, digits and signs tell nothing, and no run crosses texts.
        keep = (row[n - 1:] == row[:len(code)]) & ((folded[1:len(code) + 1] | folded[:len(code)]) != 0)
        place = (code * np.uint32(2654435761)) >> np.uint32(20)
        total += np.bincount(row[:len(code)][keep] * FEATURES + place[keep], minlength=len(total))
    vectors = np.sqrt(total.reshape(len(column), FEATURES))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _vectors(batches):
    for batch in batches:
        for piece in chunks(batch, limit=1 << 19, rows=ROWS):
            yield pa.RecordBatch.from_arrays(
                [piece.column(piece.schema.get_field_index("lang")),
                 pa.array([(v * 255).astype(np.uint8).tobytes() for v in features(piece.column(piece.schema.get_field_index("text")))],
                          pa.binary())], ["lang", "vector"])


def unit_vectors(data: np.ndarray) -> np.ndarray:
    """Vectors of length 1 from vectors of bytes, each followed by a 1 for the offset.

    They take four times the memory of their bytes, so only one machine's are made at a time, some rows after others.
    """
    x = np.ones((len(data), data.shape[1] + 1), np.float32)
    for start in range(0, len(data), ROWS):
        part = data[start:start + ROWS].astype(np.float32)
        x[start:start + ROWS, :-1] = part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return x


def fit(data: np.ndarray, first: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient descent; both classes weigh the same."""
    x = unit_vectors(data)
    y = np.where(first, 1, -1).astype(np.float32)
    each = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (4 + penalty)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * (x.T @ (each * y * slack)))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, sample: int = 4000) -> Model:
    """Fit all machines on about ``sample`` texts, as many of each language.

    ``labelled`` has doc_id, text and lang. Texts are chosen by a hash, so the
    same rows give the same model. Only their vectors reach the driver: about
    ``sample`` times 4 kB.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    each = max(1, sample // max(1, len(sizes)))
    chance = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))]) if sizes else None
    rows = [] if not sizes else (
        known.where(F.pmod(row_key(), F.lit(1_000_003)) / 1_000_003 < F.element_at(chance, F.col("lang")))
        .select("lang", "text").mapInArrow(_vectors, "lang string, vector binary").collect())
    data = np.frombuffer(b"".join(r["vector"] for r in rows), np.uint8).reshape(len(rows), FEATURES)
    lang = np.array([r["lang"] for r in rows], object)
    del rows
    family = np.array([FAMILY_OF.get(v, v) for v in lang], object)
    members = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}

    def machines(names: list[str], label: np.ndarray) -> list[Machine]:
        out = []
        for a, b in combinations(names, 2):
            both = (label == a) | (label == b)
            out.append(Machine(a, b, *fit(data[both], label[both] == a)))
        return out
    return Model(members, machines(list(members), family), {f: machines(v, lang) for f, v in members.items()})


def vote(x: np.ndarray, names: list[str], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """The winner of each row's votes, and the least certainty with which it beat another."""
    if len(names) == 1:
        return np.zeros(len(x), int), np.ones(len(x))
    votes = np.zeros((len(x), len(names)))
    sure = np.full((len(x), len(names)), 1.0)
    for m in machines:
        p = 1 / (1 + np.exp(-4.0 * (x @ m.weights + m.offset)))
        for name, own in ((m.first, p), (m.second, 1 - p)):
            i = names.index(name)
            # A part of a vote settles ties by certainty.
            votes[:, i] += (own > 0.5) + own / (2 * len(machines))
            sure[:, i] = np.minimum(sure[:, i], own)
    best = votes.argmax(1)
    return best, sure[np.arange(len(x)), best]


def predict(x: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    names = list(model.families)
    if not names:
        return np.full(len(x), UNDETERMINED, object), np.zeros(len(x))
    best, score = vote(x, names, model.between)
    lang = np.full(len(x), UNDETERMINED, object)
    for i, name in enumerate(names):
        own = np.flatnonzero(best == i)
        if len(own):
            pick, sure = vote(x[own], model.families[name], model.within[name])
            lang[own] = np.array(model.families[name], object)[pick]
            score[own] *= sure
    return lang, score


def _predictions(model):
    def run(batches):
        for batch in batches:
            for piece in chunks(batch, limit=1 << 19, rows=ROWS):
                lang, score = predict(features(piece.column(piece.schema.get_field_index("text"))), model.value)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(i) for i in range(piece.num_columns)), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                    [*piece.schema.names, "lang_pred", "score"])
        pa.default_memory_pool().release_unused()
    return run


def identify(texts: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The language of every whole text: the columns ``keep``, lang_pred and score (0 to 1).

    A null text, or one without a letter, gets ``und`` and score 0, as does every
    text if the model has no language.
    """
    columns = [*dict.fromkeys((*keep, "text"))]
    schema = StructType([*(texts.schema[c] for c in columns), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = texts.select(*columns).mapInArrow(_predictions(texts.sparkSession.sparkContext.broadcast(model)), schema)
    some = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.families))
    return found.select(*keep, F.when(some, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(some, F.least(F.lit(1.0), F.col("score"))).otherwise(0.0).alias("score"))


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents, learned from the labels of three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    return identify(docs, train(docs.where(~F.col("held_out"))), "doc_id", "held_out")

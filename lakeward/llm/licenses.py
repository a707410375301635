"""Finding licence texts by their rare words.

Templates are short wordings of licences. An index holds, for each template,
its rarest word in the corpus and where it stands. A text is looked up by these
words only; where one occurs, the template's other words must stand at their
relative positions. A template may need key phrases that must be there word for
word, while other words may differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read
from lakeward.llm.words import ALNUM, chunks, word_hashes


class Template(NamedTuple):
    """``key`` is the part of ``words`` that must match word for word; all of them by default."""

    label: str
    words: str
    key: str = ""


# Short names that count wherever they stand.
PHRASES = (Template("gpl", "gnu general public license"), Template("apache", "apache license"),
           Template("cc-by", "cc by"), Template("mit", "mit license"))
# Wordings that tell a licence and its version.
WORDINGS = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("apache-2.0", "apache license 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
    Template("mpl-2.0", "mozilla public license v 2 0", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc0", "cc0 1 0 universal"),
    Template("cc-by-nc", "cc by nc"), Template("cc-by-sa", "cc by sa"), Template("cc-by-nd", "cc by nd"),
    Template("cc-by-nc-sa", "cc by nc sa"), Template("cc-by-nc-nd", "cc by nc nd"),
    Template("cc-by", "creative commons attribution"),
    Template("all-rights-reserved", "all rights reserved"),
)
# Share of a wording's words that must match.
SHARE = 0.8


def hashed(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), ALNUM)[0]


def _document_counts(vocabulary: np.ndarray):
    def run(batches):
        total = np.zeros(len(vocabulary), np.int64)
        rows = 0
        for batch in batches:
            for piece in chunks(batch):
                words, bounds = word_hashes(piece.column(0), ALNUM)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == words)
                row = np.searchsorted(bounds, hit, "right") - 1
                total += np.bincount(np.unique(row * len(vocabulary) + at[hit]) % len(vocabulary), minlength=len(vocabulary))
                rows += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.append(vocabulary.view(np.int64), 0)), pa.array(np.append(total, rows)),
                                          pa.array(np.append(np.zeros(len(vocabulary), bool), True))], ["word", "n", "rows"])
    return run


def rarity(texts: DataFrame, templates: tuple[Template, ...]) -> dict[int, float]:
    """Inverse document frequency of each template word, over all texts."""
    vocabulary = np.unique(np.concatenate([hashed(t.words) for t in templates]))
    counts = texts.select("text").mapInArrow(_document_counts(vocabulary), "word long, n long, rows boolean").groupBy(
        "word", "rows").agg(F.sum("n").alias("n")).collect()
    rows = sum(r["n"] for r in counts if r["rows"])
    return {r["word"] % 2**64: float(np.log((rows + 1) / (r["n"] + 1))) for r in counts if not r["rows"]} or {int(v): 0.0 for v in vocabulary}


class Entry(NamedTuple):
    """A template as the index holds it: its rarest word and the places of the others."""

    label: str
    words: np.ndarray
    anchor: int
    must: np.ndarray
    base: bool


def build_index(idf: dict[int, float]) -> list[Entry]:
    entries = []
    for base, templates in ((True, PHRASES), (False, WORDINGS)):
        for t in templates:
            words, key = hashed(t.words), hashed(t.key or t.words)
            start = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(key)], key))
            must = np.arange(start, start + len(key))
            entries.append(Entry(t.label, words, max(must, key=lambda i: (idf[int(words[i])], -i)), must, base))
    return entries


def places(words: np.ndarray, row_end: np.ndarray, row_start: np.ndarray, entry: Entry, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a template starts, given the places of its anchor word, and the share of its words that match."""
    start = found - entry.anchor
    inside = (start + entry.must[0] >= row_start) & (start + entry.must[-1] < row_end)
    start, low, high = start[inside], row_start[inside], row_end[inside]
    same = np.zeros(len(start))
    exact = np.ones(len(start), bool)
    must = set(entry.must.tolist())
    for i, word in enumerate(entry.words):
        at = start + i
        equal = (at >= low) & (at < high) & (words[np.clip(at, 0, len(words) - 1)] == word)
        same += equal
        if i in must:
            exact &= equal
    share = same / len(entry.words)
    keep = exact & (share >= SHARE)
    return start[keep], share[keep]


def _scan(entries: list[Entry]):
    anchors = np.unique(np.array([e.words[e.anchor] for e in entries], np.uint64))

    def run(batches):
        for batch in batches:
            for piece in chunks(batch):
                words, bounds = word_hashes(piece.column(piece.schema.get_field_index("text")), ALNUM)
                n = piece.num_rows
                hit = np.flatnonzero(np.isin(words, anchors))
                row = np.searchsorted(bounds, hit, "right") - 1
                n_base, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                score, base, labels = np.zeros(n), [set() for _ in range(n)], [set() for _ in range(n)]
                for e in entries:
                    own = words[hit] == e.words[e.anchor]
                    start, share = places(words, bounds[row[own] + 1], bounds[row[own]], e, hit[own])
                    at = np.searchsorted(bounds, start + e.must[0], "right") - 1
                    if e.base:
                        n_base += np.bincount(at, minlength=n)
                        np.minimum.at(first, at, start - bounds[at])
                        np.maximum.at(last, at, start - bounds[at])
                    # A short name alone says less than a whole wording.
                    np.maximum.at(score, at, share * (1 - 0.5 ** len(e.words)))
                    for i in set(at.tolist()):
                        labels[i].add(e.label)
                        if e.base:
                            base[i].add(e.label)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays(
                    [piece.column(piece.schema.get_field_index("doc_id")), pa.array(np.diff(bounds)), pa.array(n_base),
                     pa.array(first, mask=none), pa.array(last, mask=none), pa.array([",".join(sorted(x)) for x in base]),
                     pa.array([",".join(sorted(x)) for x in labels]), pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each whole text names or quotes.

    ``docs`` has doc_id and text. Words are runs of ASCII letters and digits and
    of other characters, whatever their case. Returns doc_id, n_words, n_base
    (places of the short names in ``PHRASES``), first_word and last_word (where
    the first and last of them starts, from 0; null if there is none),
    base_labels, labels (those of ``WORDINGS`` too) and score (0 to 1, higher
    for longer and more exact wordings). A null text has no words.
    """
    entries = build_index(rarity(docs, PHRASES + WORDINGS))
    return docs.select("doc_id", "text").mapInArrow(
        _scan(entries), "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                        "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(read(spark, folder, "documents"))

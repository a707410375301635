"""Splitting Arrow text columns into hashed words with numpy.

A text is handled as its UTF-8 bytes. A 256-entry table says which bytes
separate words and how the others are folded, so every word rule here works
for any language without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash 64-bit integers; another salt gives an independent hash."""
    return _mix(x.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64))


def byte_classes(keep) -> np.ndarray:
    """Folded value of each byte, 0 for separators; ``keep`` says whether a byte belongs to words."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) if keep(b) else 0 for b in range(256)], np.uint8)


# Everything but white space belongs to a word.
SPACED = byte_classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Only ASCII letters, digits and non-ASCII characters belong to a word.
ALNUM = byte_classes(lambda b: b >= 128 or chr(b).isalnum())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES,
           rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text and at most ``rows`` rows each, so that working memory stays bounded."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start, n = 0, batch.num_rows
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        end = min(end, start + rows)
        yield batch.slice(start, min(end, n) - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and the start and end of each word; words never cross rows."""
    folded = classes[data]
    inside = folded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return folded, starts, ends


_LETTER = mix(np.arange(256, dtype=np.uint64), 1)
_STEP = 0x9E3779B97F4A7C15 | 1


def word_hashes(column: pa.Array, classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a string column, and each row's offsets into them."""
    data, offsets = text_bytes(column)
    folded, starts, ends = word_spans(data, offsets, classes)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    longest = int((ends - starts).max())
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(longest + 1, _STEP, np.uint64))
        # Separators weigh nothing, so each sum may run up to the next word's start.
        place = np.zeros(len(data), np.int64)
        place[starts[0]:] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        parts = _LETTER[folded] * powers[np.minimum(place, longest)]
        parts[folded == 0] = 0
        return mix(np.add.reduceat(parts, starts), 2), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            total = (total + words[i:len(words) - size + 1 + i]) * np.uint64(_STEP)
    return mix(total, 3)


def shingle_sets(column: pa.Array, size: int, classes: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a column."""
    hashes, bounds = word_hashes(column, classes)
    for i in range(len(column)):
        yield np.unique(shingle_hashes(hashes[bounds[i]:bounds[i + 1]], size))

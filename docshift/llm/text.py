"""Words, hashes and word shingles of many texts at once, on NumPy arrays.

A batch of texts is one UTF-8 byte array with offsets.  Words are maximal runs
of characters other than space and the control characters tab to carriage
return; all of these separators are single bytes, so word borders, word hashes
and shingle hashes come from a few passes over the bytes instead of a Python
loop over words.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docshift.udf import ship_by_value

ship_by_value(__name__)

CHUNK_BYTES = 1 << 18  # texts worked on at once, to stay in the cache; one longer text makes a chunk of its own

_rng = np.random.default_rng(20240229)
_PLACE = _rng.integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR = np.uint64(0x9E3779B97F4A7C15)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, end, data, offsets)``: row range, its bytes, and each text's borders in them.

    Null texts count as empty.  A chunk ends before the text that would take it over ``limit``.
    """
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offs, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offs, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the words' borders by text (one entry more than texts)."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    letters = data[np.repeat(starts, lengths) + place].astype(np.uint64) + np.uint64(1)
    weight = _PLACE[place & 0xFFFF]
    if lengths.max() > 0xFFFF:
        weight = weight + (place >> 16).astype(np.uint64) * _FAR * np.uint64(2)
    return mix(np.add.reduceat(letters * weight, at) + lengths.astype(np.uint64) * _FAR)


def window_hashes(words: np.ndarray, borders: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in each text, and their borders by text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _STEP[i]
    counts = np.maximum(np.diff(borders) - size + 1, 0)
    limits = np.concatenate([[0], np.cumsum(counts)])
    pick = np.arange(int(limits[-1])) - np.repeat(limits[:-1] - borders[:-1], counts)
    return mix(total[pick]), limits


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``size``-word shingles, after lower-casing A-Z.

    A text with fewer words has its whole word sequence as the one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, borders = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    runs, limits = window_hashes(words, borders, size)
    for i in range(len(offsets) - 1):
        if limits[i + 1] > limits[i]:
            yield distinct(runs[limits[i] : limits[i + 1]])
        elif borders[i + 1] > borders[i]:
            own = words[borders[i] : borders[i + 1]]
            yield mix((own * _STEP[: len(own)]).sum(keepdims=True) + np.array([len(own)], np.uint64) * _FAR)
        else:
            yield np.zeros(0, np.uint64)

"""Words, word hashes and shingles of whole Arrow batches of text.

Everything is computed on the batch's UTF-8 bytes with numpy, so no Python
loop runs per word.  A null text counts as an empty one and has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to words; the tables are indexed by lower-cased byte.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, INVERSE)):
            table = np.full(n + 1, np.uint64(base))
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """Words of a batch: byte offsets into ``data``, hashes, and each text's first word."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string array and the offsets of its texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span ``data[start:end]``, equal for equal bytes."""
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def gather_runs(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start:start + length]`` in order."""
    ends = np.cumsum(length)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(start - (ends - length), length)]


def read_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Cut texts into maximal runs of ``word_bytes`` after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1])))) if len(data) else offsets[:0]
    end = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1 if len(data) else offsets[:0]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hash(data, start, end))


def sequence_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values; one result per start."""
    total = np.full(max(len(hashes) - n + 1, 0), np.uint64(n))
    for j in range(n):
        total = total * np.uint64(BASE) + hashes[j : j + len(total)]
    return mix(total)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    runs = sequence_hash(words.hash, n)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        sets.append(np.unique(runs[a : b - n + 1]) if b - a >= n else
                    sequence_hash(words.hash[a:b], b - a) if b > a else runs[:0])
    return sets


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size) - size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def list_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES // 4) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the lists of a slice hold about ``most`` values, or one longer list."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def join_spans(ids: pa.Array, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The bytes that each list of ids stands for, where an id means ``data[start:start + length]``.

    Ids that are null or out of range stand for nothing; a null list counts as an empty one.
    """
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(ids.flatten(), -1).to_numpy(zero_copy_only=False)
    # Unknown ids take the entry behind the last, which is empty.
    flat = np.where((flat >= 0) & (flat < len(length)), flat, len(length))
    start, size = np.append(start, 0), np.append(length, 0)[flat]
    ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(gather_runs(data, start[flat], size))])


def join_texts(ids: pa.Array, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """``join_spans`` as text; bytes that are not UTF-8 become U+FFFD, and a null list gives null."""
    raw = join_spans(ids, data, start, length)
    try:
        texts = raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.large_string())
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.large_string()), texts)

"""Words and word hashes of whole Arrow batches at once, without a Python loop over documents or words.

A word is a longest run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Hashes treat A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 50_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for texts of up to ``size`` bytes together."""
    forward = np.full(size + 1, _STEP, dtype=np.uint64)
    backward = np.full(size + 1, pow(_STEP, -1, 1 << 64), dtype=np.uint64)
    forward[0] = backward[0] = 1
    return np.cumprod(forward, dtype=np.uint64), np.cumprod(backward, dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of at most ``most`` bytes of text, so that memory does not follow the batch size.

    Yields the slice, the bytes of its texts one after another, and the offsets of the texts. A null text is empty; a
    text longer than the limit comes alone and whole.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
            last = min(max(last, first + 1), len(texts), first + SLICE_ROWS)
            begin, end = int(offsets[first]), int(offsets[last])
            yield batch.slice(first, last - first), data[begin:end], offsets[first:last + 1] - begin
            first = last


@dataclass
class Words:
    """Words in text order: the text each belongs to, where it starts and ends, and how many each text has."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_doc: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    begins = inside & ~before
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text starts a word even if the text before it ends in one
    ends = before & ~inside
    inner = offsets[1:-1]
    ends[inner] = before[inner]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    doc = np.searchsorted(offsets[1:], start, side="right")
    return Words(doc, start, end, np.bincount(doc, minlength=len(offsets) - 1))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, read off running sums over the whole slice."""
    forward, backward = _powers(SLICE_BYTES) if len(data) <= SLICE_BYTES else _powers.__wrapped__(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * forward[:len(data)], out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * backward[words.start])


def shingle_hashes(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text, sorted by text and hash: (text, hash, times it occurs).

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    total = len(hashes)
    first = np.cumsum(words.per_doc) - words.per_doc
    place = np.arange(total) - first[words.doc]
    left = words.per_doc[words.doc] - place
    keep = (left >= width) | (place == 0)
    at = np.flatnonzero(keep)
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        there = left[at] > k
        value[there] = mixed(value[there] + hashes[at[there] + k] + np.uint64(k + 1))
    doc = words.doc[at]
    order = np.argsort(value)
    order = order[np.argsort(doc[order].astype(np.uint16), kind="stable")]
    doc, value = doc[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return doc[first], value[first], np.diff(first, append=len(value))

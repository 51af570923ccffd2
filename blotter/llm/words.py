"""Words of Arrow text columns as NumPy arrays.

A batch of texts is one byte buffer with offsets, so splitting and hashing
words works on the whole buffer at once. Batches are cut into slices of a few
megabytes first, which bounds a task's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of some texts: byte ranges in `data`; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about `limit` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Runs of bytes that are not separators; no word crosses a text's end."""
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are ascending and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        lengths = ends[at:end] - starts[at:end]
        heads = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        values = _BYTE_VALUES[data[within + np.repeat(starts[at:end], lengths)]]
        out[at:end] = np.add.reduceat(values * powers(int(lengths.max()))[within], heads)
        at = end
    return mix(out)


def shingle_hashes(hashes: np.ndarray, n: int, base: int = _BASE) -> np.ndarray:
    """A hash of every n consecutive word hashes, those across two texts included; another base gives another."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count, factors = len(hashes) - n + 1, powers(n, base)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out += hashes[k:k + count] * factors[k]
    return mix(out)


def shingle_starts(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of `count` shingles lie within one text."""
    whole = np.ones(count + n, bool)
    for k in range(1, n):
        ends = first[1:] - k
        whole[ends[(ends >= 0) & (ends < count)]] = False
    return whole[:count]


def distinct_words(words: Words) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and for every word the index of its distinct form."""
    coded = pa.array(hash_ranges(words.data, words.starts, words.ends)).dictionary_encode()
    which, at = np.asarray(coded.indices), np.zeros(len(coded.dictionary), np.int64)
    at[which] = np.arange(len(which))  # any place of a word will do
    data = words.data.tobytes()
    return [data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())], which


def gather_lists(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists number which[0], which[1], ... of a flat list column, joined, and each one's length."""
    lengths = np.diff(bounds)[which]
    heads = np.cumsum(lengths) - lengths
    index = np.arange(int(lengths.sum())) + np.repeat(bounds[:-1][which] - heads, lengths)
    return values[index], lengths

"""Words of many texts at once, as NumPy arrays of 64-bit fingerprints.

A word is a run of bytes other than the space and the control characters tab to carriage return.
All functions take the texts of one Arrow batch as UTF-8 and never build Python strings per word,
so a task reads tens of megabytes a second and holds about eight bytes per word.

Fingerprints of words and windows have 64 bits: two different windows of one text agree by chance
about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 19

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(_INVERSE, _CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of an array's 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each span data[start:end]; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + _CHUNK - 1, side="right"))
        if j <= i:
            out[i] = _long_hash(data[first : ends[i]])
            i += 1
            continue
        part = data[first : ends[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= _UP[: len(part)]
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(part, out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mix(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    """The same fingerprint for a span longer than one chunk, chunk by chunk."""
    total = 0
    for at in range(0, len(data), _CHUNK):
        part = (data[at : at + _CHUNK].astype(np.uint64) + np.uint64(1)) * _UP[: len(data) - at]
        total += int(part.sum(dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
    return np.uint64(total % (1 << 64))


@dataclass
class Words:
    """Words of a batch of texts.

    data: all bytes; text i is data[bounds[i]:bounds[i + 1]].
    starts, ends: byte span of each word; hashes: its fingerprint.
    first: words of text i are first[i]:first[i + 1].
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the k words from each position, whether these lie in one text)."""
        n = len(self.hashes)
        if n < k:
            return np.empty(0, np.uint64), np.empty(0, bool)
        out = np.zeros(n - k + 1, dtype=np.uint64)
        for i in range(k):
            out *= np.uint64(_BASE)
            out += self.hashes[i : n - k + 1 + i]
        inside = np.ones(n + 1, dtype=bool)
        for back in range(1, k):
            cut = self.first[1:] - back
            inside[cut[cut >= self.first[:-1]]] = False
        return mix(out), inside[: n - k + 1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, bounds) of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    if held is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(held, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = ~_BLANK[data]
    begins, stops = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    stops[:-1] &= ~filled[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = filled[edges]
    stops[edges[1:] - 1] = filled[edges[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def word_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of words of every text."""
    data, bounds = text_bytes(column)
    return np.diff(np.searchsorted(_word_spans(data, bounds)[0], bounds))


def words_of(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and fingerprint the words of every text; lower: A to Z count as a to z."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    starts, ends = _word_spans(data, bounds)
    return Words(data, bounds, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
              most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that a task's memory is bounded by
    that and its longest text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes (or words) lie between each two bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def rolling_hashes(data: np.ndarray, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
    """Fingerprints of the spans from ``starts``, which may overlap; data has at most 512 KB."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * _DOWN[starts])

"""Benchmark passages in training documents, found in spite of replaced words.

Spaced seeds: a mask such as 11101011 takes the words under its ones and ignores the others.  Both
masks used here together fit every stretch of 13 words with at most two replaced ones, wherever
these lie.  Items shorter than that have masks of their own length.  Documents and benchmark items meet on equal mask hashes, and the words around each hit
are then compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.words import in_slices, mix, words_of
from indicia.session import load

MASKS = ("11101011", "110100111")
_WINDOW = 13
_FILTER_BITS = 22


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask's ones, for the mask laid at each word."""
    out = np.zeros(max(0, len(words) - len(mask) + 1), dtype=np.uint64)
    for at, taken in enumerate(mask):
        if taken == "1":
            out *= np.uint64(0x9E3779B97F4A7C15)
            out += words[at : at + len(out)]
    return mix(out + np.uint64(len(mask)))


def masks_for(length: int, agree: float) -> tuple[str, ...]:
    """Masks that find an item of ``length`` words wherever its replaced words lie.

    A short item is cut into three parts more than it may have replaced words.  Each mask leaves out as
    many parts as there may be such words, so one of the masks avoids them all.
    """
    if length >= _WINDOW:
        return MASKS
    replaced = length - math.ceil(agree * length)
    parts = np.array_split(np.arange(length), min(length, replaced + 3))
    masks = set()
    for left_out in combinations(parts, replaced):
        gone = {int(i) for part in left_out for i in part}
        masks.add("".join("0" if i in gone else "1" for i in range(length)).strip("0"))
    return tuple(sorted(masks))


class _Items:
    """A block of benchmark items: their words, and an index from seed hash to word position."""

    def __init__(self, ids: list[int | None], words: list[np.ndarray], agree: float):
        self.ids = pa.array(ids, pa.int64())
        self.words = np.concatenate(words)
        self.first = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        self.seeds = []
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        owner = np.repeat(np.arange(len(ids)), np.diff(self.first))
        lengths = np.minimum(np.diff(self.first), _WINDOW)
        users = {}
        for length in np.unique(lengths):
            for mask in masks_for(int(length), agree):
                users.setdefault(mask, []).append(length)
        self.masks = tuple(users)
        for mask in self.masks:
            hashes = seed_hashes(self.words, mask)
            at = np.flatnonzero((owner[: len(hashes)] == owner[len(mask) - 1 :][: len(hashes)])
                                & np.isin(lengths, users[mask])[owner[: len(hashes)]])
            order = np.argsort(hashes[at], kind="stable")
            self.seeds.append((hashes[at][order], at[order]))
            self.maybe[hashes[at] >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position in the documents, position in the items) of every equal seed."""
        found = []
        for mask, (sorted_hashes, positions) in zip(self.masks, self.seeds):
            hashes = seed_hashes(words, mask)
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            left = np.searchsorted(sorted_hashes, hashes[at], side="left")
            n = np.searchsorted(sorted_hashes, hashes[at], side="right") - left
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append((np.repeat(at, n), positions[np.repeat(left, n) + within]))
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _overlaps(words: np.ndarray, first: np.ndarray, items: _Items, agree: float) -> list[tuple]:
    """(text, item, start, end, equal words) of each alignment that holds a window alike enough."""
    at, spot = items.hits(words)
    text = np.searchsorted(first, at, side="right") - 1
    item = np.searchsorted(items.first, spot, side="right") - 1
    begin = at - (spot - items.first[item])  # where the item's first word would lie
    lined = np.unique(np.stack([text, item, begin]), axis=1)
    found = []
    for text, item, begin in lined.T:
        length = items.first[item + 1] - items.first[item]
        a, b = max(begin, first[text]), min(begin + length, first[text + 1])
        shift = items.first[item] - begin
        equal = np.zeros(length + 1, dtype=np.int64)
        equal[a - begin + 1 : b - begin + 1] = words[a:b] == items.words[a + shift : b + shift]
        total = np.cumsum(equal)
        window = min(_WINDOW, length)
        alike = np.flatnonzero(total[window:] - total[:-window] >= math.ceil(agree * window))
        if len(alike):
            start, end = max(a, begin + alike[0]), min(b, begin + alike[-1] + window)
            found.append((text, item, start - first[text], end - first[text], total[end - begin] - total[start - begin]))
    return found


_FOUND = "doc_id long, item_id long, start_word long, end_word long, n_equal long"


def contaminated(documents: DataFrame, benchmark: DataFrame, agree: float = 0.8,
                 block_words: int = 2_000_000) -> DataFrame:
    """(doc_id, item_id, start_word, end_word, n_equal): benchmark passages inside documents.

    A passage counts where, for some alignment of item and document, at least ``agree`` of 13 words
    in a row are equal (of all words, for an item shorter than that).  Words are parted by white
    space, and A-Z equal a-z.  One row per document and item, with the longest such stretch (ties:
    the first).  Null and empty texts match nothing.  Equal items are all reported.

    Items are held in memory in blocks of about ``block_words`` words; a larger benchmark takes one
    pass over the documents per block, so what a task holds doesn't grow with it.
    """
    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            w = words_of(batch.column("text"), lower=True)
            listed = pa.ListArray.from_arrays(w.first.astype(np.int32), w.hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), listed], ["item_id", "words"])

    items = (benchmark.select("item_id", "text").mapInArrow(item_words, "item_id long, words array<long>")
             .filter(F.size("words") > 0))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = math.ceil(total / block_words)
    found = documents.sparkSession.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.unionByName(_search(documents, rows, agree))
    longest = F.max_by(F.struct("start_word", "end_word", "n_equal"),
                       F.struct(F.col("end_word") - F.col("start_word"), -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(longest.alias("best")).select("doc_id", "item_id", "best.*")


def _search(documents: DataFrame, rows: list, agree: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(
        ([row["item_id"] for row in rows], [np.array(row["words"], dtype=np.int64) for row in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words = shared.value
        items = _Items(ids, [w.view(np.uint64) for w in words], agree)
        for batch in in_slices(batches):
            w = words_of(batch.column("text"), lower=True)
            found = np.array(_overlaps(w.hashes, w.first, items, agree), dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found[:, 0])), items.ids.take(pa.array(found[:, 1])),
                 *(pa.array(found[:, i]) for i in (2, 3, 4))],
                ["doc_id", "item_id", "start_word", "end_word", "n_equal"])

    return documents.select("doc_id", "text").mapInArrow(search, _FOUND)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return contaminated(load(spark, source_dir, "documents"), load(spark, source_dir, "benchmark"))

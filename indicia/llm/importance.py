"""Documents drawn so that their words resemble a target collection.

Every run of 1 to ``longest`` words is a feature and falls into one of a fixed number of buckets.  A
bucket that is commoner in the target than in the corpus gains, one that is rarer loses, and a
document's weight is the sum over its features.  Weights plus Gumbel noise, sorted, give a sample
without replacement in which a document's chance follows its weight.

A corpus repeats many lines: licences, menus, signatures.  A newline parts words, so texts are cut
there, and the features of each distinct line are counted once and multiplied by how often the line
occurs.  Runs of words that cross a newline belong to no line and are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.words import in_slices, text_bytes
from indicia.operators.sequence import with_position
from indicia.session import checkpoint_root, load

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def span_crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, one byte of all spans at a time."""
    order = np.argsort(-lengths, kind="stable")
    at, crc = starts[order], np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    alive = len(starts) - np.searchsorted(np.sort(lengths), np.arange(1, lengths.max(initial=0) + 1), side="left")
    for i, n in enumerate(alive.tolist()):
        crc[:n] = _CRC[(crc[:n] ^ data[at[:n] + i]) & 0xFF] ^ (crc[:n] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


@dataclass
class Features:
    """Features of a batch of texts, by text: bucket, text, and whether a newline lies inside."""

    bucket: np.ndarray
    text: np.ndarray
    crosses: np.ndarray
    n_words: np.ndarray


def features(column: pa.Array, longest: int, buckets: int) -> Features:
    """The features of every text; a null has none."""
    raw, bounds = text_bytes(column)
    lower = _LOWER[raw]
    inside = _IN_WORD[lower]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # Each word keeps its bytes and gets one space in front, so that a run of words is one span.
    number = np.cumsum(begins)[inside]
    joined = np.full(int(inside.sum()) + len(starts), 0x20, dtype=np.uint8)
    joined[np.arange(len(number)) + number] = lower[inside]
    lengths = np.bincount(number - 1, minlength=len(starts)) if len(starts) else np.empty(0, np.int64)
    first = np.cumsum(lengths + 1) - lengths
    text = np.searchsorted(bounds, starts, side="right") - 1
    line = np.searchsorted(np.flatnonzero(raw == 0x0A), starts)
    found = []
    for n in range(1, longest + 1):
        a, b = np.arange(max(0, len(starts) - n + 1)), np.arange(n - 1, len(starts))
        same = text[a] == text[b]
        a, b = a[same], b[same]
        crc = span_crc32(joined, first[a], first[b] + lengths[b] - first[a])
        found.append((crc % np.uint32(buckets), text[a], line[a] != line[b]))
    return Features(*(np.concatenate([x[i] for x in found]) for i in range(3)),
                    np.bincount(text, minlength=len(bounds) - 1))


def _bucket_counts(rows: DataFrame, longest: int, buckets: int, crossing: bool) -> DataFrame:
    """(bucket, n) per task: features of ``rows`` (text, times), each row counted ``times`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in in_slices(batches):
            f = features(batch.column("text"), longest, buckets)
            times = batch.column("times").to_numpy()[f.text]
            if crossing:
                times = times * f.crosses
            np.add.at(total, f.bucket, times)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return rows.select("text", "times").mapInArrow(count, "bucket long, n long")


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of ``texts`` (text) fall into each bucket; at most ``buckets`` numbers reach
    the driver."""
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("text")).filter("text != ''")
             .groupBy("text").agg(F.count(F.lit(1)).alias("times")))
    counted = _bucket_counts(lines, longest, buckets, crossing=False)
    if longest > 1:
        whole = texts.select("text", F.lit(1).cast("long").alias("times"))
        counted = counted.union(_bucket_counts(whole, longest, buckets, crossing=True))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    corpus, target, size = corpus.astype(float), target.astype(float), len(corpus)
    ratio = ((target + 1) * (corpus.sum() + size)) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            f = features(batch.column("text"), longest, len(gains))
            weight = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(weight, f.text, gains[f.bucket])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(f.text, minlength=batch.num_rows)),
                 pa.array(f.n_words), pa.array(weight)], ["doc_id", "n_features", "n_words", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        weigh, "doc_id long, n_features long, n_words long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that follows from the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents`` (doc_id, text).

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred (rounded down) are
    drawn: those with the highest scores, ties to the smaller doc_id.  rank numbers them from 1; it is
    null for all others.  Words are runs of letters, digits and non-ASCII characters, and A-Z equal
    a-z.  A null or empty text has no features and weight 0.  Without a target text (``target``: text)
    weights only say how rare a document's words are.  Rows that share a doc_id share their noise.
    """
    checkpoint_root(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = (_weights(documents, gains, longest)
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint())
    columns = ("doc_id", "n_features", "weight", "score")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    placed = with_position(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select(*columns, rank.alias("rank")).union(
        scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return resample(load(spark, source_dir, "documents"), load(spark, source_dir, "benchmark"))

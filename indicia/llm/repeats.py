"""Removal of every long passage that the corpus holds earlier.

A passage is any string of 100 bytes.  The corpus is too large for one index, so equal passages are
first brought together.  Each passage is filed under its anchor, the least hashed 24-byte string in it.
Neighbouring passages with one anchor form a segment, usually about forty of them.  Then:

1. An anchor that occurs once has no repeats.  Most do, and their segments are done.
2. A segment equal to an earlier one as a whole is a repeat as a whole.
3. The segments left are those where repeated text begins, ends or was edited.  They are gathered by
   anchor and indexed (see ``run_index``), and the matching statistics tell which of their passages
   start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.run_index import RunIndex
from indicia.llm.words import in_slices, mix, rolling_hashes, text_bytes
from indicia.session import checkpoint_root, load, work_dir

LENGTH = 100
_GRAM = 24
_PART = 1 << 18
_PLACE_BITS = 20
_INDEX_SEGMENTS = 8_000
_CROWD = 20_000


def _part_segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first passage, last passage, anchor, fingerprint) of the segments of short texts."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    grams = rolling_hashes(data, np.arange(len(data) - _GRAM + 1), _GRAM)
    # The lower bits hold the place, so that of equal grams the first is taken.
    least = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - _GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    inside = np.ones(len(least) + 1, dtype=bool)
    inside[-1] = False
    for cut in bounds[1:-1]:
        inside[max(0, cut - LENGTH + 1) : cut] = False
    inside = inside[: len(least) + 1]
    change = np.append(least[1:] != least[:-1], True)
    first = np.flatnonzero(inside[:-1] & np.append(True, change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[:-1] & (change | ~inside[1:]))
    place = (least[first] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return first, last, grams[place], rolling_hashes(data, first, last - first + LENGTH)


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, stop, anchor, fingerprint): the passages start..stop - 1 of each text share an anchor.

    Texts are taken together up to 256 KB; a longer one is cut, with its parts overlapping so that each
    passage lies in one of them.
    """
    found = []
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + _PART, side="right")) - 1)
        for at in range(bounds[i], max(bounds[i] + 1, bounds[j] - LENGTH + 1), _PART):
            end = min(bounds[j], at + _PART + LENGTH - 1)
            own = bounds[i : j + 1] - at if j > i + 1 else np.array([0, end - at])
            first, last, anchor, whole = _part_segments(data[at:end], own)
            text = i + np.searchsorted(own, first, side="right") - 1 if j > i + 1 else np.full(len(first), i)
            found.append((text, first + at - bounds[text], last + at + 1 - bounds[text], anchor, whole))
        i = j
    return tuple(np.concatenate(x) for x in zip(*found))


_SEGMENT = "anchor long, whole long, doc_id long, start int, stop int, again boolean"


def _all_segments(documents: DataFrame) -> DataFrame:
    """again: the same text holds an equal segment earlier."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            text, start, stop, anchor, whole = segments(*text_bytes(batch.column("text")))
            again = np.ones(len(text), dtype=bool)
            again[np.unique(whole ^ mix(text.astype(np.uint64)), return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                 batch.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(stop.astype(np.int32)), pa.array(again)],
                ["anchor", "whole", "doc_id", "start", "stop", "again"])

    return documents.select("doc_id", "text").mapInArrow(cut, _SEGMENT)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each open segment."""
    for batch in in_slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        held = batch.column("open")
        each = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy(zero_copy_only=False))
        parts = held.flatten()
        start, stop = parts.field("start").to_numpy(), parts.field("stop").to_numpy()
        text = [data[a:b].tobytes() for a, b in zip(bounds[each] + start, bounds[each] + stop + LENGTH - 1)]
        yield pa.RecordBatch.from_arrays(
            [parts.field("anchor"), batch.column("doc_id").take(pa.array(each)), parts.field("start"),
             pa.array(text, pa.binary())], ["anchor", "doc_id", "start", "slice"])


def _index(table: pa.Table) -> pa.Table:
    """The passages of a group of segments that start earlier in it, as runs start..stop - 1."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    pieces = table.column("slice").to_pylist()
    lengths = np.array([len(x) for x in pieces])
    seen = RunIndex(np.frombuffer(b"".join(pieces), dtype=np.uint8), lengths).seen_earlier(LENGTH)
    edge = np.diff(seen.astype(np.int8), prepend=0, append=0)
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # a piece's last 99 bytes part the runs
    piece = np.searchsorted(np.cumsum(lengths), a, side="right")
    shift = table.column("start").to_numpy()[piece] - (np.cumsum(lengths) - lengths)[piece]
    return pa.table({"doc_id": table.column("doc_id").take(pa.array(piece)),
                     "start": pa.array((a + shift).astype(np.int32)), "stop": pa.array((b + shift).astype(np.int32))})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of all passages of the given slices."""
    for batch in in_slices(batches, "slice"):
        for doc, start, text in zip(*(batch.column(x) for x in ("doc_id", "start", "slice"))):
            data = np.frombuffer(text.as_py(), dtype=np.uint8)
            hashes = rolling_hashes(data, np.arange(len(data) - LENGTH + 1), LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array([doc.as_py()] * len(hashes), pa.int64()),
                 pa.array(np.arange(start.as_py(), start.as_py() + len(hashes), dtype=np.int32))],
                ["passage", "doc_id", "start"])


_RUN = "doc_id long, start int, stop int"


def repeated_passages(documents: DataFrame, crowd: int = _CROWD) -> DataFrame:
    """(doc_id, start, stop): the passages at bytes start..stop - 1 of a text also start earlier.

    Earlier is a smaller doc_id, or the same document and a smaller place.  An anchor with more than
    ``crowd`` different segments (a passage that a large part of the corpus quotes) is not gathered in
    one index: its passages are compared by their fingerprints, spread over all tasks.
    """
    cut = _all_segments(documents)
    repeated = (cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"),
                                          F.max("whole").alias("b"))
                .filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "segments")
    cut.join(repeated, "anchor").write.parquet(folder)
    shared = spark.read.parquet(folder)
    first = shared.groupBy("whole").agg(F.min("doc_id").alias("first"))
    told = shared.join(first, "whole").withColumn("known", F.col("again") | (F.col("doc_id") != F.col("first")))

    left = told.filter("mixed and not known").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "stop")).alias("open"))
    slices = (documents.select("doc_id", "text").join(left, "doc_id")
              .mapInArrow(_slices, "anchor long, doc_id long, start int, slice binary").checkpoint())
    sizes = slices.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    usual, crowded = (slices.join(sizes.filter(F.col("n") > 1).filter(part), "anchor")
                      for part in (F.col("n") <= crowd, F.col("n") > crowd))
    groups = max(1, slices.count() // _INDEX_SEGMENTS)
    indexed = (usual.select("doc_id", "start", "slice", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
               .groupBy("group").applyInArrow(_index, _RUN))
    passages = crowded.select("doc_id", "start", "slice").mapInArrow(_passages, "passage long, doc_id long, start int")
    earliest = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    later = (passages.join(earliest, "passage").filter(F.struct("doc_id", "start") != F.col("earliest"))
             .select("doc_id", "start", (F.col("start") + 1).alias("stop")))
    return told.filter("known").select("doc_id", "start", "stop").union(indexed).union(later)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated passages out of each text."""
    for batch in in_slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        rows = []
        for i, runs in enumerate(batch.column("runs")):
            text = data[bounds[i] : bounds[i + 1]]
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            if runs.is_valid:
                np.add.at(edges, runs.values.field("start").to_numpy(), 1)
                np.add.at(edges, runs.values.field("stop").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without what the corpus holds earlier.

    Every byte of a 100-byte string that also starts earlier goes; strings may overlap, are judged on
    the input, and never reach across texts.  kept: the other bytes, put together; a character that a
    boundary splits loses a part.  n_spans: removed stretches.  A null text counts as empty.  doc_id
    must be unique and not null.
    """
    checkpoint_root(documents.sparkSession)
    runs = repeated_passages(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    return documents.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as a digest."""
    return without_repeats(load(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

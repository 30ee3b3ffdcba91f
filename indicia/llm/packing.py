"""Documents as rows of token ids of one fixed length, packed so that little is left empty.

Best fit decreasing: the longest pieces go first, each into the fullest row that still has room for
it.  A segment tree over the free lengths finds that row in a number of steps that depends on the
row length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from indicia.llm.tokens import encoder_for, read_vocabulary
from indicia.llm.words import in_slices
from indicia.session import load

PACKED = ("ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_starts array<long>")


class _FreeRows:
    """Rows by their free length; node i of the tree counts the rows below it."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, free: int, row: int) -> None:
        self._rows.setdefault(free, []).append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free, row) of the fullest row with room for ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not self._count[node]:
                node += 1
        free = node - self._leaves
        self._change(free, -1)
        return free, self._rows[free].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Rows of ``size``, each a list of the pieces in it; no piece may be longer than a row."""
    rows: list[list[int]] = []
    free_rows = _FreeRows(size)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free, row = free_rows.take(length) or (size, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > length:
            free_rows.add(free - length, row)
    return rows


def _pack(ids: np.ndarray, first: np.ndarray, docs: pa.Array, size: int, padding: int) -> pa.RecordBatch:
    """Pack the documents ids[first[i]:first[i + 1]]; those longer than a row are cut into rows."""
    lengths = np.diff(first)
    parts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), parts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
    length = np.minimum(size, lengths[owner] - start)
    rows = best_fit_decreasing(length, size)

    order = np.concatenate([np.array(r) for r in rows])
    n = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), n)
    total = np.cumsum(length[order]) - length[order]
    begin = total - total[np.cumsum(n) - n][row]  # of each piece within its row
    matrix = np.full((len(rows), size), padding, dtype="<u2" if padding < 1 << 16 else "<u4")
    within = np.arange(len(ids)) - np.repeat(total, length[order])
    matrix.reshape(-1)[np.repeat(row * size + begin, length[order]) + within] = ids[
        np.repeat(first[owner[order]] + start[order], length[order]) + within]

    filled = np.bincount(row, weights=length[order], minlength=len(rows)).astype(np.int32)
    last = np.cumsum(n) - 1
    ends = np.insert(begin, last + 1, filled)
    bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
    listed = lambda at, values, kind: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))
    padded = filled < size
    resets = np.insert(begin, last[padded] + 1, filled[padded])
    more = bounds + np.concatenate([[0], np.cumsum(padded)])
    return pa.RecordBatch.from_arrays(
        [pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array(filled),
         listed(bounds + np.arange(len(bounds)), ends, pa.int32()), listed(more, resets, pa.int32()),
         pa.ListArray.from_arrays(pa.array(bounds), docs.take(pa.array(owner[order]))),
         listed(bounds, start[order], pa.int64())],
        ["ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"])


def pack_documents(documents: DataFrame, vocabulary: bytes, row_tokens: int = 2048,
                   group_tokens: int = 4_000_000) -> DataFrame:
    """Rows of ``row_tokens`` ids that hold every token of every document once.

    ids: little-endian unsigned integers, 16 bits each (32 where the vocabulary needs it), filled up
    with the end-of-text id.  cu_seqlens: where each piece starts, and the end of the last.
    position_resets: where position ids start at 0 again, the filling included.  doc_ids, doc_starts:
    each piece's document and its first token's place in it.

    Every document ends with one end-of-text id, so an empty or null text is a piece of one token.
    A document longer than a row is cut into pieces; nothing is lost.  Documents are packed in groups
    of about ``group_tokens`` tokens, which bounds a task's memory; only a group's last rows stay
    partly empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        parts, sizes, docs = [], [], []

        def packed() -> pa.RecordBatch:
            first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            out = _pack(np.concatenate(parts), first, pa.concat_arrays(docs), row_tokens, encoder.end_of_text)
            for gathered in (parts, sizes, docs):
                gathered.clear()
            return out

        for batch in in_slices(batches):
            ids, first = encoder.encode(batch.column("text"))
            parts.append(np.insert(ids, first[1:], encoder.end_of_text))
            sizes.append(np.diff(first) + 1)
            docs.append(batch.column("doc_id"))
            if sum(map(len, parts)) >= group_tokens:
                yield packed()
        if parts:
            yield packed()

    return documents.select("doc_id", "text").mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(load(spark, source_dir, "documents"), read_vocabulary())

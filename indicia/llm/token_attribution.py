"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section on its own would count differently, since tokens may reach across a boundary.
Here the byte spans of the document's tokens are laid against the sections.  A token that crosses
boundaries counts for the section that holds most of its bytes, and for the first of several that
hold equally many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.tokens import encoder_for, read_vocabulary
from indicia.llm.words import in_slices, text_bytes
from indicia.session import load

_COUNTS = "doc_id long, section string, n_bytes long, n_tokens long, n_crossing long"


def attribute(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(section, crossing) of each token start:end; section i is cuts[i]:cuts[i + 1], none left out."""
    low = np.searchsorted(cuts, starts, side="right") - 1
    high = np.searchsorted(cuts, ends, side="left") - 1
    section, crossing = low.copy(), high > low
    for i in np.flatnonzero(crossing):
        inner = np.clip(cuts[low[i] : high[i] + 2], starts[i], ends[i])
        section[i] += int(np.argmax(np.diff(inner)))
    return section, crossing


def count_tokens(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, section, n_bytes, n_tokens, n_crossing) for documents (doc_id, text, sections).

    sections: array of (name, length), in order; each begins where the one before ends, the first at 0,
    and lengths are counted in code points.  A section ends with the text at the latest; a negative length
    counts as 0, a null one as all that is left.  Text after the last section counts as a section named null.  Each token of a document counts
    once, so the sections' counts add up to the document's.  n_crossing: those of the section's tokens
    that also reach into another.  A null text is empty, and so are its sections; null sections are
    none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in in_slices(batches):
            ids, _ = encoder.encode(batch.column("text"))
            token_ends = np.cumsum(encoder.lengths[ids])
            data, bounds = text_bytes(batch.column("text"))
            chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            first_char = np.searchsorted(chars, bounds)
            docs, names, cuts = [], [], [0]
            for i, sections in enumerate(batch.column("sections").to_pylist()):
                at, last = first_char[i], first_char[i + 1]
                for section in sections or ():
                    at = last if section["length"] is None else min(last, at + max(0, section["length"]))
                    docs.append(i)
                    names.append(section["name"])
                    cuts.append(int(chars[at]))
                if at < last:
                    docs.append(i)
                    names.append(None)
                    cuts.append(int(chars[last]))
            cuts = np.array(cuts)
            section, crossing = attribute(token_ends - encoder.lengths[ids], token_ends, cuts)
            counts = (np.diff(cuts), np.bincount(section, minlength=len(docs)),
                      np.bincount(section[crossing], minlength=len(docs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(docs, pa.int64())), pa.array(names, pa.string()),
                 *(pa.array(x[: len(docs)], pa.int64()) for x in counts)],
                ["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    return documents.select("doc_id", "text", "sections").mapInArrow(count, _COUNTS)


def paragraphs(text: Column) -> Column:
    """Sections of a text: its lines, numbered from 1, each with the line break that ends it."""
    return F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        (i + 1).cast("string").alias("name"), (F.length(line) + 1).cast("long").alias("length")))


def section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens in every paragraph of every document."""
    documents = load(spark, source_dir, "documents").withColumn("sections", paragraphs(F.col("text")))
    return count_tokens(documents, read_vocabulary())

"""Quality rules whose cutoffs are chosen to reject few good documents, with a stated risk.

Each rule scores a document; beyond its cutoff the document is rejected.  Labelled documents decide,
per language, how low the cutoffs may go.  The rules are tightened by turns, in an order that is fixed
beforehand, and each step is tested on all that its cutoffs reject together.  Let k of n good documents
be rejected.  If the true share were above a, seeing k or fewer would have the binomial probability
P(Bin(n, a) <= k) at most.  The first step at which this exceeds d / strata ends the search.  A wrong
step can only pass if the first wrong one does, so there is nothing to correct for the number of steps.
With probability 1 - d or more, no language loses more than ``risk`` of its good documents to the rules
together.  A language with too few labels (under 228 good ones, by default) gets no cutoff, and its
documents pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.words import in_slices, mix, per_text, words_of
from indicia.session import checkpoint_root, load

_WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_SPACES = b" \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """score: higher is worse; cutoffs: from mild to strict."""

    name: str
    score: Column
    cutoffs: tuple[float, ...]


def default_rules() -> tuple[Rule, ...]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        Rule("symbols", F.col("n_symbols") / words, (2.0, 1.0, 0.5, 0.2, 0.1, 0.05, 0.02)),
        Rule("word_length", F.col("word_chars") / words, (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5, 6.0)),
        Rule("capitals", F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
             (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    )


def _repeated(hashes: np.ndarray, inside: np.ndarray, n_words: int) -> np.ndarray:
    """Flags of the words in windows that occur twice or more."""
    at = np.flatnonzero(inside)
    order = np.argsort(hashes[at])
    in_order = hashes[at][order]
    same = in_order[1:] == in_order[:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n_words, dtype=bool)
    for i in range(_WINDOW):
        covered[at[twice] + i] = True
    return covered


def measures(documents: DataFrame) -> DataFrame:
    """doc_id and lang of every document, with counts over its whole text (null: no words).

    word_chars: code points in words.  n_symbols, n_capitals: characters among ``#*$%&|<>`` and A-Z.
    n_dup_lines: lines with a word that equal an earlier line.  n_repeat_words: words in five-word
    windows that the text holds twice or more, the first time included.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            text = batch.column("text")
            w = words_of(text)
            hashes, inside = w.windows(_WINDOW)
            owner = np.repeat(np.arange(len(w.first) - 1, dtype=np.uint64), np.diff(w.first))
            repeated = _repeated(hashes ^ mix(owner[: len(hashes)] + np.uint64(1)), inside, len(w.hashes))
            chars = np.concatenate([[0], np.cumsum(w.ends - w.starts)])[w.first]
            later_bytes = per_text((w.data & 0xC0) == 0x80, w.bounds)
            doubled = []
            for a, b in zip(w.bounds[:-1], w.bounds[1:]):
                lines = [x for x in w.data[a:b].tobytes().split(b"\n") if x.strip(_SPACES)]
                doubled.append(len(lines) - len(set(lines)))
            counts = (np.diff(w.first), np.diff(chars) - later_bytes, per_text(_SYMBOLS[w.data], w.bounds),
                      np.array(doubled), per_text(repeated, w.first), per_text(_CAPITALS[w.data], w.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(x, pa.int64()) for x in counts)],
                ["doc_id", "lang", *MEASURES])

    return documents.select("doc_id", "lang", "text").mapInArrow(
        measure, "doc_id long, lang string, " + ", ".join(f"{x} long" for x in MEASURES))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(Bin(n, p) <= k) for k below the mean n * p, summed from the largest term down; else 1."""
    if k >= n * p:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, math.exp(log_term) * total)


def tightening(rules: tuple[Rule, ...]) -> list[tuple[Rule, float]]:
    """The order in which cutoffs are lowered: every rule's mildest first, then every rule's next."""
    turns = max((len(rule.cutoffs) for rule in rules), default=0)
    return [(rule, rule.cutoffs[turn]) for turn in range(turns) for rule in rules if turn < len(rule.cutoffs)]


def fit_cutoffs(measured: DataFrame, labels: DataFrame, rules: tuple[Rule, ...], strata: tuple[str, ...],
                risk: float = 0.02, doubt: float = 0.05) -> dict[tuple[str, str], float]:
    """(stratum, rule name): cutoff, for those that the labels support.

    labels: (doc_id, quality), 1 for good documents, 0 for bad ones; others count for nothing.  Among the
    steps that pass the test, the mildest that rejects the most bad documents is taken.  The counts that
    come to the driver are one row per stratum, label and step; languages beyond ``strata`` share one.
    """
    steps = tightening(rules)
    rejected_at = F.coalesce(*(F.when(rule.score > cut, i) for i, (rule, cut) in enumerate(steps)), F.lit(len(steps)))
    rows = (measured.join(labels.select("doc_id", "quality").filter("quality in (0, 1)").distinct(), "doc_id")
            .groupBy(stratum(strata).alias("stratum"), "quality", rejected_at.alias("step")).count().collect())
    counts = {}
    for row in rows:
        counts.setdefault(row["stratum"], np.zeros((2, len(steps) + 1), dtype=np.int64))[row["quality"], row["step"]] = row["count"]
    chosen = {}
    for name, (bad, good) in counts.items():
        rejected_bad, rejected_good, most = np.cumsum(bad), np.cumsum(good), 0
        for i in range(len(steps)):
            if binomial_tail(int(rejected_good[i]), int(good.sum()), risk) > doubt / (len(strata) + 1):
                break
            if rejected_bad[i] > most:
                most = rejected_bad[i]
                chosen |= {(name, rule.name): cut for rule, cut in steps[: i + 1]}
    return chosen


def stratum(strata: tuple[str, ...]) -> Column:
    return F.when(F.col("lang").isin(*strata), F.col("lang")).otherwise("other")


def judge(documents: DataFrame, labels: DataFrame, strata: tuple[str, ...] = ("en", "es", "fr", "de"),
          rules: tuple[Rule, ...] | None = None, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """One row per document: its measures, base_failed, failed_rules and kept.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated windows.  Others are
    kept unless a rule's cutoff for their language rejects them.  Without labels only the base holds.
    """
    rules = rules or default_rules()
    checkpoint_root(documents.sparkSession)
    measured = measures(documents).checkpoint()
    cutoffs = fit_cutoffs(measured, labels, rules, strata, risk, doubt)
    failed = [F.when((stratum(strata) == lang) & (rule.score > cutoffs[lang, rule.name]), F.lit(rule.name))
              for rule in rules for lang in (*strata, "other") if (lang, rule.name) in cutoffs]
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", base)
            .withColumn("failed_rules", F.array_compact(F.array(*failed)) if failed
                        else F.array().cast("array<string>"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every document, with cutoffs fitted on the labelled ones."""
    judged = judge(load(spark, source_dir, "documents"), load(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")

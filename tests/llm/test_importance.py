"""Importance resampling against a plain version, over rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from indicia.llm.importance import resample, span_crc32

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, rank string"


def _texts():
    draw = random.Random(2)
    words = ["".join(draw.choices("abCÉ漢9", k=draw.randint(1, 6))) for _ in range(80)]
    line = lambda: " ".join(draw.choices(words, k=draw.randint(0, 12)))
    licence = "All rights reserved, 2024\nNo warranty."
    return [None, "", "\n\n", "-" * 50, "a" * 3000, *["\n".join([line(), licence, line(), line()]) for _ in range(60)],
            *[licence * 12] * 3, "\n".join(line() for _ in range(4000))]


def _plain(documents, target, longest, buckets, percent):
    def found(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % buckets for run in runs], len(words)

    corpus, wanted = Counter(), Counter()
    for text in documents.values():
        corpus.update(found(text)[0])
    for text in target:
        wanted.update(found(text)[0])
    ratio = lambda b: ((wanted[b] + 1) * (corpus.total() + buckets)) / ((corpus[b] + 1) * (wanted.total() + buckets))
    rows = {}
    for doc, text in documents.items():
        runs, n_words = found(text)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in runs)
        rows[doc] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words)
    able = sorted((d for d in rows if rows[d][3] >= 20), key=lambda d: (-rows[d][2], d))
    rank = {d: i + 1 for i, d in enumerate(able[:len(able) * percent // 100])}
    return {d: (*row[:3], rank.get(d)) for d, row in rows.items()}


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 500, 50)])
def test_draw_equals_a_plain_one(spark, longest, buckets, percent):
    documents, target = dict(enumerate(_texts())), ["No warranty", None, _texts()[9]]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in documents.items()], SCHEMA).repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample(docs, wanted, percent, longest, buckets).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == _plain(documents, target, longest, buckets, percent)
    assert len(rows) == len(documents)
    assert resample(docs.limit(0), wanted).count() == 0
    untargeted = {r.doc_id: tuple(r)[1:] for r in resample(docs, wanted.limit(0)).collect()}
    assert untargeted == _plain(documents, [], 1, 10_000, 10)


def test_checksums_of_spans():
    data = np.frombuffer("some bytes é".encode() * 30, dtype=np.uint8)
    starts, lengths = np.array([0, 5, 5, 17, 0]), np.array([4, 1, 300, 0, len(data)])
    assert span_crc32(data, starts, lengths).tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]

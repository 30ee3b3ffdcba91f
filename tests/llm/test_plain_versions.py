"""Operators against plain Python over random rows, all made up for these tests."""

from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from indicia.llm.decontamination import contaminated
from indicia.llm.quality_rules import Rule, fit_cutoffs, judge
from indicia.llm.secrets import BASE_RULES, scan_versions
from indicia.llm.sharding import assign_shards

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _plain_secrets(text: str) -> list[tuple[int, int, int, str]]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secrets_equal_a_plain_scan(spark, scratch_dir):
    # The credentials are made up from random pieces.
    draw = random.Random(11)
    pieces = ["password", "TOKEN", "api_key", "ApiKey", "secret", "=", ": ", '"', "'", " ", "\n", "漢😀", "AKIA", "QX7Z9K2M4B5N",
              "0123456789abcdef", "deadbeef", "tr0ub4dor", "==", "x", "-"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 80))) for _ in range(300)] + ["", None]
    rows = scan_versions(spark.createDataFrame(list(enumerate(texts)), "path long, text string"), f"{scratch_dir}/l", BASE_RULES)
    found = {r.path: [tuple(f)[:4] for f in r.findings] for r in rows.collect()}
    assert found == {i: _plain_secrets(t or "") for i, t in enumerate(texts)}
    assert min(Counter(f[3] for row in found.values() for f in row).values()) > 20


def _plain_shard(key: int, shards: int) -> tuple[int, int]:
    """(shard, the shard count less one at which the key moves next), jump by jump."""
    at, seed = 0, xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
    while True:
        drawn = ((xxhash.xxh64_intdigest(struct.pack("<q", at), seed) >> 11) + 1) / 2**53
        further = math.floor((at + 1) / drawn)
        if further >= shards:
            return at, further
        at = further


@pytest.mark.parametrize("shards", [1, 2, 24, 300])
def test_shards_equal_plain_jumps(spark, shards):
    rows = assign_shards(spark.range(-200, 1800).withColumnRenamed("id", "key"), "key", shards).collect()
    for r in rows:
        shard, further = _plain_shard(r.key, shards)
        assert (r.shard, r.grown_shard) == (shard, shards if further == shards else shard)


def test_base_rule_equals_plain_counts(spark):
    """Texts on both sides of ten words and of a fifth of repeated words, and exactly on them."""
    draw = random.Random(3)
    fresh = iter(f"w{i}" for i in range(10**6))
    texts = [" ".join(next(fresh) for _ in range(n)) for n in (0, 1, 9, 10, 11)] + [None]
    for n in (39, 40, 49, 50, 51, *(draw.randint(20, 80) for _ in range(40))):
        window = [next(fresh) for _ in range(5)]
        texts.append(" ".join([*window, *(next(fresh) for _ in range(n - 10)), *window]))
    rows = [(i, "en", t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in judge(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels).collect():
        words = (texts[r.doc_id] or "").split()
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert r.base_failed == (len(words) < 10 or len(repeated) / len(words) > 0.2), (r, len(words))


def test_rules_share_the_risk(spark):
    """240 good labels are enough for cutoffs, 220 are not; together the rules reject no more than is certain."""
    a, b = Rule("a", F.col("a"), (3.0, 2.0, 1.0)), Rule("b", F.col("b"), (3.0, 2.0, 1.0))
    bad = [(i, "en", 5.0 * (i % 2), 2.5 * (i % 3), 0) for i in range(100)]

    def fitted(good: list[tuple[float, float]]) -> dict:
        rows = bad + [(1000 + i, "en", x, y, 1) for i, (x, y) in enumerate(good)]
        table = spark.createDataFrame(rows, "doc_id long, lang string, a double, b double, quality int")
        return fit_cutoffs(table.drop("quality"), table, (a, b), ("en", "es", "fr", "de"))

    assert fitted([(0.0, 0.0)] * 240) == {("en", "a"): 2.0, ("en", "b"): 2.0}
    assert fitted([(0.0, 0.0)] * 220) == {}
    assert fitted([(0.0, 0.0)] * 239 + [(0.0, 2.5)]) == {("en", "a"): 3.0, ("en", "b"): 3.0}


def test_long_benchmark_items_with_replaced_words(spark):
    """Every fifth to tenth word of a quoted item is another; random texts between are left alone."""
    draw = random.Random(9)
    prose = lambda n: [f"{draw.choice('abcdefgh')}{draw.randint(0, 5000)}" for _ in range(n)]
    items = [prose(draw.randint(15, 60)) for _ in range(40)]
    texts = []
    for i in range(160):
        quoted = list(items[i % 40])
        for at in range(draw.randint(6, 9), len(quoted), draw.randint(7, 10)):
            quoted[at] = "another"
        texts.append(" ".join(prose(draw.randint(0, 300)) + (quoted if i < 120 else prose(30)) + prose(draw.randint(0, 300))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {r.doc_id for r in contaminated(docs, benchmark).select("doc_id").distinct().collect()} == set(range(120))

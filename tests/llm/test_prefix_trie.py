"""The trie against a plain one, over conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from indicia.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def _plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        inside, below = members[start], children[start]
        leaves[start] = sum(leaves[x] for x in below) or 1
        saved[start] = sum(saved[x] for x in below) + ((len(inside) - 1) * len(start[-1][1]) if start else 0)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(start))))
        out.add((min(inside), len(start), min(members[start[:-1]]) if start else None, len(inside), len(below),
                 leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _conversations():
    draw = random.Random(4)
    out = {i: [] for i in (3, 70_000)}
    for conv in draw.sample(range(60_000), 250):
        begin = out[draw.choice(list(out))]
        out[conv] = begin[:draw.randint(0, 6)] + [(draw.choice("ua"), draw.choice(["", "é", "yes", "no"])) for _ in range(draw.randint(0, 4))]
    out |= {100_000 + i: [("u", f"{i} only here"), ("a", "")] for i in range(200)}
    return out | {200_000 + i: [("u", "a very common start"), ("a", str(i % 7))] * 9 for i in range(300)}


@pytest.mark.parametrize("cells", [1 << 27, 64])
def test_trie_equals_a_plain_one(spark, cells):
    conversations = _conversations()
    rows = [(c, i if i else None, role, text or None, "clash", "clash") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "u", "nobody's", "", "")], SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, everyone, most_cells=cells).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(conversations)


def test_tries_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    silent = spark.createDataFrame([(9,), (4,), (9,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(nothing, silent).collect()} == _plain({4: [], 9: []})
    one = spark.createDataFrame([(5, 1, None, None, "", ""), (5, 1, None, None, "", "")], SCHEMA)
    assert {tuple(r) for r in prefix_trie(one).collect()} == _plain({5: [("", "")] * 2})

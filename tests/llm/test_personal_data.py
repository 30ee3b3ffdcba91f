"""Pattern matches against plain regular expressions, and what the random field adds.  All addresses and
numbers are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from indicia.llm.personal_data import KINDS, field_spans, graph, learn, learn_from, pattern_spans, personal_data

PHONES = [f"+1 ({200 + i}) 555-{1000 + 37 * i}" for i in range(40)]
CARDS = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004"]
MAILS = [f"name{i}.x@mail{i % 4}.example.org" for i in range(30)]
ADDRESSES = [f"10.{i}.{200 - i}.7" for i in range(30)]
TEXTS = [f"some words {x} and more, version 4.{i}. of {1990 + i}" for i, x in enumerate(PHONES + CARDS * 5 + MAILS + ADDRESSES)]


def _plain(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m.group())
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if max(map(int, m.group().split("."))) <= 255]
    out += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_patterns_equal_plain_expressions():
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for letters in ("a@.1 2-+(5)9%é\n", "1 2-9.+", "a@.b@") for _ in range(5000)]
    for text in [*texts, *TEXTS, "1.2.3." + "0" * 4000 + "4"]:
        assert pattern_spans(text)[0] == _plain(text)


def test_long_odd_texts_take_linear_time():
    for text in ("1" * 400_000, "(" * 400_000 + "@", "a" * 400_000 + "@", "1." * 200_000, "+1 " + "(" * 400_000, "@" * 200_000):
        pattern_spans(text)
        graph([text])


@pytest.fixture(scope="module")
def field():
    return learn_from(TEXTS)


def _added(text, field):
    return [(KINDS[kind], text[a:b]) for _, kind, a, b in field_spans(graph([text]), field)]


def test_other_forms_count_beside_the_full_one(field):
    text = "call +1 (212) 555-0188 soon, that is 212-555-0188 or 2125550188"
    assert _added(text, field) == [("phone", x) for x in ("+1 (212) 555-0188", "212-555-0188", "2125550188")]
    assert _added("order 212-555-0188 or 2125550188", field) == []


def test_neighbouring_numbers_are_parted(field):
    text = "cards 4111111111111111 5500005555555559 end"
    assert pattern_spans(text)[0] == [] and _added(text, field) == [("card", "4111111111111111"), ("card", "5500005555555559")]


def test_usual_numbers_are_left_alone(field):
    for text in ("on 2024-05-03 we paid 1,250.00 for 3 of 12 items", "version 4.0.1 of 2019, see 10:30 and 100-200", "1 2 3 4 5 6 7.5 8%"):
        assert _added(text, field) == []


def test_held_out_texts_are_labelled_like_the_patterns():
    field, hits, total = learn_from(TEXTS[::2]), 0, 0
    for text in TEXTS[1::2]:
        hits += [(k, a, b) for _, k, a, b in field_spans(graph([text]), field)] == pattern_spans(text)[0]
        total += 1
    assert hits >= 0.95 * total


def test_every_row_keeps_its_pattern_matches(spark):
    texts = [None, "", "  \n", "no number", *TEXTS, TEXTS[0], "x " * 50_000 + TEXTS[1], "x 4111111111111111 5500005555555559"]
    rows = [(i if i else None, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, rank int").repartition(3)
    field = learn(docs)
    found = {r.doc_id: r.spans for r in personal_data(docs, field).collect()}
    assert len(found) == len(texts) and found[None] == found[1] == found[3] == []
    for i, text in enumerate(texts[1:], 1):
        assert [(s.rank, s.start, s.end) for s in found[i] if s.by_pattern] == pattern_spans(text)[0]
    assert [s.by_pattern for s in found[len(texts) - 1]] == [False, False]
    assert personal_data(docs.limit(0), learn(docs.limit(0))).count() == 0

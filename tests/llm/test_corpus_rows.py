"""Each operator against a plain version, over rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicia.llm import mixing, quality_rules, repeats
from indicia.llm.chat import PART, conversation_digests, format_conversations, read_turns
from indicia.llm.decontamination import MASKS, contaminated
from indicia.llm.packing import best_fit_decreasing, pack_documents
from indicia.llm.secrets import BASE_RULES, Rule, scan_versions
from indicia.llm.sharding import assign_shards, write_shards
from indicia.llm.token_attribution import count_tokens, paragraphs
from indicia.llm.tokens import TokenEncoder, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, times string, runs string"


def _made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base = prose(220)
    near = [base.replace(w, w + "x", 1) for w in draw.sample(base.split(), 12)]
    shared = prose(40)
    quoted = [prose(30) + "\n" + shared + "\n" + prose(25) for _ in range(6)]
    odd = [None, "", " \t\n", "one", "one", "two words", "  wide   space \n\n", "a" * 700, "ab " * 300,
           "same line\nsame line\nother\n\n", "# $ % " * 5 + "x", prose(30_000)]
    return [base, base, *near, *quoted, *odd, *(prose(draw.randint(5, 90)) for _ in range(40))]


TEXTS = dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with nulls in every other column, and extra columns named like the operators' own."""
    rows = [(i, t, (None, "en", "fr")[i % 3], (None, "b", "a", "ä")[i % 4], "s", None, "r") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_keep_rows_when_one_is_added(documents, nothing, scratch_dir):
    rows = assign_shards(documents, "doc_id", 7).collect()
    grown = {r.doc_id: r.shard for r in assign_shards(documents, "doc_id", 8).collect()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert grown[r.doc_id] == r.grown_shard and r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(TEXTS)
    assert assign_shards(nothing, "doc_id", 7).count() == 0
    write_shards(documents, f"{scratch_dir}/shards", "doc_id", 7)
    stored = documents.sparkSession.read.parquet(f"{scratch_dir}/shards")
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in rows}


def test_many_shards_are_even(spark):
    counts = assign_shards(spark.range(60_000), "id", 300).groupBy("shard").count().collect()
    assert len(counts) == 300 and all(110 < r["count"] < 300 for r in counts)


def test_secret_ledger_scans_only_what_is_new(spark, scratch_dir):
    # Made-up credentials.
    texts = ["é token=abcdefgh1 token=short secret: 'XYZ_98765'", None, "AKIA" + "B2" * 7 + " AKIA12", "0f" * 20,
             "password=api_key: abcdefghij", "token=" + "a" * 9 + " " + "passwd:b1234567 " * 2000]
    versions = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(texts + texts[:2])], "path string, text string")
    ledger = f"{scratch_dir}/ledger"
    rows = {r.path: r for r in scan_versions(versions, ledger, BASE_RULES).collect()}
    found = lambda r: [(x.kind, x.start, x.end) for x in r.findings]
    assert found(rows["p0"]) == found(rows["p6"]) == [("assign", 2, 17), ("assign", 30, 48)]
    assert found(rows["p2"]) == [("access", 0, 18)] and found(rows["p3"]) == [("hex", 0, 40)]
    assert found(rows["p1"]) == found(rows["p4"]) == [] and len(found(rows["p5"])) == 2001
    first = spark.read.parquet(ledger)
    assert first.count() == len(set(texts))

    more = (*BASE_RULES, Rule("short", 1, "AKIA12"))
    again = versions.union(spark.createDataFrame([("new", "AKIA12")], versions.schema))
    rows = {r.path: found(r) for r in scan_versions(again, ledger, more).collect()}
    assert rows["new"] == [("short", 0, 6)] and rows["p2"] == [("access", 0, 18), ("short", 19, 25)]
    added = spark.read.parquet(ledger).filter(F.array_contains("scanned", "short@1")).collect()
    assert Counter(len(r.scanned) for r in added) == {1: len(set(texts)), 4: 1}


def test_chat_reads_back_and_places_attachments(spark):
    # Made-up turns full of control strings.
    tricky = "\\<turn user> </turn>\n<\\image> <image> ends with <"
    text = lambda t: ("text", t, None, None, None, None, None)
    rows = [(1, 0, "user", [text(tricky), ("image", None, "a.png", 57, 28, None, None), text("turn x>")]),
            (1, 1, "assistant", [text(tricky), text(None)]), (1, 2, "a b>\n", [("audio", None, "b", None, None, 1.5, None)]),
            (1, None, None, None), (2, 0, "assistant", []), (2, 0, "assistant", [])]
    made = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>"))
    one, two = made.select("*", read_turns(F.col("formatted")).alias("turns")).orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [("", ""), ("user", tricky + "turn x>"), ("assistant", tricky), ("a b>\n", "")]
    assert [tuple(a) for a in one.attachments] == [("image", "a.png", 3), ("audio", "b", 38)]
    assert len(two.turns) == 2 and one.formatted == "".join(s.text for s in one.segments)
    digest = conversation_digests(made).orderBy("conv_id").first()
    assert digest.loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and digest.loss_chars == len(tricky)
    wrong = spark.createDataFrame([(1, 0, "user", [("video", *[None] * 6)])], made_schema := f"conv_id long, turn int, role string, parts array<{PART}>")
    with pytest.raises(Exception, match="unknown content part"):
        format_conversations(wrong).collect()
    assert format_conversations(spark.createDataFrame([], made_schema)).count() == 0


def test_measures_equal_plain_counts(documents):
    for r in quality_rules.measures(documents).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert tuple(r[2:7]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(covered))


def test_cutoffs_keep_their_promise(spark, documents, nothing):
    def tail(k, n, p):
        pmf = [(1 - p) ** n]
        for i in range(n):
            pmf.append(pmf[-1] * (n - i) / (i + 1) * p / (1 - p))
        return sum(pmf[:k + 1])

    for k, n, p in ((0, 300, 0.02), (3, 900, 0.01), (40, 5000, 0.01)):
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(tail(k, n, p), rel=1e-6)
    rule = (quality_rules.Rule("symbols", F.col("n_symbols"), (9.0, 5.0, 1.0)),)
    measured = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                        F.when(F.col("id") % 4 == 0, 7).otherwise(F.when(F.col("id") % 9 == 1, 3).otherwise(0)).alias("n_symbols"))
    labels = measured.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    assert quality_rules.fit_cutoffs(measured, labels, rule, ("en",)) == {("en", "symbols"): 5.0}
    assert quality_rules.fit_cutoffs(measured, labels.limit(50), rule, ("en",)) == {}
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(documents, empty).filter("kept = base_failed").count() == 0
    assert quality_rules.judge(nothing, empty).count() == 0


def _sets(k):
    out = {}
    for i, text in TEXTS.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        out[i] = frozenset(tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))) if words else frozenset()
    return out


def test_masks_find_two_replaced_words_in_thirteen():
    for gone in itertools.combinations(range(13), 2):
        assert any(not any(mask[i] == "1" and at + i in gone for i in range(len(mask)))
                   for mask in MASKS for at in range(13 - len(mask) + 1))


def test_short_items_are_found_with_every_allowed_replacement(spark):
    texts, items = [], []
    for n in range(1, 13):
        words = [f"i{n}w{j}" for j in range(n)]
        items.append((n, " ".join(words)))
        for gone in itertools.combinations(range(n), n - -(-4 * n // 5)):
            texts.append((n, " ".join(["before", *("other" if j in gone else w for j, w in enumerate(words)), "after"])))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, (n, _) in enumerate(texts)}


def test_contaminated_documents(spark, documents, nothing):
    draw = random.Random(3)
    items = [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(n)) for n in (13, 30, 5)]
    changed = items[0].split()
    changed[3] = changed[8] = "other"
    texts = ["before " + items[0].upper() + " after", "x " + " ".join(changed), items[0][:40], items[1][-200:], items[2], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, items[0]), (1, items[1]), (2, items[2]), (3, None)], "item_id long, text string")
    for block in (2_000_000, 20):
        found = {(r.doc_id, r.item_id): (r.start_word, r.end_word, r.n_equal)
                 for r in contaminated(docs, benchmark, block_words=block).collect()}
        assert found[0, None] == (1, 14, 13) and found[1, None] == (1, 14, 11)
        assert set(found) == {(0, None), (1, None), (3, 1), (4, 2)} and found[4, 2] == (0, 5, 5)
    assert contaminated(documents, benchmark).count() == 0 and contaminated(nothing, benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_equal_brute_force(documents, crowd):
    seen, expected = set(), {}
    for i, text in TEXTS.items():
        data = (text or "").encode()
        starts = []
        for at in range(len(data) - 99):
            passage = data[at:at + 100]
            if passage in seen:
                starts.append(at)
            seen.add(passage)
        expected[i] = starts
    found = defaultdict(set)
    for r in repeats.repeated_passages(documents, crowd).collect():
        found[r.doc_id].update(range(r.start, r.stop))
    assert {i: sorted(found[i]) for i in TEXTS} == expected


def test_texts_without_repeats(documents, nothing):
    rows = {r.doc_id: r for r in repeats.without_repeats(documents).collect()}
    assert rows[0].kept == TEXTS[0].encode() and (rows[1].n_removed, rows[1].n_spans, rows[1].kept) == (len(TEXTS[1].encode()), 1, b"")
    assert len(rows) == len(TEXTS) and all(r.n_bytes - r.n_removed == len(r.kept) for r in rows.values())
    assert repeats.without_repeats(nothing).count() == 0


def test_mix_meets_its_targets(documents, nothing):
    rows = mixing.taken_words(documents).collect()
    source = {r.doc_id: r.source for r in documents.select("doc_id", "source").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) < 1 for s in target) and len(rows) == len(TEXTS)
    assert sorted(rows) == sorted(mixing.taken_words(documents.repartition(5)).collect())
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mixed_documents(nothing).count() == 0


def _plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Shares by weight, with the excess over a limit dealt again until there is none."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()} | full
        over = [s for s in rest if target[s] > most * sizes[s]]
        if not over:
            return target
        full |= {s: most * sizes[s] for s in over}


def test_targets_equal_plain_ones(spark):
    draw = random.Random(8)
    for _ in range(3):
        sizes = {s: draw.randint(1, 10 ** draw.randint(1, 5)) for s in ("a", "B", "ä", "b", None, "c", "")}
        rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
        assert found == pytest.approx(_plain_targets(sizes))


def test_repeated_and_missing_ids_are_rows_of_their_own(spark):
    rows = [(i, "w " * 50, s) for i in (1, 1, 2, None, None) for s in ("a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(docs).collect()
    assert len(taken) == len(rows) and all(r.taken <= 100 for r in taken) and sum(r.taken for r in taken) == 750
    assert mixing.mixed_documents(docs).filter("doc_id is null").count() > 0


def test_products_beyond_64_bits(spark):
    size, factor = 1_000_000_000_039, 618_033_988_751
    found = spark.range(size - 5, size).select(F.col("id"), mixing.times_modulo(F.col("id"), factor, size).alias("x")).collect()
    assert all(r.x == r.id * factor % size for r in found)


def test_packing_loses_no_token(documents, nothing):
    encoder, found = TokenEncoder(read_vocabulary()), defaultdict(dict)
    for r in pack_documents(documents, read_vocabulary(), row_tokens=64, group_tokens=5000).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 64 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = ids[a:b].tolist()
    for i, text in TEXTS.items():
        ids = [x for at in sorted(found[i]) for x in found[i][at]]
        assert ids == encoder._encoding.encode_ordinary(text or "") + [encoder.end_of_text]
    assert pack_documents(nothing, read_vocabulary()).count() == 0


def test_best_fit_takes_the_fullest_row():
    draw = random.Random(1)
    lengths = np.array([draw.randint(1, 50) for _ in range(500)])
    free = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        fits = [f for f in free if f >= lengths[piece]]
        free.remove(min(fits)) if fits else None
        free.append((min(fits) if fits else 50) - lengths[piece])
    rows = best_fit_decreasing(lengths, 50)
    assert sorted(50 - sum(lengths[p] for p in row) for row in rows) == sorted(free)
    assert sorted(p for row in rows for p in row) == list(range(500))


def test_tokens_add_up_over_sections(spark):
    encoder = TokenEncoder(read_vocabulary())
    cases = [("wonderful things", [("a", 2), ("b", 9), ("c", 99)]), ("漢字 text", [("a", 1)]), (None, [("a", 3)]), ("x", None)]
    rows = [(i, t, s) for i, (t, s) in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections array<struct<name: string, length: long>>")
    counts = defaultdict(list)
    for r in count_tokens(docs, read_vocabulary()).collect():
        counts[r.doc_id].append((r.section, r.n_bytes, r.n_tokens))
    for i, (text, _) in enumerate(cases):
        assert sum(n for _, _, n in counts[i]) == len(encoder._encoding.encode_ordinary(text or ""))
        assert sum(n for _, n, _ in counts[i]) == len((text or "").encode())
    assert [x for x, *_ in counts[0]] == ["a", "b", "c"] and counts[2] == [("a", 0, 0)] and counts[3][0][0] is None


def test_each_token_counts_where_most_of_its_bytes_lie(spark):
    """Paragraphs of random texts, counted token by token."""
    encoding, draw = TokenEncoder(read_vocabulary())._encoding, random.Random(5)
    pieces = ["\n", "\n\n", "  ", "wonderful", " things", "漢字", "é", "\n\n\n  \n", " 12345", ".\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(60)] + [None, "", "\n"]
    expected = []
    for i, text in enumerate(texts):
        lines = [] if text is None else [x + "\n" for x in text.split("\n")]
        owner = [n for n, line in enumerate(lines) for _ in line.encode()][: len((text or "").encode())]
        tokens, crossing, at = [0] * len(lines), [0] * len(lines), 0
        for token in encoding.encode_ordinary(text or ""):
            held = owner[at : at + len(encoding.decode_single_token_bytes(token))]
            at += len(held)
            first = max(sorted(set(held)), key=held.count)
            tokens[first] += 1
            crossing[first] += len(set(held)) > 1
        expected += [(i, str(n + 1), owner.count(n), tokens[n], crossing[n]) for n in range(len(lines))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = count_tokens(docs.withColumn("sections", paragraphs(F.col("text"))), read_vocabulary())
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(x[4] for x in expected) > 20

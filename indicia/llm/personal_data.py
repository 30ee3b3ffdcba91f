"""Personal data in texts: fixed patterns, and a skip-chain conditional random field beside them.

The patterns find addresses and numbers that stand alone in their usual form.  They miss those that
run into a neighbour (two card numbers in a row) or recur in another form (a phone number without its
country code).  The random field labels the words of a document together: each word by its own shape,
by its neighbours, and by every earlier and later word that is equal or similar to it.  So what is
recognised in one place is recognised in all of them.

Only words with a digit or an ``@`` can carry a label.  All others are plain with certainty, so the
chain falls into short runs between them, and a text without such words costs no inference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.words import in_slices
from indicia.session import load

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is plain; kind k begins with label 1 + k and goes on with label 5 + k.
_LABELS = 1 + 2 * len(KINDS)
_KIND_OF = np.array([-1, *range(len(KINDS)), *range(len(KINDS))])
_OPEN = re.compile(r"(?:^|(?<=[\x20\x09-\x0D]))[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+")
_CORE = re.compile(r"(?<![+(])[+(]*+[^\W_](?:.*[^\W_])?\)?", re.DOTALL)
_ANY = re.compile(r"[0-9@]")
_LOOSE = re.compile(r"[\x20().-]+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = str.maketrans("0123456789", "0246813579")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    return sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_DOUBLED))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address runs from the first character that may belong to it, after the one before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """((kind, start, end) of every match by kind and start, (start, end) of the matches dropped).

    A match is dropped, and not tried again in part, if an ip has a part above 255, a card number has
    not 13 to 19 digits or a wrong check digit, or a phone number has not 9 to 15 digits.  Every text is
    read in linear time.
    """
    found, dropped = [(0, *span) for span in _emails(text)], []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for match in pattern.finditer(text):
            value = match.group()
            digits = "" if kind == 1 else _NOT_DIGIT.sub("", value)
            if kind == 1:
                parts = [part.lstrip("0") or "0" for part in value.split(".")]
                right = all(len(part) <= 3 and int(part) <= 255 for part in parts)
            elif kind == 2:
                right = 13 <= len(digits) <= 19 and luhn(digits)
            else:
                right = 9 <= len(digits) <= 15
            if right:
                found.append((kind, *match.span()))
            elif kind != 1 and len(digits) >= 9:
                dropped.append(match.span())
    return found, dropped


def _shape(core: str) -> list[int]:
    """The features of a word: numbers of the facts that hold for it."""
    digits = _NOT_DIGIT.sub("", core)
    n, dots = len(digits), core.count(".")
    letters = any(map(str.isalpha, core))
    parts = core.split(".")
    facts = (True, "@" in core, "@" in core and "." in core.rpartition("@")[2], core.startswith("+"), "(" in core,
             "-" in core, letters, not letters and n <= 2, n == 3, n == 4, 5 <= n <= 8, 9 <= n <= 12, n > 19,
             13 <= n <= 19 and not letters and not dots and luhn(digits),
             13 <= n <= 19 and not letters and not dots and not luhn(digits), dots == 1, dots == 2,
             dots == 3 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts), dots > 3,
             not letters and not dots and n == len(core), len(core) > 40, ":" in core or "/" in core or "=" in core)
    return [i for i, fact in enumerate(facts) if fact]


_SHAPES = 22


def _likeness(core: str) -> str:
    """Words with the same value are taken as alike: the last seven digits of a longer number, the name
    in front of an ``@``, else the word itself."""
    if "@" in core:
        return core.partition("@")[0].lower()
    digits = _NOT_DIGIT.sub("", core)
    if len(digits) >= 7 and not any(map(str.isalpha, core)):
        return digits[-7:]
    return core.lower()


@dataclass
class Graph:
    """Open words of some documents.

    shape: matrix of features.  text, start, end: where each word lies.  joined: whether the word before
    is open too and stands next to it.  far: pairs of words that are alike, each with the next such one.
    """

    shape: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joined: np.ndarray
    far: np.ndarray


def graph(texts: list[str]) -> Graph:
    rows, joined, far, facts = [], [], [], []
    for number, text in enumerate(texts):
        seen, last = {}, -1
        for word in _OPEN.finditer(text):
            core = _CORE.search(word.group())
            if core is None:
                continue
            start, end = word.start() + core.start(), word.start() + core.end()
            value, here = core.group(), len(rows)
            joined.append(last >= 0 and text[last:word.start()].isspace())
            like = _likeness(value)
            if len(like) >= 4:
                if like in seen:
                    far.append((seen[like], here))
                seen[like] = here
            facts.append(_shape(value))
            rows.append((number, start, end))
            last = word.end()
    shape = np.zeros((len(rows), _SHAPES), dtype=np.float32)
    if rows:
        shape[np.repeat(np.arange(len(rows)), list(map(len, facts))), np.concatenate(facts)] = 1
    text, start, end = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    return Graph(shape, text, start, end, np.array(joined, dtype=bool), np.array(far, dtype=np.int64).reshape(-1, 2))


def _allowed() -> np.ndarray:
    """1 where label j may follow label i: a kind only goes on after itself."""
    out = np.ones((_LABELS, _LABELS), dtype=np.float32)
    for kind in range(len(KINDS)):
        out[:, 5 + kind] = 0
        out[[1 + kind, 5 + kind], 5 + kind] = 1
    return out


_FOLLOWS = _allowed()
_SAME_KIND = (_KIND_OF[:, None] == _KIND_OF[None, :]).astype(np.float32)
_PERSONAL = _SAME_KIND * (_KIND_OF[:, None] >= 0)


@dataclass
class Field:
    """Weights of the random field: of each fact for each label, of each label after another, and of two
    words that are alike being plain together or of one kind."""

    shape: np.ndarray
    follow: np.ndarray
    alike: np.ndarray


def _alike_scores(weights: np.ndarray) -> np.ndarray:
    return weights[0] * (_SAME_KIND - _PERSONAL) + weights[1] * _PERSONAL


def marginals(g: Graph, field: Field, rounds: int = 12) -> np.ndarray:
    """The probability of each label for each word, by loopy message passing."""
    own = g.shape @ field.shape
    follow = np.exp(field.follow) * _FOLLOWS
    alone = np.concatenate([~g.joined, [True]])
    own = np.exp(own - own.max(axis=1, keepdims=True))
    own[alone[:-1]] *= follow[0]
    own[alone[1:]] *= follow[:, 0]
    near = np.flatnonzero(g.joined)
    a = np.concatenate([near - 1, near, g.far[:, 0], g.far[:, 1]])
    b = np.concatenate([near, near - 1, g.far[:, 1], g.far[:, 0]])
    back = np.concatenate([np.arange(len(near)) + len(near), np.arange(len(near)),
                           np.arange(len(g.far)) + 2 * len(near) + len(g.far), np.arange(len(g.far)) + 2 * len(near)])
    n, far = len(near), np.exp(_alike_scores(field.alike))
    sent = np.full((len(a), _LABELS), 1 / _LABELS, dtype=np.float32)
    order = np.argsort(b, kind="stable")
    into, first = np.unique(b[order], return_index=True)

    def beliefs() -> np.ndarray:
        logs = np.log(own + 1e-30)
        if len(into):
            logs[into] += np.add.reduceat(np.log(sent + 1e-30)[order], first)
        out = np.exp(logs - logs.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    for _ in range(rounds if len(a) else 0):
        known = beliefs()[a] / (sent[back] + 1e-30)
        known /= known.sum(axis=1, keepdims=True)
        new = np.concatenate([known[:n] @ follow, known[n : 2 * n] @ follow.T, known[2 * n :] @ far])
        sent = 0.5 * sent + 0.5 * new / new.sum(axis=1, keepdims=True)
    return beliefs()


def teach(g: Graph, spans: list[list[Span]], dropped: list[list[tuple[int, int]]]) -> np.ndarray:
    """The label of each word by the patterns; -1, unknown, inside a dropped match of several words."""
    labels = np.zeros(len(g.text), dtype=np.int64)
    bounds = np.searchsorted(g.text, np.arange(len(spans) + 1))
    for number, (found, lost) in enumerate(zip(spans, dropped)):
        a, b = bounds[number], bounds[number + 1]
        reach = lambda start, end: slice(a + np.searchsorted(g.end[a:b], start, side="right"),
                                         a + np.searchsorted(g.start[a:b], end))
        for start, end in lost:
            inside = reach(start, end)
            if inside.stop - inside.start > 1:
                labels[inside] = -1
        for kind, start, end in sorted(found, key=lambda x: -x[0]):
            inside = reach(start, end)
            labels[inside] = 5 + kind
            labels[inside.start : min(inside.stop, inside.start + 1)] = 1 + kind
    return labels


def fit(g: Graph, labels: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 0.02) -> Field:
    """Fit the field by pseudo-likelihood: each known label given those of its neighbours.

    The weights of alike words start from, and are drawn back to, 2: a collection in which nothing is
    repeated still holds words that are alike to be of one kind.
    """
    start = np.array([1.0, 2.0], dtype=np.float32)
    parts = [np.zeros((_SHAPES, _LABELS), np.float32), np.zeros((_LABELS, _LABELS), np.float32), start.copy()]
    known = labels >= 0
    if not known.any():
        return Field(*parts)
    one = np.zeros((len(labels), _LABELS), dtype=np.float32)
    one[np.flatnonzero(known), labels[known]] = 1
    plain = np.zeros(_LABELS, dtype=np.float32)
    plain[0] = 1
    before, after = np.tile(plain, (len(labels), 1)), np.tile(plain, (len(labels), 1))
    near = np.flatnonzero(g.joined)
    before[near], after[near - 1] = one[near - 1], one[near]
    around = np.zeros_like(one)
    np.add.at(around, g.far[:, 0], one[g.far[:, 1]])
    np.add.at(around, g.far[:, 1], one[g.far[:, 0]])
    both_plain, both_kind = around @ (_SAME_KIND - _PERSONAL), around @ _PERSONAL
    barred = np.where((before @ _FOLLOWS > 0) | (before.sum(1, keepdims=True) == 0), 0, -30).astype(np.float32)
    speed = [np.full_like(p, 1e-6) for p in parts]
    for _ in range(steps):
        shape, follow, alike = parts
        scores = (g.shape @ shape + before @ follow + after @ follow.T + alike[0] * both_plain
                  + alike[1] * both_kind + barred)
        guess = np.exp(scores - scores.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        off = (one - guess) * known[:, None]
        slopes = (g.shape.T @ off, before.T @ off + off.T @ after,
                  np.array([(off * both_plain).sum(), (off * both_kind).sum()], dtype=np.float32))
        for i, slope in enumerate(slopes):
            slope = slope - decay * (parts[i] - (start if i == 2 else 0))
            speed[i] += slope * slope
            parts[i] = parts[i] + rate * slope / np.sqrt(speed[i])
    return Field(*parts)


def _outline(text: str) -> str:
    """The open words of a text; what lies between two of them shrinks to one plain word, unless it is
    of the kind that numbers may hold."""
    out, last = [], 0
    for word in _OPEN.finditer(text):
        between = text[last:word.start()]
        out += [" " if last and _LOOSE.fullmatch(between) else " x ", word.group()]
        last = word.end()
    return "".join(out)


def lessons(kind: int, value: str) -> Iterator[tuple[str, list[Span]]]:
    """Short texts with their spans, made from one match: other forms of it count as personal only beside
    the full one, and pieces of its digits, written like dates and amounts, never do."""
    digits = _NOT_DIGIT.sub("", value)
    forms = {"email": [value.partition("@")[0]], "phone": [digits[-10:], "-".join((digits[-10:-7], digits[-7:-4], digits[-4:]))]}
    for form in forms.get(KINDS[kind], []):
        yield f"{value} x {form}", [(kind, 0, len(value)), (kind, len(value) + 3, len(value) + 3 + len(form))]
        yield f"{form} x {form}", []
    if len(digits) >= 8:
        d = digits
        plain = (d[:2], d[:4], d[:8], f"{d[:2]}-{d[2:4]}", f"{d[:4]}-{d[4:6]}-{d[6:8]}", f"{d[:2]}/{d[2:4]}/{d[4:8]}", f"a{d[:3]}",
                 f"{d[:3]}.{d[3:5]}", f"{d[0]}.{d[1]}.{d[2]}", f"{d[:2]}:{d[2:4]}", f"{d[:3]}-{d[3:7]}", d[:8])
        yield " x ".join(plain), []
        yield " ".join(plain), []


def learn(documents: DataFrame, sample: int = 20_000, texts: int = 4_000, characters: int = 500) -> Field:
    """Fit a field to outlines of documents.

    Of about ``sample`` documents, chosen by a hash of their ids, up to ``texts`` that have open words
    are used, each with the first ``characters`` of its outline.  No more than that reaches the driver.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, documents.count())))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            outlines = [_outline(x or "")[:characters] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("spot"), pa.array(outlines, pa.string())], ["spot", "text"])

    rows = (documents.select(spot.alias("spot"), "text").filter(F.col("spot") < sample)
            .mapInArrow(outline, "spot long, text string").filter("text != ''").orderBy("spot", "text").limit(texts).collect())
    return learn_from([row["text"] for row in rows])


def learn_from(texts: list[str]) -> Field:
    """Fit a field to texts labelled by the patterns, and to lessons made from the matches."""
    taught = [(text, *pattern_spans(text)) for text in texts]
    matches = dict.fromkeys((kind, text[a:b]) for text, spans, _ in taught for kind, a, b in spans)
    taught += [(text, spans, []) for match in matches for text, spans in lessons(*match)]
    g = graph([text for text, _, _ in taught])
    return fit(g, teach(g, [spans for _, spans, _ in taught], [dropped for _, _, dropped in taught]))


def field_spans(g: Graph, field: Field, sure: float = 0.85) -> list[tuple[int, int, int, int]]:
    """(text, kind, start, end) of each stretch that is of one kind with probability ``sure`` or more."""
    chance = marginals(g, field)
    begin, go_on = chance[:, 1 : 1 + len(KINDS)], chance[:, 1 + len(KINDS) :]
    kind = (begin + go_on).argmax(axis=1)
    rows = np.arange(len(kind))
    found = []
    last = -1
    for i in np.flatnonzero((begin + go_on)[rows, kind] >= sure).tolist():
        if last == i - 1 and g.joined[i] and found and found[-1][1] == kind[i] and go_on[i, kind[i]] > begin[i, kind[i]]:
            found[-1][3] = int(g.end[i])
        else:
            found.append([int(g.text[i]), int(kind[i]), int(g.start[i]), int(g.end[i])])
        last = i
    return [tuple(x) for x in found]


_FOUND = "doc_id long, spans array<struct<rank: int, start: long, end: long, by_pattern: boolean>>"


def personal_data(documents: DataFrame, field: Field, sure: float = 0.85) -> DataFrame:
    """(doc_id, spans) for every row of ``documents`` (doc_id, text), by kind (see KINDS) and start.

    spans: (rank: the kind's place in KINDS, start, end, by_pattern), in characters, end exclusive.  All
    pattern matches are kept.  The field adds the stretches that touch none of them and are of one kind
    with probability ``sure`` or more.  A null or empty text has no spans.  A task holds about a
    kilobyte per open word of a few megabytes of text, or of the longest text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, most=1 << 20):
            column = batch.column("text").to_pylist()
            spans = [[] for _ in column]
            some = [i for i, text in enumerate(column) if text and _ANY.search(text)]
            for i in some:
                spans[i] = [(*span, True) for span in pattern_spans(column[i])[0]]
            covered = {i: sorted((a, b) for _, a, b, _ in spans[i]) for i in some}
            at = dict.fromkeys(some, 0)
            for number, kind, start, end in field_spans(graph([column[i] for i in some]), field, sure):
                i = some[number]
                taken = covered[i]
                while at[i] < len(taken) and taken[at[i]][1] <= start:
                    at[i] += 1
                if at[i] == len(taken) or taken[at[i]][0] >= end:
                    spans[i].append((kind, start, end, False))
            names = ("rank", "start", "end", "by_pattern")
            listed = pa.array([[dict(zip(names, x)) for x in sorted(s)] for s in spans],
                              pa.list_(pa.struct([("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                                                  ("by_pattern", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(search, _FOUND)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: the patterns' counts per kind and the digest of their spans, and
    all spans as kind:start:end."""
    documents = load(spark, source_dir, "documents")
    found = personal_data(documents, learn(documents))
    kinds = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["by_pattern"])
    count = lambda rank: F.size(F.filter(base, lambda x: x["rank"] == rank)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(base)).cast("long").alias("n_added"))

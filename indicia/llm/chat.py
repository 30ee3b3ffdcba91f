"""Conversations as training text: typed content parts become ordered placeholders.

One turn reads::

    <turn user>
    text and <image> placeholders
    </turn>

Every ``<`` of a text is written ``<\\``, so no text can look like a marker, and reading back
restores it exactly.  Roles are URL-encoded in the marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a content part may carry; fields that its kind doesn't use are null.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"

_CLOSE = "\n</turn>\n"
_PATCH_PIXELS = 28
_AUDIO_TOKENS_PER_SECOND = 25
_PAGE_TOKENS = 1024


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _patches(pixels: Column) -> Column:
    return F.ceil(F.coalesce(pixels, F.lit(0)) / _PATCH_PIXELS)


#: Kind of attachment: tokens that its placeholder expands to.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: _patches(part["width"]) * _patches(part["height"]),
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * _AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: F.coalesce(part["pages"], F.lit(0)) * _PAGE_TOKENS,
}


def visit(part: Column, learned: Column) -> Column:
    """Struct (text, loss, kind, ref, tokens): what one content part contributes to its turn.

    A text part gives its escaped text, under the loss if ``learned``.  An attachment gives its
    placeholder, reference and expanded token count.  Any other kind stops the job: to leave a part
    out silently would change the conversation.
    """
    def piece(text: Column, loss: Column, ref: Column, tokens: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"), part["kind"].alias("kind"),
                        ref.cast("string").alias("ref"), tokens.cast("long").alias("tokens"))

    out = F.when(part["kind"] == "text", piece(escape(F.coalesce(part["text"], F.lit(""))), learned,
                                               F.lit(None), F.lit(0)))
    for kind, tokens in ATTACHMENTS.items():
        out = out.when(part["kind"] == kind, piece(F.lit(f"<{kind}>"), F.lit(False), part["ref"], tokens(part)))
    unknown = F.raise_error(F.concat(F.lit("unknown content part: "), F.coalesce(part["kind"], F.lit("null"))))
    return out.otherwise(piece(unknown.cast("string"), F.lit(False), F.lit(None), F.lit(0)))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, parts: array of PART).

    formatted: the whole conversation.  segments: the same text cut into pieces, each with its loss
    flag, for tokenising under a loss mask; only texts of assistant turns carry loss.  attachments:
    (kind, ref, tokens) in the order of their placeholders.

    Turns stand by number, null first; repeated numbers by role, then content.  Repeated rows are
    turns of their own.  A null role reads back as an empty one, null parts as none, and a null
    conv_id is one conversation.  A conversation is one row, so it has to fit into a task's memory.
    """
    learned = F.coalesce(F.col("role") == "assistant", F.lit(False))
    fixed = lambda text: F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))
    pieces = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: visit(p, learned))
    opening = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    turns = messages.select("conv_id", "turn", "role", pieces.alias("pieces"), opening.alias("opening")).select(
        "conv_id", F.struct(
            "turn", "role",
            F.concat(fixed(F.col("opening")),
                     F.transform("pieces", lambda x: F.struct(x["text"].alias("text"), x["loss"].alias("loss"))),
                     fixed(F.lit(_CLOSE))).alias("segments"),
            F.transform(F.filter("pieces", lambda x: x["kind"] != "text"), lambda x: F.struct(
                x["kind"].alias("kind"), x["ref"].alias("ref"), x["tokens"].alias("tokens"))).alias("attachments"),
        ).alias("t"))
    in_order = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return in_order.select("conv_id", F.flatten("t.segments").alias("segments"),
                           F.flatten("t.attachments").alias("attachments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation; placeholders are left out."""
    kinds = "|".join(ATTACHMENTS)
    turns = F.filter(F.split(formatted, _CLOSE), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(turn, "^<turn [^>]*>\n", ""), f"<({kinds})>", "")).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss, both read back."""
    learned = unescape(F.array_join(F.filter("segments", lambda x: x["loss"])["text"], ""))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (formatted.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    F.size("attachments").cast("long").alias("n_attachments"),
                    F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x["tokens"])
                    .alias("attachment_tokens")))

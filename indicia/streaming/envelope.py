"""Event envelopes: validation, typed parsing and landing keys.

A message body is parsed once into a VARIANT (``try_parse_json``), which is
NULL for malformed text and for objects that repeat a member name at any
depth.  JSON types are read from the variant itself, so a number is never
mistaken for text (``from_json`` would turn 7 into "7") and a missing
member is told apart from a JSON null.  Everything stays in JVM-side
expressions; these functions work the same on a batch or a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules of a valid envelope, checked in this order; the first that fails
# names the reason.  (reason, JSON path, required JSON type or None for any).
ENVELOPE_RULES: tuple[tuple[str, str, str | None], ...] = (
    ("evento_id missing or not a string", "$.evento_id", "STRING"),
    ("timestamp missing or not a string", "$.timestamp", "STRING"),
    ("dados missing or not an object", "$.dados", "OBJECT"),
    ("dados.sigla_uf missing or not a string", "$.dados.sigla_uf", "STRING"),
    ("dados.ano missing", "$.dados.ano", None),
)
NOT_AN_OBJECT = "body is not a JSON object with unique member names"

VARIANT = "__v"


# JSON kind by the name of a variant's type, without what it holds.
_KINDS = {"STRING": "STRING", "OBJECT": "OBJECT", "ARRAY": "ARRAY", "VOID": "NULL", "BOOLEAN": "BOOLEAN",
          "BIGINT": "NUMBER", "DECIMAL": "NUMBER", "DOUBLE": "NUMBER"}


def _kind_of(node: Column) -> Column:
    """JSON kind of a variant node: STRING, OBJECT, ARRAY, NULL, BOOLEAN or
    NUMBER; SQL NULL when the node is absent.

    The type's name is read from the node's header for a scalar, so nothing is
    turned back into JSON text."""
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    name = F.substring_index(F.substring_index(F.schema_of_variant(node), "<", 1), "(", 1)
    return F.try_element_at(kinds, name)


def _is_kind(v: Column, path: str, kind: str | None) -> Column:
    """Whether the node at ``path`` is there and of this kind, or of any."""
    if kind == "OBJECT":  # only objects can be read as structs; their members needn't be looked at
        return F.try_variant_get(v, path, "struct<__any: variant>").isNotNull()
    node = F.try_variant_get(v, path, "variant")
    return node.isNotNull() if kind is None else F.coalesce(F.schema_of_variant(node) == kind, F.lit(False))


def json_type(v: Column, path: str) -> Column:
    """JSON kind at ``path`` (see :func:`_kind_of`); SQL NULL when absent."""
    return _kind_of(F.try_variant_get(v, path, "variant"))


def is_object_text(body: Column) -> Column:
    """True when JSON text (already known to parse) is an object."""
    return body.rlike(r"^[ \t\r\n]*\{")


def with_variant(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed body as a hidden variant column, NULL unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows.  The body is therefore read as
    the first element of an array whose second element is the body's own digest, which no body holds."""
    end = F.sha2(F.col(body), 256)
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.col("__end"), F.lit('"]')))
    whole = F.try_variant_get("__framed", "$[1]", "string") == F.col("__end")
    return (df.withColumn("__end", end).withColumn("__framed", framed)
            .withColumn(VARIANT, F.when(whole, F.try_variant_get("__framed", "$[0]", "variant")))
            .drop("__framed", "__end"))


def rejection_reason(v: Column, body: Column) -> Column:
    """NULL for a valid envelope, else the first failed rule."""
    out = F.when(v.isNull() | ~is_object_text(body), F.lit(NOT_AN_OBJECT))
    for reason, path, kind in ENVELOPE_RULES:
        out = out.when(~_is_kind(v, path, kind), F.lit(reason))
    return out


def derive(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add derived columns, each computed once per row.

    The columns come out of a generator (``inline`` of a one-element
    array), not a projection: a later filter on them cannot be pushed below
    it, so the JSON work is never repeated inside the filter."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _number_as_written(body: Column, read: Column) -> Column:
    """The text of ``dados.ano`` in the body, given the text that Spark reads there.

    Spark rewrites fractions and exponents (2024.50 becomes 2024.5).  Members named "ano" may also stand
    elsewhere, with an equal value written otherwise.  The right form is the one whose members, all set to
    null, take the value from ``dados.ano``.
    """
    member = '("ano"\\s*:\\s*)'
    forms = F.array_distinct(F.regexp_extract_all(body, F.lit(member + "(-?[0-9][0-9.eE+-]*)"), F.lit(2)))
    emptied = lambda form: F.regexp_replace(body, F.concat(F.lit(member + "\\Q"), form, F.lit("\\E(?![0-9.eE+-])")), F.lit("$1null"))
    written = F.filter(forms, lambda form: F.get_json_object(emptied(form), "$.dados.ano").isNull())
    return F.when(read.rlike("^-?[0-9]+$"), read).otherwise(F.coalesce(F.get(written, F.lit(0)), read))


def landing_keys(v: Column, body: Column) -> list[Column]:
    """Landing key of a valid envelope: ano, uf, data, evento_id (all text).

    ``ano`` is dados.ano as written for a JSON number, the content of a
    JSON string, NULL for JSON null; ``uf`` is dados.sigla_uf exactly;
    ``data`` the first ten characters of the timestamp text.
    """
    return [
        F.when(json_type(v, "$.dados.ano") == "NUMBER",
               _number_as_written(body, F.get_json_object(body, "$.dados.ano")))
        .otherwise(F.get_json_object(body, "$.dados.ano")).alias("ano"),
        F.try_variant_get(v, "$.dados.sigla_uf", "string").alias("uf"),
        F.substring(F.try_variant_get(v, "$.timestamp", "string"), 1, 10).alias("data"),
        F.try_variant_get(v, "$.evento_id", "string").alias("evento_id"),
    ]


def validate(messages: DataFrame, body: str = "body") -> DataFrame:
    """Every message with ``valid`` and ``reason`` (NULL when valid)."""
    m = with_variant(messages, body)
    reason = rejection_reason(F.col(VARIANT), F.col(body))
    return derive(m, [reason.alias("reason")]).withColumn("valid", F.col("reason").isNull())


def valid_events(messages: DataFrame, body: str = "body") -> DataFrame:
    """Valid messages with their landing key and event timestamp text."""
    m = with_variant(messages, body)
    v = F.col(VARIANT)
    out = derive(m, [rejection_reason(v, F.col(body)).alias("reason"),
                     *landing_keys(v, F.col(body)),
                     F.try_variant_get(v, "$.timestamp", "string").alias("event_ts")])
    return out.where(F.col("reason").isNull()).drop(VARIANT, "reason")


def _text(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def _number(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == F.lit("NUMBER"), F.try_variant_get(v, path, "double"))


def _whole(v: Column, path: str) -> Column:
    whole = F.try_variant_get(v, path, "long")
    exact = F.try_variant_get(v, path, "double") == whole.cast("double")
    return F.when((json_type(v, path) == F.lit("NUMBER")) & exact, whole)


def with_measures(events: DataFrame, body: str = "body") -> DataFrame:
    """Events with the network, rate and pupil count of their bodies (NULL if absent or of another type)."""
    v = F.col(VARIANT)
    return derive(with_variant(events, body), [
        _text(v, "$.dados.rede").alias("rede"), _number(v, "$.dados.taxa_alfabetizacao").alias("taxa_alfabetizacao"),
        _whole(v, "$.dados.total_alunos_avaliados").alias("total_alunos_avaliados")]).drop(VARIANT)


def parse_events(messages: DataFrame, body: str = "body") -> DataFrame:
    """Typed event columns of every body that is a JSON object with unique
    member names; a field of the wrong JSON type, or absent, is NULL."""
    m = with_variant(messages, body)
    v = F.col(VARIANT)
    fields = derive(m, [
        (v.isNotNull() & is_object_text(F.col(body))).alias("__object"),
        _text(v, "$.evento_id").alias("evento_id"),
        _text(v, "$.timestamp").alias("event_ts"),
        _text(v, "$.tipo").alias("tipo"),
        _text(v, "$.nota").alias("nota"),
        _whole(v, "$.dados.ano").alias("ano"),
        _text(v, "$.dados.sigla_uf").alias("sigla_uf"),
        _text(v, "$.dados.rede").alias("rede"),
        _number(v, "$.dados.taxa_alfabetizacao").alias("taxa_alfabetizacao"),
        _number(v, "$.dados.media_portugues").alias("media_portugues"),
        _whole(v, "$.dados.total_alunos_avaliados").alias("total_alunos_avaliados"),
        _text(v, "$.dados.fonte").alias("fonte"),
    ])
    return fields.where(F.col("__object")).select(
        "message_id", "sent_ts", "evento_id", "event_ts", "tipo", "nota", "ano", "sigla_uf",
        "rede", "taxa_alfabetizacao", "media_portugues", "total_alunos_avaliados", "fonte")

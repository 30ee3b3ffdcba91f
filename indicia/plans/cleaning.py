"""Bronze to clean: typing, recoding and exact-repeat removal.

Each cleaner is one projection (every column rewritten in place, input
order kept, unknown columns passed through) followed by a full-row
``dropDuplicates``.  The projection fuses into the scan's code-generated
stage; the dedupe is one hash aggregate whose partial, map-side phase
collapses repeated rows before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.functions import (
    NETWORK_LABELS,
    code_text,
    parse_decimal,
    recode,
    strict_year,
    unparsable,
)
from indicia.operators import column_family

YEAR = "ano"
NETWORK = "rede"
MUNICIPALITY = "id_municipio"
STATE = "sigla_uf"
RATE = "taxa_alfabetizacao"
SCORE = "media_portugues"
LEVEL_SHARE = "proporcao_aluno_nivel"
TARGET = "meta_alfabetizacao"
PARTICIPATION = "percentual_participacao"
LITERACY_LEVEL = "nivel_alfabetizacao"

# Table names of the four batch inputs, as the bronze layer calls them.
STATE_RESULTS = "uf"
STATE_TARGETS = "meta_uf"
MUNICIPAL_RESULTS = "municipio"
MUNICIPAL_TARGETS = "meta_municipio"


def _fill_zero(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit("0"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(dtype)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(dtype))


def clean_columns(df: DataFrame, *, parse: Sequence[str] = (), fill: Sequence[str] = (),
                  text_ids: Sequence[str] = (), network: str | None = NETWORK,
                  year: str | None = YEAR,
                  labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """Rewrite the named columns in place and drop rows repeated exactly.

    ``parse``: measures read under the plain-decimal rule (NaN as NULL);
    ``fill``: columns whose NULL (and NaN) become 0; ``text_ids``: codes
    rendered as integer text; ``network``: code recoded to its label;
    ``year``: cast to long, failing the job on NULL or fractions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c, dtype = F.col(name), types[name]
        if name == year:
            c = strict_year(c, dtype, name)
        elif name == network:
            c = recode(code_text(c, dtype), labels)
        elif name in text_ids:
            c = code_text(c, dtype)
        elif name in parse:
            c = parse_decimal(c, dtype)
        elif name in fill:
            c = _fill_zero(c, dtype)
        out.append(c.alias(name))
    return df.select(*out).dropDuplicates()


def clean_state_results(df: DataFrame, labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """State results: recode networks, zero-fill level shares, type year and measures."""
    return clean_columns(df, parse=[c for c in (RATE, SCORE) if c in df.columns],
                         fill=column_family(df, LEVEL_SHARE), labels=labels)


def clean_state_targets(df: DataFrame, labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """State targets: recode networks, type year, rate, yearly targets and participation."""
    measures = [c for c in df.columns if c in (RATE, PARTICIPATION) or TARGET in c]
    return clean_columns(df, parse=measures, labels=labels)


def clean_municipal_results(df: DataFrame, labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """Municipal results: as state results, with the municipality id as text."""
    return clean_columns(df, parse=[c for c in (RATE, SCORE) if c in df.columns],
                         fill=column_family(df, LEVEL_SHARE), text_ids=[MUNICIPALITY],
                         labels=labels)


def clean_municipal_targets(df: DataFrame, labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """Municipal targets: as state targets, with the id as text and the level parsed."""
    measures = [c for c in df.columns
                if c in (RATE, PARTICIPATION, LITERACY_LEVEL) or TARGET in c]
    return clean_columns(df, parse=measures, text_ids=[MUNICIPALITY], labels=labels)


def dedupe_report(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows read, kept and dropped as exact repeats, per table.

    ``tables`` maps a name to (raw, cleaned).  All counts run as one job:
    the per-table aggregates are unioned, not collected one by one.
    """
    parts = []
    for name, (raw, clean) in tables.items():
        rin = raw.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("source_table"), F.lit("in").alias("side"), "n")
        rout = clean.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("source_table"), F.lit("out").alias("side"), "n")
        parts += [rin, rout]
    both = _union_all(parts)
    rows_in = F.sum(F.when(F.col("side") == "in", F.col("n"))).cast("long")
    rows_out = F.sum(F.when(F.col("side") == "out", F.col("n"))).cast("long")
    return (both.groupBy("source_table")
            .agg(rows_in.alias("rows_in"), rows_out.alias("rows_out"))
            .withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out")))


def measure_columns(df: DataFrame) -> list[str]:
    """The measures of a results or targets table, in column order."""
    return [c for c in df.columns
            if c in (RATE, SCORE, PARTICIPATION, LITERACY_LEVEL) or TARGET in c]


def measure_parse_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and measure: rows, NULLs, values that fail parsing, parsed.

    One aggregate pass per table counts every measure at once; the wide
    row is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = measure_columns(df)
        if not cols:
            continue
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n::{c}"))
            aggs.append(F.count_if(unparsable(c, types[c])).alias(f"u::{c}"))
        wide = df.agg(*aggs)
        long = wide.select(
            F.lit(name).alias("source_table"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"),
                         F.col(f"`n::{c}`").alias("nulls"),
                         F.col(f"`u::{c}`").alias("unparsable"))
                for i, c in enumerate(cols)])).alias("m"),
            F.col("__rows").alias("rows"))
        parts.append(long.select("source_table", "m.column_name", "rows", "m.nulls",
                                 "m.unparsable"))
    out = _union_all(parts)
    return out.select("source_table", "column_name", F.col("rows").cast("long"),
                      F.col("nulls").cast("long"), F.col("unparsable").cast("long"),
                      (F.col("rows") - F.col("nulls") - F.col("unparsable")).cast("long")
                      .alias("parsed"))


def network_recode_map(tables: Mapping[str, DataFrame], column: str = NETWORK,
                       labels: Mapping[str, str] = NETWORK_LABELS) -> DataFrame:
    """Every raw network value per table, its label and its row count."""
    parts = []
    for name, df in tables.items():
        raw = code_text(F.col(column), df.schema[column].dataType)
        parts.append(df.select(F.lit(name).alias("source_table"), raw.alias("raw_value"))
                     .groupBy("source_table", "raw_value")
                     .agg(F.count(F.lit(1)).alias("row_count")))
    out = _union_all(parts)
    return out.select("source_table", "raw_value", recode(F.col("raw_value"), labels).alias("label"),
                      "row_count")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

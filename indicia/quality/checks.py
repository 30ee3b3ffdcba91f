"""Data-quality checks as aggregates.

Every check is one aggregate pass per table (all columns or rules at once),
so a check over ten columns costs one scan, not ten.  Results are rows: a
failed check is data, it never raises.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.functions import parse_decimal, percent_of, round_half_even

_FLOATING = (T.FloatType, T.DoubleType)


def _missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, _FLOATING) else c.isNull()


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_completeness(tables: Mapping[str, DataFrame],
                       columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Missing values per table and column; NaN counts as missing, empty
    text does not.  ``columns`` limits the columns per table (default: all).

    Columns: source_table, column_name, violations, percent, passed.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = list(columns[name]) if columns and name in columns else df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(_missing(c, types[c])).alias(f"c{i}") for i, c in enumerate(cols)])
        entries = [F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column_name"),
                            F.col(f"c{i}").alias("violations")) for i, c in enumerate(cols)]
        parts.append(wide.select(F.lit(name).alias("source_table"), "__rows",
                                 F.explode(F.array(*entries)).alias("e")))
    out = _union_all(parts)
    v = F.col("e.violations").cast("long")
    return out.select("source_table", F.col("e.column_name").alias("column_name"),
                      v.alias("violations"),
                      round_half_even(percent_of(v, F.col("__rows"))).alias("percent"),
                      (v == 0).alias("passed"))


def check_duplicates(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Surplus rows per table key: rows beyond the first of each key value
    (NULL equal to NULL), whether or not the rows are equal.

    The keys are grouped once; partial aggregation collapses a hot key
    before the shuffle.  Columns: source_table, key_columns, rows,
    distinct_keys, violations, passed.
    """
    parts = []
    for name, (df, keys) in tables.items():
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_keys"))
                     .select(F.lit(name).alias("source_table"),
                             F.lit(",".join(keys)).alias("key_columns"), "rows", "distinct_keys"))
    out = _union_all(parts)
    v = F.col("rows") - F.col("distinct_keys")
    return out.select("source_table", "key_columns", "rows", "distinct_keys",
                      v.alias("violations"), (v == 0).alias("passed"))


# Plausible bounds of the measures: rate in percent, score on the test scale.
DEFAULT_RANGE_RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("taxa_alfabetizacao", 0.0, 100.0),
    ("media_portugues", 500.0, 1000.0),
)


def check_ranges(tables: Mapping[str, DataFrame],
                 rules: Sequence[tuple[str, float | None, float | None]] = DEFAULT_RANGE_RULES
                 ) -> DataFrame:
    """Values outside inclusive bounds, per table and rule; either bound may
    be None.  Values are parsed first; missing and non-numeric ones are
    ignored.  Columns: source_table, column_name, min, max, violations, passed.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        live = [(c, lo, hi) for c, lo, hi in rules if c in types]
        if not live:
            continue
        aggs = []
        for i, (c, lo, hi) in enumerate(live):
            x = parse_decimal(c, types[c])
            below = F.count_if(x < F.lit(lo)) if lo is not None else F.lit(0)
            above = F.count_if(x > F.lit(hi)) if hi is not None else F.lit(0)
            aggs.append((below + above).alias(f"r{i}"))
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.lit(lo).cast("double").alias("min"),
                            F.lit(hi).cast("double").alias("max"),
                            F.col(f"r{i}").cast("long").alias("violations"))
                   for i, (c, lo, hi) in enumerate(live)]
        parts.append(df.agg(*aggs).select(F.lit(name).alias("source_table"),
                                          F.explode(F.array(*entries)).alias("e")))
    out = _union_all(parts)
    return out.select("source_table", "e.column_name", "e.min", "e.max", "e.violations",
                      (F.col("e.violations") == 0).alias("passed"))


def check_references(child: DataFrame, child_key: Column, parent: DataFrame,
                     parent_key: Column, check_name: str, column_name: str,
                     max_examples: int = 5) -> DataFrame:
    """Distinct child keys with no parent key (NULL matches only NULL).

    One row: violations (keys, not rows) and, when there are 1 to
    ``max_examples`` of them, the keys in ascending order.  The examples
    come from a top-k over the orphan keys, never from collecting them all.
    Columns: check_name, column_name, violations, examples, passed.
    """
    from indicia.operators import key_difference

    orphans = key_difference(child, child_key, parent, parent_key, "__k")
    firsts = (orphans.orderBy(F.col("__k").asc_nulls_first()).limit(max_examples + 1)
              .select(F.lit(False).alias("__all"), F.struct(F.col("__k").alias("k")).alias("__e")))
    every = orphans.select(F.lit(True).alias("__all"),
                           F.lit(None).cast("struct<k:string>").alias("__e"))
    both = firsts.unionByName(every)
    agg = both.agg(F.count_if(F.col("__all")).alias("violations"),
                   F.array_sort(F.collect_list("__e")).alias("__ex"))
    v = F.col("violations").cast("long")
    examples = F.when((v >= 1) & (v <= max_examples), F.transform("__ex", lambda e: e["k"])
                      ).otherwise(F.array().cast("array<string>"))
    return agg.select(F.lit(check_name).alias("check_name"), F.lit(column_name).alias("column_name"),
                      v.alias("violations"), examples.alias("examples"), (v == 0).alias("passed"))


def duplicate_key_detail(tables: Mapping[str, tuple[DataFrame, str]],
                         year: str = "ano", network: str = "rede") -> DataFrame:
    """Every key held by two or more rows, per table, with the number of
    distinct complete rows among them (1 means pure repeats).

    ``tables`` maps a name to (frame, entity column).  Rows are first
    grouped whole (collapsing exact repeats map-side), then by key.
    """
    from indicia.functions import code_text

    parts = []
    for name, (df, entity) in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = (whole.groupBy(year, entity, network)
                   .agg(F.sum("__n").cast("long").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("rows") >= 2))
        parts.append(per_key.select(
            F.lit(name).alias("source_table"), F.col(year).cast("long").alias("ano"),
            code_text(F.col(entity), types[entity]).alias("entity"),
            code_text(F.col(network), types[network]).alias("rede_raw"),
            "rows", F.col("distinct_rows").cast("long")))
    return _union_all(parts)

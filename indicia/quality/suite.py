"""The default suite of eight checks over bronze and silver, as one report.

The report has one row per check and column in a single schema; the
verdict table has one row per check.  Both are plain DataFrames, so a run
can store them, and a failed check never stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicia.functions import code_text
from indicia.quality.checks import (
    DEFAULT_RANGE_RULES,
    check_completeness,
    check_duplicates,
    check_ranges,
    check_references,
)

REPORT_COLUMNS = ("check_name", "kind", "column_name", "violations", "percent", "min", "max",
                  "examples", "passed")

STATE_REQUIRED = ("ano", "sigla_uf", "rede", "taxa_alfabetizacao")
MUNICIPAL_REQUIRED = ("ano", "id_municipio", "rede", "taxa_alfabetizacao")
STATE_KEY = ("ano", "sigla_uf", "rede")
MUNICIPAL_KEY = ("ano", "id_municipio", "rede")


def _report(df: DataFrame, check: str, kind: str, table: str) -> DataFrame:
    cols = set(df.columns)

    def pick(name, type_):
        return (F.col(name) if name in cols else F.lit(None)).cast(type_).alias(name)

    examples = (F.col("examples") if "examples" in cols
                else F.array().cast("array<string>")).alias("examples")
    column = (F.col("column_name") if "column_name" in cols else F.col("key_columns")).alias(
        "column_name")
    return df.select(F.lit(check).alias("check_name"), F.lit(kind).alias("kind"),
                     F.lit(table).alias("source_table"), column,
                     F.col("violations").cast("long").alias("violations"),
                     pick("percent", "double"), pick("min", "double"), pick("max", "double"),
                     examples, F.col("passed"))


def default_suite(uf_results: DataFrame, municipal_results: DataFrame,
                  municipal_targets: DataFrame, silver_states: DataFrame,
                  silver_municipalities: DataFrame) -> DataFrame:
    """All eight checks, one row per check and column, plus source_table.

    ``passed`` here is per row; :func:`quality_report` lifts it to the check.
    """
    parts = [
        _report(check_completeness({"uf_results": uf_results}, {"uf_results": STATE_REQUIRED}),
                "bronze_uf_completude", "completeness", "uf_results"),
        _report(check_duplicates({"uf_results": (uf_results, STATE_KEY)}),
                "bronze_uf_duplicidade", "duplicates", "uf_results"),
        _report(check_ranges({"uf_results": uf_results}, DEFAULT_RANGE_RULES),
                "bronze_uf_consistencia", "ranges", "uf_results"),
        _report(check_completeness({"municipal_results": municipal_results},
                                   {"municipal_results": MUNICIPAL_REQUIRED}),
                "bronze_municipio_completude", "completeness", "municipal_results"),
        _report(check_duplicates({"municipal_results": (municipal_results, MUNICIPAL_KEY)}),
                "bronze_municipio_duplicidade", "duplicates", "municipal_results"),
        _report(check_completeness({"silver_states": silver_states},
                                   {"silver_states": STATE_REQUIRED}),
                "silver_uf_completude", "completeness", "silver_states"),
        _report(check_completeness({"silver_municipalities": silver_municipalities},
                                   {"silver_municipalities": MUNICIPAL_REQUIRED}),
                "silver_municipio_completude", "completeness", "silver_municipalities"),
        _report(municipal_references(municipal_results, municipal_targets),
                "integridade_municipio_meta", "references", "municipal_results"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def municipal_references(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Municipality ids of the results with no target row (ids as text)."""
    cid = code_text(F.col("id_municipio"), results.schema["id_municipio"].dataType)
    pid = code_text(F.col("id_municipio"), targets.schema["id_municipio"].dataType)
    return check_references(results, cid, targets, pid, "integridade_municipio_meta",
                            "id_municipio")


def quality_report(suite_rows: DataFrame) -> DataFrame:
    """Per-column report where ``passed`` means the whole check passed.

    The window runs over the report itself (a few rows per check).
    """
    w = Window.partitionBy("check_name")
    return suite_rows.select(*[F.bool_and("passed").over(w).alias("passed") if c == "passed"
                               else F.col(c) for c in REPORT_COLUMNS])


def quality_verdicts(suite_rows: DataFrame) -> DataFrame:
    """One verdict per check: total violations, and whether every row passed."""
    return (suite_rows.groupBy("check_name", "kind", "source_table")
            .agg(F.sum("violations").cast("long").alias("violations"),
                 F.bool_and("passed").alias("passed")))

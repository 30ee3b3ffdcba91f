"""CSV scan with typed numeric columns and text kept exactly as written.

Spark's own ``inferSchema`` accepts '1d', 'NaN' and padded numbers as
doubles and makes small integers ``int``.  Here every field is read as
text, and one aggregate pass decides each column: all non-empty fields
integer literals that fit a long -> long; all plain decimal numbers -> double; otherwise
text, untouched.  Passing ``schema`` skips that pass, which is what a
production job over known tables should do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.functions.numeric import DECIMAL_PATTERN

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Most measures look like this; it is matched faster than the full pattern of decimal numbers.
_FRACTION_PATTERN = r"^[+-]?[0-9]+[.][0-9]+$"


def read_csv_text(spark: SparkSession, path: str, *, sep: str = ",",
                  multiline: bool = True) -> DataFrame:
    """Every column as text.  Doubled quotes escape quotes; quoted fields may
    hold separators and line breaks; empty fields are NULL; a malformed
    record fails the read.  gzip is decompressed from the file extension
    (a gzip file is one split whatever ``multiline`` says)."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("multiLine", multiline).option("mode", "FAILFAST")
            .option("inferSchema", False).option("enforceSchema", False)
            .csv(path))


def infer_numeric_types(text: DataFrame) -> dict[str, T.DataType]:
    """Decide long / double / string per column in one aggregate pass."""
    checks = []
    for i, c in enumerate(text.columns):
        col = F.col(f"`{c}`")
        # One small number per field, of which the largest decides: long, double, text.
        whole = F.when(col.try_cast("long").isNotNull(), 0).otherwise(1)
        rank = (F.when(col.rlike(_FRACTION_PATTERN), 1).when(col.rlike(INTEGER_PATTERN), whole)
                .when(col.rlike(DECIMAL_PATTERN), 1).otherwise(2))
        checks.append(F.max(F.when(col.isNotNull(), rank)).alias(f"c{i}"))
    ranks = text.agg(*checks).first()
    types = {0: T.LongType(), 1: T.DoubleType(), 2: T.StringType(), None: T.StringType()}
    return {c: types[rank] for c, rank in zip(text.columns, ranks)}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, *,
             sep: str = ",", multiline: bool = True,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a (gzip) CSV file with a header into typed columns.

    ``null_tokens`` (for example ``("NA", "n/d")``) are read as NULL before
    typing, exactly as written; by default only empty fields are NULL.
    """
    text = read_csv_text(spark, path, sep=sep, multiline=multiline)
    if null_tokens:
        text = text.select(*[F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c)
                             for c in text.columns])
    if schema is not None:
        return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                             for f in schema.fields])
    types = infer_numeric_types(text)
    return text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in text.columns])

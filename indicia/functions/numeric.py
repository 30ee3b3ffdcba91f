"""Numeric parsing, rounding and ratios.

Measures arrive as doubles, as longs, or as free text ('751.0', ' 751.0 ',
'n/d', '487,5').  They are read with one rule, whatever the stored type:
trimmed text that is a plain decimal number gives its value, everything else
(NaN included) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Nothing else (no thousands separators, no decimal comma,
# no 'NaN' / 'Infinity' words, no '1d' / '1f' suffixes that a bare cast accepts).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space of any kind (tabs and newlines included).
_EDGE_SPACE = r"^\s+|\s+$"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it never compares as a number."""
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column | str, dtype: T.DataType) -> Column:
    """Read a measure as a double under the plain-decimal rule.

    ``dtype`` is the stored type of the column; text goes through the
    pattern, numbers only lose NaN.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
        return F.when(trimmed.rlike(DECIMAL_PATTERN), nan_to_null(trimmed.try_cast("double")))
    if isinstance(dtype, _NUMERIC):
        return nan_to_null(c.cast("double"))
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("double")
    return parse_decimal(c.cast("string"), T.StringType())


def unparsable(c: Column | str, dtype: T.DataType) -> Column:
    """True for a non-null value that the decimal rule turns into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_decimal(c, dtype).isNull()


def strict_year(c: Column | str, dtype: T.DataType, name: str = "ano") -> Column:
    """Cast a year to long, failing the job on a missing or fractional value.

    A bare cast would pass NULL through and truncate 2023.9; the year keys
    every join and partition, so a bad one must stop the run instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = c.cast("long")
        bad = c.isNull()
    else:
        as_double = parse_decimal(c, dtype)
        value = as_double.cast("long")
        bad = as_double.isNull() | (as_double != F.floor(as_double))
    return F.when(bad, F.raise_error(F.lit(f"{name} must be a whole number and not null")).cast("long")
                  ).otherwise(value)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, half to even on the scaled double.

    Neither ``round`` nor ``bround`` scales the binary double first, so both
    disagree with the conventional result on values such as 85.125; ``rint``
    on the scaled value does not.  Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values, summed exactly.

    A double sum depends on the order rows meet in, so the same data split
    into other partitions can land on the other side of a rounding
    boundary (40.515 vs 40.51499...).  Summing as DECIMAL(38, 12) is exact
    and order-free; the quotient is rounded once, to the nearest double.
    """
    return F.avg(c.cast("decimal(38,12)")).cast("double")


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def percent_change(before: Column, after: Column) -> Column:
    """(after - before) / before * 100, NULL on a zero or missing base."""
    return F.try_divide(after - before, before) * F.lit(100.0)

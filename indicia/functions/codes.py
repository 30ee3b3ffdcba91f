"""Codes as text, network labels, state codes and outcome bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Network labels of the school census: raw network code (as text) -> label.
# Codes not listed pass through unchanged.
NETWORK_LABELS: dict[str, str] = {
    "0": "Nao Identificada",
    "2": "Municipal",
    "3": "Estadual",
    "5": "Total",
    "Pública": "Publica",
}

# Bands of the gap to the 2030 target, tested in this order; first match wins.
# (label, comparison, threshold).  A gap that matches none, NULL included,
# gets DEFAULT_GAP_BAND.
GAP_BANDS: tuple[tuple[str, str, float], ...] = (
    ("Meta atingida", "<=", 0.0),
    ("Crítico", ">", 40.0),
    ("Em risco", ">", 20.0),
)
DEFAULT_GAP_BAND = "No caminho"

# Trend of a change between two years: up, down, otherwise (NULL included).
TREND_LABELS: tuple[str, str, str] = ("Avançou", "Regrediu", "Estável")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)

# Whole-number doubles below this magnitude render through long.
_LONG_SAFE = 9.0e18


def code_text(c: Column | str, dtype: T.DataType) -> Column:
    """Render a code as text: integers as digits, whole doubles without '.0'.

    A null in an integer column often turns it into doubles upstream, so
    network 5 arrives as 5.0 and id 1100015 as 1100015.0; both must read as
    the integer.  Other doubles keep Spark's text form; NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, _INTEGRAL):
        return c.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(_LONG_SAFE))
        return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))
    if isinstance(dtype, T.DecimalType):
        whole = c == F.floor(c)
        return F.when(whole, F.floor(c).cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def recode(text: Column, mapping: Mapping[str, str] = NETWORK_LABELS) -> Column:
    """Map listed codes to labels; other text passes, NULL stays NULL.

    Matching is exact: case and accents matter.
    """
    out = None
    for raw, label in mapping.items():
        out = (F.when(text == F.lit(raw), F.lit(label)) if out is None
               else out.when(text == F.lit(raw), F.lit(label)))
    return text if out is None else out.otherwise(text)


def state_code(municipality_id: Column, length: int = 2) -> Column:
    """The state code: the first two characters of a municipality id."""
    return F.substring(municipality_id, 1, length)


def classify_gap(gap: Column,
                 bands: Sequence[tuple[str, str, float]] = GAP_BANDS,
                 default: str = DEFAULT_GAP_BAND,
                 null_label: str | None = None) -> Column:
    """Band a gap to target; first matching band wins.

    A NULL gap gets ``default`` unless ``null_label`` is given.
    """
    ops = {"<=": lambda a, b: a <= b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    out = None
    if null_label is not None:
        out = F.when(gap.isNull(), F.lit(null_label))
    for label, op, threshold in bands:
        cond = ops[op](gap, F.lit(threshold))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def classify_trend(change: Column, labels: tuple[str, str, str] = TREND_LABELS,
                   null_label: str | None = None) -> Column:
    """Label a change as advanced (> 0), regressed (< 0) or stable."""
    up, down, flat = labels
    out = F.when(change > 0, F.lit(up)).when(change < 0, F.lit(down))
    if null_label is not None:
        out = out.when(change.isNull(), F.lit(null_label))
    return out.otherwise(F.lit(flat))

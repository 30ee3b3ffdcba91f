"""Scalar column expressions: parsing, codes, rounding and labels.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from indicia.functions.numeric import (
    DECIMAL_PATTERN,
    exact_mean,
    nan_to_null,
    parse_decimal,
    percent_of,
    percent_change,
    round_half_even,
    strict_year,
    unparsable,
)
from indicia.functions.codes import (
    GAP_BANDS,
    NETWORK_LABELS,
    TREND_LABELS,
    classify_gap,
    classify_trend,
    code_text,
    recode,
    state_code,
)

__all__ = [
    "DECIMAL_PATTERN",
    "GAP_BANDS",
    "NETWORK_LABELS",
    "TREND_LABELS",
    "classify_gap",
    "classify_trend",
    "code_text",
    "exact_mean",
    "nan_to_null",
    "parse_decimal",
    "percent_change",
    "percent_of",
    "recode",
    "round_half_even",
    "state_code",
    "strict_year",
    "unparsable",
]

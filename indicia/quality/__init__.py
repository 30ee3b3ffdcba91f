"""Data-quality checks, the default suite and its report."""

from indicia.quality.checks import (
    DEFAULT_RANGE_RULES,
    check_completeness,
    check_duplicates,
    check_ranges,
    check_references,
    duplicate_key_detail,
)
from indicia.quality.suite import (
    REPORT_COLUMNS,
    default_suite,
    quality_report,
    quality_verdicts,
)

__all__ = [
    "DEFAULT_RANGE_RULES",
    "REPORT_COLUMNS",
    "check_completeness",
    "check_duplicates",
    "check_ranges",
    "check_references",
    "default_suite",
    "duplicate_key_detail",
    "quality_report",
    "quality_verdicts",
]

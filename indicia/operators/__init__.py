"""DataFrame operators: joins, ranks, top-k, key sets and sequence numbers."""

from indicia.operators.relational import (
    column_family,
    enrich_left,
    key_difference,
    null_safe_on,
    period_join,
    rank_desc,
    rank_desc_by_values,
    top_k,
)
from indicia.operators.sequence import with_position

__all__ = [
    "column_family",
    "enrich_left",
    "key_difference",
    "null_safe_on",
    "period_join",
    "rank_desc",
    "rank_desc_by_values",
    "top_k",
    "with_position",
]

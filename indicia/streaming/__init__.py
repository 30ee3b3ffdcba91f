"""Queue events: validation, parsing, last-write-wins landing and summaries."""

from indicia.streaming.envelope import parse_events, valid_events, validate

__all__ = [
    "parse_events",
    "valid_events",
    "validate",
]

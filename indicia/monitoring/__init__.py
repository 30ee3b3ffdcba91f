"""Metric points, hourly roll-ups and threshold alarms."""

from indicia.monitoring.alarms import (
    INGEST_ALARM,
    QUALITY_ALARM,
    alarm_ingest,
    alarm_quality,
    alarm_state_history,
    hourly_alarm,
)
from indicia.monitoring.metrics import (
    METRIC_SCHEMA,
    PRODUCTION_NAMESPACE,
    append_points,
    hourly_rollup,
    ingest_metric_rows,
    ingest_metrics_wide,
    quality_metric_rows,
    to_points,
)

__all__ = [
    "INGEST_ALARM",
    "METRIC_SCHEMA",
    "PRODUCTION_NAMESPACE",
    "QUALITY_ALARM",
    "alarm_ingest",
    "alarm_quality",
    "alarm_state_history",
    "append_points",
    "hourly_alarm",
    "hourly_rollup",
    "ingest_metric_rows",
    "ingest_metrics_wide",
    "quality_metric_rows",
    "to_points",
]

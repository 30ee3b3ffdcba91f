"""Sources and sinks: CSV scan, dated snapshots, ingest audit, bronze ingest."""

from indicia.sources.csv import csv_scan, infer_numeric_types, read_csv_text
from indicia.sources.ingest import STATUS_SCHEMA, bronze_batch_ingest, bronze_root, ingest_table
from indicia.sources.snapshots import (
    AUDIT_SCHEMA,
    BRONZE_DATE,
    GOLD_DATE,
    SILVER_DATE,
    append_audit,
    path_bytes,
    path_exists,
    read_audit,
    read_snapshot,
    replace_snapshot,
    replaced_snapshots,
    roll_back_snapshot,
    snapshot_changes,
    snapshot_exists,
    snapshot_history,
    snapshot_path,
    write_snapshot,
)

__all__ = [
    "AUDIT_SCHEMA",
    "BRONZE_DATE",
    "GOLD_DATE",
    "SILVER_DATE",
    "STATUS_SCHEMA",
    "append_audit",
    "bronze_batch_ingest",
    "bronze_root",
    "csv_scan",
    "infer_numeric_types",
    "ingest_table",
    "path_bytes",
    "path_exists",
    "read_audit",
    "read_csv_text",
    "read_snapshot",
    "replace_snapshot",
    "replaced_snapshots",
    "roll_back_snapshot",
    "snapshot_changes",
    "snapshot_exists",
    "snapshot_history",
    "snapshot_path",
    "write_snapshot",
]

"""Bronze ingest: land each CSV file of a manifest as a dated snapshot.

Files are landed unchanged (values as read, text kept as text).  A table may
come as several files, named by a pattern.  A missing file is reported and skipped; one that cannot be
parsed fails the run, after the other tables have landed.  Each table appends one audit entry: rows,
columns, bytes written, seconds.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from indicia.sources.csv import csv_scan
from indicia.sources.snapshots import (
    BRONZE_DATE,
    append_audit,
    path_bytes,
    path_matches,
    snapshot_path,
    write_snapshot,
)

BRONZE = "bronze"

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])


def bronze_root(root: str) -> str:
    return f"{root.rstrip('/')}/{BRONZE}"


def _not_landed(table: str, run_date: dt.date, start: float) -> dict:
    return {"table_name": table, "run_date": run_date, "ok": False, "rows": None,
            "columns": None, "bytes": None, "seconds": time.monotonic() - start}


def ingest_table(spark: SparkSession, table: str, csv_path: str, root: str,
                 run_date: dt.date, schema: T.StructType | None = None) -> dict:
    """Land one CSV file, or all that match a pattern; return its status entry (ok False if missing)."""
    start = time.monotonic()
    if not path_matches(spark, csv_path):
        return _not_landed(table, run_date, start)
    df = csv_scan(spark, csv_path, schema)
    rows = write_snapshot(df, bronze_root(root), table, run_date, BRONZE_DATE)
    size = path_bytes(spark, snapshot_path(bronze_root(root), table, run_date, BRONZE_DATE))
    return {"table_name": table, "run_date": run_date, "ok": True, "rows": rows,
            "columns": len(df.columns), "bytes": size, "seconds": time.monotonic() - start}


def bronze_batch_ingest(spark: SparkSession, manifest: Mapping[str, str], root: str,
                        run_date: dt.date | str, origin: str,
                        schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Land every manifest entry as ``bronze/<table>/ingestao_date=D``.

    Returns one status row per entry: table_name, run_date, ok, rows,
    columns, seconds.  The audit log under ``root`` gains one entry each.
    """
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    # Tables are independent: their Spark jobs run side by side.  Every table
    # has its audit entry before the first failure is raised.
    start = time.monotonic()
    with ThreadPoolExecutor(max_workers=max(1, min(len(manifest), 8))) as pool:
        futures = [pool.submit(ingest_table, spark, table, path, root, run_date,
                               (schemas or {}).get(table)) for table, path in manifest.items()]
    failures = [f.exception() for f in futures]
    entries = [_not_landed(table, run_date, start) if failure else f.result()
               for table, f, failure in zip(manifest, futures, failures)]
    append_audit(spark, root, [{**e, "origin": origin} for e in entries])
    for failure in failures:
        if failure:
            raise failure
    return spark.createDataFrame(
        [tuple(e[f.name] for f in STATUS_SCHEMA.fields) for e in entries], STATUS_SCHEMA)

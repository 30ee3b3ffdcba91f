"""Dated Parquet snapshots: ``<root>/<table>/<date column>=<date>``.

A run writes its rows beside the leaf folder of its date and puts them in
place once they are complete.  So a rerun of the same date replaces it
completely (also with empty input), a rerun that stops leaves the earlier
snapshot readable, and other dates are never touched.  What was replaced is
kept under ``<root>/<table>/_replaced`` and can be put back.  Reads address
the leaf, so the date column is not returned and a missing snapshot is an
error, not an empty table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE_DATE = "ingestao_date"
SILVER_DATE = "processamento_date"
GOLD_DATE = "geracao_date"


def _date_text(date: dt.date | str) -> str:
    return date.isoformat() if isinstance(date, dt.date) else dt.date.fromisoformat(date).isoformat()


def snapshot_path(root: str, table: str, date: dt.date | str, date_col: str = BRONZE_DATE) -> str:
    return f"{root.rstrip('/')}/{table}/{date_col}={_date_text(date)}"


def _aside(path: str, state: str) -> str:
    table, leaf = path.rsplit("/", 1)
    return f"{table}/{state}/{leaf}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def _put_in_place(spark: SparkSession, source: str, path: str) -> None:
    """Make ``source`` the snapshot at ``path``, and keep what was there."""
    if path_exists(spark, path):
        now = dt.datetime.now(dt.timezone.utc)
        _move(spark, path, f"{_aside(path, '_replaced')}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    _move(spark, source, path)


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` and make it the snapshot at ``path``.

    Until all rows are written, readers get the earlier snapshot.  Putting
    the new one in place takes two renames, which object stores do as copies.
    """
    incoming = f"{_aside(path, '_incoming')}/{uuid.uuid4().hex}"
    df.write.parquet(incoming)
    _put_in_place(df.sparkSession, incoming, path)


def write_snapshot(df: DataFrame, root: str, table: str, date: dt.date | str,
                   date_col: str = BRONZE_DATE) -> int:
    """Write ``df`` as the snapshot of ``date``; return the rows written.

    The row count is observed during the write itself (no second pass).
    """
    obs = Observation()
    replace_snapshot(df.observe(obs, F.count(F.lit(1)).alias("rows")), snapshot_path(root, table, date, date_col))
    return int(obs.get["rows"])


def replaced_snapshots(spark: SparkSession, root: str, table: str, date: dt.date | str,
                       date_col: str = BRONZE_DATE) -> list[str]:
    """The earlier deliveries kept for a date, by the time at which they were replaced."""
    return _folders(spark, _aside(snapshot_path(root, table, date, date_col), "_replaced"))


def roll_back_snapshot(spark: SparkSession, root: str, table: str, date: dt.date | str,
                       delivery: str | None = None, date_col: str = BRONZE_DATE) -> str:
    """Set a date back to an earlier delivery (default: the last one replaced); return its name.

    The delivery that this takes out is kept like any other that was replaced.
    """
    kept = replaced_snapshots(spark, root, table, date, date_col)
    if not kept or delivery not in (None, *kept):
        raise ValueError(f"no such earlier delivery of {table} for {_date_text(date)}")
    chosen, path = delivery or kept[-1], snapshot_path(root, table, date, date_col)
    _put_in_place(spark, f"{_aside(path, '_replaced')}/{chosen}", path)
    return chosen


def read_snapshot(spark: SparkSession, root: str, table: str, date: dt.date | str,
                  date_col: str = BRONZE_DATE) -> DataFrame:
    """The snapshot of one table and date, without the date column.

    Fails with PATH_NOT_FOUND when that snapshot does not exist.  If a run
    stopped between the two renames, the delivery that it was replacing is read.
    """
    path = snapshot_path(root, table, date, date_col)
    if not path_exists(spark, path):
        kept = replaced_snapshots(spark, root, table, date, date_col)
        if kept:
            path = f"{_aside(path, '_replaced')}/{kept[-1]}"
    return spark.read.parquet(path)


def snapshot_exists(spark: SparkSession, root: str, table: str, date: dt.date | str,
                    date_col: str = BRONZE_DATE) -> bool:
    return path_exists(spark, snapshot_path(root, table, date, date_col))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder has this path, which may hold wildcards."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def _folders(spark: SparkSession, base: str) -> list[str]:
    """Names of the folders in ``base``, in order; none if it doesn't exist."""
    if not path_exists(spark, base):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def snapshot_dates(spark: SparkSession, root: str, table: str,
                   date_col: str = BRONZE_DATE) -> list[str]:
    """Dates that have a snapshot folder, from file-system metadata only."""
    prefix = f"{date_col}="
    return [name[len(prefix):] for name in _folders(spark, f"{root.rstrip('/')}/{table}") if name.startswith(prefix)]


def snapshot_history(spark: SparkSession, root: str, tables: list[str],
                     date_col: str = BRONZE_DATE) -> DataFrame:
    """Rows per table and snapshot date still kept under ``root``.

    The dates come from listing the snapshot folders (an empty snapshot
    still counts, with 0 rows); the row counts from one scan per table that
    needs no column data.
    """
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("snapshot_date", T.DateType()),
                           T.StructField("rows", T.LongType())])
    listed = [(t, dt.date.fromisoformat(d)) for t in tables
              for d in snapshot_dates(spark, root, t, date_col)]
    if not listed:
        return spark.createDataFrame([], schema)
    dates = spark.createDataFrame(listed, "table_name string, snapshot_date date")
    parts = []
    for table in sorted({t for t, _ in listed}):
        base = f"{root.rstrip('/')}/{table}"
        df = spark.read.option("basePath", base).parquet(base)
        parts.append(df.groupBy(F.col(date_col).cast("date").alias("snapshot_date"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "snapshot_date", "rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # One row per listed snapshot: the date table is bounded by the folders.
    return (dates.join(counts, ["table_name", "snapshot_date"], "left")
            .select("table_name", "snapshot_date",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def snapshot_changes(spark: SparkSession, root: str, table: str, keys: list[str], before: dt.date | str,
                     after: dt.date | str, date_col: str = BRONZE_DATE) -> DataFrame:
    """Keys whose rows differ between two snapshots of a table: added, removed or revised.

    A key stands for its set of distinct rows over all columns; null equals null and NaN equals NaN,
    also in the key.  A column that only one snapshot has is null in the other.  rows_before and
    rows_after count those rows.  Fails with PATH_NOT_FOUND when either snapshot does not exist.
    """
    old, new = (read_snapshot(spark, root, table, date, date_col) for date in (before, after))
    both = old.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)),
                                                             allowMissingColumns=True)
    rows = both.groupBy(*(c for c in both.columns if c != "__new")).agg(
        F.bool_or(~F.col("__new")).alias("__before"), F.bool_or("__new").alias("__after"))
    n_before, n_after = F.col("rows_before"), F.col("rows_after")
    change = F.when(n_before == 0, "added").when(n_after == 0, "removed").otherwise("revised")
    return (rows.groupBy(*keys).agg(F.count_if("__before").alias("rows_before"), F.count_if("__after").alias("rows_after"),
                                    F.bool_or(F.col("__before") != F.col("__after")).alias("__differs"))
            .where("__differs").select(*keys, change.alias("change"), "rows_before", "rows_after"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("origin", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])


def audit_path(root: str) -> str:
    return f"{root.rstrip('/')}/_audit/ingest"


def append_audit(spark: SparkSession, root: str, entries: list[dict]) -> None:
    """Append ingest audit entries; earlier entries are never rewritten."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [tuple({**e, "logged_at": now}.get(f.name) for f in AUDIT_SCHEMA.fields) for e in entries]
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path(root))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The whole ingest audit log."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(root))

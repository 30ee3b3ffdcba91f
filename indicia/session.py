"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The project's input tables, stored as ``<folder>/<name>.parquet``.
STATE_RESULTS_TABLE = "uf_results"
STATE_TARGETS_TABLE = "uf_targets"
MUNICIPAL_RESULTS_TABLE = "municipal_results"
MUNICIPAL_TARGETS_TABLE = "municipal_targets"
MESSAGES_TABLE = "queue_messages"
METRIC_POINTS_TABLE = "metric_points"
DELIVERIES_TABLE = "metric_deliveries"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """The path by which a stream reads one input table, be it a file or a folder of files.

    A stream takes a single file only by a pattern; this one matches the table's name alone.
    """
    return f"{source_dir.rstrip('/')}/{name}[.]parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(source_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that need scratch space (stream checkpoints, landing folders,
    lineage cuts) work below it, never in a machine-local temp folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                               "folder shared by the cluster")
        # A single-machine session has no cluster folder to share; its own
        # temporary folder is as durable as the session itself.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="indicia-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/indicia-{purpose}-{uuid.uuid4().hex[:12]}"

"""Threshold alarms over metric points, one UTC hour per evaluation.

An alarm aggregates one metric over tumbling hours (pooled across
dimensions) and compares the statistic with a threshold.  An hour without
points gives no row and does not fire.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from indicia.monitoring.metrics import PRODUCTION_NAMESPACE

_OPS = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b,
        "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}
_STATS = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}

# (alarm name, metric, statistic, comparison, threshold, statistic column)
QUALITY_ALARM = ("quality", "QualidadeChecksFalhos", "sum", ">=", 1.0, "failed_sum")
INGEST_ALARM = ("ingest", "IngestaoSucesso", "min", "<", 1.0, "min_value")


def hourly_alarm(points: DataFrame, metric: str, stat: str, op: str, threshold: float,
                 stat_name: str, namespace: str = PRODUCTION_NAMESPACE) -> DataFrame:
    """Per UTC hour with points: points, the statistic, and whether it fires."""
    hour = F.window("ts", "1 hour").start
    g = (points.where((F.col("namespace") == F.lit(namespace)) & (F.col("metric_name") == F.lit(metric)))
         .groupBy(hour.alias("hour_start"))
         .agg(F.count(F.lit(1)).alias("points"), _STATS[stat]("value").alias(stat_name)))
    return g.withColumn("firing", F.coalesce(_OPS[op](F.col(stat_name), F.lit(threshold)), F.lit(False)))


def alarm_quality(points: DataFrame, namespace: str = PRODUCTION_NAMESPACE) -> DataFrame:
    """Fires in an hour whose failed-check points sum to 1 or more."""
    _, metric, stat, op, thr, col = QUALITY_ALARM
    return hourly_alarm(points, metric, stat, op, thr, col, namespace)


def alarm_ingest(points: DataFrame, namespace: str = PRODUCTION_NAMESPACE) -> DataFrame:
    """Fires in an hour where any table's success flag is below 1."""
    _, metric, stat, op, thr, col = INGEST_ALARM
    return hourly_alarm(points, metric, stat, op, thr, col, namespace)


def alarm_state_history(points: DataFrame, namespace: str = PRODUCTION_NAMESPACE) -> DataFrame:
    """State changes of each alarm, hour by hour; hours without data are OK.

    Works on the hours that have points only (an hour table, bounded by the
    time span, not by the data volume): between two such hours the gap is
    OK, so a change can happen only at the hour after an ALARM hour that is
    followed by a gap, or at an hour with points whose state differs from
    the hour before it.  No calendar of empty hours is generated.
    """
    parts = []
    for name, metric, stat, op, thr, col in (QUALITY_ALARM, INGEST_ALARM):
        h = hourly_alarm(points, metric, stat, op, thr, col, namespace).select(
            F.lit(name).alias("alarm_name"), "hour_start", "firing")
        parts.append(h)
    hours = parts[0].unionByName(parts[1])
    w = Window.partitionBy("alarm_name").orderBy("hour_start")
    prev_hour = F.lag("hour_start").over(w)
    prev_firing = F.lag("firing").over(w)
    state = F.when(F.col("firing"), F.lit("ALARM")).otherwise(F.lit("OK"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    with_prev = hours.select("alarm_name", "hour_start", "firing", state.alias("state"),
                             prev_hour.alias("prev_hour"), prev_firing.alias("prev_firing"))
    gap = F.col("prev_hour") + one_hour < F.col("hour_start")
    # Previous hour's state: the previous data hour's if adjacent, else OK (a gap).
    prev_state_alarm = F.when(gap, F.lit(False)).otherwise(F.col("prev_firing"))
    events = F.array(
        # The gap after an ALARM hour turns the alarm OK.
        F.when(gap & F.col("prev_firing"),
               F.struct((F.col("prev_hour") + one_hour).alias("hour_start"), F.lit("OK").alias("state"))),
        # This hour: the first hour, or a state that differs from the hour before.
        F.when(F.col("prev_hour").isNull() | (F.col("firing") != prev_state_alarm),
               F.struct(F.col("hour_start").alias("hour_start"), F.col("state").alias("state"))),
    )
    return (with_prev.select("alarm_name", F.explode(events).alias("e"))
            .where(F.col("e").isNotNull())
            .select("alarm_name", "e.hour_start", "e.state"))


_UPDATE = ("alarm_name string, namespace string, hour long, batch_id long, points long, value double, state string, "
           "previous_state string")
_HOUR_STATE = "points long, value double, state string"


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per alarm, namespace, hour and delivery batch among the points of each frame."""
    keys = ["alarm_name", "namespace", "hour", "batch_id"]
    for frame in batches:
        yield frame.groupby(keys, dropna=False)["value"].agg(["size", "sum", "min"]).reset_index().rename(columns={"size": "points"})


def _joined(stat: str, a: float, b: float) -> float:
    """The statistic over two parts of an hour; the least value skips NaN."""
    if stat == "sum":
        return a + b
    return b if a != a or b < a else a


def _revise(key: tuple, frames: Iterator[pd.DataFrame], known: GroupState) -> Iterator[pd.DataFrame]:
    """One row for each delivery batch that brings points of an alarm's hour."""
    name, namespace, hour = key
    _, _, stat, op, threshold, _ = QUALITY_ALARM if name == QUALITY_ALARM[0] else INGEST_ALARM
    batches: dict[int, tuple[int, float]] = {}
    for frame in frames:
        for batch, size, brought in zip(frame["batch_id"].tolist(), frame["points"].tolist(), frame[stat].tolist()):
            before = batches.get(batch)
            batches[batch] = (size, brought) if before is None else (before[0] + size, _joined(stat, before[1], brought))
    points, value, state = known.get if known.exists else (0, None, None)
    out = []
    for batch, (size, brought) in sorted(batches.items()):
        points += size
        value = brought if value is None else _joined(stat, value, brought)
        previous, state = state, "ALARM" if _OPS[op](value, threshold) else "OK"
        out.append((name, namespace, hour, batch, points, value, state, previous))
    known.update((points, value, state))
    yield pd.DataFrame(out, columns=["alarm_name", "namespace", "hour", "batch_id", "points", "value", "state",
                                     "previous_state"])


def alarm_updates(deliveries: DataFrame) -> DataFrame:
    """Both alarms over a stream of delivered points, hour by hour in every namespace.

    Each delivery batch gives one row per hour that it brings points for, with the points and the
    statistic so far, the hour's state, and its state before.  A point revises its hour however late it
    comes, so the state of an hour (three values) is kept for good; a long-running stream should keep
    it in the RocksDB state store.  Batches arrive in rising ``batch_id``.  Write in append mode.
    """
    name = F.when(F.col("metric_name") == QUALITY_ALARM[1], QUALITY_ALARM[0]).when(
        F.col("metric_name") == INGEST_ALARM[1], INGEST_ALARM[0])
    points = deliveries.select(name.alias("alarm_name"), "namespace", F.floor(F.unix_seconds("ts") / 3600).alias("hour"),
                               "batch_id", "value").where("alarm_name is not null")
    # An hour may hold a large share of all points, so they are added up before they meet in its group.
    gathered = points.mapInPandas(_gathered, "alarm_name string, namespace string, hour long, batch_id long, points long, "
                                             "sum double, min double")
    updates = gathered.groupBy("alarm_name", "namespace", "hour").applyInPandasWithState(
        _revise, _UPDATE, _HOUR_STATE, "append", GroupStateTimeout.NoTimeout)
    return updates.select("alarm_name", "namespace", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                          "batch_id", "points", "value", "state", "previous_state")


def run_alarm_updates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      file_glob: str = "*.parquet") -> None:
    """Evaluate the deliveries that have come in since the last run, and append the updates to ``out_dir``.

    The checkpoint and the files' own log make each update appear once, also after a restart.
    """
    schema = ("batch_id long, namespace string, metric_name string, value double, unit string, ts timestamp, "
              "dimensions map<string, string>")
    deliveries = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(source_dir)
    (alarm_updates(deliveries).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
     .option("path", out_dir).trigger(availableNow=True).start().awaitTermination())

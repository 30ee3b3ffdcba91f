"""Metric points from run results, and their hourly roll-up.

A metric point is (namespace, metric_name, value, unit, ts, dimensions).
Run results (ingest audit, quality verdicts, stream counts) become points
by projection and unpivot; points are appended to a metric table that the
alarms read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTION_NAMESPACE = "IndicadoresLeitura"

METRIC_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("dimensions", T.MapType(T.StringType(), T.StringType())),
])

TABLE_DIMENSION = "Tabela"


def _metric(name: str, value: Column, unit: str) -> Column:
    return F.struct(F.lit(name).alias("metric_name"), value.cast("double").alias("value"),
                    F.lit(unit).alias("unit"))


def ingest_metrics_wide(audit: DataFrame) -> DataFrame:
    """Per table: rows ingested (0 when missing), success flag and seconds."""
    return audit.select(
        F.col("table_name").alias("tabela"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("double").alias("registros"),
        F.when(F.col("ok"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("sucesso"),
        F.greatest(F.coalesce(F.col("seconds"), F.lit(0.0)), F.lit(0.0)).cast("double")
        .alias("tempo_segundos"))


def ingest_metric_rows(audit: DataFrame, with_time: bool = True) -> DataFrame:
    """Long form: RegistrosIngeridos, IngestaoSucesso (and TempoIngestao)
    per table, with the table as ``tabela``."""
    wide = ingest_metrics_wide(audit)
    items = [_metric("RegistrosIngeridos", F.col("registros"), "Count"),
             _metric("IngestaoSucesso", F.col("sucesso"), "None")]
    if with_time:
        items.append(_metric("TempoIngestao", F.col("tempo_segundos"), "Seconds"))
    return (wide.select("tabela", F.explode(F.array(*items)).alias("m"))
            .select("m.metric_name", "tabela", "m.value", "m.unit"))


def quality_metric_rows(verdicts: DataFrame) -> DataFrame:
    """QualidadeChecksTotal, QualidadeChecksFalhos and QualidadeTaxaSucesso
    (passed / total * 100, 0 when no check ran)."""
    agg = verdicts.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(~F.col("passed")).alias("failed"),
                       F.count_if(F.col("passed")).alias("ok"))
    rate = F.coalesce(F.try_divide(F.col("ok").cast("double"), F.col("total").cast("double"))
                      * F.lit(100.0), F.lit(0.0))
    items = [_metric("QualidadeChecksTotal", F.col("total"), "Count"),
             _metric("QualidadeChecksFalhos", F.col("failed"), "Count"),
             _metric("QualidadeTaxaSucesso", rate, "Percent")]
    return agg.select(F.explode(F.array(*items)).alias("m")).select("m.*")


def to_points(rows: DataFrame, namespace: str = PRODUCTION_NAMESPACE,
              ts: dt.datetime | None = None) -> DataFrame:
    """Metric rows (metric_name, value, unit, optional tabela) as points.

    ``tabela`` becomes the ``Tabela`` dimension; rows without it carry no
    dimensions.  ``ts`` defaults to the time the query runs.
    """
    stamp = F.lit(ts).cast("timestamp") if ts is not None else F.current_timestamp()
    dims = (F.when(F.col("tabela").isNotNull(),
                   F.create_map(F.lit(TABLE_DIMENSION), F.col("tabela")))
            if "tabela" in rows.columns else F.lit(None))
    return rows.select(F.lit(namespace).alias("namespace"), "metric_name",
                       F.col("value").cast("double").alias("value"), "unit",
                       stamp.alias("ts"),
                       dims.cast("map<string,string>").alias("dimensions"))


def append_points(points: DataFrame, path: str) -> None:
    """Append points to the metric table (never rewriting earlier ones)."""
    points.select(*[F.col(f.name).cast(f.dataType) for f in METRIC_SCHEMA.fields]).write.mode(
        "append").parquet(path)


def hourly_rollup(points: DataFrame) -> DataFrame:
    """Samples, sum, min, max and mean per namespace, metric and UTC hour.

    Points of every dimension value are pooled; a point stored out of time
    order still falls in its own hour, since hours come from ``ts``.
    """
    hour = F.window("ts", "1 hour").start
    return (points.groupBy("namespace", "metric_name", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("samples"), F.sum("value").alias("sum_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value")))

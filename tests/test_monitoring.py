"""Metric points and alarms: the worked hours, the state history."""

from __future__ import annotations

import datetime as dt

from support import assert_same_rows
from indicia.monitoring import (
    METRIC_SCHEMA,
    alarm_ingest,
    alarm_quality,
    alarm_state_history,
    quality_metric_rows,
    to_points,
)

NS = "IndicadoresLeitura"
H = dt.datetime(2024, 3, 1, 10, 0, 0)


def _points(spark, rows):
    return spark.createDataFrame(
        [(NS, name, float(v), "Count", ts, dims) for name, v, ts, dims in rows], METRIC_SCHEMA)


def worked(spark):
    # Metric points made up for the test: two quiet hours, one hour where a
    # check fails and a table's ingest fails, a gap, then another failure.
    m = dt.timedelta(minutes=1)
    return _points(spark, [
        ("QualidadeChecksFalhos", 0, H + m, None), ("QualidadeChecksFalhos", 0, H + 2 * m, None),
        ("QualidadeChecksFalhos", 0, H + 61 * m, None), ("QualidadeChecksFalhos", 1, H + 62 * m, None),
        ("IngestaoSucesso", 1, H + m, {"Tabela": "uf"}), ("IngestaoSucesso", 1, H + 2 * m, {"Tabela": "municipio"}),
        ("IngestaoSucesso", 1, H + 61 * m, {"Tabela": "uf"}),
        ("IngestaoSucesso", 0, H + 62 * m, {"Tabela": "municipio"}),
        ("QualidadeChecksFalhos", 5, H + 200 * m, None),
    ])


def test_worked_hours(spark):
    pts = worked(spark)
    q = alarm_quality(pts).collect()
    assert_same_rows(q, [(H, 2, 0.0, False), (H + dt.timedelta(hours=1), 2, 1.0, True),
                         (H + dt.timedelta(hours=3), 1, 5.0, True)])
    i = alarm_ingest(pts).collect()
    assert_same_rows(i, [(H, 2, 1.0, False), (H + dt.timedelta(hours=1), 2, 0.0, True)])


def test_state_history_treats_gaps_as_ok(spark):
    got = alarm_state_history(worked(spark)).collect()
    hour = dt.timedelta(hours=1)
    assert_same_rows(got, [
        ("quality", H, "OK"), ("quality", H + hour, "ALARM"), ("quality", H + 2 * hour, "OK"),
        ("quality", H + 3 * hour, "ALARM"),
        ("ingest", H, "OK"), ("ingest", H + hour, "ALARM"),
    ])


def test_quality_metrics_rate(spark):
    verdicts = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", True)],
                                     "check_name string, passed boolean")
    rows = {r["metric_name"]: r["value"] for r in quality_metric_rows(verdicts).collect()}
    assert rows == {"QualidadeChecksTotal": 4.0, "QualidadeChecksFalhos": 1.0,
                    "QualidadeTaxaSucesso": 75.0}
    empty = spark.createDataFrame([], "check_name string, passed boolean")
    rows = {r["metric_name"]: r["value"] for r in quality_metric_rows(empty).collect()}
    assert rows["QualidadeTaxaSucesso"] == 0.0
    pts = to_points(quality_metric_rows(verdicts), NS, H)
    assert pts.where("dimensions is not null").count() == 0 and pts.count() == 3

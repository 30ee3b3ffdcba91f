"""Jobs that revise what was known: snapshot changes, alarm updates, streamed rates, simulated rates.

All rows are invented, with results worked out by hand or by plain Python.
"""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest

from support import assert_same_rows
from indicia.monitoring.alarms import run_alarm_updates
from indicia.plans import analysis
from indicia.sources import snapshot_changes, write_snapshot
from indicia.streaming.envelope import with_measures

NAN = float("nan")


def test_changes_between_snapshots(spark, scratch_dir):
    table = lambda rows: spark.createDataFrame(rows, "ano long, id long, rede double, taxa double")
    old = [(1, 1, 5.0, 1.0), (1, 1, 5.0, 1.0), (1, 2, None, NAN), (1, 3, 5.0, 3.0), (1, 4, NAN, 4.0), (1, 5, None, 5.0)]
    new = [(1, 1, 5.0, 1.0), (1, 2, None, NAN), (1, 3, 5.0, 3.0), (1, 3, 5.0, None), (1, 4, NAN, 4.5), (1, 6, None, None)]
    write_snapshot(table(old), scratch_dir, "t", "2024-07-01")
    write_snapshot(table(new), scratch_dir, "t", "2024-07-02")
    keys = ["ano", "id", "rede"]
    assert_same_rows(snapshot_changes(spark, scratch_dir, "t", keys, "2024-07-01", "2024-07-02").collect(),
                     [(1, 3, 5.0, "revised", 1, 2), (1, 4, NAN, "revised", 1, 1), (1, 5, None, "removed", 1, 0),
                      (1, 6, None, "added", 0, 1)])
    assert snapshot_changes(spark, scratch_dir, "t", keys, "2024-07-01", "2024-07-01").count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        snapshot_changes(spark, scratch_dir, "t", keys, "2024-07-01", "2024-07-03")


def test_alarm_updates_over_files_and_restarts(spark, scratch_dir):
    draw, start = random.Random(5), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    metrics = {"QualidadeChecksFalhos": (0.0, 0.0, 2.0), "IngestaoSucesso": (1.0, 1.0, 1.0, 0.0), "TempoIngestao": (9.0,)}
    points = []
    for batch in range(0, 60, 2):
        for _ in range(draw.randint(1, 8)):
            metric = draw.choice(list(metrics))
            points.append((batch, draw.choice("ab"), metric, draw.choice(metrics[metric]), "None",
                           start + dt.timedelta(minutes=draw.randint(0, 300)), None))
    schema = ("batch_id long, namespace string, metric_name string, value double, unit string, ts timestamp, "
              "dimensions map<string, string>")
    for low, high in ((0, 31), (31, 60)):
        part = [p for p in points if low <= p[0] < high]
        draw.shuffle(part)
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch_dir}/in")
        for _ in range(2):  # a run without news adds nothing
            run_alarm_updates(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")

    want, known = [], {}
    for batch in sorted({p[0] for p in points}):
        brought = {}
        for _, namespace, metric, value, _, ts, _ in (p for p in points if p[0] == batch and p[2] != "TempoIngestao"):
            alarm = "quality" if metric == "QualidadeChecksFalhos" else "ingest"
            brought.setdefault((alarm, namespace, ts.replace(minute=0)), []).append(value)
        for key, values in brought.items():
            seen, before = known.get(key, ([], None))
            seen = seen + values
            value = sum(seen) if key[0] == "quality" else min(seen)
            state = "ALARM" if (value >= 1) == (key[0] == "quality") else "OK"
            known[key] = seen, state
            want.append((key[0], key[1], int(key[2].timestamp()), batch, len(seen), value, state, before))
    found = spark.read.parquet(f"{scratch_dir}/out").selectExpr(
        "alarm_name", "namespace", "unix_seconds(hour_start)", "batch_id", "points", "value", "state", "previous_state")
    assert_same_rows(found.collect(), want)


def test_streamed_rates_weigh_pupils(spark):
    body = lambda rate, pupils, rede='"Total"': (
        '{"dados": {"rede": %s, "taxa_alfabetizacao": %s, "total_alunos_avaliados": %s}}' % (rede, rate, pupils))
    rows = [("2024", "AA", body(50, 100)), ("2024", "AA", body(80.0, 200)), ("2024", "AA", body('"9"', 5)),
            ("2024", "AA", body(9, 0)), (None, "AA", body(9, "null", "null")), ("2023", "BB", body(10, 1))]
    latest = with_measures(spark.createDataFrame(rows, "ano string, uf string, body string"))
    results = spark.createDataFrame([(2024, "AA", "Total", 60.0), (2024, "AA", "Total", 62.0), (2024, "AA", "Total", None),
                                     (2023, "BB", None, 1.0)],
                                    "ano long, sigla_uf string, rede string, taxa_alfabetizacao double")
    assert_same_rows(analysis.streamed_state_rates(latest, results).collect(),
                     [("2024", "AA", "Total", 4, 70.0, 61.0, 9.0), (None, "AA", None, 1, None, None, None),
                      ("2023", "BB", "Total", 1, 10.0, None, None)])


SILVER = ("ano long, id_municipio string, rede string, taxa_alfabetizacao double, meta_alfabetizacao_2030 double, "
          "percentual_participacao double")


def test_intervention_lifts_only_critical_rates(spark):
    rows = spark.createDataFrame([
        (2024, "1100001", "Total", 35.0, 44.0, None), (2024, "1100002", "Total", 20.0, 90.0, None),
        (2024, "1200003", "Total", 40.0, 40.0, None), (2024, "1200004", "Total", None, 10.0, None),
        (2023, "1100001", "Total", 1.0, 1.0, None), (2024, "1100001", "Estadual", 1.0, 1.0, None),
        (2024, "2100001", "Total", None, None, None)], SILVER)
    assert_same_rows(analysis.intervention_simulation(rows).collect(),
                     [("1", 4, 2, 95 / 3, 115 / 3, 1, 1, 2), ("2", 1, 0, None, None, 0, 0, 0)])
    same = analysis.intervention_simulation(rows, gain=0).collect()
    assert all(r.mean_before == r.mean_after and r.on_target_before == r.on_target_after for r in same)


def test_factors_that_explain_the_rates(spark):
    rows = spark.createDataFrame([(year, f"{state}0000{i}", "Total", rate, None, part) for i in range(5) for state, rate in
                                  (("11", 40.0), ("23", 60.0)) for year, part in ((2023, None), (2024, 81.0 + i))], SILVER)
    found = {(r.factor, r.level): tuple(r)[2:] for r in analysis.literacy_rate_factors(rows).collect()}
    assert found == {("state", "11"): (10, 40.0, -10.0, 1.0), ("state", "23"): (10, 60.0, 10.0, 1.0),
                     ("network", "Total"): (20, 50.0, 0.0, 0.0), ("year", "2023"): (10, 50.0, 0.0, 0.0),
                     ("year", "2024"): (10, 50.0, 0.0, 0.0), ("participation", "80+"): (10, 50.0, 0.0, 0.0)}

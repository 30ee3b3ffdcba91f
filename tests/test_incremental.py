"""Municipal silver from changes: the same rows as a full rebuild.  All rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from support import assert_same_rows
from indicia.cli import main
from indicia.plans.incremental import RECOMPUTED, refresh_municipalities
from indicia.plans.jobs import silver_tables
from indicia.sources import SILVER_DATE, bronze_root, read_snapshot, write_snapshot

NAN = float("nan")
OLD, NEW = "2024-07-01", "2024-07-02"
RESULTS = "ano long, id_municipio long, rede double, nome_municipio string, taxa_alfabetizacao double, proporcao_aluno_nivel_0 double"
TARGETS = ("ano long, id_municipio long, rede string, taxa_alfabetizacao double, meta_alfabetizacao_2029 double, "
           "meta_alfabetizacao_2030 double, nivel_alfabetizacao double, percentual_participacao double")

RESULTS_BEFORE = [
    (2024, 1, 5.0, "same", 50.0, None), (2024, 1, 5.0, "same", 50.0, None), (2024, 2, 5.0, "revised", 50.0, 1.0),
    (2024, 3, 5.0, "removed", 50.0, 1.0), (2024, 4, None, "no network", NAN, NAN), (2024, None, 5.0, "no id", 1.0, 1.0),
    (2024, 5, 5.0, "target moves", 9.0, 0.0), (2024, 6, 5.0, "target's rate only", 9.0, 0.0),
    (2024, 7, 5.0, "target repeats", 9.0, 0.0), (2024, 8, 2.0, "null moves", 9.0, 0.0), (2024, 9, 5.0, "fill only", 9.0, None)]
RESULTS_AFTER = [
    (2024, 1, 5.0, "same", 50.0, None), (2024, 2, 5.0, "revised", 51.0, 1.0), (2024, 2, 5.0, "revised", 50.0, 1.0),
    (2024, 4, None, "no network", NAN, NAN), (2024, None, 5.0, "no id", 2.0, 1.0), (2024, 10, 5.0, "added", None, 1.0),
    *RESULTS_BEFORE[6:10], (2024, 9, 5.0, "fill only", 9.0, 0.0)]
TARGETS_BEFORE = [
    (2024, 1, "5", 1.0, 60.0, 70.0, 1.0, 90.0), (2024, 5, "5", 1.0, 60.0, 70.0, 1.0, 90.0), (2024, 6, "5", 1.0, 60.0, 70.0, 1.0, 90.0),
    (2024, 7, "5", 1.0, 60.0, 70.0, 1.0, 90.0), (2024, 8, "2", 1.0, 60.0, None, 1.0, 90.0), (2024, 77, "5", 1.0, 1.0, 1.0, 1.0, 1.0)]
TARGETS_AFTER = [
    (2024, 1, "5", 1.0, 60.0, 70.0, 1.0, 90.0), (2024, 5, "5", 1.0, 60.0, 71.0, 1.0, 90.0), (2024, 6, "5", 2.0, 60.0, 70.0, 1.0, 90.0),
    (2024, 7, "5", 1.0, 60.0, 70.0, 1.0, 90.0), (2024, 7, "5", 3.0, 60.0, 70.0, 1.0, 90.0), (2024, 8, "2", 1.0, None, 60.0, 1.0, 90.0)]


def _stage(spark, root, date, results, targets, schema=RESULTS):
    write_snapshot(spark.createDataFrame(results, schema), bronze_root(root), "municipio", date)
    write_snapshot(spark.createDataFrame(targets, TARGETS), bronze_root(root), "meta_municipio", date)


def _rebuilt(spark, root, date):
    bronze = {t: read_snapshot(spark, bronze_root(root), t, date) for t in ("municipio", "meta_municipio")}
    states = spark.createDataFrame([], RESULTS.replace("id_municipio long", "sigla_uf string"))
    goals = spark.createDataFrame([], TARGETS.replace("id_municipio long", "sigla_uf string"))
    return silver_tables(states, goals, bronze["municipio"], bronze["meta_municipio"])[1]


def _first_silver(spark, root):
    write_snapshot(_rebuilt(spark, root, OLD), f"{root}/silver", "municipio", OLD, SILVER_DATE)


def _by_key(rows):
    out = defaultdict(Counter)
    for row in rows:
        out[row[:3]][str(row)] += 1
    return out


def test_equals_a_rebuild_and_names_what_it_carried(spark, scratch_dir):
    _stage(spark, scratch_dir, OLD, RESULTS_BEFORE, TARGETS_BEFORE)
    _stage(spark, scratch_dir, NEW, RESULTS_AFTER, TARGETS_AFTER)
    _first_silver(spark, scratch_dir)
    before = [tuple(r) for r in _rebuilt(spark, scratch_dir, OLD).collect()]
    after = [tuple(r) for r in _rebuilt(spark, scratch_dir, NEW).collect()]
    old, new = _by_key(before), _by_key(after)
    for _ in range(2):  # a rerun gives the same
        got = refresh_municipalities(spark, scratch_dir, OLD, NEW)
        assert_same_rows(got.collect(), [(*row, old[row[:3]] == new[row[:3]]) for row in after])
    assert {r.id_municipio for r in got.where("carried").collect()} == {"1", "4", "6", "9"}
    anew = read_snapshot(spark, f"{scratch_dir}/silver", RECOMPUTED, NEW, SILVER_DATE)
    assert {r.id_municipio for r in anew.collect()} == {None, "2", "3", "5", "6", "7", "8", "9", "10", "77"}
    assert_same_rows(read_snapshot(spark, f"{scratch_dir}/silver", "municipio", OLD, SILVER_DATE).collect(), before)


def test_without_changes_every_row_is_carried(spark, scratch_dir):
    for date in (OLD, NEW):
        _stage(spark, scratch_dir, date, RESULTS_BEFORE, TARGETS_BEFORE)
    _first_silver(spark, scratch_dir)
    assert main(["silver-update", "--root", scratch_dir, "--since", OLD, "--date", NEW]) == 0
    got = refresh_municipalities(spark, scratch_dir, OLD, NEW)
    assert got.where("not carried").count() == 0 and got.count() == 10
    assert read_snapshot(spark, f"{scratch_dir}/silver", RECOMPUTED, NEW, SILVER_DATE).count() == 0


def test_a_new_column_rebuilds_all_rows(spark, scratch_dir):
    _stage(spark, scratch_dir, OLD, RESULTS_BEFORE, TARGETS_BEFORE)
    _stage(spark, scratch_dir, NEW, [(*row, 3.0) for row in RESULTS_BEFORE], TARGETS_BEFORE, RESULTS + ", media_portugues double")
    _first_silver(spark, scratch_dir)
    got = refresh_municipalities(spark, scratch_dir, OLD, NEW)
    assert_same_rows(got.drop("carried").collect(), _rebuilt(spark, scratch_dir, NEW).collect())
    assert got.where("carried").count() == 0


def test_absent_snapshots_fail_and_empty_ones_do_not(spark, scratch_dir):
    _stage(spark, scratch_dir, OLD, RESULTS_BEFORE, TARGETS_BEFORE)
    _first_silver(spark, scratch_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_municipalities(spark, scratch_dir, OLD, NEW)
    with pytest.raises(ValueError, match="to itself"):
        refresh_municipalities(spark, scratch_dir, OLD, OLD)
    _stage(spark, scratch_dir, NEW, [], [])
    assert refresh_municipalities(spark, scratch_dir, OLD, NEW).count() == 0

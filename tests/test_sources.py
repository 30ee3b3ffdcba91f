"""Snapshots, CSV scan and manifest ingest on a fresh folder per test."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows
from indicia.sources import (
    bronze_batch_ingest,
    bronze_root,
    csv_scan,
    infer_numeric_types,
    read_audit,
    read_snapshot,
    snapshot_history,
    write_snapshot,
)


def test_snapshot_rerun_replaces_only_its_date(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    assert write_snapshot(df, scratch_dir, "t", "2024-07-01") == 3
    write_snapshot(df.where("k = 2"), scratch_dir, "t", "2024-07-02")
    assert_same_rows(read_snapshot(spark, scratch_dir, "t", "2024-07-01").collect(),
                     [(1, "a"), (1, "a"), (2, "b")])
    # Same-day rerun with less data, then with none: the old rows are gone.
    write_snapshot(df.where("k = 1"), scratch_dir, "t", "2024-07-01")
    assert read_snapshot(spark, scratch_dir, "t", "2024-07-01").count() == 2
    write_snapshot(df.where("k = 3"), scratch_dir, "t", "2024-07-01")
    back = read_snapshot(spark, scratch_dir, "t", "2024-07-01")
    assert back.count() == 0 and back.columns == ["k", "v"]
    assert read_snapshot(spark, scratch_dir, "t", "2024-07-02").count() == 1
    hist = {(r["snapshot_date"].isoformat(), r["rows"]) for r in
            snapshot_history(spark, scratch_dir, ["t"]).collect()}
    assert hist == {("2024-07-01", 0), ("2024-07-02", 1)}


def test_missing_snapshot_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_snapshot(spark, scratch_dir, "t", "2024-01-01").collect()


def _gz(path, text):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_scan_types_and_keeps_text(spark, scratch_dir):
    # Made-up rows: a quoted field with a comma, doubled quotes and a line
    # break, padded numbers, junk measures and empty fields.
    text = ('ano,sigla_uf,rede,taxa,media,nome\n'
            '2023,AA,5,50.5, 751.0 ,"Vila ""Nova"", de cima"\n'
            '2024,BB,,1e2,n/d,"linha\nquebrada"\n'
            '2024,CC,3,,487.5,\n')
    path = _gz(os.path.join(scratch_dir, "t.csv.gz"), text)
    df = csv_scan(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("ano", "bigint"), ("sigla_uf", "string"), ("rede", "bigint"), ("taxa", "double"),
        ("media", "string"), ("nome", "string")]
    assert_same_rows(df.collect(), [
        (2023, "AA", 5, 50.5, " 751.0 ", 'Vila "Nova", de cima'),
        (2024, "BB", None, 100.0, "n/d", "linha\nquebrada"),
        (2024, "CC", 3, None, "487.5", None)])


def test_csv_scan_null_tokens(spark, scratch_dir):
    path = _gz(os.path.join(scratch_dir, "t.csv.gz"), "a,b\nNA,1\n2,n/d\n")
    assert csv_scan(spark, path).dtypes == [("a", "string"), ("b", "string")]
    typed = csv_scan(spark, path, null_tokens=("NA", "n/d"))
    assert typed.dtypes == [("a", "bigint"), ("b", "bigint")]
    assert_same_rows(typed.collect(), [(None, 1), (2, None)])


def test_ingest_reports_missing_files_and_appends_audit(spark, scratch_dir):
    path = _gz(os.path.join(scratch_dir, "uf.csv.gz"), "ano,sigla_uf\n2023,AA\n2023,AA\n")
    manifest = {"uf": path, "meta_uf": os.path.join(scratch_dir, "absent.csv.gz")}
    root = os.path.join(scratch_dir, "lake")
    status = {r["table_name"]: r for r in
              bronze_batch_ingest(spark, manifest, root, "2024-07-01", "test").collect()}
    assert status["uf"]["ok"] and status["uf"]["rows"] == 2 and status["uf"]["columns"] == 2
    assert not status["meta_uf"]["ok"] and status["meta_uf"]["rows"] is None
    assert not os.path.exists(os.path.join(bronze_root(root), "meta_uf"))
    bronze_batch_ingest(spark, manifest, root, "2024-07-01", "test")
    audit = read_audit(spark, root)
    assert audit.count() == 4
    assert audit.where(F.col("ok")).agg(F.min("bytes")).first()[0] > 0


def test_unparsable_file_stops_the_ingest(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad.csv.gz")
    # A deliberately corrupted gzip file, made up for the test.
    with open(bad, "wb") as f:
        f.write(b"\x1f\x8b this is not gzip")
    with pytest.raises(Exception):
        bronze_batch_ingest(spark, {"uf": bad}, os.path.join(scratch_dir, "lake"), "2024-07-01", "t")


def test_a_stopped_rerun_leaves_the_snapshot_and_a_faulty_one_is_undone(spark, scratch_dir):
    from indicia.sources import read_snapshot, replaced_snapshots, roll_back_snapshot, write_snapshot

    read = lambda date="2024-07-01": sorted(r.id for r in read_snapshot(spark, scratch_dir, "t", date).collect())
    write_snapshot(spark.range(5), scratch_dir, "t", "2024-07-01")
    write_snapshot(spark.range(9), scratch_dir, "t", "2024-07-02")
    with pytest.raises(Exception, match="stopped"):
        failing = spark.range(100, 108, numPartitions=4).selectExpr("if(id < 106, id, raise_error('stopped')) AS id")
        write_snapshot(failing, scratch_dir, "t", "2024-07-01")
    assert read() == [0, 1, 2, 3, 4] and replaced_snapshots(spark, scratch_dir, "t", "2024-07-01") == []
    write_snapshot(spark.range(2), scratch_dir, "t", "2024-07-01")
    write_snapshot(spark.range(0), scratch_dir, "t", "2024-07-01")
    assert read() == []
    first, second = replaced_snapshots(spark, scratch_dir, "t", "2024-07-01")
    assert roll_back_snapshot(spark, scratch_dir, "t", "2024-07-01") == second and read() == [0, 1]
    roll_back_snapshot(spark, scratch_dir, "t", "2024-07-01", first)
    assert read() == [0, 1, 2, 3, 4] and read("2024-07-02") == list(range(9))
    with pytest.raises(ValueError, match="no such earlier delivery"):
        roll_back_snapshot(spark, scratch_dir, "t", "2024-07-02")


def test_inferred_types_of_numbers_in_every_notation(spark):
    rows = [("1", "1.5", "+7", "9", "1.5", "1.5", None), ("-2", "2", "9223372036854775808", ".5e3", "1.5d", " 2.5", None)]
    text = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    assert [t.simpleString() for t in infer_numeric_types(text).values()] == [
        "bigint", "double", "double", "double", "string", "string", "string"]

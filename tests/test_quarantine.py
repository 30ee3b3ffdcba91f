"""Rows parted by fitness for use.  All rows are made up."""

from __future__ import annotations

from support import assert_same_rows
from indicia.quality.quarantine import ACCEPTED, QUARANTINED, RUN_DATE, quarantine
from indicia.sources import read_snapshot

NAN = float("nan")
SCHEMA = "id long, rede double, taxa_alfabetizacao double, media_portugues double"


def _run(spark, root, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    quarantine(table, root, "2024-07-01", ["id", "rede"], ["rede", "taxa_alfabetizacao"])
    return [read_snapshot(spark, root, t, "2024-07-01", RUN_DATE).collect() for t in (ACCEPTED, QUARANTINED)]


def test_each_distinct_row_is_in_one_part_and_a_rerun_replaces_both(spark, scratch_dir):
    rows = [(1, 5.0, 0.0, 500.0), (1, 5.0, 0.0, 500.0), (2, 5.0, 100.0, None), (3, 5.0, 100.5, 1000.5), (4, 5.0, NAN, 600.0),
            (4, 5.0, None, 600.0), (5, None, 1.0, 499.0), (5, NAN, 2.0, 600.0), (None, 2.0, 1.0, 600.0), (6, 2.0, 1.0, NAN)]
    accepted, quarantined = _run(spark, scratch_dir, rows)
    assert_same_rows(accepted, [(1, 5.0, 0.0, 500.0, 2), (2, 5.0, 100.0, None, 1), (None, 2.0, 1.0, 600.0, 1), (6, 2.0, 1.0, None, 1)])
    assert_same_rows(quarantined, [
        (3, 5.0, 100.5, 1000.5, ["consistencia"], 1), (4, 5.0, None, 600.0, ["completude"], 2),
        (5, None, 1.0, 499.0, ["completude", "duplicidade", "consistencia"], 1), (5, None, 2.0, 600.0, ["completude", "duplicidade"], 1)])
    assert _run(spark, scratch_dir, []) == [[], []]

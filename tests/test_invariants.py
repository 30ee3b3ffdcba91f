"""Invariants of the operators on generated rows with ties, NULLs and a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_rows
from indicia.operators import enrich_left, rank_desc, rank_desc_by_values, with_position


def _rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.1 else float(rnd.randint(0, 20))
        out.append((i, group, value))
    return out


def test_rank_over_values_equals_window_rank(spark):
    df = spark.createDataFrame(_rows(400, 1), "id long, g string, v double")
    by_values = rank_desc_by_values(df, "v", ["g"], "r").select("id", "r").collect()
    by_window = df.select("id", rank_desc("v", ["g"], "r")).collect()
    assert_same_rows(by_values, by_window)


def test_positions_equal_row_number(spark):
    rows = [(i % 7, f"m{i % 13:02d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "t long, m string, i long").repartition(5)
    got = with_position(df, [F.col("t"), F.col("m"), F.col("i")]).select("i", "position").collect()
    w = Window.orderBy("t", "m", "i")
    want = df.select("i", (F.row_number().over(w) - 1).alias("position")).collect()
    assert_same_rows(got, want)


def test_left_join_keeps_rows_when_right_keys_are_unique(spark):
    left = spark.createDataFrame(_rows(200, 2), "id long, g string, v double")
    right = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0)], "g string, extra double")
    joined = enrich_left(left, right, ["g"], ["extra"])
    assert joined.count() == left.count()
    assert joined.where(F.col("g").isNull() & (F.col("extra") == 3.0)).count() == left.where(
        F.col("g").isNull()).count()


def test_library_plans_hold_no_row_python_udf(spark):
    from indicia import catalog

    folder = __import__("support").scale_dir("0.001")
    for name in ("silver_municipalities", "municipal_rank_within_state", "stream_latest",
                 "quality_suite", "stream_batch_counts", "alarm_state_history"):
        plan = getattr(catalog, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name

"""Column expressions: parsing, codes, rounding, bands."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.functions import (
    classify_gap,
    classify_trend,
    code_text,
    parse_decimal,
    percent_change,
    recode,
    round_half_even,
)


def test_parse_decimal_text(spark):
    values = ["751.0", " 751.0 ", "\t12\n", "n/d", "487,5", "NaN", "1d", "1e3", "-2.5", "+3", ".5",
              "5.", "", None, "Infinity", "1 000"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s", T.StringType())).collect()]
    assert got == [751.0, 751.0, 12.0, None, None, None, None, 1000.0, -2.5, 3.0, 0.5, 5.0, None,
                   None, None, None]


def test_parse_decimal_double_drops_nan(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(parse_decimal("x", T.DoubleType())).collect()] == [1.5, None, None]


def test_code_text_renders_whole_doubles_as_integers(spark):
    df = spark.createDataFrame([(5.0,), (2.5,), (None,), (12345678.0,), (0.0,)], "x double")
    assert [r[0] for r in df.select(code_text("x", T.DoubleType())).collect()] == [
        "5", "2.5", None, "12345678", "0"]


def test_recode_is_exact_and_passes_unknown_codes(spark):
    df = spark.createDataFrame([("5",), ("Pública",), ("pública",), ("9",), (None,), ("0",)], "s string")
    assert [r[0] for r in df.select(recode(F.col("s"))).collect()] == [
        "Total", "Publica", "pública", "9", None, "Nao Identificada"]


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(85.125,), (85.135,), (-0.001,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got[0] == 85.12 and got[1] == round(85.135 * 100) / 100
    assert got[2] == 0.0 and math.copysign(1, got[2]) == 1.0
    assert got[3] == round(2.675 * 100) / 100 and got[4] is None


def test_gap_bands_first_match(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (20.0,), (20.5,), (40.0,), (40.5,), (None,)], "g double")
    assert [r[0] for r in df.select(classify_gap(F.col("g"))).collect()] == [
        "Meta atingida", "Meta atingida", "No caminho", "Em risco", "Em risco", "Crítico", "No caminho"]


def test_trend_and_percent_change(spark):
    df = spark.createDataFrame([(50.0, 80.0), (0.0, 40.0), (45.0, 39.5), (60.0, 60.0), (None, 1.0)],
                               "a double, b double")
    rows = df.select(classify_trend(F.col("b") - F.col("a")),
                     percent_change(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in rows] == ["Avançou", "Avançou", "Regrediu", "Estável", "Estável"]
    assert rows[0][1] == 60.0 and rows[1][1] is None and rows[4][1] is None

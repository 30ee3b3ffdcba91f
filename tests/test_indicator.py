"""The literacy indicator over a few made-up pupils, worked out by hand."""

from __future__ import annotations

from support import assert_same_rows
from indicia.plans.indicator import literacy_indicator

NAN = float("nan")


def test_rates_weigh_every_pupil_the_same(spark):
    rows = [(2024, 1100001, 2.0, 743.0), (2024, 1100001, 2.0, 742.0), (2024, 1100001, 2.0, None), (2024, 1100001, 3.0, 800.0),
            (2024, 1100002, 2.0, 900.0), (2023, 1200001, 3.0, NAN), (2024, None, 5.0, 700.0)]
    got = literacy_indicator(spark.createDataFrame(rows, "ano long, id_municipio long, rede double, nota double"))
    third = 200 / 3
    assert_same_rows(got.collect(), [
        ("municipio", "1100001", 2024, "Municipal", 3, 2, 50.0, 742.5), ("municipio", "1100001", 2024, "Estadual", 1, 1, 100.0, 800.0),
        ("municipio", "1100001", 2024, "Total", 4, 3, third, 2285 / 3), ("municipio", "1100002", 2024, "Municipal", 1, 1, 100.0, 900.0),
        ("municipio", "1100002", 2024, "Total", 1, 1, 100.0, 900.0), ("uf", "11", 2024, "Municipal", 4, 3, third, 795.0),
        ("uf", "11", 2024, "Estadual", 1, 1, 100.0, 800.0), ("uf", "11", 2024, "Total", 5, 4, 75.0, 796.25),
        *((level, entity, 2023, network, 1, 0, None, None) for level, entity in (("municipio", "1200001"), ("uf", "12"))
          for network in ("Estadual", "Total")),
        ("municipio", None, 2024, "Total", 1, 1, 0.0, 700.0), ("uf", None, 2024, "Total", 1, 1, 0.0, 700.0)])
    assert literacy_indicator(got.sparkSession.createDataFrame([], "ano long, id_municipio long, rede double, nota double")).count() == 0

"""Estimating queries against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import scale_dir
from indicia import catalog


def exact_quantile(values, q):
    """Smallest v with at least ceil(q * n) values <= v."""
    s = sorted(values)
    return s[max(math.ceil(q * len(s)), 1) - 1]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_quartiles_within_two_percent(spark, sf):
    folder = scale_dir(sf)
    got = {(r["cod_uf"], r["ano"]): r for r in catalog.municipal_rate_quantiles(spark, folder).collect()}
    clean = (catalog.clean_municipal_results(spark, folder)
             .where((F.col("rede") == "Total") & F.col("taxa_alfabetizacao").isNotNull())
             .select(F.substring("id_municipio", 1, 2).alias("c"), "ano", "taxa_alfabetizacao")
             .toPandas())
    assert len(got) == clean.groupby(["c", "ano"]).ngroups
    for (c, a), g in clean.groupby(["c", "ano"]):
        row = got[(c, a)]
        assert row["n"] == len(g)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            want = exact_quantile(g.taxa_alfabetizacao.tolist(), q)
            assert abs(row[name] - want) <= 0.02 * abs(want), (c, a, name, row[name], want)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_distinct_events_within_five_percent(spark, sf):
    folder = scale_dir(sf)
    from indicia.streaming import valid_events

    msgs = spark.read.parquet(f"{folder}/queue_messages.parquet")
    exact = {(r["data"], r["uf"]): r["n"] for r in valid_events(msgs).groupBy("data", "uf")
             .agg(F.count_distinct("evento_id").alias("n")).collect()}
    got = {(r["data"], r["uf"]): r["distinct_events"]
           for r in catalog.stream_distinct_events_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n

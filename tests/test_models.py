"""Forecasts against a pandas recomputation; profiles against nearest centres."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import scale_dir
from indicia import catalog
from indicia.models import STATE_CODES


@pytest.fixture(scope="module")
def folder():
    return scale_dir("0.01")


def test_forecast_matches_pandas(spark, folder):
    got = {r["id_municipio"]: r for r in catalog.forecast_municipal_rate(spark, folder).collect()}
    s = catalog.silver_municipalities(spark, folder).where(F.col("rede") == "Total").toPandas()
    st = catalog.clean_state_results(spark, folder).where(F.col("rede") == "Total").toPandas()
    state_slope = (st[st.ano == 2024].groupby("sigla_uf").taxa_alfabetizacao.mean()
                   - st[st.ano == 2023].groupby("sigla_uf").taxa_alfabetizacao.mean())
    per_year = s.groupby(["id_municipio", "ano"]).agg(rate=("taxa_alfabetizacao", "mean"),
                                                      target=("meta_alfabetizacao_2030", "max"))
    checked = 0
    for mid, g in per_year.groupby(level=0):
        g = g.droplevel(0)
        before = g.rate.get(2023, float("nan"))
        after = g.rate.get(2024, float("nan"))
        if math.isnan(before) and math.isnan(after):
            assert mid not in got
            continue
        state = state_slope.get(STATE_CODES.get(mid[:2]), float("nan"))
        own = after - before
        if not math.isnan(own) and not math.isnan(state):
            slope = 0.5 * own + 0.5 * state
        elif not math.isnan(own):
            slope = own
        else:
            slope = 0.0 if math.isnan(state) else state
        last, year = (after, 2024) if not math.isnan(after) else (before, 2023)
        f2030 = min(max(last + slope * (2030 - year), 0.0), 100.0)
        row = got[mid]
        assert math.isclose(row["forecast_2030"], f2030, rel_tol=1e-9, abs_tol=1e-9)
        target = g.target.get(2024, float("nan"))
        assert row["at_risk"] == (not math.isnan(target) and f2030 < target)
        checked += 1
    assert checked == len(got)


def test_profiles_are_repeatable(spark, folder):
    a = catalog.cluster_municipal_profiles(spark, folder).select("id_municipio", "cluster")
    b = catalog.cluster_municipal_profiles(spark, folder).select("id_municipio", "cluster")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == catalog.silver_municipalities(spark, folder).where(
        (F.col("rede") == "Total") & (F.col("ano") == 2024)).select("id_municipio").distinct().count()


def test_state_codes_cover_every_municipal_prefix(spark, folder):
    prefixes = {r[0] for r in spark.read.parquet(os.path.join(folder, "municipal_results.parquet"))
                .select(F.substring(F.col("id_municipio").cast("string"), 1, 2)).distinct().collect()}
    assert prefixes <= set(STATE_CODES)

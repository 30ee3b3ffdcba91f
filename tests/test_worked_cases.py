"""Hand-worked states and municipalities: ties, band edges, zero bases,
unmatched networks, rounding at the half, null rates and orphan ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows
from indicia.plans import analysis, cleaning, gold, silver
from indicia.quality import check_completeness, check_duplicates, check_ranges
from indicia.quality.suite import municipal_references

LEVELS = ", ".join(f"proporcao_aluno_nivel_{i} double" for i in range(9))
UF_SCHEMA = f"ano long, sigla_uf string, rede long, taxa_alfabetizacao double, media_portugues string, {LEVELS}"
META_UF_SCHEMA = ("ano long, sigla_uf string, rede string, taxa_alfabetizacao double, "
                  + ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))
                  + ", percentual_participacao double")
MUN_SCHEMA = (f"ano long, id_municipio long, rede double, nome_municipio string, "
              f"taxa_alfabetizacao double, media_portugues double, {LEVELS}")
META_MUN_SCHEMA = ("ano long, id_municipio long, rede string, taxa_alfabetizacao double, "
                   "nivel_alfabetizacao double, "
                   + ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))
                   + ", percentual_participacao double")


def _uf(year, state, network, rate, score, level0):
    return (year, state, network, rate, score, level0) + (1.0,) * 8


def _target(year, entity, network, t2030, rate=None, level=None, muni=False):
    targets = (None,) * 6 + (t2030,)
    if muni:
        return (year, entity, network, rate, level) + targets + (None,)
    return (year, entity, network, rate) + targets + (None,)


@pytest.fixture()
def states(spark):
    # Invented states and values, made up to hit ties, band edges and a zero base.
    uf = spark.createDataFrame([
        _uf(2023, "AA", 5, 50.0, "740", None),
        _uf(2023, "AA", 5, 50.0, "740", 0.0),
        _uf(2023, "BB", 5, 0.0, "700", 1.0),
        _uf(2023, "CC", 5, 60.0, "760", 1.0),
        _uf(2023, "DD", 5, 45.0, "730", 1.0),
        _uf(2024, "AA", 5, 80.0, "790", 1.0),
        _uf(2024, "BB", 5, 40.0, "n/d", 1.0),
        _uf(2024, "CC", 5, 60.0, "1001", 1.0),
        _uf(2024, "DD", 5, 39.5, "500", 1.0),
        _uf(2024, "EE", 5, 60.0, "750", 1.0),
        _uf(2024, "AA", 2, 99.0, "800", 1.0),
        _uf(2024, "AA", 9, None, "499", 1.0),
    ], UF_SCHEMA)
    meta = spark.createDataFrame([
        _target(2024, "AA", "5", 80.0), _target(2024, "BB", "5", 80.0),
        _target(2024, "CC", "5", 80.0), _target(2024, "DD", "5", 80.0),
        _target(2024, "EE", "Pública", 80.0),
    ], META_UF_SCHEMA)
    return uf, meta


def test_clean_states_drops_rows_equal_after_fill(states):
    uf, _ = states
    clean = cleaning.clean_state_results(uf)
    assert clean.count() == 11
    assert clean.where(F.col("rede") == "9").count() == 1
    assert clean.where(F.col("media_portugues").isNull()).count() == 1  # 'n/d'


def test_state_ranking_ties_and_bands(states):
    uf, meta = states
    s = silver.silver_states(cleaning.clean_state_results(uf), cleaning.clean_state_targets(meta))
    got = gold.state_ranking(s).select("ano", "sigla_uf", "distancia_meta_2030", "ranking_nacional",
                                       "situacao_meta_2030").collect()
    want = [
        (2023, "CC", None, 1, "No caminho"), (2023, "AA", None, 2, "No caminho"),
        (2023, "DD", None, 3, "No caminho"), (2023, "BB", None, 4, "No caminho"),
        (2024, "AA", 0.0, 1, "Meta atingida"), (2024, "CC", 20.0, 2, "No caminho"),
        (2024, "EE", None, 2, "No caminho"), (2024, "BB", 40.0, 4, "Em risco"),
        (2024, "DD", 40.5, 5, "Crítico"),
    ]
    assert_same_rows(got, want, ordered=True)


def test_state_evolution_zero_base_and_trends(states):
    uf, meta = states
    s = silver.silver_states(cleaning.clean_state_results(uf), cleaning.clean_state_targets(meta))
    got = gold.state_evolution(s).select("sigla_uf", "variacao_pontos", "variacao_percentual",
                                         "tendencia", "distancia_meta_2030").collect()
    want = [("BB", 40.0, None, "Avançou", 40.0), ("AA", 30.0, 60.0, "Avançou", 0.0),
            ("CC", 0.0, 0.0, "Estável", 20.0), ("DD", -5.5, -12.22, "Regrediu", 40.5)]
    assert_same_rows(got, want, ordered=True)


def test_checks_on_raw_states(states):
    uf, _ = states
    comp = {r["column_name"]: (r["violations"], r["percent"]) for r in
            check_completeness({"uf": uf}, {"uf": ["ano", "sigla_uf", "rede",
                                                  "taxa_alfabetizacao"]}).collect()}
    assert comp["taxa_alfabetizacao"] == (1, 8.33)
    assert comp["ano"] == (0, 0.0)
    dup = check_duplicates({"uf": (uf, ["ano", "sigla_uf", "rede"])}).first()
    assert (dup["rows"], dup["distinct_keys"], dup["violations"]) == (12, 11, 1)
    ranges = {r["column_name"]: r["violations"] for r in check_ranges({"uf": uf}).collect()}
    assert ranges == {"taxa_alfabetizacao": 0, "media_portugues": 2}


@pytest.fixture()
def municipalities(spark):
    # Invented municipalities: a null rate, a rate of exactly 40 and a mean at the half.
    rows = [(2024, 1100001, 5.0, 39.5), (2024, 1100002, 5.0, 40.0), (2024, 1100003, 5.0, None),
            (2024, 2300001, 5.0, 80.0), (2024, 2300002, 5.0, 90.25), (2023, 2300002, 5.0, 10.0)]
    mun = spark.createDataFrame([(a, i, r, f"M{i}", t, 700.0) + (0.0,) * 9 for a, i, r, t in rows],
                                MUN_SCHEMA)
    meta = spark.createDataFrame([_target(2024, i, "5", 80.0, muni=True)
                                  for i in (1100001, 1100002, 2300001)], META_MUN_SCHEMA)
    return mun, meta


def test_municipal_summary_counts_null_rates_and_rounds_half_even(municipalities):
    mun, meta = municipalities
    s = silver.silver_municipalities(cleaning.clean_municipal_results(mun),
                                     cleaning.clean_municipal_targets(meta))
    got = gold.municipal_summary(s).collect()
    want = [("11", 3, 39.75, 39.5, 40.0, 1, 0, 33.33), ("23", 2, 85.12, 80.0, 90.25, 0, 1, 0.0)]
    assert_same_rows(got, want, ordered=True)


def test_references_count_keys_not_rows(municipalities):
    mun, meta = municipalities
    r = municipal_references(mun, meta).first()
    assert r["violations"] == 2
    assert r["examples"] == ["1100003", "2300002"]
    orphans = analysis.orphan_municipalities(mun, meta).collect()
    assert sorted((o["id_municipio"], o["result_rows"]) for o in orphans) == [
        ("1100003", 1), ("2300002", 2)]


def test_references_list_no_examples_beyond_five(spark):
    child = spark.createDataFrame([(i,) for i in range(1, 8)], "id_municipio long")
    parent = spark.createDataFrame([(1,)], "id_municipio long")
    r = municipal_references(child, parent).first()
    assert r["violations"] == 6 and r["examples"] == [] and r["passed"] is False


def test_null_keys_match_each_other_in_silver_join(spark):
    res = spark.createDataFrame([(2024, 1100001, None, "X", 50.0, 700.0) + (0.0,) * 9], MUN_SCHEMA)
    meta = spark.createDataFrame([(2024, 1100001, None, 1.0, 2.0) + (60.0,) * 7 + (90.0,)],
                                 META_MUN_SCHEMA)
    s = silver.silver_municipalities(cleaning.clean_municipal_results(res),
                                     cleaning.clean_municipal_targets(meta)).first()
    assert s["rede"] is None and s["distancia_meta_2030"] == 10.0


def test_repeated_target_keys_multiply_rows(states):
    uf, meta = states
    doubled = meta.unionByName(meta.where(F.col("sigla_uf") == "AA").withColumn(
        "meta_alfabetizacao_2030", F.lit(90.0)))
    s = silver.silver_states(cleaning.clean_state_results(uf), cleaning.clean_state_targets(doubled))
    aa = s.where((F.col("sigla_uf") == "AA") & (F.col("ano") == 2024) & (F.col("rede") == "Total"))
    assert sorted(r["distancia_meta_2030"] for r in aa.collect()) == [0.0, 10.0]


def test_year_must_be_present(spark):
    bad = spark.createDataFrame([_uf(None, "AA", 5, 50.0, "740", 1.0)], UF_SCHEMA)
    with pytest.raises(Exception, match="ano must be a whole number"):
        cleaning.clean_state_results(bad).collect()


def test_cleaning_is_idempotent(states):
    uf, _ = states
    once = cleaning.clean_state_results(uf)
    twice = cleaning.clean_state_results(once)
    assert_same_rows(twice.collect(), once.collect())

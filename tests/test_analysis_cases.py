"""Further analyses over a few invented rows, with results worked out by hand: repeated rows, null
networks, a zero base, gaps on the edge of a band, ties and rounding at the half."""

from __future__ import annotations

import pytest

from support import assert_same_rows
from indicia.plans import analysis, silver
from indicia.quality import duplicate_key_detail

SILVER = ("ano long, id_municipio string, rede string, taxa_alfabetizacao double, meta_alfabetizacao_2030 double, "
          "distancia_meta_2030 double, percentual_participacao double")


@pytest.fixture(scope="module")
def municipalities(spark):
    twice = (2024, "2300001", "Total", 70.0, 91.0, 21.0, None)
    return spark.createDataFrame([
        (2023, "1100001", "Total", 32.0, None, None, None), (2024, "1100001", "Total", 33.0, 80.0, 47.0, 90.0),
        (2023, "1100002", "Total", 60.0, 100.0, 40.0, 5.0), (2024, "1100002", "Total", 50.0, 50.0, 0.0, 70.0),
        (2023, "1100003", None, 0.0, None, None, None), (2024, "1100003", None, 5.0, None, None, None),
        (2023, "2300001", "Total", None, 91.0, 41.0, None), twice, twice,
        (2024, "2300002", "Total", 40.0, None, None, None)], SILVER)


def test_evolution_pairs_years_within_a_network(municipalities):
    want = [("1100001", "Total", 32.0, 33.0, 80.0, 1.0, 3.12, "Avançou", 47.0),
            ("1100002", "Total", 60.0, 50.0, 50.0, -10.0, -16.67, "Regrediu", 0.0),
            ("1100003", None, 0.0, 5.0, None, 5.0, None, "Avançou", None),
            *[("2300001", "Total", None, 70.0, 91.0, None, None, "Estável", 21.0)] * 2]
    assert_same_rows(analysis.municipal_evolution(municipalities).collect(), want)


def test_trends_average_only_known_changes(municipalities):
    want = [("11", "Total", "Avançou", 1, 1.0), ("11", "Total", "Regrediu", 1, -10.0),
            ("11", None, "Avançou", 1, 5.0), ("23", "Total", "Estável", 2, None)]
    evolution = analysis.municipal_evolution(municipalities)
    assert_same_rows(analysis.municipal_trend_counts(evolution).collect(), want)


def test_bands_include_unknown_gaps(municipalities):
    want = [("11", 2023, "No caminho", 1), ("11", 2023, "Em risco", 1), ("23", 2023, "Crítico", 1),
            ("11", 2024, "Crítico", 1), ("11", 2024, "Meta atingida", 1), ("23", 2024, "Em risco", 2),
            ("23", 2024, "No caminho", 1)]
    assert_same_rows(analysis.municipal_band_counts(municipalities).collect(), want)


def test_participation_of_the_current_year(municipalities):
    want = [("11", 2, 2, 80.0, 70.0), ("23", 3, 2, None, None)]
    assert_same_rows(analysis.participation_summary(municipalities).collect(), want)


def test_regional_gap_gives_ties_to_the_first_state(spark):
    ranking = spark.createDataFrame([(2024, "BB", 70.0), (2024, "AA", 70.0), (2024, "DD", 50.0), (2024, "CC", 50.0),
                                     (2024, "EE", None), (2023, "EE", None)],
                                    "ano long, sigla_uf string, taxa_alfabetizacao double")
    assert_same_rows(analysis.regional_gap(ranking).collect(), [(2024, "AA", 70.0, "CC", 50.0, 20.0, 4)])


def test_level_profile_averages_the_total_network(spark):
    results = spark.createDataFrame([(2024, "1100001", "Total", 10.0, 0.0), (2024, "1100002", "Total", 30.0, 1.0),
                                     (2024, "1100002", "Municipal", 99.0, 99.0), (2023, "2300001", "Total", 4.0, 8.0)],
                                    "ano long, id_municipio string, rede string, proporcao_aluno_nivel_0 double, "
                                    "proporcao_aluno_nivel_1 double")
    want = [("11", 2024, 0, 2, 20.0), ("11", 2024, 1, 2, 0.5), ("23", 2023, 0, 1, 4.0), ("23", 2023, 1, 1, 8.0)]
    assert_same_rows(analysis.level_proportion_profile(results).collect(), want)


def test_a_drop_of_just_ten_points_is_abrupt(spark, municipalities):
    states = spark.createDataFrame([("AA", 60.0, 50.0, -10.0), ("BB", 60.0, 50.5, -9.5), ("CC", None, 1.0, None)],
                                   "sigla_uf string, taxa_2023 double, taxa_2024 double, variacao_pontos double")
    found = analysis.rate_drop_anomalies(states, analysis.municipal_evolution(municipalities))
    assert_same_rows(found.collect(), [("uf", "AA", 60.0, 50.0, -10.0), ("municipio", "1100002", 60.0, 50.0, -10.0)])


def test_target_matches_count_repeated_targets(spark):
    keys = ["ano", "id_municipio", "rede"]
    table = lambda rows: spark.createDataFrame(rows, "ano long, id_municipio string, rede string")
    results = table([(2024, "1", "Total"), (2024, "2", "Total"), (2024, "4", "Total"), (2024, "3", None)])
    targets = table([(2024, "1", "Total"), (2024, "1", "Total"), (2024, "3", None), (2023, "2", "Total")])
    found = silver.target_match_report(results, targets, keys, "municipio").collect()
    assert_same_rows(found, [("municipio", "Total", 3, 2, 1, 4), ("municipio", None, 1, 0, 0, 1)])


def test_repeated_keys_tell_copies_from_conflicts(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(2024, 7, 5.0, nan), (2024, 7, 5.0, nan), (2024, 8, None, 1.0), (2024, 8, None, 2.0),
                                  (2024, 9, 5.0, 1.0)], "ano long, id_municipio long, rede double, taxa double")
    found = duplicate_key_detail({"municipio": (rows, "id_municipio")}).collect()
    assert_same_rows(found, [("municipio", 2024, "7", "5", 2, 1), ("municipio", 2024, "8", None, 2, 2)])

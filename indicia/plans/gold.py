"""Gold: the national ranking, the 2023-2024 evolution, the municipal summary.

Filters on network and year sit directly above the silver scan, so they
reach the Parquet reader as pushed filters when silver is read from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicia.functions import (
    classify_gap,
    classify_trend,
    exact_mean,
    percent_change,
    percent_of,
    round_half_even,
    state_code,
)
from indicia.operators import period_join, rank_desc, top_k
from indicia.plans.cleaning import (
    MUNICIPALITY,
    NETWORK,
    PARTICIPATION,
    RATE,
    SCORE,
    STATE,
    YEAR,
)
from indicia.plans.silver import GAP, TARGET_2030

TOTAL = "Total"
BASE_YEAR = 2023
CURRENT_YEAR = 2024
CRITICAL_RATE = 40.0
STATE_CODE = "cod_uf"


def total_network(df: DataFrame, network: str = TOTAL) -> DataFrame:
    """Rows of the all-networks aggregate."""
    return df.where(F.col(NETWORK) == F.lit(network))


def state_ranking(silver_states: DataFrame, network: str = TOTAL) -> DataFrame:
    """Total-network state rows ranked by rate within each year and banded
    by their gap to the 2030 target; sorted by year, rank, state.

    The rank window partitions by year: at most one row per state and
    network, so each window task stays small at any data volume.
    """
    t = total_network(silver_states, network)
    return (t.select(YEAR, STATE, RATE, SCORE, TARGET_2030, GAP, PARTICIPATION,
                     rank_desc(RATE, [YEAR], "ranking_nacional"),
                     classify_gap(F.col(GAP)).alias("situacao_meta_2030"))
            .orderBy(F.col(YEAR).asc_nulls_last(), F.col("ranking_nacional").asc_nulls_last(),
                     F.col(STATE).asc_nulls_last()))


def evolution_columns(pairs: DataFrame) -> list:
    change = F.col("taxa_2024") - F.col("taxa_2023")
    return [
        F.col("taxa_2023"), F.col("taxa_2024"), F.col(TARGET_2030),
        change.alias("variacao_pontos"),
        round_half_even(percent_change(F.col("taxa_2023"), F.col("taxa_2024")))
        .alias("variacao_percentual"),
        classify_trend(change).alias("tendencia"),
        (F.col(TARGET_2030) - F.col("taxa_2024")).alias(GAP),
    ]


def state_evolution(silver_states: DataFrame, network: str = TOTAL,
                    before: int = BASE_YEAR, after: int = CURRENT_YEAR) -> DataFrame:
    """Each state's total rate in ``before`` against ``after``: change,
    percent change, trend and the gap left from the later year's target;
    sorted by change, descending."""
    t = total_network(silver_states, network)
    pairs = period_join(t, YEAR, before, after, [STATE], {RATE: "taxa_2023"},
                        {RATE: "taxa_2024", TARGET_2030: TARGET_2030})
    return (pairs.select(STATE, *evolution_columns(pairs))
            .orderBy(F.col("variacao_pontos").desc_nulls_last(), F.col(STATE).asc_nulls_last()))


def municipal_summary(silver_municipalities: DataFrame, network: str = TOTAL,
                      year: int = CURRENT_YEAR, critical: float = CRITICAL_RATE) -> DataFrame:
    """Per state code: municipalities, mean / min / max rate, critical and
    on-target counts, critical share; sorted by the rounded mean.

    One hash aggregate; its partial phase runs before the shuffle, so the
    exchange carries one row per state code and partition.
    """
    t = total_network(silver_municipalities, network).where(F.col(YEAR) == F.lit(year))
    rate = F.col(RATE)
    g = (t.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE))
         .agg(F.count(F.lit(1)).alias("total_municipios"),
              exact_mean(rate).alias("__mean"),
              F.min(rate).alias("taxa_minima"),
              F.max(rate).alias("taxa_maxima"),
              F.count_if(rate < F.lit(critical)).alias("municipios_criticos"),
              F.count_if(F.col(GAP) <= F.lit(0.0)).alias("municipios_meta_atingida")))
    return (g.select(STATE_CODE, "total_municipios",
                     round_half_even(F.col("__mean")).alias("taxa_media"),
                     "taxa_minima", "taxa_maxima", "municipios_criticos",
                     "municipios_meta_atingida",
                     round_half_even(percent_of(F.col("municipios_criticos"),
                                                F.col("total_municipios")))
                     .alias("pct_municipios_criticos"))
            .orderBy(F.col("taxa_media").asc_nulls_last(), F.col(STATE_CODE).asc_nulls_last()))


def state_top10(ranking: DataFrame, year: int = CURRENT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked states of ``year``; ties at the cut are cut."""
    return top_k(ranking.where(F.col(YEAR) == F.lit(year)), k,
                 F.col("ranking_nacional").asc_nulls_last(), F.col(STATE).asc_nulls_last())


def state_top_changes(evolution: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest changes; ties at the cut are cut."""
    return top_k(evolution, k, F.col("variacao_pontos").desc_nulls_last(),
                 F.col(STATE).asc_nulls_last())

"""Further analyses of the clean and silver tables: municipal ranks and
trends, band counts, coverage, level profiles, quantiles, target paths,
regional spread, abrupt drops and unmatched ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicia.functions import classify_gap, code_text, state_code
from indicia.operators import column_family, enrich_left, period_join, rank_desc_by_values
from indicia.plans.cleaning import (
    LEVEL_SHARE,
    MUNICIPALITY,
    NETWORK,
    PARTICIPATION,
    RATE,
    STATE,
    TARGET,
    YEAR,
)
from indicia.plans.gold import (
    BASE_YEAR,
    CRITICAL_RATE,
    CURRENT_YEAR,
    STATE_CODE,
    TOTAL,
    evolution_columns,
    total_network,
)
from indicia.plans.silver import GAP, TARGET_2030

BAND = "situacao_meta_2030"


def _with_state_code(df: DataFrame) -> DataFrame:
    return df.withColumn(STATE_CODE, state_code(F.col(MUNICIPALITY)))


def municipal_rank_within_state(silver_municipalities: DataFrame) -> DataFrame:
    """Rank municipalities by descending rate within state code, year and
    network; band each by its 2030 gap.

    Groups here grow with the data (one state may hold a third of all
    rows), so the rank is computed over distinct (group, rate) values and
    joined back instead of sorting a whole group in one window task.
    """
    t = _with_state_code(silver_municipalities).select(
        YEAR, STATE_CODE, NETWORK, MUNICIPALITY, RATE, GAP)
    ranked = rank_desc_by_values(t, RATE, [STATE_CODE, YEAR, NETWORK], "ranking_estadual")
    return ranked.select(YEAR, STATE_CODE, NETWORK, MUNICIPALITY, RATE, GAP, "ranking_estadual",
                         classify_gap(F.col(GAP)).alias(BAND))


def municipal_evolution(silver_municipalities: DataFrame, before: int = BASE_YEAR,
                        after: int = CURRENT_YEAR) -> DataFrame:
    """Each municipality and network, ``before`` against ``after``: change,
    percent change, trend and the gap left from the later target."""
    pairs = period_join(silver_municipalities, YEAR, before, after, [MUNICIPALITY, NETWORK],
                        {RATE: "taxa_2023"}, {RATE: "taxa_2024", TARGET_2030: TARGET_2030})
    return pairs.select(MUNICIPALITY, NETWORK, *evolution_columns(pairs))


def municipal_band_counts(silver_municipalities: DataFrame, network: str = TOTAL) -> DataFrame:
    """Rows per state code, year and 2030-target band (bands that occur)."""
    t = total_network(silver_municipalities, network)
    return (t.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE), F.col(YEAR),
                      classify_gap(F.col(GAP)).alias(BAND))
            .agg(F.count(F.lit(1)).alias("rows")))


def municipal_trend_counts(evolution: DataFrame) -> DataFrame:
    """Pairs per state code, network and trend, with their mean change."""
    return (evolution.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE), F.col(NETWORK),
                              F.col("tendencia"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("variacao_pontos").alias("mean_change")))


def critical_municipalities(silver_municipalities: DataFrame, network: str = TOTAL,
                            year: int = CURRENT_YEAR, critical: float = CRITICAL_RATE) -> DataFrame:
    """Municipalities of ``year`` whose total rate is below ``critical``."""
    t = total_network(silver_municipalities, network).where(
        (F.col(YEAR) == F.lit(year)) & (F.col(RATE) < F.lit(critical)))
    return (_with_state_code(t)
            .select(STATE_CODE, MUNICIPALITY, "nome_municipio", RATE, TARGET_2030, GAP)
            .orderBy(F.col(STATE_CODE).asc_nulls_last(), F.col(RATE).asc_nulls_last(),
                     F.col(MUNICIPALITY).asc_nulls_last()))


def participation_summary(silver_municipalities: DataFrame, network: str = TOTAL,
                          year: int = CURRENT_YEAR) -> DataFrame:
    """Per state code: rows, rows with a 2030 target, participation mean and minimum."""
    t = total_network(silver_municipalities, network).where(F.col(YEAR) == F.lit(year))
    return (t.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(TARGET_2030).isNotNull()).alias("with_target"),
                 F.avg(PARTICIPATION).alias("mean_participation"),
                 F.min(PARTICIPATION).alias("min_participation")))


def level_proportion_profile(clean_municipal_results: DataFrame, network: str = TOTAL) -> DataFrame:
    """Mean pupil share per proficiency level, state code and year.

    The means of all levels come out of one aggregate (pre-aggregated per
    partition), and only the small per-group result is unpivoted.
    """
    t = total_network(clean_municipal_results, network)
    levels = column_family(t, LEVEL_SHARE)
    g = t.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE), F.col(YEAR)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(c) for c in levels])
    entries = [F.struct(F.regexp_extract(F.lit(c), r"(\d+)$", 1).cast("long").alias("level"),
                        F.col(c).alias("mean_share")) for c in levels]
    return (g.select(STATE_CODE, YEAR, "rows", F.explode(F.array(*entries)).alias("e"))
            .select(STATE_CODE, YEAR, "e.level", "rows", "e.mean_share"))


def municipal_rate_quantiles(clean_municipal_results: DataFrame, network: str = TOTAL,
                             accuracy: int = 100_000) -> DataFrame:
    """Quartiles of total-network rates per state code and year.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across partitions, so no group is ever sorted whole;
    with ``accuracy`` 100,000 the rank error is at most n / 100,000, and a
    group smaller than that is answered exactly.
    """
    t = total_network(clean_municipal_results, network).where(F.col(RATE).isNotNull())
    q = F.percentile_approx(RATE, [0.25, 0.5, 0.75], accuracy)
    return (t.groupBy(state_code(F.col(MUNICIPALITY)).alias(STATE_CODE), F.col(YEAR))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(STATE_CODE, YEAR, "n", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def target_trajectory(clean_state_targets: DataFrame) -> DataFrame:
    """One row per target row and target year, from the yearly target columns."""
    cols = [c for c in clean_state_targets.columns if c.startswith(f"{TARGET}_")]
    entries = [F.struct(F.lit(int(c.rsplit("_", 1)[1])).cast("long").alias("target_year"),
                        F.col(c).cast("double").alias("meta")) for c in cols]
    return (clean_state_targets.select(YEAR, STATE, NETWORK, F.explode(F.array(*entries)).alias("e"))
            .select(YEAR, STATE, NETWORK, "e.target_year", "e.meta"))


def regional_gap(state_ranking: DataFrame) -> DataFrame:
    """Per year: best and worst state by rate (ties to the first code),
    the spread between them and the number of states with a rate."""
    t = state_ranking.where(F.col(RATE).isNotNull())
    best = F.min(F.struct((-F.col(RATE)).alias("k"), F.col(STATE).alias("s")))
    worst = F.min(F.struct(F.col(RATE).alias("k"), F.col(STATE).alias("s")))
    g = t.groupBy(YEAR).agg(best.alias("b"), worst.alias("w"),
                            F.count_distinct(STATE).alias("states"))
    return g.select(YEAR, F.col("b.s").alias("best_uf"), (-F.col("b.k") + F.lit(0.0)).alias("best_rate"),
                    F.col("w.s").alias("worst_uf"), F.col("w.k").alias("worst_rate"),
                    (-F.col("b.k") - F.col("w.k")).alias("gap_points"), "states")


def rate_drop_anomalies(state_evolution: DataFrame, municipal_evolution: DataFrame,
                        drop: float = 10.0, network: str = TOTAL) -> DataFrame:
    """States and total-network municipalities whose rate fell by ``drop``
    points or more from the base year to the current one."""
    cols = ["taxa_2023", "taxa_2024", "variacao_pontos"]
    s = state_evolution.select(F.lit("uf").alias("level"), F.col(STATE).alias("entity"), *cols)
    m = total_network(municipal_evolution, network).select(
        F.lit("municipio").alias("level"), F.col(MUNICIPALITY).alias("entity"), *cols)
    return s.unionByName(m).where(F.col("variacao_pontos") <= F.lit(-drop))


def _ids_without(child: DataFrame, parent: DataFrame, count_name: str) -> DataFrame:
    """Distinct child ids (as integer text) absent from the parent, with
    the child's row count per id; NULL is an id of its own."""
    cid = code_text(F.col(MUNICIPALITY), child.schema[MUNICIPALITY].dataType)
    pid = code_text(F.col(MUNICIPALITY), parent.schema[MUNICIPALITY].dataType)
    counts = child.groupBy(cid.alias(MUNICIPALITY)).agg(F.count(F.lit(1)).alias(count_name))
    parents = parent.select(pid.alias("__id")).distinct()
    return (counts.join(parents, counts[MUNICIPALITY].eqNullSafe(parents["__id"]), "left_anti")
            .select(MUNICIPALITY, state_code(F.col(MUNICIPALITY)).alias(STATE_CODE), count_name))


def orphan_municipalities(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Municipalities with results but no target row in any year or network."""
    return _ids_without(results, targets, "result_rows")


def targets_without_results(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Municipality ids with target rows but no results."""
    return _ids_without(targets, results, "target_rows")


def network_gap_by_state(clean_state_results: DataFrame,
                         networks: tuple[str, str, str] = ("Municipal", "Estadual", "Total")
                         ) -> DataFrame:
    """Per state and year: the municipal, state-run and total network rates
    side by side, and how far the state network is above the municipal one.

    One conditional aggregate per network (no pivot pass); repeated rows of
    a network are averaged.  A network without a rate gives NULL.
    """
    municipal, state_run, total = networks
    rate = F.col(RATE)

    def mean_of(label):
        return F.avg(F.when(F.col(NETWORK) == F.lit(label), rate))

    g = (clean_state_results.groupBy(YEAR, STATE)
         .agg(mean_of(municipal).alias("municipal_rate"), mean_of(state_run).alias("state_rate"),
              mean_of(total).alias("total_rate")))
    return g.withColumn("state_minus_municipal", F.col("state_rate") - F.col("municipal_rate"))


def intervention_simulation(silver_municipalities: DataFrame, gain: float = 10.0, network: str = TOTAL,
                            year: int = CURRENT_YEAR, critical: float = CRITICAL_RATE) -> DataFrame:
    """What ``gain`` points more in every critical municipality would do, per region.

    The region is the first digit of the municipality code.  A rate below ``critical`` rises by
    ``gain``, to 100 at most; other rates stay, and an unknown rate satisfies no condition.
    """
    rate, target = F.col(RATE), F.col(TARGET_2030)
    t = (total_network(silver_municipalities, network).where(F.col(YEAR) == F.lit(year))
         .withColumn("after", F.when(rate < critical, F.least(rate + gain, F.lit(100.0))).otherwise(rate)))
    return t.groupBy(F.substring(MUNICIPALITY, 1, 1).alias("region")).agg(
        F.count(F.lit(1)).alias("municipalities"), F.count_if(rate < critical).alias("treated"),
        F.avg(rate).alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") < critical).alias("critical_after"),
        F.count_if(target - rate <= 0).alias("on_target_before"),
        F.count_if(target - F.col("after") <= 0).alias("on_target_after"))


def literacy_rate_factors(silver_municipalities: DataFrame) -> DataFrame:
    """Which recorded factors go with high or low municipal rates, and how strongly.

    One row per factor and level: its rows and mean rate, how far that mean lies above the mean of
    all rows where the factor is known, and strength, the share of the rates' variance that the
    factor's levels explain (0 to 1, equal for all levels of a factor).  Participation counts in steps
    of ten points.  These are associations: factors that go together each show the shared effect.
    """
    band = F.floor(F.col(PARTICIPATION) / 10) * 10
    levels = {"state": state_code(F.col(MUNICIPALITY)), "network": F.col(NETWORK), "year": F.col(YEAR),
              "participation": F.when(F.col(PARTICIPATION).isNotNull(), F.concat(band.cast("string"), F.lit("+")))}
    listed = F.array(*(F.struct(F.lit(name).alias("factor"), level.cast("string").alias("level"))
                       for name, level in levels.items()))
    groups = (silver_municipalities.where(F.col(RATE).isNotNull()).select(F.col(RATE), F.inline(listed))
              .where(F.col("level").isNotNull()).groupBy("factor", "level")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg(RATE).alias("mean_rate"), F.var_pop(RATE).alias("within")))
    everything = Window.partitionBy("factor")
    rows, mean = F.col("rows"), F.col("mean_rate")
    total = F.sum(rows).over(everything)
    placed = groups.withColumn("difference", mean - F.sum(rows * mean).over(everything) / total)
    between = F.sum(rows * F.col("difference") * F.col("difference")).over(everything)
    spread = between + F.sum(rows * F.col("within")).over(everything)
    return placed.select("factor", "level", "rows", "mean_rate", "difference",
                         F.when(spread > 0, between / spread).alias("strength"))


def streamed_state_rates(latest: DataFrame, clean_state_results: DataFrame) -> DataFrame:
    """Literacy rates by year, state and network from landed events, beside the batch results.

    ``latest`` holds one current event per landing key, with rede, taxa_alfabetizacao and
    total_alunos_avaliados of its body.  A rate weighs as much as the pupils behind it; events without
    a rate or pupils only count in ``events``.  Null keys are values of their own.
    """
    rate, pupils = F.col(RATE), F.col("total_alunos_avaliados")
    weight = F.when(rate.isNotNull() & (pupils > 0), pupils)
    streamed = latest.groupBy("ano", "uf", NETWORK).agg(
        F.count(F.lit(1)).alias("events"), (F.sum(rate * weight) / F.sum(weight)).alias("streamed_rate"))
    batch = (clean_state_results.groupBy(F.col(YEAR).cast("string").alias("ano"), F.col(STATE).alias("uf"), NETWORK)
             .agg(F.avg(RATE).alias("batch_rate")))
    return (enrich_left(streamed, batch, ["ano", "uf", NETWORK], ["batch_rate"])
            .withColumn("difference", F.col("streamed_rate") - F.col("batch_rate")))

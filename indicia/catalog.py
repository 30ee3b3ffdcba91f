"""Runnable queries: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the input tables as ``<name>.parquet``.  Every query
reads them whole and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicia.monitoring import alarms, metrics
from indicia.plans import analysis, cleaning, gold, silver
from indicia.quality import (
    check_completeness,
    check_duplicates,
    check_ranges,
    default_suite,
    duplicate_key_detail,
    quality_report,
    quality_verdicts,
)
from indicia.quality.quarantine import quarantine
from indicia.quality.suite import MUNICIPAL_KEY, STATE_KEY, municipal_references
from indicia.session import (
    DELIVERIES_TABLE,
    MESSAGES_TABLE,
    METRIC_POINTS_TABLE,
    MUNICIPAL_RESULTS_TABLE,
    MUNICIPAL_TARGETS_TABLE,
    STATE_RESULTS_TABLE,
    STATE_TARGETS_TABLE,
    load,
    stream_path,
    work_dir,
)
from indicia.sources import GOLD_DATE, read_snapshot, write_snapshot
from indicia.streaming import envelope, events, landing

BATCH_TABLES = (STATE_RESULTS_TABLE, STATE_TARGETS_TABLE, MUNICIPAL_RESULTS_TABLE,
                MUNICIPAL_TARGETS_TABLE)


def _batch_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: load(spark, source_dir, t) for t in BATCH_TABLES}


# --- cleaning -----------------------------------------------------------------

def clean_state_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_state_results(load(spark, source_dir, STATE_RESULTS_TABLE))


def clean_state_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_state_targets(load(spark, source_dir, STATE_TARGETS_TABLE))


def clean_municipal_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_municipal_results(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE))


def clean_municipal_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_municipal_targets(load(spark, source_dir, MUNICIPAL_TARGETS_TABLE))


def dedupe_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _batch_tables(spark, source_dir)
    cleaners = dict(zip(BATCH_TABLES, (cleaning.clean_state_results, cleaning.clean_state_targets,
                                       cleaning.clean_municipal_results,
                                       cleaning.clean_municipal_targets)))
    return cleaning.dedupe_report({t: (df, cleaners[t](df)) for t, df in raw.items()})


def measure_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.measure_parse_report(_batch_tables(spark, source_dir))


def network_recode_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.network_recode_map(_batch_tables(spark, source_dir))


# --- silver -------------------------------------------------------------------

def silver_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_states(clean_state_results(spark, source_dir),
                                clean_state_targets(spark, source_dir))


def silver_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_municipalities(clean_municipal_results(spark, source_dir),
                                        clean_municipal_targets(spark, source_dir))


def target_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    states = silver.target_match_report(clean_state_results(spark, source_dir),
                                        clean_state_targets(spark, source_dir),
                                        silver.STATE_KEYS, "uf")
    municipalities = silver.target_match_report(clean_municipal_results(spark, source_dir),
                                                clean_municipal_targets(spark, source_dir),
                                                silver.MUNICIPAL_KEYS, "municipio")
    return states.unionByName(municipalities)


# --- gold ---------------------------------------------------------------------

def state_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.state_ranking(silver_states(spark, source_dir))


def state_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.state_evolution(silver_states(spark, source_dir))


def municipal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.municipal_summary(silver_municipalities(spark, source_dir))


def state_top10_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.state_top10(state_ranking(spark, source_dir))


def state_top5_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.state_top_changes(state_evolution(spark, source_dir))


def municipal_rank_within_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.municipal_rank_within_state(silver_municipalities(spark, source_dir))


def municipal_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.municipal_evolution(silver_municipalities(spark, source_dir))


def municipal_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.municipal_band_counts(silver_municipalities(spark, source_dir))


def municipal_trend_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.municipal_trend_counts(municipal_evolution(spark, source_dir))


def critical_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.critical_municipalities(silver_municipalities(spark, source_dir))


def intervention_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.intervention_simulation(silver_municipalities(spark, source_dir))


def literacy_rate_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.literacy_rate_factors(silver_municipalities(spark, source_dir))


def participation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.participation_summary(silver_municipalities(spark, source_dir))


def level_proportion_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.level_proportion_profile(clean_municipal_results(spark, source_dir))


def municipal_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.municipal_rate_quantiles(clean_municipal_results(spark, source_dir))


def target_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.target_trajectory(clean_state_targets(spark, source_dir))


def regional_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.regional_gap(state_ranking(spark, source_dir))


def rate_drop_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.rate_drop_anomalies(state_evolution(spark, source_dir),
                                        municipal_evolution(spark, source_dir))


def orphan_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.orphan_municipalities(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE),
                                          load(spark, source_dir, MUNICIPAL_TARGETS_TABLE))


def targets_without_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.targets_without_results(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE),
                                            load(spark, source_dir, MUNICIPAL_TARGETS_TABLE))


# --- quality ------------------------------------------------------------------

def check_completeness_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_completeness(_batch_tables(spark, source_dir))


def check_duplicates_all(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _batch_tables(spark, source_dir)
    return check_duplicates({
        STATE_RESULTS_TABLE: (t[STATE_RESULTS_TABLE], STATE_KEY),
        STATE_TARGETS_TABLE: (t[STATE_TARGETS_TABLE], STATE_KEY),
        MUNICIPAL_RESULTS_TABLE: (t[MUNICIPAL_RESULTS_TABLE], MUNICIPAL_KEY),
        MUNICIPAL_TARGETS_TABLE: (t[MUNICIPAL_TARGETS_TABLE], MUNICIPAL_KEY),
    })


def check_ranges_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_ranges({STATE_RESULTS_TABLE: load(spark, source_dir, STATE_RESULTS_TABLE),
                         MUNICIPAL_RESULTS_TABLE: load(spark, source_dir, MUNICIPAL_RESULTS_TABLE)})


def check_references_municipal(spark: SparkSession, source_dir: str) -> DataFrame:
    return municipal_references(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE),
                                load(spark, source_dir, MUNICIPAL_TARGETS_TABLE))


def duplicate_key_detail_all(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _batch_tables(spark, source_dir)
    return duplicate_key_detail({
        STATE_RESULTS_TABLE: (t[STATE_RESULTS_TABLE], "sigla_uf"),
        STATE_TARGETS_TABLE: (t[STATE_TARGETS_TABLE], "sigla_uf"),
        MUNICIPAL_RESULTS_TABLE: (t[MUNICIPAL_RESULTS_TABLE], "id_municipio"),
        MUNICIPAL_TARGETS_TABLE: (t[MUNICIPAL_TARGETS_TABLE], "id_municipio"),
    })


def _suite(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _batch_tables(spark, source_dir)
    return default_suite(t[STATE_RESULTS_TABLE], t[MUNICIPAL_RESULTS_TABLE],
                         t[MUNICIPAL_TARGETS_TABLE], silver_states(spark, source_dir),
                         silver_municipalities(spark, source_dir))


def quality_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_report(_suite(spark, source_dir))


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_verdicts(_suite(spark, source_dir))


def quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.quality_metric_rows(quality_suite(spark, source_dir))


# --- streaming ----------------------------------------------------------------

def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, MESSAGES_TABLE)


def stream_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope.validate(_messages(spark, source_dir)).select(
        "message_id", "sent_ts", "valid", "reason")


def stream_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope.parse_events(_messages(spark, source_dir))


def stream_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the messages that fail validation to a quarantine table, and return it."""
    path = work_dir(spark, "quarantine")
    events.rejects(_messages(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope.valid_events(_messages(spark, source_dir))


def stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.latest_events(_valid(spark, source_dir)).select(
        "ano", "uf", "data", "evento_id", "message_id", "event_ts", "body")


def stream_superseded(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.superseded_events(_valid(spark, source_dir))


def stream_land_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.land_partitions(stream_latest(spark, source_dir))


def stream_event_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.encode_landed(stream_latest(spark, source_dir))


def stream_distinct_events_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.distinct_events(_valid(spark, source_dir))


def stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.hourly_counts(_messages(spark, source_dir))


def stream_batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.batch_counts(_messages(spark, source_dir))


def stream_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.stream_metrics(_messages(spark, source_dir))


def stream_event_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the landing stream over the message table to completion and
    return the landed events (one row per key, the winning message)."""
    base = work_dir(spark, "landing")
    query = landing.start_landing(spark, stream_path(source_dir, MESSAGES_TABLE), f"{base}/landed",
                                  f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return landing.read_landed(spark, f"{base}/landed").select(
        "ano", "uf", "data", "evento_id", "message_id", "body")


def stream_results_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rates that landed events give, beside the batch results, as a date's table."""
    latest = envelope.with_measures(stream_latest(spark, source_dir))
    rates = analysis.streamed_state_rates(latest, clean_state_results(spark, source_dir))
    root = work_dir(spark, "streamed-rates")
    write_snapshot(rates, root, "streamed_state_rates", "2024-07-01", GOLD_DATE)
    return read_snapshot(spark, root, "streamed_state_rates", "2024-07-01", GOLD_DATE)


# --- monitoring ---------------------------------------------------------------

def _points(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, METRIC_POINTS_TABLE)


def metric_rollup_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.hourly_rollup(_points(spark, source_dir))


def alarm_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarms.alarm_quality(_points(spark, source_dir))


def alarm_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarms.alarm_ingest(_points(spark, source_dir))


def alarm_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarms.alarm_state_history(_points(spark, source_dir))


def alarm_stream_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the alarm stream over all metric deliveries and return every update."""
    base = work_dir(spark, "alarm-updates")
    alarms.run_alarm_updates(spark, stream_path(source_dir, DELIVERIES_TABLE), f"{base}/updates", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/updates")


# --- snapshots ----------------------------------------------------------------

def snapshot_write_municipal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the municipal results as the bronze snapshot of a date and
    return the snapshot read back."""
    root = work_dir(spark, "snapshots")
    write_snapshot(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE), root,
                   cleaning.MUNICIPAL_RESULTS, "2024-07-01")
    return read_snapshot(spark, root, cleaning.MUNICIPAL_RESULTS, "2024-07-01")


def municipal_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results not fit for use, with the reasons; both parts are stored for a date."""
    rows = quarantine(load(spark, source_dir, MUNICIPAL_RESULTS_TABLE), work_dir(spark, "quarantine"), "2024-07-01",
                      MUNICIPAL_KEY, required=["rede", "taxa_alfabetizacao"])
    return rows.select("ano", "id_municipio", "rede", "nome_municipio", "taxa_alfabetizacao", "media_portugues",
                       "reasons", "copies")


# --- models -------------------------------------------------------------------

def forecast_municipal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    from indicia.models import forecast_municipal_rate as forecast

    return forecast(silver_municipalities(spark, source_dir), clean_state_results(spark, source_dir))


def cluster_municipal_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from indicia.models import cluster_municipal_profiles as profiles

    return profiles(silver_municipalities(spark, source_dir))


def network_gap_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.network_gap_by_state(clean_state_results(spark, source_dir))

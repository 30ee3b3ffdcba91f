"""Layer jobs over dated snapshots: silver, gold, quality, monitoring, daily.

Each job takes a root folder and a run date, reads its inputs for that date
(failing when one is absent), writes its outputs as snapshots of that date
and returns a small summary table.  Row counts come from observations
attached to the writes, so no output is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.monitoring import (
    PRODUCTION_NAMESPACE,
    alarm_ingest,
    alarm_quality,
    append_points,
    ingest_metric_rows,
    quality_metric_rows,
    to_points,
)
from indicia.plans import cleaning, gold, silver
from indicia.plans.cleaning import NETWORK, YEAR
from indicia.quality import default_suite, quality_report, quality_verdicts
from indicia.sources import (
    BRONZE_DATE,
    GOLD_DATE,
    SILVER_DATE,
    bronze_batch_ingest,
    bronze_root,
    path_exists,
    read_audit,
    read_snapshot,
    replace_snapshot,
    snapshot_exists,
    snapshot_path,
)
from indicia.streaming.events import stream_metrics

_LOG = logging.getLogger(__name__)

SILVER = "silver"
GOLD = "gold"
QUALITY = "quality"
METRICS = "metrics"
REPORT_DATE = "run_date"

SILVER_STATES = "uf"
SILVER_MUNICIPALITIES = "municipio"
GOLD_RANKING = "ranking_estados"
GOLD_EVOLUTION = "evolucao_temporal"
GOLD_MUNICIPAL = "analise_municipal"


def _layer(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def _date(run_date: dt.date | str) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _write(df: DataFrame, root: str, layer: str, table: str, date: dt.date, date_col: str) -> None:
    replace_snapshot(df, snapshot_path(_layer(root, layer), table, date, date_col))


def _side_by_side(tasks: list[Callable[[], tuple]]) -> list[tuple]:
    """Run independent write jobs concurrently; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def silver_tables(uf: DataFrame, meta_uf: DataFrame, municipio: DataFrame,
                  meta_municipio: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver states and municipalities from the four bronze tables."""
    states = silver.silver_states(cleaning.clean_state_results(uf),
                                  cleaning.clean_state_targets(meta_uf))
    municipalities = silver.silver_municipalities(cleaning.clean_municipal_results(municipio),
                                                  cleaning.clean_municipal_targets(meta_municipio))
    return states, municipalities


def silver_refresh(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """Read the four bronze snapshots of the date, write silver uf and municipio.

    Returns silver_table, bronze_rows, clean_rows, silver_rows.
    """
    date = _date(run_date)
    bronze = {t: read_snapshot(spark, bronze_root(root), t, date, BRONZE_DATE)
              for t in (cleaning.STATE_RESULTS, cleaning.STATE_TARGETS,
                        cleaning.MUNICIPAL_RESULTS, cleaning.MUNICIPAL_TARGETS)}
    plans = (
        (SILVER_STATES, cleaning.STATE_RESULTS, cleaning.STATE_TARGETS,
         cleaning.clean_state_results, cleaning.clean_state_targets, silver.silver_states),
        (SILVER_MUNICIPALITIES, cleaning.MUNICIPAL_RESULTS, cleaning.MUNICIPAL_TARGETS,
         cleaning.clean_municipal_results, cleaning.clean_municipal_targets,
         silver.silver_municipalities),
    )

    def build(name, res, tgt, clean_res, clean_tgt, join):
        def run():
            raw, raw_obs = _counted(bronze[res])
            clean, clean_obs = _counted(clean_res(raw))
            out, out_obs = _counted(join(clean, clean_tgt(bronze[tgt])))
            # Sorting each write task's rows by year and network (no shuffle)
            # gives every Parquet row group tight min/max values on both, so
            # readers filtering on them (the gold tables: one network, one
            # year) skip most row groups.
            _write(out.sortWithinPartitions(YEAR, NETWORK), root, SILVER, name, date, SILVER_DATE)
            return (name, int(raw_obs.get["rows"]), int(clean_obs.get["rows"]),
                    int(out_obs.get["rows"]))
        return run

    summary = _side_by_side([build(*p) for p in plans])
    return spark.createDataFrame(summary, "silver_table string, bronze_rows long, clean_rows long, "
                                          "silver_rows long")


def read_silver(spark: SparkSession, root: str, run_date: dt.date | str) -> tuple[DataFrame, DataFrame]:
    date = _date(run_date)
    return (read_snapshot(spark, _layer(root, SILVER), SILVER_STATES, date, SILVER_DATE),
            read_snapshot(spark, _layer(root, SILVER), SILVER_MUNICIPALITIES, date, SILVER_DATE))


def gold_tables(states: DataFrame, municipalities: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from the two silver tables."""
    return {
        GOLD_RANKING: gold.state_ranking(states),
        GOLD_EVOLUTION: gold.state_evolution(states),
        GOLD_MUNICIPAL: gold.municipal_summary(municipalities),
    }


def gold_refresh(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """Read the silver snapshots of the date and write the three gold tables.

    The ten best-ranked states and the five largest changes are stored beside them as previews.
    Returns gold_table, rows.
    """
    date = _date(run_date)
    states, municipalities = read_silver(spark, root, date)

    def build(name, df):
        def run():
            out, obs = _counted(df)
            _write(out, root, GOLD, name, date, GOLD_DATE)
            return (name, int(obs.get["rows"]))
        return run

    summary = _side_by_side([build(n, df) for n, df in gold_tables(states, municipalities).items()])
    for name, preview in gold_previews(spark, root, date).items():
        _write(preview, root, GOLD, name, date, GOLD_DATE)
    return spark.createDataFrame(summary, "gold_table string, rows long")


def gold_previews(spark: SparkSession, root: str, run_date: dt.date | str) -> dict[str, DataFrame]:
    """The ten best-ranked states of 2024 and the five largest changes,
    from the gold snapshots of the date."""
    date = _date(run_date)
    ranking = read_snapshot(spark, _layer(root, GOLD), GOLD_RANKING, date, GOLD_DATE)
    evolution = read_snapshot(spark, _layer(root, GOLD), GOLD_EVOLUTION, date, GOLD_DATE)
    return {"state_top10_2024": gold.state_top10(ranking),
            "state_top5_changes": gold.state_top_changes(evolution)}


def quality_run(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """Run the default suite over the bronze and silver snapshots of the
    date and store the report under ``quality/report/run_date=D``.

    Failed checks are rows of the report; they never raise.
    """
    date = _date(run_date)
    b = bronze_root(root)
    uf = read_snapshot(spark, b, cleaning.STATE_RESULTS, date, BRONZE_DATE)
    mun = read_snapshot(spark, b, cleaning.MUNICIPAL_RESULTS, date, BRONZE_DATE)
    meta_mun = read_snapshot(spark, b, cleaning.MUNICIPAL_TARGETS, date, BRONZE_DATE)
    states, municipalities = read_silver(spark, root, date)
    suite = default_suite(uf, mun, meta_mun, states, municipalities)
    path = snapshot_path(_layer(root, QUALITY), "report", date, REPORT_DATE)
    replace_snapshot(suite, path)
    return quality_report(spark.read.parquet(path))


def read_quality_suite(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    return spark.read.parquet(snapshot_path(_layer(root, QUALITY), "report", _date(run_date),
                                            REPORT_DATE))


def metrics_path(root: str) -> str:
    return f"{_layer(root, METRICS)}/points"


def monitoring_run(spark: SparkSession, root: str, run_date: dt.date | str,
                   messages: DataFrame, namespace: str = PRODUCTION_NAMESPACE,
                   ts: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the run's ingest, quality and stream metrics, then evaluate both alarms over the whole
    metric table and store their hours under ``metrics/alarm_*/run_date=D``.

    Ingest metrics come from the audit entries of the run date (the last run of that date per table),
    so a missing file is measured even when no later stage could start; quality metrics from the
    stored suite, if the date has one; stream metrics from ``messages``.  ``ts`` should carry its time
    zone.  A rerun appends its own points, and the alarms count both runs: a failure of the first
    stays visible.  Returns the published points and the two alarm tables.
    """
    date = _date(run_date)
    stamp = ts or dt.datetime.now(dt.timezone.utc)
    audit = read_audit(spark, root).where(F.col("run_date") == F.lit(date))
    last = F.max_by(F.struct("rows", "ok", "seconds"), F.col("logged_at"))
    latest = (audit.groupBy("table_name").agg(last.alias("a"))
              .select("table_name", "a.rows", "a.ok", "a.seconds"))
    untabled = F.lit(None).cast("string")
    rows = ingest_metric_rows(latest).unionByName(stream_metrics(messages).withColumn("tabela", untabled))
    if path_exists(spark, snapshot_path(_layer(root, QUALITY), "report", date, REPORT_DATE)):
        verdicts = quality_verdicts(read_quality_suite(spark, root, date))
        rows = rows.unionByName(quality_metric_rows(verdicts).withColumn("tabela", untabled))
    path = metrics_path(root)
    append_points(to_points(rows, namespace, stamp), path)
    table = spark.read.parquet(path)
    alarms = {}
    for name, evaluate in (("alarm_quality", alarm_quality), ("alarm_ingest", alarm_ingest)):
        _write(evaluate(table, namespace), root, METRICS, name, date, REPORT_DATE)
        alarms[name] = read_snapshot(spark, _layer(root, METRICS), name, date, REPORT_DATE)
    published = (table.where((F.col("ts") == F.lit(stamp)) & (F.col("namespace") == F.lit(namespace)))
                 .select("namespace", "metric_name",
                         F.col("dimensions")[F.lit("Tabela")].alias("tabela"), "value", "unit"))
    return published, alarms


def daily_batch_refresh(spark: SparkSession, manifest: Mapping[str, str], root: str,
                        run_date: dt.date | str, origin: str, messages: DataFrame,
                        namespace: str = PRODUCTION_NAMESPACE,
                        schemas: Mapping[str, T.StructType] | None = None,
                        ts: dt.datetime | None = None) -> DataFrame:
    """The whole batch chain for one date: ingest, silver, gold, quality, metrics.

    Silver, gold and quality read this date's snapshots only.  When a table has none, they are skipped
    and each has a row with no rows written that names the missing tables; metrics are published and alarms
    evaluated in any case.  Failed checks do not stop
    later stages, and a rerun of the date replaces that date's outputs.  With ``schemas`` each file is
    read once, without a pass to infer types.

    Returns layer, table_name, rows written.
    """
    date = _date(run_date)
    out: list[tuple[str, str, int]] = []
    try:
        status = bronze_batch_ingest(spark, manifest, root, date, origin, schemas).collect()
        out += [("bronze", r["table_name"], int(r["rows"] or 0)) for r in status if r["ok"]]
        missing = [t for t in manifest
                   if not path_exists(spark, snapshot_path(bronze_root(root), t, date, BRONZE_DATE))]
        if missing:
            _LOG.warning("%s: silver, gold and quality skipped, no snapshot of %s", date, ", ".join(missing))
            out += [(layer, f"skipped: no snapshot of {', '.join(missing)}", 0) for layer in (SILVER, GOLD, QUALITY)]
        else:
            for r in silver_refresh(spark, root, date).collect():
                out.append(("silver", r["silver_table"], int(r["silver_rows"])))
            for r in gold_refresh(spark, root, date).collect():
                out.append(("gold", r["gold_table"], int(r["rows"])))
            out.append(("quality", "report", quality_run(spark, root, date).count()))
    finally:
        published, _ = monitoring_run(spark, root, date, messages, namespace, ts)
    out.append(("metrics", "points", published.count()))
    return spark.createDataFrame(out, "layer string, table_name string, rows long")


def run_report(spark: SparkSession, root: str, dates: list[dt.date | str]) -> DataFrame:
    """What became of each date's run, to find outages and their end.

    landed, rows_landed: tables in bronze and their rows.  failed: tables that the date's last ingest did not
    land.  silver_written: whether both silver snapshots exist.  alarm_firing: whether the ingest alarm, as
    that run evaluated it, fires in some hour of the date.
    """
    dates = [_date(d) for d in dates]
    last = F.max_by(F.struct("rows", "ok"), F.col("logged_at"))
    ingests = (read_audit(spark, root).groupBy("run_date", "table_name").agg(last.alias("a")).groupBy("run_date")
               .agg(F.count_if("a.ok").alias("landed"), F.coalesce(F.sum("a.rows"), F.lit(0)).alias("rows_landed"),
                    F.count_if(~F.col("a.ok")).alias("failed")))
    known = []
    for date in dates:
        written = all(snapshot_exists(spark, _layer(root, SILVER), t, date, SILVER_DATE)
                      for t in (SILVER_STATES, SILVER_MUNICIPALITIES))
        hours = read_snapshot(spark, _layer(root, METRICS), "alarm_ingest", date, REPORT_DATE)
        firing = hours.where(F.col("firing") & (F.to_date("hour_start") == F.lit(date))).limit(1).count() > 0
        known.append((date, written, firing))
    states = spark.createDataFrame(known, "run_date date, silver_written boolean, alarm_firing boolean")
    return states.join(ingests, "run_date").select("run_date", "landed", "rows_landed", "failed", "silver_written", "alarm_firing")


__all__ = [
    "daily_batch_refresh",
    "gold_previews",
    "gold_refresh",
    "gold_tables",
    "monitoring_run",
    "quality_run",
    "read_quality_suite",
    "read_silver",
    "run_report",
    "silver_refresh",
    "silver_tables",
]


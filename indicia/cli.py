"""Command line for the layer jobs: ``spark-submit indicia/cli.py ...`` or ``python -m indicia ...``.

Examples::

    spark-submit indicia/cli.py ingest --manifest uf=/in/uf.csv.gz ... --root /lake --date 2024-07-01
    spark-submit indicia/cli.py silver --root /lake --date 2024-07-01
    spark-submit indicia/cli.py gold --root /lake --date 2024-07-01
    spark-submit indicia/cli.py quality --root /lake --date 2024-07-01
    spark-submit indicia/cli.py monitor --messages /queue/table --root /lake --date 2024-07-01
    spark-submit indicia/cli.py daily --manifest ... --messages /queue/table --root /lake --date 2024-07-01
    spark-submit indicia/cli.py land --source /queue/files --landing /lake/events --checkpoint /lake/_ckpt/events
    spark-submit indicia/cli.py compact --landing /lake/events

Each command prints its summary table.  A failed quality check is a row of
the report, not a failed command.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _manifest(items: list[str]) -> dict[str, str]:
    out = {}
    for item in items:
        name, _, path = item.partition("=")
        if not name or not path:
            raise SystemExit(f"manifest entries look like table=path, got {item!r}")
        out[name] = path
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="indicia", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "silver", "gold", "quality", "monitor", "daily"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="lake root folder")
        p.add_argument("--date", required=True, help="run date, YYYY-MM-DD")
        if name in ("ingest", "daily"):
            p.add_argument("--manifest", nargs="+", required=True, help="table=path entries")
            p.add_argument("--origin", default="upload")
        if name in ("monitor", "daily"):
            p.add_argument("--messages", required=True, help="Parquet folder of queue messages")
    land = sub.add_parser("land")
    land.add_argument("--source", required=True)
    land.add_argument("--landing", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--glob", default=None)
    land.add_argument("--max-files", type=int, default=None)
    land.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'; "
                                                    "without it the query lands what is there and stops")
    update = sub.add_parser("silver-update", help="municipal silver from what changed since an earlier date")
    update.add_argument("--root", required=True)
    update.add_argument("--since", required=True, help="date of the earlier snapshots, YYYY-MM-DD")
    update.add_argument("--date", required=True, help="date to bring up to date, YYYY-MM-DD")
    compact = sub.add_parser("compact")
    compact.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"indicia-{args.command}").getOrCreate()
    from indicia.plans import jobs
    from indicia.sources import bronze_batch_ingest

    if args.command == "ingest":
        out = bronze_batch_ingest(spark, _manifest(args.manifest), args.root, args.date, args.origin)
    elif args.command == "silver":
        out = jobs.silver_refresh(spark, args.root, args.date)
    elif args.command == "silver-update":
        from indicia.plans.incremental import refresh_municipalities

        out = refresh_municipalities(spark, args.root, args.since, args.date).groupBy("carried").count()
    elif args.command == "gold":
        out = jobs.gold_refresh(spark, args.root, args.date)
        for preview in jobs.gold_previews(spark, args.root, args.date).values():
            preview.show(truncate=False)
    elif args.command == "quality":
        out = jobs.quality_run(spark, args.root, args.date)
    elif args.command == "monitor":
        out, alarms = jobs.monitoring_run(spark, args.root, args.date, spark.read.parquet(args.messages))
        for alarm in alarms.values():
            alarm.where("firing").show(truncate=False)
    elif args.command == "compact":
        from indicia.streaming import compact_landing

        print("No longer needed:", *compact_landing(spark, args.landing), sep="\n")
        return 0
    elif args.command == "daily":
        out = jobs.daily_batch_refresh(spark, _manifest(args.manifest), args.root, args.date,
                                       args.origin, spark.read.parquet(args.messages))
    else:
        from indicia.streaming import start_landing

        q = start_landing(spark, args.source, args.landing, args.checkpoint, file_glob=args.glob,
                          max_files_per_trigger=args.max_files, available_now=args.every is None,
                          processing_time=args.every)
        q.awaitTermination()
        return 0
    out.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

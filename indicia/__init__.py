"""indicia: literacy indicators tracked against their targets, as Spark jobs.

The package lands raw result and target tables as dated Parquet snapshots
(bronze), cleans and joins them (silver), derives rankings, trends and
regional summaries (gold), lands queue events through Structured Streaming,
and turns run results into data-quality reports, metric points and alarms.

Every transformation is a plain DataFrame -> DataFrame (or Column -> Column)
function, so it chains with ``DataFrame.transform`` and leaves physical
planning to Catalyst.
"""

__all__ = [
    "functions",
    "operators",
    "sources",
    "plans",
    "streaming",
    "quality",
    "monitoring",
]

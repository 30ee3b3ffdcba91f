"""Results parted into rows fit for use and quarantined rows with their reasons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicia.operators import null_safe_on
from indicia.quality.checks import DEFAULT_RANGE_RULES
from indicia.session import checkpoint_root
from indicia.sources import read_snapshot, write_snapshot

ACCEPTED, QUARANTINED = "accepted", "quarantined"
RUN_DATE = "run_date"


def judged_rows(results: DataFrame, keys: Sequence[str], required: Sequence[str],
                ranges: Sequence[tuple[str, float, float]] = DEFAULT_RANGE_RULES) -> DataFrame:
    """Each distinct row once, with ``reasons`` against its use (none: empty) and its ``copies``.

    completude: a required column is null.  duplicidade: a different row has the same keys, null equal to
    null.  consistencia: a value lies outside its bounds; null does not.  NaN counts as null and is
    returned as such.  Rows that repeat exactly are no reason.
    """
    floats = {f.name for f in results.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    plain = results.select(*(F.when(~F.isnan(c), F.col(c)).alias(c) if c in floats else c for c in results.columns))
    rows = plain.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("copies"))
    disputed = (rows.groupBy(*(F.col(k).alias(f"__{k}") for k in keys)).agg(F.count(F.lit(1)).alias("__rows"))
                .where("__rows > 1"))
    either = lambda tests: reduce(lambda a, b: a | b, tests, F.lit(False))
    outside = either(F.coalesce(~F.col(c).between(low, high), F.lit(False)) for c, low, high in ranges)
    reasons = F.array_compact(F.array(F.when(either(F.col(c).isNull() for c in required), "completude"),
                                      F.when(F.col("__rows").isNotNull(), "duplicidade"), F.when(outside, "consistencia")))
    return (rows.join(disputed, null_safe_on(rows, disputed, [(k, f"__{k}") for k in keys]), "left")
            .select(*results.columns, reasons.alias("reasons"), "copies"))


def quarantine(results: DataFrame, root: str, run_date: dt.date | str, keys: Sequence[str],
               required: Sequence[str]) -> DataFrame:
    """Store the rows fit for use and the others as the date's tables ``accepted`` and ``quarantined`` below
    ``root``; return the latter.  Each distinct row is in one of them, and a rerun replaces both."""
    spark = results.sparkSession
    checkpoint_root(spark)
    judged = judged_rows(results, keys, required).checkpoint()
    write_snapshot(judged.where("size(reasons) = 0").drop("reasons"), root, ACCEPTED, run_date, RUN_DATE)
    write_snapshot(judged.where("size(reasons) > 0"), root, QUARANTINED, run_date, RUN_DATE)
    return read_snapshot(spark, root, QUARANTINED, run_date, RUN_DATE)

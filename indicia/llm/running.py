"""Running totals over groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 12


def running_total(df: DataFrame, group: Column, part: Column, order: list[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before this one.

    ``part`` cuts each group into ranges that rise with ``order``.  Each range is summed on its own,
    and the ranges' totals give the offsets.  Rows with equal ``order`` follow each other in any
    order.  A null group is a group, and a null value counts as 0.
    """
    cell = F.struct(group.alias("group"), part.alias("range"))
    counted = F.coalesce(value, F.lit(0)).cast("long")
    totals = (df.select(cell.alias("__cell"), counted.alias("__value"))
              .groupBy("__cell").agg(F.sum("__value").alias("__total")))
    earlier = Window.partitionBy("__cell.group").orderBy("__cell.range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("__cell").alias("__at"),
                            F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    keys = {f"__order_{i}": column for i, column in enumerate(order)}
    within = Window.partitionBy("__cell").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumns({"__cell": cell, "__value": counted} | keys)
            .withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
            .join(offsets, F.col("__cell") == F.col("__at"))
            .withColumn(name, F.col("__offset") + F.col("__within"))
            .drop("__cell", "__value", "__within", "__at", "__offset", *keys))


def shuffled_running_total(df: DataFrame, group: Column, key: Column, value: Column, name: str,
                           seed: int = 0) -> DataFrame:
    """``running_total`` with the rows of a group in the order of a hash of ``key``: shuffled, yet the
    same in every run."""
    spot = F.xxhash64(F.lit(seed), key)
    return running_total(df, group, F.shiftright(spot, 64 - _RANGE_BITS), [spot, key], value, name)

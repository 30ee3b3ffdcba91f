"""Global row positions in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted in parallel; each partition
numbers its own rows, and a table with one row per partition (its size is
bounded by the partition count, not by the data) turns local numbers into
global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based position of each row in ``order``.

    The sorted, numbered rows are checkpointed to the session's checkpoint
    folder: the partition-count pass and the numbering pass must see the
    same partitions, and the lineage is cut so a lost executor recomputes
    from the checkpoint rather than from the sort.
    """
    from indicia.session import checkpoint_root

    checkpoint_root(df.sparkSession)  # make sure the session names a checkpoint folder
    numbered = (df.orderBy(*order)
                .withColumn("__mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    local = F.col("__mid") - F.shiftleft(part, _LOCAL_BITS)
    # One row per partition of the sort: a size bound that holds at any scale.
    return (numbered.join(F.broadcast(offsets), part == F.col("__part"), "left")
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local)
            .drop("__mid", "__part", "__offset"))

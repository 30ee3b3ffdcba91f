"""Silver: cleaned results joined to their targets, with the 2030 gap.

The join is a left equi-join on (year, entity, network) with NULL equal to
NULL.  Catalyst chooses the strategy from table sizes: the state tables are
a few hundred rows and broadcast; municipal tables grow with the data and
meet in a sort-merge join on the three keys, where adaptive execution
coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicia.operators import enrich_left, null_safe_on
from indicia.plans.cleaning import (
    LITERACY_LEVEL,
    MUNICIPALITY,
    NETWORK,
    PARTICIPATION,
    RATE,
    STATE,
    TARGET,
    YEAR,
)

GAP = "distancia_meta_2030"
TARGET_2030 = f"{TARGET}_2030"
STATE_KEYS = (YEAR, STATE, NETWORK)
MUNICIPAL_KEYS = (YEAR, MUNICIPALITY, NETWORK)


def target_columns(targets: DataFrame) -> list[str]:
    """The yearly target columns, in table order."""
    return [c for c in targets.columns if c.startswith(f"{TARGET}_")]


def with_gap(df: DataFrame) -> DataFrame:
    """Add the gap to the 2030 target (target minus rate), unrounded."""
    return df.withColumn(GAP, F.col(TARGET_2030) - F.col(RATE))


def silver_states(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Clean state results with their yearly targets and participation."""
    add = target_columns(targets) + [PARTICIPATION]
    return with_gap(enrich_left(results, targets, STATE_KEYS, add))


def silver_municipalities(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Clean municipal results with targets, literacy level and participation."""
    add = target_columns(targets) + [LITERACY_LEVEL, PARTICIPATION]
    return with_gap(enrich_left(results, targets, MUNICIPAL_KEYS, add))


def target_match_report(results: DataFrame, targets: DataFrame, keys: Sequence[str],
                        silver_table: str) -> DataFrame:
    """Per network label: result rows, those with no target, with several,
    and the silver rows they produce.

    The targets are first reduced to one count per key, so the report joins
    row-for-row instead of multiplying rows the way the silver join does.
    """
    per_key = targets.groupBy(*[F.col(k).alias(f"__t_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("__matches"))
    cond = null_safe_on(results, per_key, [(k, f"__t_{k}") for k in keys])
    m = F.coalesce(F.col("__matches"), F.lit(0))
    return (results.join(per_key, cond, "left")
            .groupBy(results[NETWORK].alias("rede"))
            .agg(F.count(F.lit(1)).alias("result_rows"),
                 F.count_if(m == 0).alias("unmatched"),
                 F.count_if(m >= 2).alias("multiplied"),
                 F.sum(F.greatest(m, F.lit(1))).cast("long").alias("silver_rows"))
            .select(F.lit(silver_table).alias("silver_table"), "rede", "result_rows",
                    "unmatched", "multiplied", "silver_rows"))

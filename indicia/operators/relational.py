"""Relational operators on DataFrames: families, joins, ranks, key sets.

Each function is DataFrame -> DataFrame and declarative, so Catalyst keeps
filters and projections at the scan and picks the join strategy from sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column_family(df: DataFrame, token: str) -> list[str]:
    """Names of every column whose name contains ``token``; may be empty."""
    return [c for c in df.columns if token in c]


def null_safe_on(left: DataFrame, right: DataFrame,
                 pairs: Iterable[tuple[str, str]]) -> Column:
    """Join condition where NULL matches NULL on every key pair.

    Catalyst still plans this as an equi-join (hash or sort-merge on the
    keys plus their null flags), so it partitions like a plain key join.
    """
    conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def enrich_left(left: DataFrame, right: DataFrame, keys: Sequence[str],
                add: Sequence[str]) -> DataFrame:
    """Left equi-join adding ``add`` columns of ``right``; NULL keys match.

    Every left row appears once per matching right row (a repeated right
    key multiplies it) or once with NULL added columns.  The right side is
    never deduplicated: repeated targets are data, and reports surface them.
    """
    clash = set(add) & set(left.columns)
    if clash:
        raise ValueError(f"columns already on the left side: {sorted(clash)}")
    renamed = [f"__key_{i}" for i in range(len(keys))]
    r = right.select(*[F.col(k).alias(n) for k, n in zip(keys, renamed)], *add)
    cond = null_safe_on(left, r, zip(keys, renamed))
    return left.join(r, cond, "left").select(*[left[c] for c in left.columns], *[r[c] for c in add])


def period_join(df: DataFrame, period_col: str, before, after,
                keys: Sequence[str], before_cols: dict[str, str],
                after_cols: dict[str, str]) -> DataFrame:
    """Pair every ``before`` row with every ``after`` row of the same keys.

    ``before_cols`` / ``after_cols`` map source columns to output names.
    Entities missing either period drop out; repeated rows multiply pairs.
    NULL keys match each other.  Output: keys, then the renamed columns.
    """
    b = df.where(F.col(period_col) == F.lit(before)).select(
        *[F.col(k).alias(f"__b_{k}") for k in keys],
        *[F.col(s).alias(t) for s, t in before_cols.items()])
    a = df.where(F.col(period_col) == F.lit(after)).select(
        *[F.col(k) for k in keys],
        *[F.col(s).alias(t) for s, t in after_cols.items()])
    cond = null_safe_on(a, b, [(k, f"__b_{k}") for k in keys])
    return a.join(b, cond, "inner").select(
        *[a[k] for k in keys], *[b[t] for t in before_cols.values()],
        *[a[t] for t in after_cols.values()])


def rank_desc(value: str, group: Sequence[str], name: str) -> Column:
    """Competition rank (1, 1, 3) by descending value within a group.

    A NULL value gets a NULL rank and takes no place.  The window sorts each
    group in one task: use it where the group size is bounded (states per
    year), and :func:`rank_desc_by_values` where groups grow with the data.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w).cast("long")).alias(name)


def rank_desc_by_values(df: DataFrame, value: str, group: Sequence[str],
                        name: str) -> DataFrame:
    """Add the competition rank by descending ``value`` within ``group``.

    Same result as :func:`rank_desc`, planned for large or skewed groups:
    rows are first pre-aggregated to (group, value) counts, which partial
    aggregation collapses before any shuffle; the running count of higher
    values is a window over the distinct values only; ranks join back on
    (group, value).  No task ever sorts a whole group's rows, and a hot
    (group, value) pair is split by adaptive skew-join handling.
    """
    # The NULL value keeps its own group here (it sorts last, so it never
    # counts as a higher value, and never matches in the join back): with no
    # filter in between, both branches share one plan below the aggregate and
    # Spark reuses that exchange instead of computing the input twice.
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *[F.col(g).alias(f"__g_{i}") for i, g in enumerate(group)],
        F.col(value).alias("__v"),
        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + F.lit(1)).cast("long").alias(name))
    pairs = [(g, f"__g_{i}") for i, g in enumerate(group)] + [(value, "__v")]
    cond = null_safe_on(df, ranks, pairs[:-1]) & (df[value] == ranks["__v"])
    return df.join(ranks, cond, "left").select(*[df[c] for c in df.columns], ranks[name])


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows in the given order; ties at the cut are cut.

    Planned as TakeOrderedAndProject: each partition keeps its own top k,
    so only k rows per partition reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def key_difference(child: DataFrame, child_key: Column, parent: DataFrame,
                   parent_key: Column, name: str) -> DataFrame:
    """Distinct child keys that the parent lacks; NULL is a key of its own.

    Both sides are reduced to distinct keys before the anti-join, so a hot
    key costs one row per partition, not one per record.
    """
    c = child.select(child_key.alias(name)).distinct()
    p = parent.select(parent_key.alias("__parent")).distinct()
    return c.join(p, c[name].eqNullSafe(p["__parent"]), "left_anti")

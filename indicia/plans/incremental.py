"""Municipal silver brought up to date from what changed since an earlier date.

Most municipalities' rows stay as they are from one delivery to the next.  Their silver rows are
carried over from the earlier snapshot; only those with a changed result or target are cleaned and
joined anew.  What changed is found from two fingerprints per row, so wide rows are not shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.functions import NETWORK_LABELS, code_text, recode, strict_year
from indicia.operators import null_safe_on
from indicia.plans import cleaning, silver
from indicia.plans.cleaning import MUNICIPALITY, NETWORK, YEAR
from indicia.plans.jobs import SILVER, SILVER_MUNICIPALITIES
from indicia.plans.silver import MUNICIPAL_KEYS
from indicia.sources import BRONZE_DATE, SILVER_DATE, bronze_root, read_snapshot, replace_snapshot, snapshot_path

#: Table beside the silver snapshots: the keys that each refresh computed anew.
RECOMPUTED = "municipio_recomputed"

_SAME_KEYS = [(key, key) for key in MUNICIPAL_KEYS]


def _clean_keys(raw: DataFrame) -> list[Column]:
    """The silver key of a bronze row: year, municipality and network label."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return [strict_year(raw[YEAR], types[YEAR], YEAR), code_text(raw[MUNICIPALITY], types[MUNICIPALITY]),
            recode(code_text(raw[NETWORK], types[NETWORK]), NETWORK_LABELS)]


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """(ano, id_municipio, rede), cleaned: keys whose distinct rows differ between two bronze tables.

    Null equals null and NaN equals NaN.  If the tables' columns or types differ, every key has changed.
    """
    def prints(raw: DataFrame, new: bool) -> DataFrame:
        # Hashes pass over nulls, so where these stand is hashed as well.
        values = [raw[c] for c in sorted(raw.columns)]
        row = [F.array(*(v.isNull() for v in values)), *values]
        names = F.lit(str(sorted(raw.dtypes)))
        return raw.select(*(c.alias(k) for c, k in zip(_clean_keys(raw), MUNICIPAL_KEYS)), F.lit(new).alias("new"),
                          F.xxhash64(names, *row).alias("a"), F.xxhash64(F.lit(1), names, *row).alias("b"))

    sides = (prints(before, False).union(prints(after, True)).groupBy(*MUNICIPAL_KEYS, "a", "b")
             .agg(F.bool_and("new").alias("added"), F.bool_or("new").alias("present")))
    return sides.where("added or not present").select(*MUNICIPAL_KEYS).distinct()


def _of_keys(raw: DataFrame, keys: DataFrame) -> DataFrame:
    same = (c.eqNullSafe(keys[k]) for c, k in zip(_clean_keys(raw), MUNICIPAL_KEYS))
    return raw.join(keys, reduce(lambda x, y: x & y, same), "left_semi")


def _silver(results: DataFrame, targets: DataFrame) -> DataFrame:
    return silver.silver_municipalities(cleaning.clean_municipal_results(results), cleaning.clean_municipal_targets(targets))


def refresh_municipalities(spark: SparkSession, root: str, before: dt.date | str, after: dt.date | str) -> DataFrame:
    """Write the silver 'municipio' snapshot of ``after`` from the one of ``before`` and both dates' bronze.

    The rows equal those of a full rebuild, repeated rows included.  The earlier snapshot stays, a rerun
    replaces the later one, and the keys computed anew are stored beside it.  These are all keys if the
    silver columns or their types are no longer those of the earlier snapshot.  Fails with PATH_NOT_FOUND
    when a bronze snapshot of either date, or the earlier silver one, is absent.

    Returns the new snapshot with ``carried``: whether the row's key (ano, id_municipio, rede) has the
    same silver rows in both snapshots, also where it was computed anew.
    """
    if str(before) == str(after):
        raise ValueError(f"nothing to bring up to date from {before} to itself")
    old, new = ([read_snapshot(spark, bronze_root(root), table, date, BRONZE_DATE)
                 for table in (cleaning.MUNICIPAL_RESULTS, cleaning.MUNICIPAL_TARGETS)] for date in (before, after))
    layer = f"{root.rstrip('/')}/{SILVER}"
    earlier = read_snapshot(spark, layer, SILVER_MUNICIPALITIES, before, SILVER_DATE)

    rebuilt = earlier.dtypes != _silver(*new).dtypes
    if rebuilt:
        changed = earlier.select(*MUNICIPAL_KEYS).union(_silver(*new).select(*MUNICIPAL_KEYS)).distinct()
    else:
        changed = changed_keys(old[0], new[0]).union(changed_keys(old[1], new[1])).distinct()
    # As a stored table the keys have a known size, by which the planner chooses the joins below.
    replace_snapshot(changed, snapshot_path(layer, RECOMPUTED, after, SILVER_DATE))
    changed = read_snapshot(spark, layer, RECOMPUTED, after, SILVER_DATE)

    rows = _silver(*(_of_keys(raw, changed) for raw in new))
    if not rebuilt:
        rows = earlier.join(changed, null_safe_on(earlier, changed, _SAME_KEYS), "left_anti").union(rows)
    replace_snapshot(rows.sortWithinPartitions(YEAR, NETWORK), snapshot_path(layer, SILVER_MUNICIPALITIES, after, SILVER_DATE))
    return _with_carried(earlier, read_snapshot(spark, layer, SILVER_MUNICIPALITIES, after, SILVER_DATE), changed)


def _with_carried(earlier: DataFrame, later: DataFrame, changed: DataFrame) -> DataFrame:
    def counted(rows: DataFrame, step: int) -> DataFrame:
        return rows.join(changed, null_safe_on(rows, changed, _SAME_KEYS), "left_semi").withColumn("__step", F.lit(step))

    both = counted(earlier, -1).unionByName(counted(later, 1), allowMissingColumns=True)
    differ = (both.groupBy(*(c for c in both.columns if c != "__step")).agg(F.sum("__step").alias("__more"))
              .where("__more != 0").select(*(F.col(k).alias(f"__{k}") for k in MUNICIPAL_KEYS)).distinct()
              .withColumn("__differs", F.lit(True)))
    return (later.join(differ, null_safe_on(later, differ, [(k, f"__{k}") for k in MUNICIPAL_KEYS]), "left")
            .select(*(later[c] for c in later.columns), F.col("__differs").isNull().alias("carried")))

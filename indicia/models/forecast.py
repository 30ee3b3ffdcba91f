"""Rate forecasts per municipality, blended with the state's trend.

Two observed years give each municipality one change; alone it is noisy
(one bad year swings it), so the slope used is a blend of the
municipality's own change and its state's total-network change, weighted
by ``own_weight``.  The projection is linear from the last observed rate,
clipped to 0..100, and a municipality is at risk when its 2030 projection
falls short of its 2030 target.  Everything is joins and projections: the
state table is one row per state and joins by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicia.functions import state_code
from indicia.plans.cleaning import MUNICIPALITY, NETWORK, RATE, STATE, YEAR
from indicia.plans.gold import BASE_YEAR, CURRENT_YEAR, STATE_CODE, TOTAL
from indicia.plans.silver import TARGET_2030

# State codes of the national statistics office, code -> state abbreviation.
STATE_CODES: dict[str, str] = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA", "31": "MG", "32": "ES", "33": "RJ", "35": "SP", "41": "PR",
    "42": "SC", "43": "RS", "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}


def _state_of_code(code):
    out = None
    for k, v in STATE_CODES.items():
        out = F.when(code == F.lit(k), F.lit(v)) if out is None else out.when(code == F.lit(k), F.lit(v))
    return out


def _clip(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0))


def forecast_municipal_rate(silver_municipalities: DataFrame, clean_state_results: DataFrame,
                            horizon: int = 2030, own_weight: float = 0.5,
                            network: str = TOTAL, before: int = BASE_YEAR,
                            after: int = CURRENT_YEAR) -> DataFrame:
    """Projected total-network rate per municipality for the next year and
    ``horizon``, with the at-risk flag against the ``horizon`` target.

    Repeated rows of a municipality and year (from repeated targets) are
    reduced first: the rate by its mean, the 2030 target by its maximum.
    """
    m = silver_municipalities.where(F.col(NETWORK) == F.lit(network))
    # One aggregate (one shuffle on the id): conditional means per year.
    wide = (m.groupBy(MUNICIPALITY)
            .agg(F.avg(F.when(F.col(YEAR) == before, F.col(RATE))).alias("rate_before"),
                 F.avg(F.when(F.col(YEAR) == after, F.col(RATE))).alias("rate_after"),
                 F.max(F.when(F.col(YEAR) == after, F.col(TARGET_2030))).alias(TARGET_2030)))
    s = clean_state_results.where(F.col(NETWORK) == F.lit(network))
    states = (s.groupBy(STATE)
              .agg((F.avg(F.when(F.col(YEAR) == after, F.col(RATE)))
                    - F.avg(F.when(F.col(YEAR) == before, F.col(RATE)))).alias("state_slope")))
    code = state_code(F.col(MUNICIPALITY))
    base = wide.withColumn(STATE_CODE, code).withColumn(STATE, _state_of_code(F.col(STATE_CODE)))
    joined = base.join(states, STATE, "left")
    own = F.col("rate_after") - F.col("rate_before")
    slope = (F.when(own.isNotNull() & F.col("state_slope").isNotNull(),
                    F.lit(own_weight) * own + F.lit(1.0 - own_weight) * F.col("state_slope"))
             .when(own.isNotNull(), own)
             .otherwise(F.coalesce(F.col("state_slope"), F.lit(0.0))))
    last = F.coalesce(F.col("rate_after"), F.col("rate_before"))
    last_year = F.when(F.col("rate_after").isNotNull(), F.lit(after)).when(
        F.col("rate_before").isNotNull(), F.lit(before))
    out = joined.select(
        MUNICIPALITY, STATE_CODE, STATE, last_year.cast("long").alias("last_year"),
        last.alias("last_rate"), own.alias("municipal_slope"), "state_slope",
        slope.alias("slope"), F.col(TARGET_2030))
    steps = F.lit(horizon) - F.col("last_year")
    return (out.withColumn("forecast_next", _clip(F.col("last_rate") + F.col("slope")))
            .withColumn(f"forecast_{horizon}", _clip(F.col("last_rate") + F.col("slope") * steps))
            .withColumn("at_risk", F.coalesce(F.col(f"forecast_{horizon}") < F.col(TARGET_2030),
                                              F.lit(False)))
            .where(F.col("last_rate").isNotNull()))

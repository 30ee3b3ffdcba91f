"""The literacy indicator: the share of pupils who reach the cut-off score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicia.functions import NETWORK_LABELS, code_text, recode

#: Score from which a pupil counts as literate.
CUT_OFF = 743.0
ALL_NETWORKS = "Total"


def literacy_indicator(pupils: DataFrame, year: str = "ano", municipality: str = "id_municipio", network: str = "rede",
                       score: str = "nota", cut_off: float = CUT_OFF) -> DataFrame:
    """Per municipality and state ('uf', the first two digits), year and network: pupils, those with a score,
    the literate share of these in percent, and their mean score.

    Every pupil weighs the same at both levels, and 'Total' holds those of all networks.  A null or NaN
    score is an absent pupil; with no score at all, rate and mean are null.  Pupils without a
    municipality form an entity of their own, null.  Pupils are aggregated once, and the other rows add
    those sums up.
    """
    types = {f.name: f.dataType for f in pupils.schema.fields}
    entity, label = code_text(F.col(municipality), types[municipality]), recode(code_text(F.col(network), types[network]), NETWORK_LABELS)
    value = F.col(score).cast("double")
    present = F.when(~F.isnan(value), value)
    sums = (pupils.groupBy(F.col(year).cast("long").alias("ano"), entity.alias("id"), label.alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(present).alias("scored"), F.count_if(present >= cut_off).alias("literate"),
                 F.sum(present).alias("total")))
    level = lambda name, column: F.struct(F.lit(name).alias("level"), column.alias("entity"))
    return (sums.withColumn("at", F.explode(F.array(level("municipio", F.col("id")), level("uf", F.substring("id", 1, 2)))))
            .withColumn("rede", F.explode(F.array_distinct(F.array("label", F.lit(ALL_NETWORKS)))))
            .groupBy("at.level", "at.entity", "ano", "rede")
            .agg(F.sum("n").alias("alunos"), F.sum("scored").alias("avaliados"),
                 F.try_divide(F.sum("literate") * 100.0, F.sum("scored")).alias("taxa_alfabetizacao"),
                 F.try_divide(F.sum("total"), F.sum("scored")).alias("media_portugues")))

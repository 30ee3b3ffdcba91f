"""Stable shards by jump consistent hashing, without a ring table.

A key's shard follows from the key and the number of shards alone.  Going from n to n + 1 shards
moves a row with probability 1 / (n + 1), and then only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.running import shuffled_running_total
from indicia.session import load

_UNIT = float(1 << 53)
_USUAL_JUMPS = 48


def _next_jump(key: Column, at: Column) -> Column:
    """The first shard count beyond ``at`` + 1 at which a key in shard ``at`` moves, less one."""
    drawn = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(_UNIT)
    return F.floor((at + 1) / drawn).cast("long")


def jump_hash(key: Column, shards: int) -> Column:
    """Struct (shard, next): the key's shard among ``shards``, and the shard of its next move.

    With more shards the key stays where it is until shard ``next`` exists.  A null key counts as a
    key of its own.  A key makes about ln(shards) jumps; the rare one that needs more than 48 is
    followed to its end in a second loop, which other rows skip.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    first = F.lit(0).cast("long")
    start = F.struct(first.alias("shard"), _next_jump(key, first).alias("next"))

    def jump(state: Column, _: Column) -> Column:
        moved = F.struct(state["next"].alias("shard"), _next_jump(key, state["next"]).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    near = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards <= _USUAL_JUMPS:
        return near
    rest = F.when(near["next"] < shards, F.sequence(F.lit(1), F.lit(shards))).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(rest, near, jump)


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add shard (int), slot (long) and grown_shard (int) to every row.

    slot numbers the rows of a shard from 0 without gaps; it orders them by a hash of the key, and a
    shard of any size is numbered in parallel.  grown_shard is the row's shard once one more is
    appended.  Rows with equal keys share a shard.  An empty table stays empty; columns of ``df``
    named like the added ones are replaced.
    """
    jumped = (df.drop("shard", "slot", "grown_shard")
              .withColumn("__jump", jump_hash(F.col(key), shards))
              .withColumn("shard", F.col("__jump.shard").cast("int"))
              .withColumn("grown_shard", F.when(F.col("__jump.next") == shards, F.lit(shards))
                          .otherwise(F.col("shard")).cast("int"))
              .drop("__jump"))
    return shuffled_running_total(jumped, F.col("shard"), F.col(key), F.lit(1), "slot")


def write_shards(df: DataFrame, path: str, key: str, shards: int, files_per_shard: int = 1) -> None:
    """Write ``df`` as Parquet under path/shard=N/, each shard in about ``files_per_shard`` files.

    When one shard is appended, only the rows whose grown_shard is the new one need to be rewritten.
    """
    placed = df.withColumn("shard", jump_hash(F.col(key), shards)["shard"].cast("int"))
    (placed.repartition(shards * files_per_shard, "shard", F.pmod(F.xxhash64(key), F.lit(files_per_shard)))
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard by its id, with the size and checksum of its text (null: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = load(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

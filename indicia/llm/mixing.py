"""Sources mixed to target weights by a low-discrepancy schedule.

The documents of a source, shuffled, form a line that is cut into blocks of equal word counts.  A
schedule deals slots to the sources: slot t stands at the golden-ratio point t * F(k-1) mod F(k), for
neighbouring Fibonacci numbers, and belongs to the source whose share of the line it hits.  These
points visit every place once, so each source gets exactly its slots, spread evenly over the whole
mix.  A source's slots take its blocks in turn, and start again when the source is used up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.llm.running import running_total, shuffled_running_total
from indicia.llm.words import in_slices, word_counts
from indicia.session import checkpoint_root, load

_SCHEDULE_PARTS = 4096
_RUN = 1 << 16


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of every text (null: 0)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"),
                 pa.array(word_counts(batch.column("text")), pa.int64())], ["doc_id", "source", "size"])

    return documents.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): how many words to take from each source.

    Sources in code-point order, null last, have the weights in turn.  They divide ``share`` times all
    words by weight.  No source gives more than ``most`` times its size; what it can't give goes to
    the others by weight.  With the sources sorted by size / weight, that comes to one common factor:
    the largest of (words left) / (weights left).  All of this handles one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ordered = Window.orderBy("ratio", "number")
    everything = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", number)
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights)))
               .withColumn("limit", F.col("source_size") * F.lit(float(most)))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    capped = F.coalesce(F.sum("limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources.withColumn("factor", (wanted - capped) / left)
            .withColumn("factor", F.max("factor").over(everything))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("factor")).alias("target")))


def times_modulo(x: Column, factor: int, size: int) -> Column:
    """x * factor modulo size, for numbers below ``size``, which may have 40 bits."""
    high, low = F.shiftright(x, 20), x.bitwiseAND(F.lit((1 << 20) - 1))
    return ((high * factor % size) * (1 << 20) + low * factor) % size


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(slot, source, pass, block, words): which block of which source each slot takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    goal = F.round("target").cast("long")
    passes = F.floor(goal / F.col("source_size"))
    slots = passes * blocks + F.ceil((goal - passes * F.col("source_size")) / block_words)
    line = (targets.filter("source_size > 0")
            .select("source", "source_size", goal.alias("goal"), blocks.alias("blocks"), slots.alias("slots"))
            .withColumn("end", F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last())))
            .checkpoint())
    total = line.agg(F.max("end")).first()[0] or 0
    step, size = 1, 1
    while size < total:
        step, size = size, step + size
    # Slot and point belong together one to one, so a source's points name its slots.
    runs = (line.withColumn("run", F.explode(F.expr(f"sequence(end - slots, end - 1, {_RUN}L)")))
            .repartition("source", "run"))
    dealt = (runs.withColumn("point", F.explode(F.sequence(F.col("run"), F.least(F.col("run") + _RUN, F.col("end")) - 1)))
             .withColumn("slot", times_modulo(F.col("point"), pow(step, -1, size), size)))
    ranked = running_total(dealt, F.col("source"), F.floor(F.col("slot") * _SCHEDULE_PARTS / size),
                           [F.col("slot")], F.lit(1), "rank")
    block, turn = F.col("rank") % F.col("blocks"), F.floor(F.col("rank") / F.col("blocks"))
    taken = turn * F.col("source_size") + block * block_words
    words = F.least(F.lit(block_words), F.col("source_size") - block * block_words, F.col("goal") - taken)
    return ranked.select("slot", "source", turn.alias("pass"), block.alias("block"), words.alias("words"))


def mix(sizes: DataFrame, targets: DataFrame, block_words: int = 4096, seed: int = 0) -> DataFrame:
    """(slot, pass, doc_id, row, start_word, end_word): the mix, read by slot and then start.

    sizes: (row, doc_id, source, size), where ``row`` tells rows with equal ids apart.
    The last slot of a source ends at its target, so the words taken differ from it by less than one.
    A document may be cut where blocks meet; its other part is in the next block.  Empty documents
    are in no slot.  The same input gives the same mix in every run.
    """
    lined = shuffled_running_total(sizes.filter("size > 0"), F.col("source"), F.col("doc_id"), F.col("size"),
                                   "at", seed)
    last = F.floor((F.col("at") + F.col("size") - 1) / block_words)
    pieces = lined.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words), last)))
    slots = _schedule(targets, block_words).withColumnsRenamed({"source": "from", "block": "number"})
    start = F.col("block") * block_words
    return (pieces.join(slots, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("number")))
            .select("slot", "pass", "doc_id", "row", (F.greatest("at", start) - F.col("at")).alias("start_word"),
                    (F.least(F.col("at") + F.col("size"), start + F.col("words")) - F.col("at")).alias("end_word"))
            .filter("end_word > start_word"))


def taken_words(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``documents``; taken counts repeats.

    Rows that share a doc_id, or have none, are documents of their own.  Null texts have no words, and a
    null source is a source.
    """
    checkpoint_root(documents.sparkSession)
    sizes = document_sizes(documents).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    taken = mix(sizes, targets).groupBy("row").agg(F.sum(F.col("end_word") - F.col("start_word")).alias("taken"))
    named = targets.withColumnRenamed("source", "from")
    return (sizes.join(taken, "row", "left")
            .join(named, F.col("source").eqNullSafe(F.col("from")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame, **how) -> DataFrame:
    """The documents of the mix, whole: each as often as the mix takes its words, rounded.

    Documents without words are in no mix.  All columns of ``documents`` stay.  Rows that share a doc_id,
    or have none, stand in the mix equally often.
    """
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    repeats = (taken_words(documents, **how).filter("size > 0").groupBy(F.col("doc_id").alias("__id"))
               .agg(times.alias("__times")).filter("__times > 0"))
    joined = documents.join(repeats, F.col("doc_id").eqNullSafe(F.col("__id")))
    return (joined.withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .drop("__id", "__times", "__time"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes."""
    return taken_words(load(spark, source_dir, "documents"))

"""Conversations as a trie of shared beginnings, for training that reads each shared turn once.

Every distinct sequence of first turns is a node.  Most conversations soon say something that no other
one says, and from there on each of their nodes is theirs alone.  A count-min sketch of all beginnings
finds these tails: where its estimate is one, the beginning is certainly unique, and its node is
written without a shuffle.  Only beginnings that may be shared are grouped exactly.

A node is named by its smallest conversation and its depth.  A conversation that is the smallest at
one depth stays so at every greater one, so the trie falls into one path per conversation, and sums
over a subtree are running sums along these paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicia.session import checkpoint_root

_MOST_CELLS = 1 << 27
_PAGE = 32_768
_ID_BLOCK = 4096
_SLICES = 64
_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, two fingerprints of all turns so far, and the length of its text."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"),
                          F.xxhash64(text, F.lit(1), role).alias("y"), F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.withColumns({"depth": F.row_number().over(order).cast("long"),
                                "last": F.lead(F.lit(False), 1, True).over(order)})
            .withColumns({"a": F.bit_xor(F.xxhash64("depth", "x", "y")).over(so_far),
                          "b": F.bit_xor(F.xxhash64("y", "depth", "x")).over(so_far)})
            .select("conv_id", "depth", "last", "chars", "a", "b"))


def _crowded_cells(steps: DataFrame, column: str, cells: int) -> np.ndarray:
    """One row of the sketch, as bits: the cells that two or more beginnings fall into."""
    cell = F.pmod(F.col(column), F.lit(cells)) + 1
    pages = (steps.groupBy(cell.alias("cell")).count().filter("count > 1")
             .groupBy(F.bitmap_bucket_number("cell").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    out = np.zeros((-(-cells // _PAGE), _PAGE // 8), dtype=np.uint8)
    for page, bits in pages.collect():
        out[page - 1] = np.frombuffer(bits, dtype=np.uint8)
    return out.reshape(-1)


def _screened(steps: DataFrame, cells: int) -> DataFrame:
    """``steps`` with ``own``, whether this beginning is proven to be one conversation's alone, and
    ``head``, whether it is the first such."""
    sketch = steps.sparkSession.sparkContext.broadcast([_crowded_cells(steps, x, cells) for x in ("a", "b")])

    @F.pandas_udf("boolean")
    def alone(a: pd.Series, b: pd.Series) -> pd.Series:
        crowded = np.ones(len(a), dtype=bool)
        for bits, key in zip(sketch.value, (a, b)):
            cell = key.to_numpy() % cells
            crowded &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return pd.Series(~crowded)

    in_order = Window.partitionBy("conv_id").orderBy("depth")
    return (steps.withColumn("alone", alone("a", "b")).withColumn("own", F.max("alone").over(in_order))
            .withColumn("head", F.col("own") & ~F.lag("own", 1, False).over(in_order)).drop("alone"))


def _ends(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) for nodes where conversations end (members: conv_id, depth, member).

    Ids are sorted and joined in blocks of 4096 possible values; a node's blocks are then hashed one
    after the other, so a node of any size needs little memory.
    """
    blocks = (members.groupBy("conv_id", "depth", F.floor(F.col("member") / _ID_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
              .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"]):
                if (conv, depth) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv, depth), hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    return blocks.drop("block").mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens) of the shared nodes below the root.

    nodes: (conv_id, depth, leaves, saved), what each node adds itself.  shared: (conv_id, depth,
    member), the shared nodes on every conversation's way.  A path passes its total on to each path
    that its conversation runs through, at the depth where it leaves that one.
    """
    totals = nodes.groupBy(F.col("conv_id").alias("member")).agg(F.sum("leaves").alias("leaves"),
                                                                 F.sum("saved").alias("saved"))
    passed = (shared.filter("member != conv_id").groupBy("member", "conv_id").agg(F.max("depth").alias("depth"))
              .join(totals, "member").select("conv_id", "depth", "leaves", "saved"))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return (nodes.union(passed).groupBy("conv_id", "depth")
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
            .select("conv_id", "depth", F.sum("leaves").over(down).alias("n_leaves"),
                    F.sum("saved").over(down).alias("saved_tokens")))


def prefix_trie(turns: DataFrame, silent: DataFrame | None = None, most_cells: int = _MOST_CELLS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id, depth: the node's smallest conversation, and its number of turns (the root has none).
    parent_conv_id: the same for its parent (root: null).  n_convs: conversations that begin so.
    n_children; n_leaves: childless nodes in its subtree, itself included.  saved_tokens: characters
    not read again in its subtree, where a turn that n conversations share is read once.
    ends_sha256: digest of the ids that end here, in order, joined by commas.

    silent: (conv_id) of conversations without any turn, which only the root counts.  Turns stand by
    number, null first; repeated numbers in a fixed order.  Null roles and texts count as empty ones.
    Rows without a conv_id are left out.  No conversations give no row.

    The sketch has about eight cells per turn and takes up to 2 * most_cells / 8 bytes in every task.
    Where that is too few, more beginnings are grouped exactly, with the same result.
    """
    checkpoint_root(turns.sparkSession)
    steps = _steps(turns.filter("conv_id is not null")).checkpoint()
    cells = min(most_cells, max(_PAGE, 1 << (8 * steps.count()).bit_length()))
    steps = _screened(steps, cells).checkpoint()
    everyone = steps.filter("depth = 1").select("conv_id")
    quiet = everyone.limit(0)
    if silent is not None:
        quiet = (silent.select("conv_id").filter("conv_id is not null").distinct()
                 .join(everyone, "conv_id", "left_anti").checkpoint())
    top, n_convs = everyone.union(quiet).agg(F.min("conv_id"), F.count(F.lit(1))).first()

    begun = ["depth", "a", "b"]
    # A beginning that very many share is joined back in slices, each in a task of its own.
    inner = steps.filter("not own").withColumn("slice", F.pmod(F.xxhash64("conv_id"), F.lit(_SLICES)))
    groups = (inner.groupBy(*begun).agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"),
                                        F.collect_set("slice").alias("slices"))
              .withColumn("slice", F.explode("slices")).drop("slices"))
    shared = inner.join(groups, [*begun, "slice"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"), "last", "chars", "n_convs").checkpoint()
    above = F.lag("conv_id").over(Window.partitionBy("member").orderBy("depth"))
    nodes = (shared.withColumn("parent_conv_id", F.coalesce(above, F.lit(top))).filter("conv_id = member")
             .select("conv_id", "depth", "parent_conv_id", "n_convs",
                     ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    # A tail hangs on the last shared node of its conversation.
    left_at = shared.groupBy("member").agg(F.max_by("conv_id", "depth").alias("node"))
    tails = steps.filter("own")
    heads = (tails.filter("head").join(left_at, F.col("conv_id") == F.col("member"), "left")
             .select("conv_id", "depth", "last", F.coalesce("node", F.lit(top)).alias("parent_conv_id")).checkpoint())

    below = lambda rows, tail: rows.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"),
                                           F.lit(tail).alias("tail"))
    children = (below(nodes, 0).union(below(heads, 1)).groupBy("conv_id", "depth")
                .agg(F.count(F.lit(1)).alias("n_children"), F.sum("tail").alias("leaves")).checkpoint())
    nodes = (nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).fillna(1, ["leaves"]).checkpoint())
    sums = _subtree_sums(nodes.select("conv_id", "depth", "leaves", "saved"), shared)
    ends = _ends(shared.filter("last").select("conv_id", "depth", "member"))
    grown = nodes.drop("leaves").join(sums, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")

    root = (nodes.select("leaves", "saved", F.lit(0).alias("n"))
            .union(children.filter("depth = 0").select("leaves", F.lit(0), "n_children"))
            .agg(F.lit(top).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
                 F.lit(None).cast("long").alias("parent_conv_id"), F.lit(n_convs).cast("long").alias("n_convs"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_children"),
                 F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
                 F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
            .join(_ends(quiet.select(F.lit(top).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
                                     F.col("conv_id").alias("member"))), ["conv_id", "depth"], "left")
            .filter("n_convs > 0"))
    grouped = grown.select(*_NODE).union(root.select(*_NODE)).fillna(_NO_IDS, ["ends_sha256"])

    one, last = F.lit(1).cast("long"), F.col("last").cast("long")
    alone = lambda rows, parent: rows.select(
        "conv_id", "depth", F.col(parent), one, 1 - last, one, F.lit(0).cast("long"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(_NO_IDS)))
    return grouped.union(alone(heads, "parent_conv_id")).union(alone(tails.filter("not head"), "conv_id"))

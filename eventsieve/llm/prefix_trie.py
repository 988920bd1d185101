"""The tree of conversation beginnings, for sharing work between conversations.

A node of the tree is a beginning that some conversations have in common. Most cost lies in
conversations that are equal as a whole, so these are collapsed first: one of them stands
for all, with their number as its weight, and their ids are listed apart. Only its
beginnings are spelled out. Sequences that are a beginning of another one are dropped by an
anti-join; what is left are the tree's leaves. Sums over a subtree come from its sequences,
not from pairs of nodes: each node is counted with the least conversation that has it, and
what such a conversation counts is always its end.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.ordered import in_order, numbered
from eventsieve.llm.shared import text_of, written

#: What names a node: two hashes of all its turns.
KEY = ["key1", "key2"]


class Trie(NamedTuple):
    """What :func:`prefix_trie` returns."""

    #: One row per node.
    nodes: DataFrame
    #: Each conversation with the node where it ends.
    ends: DataFrame


def low_bits(total: Column) -> Column:
    """A sum of hashes as a 64-bit integer."""
    return (total % F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("long")


def beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """All beginnings of all conversations: their ``depth``, key and parent's key, the bytes of
    their last text and of the ``rest`` of the conversation, this text included.

    A turn's hash holds its depth, so a beginning is named by the sum of its hashes. Sums run
    within pieces; each piece then adds what the ones before it came to.
    """
    start = ids.select("conv", F.lit(0).alias("real"), F.lit(None).cast("long").alias("turn"), *(F.lit(0).cast("long").alias(c) for c in ("hash1", "hash2", "bytes")))
    rows = in_order(start.unionByName(turns.withColumn("real", F.lit(1))), "conv", "real", "turn", "hash1", "hash2")
    conv = Window.partitionBy("conv")
    earlier = conv.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))

    placed = numbered(rows, "conv").withColumnRenamed("place", "depth").withColumn("length", F.col("length") - 1)
    sign = lambda *of: F.when(F.col("real") == 1, F.xxhash64(*of)).otherwise(0).cast("decimal(20,0)")
    placed = placed.withColumn("sign1", sign("hash1", "hash2", "depth")).withColumn("sign2", sign("depth", "hash2", "hash1"))
    so_far = Window.partitionBy("conv", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["sign1", "sign2", "bytes"]
    placed = written(placed.select("conv", "piece", "depth", "length", *sums, *(F.sum(c).over(so_far).alias(f"{c}_so_far") for c in sums)), "beginnings")

    totals = placed.groupBy("conv", "piece").agg(*(F.sum(c).alias(c) for c in sums))
    totals = totals.select("conv", "piece", *(sum_before(c).alias(f"{c}_before") for c in sums), F.sum("bytes").over(conv).alias("all"))
    upto = lambda c: F.col(f"{c}_so_far") + F.col(f"{c}_before")
    return placed.join(totals, ["conv", "piece"]).select(
        "conv", "piece", "depth", "length", "bytes", (F.col("all") - upto("bytes") + F.col("bytes")).alias("rest"),
        *(low_bits(upto(f"sign{i}")).alias(f"key{i}") for i in (1, 2)),
        *(low_bits(upto(f"sign{i}") - F.col(f"sign{i}")).alias(f"parent{i}") for i in (1, 2)),
    )


def prefix_trie(
    conversations: DataFrame,
    ids: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> Trie:
    """The tree of beginnings that conversations share, from the empty one down.

    Turns count in order, a missing number first and equal ones in a fixed order. Two turns
    are equal if role and text are; missing ones count as empty. ``ids`` names further
    conversations that may have no turns. Rows without an id are left out. Ids are integers.

    A node has its key, ``depth``, ``conv_id`` (the least conversation with this beginning),
    ``parent_conv_id`` (its parent's, missing for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children from here on, itself included) and
    ``saved_tokens``: the bytes that need no second encoding from here on if each node's
    last text is encoded once. Other columns are not returned; an empty table has no nodes.
    """
    turns = conversations.select(
        F.col(f"`{id_column}`").cast("long").alias("conv"), F.col(f"`{turn_column}`").cast("long").alias("turn"),
        F.xxhash64(text_of(role_column), text_of(text_column)).alias("hash1"),
        F.xxhash64(text_of(text_column), text_of(role_column), F.lit(1)).alias("hash2"),
        F.octet_length(text_of(text_column)).cast("long").alias("bytes"),
    ).where("conv IS NOT NULL")
    known = turns.select("conv")
    if ids is not None:
        known = known.union(ids.select(F.col(f"`{id_column}`").cast("long")).where(F.col(f"`{id_column}`").isNotNull()))
    every = written(beginnings(turns, known.distinct()), "beginnings")

    ends = every.where("depth = length").select(*KEY, F.col("conv").alias("end"))
    whole = written(ends.groupBy(*KEY).agg(F.min("end").alias("conv"), F.count("*").alias("copies")), "sequences")
    pieces = every.select("conv", "piece").distinct()
    paths = written(every.join(pieces.join(whole.drop(*KEY), "conv"), ["conv", "piece"]), "sequences")

    leaves = whole.join(paths.where("depth < length").select(*KEY).distinct(), KEY, "left_anti").select("conv", F.lit(1).alias("leaf"))
    nodes = paths.groupBy(*KEY).agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.sum("copies").alias("n_convs"),
        F.sum(F.col("copies") * F.col("rest")).alias("encoded"), F.min_by("rest", "conv").alias("own_rest"),
        F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"),
    )
    nodes = written(nodes, "nodes")
    owned = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("depth").alias("from"), F.max("own_rest").alias("own_rest"))
    marks = pieces.join(whole.select("conv"), "conv").join(leaves, "conv", "left").join(owned, "conv", "left")
    distinct = F.when(F.col("depth") >= F.col("from"), F.col("rest")).otherwise(F.coalesce("own_rest", F.lit(0)))
    below = paths.join(marks, ["conv", "piece"]).groupBy(*KEY).agg(F.count("leaf").alias("n_leaves"), F.sum(distinct).alias("once"))
    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, KEY).join(children, KEY, "left").join(parents, ["parent1", "parent2", "depth"], "left")
    found = found.select(
        *KEY, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("encoded") - F.col("once")).alias("saved_tokens"),
    )
    return Trie(found, ends)

"""Which records a run reads more than once, because its commits went back.

A run moves through a partition from commit to commit. Between two steps back it reads one
unbroken stretch of offsets, so a partition needs a row per step back, not one per commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records and stretches meet by blocks of 65,536 offsets.
BLOCK_BITS = 16
#: Blocks of replayed stretches that are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_BLOCKS = 200_000
LEAST, MOST = -(2**63), 2**63 - 1


def replayed_stretches(commits: DataFrame) -> DataFrame:
    """Stretches of offsets that a run reads at least twice: run_id, topic, partition,
    ``since`` (included), ``until`` (excluded), ``deliveries`` and each ``block`` they touch.

    The first stretch has no start and the last no end: a run begins at the earliest record
    there is, and its next start drains the topic.
    """
    partition = ["run_id", "topic", "partition"]
    in_order = Window.partitionBy(*partition).orderBy("committed_at", "next_offset")
    stepped = commits.withColumn("back", F.coalesce(F.col("next_offset") < F.lag("next_offset").over(in_order), F.lit(False)).cast("int"))
    numbered = stepped.withColumn("part", F.sum("back").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = numbered.groupBy(*partition, "part").agg(F.min("next_offset").alias("since"), F.max("next_offset").alias("until"))
    last = F.lead("part").over(Window.partitionBy(*partition).orderBy("part")).isNull()
    read = parts.select(*partition, F.when(F.col("part") == 0, F.lit(LEAST)).otherwise(F.col("since")).alias("since"), F.when(last, F.lit(MOST)).otherwise(F.col("until")).alias("until"))
    edge = lambda at, change: F.struct(F.col(at).alias("since"), F.lit(change).alias("change"))
    edges = read.select(*partition, F.inline(F.array(edge("since", 1), edge("until", -1)))).groupBy(*partition, "since").agg(F.sum("change").alias("change"))
    along = Window.partitionBy(*partition).orderBy("since")
    depth = F.sum("change").over(along.rowsBetween(Window.unboundedPreceding, 0))
    stretches = edges.select(*partition, "since", F.lead("since").over(along).alias("until"), depth.alias("deliveries")).where("deliveries > 1")
    return stretches.withColumn("block", F.explode(F.sequence(block_of(F.col("since")), block_of(F.col("until") - 1))))


def block_of(offset: Column) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def repeated_deliveries(routed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Routed records (run_id, topic, partition, offset and others) that their run publishes
    more than once, each a single time, with the number of ``deliveries``."""
    if stretches.count() <= MAX_BROADCAST_BLOCKS:
        stretches = F.broadcast(stretches)
    found = routed.withColumn("block", block_of(F.col("offset"))).join(stretches, ["run_id", "topic", "partition", "block"])
    again = found.where((F.col("offset") >= F.col("since")) & (F.col("offset") < F.col("until")))
    return again.select(*routed.columns, "deliveries").dropDuplicates(["run_id", "topic", "partition", "offset"])


def in_stretches(records: DataFrame, stretches: DataFrame) -> DataFrame:
    """Records in the blocks that any run reads again, so that only these are parsed."""
    blocks = stretches.select("topic", "partition", "block").distinct()
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return records.withColumn("block", block_of(F.col("offset"))).join(blocks, ["topic", "partition", "block"], "left_semi").select(records.columns)

"""Offsets: what a drain commits, and where a restart resumes.

Progress through a topic is tracked per (topic, partition) as the next offset
to read. Both tables here have one row per partition, so they stay small no
matter how large the topic grows: Kafka topics have at most thousands of
partitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many partitions the resume table is joined by a shuffle instead
# of being broadcast to every task.
MAX_BROADCAST_PARTITIONS = 200_000
# Up to this many partitions, resume points are a filter instead of a join.
MAX_FILTERED_PARTITIONS = 100


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per partition: first offset, next offset to read, distinct records.

    Repeated copies of a record count once; gaps in offsets are not records.
    The distinct count shuffles only (topic, partition, offset) triples, keyed
    by offset as well, so a hot partition is spread over many tasks.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("records"),
    )


def resume_points(commits: DataFrame, run_id: int, topic: str) -> DataFrame:
    """Start offset per partition from a run's latest commit.

    The latest commit has the greatest ``committed_at``; ties go to the
    greatest ``next_offset``. It counts even when it points back (a replay).
    """
    return (
        commits.where((F.col("run_id") == F.lit(run_id)) & (F.col("topic") == F.lit(topic)))
        .groupBy("topic", "partition")
        .agg(
            F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("start_offset")
        )
    )


def from_resume_points(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    A partition without a commit is read whole, as is one whose start lies
    below its earliest remaining offset (the rest was removed by retention).
    The start table has one row per partition. The starts of a few
    partitions become a filter, which the scan uses to skip what was read
    before. More starts are joined: broadcast after their size is checked, so
    the records are never shuffled, and beyond that bound by a shuffle, where
    adaptive execution splits a hot partition.
    """
    starts = starts.where("start_offset is not null")
    few = starts.select("topic", "partition", "start_offset").limit(MAX_FILTERED_PARTITIONS + 1).collect()
    if len(few) <= MAX_FILTERED_PARTITIONS:
        for topic, partition, start in few:
            elsewhere = (F.col("topic") != topic) | F.col("partition").isNull() | (F.col("partition") != partition)
            records = records.where(elsewhere | (F.col("offset") >= start))
        return records
    starts = starts.select(
        F.col("topic").alias("_rp_topic"),
        F.col("partition").alias("_rp_partition"),
        "start_offset",
    )
    if starts.count() <= MAX_BROADCAST_PARTITIONS:
        starts = F.broadcast(starts)
    cond = (F.col("topic") == F.col("_rp_topic")) & (F.col("partition") == F.col("_rp_partition"))
    joined = records.join(starts, cond, "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.where(keep).drop("_rp_topic", "_rp_partition", "start_offset")


def offsets_to_commit(records_read: DataFrame, run_id: int) -> DataFrame:
    """Commits a run writes after draining ``records_read``: one row per
    partition read, in the columns of the commit table.

    ``commit_id`` is a hash of all that tells commits apart.
    """
    return partition_offsets(records_read).select(
        F.xxhash64(F.lit(run_id), "topic", "partition", "next_offset", F.current_timestamp()).alias("commit_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "topic",
        "partition",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def kafka_starting_offsets(starts: DataFrame, topic: str, partitions: Iterable[int] = ()) -> str:
    """``startingOffsets`` JSON that makes a Kafka source start each
    partition at its resume point; partitions without a commit start at the
    earliest offset (-2). The source needs every partition of the topic, so
    ``partitions`` names them all. ``starts`` has one row per partition, no more
    than the JSON that the source asks for."""
    per_partition = {str(p): -2 for p in partitions} | {str(r["partition"]): int(r["start_offset"]) for r in starts.collect()}
    return json.dumps({topic: per_partition})


# Expected offsets after draining the error topic, as DuckDB SQL over the
# dump registered as the view topic_records.
CHECKPOINT_OFFSETS_SQL = """
SELECT topic, "partition",
       min("offset") AS first_offset,
       max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM topic_records
WHERE topic = 'err-events'
GROUP BY topic, "partition"
"""

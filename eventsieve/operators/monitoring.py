"""Monitoring a deployment of the job: how far runs lag, how codes are spelled.

Both reports aggregate before they join or shuffle much: lag works on one
row per (topic, partition) and code spellings on one row per spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded
from eventsieve.sources.topic import utf8_text

# Offsets per block: the largest group that is ordered or compared with
# commits one by one, however large a partition grows.
BLOCK_OFFSETS = 1 << 16


def offset_block(offset: str, block_offsets: int) -> Column:
    """Number of the block of ``block_offsets`` offsets that an offset lies in."""
    size = F.lit(block_offsets).cast("bigint")
    return ((F.col(offset) - F.pmod(F.col(offset), size)) / size).cast("bigint")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each run's latest commit per (topic, partition): greatest
    committed_at, ties to the greatest next_offset."""
    return commits.groupBy("run_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed_offset"),
        F.max("committed_at").alias("committed_at"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Per run and partition it committed: the topic's next offset, the
    run's committed offset, and how many distinct records remain unread.

    Records are first reduced to their distinct offsets per partition
    (copies count once), and these are counted per block. Blocks above a
    commit are added up whole; single offsets are compared only with the
    commits that lie in their own block.
    """
    place = ["topic", "partition"]
    offsets = records.select(*place, "offset", offset_block("offset", block_offsets).alias("_block")).distinct()
    blocks = offsets.groupBy(*place, "_block").agg(F.count("*").alias("_unread"), F.max("offset").alias("_last"))
    ends = blocks.groupBy(*place).agg((F.max("_last") + 1).alias("end_offset"))
    latest = latest_commits(commits)
    placed = latest.withColumn("_commit_block", offset_block("committed_offset", block_offsets))
    above = placed.join(blocks, place).where("_block > _commit_block").select("run_id", *place, "_unread")
    within = (
        placed.withColumnRenamed("_commit_block", "_block")
        .join(offsets, [*place, "_block"])
        .where("offset >= committed_offset")
        .select("run_id", *place, F.lit(1).cast("bigint").alias("_unread"))
    )
    remaining = above.union(within).groupBy("run_id", *place).agg(F.sum("_unread").alias("records_behind"))
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .join(remaining, ["run_id", "topic", "partition"], "left")
        .select(
            "run_id",
            "topic",
            "partition",
            "committed_offset",
            "end_offset",
            F.coalesce("records_behind", F.lit(0)).alias("records_behind"),
            "committed_at",
        )
    )


def code_spellings(events: DataFrame, code_col: str = "errorCode") -> DataFrame:
    """Every spelling of each error code among valid events.

    Codes are grouped by their case fold (the key the job matches on); each
    spelling is listed with its count, and ``spellings`` tells how many
    differently spelled codes share the fold. Padding and width variants
    fold to keys of their own, so they show up as separate codes.
    """
    per_spelling = events.groupBy(F.col(code_col).alias("error_code")).agg(
        F.count(F.lit(1)).alias("events")
    )
    keyed = per_spelling.withColumn("code_key", folded(F.col("error_code")))
    by_key = Window.partitionBy("code_key")
    return keyed.select(
        "code_key",
        "error_code",
        "events",
        F.count(F.lit(1)).over(by_key).alias("spellings"),
        F.sum("events").over(by_key).alias("key_events"),
    )


def late_records(
    records: DataFrame,
    min_late_seconds: float = 60.0,
    block_offsets: int = BLOCK_OFFSETS,
) -> DataFrame:
    """Records whose record time is older than the latest record time of an
    earlier offset in the same partition, by more than ``min_late_seconds``.

    One row per distinct record (copies count once): topic, partition,
    offset, record_time, latest_before (the newest earlier record time) and
    late_seconds.

    A running maximum over a whole partition would sort a hot partition in
    one task. Instead offsets are cut into blocks of ``block_offsets``: the
    newest time of every earlier block comes from a small table of per-block
    maxima (one row per block), and only the
    offsets inside a block are ordered together. No task ever holds more
    than one block.
    """
    rows = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        offset_block("offset", block_offsets).alias("_block"),
    )
    block_max = rows.groupBy("topic", "partition", "_block").agg(F.max("record_time").alias("_block_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before_block = block_max.select(
        F.col("topic").alias("_b_topic"),
        F.col("partition").alias("_b_partition"),
        F.col("_block").alias("_b_block"),
        F.max("_block_max").over(earlier_blocks).alias("_before_block"),
    )

    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    earlier_in_block = in_block.rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.max("record_time").over(earlier_in_block).alias("_before_in_block"),
        F.lag("offset").over(in_block).alias("_previous_offset"),
    ).where(F.col("_previous_offset").isNull() | (F.col("_previous_offset") != F.col("offset")))

    cond = (
        (F.col("topic") == F.col("_b_topic"))
        & (F.col("partition") == F.col("_b_partition"))
        & (F.col("_block") == F.col("_b_block"))
    )
    latest_before = F.greatest("_before_block", "_before_in_block")
    late = (F.unix_micros(latest_before) - F.unix_micros("record_time")) / 1e6
    return (
        rows.join(before_block, cond, "left")
        .select(
            "topic",
            "partition",
            "offset",
            "record_time",
            latest_before.alias("latest_before"),
            late.alias("late_seconds"),
        )
        .where(F.col("late_seconds") > F.lit(min_late_seconds))
    )


# Expected lag of every run's latest commit, as DuckDB SQL over the views
# topic_records and committed_offsets.
CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT run_id, topic, "partition", next_offset, committed_at,
         row_number() OVER (PARTITION BY run_id, topic, "partition"
                            ORDER BY committed_at DESC, next_offset DESC) AS rank_in_partition
  FROM committed_offsets
), latest AS (
  SELECT run_id, topic, "partition", next_offset AS committed_offset, committed_at
  FROM ranked WHERE rank_in_partition = 1
), offsets AS (
  SELECT DISTINCT topic, "partition", "offset" FROM topic_records
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offsets GROUP BY topic, "partition"
), behind AS (
  SELECT l.run_id, l.topic, l."partition", count(o."offset") AS records_behind
  FROM latest l JOIN offsets o
    ON o.topic = l.topic AND o."partition" = l."partition" AND o."offset" >= l.committed_offset
  GROUP BY l.run_id, l.topic, l."partition"
)
SELECT l.run_id, l.topic, l."partition", l.committed_offset, e.end_offset,
       coalesce(b.records_behind, 0) AS records_behind, l.committed_at
FROM latest l
LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
LEFT JOIN behind b ON b.run_id = l.run_id AND b.topic = l.topic AND b."partition" = l."partition"
"""

# Expected late records of the error topic, as DuckDB SQL over the view
# topic_records: a running maximum over each whole partition.
LATE_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS record_time
  FROM topic_records WHERE topic = 'err-events'
), running AS (
  SELECT *, max(record_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM records
)
SELECT topic, "partition", "offset", record_time, latest_before,
       (epoch_us(latest_before) - epoch_us(record_time)) / 1e6 AS late_seconds
FROM running
WHERE (epoch_us(latest_before) - epoch_us(record_time)) / 1e6 > 60
"""


def resent_messages(records: DataFrame) -> DataFrame:
    """Per decoded producer key: how many distinct messages it sent, how many of
    them it sent more than once (the same bytes at another offset), and how
    many extra sends that made. Copies of one record (same topic,
    partition and offset) count once; tombstones are left out.

    Messages are compared by their SHA-256 digest, so the shuffle carries
    32 bytes per record instead of the message itself. A repeated message
    held by a third of all records is still only counted, never gathered:
    each task pre-aggregates its (key, digest, offset) triples first.
    """
    sends = (
        records.where(F.col("value").isNotNull())
        .select(
            utf8_text(F.col("key")).alias("_rm_key"),
            F.sha2(F.col("value"), 256).alias("_rm_digest"),
            "topic",
            "partition",
            "offset",
        )
        .groupBy("_rm_key", "_rm_digest")
        .agg(F.count_distinct("topic", "partition", "offset").alias("_rm_sends"))
    )
    return sends.groupBy("_rm_key").agg(
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count_if(F.col("_rm_sends") > 1).alias("messages_resent"),
        F.sum(F.col("_rm_sends") - 1).alias("extra_sends"),
    ).select(
        F.col("_rm_key").alias("producer_key"),
        "distinct_messages",
        "messages_resent",
        "extra_sends",
    )

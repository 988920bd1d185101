"""Reports for people on call: recurring problems, incidents, unclaimed codes.

Each takes valid events, one row per (topic, partition, offset), with the columns
``topic``, ``producer_key``, ``record_time``, ``errorCode`` and ``description``. Codes are
compared by their case fold, as the routing job compares them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded
from eventsieve.operators.route import tumbling_window

# Record time, in microseconds since the epoch, of a message sent without a time.
NO_TIME_MICROS = -1000


def known_time(time_col: str) -> Column:
    """The record time, NULL where the producer sent none."""
    return F.when(F.unix_micros(time_col) != NO_TIME_MICROS, F.col(time_col))


def message_pattern(text: Column) -> Column:
    """The first line of a text with each run of digits replaced by one '#'."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), "[0-9]+", "#")


def error_groups(events: DataFrame) -> DataFrame:
    """Recurring problems: events that share a code and a message pattern.

    Events are first counted per producer, so a problem that makes up a third of the
    topic is a few rows per task before it meets in one place.
    """
    time = known_time("record_time")
    per_producer = events.groupBy(
        folded(F.col("errorCode")).alias("code"), message_pattern(F.col("description")).alias("pattern"), "producer_key"
    ).agg(F.count("*").alias("events"), F.min(time).alias("first_seen"), F.max(time).alias("last_seen"))
    return per_producer.groupBy("code", "pattern").agg(
        F.sum("events").alias("events"),
        F.count("producer_key").alias("producers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def error_incidents(events: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Runs of one producer's events of one code with less than ``gap_seconds`` between
    neighbours. Events sent without a time are left out.

    Events in one window of ``gap_seconds`` always belong together, so they are reduced to
    one row per window first. Only these rows are put in order: a producer's share of a sort
    grows with the time span, not with the number of its events.
    """
    timed = events.where(known_time("record_time").isNotNull())
    window_start, _ = tumbling_window(F.col("record_time"), gap_seconds)
    bursts = timed.groupBy("producer_key", folded(F.col("errorCode")).alias("code"), window_start.alias("_window")).agg(
        F.min("record_time").alias("_first"), F.max("record_time").alias("_last"), F.count("*").alias("_events")
    )
    in_order = Window.partitionBy("producer_key", "code").orderBy("_window")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = bursts.withColumn("_starts", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    return (
        starts.withColumn("_incident", F.sum("_starts").over(in_order))
        .groupBy("producer_key", "code", "_incident")
        .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_events").alias("events"))
        .drop("_incident")
    )


def unclaimed_events(events: DataFrame, launches: DataFrame) -> DataFrame:
    """Codes per topic that no accepted job start (``input_topic``, ``error_code``) publishes."""
    claims = launches.select(F.col("input_topic").alias("topic"), folded(F.col("error_code")).alias("code"))
    per_producer = events.groupBy("topic", folded(F.col("errorCode")).alias("code"), "producer_key").agg(F.count("*").alias("events"))
    codes = per_producer.groupBy("topic", "code").agg(F.sum("events").alias("events"), F.count("producer_key").alias("producers"))
    return codes.join(claims, ["topic", "code"], "left_anti")

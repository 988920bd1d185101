"""Small stored summaries that answer questions about any span of time.

Each job reads the records once and stores one sketch per group and hour. Sketches merge,
so a span of whole hours, days or all time is answered from them without the records.
Merging in another order gives the same answer for producers, and one within the same
error for delays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded
from eventsieve.operators.monitoring import BLOCK_OFFSETS, offset_block
from eventsieve.operators.triage import known_time

#: A theta sketch keeps up to 2 to this power producers. Up to that many are counted exactly;
#: beyond, the standard error is 0.8% of the producers that sent any of the codes compared.
REACH_BITS = 14
#: Accuracy of the KLL sketches: ranks are off by less than 0.1% in 99 of 100 cases.
DELAY_K = 8192


def hourly_reach(events: DataFrame) -> DataFrame:
    """Per code and hour of record time, a sketch of the producers: ``hour``, ``code``, ``reach``.

    ``events`` has ``producer_key``, ``record_time`` and ``errorCode``; those without a producer or
    time are left out. Copies of an event change nothing.
    """
    known = events.where(F.col("producer_key").isNotNull() & known_time("record_time").isNotNull())
    hour = F.date_trunc("hour", "record_time").alias("hour")
    return known.groupBy(hour, folded(F.col("errorCode")).alias("code")).agg(F.theta_sketch_agg("producer_key", REACH_BITS).alias("reach"))


def in_spans(summaries: DataFrame, spans: tuple[Column, ...]) -> DataFrame:
    """Each hour's summary once for every span that it belongs to."""
    return summaries.withColumn("span", F.explode(F.array(*spans)))


def shared_reach(summaries: DataFrame, *spans: Column) -> DataFrame:
    """How many producers sent each code, and each two codes, in each span of :func:`hourly_reach`.

    ``spans`` are made from ``hour``, of one type; a constant, which may be NULL, takes all hours
    together. Codes stand in order; pairs that no producer shares are left out.
    """
    codes = in_spans(summaries, spans).groupBy("span", "code").agg(F.theta_union_agg("reach", REACH_BITS).alias("reach"))
    other = codes.select(F.col("span").alias("_span"), F.col("code").alias("other_code"), F.col("reach").alias("_reach"))
    pairs = codes.join(other, F.col("span").eqNullSafe(F.col("_span")) & (F.col("code") <= F.col("other_code")))
    producers = F.theta_sketch_estimate(F.theta_intersection("reach", "_reach"))
    return pairs.select("span", "code", "other_code", producers.cast("bigint").alias("producers")).where("producers > 0")


def hourly_delays(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Per partition and hour of arrival, a sketch of how many seconds late records came:
    ``topic``, ``partition``, ``hour``, ``records``, ``delays``.

    A record arrives when the newest one up to its own offset was made. Records without a
    time are left out, copies count once. The newest time before a block of offsets comes
    from one row per block, so no partition is put in order as a whole.
    """
    place = ["topic", "partition"]
    timed = records.select(*place, "offset", known_time("timestamp").alias("at")).where("at IS NOT NULL")
    once = timed.groupBy(*place, "offset").agg(F.max("at").alias("at")).withColumn("block", offset_block("offset", block_offsets))
    earlier = Window.partitionBy(*place).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = once.groupBy(*place, "block").agg(F.max("at").alias("newest")).select(*place, "block", F.max("newest").over(earlier).alias("before"))
    so_far = Window.partitionBy(*place, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    arrived = once.withColumn("newest", F.max("at").over(so_far)).join(blocks, [*place, "block"]).withColumn("arrival", F.greatest("newest", "before"))
    delay = (F.unix_micros("arrival") - F.unix_micros("at")) / 1_000_000
    hour = F.date_trunc("hour", "arrival").alias("hour")
    return arrived.groupBy(*place, hour).agg(F.count("*").alias("records"), F.kll_sketch_agg_double(delay, DELAY_K).alias("delays"))


def delay_quantiles(summaries: DataFrame, *spans: Column) -> DataFrame:
    """Median and 99th percentile of the delays per partition in each span of :func:`hourly_delays`."""
    merged = in_spans(summaries, spans).groupBy("topic", "partition", "span").agg(F.sum("records").alias("records"), F.kll_merge_agg_double("delays", DELAY_K).alias("delays"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("delays", F.lit(q))
    return merged.select("topic", "partition", "span", "records", quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))

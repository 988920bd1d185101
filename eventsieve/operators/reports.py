"""Reports over a run: route counts, windows, bad producers, samples.

Each report aggregates with partial (map-side) aggregation first, so a hot
producer key or a busy window is reduced inside each task before anything is
shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from eventsieve.operators.route import route_label
from eventsieve.operators.validate import REASONS
from eventsieve.sources.topic import is_bad_utf8, utf8_text

# Every route of a run, in report order.
ROUTES = ("output", "dropped") + tuple(f"dead:{r}" for r in REASONS)


def route_counts(classified: DataFrame, code: str) -> DataFrame:
    """Exactly one row per route with its record count (0 when none).

    One global aggregation of conditional counts, turned into rows with
    ``stack``: no grouping shuffle, and routes without records still show.
    Works on streams too (complete output mode).
    """
    routed = classified.select(route_label(code).alias("route"))
    totals = routed.agg(*[F.count_if(F.col("route") == r).alias(f"n{i}") for i, r in enumerate(ROUTES)])
    pairs = ", ".join(f"'{r}', n{i}" for i, r in enumerate(ROUTES))
    return totals.selectExpr(f"stack({len(ROUTES)}, {pairs}) AS (route, records)")


def window_match_counts(windowed: DataFrame, key_col: str = "key") -> DataFrame:
    """Per window: matching events, and distinct non-NULL producer keys."""
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(key_col).alias("producers"),
    )


def dead_letters_by_producer(classified: DataFrame, key_col: str = "key") -> DataFrame:
    """Dead letters per (producer key, reason) and their share of the key's
    records. NULL keys form one group.

    Records are first counted per (key, reason) with reason NULL for valid
    ones; the per-key totals are then taken over that small result.
    """
    per = classified.groupBy(F.col(key_col).alias("producer_key"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
    total = F.sum("records").over(Window.partitionBy("producer_key"))
    return (
        per.withColumn("share", F.col("records") / total)
        .where(F.col("reason").isNotNull())
        .select("producer_key", "reason", "records", "share")
    )


def sample_records(
    rows: DataFrame,
    n: int,
    key_cols: list[str],
    seed: int | None = None,
) -> DataFrame:
    """A uniform sample of ``n`` distinct records, without replacement.

    Each record gets a pseudo-random rank from a hash of its key and a seed,
    so copies of one record share a rank. The smallest ranks are taken with
    a bounded top-k (each task keeps at most ``limit`` rows), copies are
    removed, and if copies left fewer than ``n`` distinct records the limit
    grows until there are ``n`` or the input is exhausted. The candidates
    are checkpointed to the shared checkpoint folder so each attempt reads
    them once. The result has ``min(n, distinct records)`` rows.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    ranked = rows.withColumn("_sample_rank", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]))
    order = ["_sample_rank", *key_cols]
    limit = max(2 * n, 16)
    while True:
        candidates = ranked.orderBy(*order).limit(limit).checkpoint(eager=True)
        distinct = candidates.dropDuplicates(key_cols)
        if candidates.count() < limit or distinct.count() >= n:
            return distinct.orderBy(*order).limit(n).drop("_sample_rank")
        limit *= 4


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8, once per
    (topic, partition, offset). The filter runs before the deduplication,
    so only the few bad records are shuffled."""
    bad_key = is_bad_utf8(F.col("key"))
    bad_value = is_bad_utf8(F.col("value"))
    return (
        records.where(bad_key | bad_value)
        .select(
            "topic",
            "partition",
            "offset",
            bad_key.alias("bad_key"),
            bad_value.alias("bad_value"),
            utf8_text(F.col("value")).alias("value"),
        )
        .dropDuplicates(["topic", "partition", "offset"])
    )


def tap(df: DataFrame, name: str = "tap") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them.

    The count is an observed metric, computed while the rows go by in
    whatever action runs next; read it with ``observation.get["rows"]``
    afterwards. (Streams report the same metric per micro-batch.)
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def print_sample(df: DataFrame, rows: int = 20) -> None:
    """Print at most ``rows`` rows; only the splits needed to find them are read."""
    df.show(rows, truncate=80)

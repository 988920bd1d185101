"""Routing: branches, typed events, the code filter, JSON output, windows.

All operators are narrow: each row is handled on its own, with no shuffle,
so the job scales with the number of input splits. Other columns (such as
provenance) pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.casefold import matches_code
from eventsieve.functions.contract import Contract


def route_messages(classified: DataFrame) -> DataFrame:
    """Add ``branch``: 'success' when ``reason`` is NULL, else 'failure'.

    Never NULL, so every message lands in exactly one branch.
    """
    return classified.withColumn(
        "branch", F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("failure"))
    )


def parse_events(classified: DataFrame, contract: Contract, keep: list[str]) -> DataFrame:
    """Valid messages as typed events: ``keep`` columns then the members."""
    return classified.where(F.col("reason").isNull()).select(
        *keep, *[F.col("event").getField(n).alias(n) for n in contract.names]
    )


def filter_by_code(events: DataFrame, code: str, code_col: str = "errorCode") -> DataFrame:
    """Events whose code equals ``code`` ignoring case; their casing is kept."""
    return events.where(F.coalesce(matches_code(F.col(code_col), code), F.lit(False)))


def event_json(contract: Contract, event: Column | None = None) -> Column:
    """Compact JSON of a typed event, members in declaration order.

    Only quote, backslash and control characters are escaped (\\b \\f \\n
    \\r \\t, others as \\u00XX with upper-case hex); '/' and non-ASCII text
    are written raw.
    """
    if event is None:
        return F.to_json(F.struct(*[F.col(n) for n in contract.names]))
    return F.to_json(event)


def serialize_events(events: DataFrame, contract: Contract, keep: list[str]) -> DataFrame:
    """Typed events back to JSON text in ``value``."""
    return events.select(*keep, event_json(contract).alias("value"))


def tumbling_window(time_col: Column, seconds: int) -> tuple[Column, Column]:
    """(start, end) of the half-open window of ``seconds`` holding the time.

    Windows are aligned to 1970-01-01 00:00:00 UTC, before 1970 as well.
    Unlike ``window()``, a NULL time gives a NULL window instead of dropping
    the row, so this is one row in, one row out.
    """
    size = seconds * 1_000_000
    micros = F.unix_micros(time_col)
    start = micros - F.pmod(micros, F.lit(size))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size))


def assign_tumbling_window(df: DataFrame, seconds: int = 120, time_col: str = "record_time") -> DataFrame:
    """Label each row with ``window_start``/``window_end`` of its record time."""
    start, end = tumbling_window(F.col(time_col), seconds)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def route_label(code: str) -> Column:
    """Route of a classified row: 'output', 'dropped' or 'dead:<reason>'."""
    match = F.coalesce(matches_code(F.col("event.errorCode"), code), F.lit(False))
    return (
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("dead:"), F.col("reason")))
        .when(match, F.lit("output"))
        .otherwise(F.lit("dropped"))
    )


def route_to_sinks(
    classified: DataFrame,
    contract: Contract,
    code: str,
    keep: list[str],
    output_topic: str | None = None,
    failure_topic: str | None = None,
) -> DataFrame:
    """One pass of the job: every row that reaches a sink, and what it carries.

    Invalid messages go to 'failure' with their text unchanged; valid events
    whose code matches go to 'output' as compact JSON; other valid events are
    dropped. The choice is made inside a generator that yields one row, or
    none for a NULL array, so there is no separate filter for the optimizer
    to copy the validation into, and dropped events are never serialized.
    With topics given, ``sink_topic`` names the target.
    """
    match = F.coalesce(matches_code(F.col("event.errorCode"), code), F.lit(False))
    failed = F.col("reason").isNotNull()
    sink = F.when(failed, F.lit("failure")).otherwise(F.lit("output"))
    value = F.when(failed, F.col("value")).otherwise(event_json(contract, F.col("event")))
    fields = [F.col(c).alias(c) for c in keep] + [sink.alias("sink"), value.alias("routed_value")]
    if output_topic is not None:
        fields.append(F.when(failed, F.lit(failure_topic)).otherwise(F.lit(output_topic)).alias("sink_topic"))
    routed = F.when(failed | match, F.array(F.struct(*fields)))
    out = classified.select(F.inline(routed))
    return out.withColumnRenamed("routed_value", "value")

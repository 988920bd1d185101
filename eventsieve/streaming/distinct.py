"""A live feed of valid events in which every record passes exactly once.

Dumps overlap and are read again after restarts, and records may arrive in any order and
days late, so a watermark that forgets old records would let copies pass or drop late
ones. The feed therefore remembers every offset, at one bit each: its state is one bitmap
per block of offsets, some 12 GB for 100 billion records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventsieve.functions.contract import load_contract
from eventsieve.operators.monitoring import offset_block
from eventsieve.operators.route import parse_events
from eventsieve.operators.validate import classify
from eventsieve.plans.job import PROVENANCE
from eventsieve.session import prepare_session
from eventsieve.sources.topic import decode_records, project_values
from eventsieve.streaming.job import StreamPaths

#: Offsets whose state is kept and updated together; their bitmap has 2 KB.
BLOCK = 1 << 14


def pass_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block of offsets that no batch held before, each offset once."""
    seen = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
    seen = np.unpackbits(seen).astype(bool)
    for rows in batches:
        at = (rows["offset"] % BLOCK).to_numpy()
        new = ~seen[at] & ~rows["offset"].duplicated().to_numpy()
        seen[at] = True
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def distinct_events(source: DataFrame) -> DataFrame:
    """Valid events of a stream of topic records, each (topic, partition, offset) once."""
    contract = load_contract(prepare_session(source.sparkSession))
    messages = classify(project_values(decode_records(source)), contract)
    events = parse_events(messages, contract, [*PROVENANCE, "record_time"])
    schema = events.schema
    placed = events.withColumn("block", offset_block("offset", BLOCK))
    return placed.groupBy("topic", "partition", "block").applyInPandasWithState(pass_new, schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


def start_distinct_stream(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Passes each event on in the micro-batch that first holds it, to Spark's file sink.

    The checkpoint keeps what was read and passed on, and the sink shows every batch once,
    so a crash and restart neither loses nor repeats an event.
    """
    writer = distinct_events(source).writeStream.format("parquet").option("path", paths.sinks)
    writer = writer.option("checkpointLocation", paths.checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_distinct(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything that the feed has passed on."""
    return spark.read.parquet(paths.sinks)

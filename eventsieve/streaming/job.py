"""The routing job and its monitors as Structured Streaming queries.

The stream uses the same transforms as the batch plans. Each micro-batch is
routed in one pass and written once: every routed row carries its target
topic, so one write feeds both the output and the failure topic. Offline the
rows go to Spark's file sink, partitioned by target topic, whose metadata log
makes every batch visible exactly once even when a batch is retried after a
crash; online they go to Kafka, whose sink reads the per-row topic. Nothing
is ever overwritten or deleted. Progress lives in the query's checkpoint: a
restart on the same checkpoint resumes, a new checkpoint replays the topic
from its earliest offset. There is no watermark and no deduplication: late
and repeated records are routed like any other.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.contract import load_contract
from eventsieve.operators.reports import ROUTES, route_counts
from eventsieve.operators.route import route_to_sinks
from eventsieve.operators.validate import classify
from eventsieve.plans.job import PROVENANCE, JobOptions
from eventsieve.session import fresh_folder, prepare_session
from eventsieve.sources.sinks import as_topic_records
from eventsieve.sources.topic import decode_records, project_values

@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming start keeps its state and its file sinks."""

    checkpoint: str
    sinks: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamPaths":
        base = fresh_folder(spark, purpose)
        return cls(checkpoint=f"{base}/checkpoint", sinks=f"{base}/sinks")


def routed_stream(source: DataFrame, options: JobOptions, spread_to: int | None = None) -> DataFrame:
    """Streaming routed rows: sink, topic, partition, offset, value, sink_topic.

    ``spread_to`` deals each micro-batch out round-robin to that many tasks
    before validation, for file sources that arrive in a few large files.
    (Kafka sources split hot partitions themselves with ``minPartitions``.)
    """
    spark = source.sparkSession
    prepare_session(spark)
    contract = load_contract(spark, options.contract_document)
    if spread_to:
        source = source.repartition(spread_to)
    messages = project_values(decode_records(source))
    classified = classify(messages, contract, allow_unknown=options.allow_unknown)
    return route_to_sinks(
        classified,
        contract,
        options.error_code,
        PROVENANCE,
        output_topic=options.output_topic,
        failure_topic=options.failure_topic,
    )


def start_routing_stream(
    source: DataFrame,
    options: JobOptions,
    paths: StreamPaths,
    kafka_servers: str | None = None,
    available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Start the job on a streaming source of topic records.

    With ``kafka_servers`` the rows go to the Kafka topics as key-less
    records (at least once, as Kafka sinks are); otherwise to Spark's file
    sink under ``paths.sinks``, one folder per target topic, exactly once.
    """
    routed = routed_stream(source, options, spread_to)
    if kafka_servers:
        writer = (
            as_topic_records(routed)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
        )
    else:
        writer = (
            routed.writeStream.format("parquet")
            .option("path", paths.sinks)
            .partitionBy("sink_topic")
        )
    writer = writer.option("checkpointLocation", paths.checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sinks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything the file sinks of a start hold, in the routed columns."""
    return spark.read.parquet(paths.sinks).select("sink", "topic", "partition", "offset", "value")


def run_routing_stream(
    source: DataFrame, options: JobOptions, paths: StreamPaths, spread_to: int | None = None
) -> DataFrame:
    """Drain the source through the job and return what the sinks hold."""
    query = start_routing_stream(source, options, paths, spread_to=spread_to)
    query.awaitTermination()
    return read_sinks(source.sparkSession, paths)


def start_route_counts_stream(source: DataFrame, options: JobOptions, paths: StreamPaths) -> StreamingQuery:
    """Running route counts kept in checkpointed streaming state.

    A global aggregation of conditional counts (one state row), written in
    complete mode: each micro-batch appends the full, never decreasing
    counts under its batch id. A retried batch appends the same snapshot
    again, which :func:`latest_counts` reads as one.
    """
    spark = source.sparkSession
    prepare_session(spark)
    contract = load_contract(spark, options.contract_document)
    classified = classify(
        project_values(decode_records(source)), contract, allow_unknown=options.allow_unknown
    )
    counts = route_counts(classified, options.error_code)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{paths.sinks}/counts/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The counts of the newest micro-batch; all routes, 0 when none."""
    snapshots = spark.read.parquet(f"{paths.sinks}/counts")
    newest = snapshots.agg(F.max("batch_id").alias("_newest"))
    latest = (
        snapshots.join(F.broadcast(newest), F.col("batch_id") == F.col("_newest"))
        .groupBy("route")
        .agg(F.max("records").alias("records"))
    )
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return routes.join(F.broadcast(latest), "route", "left").select(
        "route", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


TAP_SCHEMA = "batch_id BIGINT, attempt STRING, rows BIGINT"


def start_tap_stream(source: DataFrame, paths: StreamPaths, sample_rows: int = 20) -> StreamingQuery:
    """Pass message texts through unchanged, reporting each micro-batch.

    The rows of a batch are counted while they are written to
    ``paths.sinks/tap``, each attempt into a new folder, so a retry never
    overwrites anything. Only then is the attempt entered, with its count, in
    ``paths.sinks/tap-batches``; what an attempt left that did not get so far is
    never read. A sample of at most ``sample_rows`` rows is printed.
    """
    values = project_values(decode_records(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt, seen = uuid.uuid4().hex, Observation()
        folder = f"{paths.sinks}/tap/batch_id={batch_id}/attempt={attempt}"
        batch.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        rows = seen.get["rows"]
        done = batch.sparkSession.createDataFrame([(batch_id, attempt, rows)], TAP_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{paths.sinks}/tap-batches")
        print(f"tap batch {batch_id}: {rows} rows, of which at most {sample_rows}:")
        batch.sparkSession.read.parquet(folder).show(sample_rows, truncate=80)

    return (
        values.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def tap_batches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One complete attempt of each micro-batch: batch_id, attempt, rows."""
    done = spark.read.schema(TAP_SCHEMA).parquet(f"{paths.sinks}/tap-batches")
    return done.groupBy("batch_id").agg(F.min_by("attempt", "attempt").alias("attempt"), F.min_by("rows", "attempt").alias("rows"))


def tap_counts(spark: SparkSession, paths: StreamPaths) -> list[tuple[int, int]]:
    """(batch id, rows) of every micro-batch that the tap passed on."""
    return [(r["batch_id"], r["rows"]) for r in tap_batches(spark, paths).orderBy("batch_id").collect()]


def read_tap(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rows the tap passed on: one complete attempt per micro-batch."""
    rows = spark.read.parquet(f"{paths.sinks}/tap")
    kept = rows.join(tap_batches(spark, paths), ["batch_id", "attempt"], "left_semi")
    return kept.select("topic", "partition", "offset", "record_time", "value")

"""The routing job as batch plans.

One pass over a topic: read, decode, validate against the contract, then
send invalid messages unchanged to the failure topic and valid events with
the wanted code, as compact JSON, to the output topic. Valid events with
another code are dropped. Nothing is aggregated and nothing is shuffled.

The same building blocks serve resumed runs (from committed offsets) and many
job starts at once (one pass over the topics for all accepted launches).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded
from eventsieve.functions.contract import ERROR_EVENT_SCHEMA, Contract, load_contract
from eventsieve.operators.launch import LaunchOptions, check_launches
from eventsieve.operators.offsets import from_resume_points, offsets_to_commit, resume_points
from eventsieve.operators.replays import in_stretches
from eventsieve.operators.route import event_json, route_to_sinks
from eventsieve.operators.validate import classify
from eventsieve.session import prepare_session, state_root
from eventsieve.sources.sinks import in_parts, read_appended
from eventsieve.sources.topic import decode_records, read_topic, read_topics, spread

# Columns of every routed row.
SINK_COLUMNS = ("sink", "topic", "partition", "offset", "value")
PROVENANCE = ["topic", "partition", "offset"]

# Upper bound on accepted launches broadcast to every task.
MAX_BROADCAST_LAUNCHES = 100_000


@dataclass(frozen=True)
class JobOptions:
    """What one start of the routing job does."""

    error_code: str
    input_topic: str
    output_topic: str
    failure_topic: str
    window_seconds: int = 120
    allow_unknown: bool = False
    contract_document: str = ERROR_EVENT_SCHEMA

    @classmethod
    def from_launch(cls, launch: LaunchOptions, **kw) -> "JobOptions":
        return cls(launch.error_code, launch.input_topic, launch.output_topic, launch.failure_topic, **kw)


def classified_messages(
    records: DataFrame,
    contract: Contract,
    allow_unknown: bool = False,
    keep_key: bool = False,
) -> DataFrame:
    """Decode and validate topic records.

    Columns: topic, partition, offset, record_time, [key,] value, reason,
    event.
    """
    decoded = decode_records(spread(records))
    if not keep_key:
        decoded = decoded.drop("key")
    return classify(decoded, contract, allow_unknown=allow_unknown)


def load_messages(
    spark: SparkSession,
    dump_path: str,
    topic: str,
    contract_document: str = ERROR_EVENT_SCHEMA,
    allow_unknown: bool = False,
    keep_key: bool = False,
) -> tuple[DataFrame, Contract]:
    """Load the contract (once, failing early) and classify one topic."""
    prepare_session(spark)
    contract = load_contract(spark, contract_document)
    records = read_topic(spark, dump_path, topic)
    return classified_messages(records, contract, allow_unknown, keep_key), contract


def route_job(records: DataFrame, options: JobOptions, contract: Contract) -> DataFrame:
    """Rows that reach a sink: sink, topic, partition, offset, value, sink_topic."""
    classified = classified_messages(records, contract, options.allow_unknown)
    return route_to_sinks(
        classified,
        contract,
        options.error_code,
        PROVENANCE,
        output_topic=options.output_topic,
        failure_topic=options.failure_topic,
    )


def run_error_routing(spark: SparkSession, dump_path: str, options: JobOptions) -> DataFrame:
    """The whole job over a topic dump, from the earliest offset."""
    prepare_session(spark)
    contract = load_contract(spark, options.contract_document)
    records = read_topic(spark, dump_path, options.input_topic)
    return route_job(records, options, contract)


def run_resumed_routing(
    spark: SparkSession,
    dump_path: str,
    starts: DataFrame,
    options: JobOptions,
) -> DataFrame:
    """The job restarted from per-partition start offsets."""
    prepare_session(spark)
    contract = load_contract(spark, options.contract_document)
    records = from_resume_points(read_topic(spark, dump_path, options.input_topic), starts)
    return route_job(records, options, contract)


def resume_and_commit(
    spark: SparkSession,
    dump_path: str,
    commits_path: str,
    run_id: int,
    options: JobOptions,
    sinks_path: str,
    history_path: str | None = None,
) -> DataFrame:
    """A restart that reads the run's commits, routes from its resume
    points, writes the sinks and then appends the run's new commits.

    Commits are read from ``commits_path`` (the store this job appends to,
    if it exists yet) and from ``history_path`` (older commits kept
    elsewhere, read only). The resume points and the new commits have one
    row per partition; both are checkpointed to the shared folder, so
    appending to the store cannot change what this start read from it. The
    dump itself is immutable, so routing and committing read the same
    records; the commit pass reads only the topic, partition and offset
    columns. Returns the new commits.
    """
    prepare_session(spark)
    state_root(spark)
    contract = load_contract(spark, options.contract_document)
    commits = read_appended(spark, commits_path, COMMIT_SCHEMA)
    if history_path is not None:
        commits = commits.unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(history_path))
    starts = resume_points(commits, run_id, options.input_topic).checkpoint(eager=True)
    records = from_resume_points(read_topic(spark, dump_path, options.input_topic), starts)
    routed = route_job(records, options, contract)
    in_parts(routed).write.mode("append").partitionBy("sink_topic").parquet(sinks_path)
    new_commits = offsets_to_commit(records, run_id).checkpoint(eager=True)
    new_commits.write.mode("append").parquet(commits_path)
    return new_commits


# Columns of the commit table.
COMMIT_SCHEMA = (
    "commit_id BIGINT, run_id BIGINT, topic STRING, partition INT, next_offset BIGINT, committed_at TIMESTAMP"
)


def run_many_launches(
    spark: SparkSession,
    dump_path: str,
    launches: DataFrame,
    contract_document: str = ERROR_EVENT_SCHEMA,
    replays: DataFrame | None = None,
) -> DataFrame:
    """Serve every accepted launch in one pass over its input topics.

    With ``replays`` (see :mod:`eventsieve.operators.replays`), only records in
    blocks that a run reads again are served.

    Each record is decoded and validated once. Every accepted launch becomes
    two join rows: (input topic, 'failure', '') for its dead letters and
    (input topic, 'output', folded code) for its matches. Each record gets
    the same kind of key (dead letters: 'failure' and ''; valid events:
    'output' and their folded code), so the case-insensitive match is a
    plain equi-join. The launch side is broadcast after a size check;
    beyond it the join shuffles, with adaptive execution splitting hot keys.
    Columns: run_id, sink, sink_topic, topic, partition, offset, value.
    """
    prepare_session(spark)
    contract = load_contract(spark, contract_document)
    accepted = check_launches(launches).where(F.col("accepted"))
    sides = F.array(
        F.struct(
            F.lit("failure").alias("_l_kind"),
            F.lit("").alias("_l_key"),
            F.col("failure_topic").alias("sink_topic"),
        ),
        F.struct(
            F.lit("output").alias("_l_kind"),
            folded(F.col("error_code")).alias("_l_key"),
            F.col("output_topic").alias("sink_topic"),
        ),
    )
    launch_keys = accepted.select("run_id", F.col("input_topic").alias("_l_topic"), F.inline(sides))
    # The input topics of the accepted starts: a configuration-sized list,
    # used to prune the scan to those topics.
    topics = [r["_l_topic"] for r in launch_keys.select("_l_topic").distinct().collect()]
    if launch_keys.count() <= MAX_BROADCAST_LAUNCHES:
        launch_keys = F.broadcast(launch_keys)

    records = read_topics(spark, dump_path, topics)
    if replays is not None:
        records = in_stretches(records, replays)
    classified = classified_messages(records, contract)
    failed = F.col("reason").isNotNull()
    keyed = classified.select(
        "topic",
        "partition",
        "offset",
        F.when(failed, F.lit("failure")).otherwise(F.lit("output")).alias("_m_kind"),
        F.when(failed, F.lit("")).otherwise(folded(F.col("event.errorCode"))).alias("_m_key"),
        "value",
        "event",
    )
    cond = (
        (F.col("topic") == F.col("_l_topic"))
        & (F.col("_m_kind") == F.col("_l_kind"))
        & (F.col("_m_key") == F.col("_l_key"))
    )
    joined = keyed.join(launch_keys, cond, "inner")
    # Serialize after the join: only events some launch matched are written.
    return joined.select(
        "run_id",
        F.col("_m_kind").alias("sink"),
        "sink_topic",
        "topic",
        "partition",
        "offset",
        F.when(F.col("_m_kind") == "failure", F.col("value"))
        .otherwise(event_json(contract, F.col("event")))
        .alias("value"),
    )

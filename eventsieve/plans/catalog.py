"""Ready-to-run jobs over a folder of tables.

Every function here takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (``topic_records``, ``committed_offsets``,
``job_launches``, ``schema_docs``) and returns a DataFrame. They run the
standard start of the routing job: code ``e503`` read from ``err-events``,
matches published to ``err-503`` and dead letters to ``err-dead``, with
120-second windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.contract import analyse_documents, load_contract
from eventsieve.functions.plan_fence import fence
from eventsieve.operators.drafts import contract_drafts as drafts_of
from eventsieve.operators.launch import check_launches, parse_launch
from eventsieve.operators.monitoring import (
    code_spellings as spellings_of,
    consumer_lag as lag_of,
    late_records as late_of,
    resent_messages as resends_of,
)
from eventsieve.operators.offsets import partition_offsets
from eventsieve.operators.repair import repaired_dead_letters
from eventsieve.operators.replays import repeated_deliveries as deliveries_of, replayed_stretches
from eventsieve.operators.reports import (
    dead_letters_by_producer as producer_report,
    invalid_utf8,
    route_counts as count_routes,
    sample_records,
    window_match_counts as count_windows,
)
from eventsieve.operators.route import (
    assign_tumbling_window as add_window,
    filter_by_code as keep_code,
    parse_events as typed_events,
    route_label,
    route_messages as add_branch,
    serialize_events as to_json_events,
)
from eventsieve.operators.outages import (
    code_cascades as cascades_of,
    recovered_dead_letters as recoveries_of,
    reject_rate_shifts as shifts_of,
)
from eventsieve.operators.summaries import delay_quantiles as quantiles_of, hourly_delays, hourly_reach, shared_reach
from eventsieve.operators.templates import message_templates as templates_of
from eventsieve.operators.triage import (
    error_groups as group_errors,
    error_incidents as join_incidents,
    unclaimed_events as unclaimed_of,
)
from eventsieve.operators.validate import classify, flag_malformed as add_malformed_flag, violations
from eventsieve.operators.validate import schema_verdict as add_schema_verdict
from eventsieve.operators.verdicts import judge_in_force, verdict_under, with_kinds
from eventsieve.plans.archive import load_archive, read_archive
from eventsieve.plans.job import (
    PROVENANCE,
    SINK_COLUMNS,
    JobOptions,
    classified_messages,
    load_messages,
    resume_and_commit,
    run_error_routing,
    run_many_launches,
)
from eventsieve.session import fresh_folder, prepare_session, state_root
from eventsieve.sources.sinks import as_topic_records, publish
from eventsieve.sources.topic import (
    decode_records as decode,
    project_values as values_only,
    read_topic as read_records,
    read_topic_stream,
    single_file_glob,
    spread,
    table_path,
    tasks_to_spread,
)
from eventsieve.streaming.distinct import read_distinct, start_distinct_stream
from eventsieve.streaming.job import (
    StreamPaths,
    latest_counts,
    read_sinks,
    read_tap,
    run_routing_stream,
    start_route_counts_stream,
    start_tap_stream,
    tap_counts,
)

# The command line of the standard start of the job.
STANDARD_ARGS = (
    "--errorCode=e503",
    "--inputTopic=err-events",
    "--outputTopic=err-503",
    "--failureTopic=err-dead",
)
# Its options, for the reports that only need the code and the topics.
STANDARD = JobOptions(
    error_code="e503",
    input_topic="err-events",
    output_topic="err-503",
    failure_topic="err-dead",
)


def standard_options(spark: SparkSession, **kw) -> JobOptions:
    """The standard start's options, checked the way a real launch is
    checked: at the entry point, before any data is read."""
    return JobOptions.from_launch(parse_launch(spark, list(STANDARD_ARGS)), **kw)
# The run whose committed offsets a restart resumes from.
RESUMED_RUN_ID = 7000000001
# Dead letters drawn for inspection.
SAMPLE_SIZE = 100

ROUTED = list(SINK_COLUMNS)
EVENT_COLUMNS = ["topic", "partition", "offset", "errorCode", "timestamp", "description", "moreInfo"]


def _records(spark: SparkSession, base_dir: str) -> str:
    prepare_session(spark)
    return table_path(base_dir, "topic_records")


def project_texts(records: DataFrame) -> DataFrame:
    """Message texts with provenance and record time."""
    return values_only(decode(records))


def _messages(spark: SparkSession, base_dir: str, keep_key: bool = False, allow_unknown: bool = False):
    return load_messages(
        spark,
        _records(spark, base_dir),
        STANDARD.input_topic,
        allow_unknown=allow_unknown,
        keep_key=keep_key,
    )


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    classified, contract = _messages(spark, base_dir)
    return typed_events(classified, contract, ["topic", "partition", "offset", "record_time"])


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return keep_code(_events(spark, base_dir), STANDARD.error_code)


# --- sources --------------------------------------------------------------


def read_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the input topic, the seven envelope columns unchanged."""
    return read_records(spark, _records(spark, base_dir), STANDARD.input_topic)


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value decoded as UTF-8, with provenance and record time."""
    return decode(read_topic(spark, base_dir))


def project_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message texts with provenance; the producer key is dropped."""
    return values_only(decode_records(spark, base_dir))


# --- validation -------------------------------------------------------------


def flag_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each message is not exactly one well-formed JSON value."""
    return add_malformed_flag(project_values(spark, base_dir)).select(
        "topic", "partition", "offset", "malformed"
    )


def validate_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first contract rule each message breaks, NULL when valid."""
    classified, _ = _messages(spark, base_dir)
    return classified.select("topic", "partition", "offset", "reason")


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract violation of every message, for inspecting producers."""
    prepare_session(spark)
    contract = load_contract(spark)
    return violations(project_values(spark, base_dir), contract).select(
        "topic", "partition", "offset", "is_valid", "field", "rule"
    )


def schema_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plain JSON Schema's verdict, and which accepted messages cannot
    become typed events."""
    classified, _ = _messages(spark, base_dir)
    return add_schema_verdict(classified).select("topic", "partition", "offset", "schema_valid", "would_fail")


def contract_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each registered contract document can be enforced, and its
    typed layout."""
    prepare_session(spark)
    docs = spark.read.parquet(table_path(base_dir, "schema_docs"))
    return analyse_documents(docs).select("schema_id", "usable", "reason", "fields", "required")


def launch_options_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each recorded job start by its command line."""
    prepare_session(spark)
    launches = spark.read.parquet(table_path(base_dir, "job_launches"))
    return check_launches(launches).select(
        "run_id", "accepted", "reason", "error_code", "input_topic", "output_topic", "failure_topic"
    )


# --- routing ----------------------------------------------------------------


def route_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message, unchanged, in the success or the failure branch."""
    classified, _ = _messages(spark, base_dir)
    return add_branch(classified).select("topic", "partition", "offset", "branch", "reason", "value")


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages as typed error events."""
    return _events(spark, base_dir).select(*EVENT_COLUMNS)


def filter_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events whose code matches the wanted one, ignoring case."""
    return _matches(spark, base_dir).select(*EVENT_COLUMNS)


def serialize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events written back as compact JSON in declaration order."""
    classified, contract = _messages(spark, base_dir)
    provenance = ["topic", "partition", "offset"]
    return to_json_events(typed_events(classified, contract, provenance), contract, provenance)


def assign_tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching events labelled with the 120-second window of their record time."""
    windowed = add_window(_matches(spark, base_dir), STANDARD.window_seconds)
    return windowed.select(*EVENT_COLUMNS, "window_start", "window_end")


def sink_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes matches to the output topic's folder and returns its records:
    no key, JSON value bytes."""
    routed = run_error_routing(spark, _records(spark, base_dir), standard_options(spark))
    return as_topic_records(publish(routed.where(F.col("sink") == "output"), fresh_folder(spark, "output")))


def sink_dead_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes dead letters to the failure topic's folder and returns its
    records: no key, original text bytes."""
    routed = run_error_routing(spark, _records(spark, base_dir), standard_options(spark))
    return as_topic_records(publish(routed.where(F.col("sink") == "failure"), fresh_folder(spark, "failure")))


def error_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job in one pass: writes dead letters and matches to their
    topics' folders and returns what these hold."""
    routed = run_error_routing(spark, _records(spark, base_dir), standard_options(spark))
    return publish(routed, fresh_folder(spark, "routed")).select(*ROUTED)


def error_routing_open_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job with unknown members allowed, as the plain schema allows them."""
    routed = run_error_routing(spark, _records(spark, base_dir), standard_options(spark, allow_unknown=True))
    return publish(routed, fresh_folder(spark, "routed")).select(*ROUTED)


def resume_from_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job restarted from a run's latest committed offsets: it reads the
    run's commits, starts each partition at its resume point, writes both
    sinks, commits its new offsets to a commit store next to the sinks, and
    returns what the sinks hold."""
    prepare_session(spark)
    options = standard_options(spark)
    folder = fresh_folder(spark, "resume")
    resume_and_commit(
        spark,
        _records(spark, base_dir),
        commits_path=f"{folder}/commits",
        run_id=RESUMED_RUN_ID,
        options=options,
        sinks_path=f"{folder}/sinks",
        history_path=table_path(base_dir, "committed_offsets"),
    )
    return spark.read.parquet(f"{folder}/sinks").select(*ROUTED)


def checkpoint_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets a drain of the input topic commits, per partition."""
    return partition_offsets(read_topic(spark, base_dir)).select(
        "topic", "partition", "first_offset", "next_offset", "records"
    )


def multi_launch_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All accepted job starts served in one pass over the topics, each
    writing to its own topics' folders; returns what these hold."""
    prepare_session(spark)
    launches = spark.read.parquet(table_path(base_dir, "job_launches"))
    routed = run_many_launches(spark, _records(spark, base_dir), launches)
    published = publish(routed, fresh_folder(spark, "launches"))
    return published.select("run_id", "sink", "sink_topic", "topic", "partition", "offset", "value")


def contract_comparison(spark: SparkSession, base_dir: str, old_id: int = 101, new_id: int = 106) -> DataFrame:
    """Records whose verdict differs between two registered contracts, to
    review a change of the contract before it is deployed. Fails before
    reading records if either contract is missing or cannot be used."""
    prepare_session(spark)
    documents = spark.read.parquet(table_path(base_dir, "schema_docs"))
    verdicts = []
    for schema_id, reason in ((old_id, "old_reason"), (new_id, "new_reason")):
        found = documents.where(F.col("schema_id") == schema_id).first()
        if found is None:
            raise ValueError(f"no registered contract {schema_id}")
        verdicts.append(verdict_under(load_contract(spark, found["document"])).alias(reason))
    messages = spread(read_records(spark, _records(spark, base_dir), STANDARD.input_topic))
    compared = with_kinds(project_texts(messages)).select("topic", "partition", "offset", *verdicts, "value")
    return fence(compared).where(~F.col("old_reason").eqNullSafe(F.col("new_reason")))


def dead_letter_replay(spark: SparkSession, base_dir: str, run_id: int = 7000000001, enforced_id: int = 101) -> DataFrame:
    """Dead letters of a run that a newer registered contract accepts, to
    decide whether a contract change can drain the failure topic.

    One row per dead letter and accepting contract; ``reason`` is why the run
    rejected it. Newer contracts that cannot be used are left out. Fails
    before reading records if the run never started or the enforced contract
    is missing.
    """
    prepare_session(spark)
    launches = spark.read.parquet(table_path(base_dir, "job_launches")).where(F.col("run_id") == run_id)
    launch = check_launches(launches).where("accepted").first()
    documents = analyse_documents(spark.read.parquet(table_path(base_dir, "schema_docs")))
    enforced = documents.where(F.col("schema_id") == enforced_id).first()
    if launch is None or enforced is None:
        raise ValueError(f"run {run_id} never started, or contract {enforced_id} is not registered")
    newer = documents.where(F.col("usable") & (F.col("registered_at") > F.lit(enforced["registered_at"]))).collect()
    records = spread(read_records(spark, _records(spark, base_dir), launch["input_topic"]))
    rejected = verdict_under(load_contract(spark, enforced["document"])).alias("reason")
    accepts = [F.when(verdict_under(load_contract(spark, c["document"])).isNull(), F.lit(c["schema_id"])) for c in newer]
    accepted_by = F.array_compact(F.array(*accepts)).cast("array<bigint>").alias("accepted_by")
    judged = fence(with_kinds(project_texts(records)).select("topic", "partition", "offset", rejected, "value", accepted_by))
    dead = judged.where(F.col("reason").isNotNull())
    return dead.select(F.explode("accepted_by").alias("schema_id"), "topic", "partition", "offset", "reason", "value")


def verdict_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message of the input topic judged by the contract that was in force
    at its record time, so that an audit blames no producer for later rules."""
    records = spread(read_topic(spark, base_dir))
    documents = spark.read.parquet(table_path(base_dir, "schema_docs"))
    judged = judge_in_force(project_texts(records), documents)
    return judged.select("topic", "partition", "offset", "schema_id", "reason")


def dead_letter_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters of the input topic whose meaning is beyond doubt, mended.

    The repaired events are written without key to a new folder in the shape of a topic
    dump, which the routing job reads as its input. Returns what the folder holds, with why
    each message had been rejected.
    """
    classified, contract = _messages(spark, base_dir)
    repaired = repaired_dead_letters(classified, contract).dropDuplicates(PROVENANCE)
    records = repaired.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), *PROVENANCE,
        F.col("record_time").alias("timestamp"), F.lit(0).alias("timestampType"), "reason",
    )
    return _stored(records, "repaired").select(*PROVENANCE, "reason", F.col("value").cast("string").alias("value"))


def contract_drafts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A contract for each shape of message in any topic, to bring new topics and
    producers under validation."""
    return drafts_of(decode(spread(read_records(spark, _records(spark, base_dir)))))


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that an accepted job start publishes more than once, because its commits
    went back to an older offset, so that consumers can drop the copies."""
    records = _records(spark, base_dir)
    launches = spark.read.parquet(table_path(base_dir, "job_launches"))
    accepted = check_launches(launches).where("accepted").select("run_id", F.col("input_topic").alias("topic"))
    commits = spark.read.parquet(table_path(base_dir, "committed_offsets")).join(accepted, ["run_id", "topic"])
    stretches = _stored(replayed_stretches(commits), "replays")
    return deliveries_of(run_many_launches(spark, records, launches, replays=stretches), stretches)


def event_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The input topic landed as a dated archive, with rejected records in
    quarantine; returns what both hold after the load."""
    records = read_topic(spark, base_dir)
    folder = fresh_folder(spark, "archive")
    load_archive(records, load_contract(spark), folder)
    return read_archive(spark, folder).drop("store")


# --- reports ----------------------------------------------------------------


def _distinct_events(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Valid events with their producer, each record once."""
    contract = load_contract(prepare_session(spark))
    records = read_records(spark, _records(spark, base_dir), topic)
    classified = classified_messages(records, contract, keep_key=True).withColumnRenamed("key", "producer_key")
    events = typed_events(classified, contract, [*PROVENANCE, "producer_key", "record_time"])
    return events.drop("timestamp", "moreInfo").dropDuplicates(PROVENANCE)


def error_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring problems of the input topic by code and message pattern:
    their size, spread and first and last sighting, for triage."""
    return group_errors(_distinct_events(spark, base_dir, STANDARD.input_topic))


def error_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each producer's events of one code joined into incidents, so that
    on-call staff see outages instead of single messages."""
    return join_incidents(_distinct_events(spark, base_dir, STANDARD.input_topic))


def _verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message of the input topic with its producer, time and reason."""
    classified, _ = _messages(spark, base_dir, keep_key=True)
    return classified.select(*PROVENANCE, F.col("key").alias("producer_key"), "record_time", "reason")


def recovered_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each dead letter's producer sent a valid event again within ten
    minutes, so that operators look only into producers that stayed broken."""
    return recoveries_of(_verdicts(spark, base_dir))


def code_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which error code follows which at other producers within a minute, to
    trace outages to their origin."""
    return cascades_of(_distinct_events(spark, base_dir, STANDARD.input_topic))


def reject_rate_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When a producer's share of rejected messages changed, to link the
    change to a release."""
    return shifts_of(_verdicts(spark, base_dir).dropDuplicates(PROVENANCE))


def message_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The templates behind error descriptions, with any rare word as a
    variable, to see what kinds of message producers write."""
    events = _distinct_events(spark, base_dir, STANDARD.input_topic)
    state_root(spark)
    return templates_of(events)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a folder of its own and read back from there."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def producer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many producers each error code reaches and how many any two codes
    share, per day and overall (``event_date`` NULL), from stored summaries."""
    classified, _ = _messages(spark, base_dir, keep_key=True)
    events = classified.where("reason IS NULL").select(F.col("key").alias("producer_key"), "record_time", F.col("event.errorCode").alias("errorCode"))
    summaries = _stored(hourly_reach(events), "producer-reach")
    return shared_reach(summaries, F.to_date("hour"), F.lit(None).cast("date")).withColumnRenamed("span", "event_date")


def delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 99th percentile of how late records arrive per partition, per
    day and overall (``arrival_date`` NULL), to set window and watermark delays."""
    summaries = _stored(hourly_delays(read_records(spark, _records(spark, base_dir))), "delays")
    return quantiles_of(summaries, F.to_date("hour"), F.lit(None).cast("date")).withColumnRenamed("span", "arrival_date")


def unclaimed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events of all topics that no accepted job start publishes, by
    topic and code: codes that silently go nowhere."""
    launches = launch_options_check(spark, base_dir).where("accepted")
    return unclaimed_of(_distinct_events(spark, base_dir), launches)


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How one run splits its input: published, dropped, dead by reason."""
    classified, _ = _messages(spark, base_dir)
    return count_routes(classified, STANDARD.error_code)


def route_counts_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per producer, route and 120-second window of record time, to
    see when a producer started sending broken messages."""
    classified, _ = _messages(spark, base_dir, keep_key=True)
    routed = classified.select("record_time", F.col("key").alias("producer_key"), route_label(STANDARD.error_code).alias("route"))
    return add_window(routed, STANDARD.window_seconds).groupBy("window_start", "window_end", "producer_key", "route").agg(F.count("*").alias("records"))


def window_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching events and distinct producers per 120-second window."""
    classified, contract = _messages(spark, base_dir, keep_key=True)
    valid = classified.where(F.col("reason").isNull()).select(
        "key", "record_time", F.col("event.errorCode").alias("errorCode")
    )
    windowed = add_window(keep_code(valid, STANDARD.error_code), STANDARD.window_seconds)
    return count_windows(windowed, "key").select("window_start", "window_end", "events", "producers")


def dead_letters_by_producer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters per producer key and reason, with their share."""
    classified, _ = _messages(spark, base_dir, keep_key=True)
    return producer_report(classified, "key")


def dead_letter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random sample of dead letters with their reasons, for a person."""
    classified, _ = _messages(spark, base_dir)
    state_root(spark)
    dead = classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value"
    )
    return sample_records(dead, SAMPLE_SIZE, ["topic", "partition", "offset"])


def invalid_utf8_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key or value bytes are not valid UTF-8."""
    prepare_session(spark)
    contract = load_contract(spark)
    bad = invalid_utf8(read_topic(spark, base_dir))
    return classify(bad, contract).select("topic", "partition", "offset", "bad_key", "bad_value", "reason")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each run's latest commit is behind the end of each partition."""
    prepare_session(spark)
    commits = spark.read.parquet(table_path(base_dir, "committed_offsets"))
    records = read_records(spark, _records(spark, base_dir))
    return lag_of(records, commits)


def code_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spelling of each error code among valid events of the input topic."""
    classified, _ = _messages(spark, base_dir)
    valid = classified.where(F.col("reason").isNull()).select(F.col("event.errorCode").alias("errorCode"))
    return spellings_of(valid)


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the input topic more than a minute older than an earlier
    record of their partition: how late late data arrives."""
    return late_of(read_topic(spark, base_dir))


def resent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer of the input topic: messages sent more than once."""
    return resends_of(read_topic(spark, base_dir))


# --- streaming --------------------------------------------------------------


# Dump files per micro-batch of the registered streams.
FILES_PER_TRIGGER = 64


def _stream_source(spark: SparkSession, base_dir: str, topic: str | None = STANDARD.input_topic) -> DataFrame:
    path = single_file_glob(table_path(base_dir, "topic_records"))
    return read_topic_stream(spark, path, topic, max_files_per_trigger=FILES_PER_TRIGGER)


def live_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events of all topics as a live feed in which each record passes
    once, for consumers that can't bear duplicates; all that it passed on."""
    prepare_session(spark)
    paths = StreamPaths.fresh(spark, "distinct-events")
    start_distinct_stream(_stream_source(spark, base_dir, None), paths).awaitTermination()
    return read_distinct(spark, paths)


def error_routing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job as a checkpointed stream; returns what both sinks hold."""
    prepare_session(spark)
    paths = StreamPaths.fresh(spark, "error-routing")
    spread_to = tasks_to_spread(read_topic(spark, base_dir))
    return run_routing_stream(_stream_source(spark, base_dir), standard_options(spark), paths, spread_to)


def replay_from_earliest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A start with a new checkpoint and new sinks: the topic is read again
    from its earliest offset."""
    prepare_session(spark)
    paths = StreamPaths.fresh(spark, "replay")
    spread_to = tasks_to_spread(read_topic(spark, base_dir))
    return run_routing_stream(_stream_source(spark, base_dir), standard_options(spark), paths, spread_to)


def route_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route counts kept in streaming state; the counts after the drain."""
    prepare_session(spark)
    paths = StreamPaths.fresh(spark, "route-counts")
    start_route_counts_stream(_stream_source(spark, base_dir), STANDARD, paths).awaitTermination()
    return latest_counts(spark, paths)


def tap_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages passed through a tap that counts and samples each batch."""
    prepare_session(spark)
    paths = StreamPaths.fresh(spark, "tap")
    query = start_tap_stream(_stream_source(spark, base_dir), paths)
    query.awaitTermination()
    for batch_id, rows in tap_counts(spark, paths):
        print(f"tap batch {batch_id}: {rows} rows")
    return read_tap(spark, paths)


__all__ = [
    "read_topic", "decode_records", "project_values", "flag_malformed", "validate_contract",
    "validation_report", "schema_verdict", "contract_load", "launch_options_check", "route_messages",
    "parse_events", "filter_by_code", "serialize_events", "assign_tumbling_window", "sink_output",
    "sink_dead_letter", "error_routing_job", "error_routing_open_contract", "resume_from_checkpoint",
    "checkpoint_offsets", "multi_launch_routing", "route_counts", "window_match_counts",
    "dead_letters_by_producer", "dead_letter_sample", "invalid_utf8_records", "error_routing_stream",
    "replay_from_earliest", "route_counts_stream", "tap_stream", "read_sinks", "consumer_lag",
    "code_spellings", "late_records", "resent_messages", "event_archive", "error_groups",
    "error_incidents", "unclaimed_events", "verdict_in_force", "dead_letter_repair",
    "contract_drafts", "repeated_deliveries",
    "recovered_dead_letters", "code_cascades", "reject_rate_shifts",
    "message_templates", "producer_reach", "delay_quantiles", "live_distinct_events",
]

"""Commits after a drain, resuming from them, and Kafka resume options."""

import json
import tempfile

from pyspark.sql import functions as F

from conftest import table_dir
from eventsieve.operators.offsets import from_resume_points, kafka_starting_offsets, resume_points
from eventsieve.plans.job import JobOptions, resume_and_commit
from eventsieve.sources.topic import kafka_source_options, read_topic

OPTIONS = JobOptions("e503", "err-events", "err-503", "err-dead")


def test_resume_commits_then_reads_nothing_new(spark):
    base = table_dir("sf0.01")
    commits_path = tempfile.mkdtemp() + "/commits"
    history = f"{base}/committed_offsets.parquet"
    sinks = tempfile.mkdtemp() + "/sinks"
    run_id = 7000000001
    dump = f"{base}/topic_records.parquet"
    first = resume_and_commit(spark, dump, commits_path, run_id, OPTIONS, sinks, history_path=history)
    ends = {
        r["partition"]: r["end"]
        for r in spark.read.parquet(f"{base}/topic_records.parquet")
        .where(F.col("topic") == "err-events")
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("end"))
        .collect()
    }
    committed = {r["partition"]: r["next_offset"] for r in first.collect()}
    assert all(committed[p] == ends[p] for p in committed)
    written = spark.read.parquet(sinks).count()
    assert written > 0
    again = resume_and_commit(spark, dump, commits_path, run_id, OPTIONS, sinks, history_path=history)
    assert again.count() == 0
    assert spark.read.parquet(sinks).count() == written


def test_kafka_starting_offsets(spark):
    commits = spark.read.parquet(f"{table_dir('sf0.01')}/committed_offsets.parquet")
    starts = resume_points(commits, 7000000001, "err-events")
    text = kafka_starting_offsets(starts, "err-events")
    parsed = json.loads(text)
    expected = {str(r["partition"]): r["start_offset"] for r in starts.collect()}
    assert parsed == {"err-events": expected}
    options = kafka_source_options("err-events", "broker:9092", max_offsets_per_trigger=1000, starting_offsets=text)
    assert options["startingOffsets"] == text and options["subscribe"] == "err-events"
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert kafka_source_options("t")["startingOffsets"] == "earliest"


def test_resume_points_reach_the_scan(spark):
    records = read_topic(spark, f"{table_dir('sf0.001')}/topic_records.parquet", "err-events")
    start = records.where("partition = 0").agg(F.max("offset")).first()[0]
    starts = spark.createDataFrame([("err-events", 0, start), ("err-events", 1, None)], "topic string, partition int, start_offset long")
    resumed = from_resume_points(records, starts)
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = resumed._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    assert f"GreaterThanOrEqual(offset,{start})" in plan.split("PushedFilters")[1]
    expected = records.where((F.col("partition") != 0) | (F.col("offset") >= start)).count()
    assert resumed.count() == expected

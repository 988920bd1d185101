"""Command-line start of the routing job.

    python -m eventsieve --errorCode=E503 --inputTopic=err-events \
        --outputTopic=err-503 --failureTopic=err-dead \
        --source=/data/dumps/ --sinks=/shared/sinks/err-503 [--checkpoint=...]
        [--kafka=broker:9092] [--stream]

The four job options are checked at the entry point, before any data is
read; ``--runner`` is accepted and ignored. The remaining options say where
the data lives and are not part of the job's own command line. With
``--kafka`` the job always runs as a stream.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from eventsieve.operators.launch import LaunchError, parse_launch
from eventsieve.plans.job import JobOptions, run_error_routing
from eventsieve.session import parallelism, prepare_session, state_root
from eventsieve.sources.sinks import write_topic_folders
from eventsieve.sources.topic import read_kafka_stream, read_topic_stream
from eventsieve.streaming.job import StreamPaths, start_routing_stream

# Options about where data lives, kept apart from the job's own options.
PLACEMENT = ("source", "sinks", "checkpoint", "kafka", "stream")


def split_arguments(argv: list[str]) -> tuple[list[str], dict[str, str]]:
    job, placement = [], {}
    for word in argv:
        name = word[2:].split("=", 1)[0] if word.startswith("--") else None
        if name in PLACEMENT:
            placement[name] = word.split("=", 1)[1] if "=" in word else "true"
        else:
            job.append(word)
    return job, placement


def main(argv: list[str]) -> int:
    spark = SparkSession.builder.appName("eventsieve").getOrCreate()
    prepare_session(spark)
    job_args, where = split_arguments(argv)
    try:
        launch = parse_launch(spark, job_args)
    except LaunchError as err:
        print(err, file=sys.stderr)
        return 2
    if not (where.get("source") or where.get("kafka")):
        print("name the records to read with --source or --kafka", file=sys.stderr)
        return 2
    options = JobOptions.from_launch(launch)
    root = state_root(spark)
    sinks = where.get("sinks", f"{root}/sinks/{options.output_topic}")
    checkpoint = where.get("checkpoint", f"{root}/checkpoints/{options.input_topic}-{options.output_topic}")
    kafka = where.get("kafka")
    if "stream" in where or kafka:
        if kafka:
            source = read_kafka_stream(spark, options.input_topic, servers=kafka, min_partitions=parallelism(spark))
        else:
            source = read_topic_stream(spark, where["source"], options.input_topic)
        query = start_routing_stream(
            source, options, StreamPaths(checkpoint, sinks), kafka_servers=kafka, available_now=not kafka
        )
        query.awaitTermination()
        return 0
    write_topic_folders(run_error_routing(spark, where["source"], options), sinks)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""The command-line start of the job."""

import tempfile

from conftest import table_dir
from eventsieve.__main__ import main, split_arguments


def test_placement_options_are_kept_apart():
    job, where = split_arguments(["--errorCode=E5", "--source=/x", "--stream", "--runner=Direct"])
    assert job == ["--errorCode=E5", "--runner=Direct"]
    assert where == {"source": "/x", "stream": "true"}


def test_batch_start_writes_both_topics(spark):
    sinks = tempfile.mkdtemp() + "/sinks"
    code = main([
        "--errorCode=e503", "--inputTopic=err-events", "--outputTopic=err-503", "--failureTopic=err-dead",
        f"--source={table_dir('sf0.001')}/topic_records.parquet", f"--sinks={sinks}",
    ])
    assert code == 0
    topics = {r["sink_topic"] for r in spark.read.parquet(sinks).select("sink_topic").distinct().collect()}
    assert topics == {"err-503", "err-dead"}


def test_bad_command_line_stops_before_reading(spark):
    missing = tempfile.mkdtemp() + "/never-read"
    assert main(["--errorCode=e503", "--inputTopic=err-events", f"--source={missing}"]) == 2
    assert main(["errorCode=e503", "--inputTopic=a", "--outputTopic=b", "--failureTopic=c", f"--source={missing}"]) == 2


def test_start_without_records_to_read(spark):
    assert main(["--errorCode=e503", "--inputTopic=a", "--outputTopic=b", "--failureTopic=c"]) == 2


def test_stream_start_drains_the_folder(spark):
    sinks = tempfile.mkdtemp() + "/sinks"
    checkpoint = tempfile.mkdtemp() + "/checkpoint"
    code = main([
        "--errorCode=e503", "--inputTopic=err-events", "--outputTopic=err-503", "--failureTopic=err-dead",
        f"--source={table_dir('sf0.001')}/topic_records.parq[u]et", f"--sinks={sinks}",
        f"--checkpoint={checkpoint}", "--stream",
    ])
    assert code == 0
    assert spark.read.parquet(sinks).count() > 0

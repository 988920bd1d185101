"""Messages beyond the default JSON parser's limits, and jobs that write their sinks.
The messages are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from eventsieve.functions.contract import ERROR_EVENT_SCHEMA, load_contract
from eventsieve.functions.json_text import is_malformed
from eventsieve.operators.validate import classify
from eventsieve.plans import catalog
from eventsieve.session import prepare_session
from eventsieve.sources.sinks import publish

VALID = {"errorCode": "E1", "timestamp": 1, "description": "", "moreInfo": ""}


def message(**changes) -> str:
    return json.dumps(VALID | changes)


@pytest.mark.parametrize("size", [900, 1001, 5000])
def test_long_numbers_are_well_formed(spark, size):
    prepare_session(spark)
    digits = message().replace(": 1,", ": " + "7" * size + ",")
    deep = "[" * 900 + "]" * 900
    rows = [(digits, "overflow"), (deep, "not_object"), (deep[:-1], "malformed"), (deep + "]", "malformed"), ("9" * size, "not_object"), ("0" + "9" * size, "malformed"), ("['a']", "malformed"), ("NaN", "malformed")]
    got = classify(spark.createDataFrame(rows, "value string, want string"), load_contract(spark, ERROR_EVENT_SCHEMA)).select("want", "reason").collect()
    assert [r.reason for r in got] == [want for _, want in rows]


def test_very_long_strings_are_well_formed(spark):
    text = F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}'))
    assert not spark.range(1).select(is_malformed(text).alias("m")).first().m


def test_publish_writes_one_folder_per_topic(spark, tmp_path):
    routed = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("a", None, 3), ("", "z", 4)], "sink_topic string, value string, n int")
    held = publish(routed, str(tmp_path / "sinks"))
    assert sorted(map(str, held.collect())) == sorted(map(str, routed.collect()))
    assert {p.name for p in (tmp_path / "sinks").iterdir() if p.is_dir()} >= {"sink_topic=a", "sink_topic=b"}


def test_publish_sorts_parts_of_a_limited_size(spark, tmp_path):
    size, before = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"
    routed = spark.range(0, 100_000, 1, 1).select(F.concat(F.lit("t"), F.col("id") % 3).alias("sink_topic"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    try:
        spark.conf.set(size, "1MB")
        held = publish(routed, str(tmp_path / "sinks"))
    finally:
        spark.conf.set(size, before)
    assert held.count() == 100_000
    assert len(list((tmp_path / "sinks" / "sink_topic=t1").glob("*.parquet"))) > 3


def test_routes_by_window_sum_to_the_routes(spark):
    by_window = catalog.route_counts_by_window(spark, table_dir("sf0.01"))
    summed = {r.route: r.n for r in by_window.groupBy("route").agg(F.sum("records").alias("n")).collect()}
    assert summed == {r.route: r.records for r in catalog.route_counts(spark, table_dir("sf0.01")).collect() if r.records}
    assert by_window.where("cast(window_end as long) - cast(window_start as long) <> 120").count() == 0


def test_contracts_compared_with_themselves_and_each_other(spark):
    base = table_dir("sf0.01")
    assert catalog.contract_comparison(spark, base, 101, 101).count() == 0
    verdicts = {(r.topic, r.partition, r.offset): r.reason for r in catalog.validate_contract(spark, base).collect()}
    changed = catalog.contract_comparison(spark, base).collect()
    assert changed and all(r.old_reason == verdicts[r.topic, r.partition, r.offset] != r.new_reason for r in changed)
    with pytest.raises(ValueError):
        catalog.contract_comparison(spark, base, 101, -1)


def test_dead_letters_that_newer_contracts_accept(spark):
    base = table_dir("sf0.001")
    got = catalog.dead_letter_replay(spark, base).select("schema_id", "topic", "partition", "offset", "reason").collect()
    registered = {r["schema_id"]: r["registered_at"] for r in spark.read.parquet(f"{base}/schema_docs.parquet").collect()}
    usable = [r["schema_id"] for r in catalog.contract_load(spark, base).where("usable").collect()]
    expected = []
    for newer in usable:
        if registered[newer] > registered[101]:
            changed = catalog.contract_comparison(spark, base, 101, newer).where("old_reason is not null and new_reason is null")
            expected += [(newer, r["topic"], r["partition"], r["offset"], r["old_reason"]) for r in changed.collect()]
    assert expected and sorted(map(tuple, got)) == sorted(expected)
    assert not {r["reason"] for r in got} & {"malformed", "not_object"}

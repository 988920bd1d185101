"""Templates, stored summaries and the live feed against direct counting, over whole tables."""

import collections
import datetime
import itertools
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rules_model as model
from conftest import table_dir
from eventsieve.operators.summaries import hourly_reach, shared_reach
from eventsieve.operators.templates import message_templates
from eventsieve.plans import catalog
from eventsieve.session import prepare_session, state_root
from eventsieve.sources.topic import read_topic_stream
from eventsieve.streaming.distinct import read_distinct, start_distinct_stream
from eventsieve.streaming.job import StreamPaths

NO_TIME = datetime.datetime(1969, 12, 31, 23, 59, 59, 999000)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return table_dir(request.param)


@pytest.fixture(scope="module")
def records(base):
    """Each record once, by its place; times in UTC."""
    rows = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): r | {"timestamp": r["timestamp"].replace(tzinfo=None)} for r in rows}


@pytest.fixture(scope="module")
def events(records, jvm_fold):
    """Place, producer, time, folded code and typed event of each valid record."""
    found = []
    for place, r in records.items():
        text = model.decode(r["value"])
        if model.reason_of(text) is None:
            event = model.event_of(text)
            found.append((place, model.decode(r["key"]), r["timestamp"], model.fold_with(jvm_fold, event["errorCode"]), event))
    return found


def test_message_templates(spark, base, events):
    lines = [(e["description"].split("\n")[0], code) for place, _, _, code, e in events if place[0] == "err-events"]
    words = [re.findall("[^ \t]+", line) for line, _ in lines]
    seen = collections.Counter((len(w), i, word) for w in words for i, word in enumerate(w))
    groups = collections.defaultdict(list)
    for line, w in zip(lines, words):
        fixed = [x if seen[len(w), i, x] >= max(10, len(lines) / 2000) else "*" for i, x in enumerate(w)]
        groups[" ".join(fixed)].append(line)
    expected = {(t, len(g), len({line for line, _ in g}), len({code for _, code in g})) for t, g in groups.items()}
    got = catalog.message_templates(spark, base).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_planted_templates(spark):
    """Made-up messages of two kinds, one of them with a name that varies."""
    state_root(spark)
    names = ["ann", "bo", "cy", "di", "eve"]
    rows = [(f"user {names[i % 5]}{i} logged\tin\nsecond line {i}", "a") for i in range(40)] + [("disk  full", "b")] * 30 + [("", "c"), (" \t", "c")]
    got = {tuple(r) for r in message_templates(spark.createDataFrame(rows, "description string, errorCode string")).collect()}
    assert got == {("user * logged in", 40, 40, 1), ("disk full", 30, 1, 1), ("", 2, 2, 1)}


def test_producer_reach(spark, base, events):
    reach = collections.defaultdict(set)
    for place, producer, time, code, _ in events:
        if place[0] == "err-events" and producer is not None and time != NO_TIME:
            reach[time.date(), code].add(producer)
            reach[None, code].add(producer)
    got = {tuple(r)[:3]: r["producers"] for r in catalog.producer_reach(spark, base).collect()}
    for (day, a), (other_day, b) in itertools.product(reach, reach):
        if day == other_day and a <= b:
            shared, either = (len(f(reach[day, a], reach[day, b])) for f in (set.intersection, set.union))
            assert abs(got.pop((day, a, b), 0) - shared) <= math.ceil(0.05 * either)
    assert not got


def test_reach_of_many_producers(spark):
    """40,000 made-up producers, of whom a quarter send both codes, in any order of merging."""
    prepare_session(spark)
    rows = spark.range(50_000).selectExpr("cast(id % 40000 AS string) producer_key", "timestamp_seconds(id * 60) record_time", "if(id < 25000, 'a', 'b') errorCode")
    answers = []
    for order in (F.col("hour"), F.hash("hour")):
        summaries = hourly_reach(rows).repartition(7, order)
        answers.append({tuple(r)[1:3]: r["producers"] for r in shared_reach(summaries, F.lit(0)).collect()})
    assert answers[0] == answers[1]
    exact = {("a", "a"): 25_000, ("b", "b"): 25_000, ("a", "b"): 10_000}
    assert answers[0].keys() == exact.keys() and all(abs(answers[0][k] - n) <= 0.05 * 40_000 for k, n in exact.items())


def test_delay_quantiles(spark, base, records):
    partitions, delays = collections.defaultdict(list), collections.defaultdict(list)
    for (topic, partition, offset), r in records.items():
        if r["timestamp"] != NO_TIME:
            partitions[topic, partition].append((offset, r["timestamp"]))
    for place, rows in partitions.items():
        newest = datetime.datetime.min
        for _, time in sorted(rows):
            newest = max(newest, time)
            for day in (newest.date(), None):
                delays[(*place, day)].append((newest - time).total_seconds())
    rows = catalog.delay_quantiles(spark, base).collect()
    assert {tuple(r)[:4] for r in rows} == {(*k, len(d)) for k, d in delays.items()} and len(rows) == len(delays)
    for r in rows:
        group = delays[tuple(r)[:3]]
        for q, found in ((0.5, r["p50"]), (0.99, r["p99"])):
            assert found in group
            assert sum(d < found for d in group) / len(group) <= q + 0.002
            assert sum(d <= found for d in group) / len(group) >= q - 0.002


def _passed(df):
    return sorted(tuple(r) for r in df.selectExpr("topic", "partition", "offset", "errorCode", "timestamp", "description", "moreInfo", "unix_micros(record_time)").collect())


def _expected(events):
    micros = lambda t: (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
    return sorted((*place, *(e[n] for n in model.NAMES), micros(time)) for place, _, time, _, e in events)


def test_live_distinct_events(spark, base, events):
    assert _passed(catalog.live_distinct_events(spark, base)) == _expected(events)


def test_the_feed_passes_overlapping_dumps_once(spark, base, events, tmp_path):
    """Three dumps that overlap, the newest records first, with a restart and a lost commit between them."""
    table = pq.read_table(f"{base}/topic_records.parquet")
    landing, paths = tmp_path / "landing", StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sinks"))
    landing.mkdir()
    third = table.num_rows // 3
    source = lambda: read_topic_stream(spark, str(landing), max_files_per_trigger=1)
    pq.write_table(table.slice(third), landing / "a.parquet")
    start_distinct_stream(source(), paths).awaitTermination()
    newest = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for lost in (newest, newest.with_name(f".{newest.name}.crc")):
        lost.unlink(missing_ok=True)
    pq.write_table(table.slice(0, 2 * third), landing / "b.parquet")
    pq.write_table(table, landing / "c.parquet")
    start_distinct_stream(source(), paths).awaitTermination()
    assert _passed(read_distinct(spark, paths)) == _expected(events)

"""Hot keys and hot partitions: results stay exact and plans pre-aggregate."""

import collections
import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

import rules_model as model
from eventsieve.functions.contract import load_contract
from eventsieve.operators.monitoring import late_records
from eventsieve.operators.offsets import partition_offsets
from eventsieve.operators.reports import dead_letters_by_producer, window_match_counts
from eventsieve.operators.route import assign_tumbling_window, filter_by_code
from eventsieve.plans.job import classified_messages
from eventsieve.session import prepare_session
from eventsieve.sources.topic import RECORD_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    """A made-up topic: one producer key and one partition each hold a
    third of the records; some records are late, repeated or broken."""
    rng = random.Random(17)
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    rows = []
    offsets = collections.Counter()
    for i in range(3000):
        hot = i % 3 == 0
        partition = 0 if hot else rng.randint(1, 5)
        key = b"hot-producer" if i % 3 == 1 else (None if i % 17 == 0 else f"p-{rng.randint(0, 40)}".encode())
        code = rng.choice(["E503", "e503", "E500", "APP-1"])
        when = start + datetime.timedelta(seconds=i * 7 - (3600 if i % 50 == 0 else 0))
        body = f'{{"errorCode":"{code}","timestamp":{i},"description":"d{i}","moreInfo":"m"}}'
        if i % 11 == 0:
            body = body[:-3]
        offset = 1000 + offsets[partition]
        offsets[partition] += 1
        rows.append((key, body.encode(), "err-events", partition, offset, when, 0))
        if i % 97 == 0:
            rows.append(rows[-1])
    prepare_session(spark)
    return rows, spark.createDataFrame(rows, RECORD_SCHEMA)


def test_reports_are_exact_under_skew(spark, skewed):
    rows, df = skewed
    contract = load_contract(spark)
    classified = classified_messages(df, contract, keep_key=True)

    got = {(r["producer_key"], r["reason"]): r["records"] for r in dead_letters_by_producer(classified).collect()}
    expected = collections.Counter(
        (model.decode(k), model.reason_of(model.decode(v)))
        for k, v, *_ in rows
        if model.reason_of(model.decode(v))
    )
    assert got == dict(expected)

    valid = classified.where(F.col("reason").isNull()).select(
        "key", "record_time", F.col("event.errorCode").alias("errorCode")
    )
    windows = window_match_counts(assign_tumbling_window(filter_by_code(valid, "e503"), 120))
    got_windows = {r["s"]: (r["events"], r["producers"]) for r in windows.select(
        F.unix_micros("window_start").alias("s"), "events", "producers").collect()}
    events, producers = collections.Counter(), collections.defaultdict(set)
    for k, v, _, _, _, when, _ in rows:
        text = model.decode(v)
        if model.reason_of(text) is None and model.event_of(text)["errorCode"].lower() == "e503":
            micros = int(when.timestamp() * 1_000_000)
            s = micros - micros % 120_000_000
            events[s] += 1
            if k is not None:
                producers[s].add(model.decode(k))
    assert got_windows == {s: (n, len(producers[s])) for s, n in events.items()}

    offsets = {r["partition"]: (r["first_offset"], r["next_offset"], r["records"]) for r in partition_offsets(df).collect()}
    by_partition = collections.defaultdict(set)
    for _, _, _, p, o, _, _ in rows:
        by_partition[p].add(o)
    assert offsets == {p: (min(s), max(s) + 1, len(s)) for p, s in by_partition.items()}

    late = {(r["partition"], r["offset"]) for r in late_records(df, block_offsets=64).collect()}
    expected_late = set()
    newest = {}
    for _, _, _, p, o, when, _ in sorted(set(rows), key=lambda r: (r[3], r[4])):
        if p in newest and (newest[p] - when).total_seconds() > 60:
            expected_late.add((p, o))
        newest[p] = max(newest.get(p, when), when)
    assert late == expected_late


def test_report_plans_pre_aggregate_before_shuffling(spark, skewed):
    _, df = skewed
    contract = load_contract(spark)
    classified = classified_messages(df, contract, keep_key=True)
    for report in (dead_letters_by_producer(classified), partition_offsets(df)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange hashpartitioning")
        assert first_exchange > 0
        assert "partial_" in plan[first_exchange:]
    plan = late_records(df, block_offsets=64)._jdf.queryExecution().executedPlan().toString()
    assert "_block" in plan and "hashpartitioning(topic" in plan
    assert _whole_partitions_grouped_at_most_once(plan)


def _whole_partitions_grouped_at_most_once(plan: str) -> bool:
    """No exchange groups rows by (topic, partition) alone except the one
    over the per-block maxima, which have one row per block."""
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    whole_partition = [k for k in keys if "_block" not in k and "offset" not in k]
    return len(whole_partition) <= 1

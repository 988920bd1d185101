"""The archive and the on-call reports against plain Python, over whole tables."""

import collections
import datetime
import re

import pyarrow.parquet as pq
import pytest

import rules_model as model
from conftest import table_dir
from eventsieve.functions.contract import load_contract
from eventsieve.operators.triage import error_incidents
from eventsieve.plans import catalog
from eventsieve.plans.archive import load_archive, read_archive
from eventsieve.session import fresh_folder

GAP = datetime.timedelta(seconds=120)
NO_TIME = datetime.datetime(1969, 12, 31, 23, 59, 59, 999000)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return table_dir(request.param)


@pytest.fixture(scope="module")
def records(base):
    """Each record once, by its place."""
    rows = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


@pytest.fixture(scope="module")
def events(records, jvm_fold):
    """(topic, producer, folded code, description, record time) of each valid event."""
    found = []
    for r in records.values():
        text = model.decode(r["value"])
        if model.reason_of(text) is None:
            event = model.event_of(text)
            code = model.fold_with(jvm_fold, event["errorCode"])
            found.append((r["topic"], model.decode(r["key"]), code, event["description"], r["timestamp"].replace(tzinfo=None)))
    return found


def _utc(spark, df):
    """Rows with their timestamps as microseconds, free of the test machine's time zone."""
    times = [f"unix_micros({c}) AS {c}" if t == "timestamp" else c for c, t in df.dtypes]
    return [tuple(r) for r in df.selectExpr(*times).collect()]


def _micros(time):
    return None if time is None else (time - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)


def test_error_groups(spark, base, events):
    groups = collections.defaultdict(list)
    for topic, producer, code, description, time in events:
        if topic == "err-events":
            groups[code, re.sub("[0-9]+", "#", description.split("\n")[0])].append((producer, time))
    expected = set()
    for key, members in groups.items():
        times = [t for _, t in members if t != NO_TIME]
        producers = {p for p, _ in members if p is not None}
        expected.add((*key, len(members), len(producers), _micros(min(times, default=None)), _micros(max(times, default=None))))
    got = _utc(spark, catalog.error_groups(spark, base))
    assert len(got) == len(expected) and set(got) == expected


def test_error_incidents(spark, base, events):
    groups = collections.defaultdict(list)
    for topic, producer, code, _, time in events:
        if topic == "err-events" and time != NO_TIME:
            groups[producer, code].append(time)
    expected = set()
    for key, times in groups.items():
        times.sort()
        runs = [[times[0]]]
        for time in times[1:]:
            if time - runs[-1][-1] < GAP:
                runs[-1].append(time)
            else:
                runs.append([time])
        expected |= {(*key, _micros(run[0]), _micros(run[-1]), len(run)) for run in runs}
    got = _utc(spark, catalog.error_incidents(spark, base))
    assert len(got) == len(expected) and set(got) == expected


def test_a_pause_as_long_as_the_gap_starts_a_new_incident(spark):
    # Made-up times, in microseconds, on both sides of the gap and of a window's edge.
    times = [0, 119_999_999, 239_999_998, 359_999_998, 359_999_998]
    rows = spark.createDataFrame([("p", "E1", t) for t in times], "producer_key string, errorCode string, t long")
    found = error_incidents(rows.selectExpr("*", "timestamp_micros(t) AS record_time"))
    assert sorted(_utc(spark, found)) == [("p", "e1", 0, 239_999_998, 3), ("p", "e1", 359_999_998, 359_999_998, 2)]


def test_unclaimed_events(spark, base, events, jvm_fold):
    launches = [r for r in catalog.launch_options_check(spark, base).collect() if r["accepted"]]
    claimed = {(r["input_topic"], model.fold_with(jvm_fold, r["error_code"])) for r in launches}
    groups = collections.defaultdict(list)
    for topic, producer, code, _, _ in events:
        if (topic, code) not in claimed:
            groups[topic, code].append(producer)
    expected = {(*key, len(found), len(set(found) - {None})) for key, found in groups.items()}
    got = [tuple(r) for r in catalog.unclaimed_events(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_event_archive(spark, base, records):
    expected = set()
    for place, r in records.items():
        if place[0] != "err-events":
            continue
        text, time = model.decode(r["value"]), r["timestamp"].replace(tzinfo=None)
        reason = model.reason_of(text)
        event = (None,) * 4 if reason else tuple(model.event_of(text)[name] for name in model.NAMES)
        expected.add((*place, time.date(), _micros(time), model.decode(r["key"]), *event, reason, text if reason else None))
    got = _utc(spark, catalog.event_archive(spark, base))
    assert len(got) == len(expected) and set(got) == expected


def test_loading_in_overlapping_pieces_changes_nothing(spark, base):
    records, contract = catalog.read_topic(spark, base), load_contract(spark)
    folder = fresh_folder(spark, "pieces")
    for piece in ("offset % 3 = 1", "offset % 3 != 0", "true", "true"):
        load_archive(records.where(piece), contract, folder)
    pieces, whole = read_archive(spark, folder).drop("store"), catalog.event_archive(spark, base)
    assert pieces.count() == whole.count()
    assert pieces.exceptAll(whole).count() == 0

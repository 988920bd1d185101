"""Recoveries, cascades and shifts against direct search in plain Python, over whole tables."""

import collections
import datetime
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

import rules_model as model
from conftest import table_dir
from eventsieve.operators import outages
from eventsieve.operators.outages import code_cascades, reject_rate_shifts, shifts
from eventsieve.plans import catalog

EPOCH = datetime.datetime(1970, 1, 1)


def micros(time):
    """Since the epoch; None if the producer sent no time."""
    found = (time.replace(tzinfo=None) - EPOCH) // datetime.timedelta(microseconds=1)
    return None if found == -1000 else found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return table_dir(request.param)


@pytest.fixture(scope="module")
def messages(base, jvm_fold):
    """Place, producer, reason, time and folded code of each record of the topic, once."""
    found = {}
    for r in pq.read_table(f"{base}/topic_records.parquet").to_pylist():
        if r["topic"] == "err-events":
            text = model.decode(r["value"])
            reason = model.reason_of(text)
            code = None if reason else model.fold_with(jvm_fold, model.event_of(text)["errorCode"])
            found[r["topic"], r["partition"], r["offset"]] = (model.decode(r["key"]), reason, micros(r["timestamp"]), code)
    return found


def test_recovered_dead_letters(spark, base, messages):
    valid = collections.defaultdict(list)
    for producer, reason, at, _ in messages.values():
        if reason is None and producer is not None and at is not None:
            valid[producer].append(at)
    expected = {}
    for place, (producer, reason, at, _) in messages.items():
        if reason is not None:
            later = [v for v in valid[producer] if at < v <= at + 600_000_000] if producer is not None and at is not None else []
            expected[place] = (producer, reason, min(later, default=None))
    rows = catalog.recovered_dead_letters(spark, base).selectExpr("topic", "partition", "offset", "producer_key", "reason", "unix_micros(recovered_at)").collect()
    assert len(rows) == len(expected) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected
    assert any(r[2] for r in expected.values())


def cascades_of(events):
    """All pairs, one by one."""
    pairs, possible = collections.Counter(), collections.Counter()
    for p, a, t in events:
        for q, b, u in events:
            if p != q:
                possible[a, b] += 1
                pairs[a, b] += 0 < u - t <= 60_000_000
    chance = sum(pairs.values()) / max(1, sum(possible.values()))
    return {k: (n, possible[k], pytest.approx(n / possible[k] / chance)) for k, n in pairs.items() if n}


def test_code_cascades(spark, base, messages):
    events = [(p, code, at) for p, reason, at, code in messages.values() if reason is None and p is not None and at is not None]
    if len(events) > 2000:  # all pairs of the larger table take too long in plain Python
        at = np.array(sorted(at for _, _, at in events))
        by_producer = collections.defaultdict(list)
        for p, _, t in events:
            by_producer[p].append(t)
        count = lambda t: int((np.searchsorted(t, t) - np.searchsorted(t, t - 60_000_000)).sum())
        rows = catalog.code_cascades(spark, base).collect()
        assert sum(r["pairs"] for r in rows) == count(at) - sum(count(np.array(sorted(t))) for t in by_producer.values())
        return
    got = {(r[0], r[1]): tuple(r)[2:] for r in catalog.code_cascades(spark, base).collect()}
    assert got == cascades_of(events)


def test_cascades_at_the_edges_of_seconds_and_minutes(spark):
    """Made-up events exactly a second, a minute and a microsecond apart, many in one second."""
    rng = np.random.default_rng(5)
    near = [0, 1, 999_999, 1_000_000, 59_999_999, 60_000_000, 60_000_001, 61_000_000, 119_999_999, 120_000_000]
    times = [*near, *near, *(-t for t in near), *rng.integers(30_000_000, 31_000_000, 60).tolist(), *rng.integers(-90_000_000, 200_000_000, 120).tolist()]
    events = [(f"p{rng.integers(4)}", f"c{rng.integers(3)}", t) for t in times if t != -1000]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = spark.createDataFrame(events, "producer_key string, errorCode string, at long").selectExpr("*", "timestamp_micros(at) record_time")
        got = {(r[0], r[1]): tuple(r)[2:] for r in code_cascades(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {tuple(c.upper().lower() for c in k): v for k, v in cascades_of(events).items()}


def split(rows):
    """``rows``: (hour, records, rejected). All shifts, by trying each cut anew."""
    term = lambda x, n: x * math.log(x / n) if x else 0
    fit = lambda part: (lambda n, x: term(x, n) + term(n - x, n))(sum(r[1] for r in part), sum(r[2] for r in part))
    share = lambda part: sum(r[2] for r in part) / sum(r[1] for r in part)
    cuts = [(2 * (fit(rows[:i]) + fit(rows[i:]) - fit(rows)), -i) for i in range(1, len(rows))]
    score, i = max(cuts, default=(0, 0))
    if score < 12:
        return []
    return [*split(rows[:-i]), (rows[-i][0], share(rows[:-i]), share(rows[-i:]), score), *split(rows[-i:])]


def test_reject_rate_shifts(spark, base, messages):
    hours = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, 0]))
    for producer, reason, at, _ in messages.values():
        if at is not None:
            hours[producer][at // 3_600_000_000][0] += 1
            hours[producer][at // 3_600_000_000][1] += reason is not None
    expected = {(p, h * 3600): pytest.approx(rest) for p, counts in hours.items() for h, *rest in split([(h, *c) for h, c in sorted(counts.items())])}
    rows = catalog.reject_rate_shifts(spark, base).selectExpr("producer_key", "unix_seconds(changed_at)", "share_before", "share_after", "score").collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in rows} == expected


def test_planted_shifts_are_found(spark):
    """A made-up producer whose share of rejects rises from 5% to 40% for a day."""
    rows = [("p", h, i < (40 if 50 <= h < 74 else 5)) for h in range(168) for i in range(100)]
    df = spark.createDataFrame(rows, "producer_key string, hour long, bad boolean")
    df = df.selectExpr("producer_key", "timestamp_seconds(hour * 3600) record_time", "if(bad, 'type', null) reason")
    found = reject_rate_shifts(df).selectExpr("unix_seconds(changed_at) / 3600 h", "share_after").orderBy("h").collect()
    assert [r["h"] for r in found] == [50, 74]


def test_false_alarms():
    """A week of hours at one rate: how often a shift is found where none is."""
    rng = np.random.default_rng(1)
    alarms = sum(bool([*shifts(np.arange(168), np.full(168, 50), rng.binomial(50, 0.1, 168), 12.0)]) for _ in range(2000))
    assert alarms / 2000 < 0.04, alarms


def test_cascades_place_an_event_in_two_minutes_only(spark, monkeypatch):
    placed, followers = [], outages.followers
    monkeypatch.setattr(outages, "followers", lambda places: placed.append(places.count()) or followers(places))
    at = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)
    events = [(f"p{i % 3}", at + datetime.timedelta(seconds=20 * i), f"E{i % 2}") for i in range(30)]
    got = code_cascades(spark.createDataFrame(events, "producer_key string, record_time timestamp, errorCode string")).collect()
    # each event is followed by others 20 and 40 seconds later; the one after a minute is its producer's own
    assert {(r.code, r.next_code): r.pairs for r in got} == {("e0", "e1"): 15, ("e1", "e0"): 14, ("e0", "e0"): 14, ("e1", "e1"): 14}
    assert placed == [4 * 30]  # once among all events and once among the producer's own

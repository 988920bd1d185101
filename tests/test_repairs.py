"""Repaired dead letters, drafted contracts and repeated deliveries, against plain Python."""

import collections
import datetime
import fractions
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import rules_model as model
from conftest import table_dir
from eventsieve.functions.contract import analyse_documents, load_contract
from eventsieve.operators.drafts import contract_drafts
from eventsieve.operators.repair import repaired_dead_letters
from eventsieve.operators.replays import replayed_stretches
from eventsieve.operators.validate import classify
from eventsieve.plans import catalog
from eventsieve.session import prepare_session

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
KEYS = ["topic", "partition", "offset"]


class Number(str):
    """A JSON number as it was written."""


def whole(text):
    if not NUMBER.fullmatch(text):
        return None
    mantissa, exponent = re.fullmatch(r"([^eE]*)(?:[eE](.*))?", text).groups()
    if not re.search("[1-9]", mantissa):
        return 0
    if abs(int(exponent or 0)) > 1000:
        return None
    number = fractions.Fraction(text)
    return int(number) if number.denominator == 1 and model.LONG_MIN <= number <= model.LONG_MAX else None


def repaired(text):
    """The repaired event as JSON, or None for messages that are valid or stay dead."""
    if model.reason_of(text) in (None, "malformed", "not_object"):
        return None
    doc, event = json.loads(text, parse_int=Number, parse_float=Number), {}
    ascii_lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    for name, kind in model.MEMBERS:
        alike = [n for n in doc if ascii_lower(n) == ascii_lower(name)]
        value = doc[name] if name in doc else doc[alike[0]] if len(alike) == 1 else None
        event[name] = None if not isinstance(value, str) else whole(value) if kind == "integer" else value
    return None if None in event.values() else model.serialize(event)


def message(time="1", code='"E1"', text='"x"', **renamed):
    names = {n: renamed.get(n, n) for n in model.NAMES}
    return '{"%s":%s,"%s":%s,"%s":%s,"%s":""}' % (names["errorCode"], code, names["timestamp"], time, names["description"], text, names["moreInfo"])


MESSAGES = [None, "", "[]", "{}", message(), message(errorCode="errorcode"), message(errorCode="ERRORCODE", description="Description"), message(errorCode="ſ"),
            message(description="deſcription"), message(code="null"), message(code="1.50"), message(code="1e3", text="-0.0"), message(code="true"), message(code="{}"),
            message(code="12345678901234567890123"), message()[:-1] + ',"errorcode":1}', message(errorCode="errorcode")[:-1] + ',"ERRORCODE":"b"}',
            message(errorCode="errorcode")[:-1] + ',"errorcode":"last"}', message(code="1")[:-1] + ',"errorCode":2.50}', message(code="-1.50E+3", text='"\\\\"')[:-1] + ',"more":{"a":[-1,"2"]}}', message(code="7", text='"' + "\\\\n 5 \\\"" * 20000 + '"'), message(code='"a\\"\\u0001é"')[:-1] + ',"more":[1]}'] + [
    message(time=t) for number in ["1.5e3", "1.0", "-0", "0e999999999999999999999", "1e-1", "1500e-2", "1501e-2", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
                                   "-9223372036854775809", "10000000000000000000e-1", "1e18", "1e19", "1e99999999999999999999", "0.000001e6", "123.4560e3", "12345678901234567890.0e-1"]
    for t in (number, f'"{number}"')] + [message(time=f'"{t}"') for t in ["", " 1", "1 ", "1\\n", "01", "+1", "1.", ".5", "0x1", "NaN", "١"]]


def test_repairs_of_made_up_messages(spark):
    contract = load_contract(prepare_session(spark))
    rows = spark.createDataFrame(list(enumerate(MESSAGES)), "n int, value string")
    found = {r.n: r.value for r in repaired_dead_letters(classify(rows, contract), contract).collect()}
    assert found == {n: repaired(m) for n, m in enumerate(MESSAGES) if repaired(m)}
    assert len(found) > 20
    again = classify(spark.createDataFrame([(v,) for v in found.values()], "value string"), contract)
    assert again.where("reason IS NOT NULL").count() == 0


def records(folder):
    """Each record once: its place, producer and text."""
    rows = pq.read_table(f"{table_dir(folder)}/topic_records.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): (model.decode(r["key"]), model.decode(r["value"])) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_repairs_of_a_topic(spark, folder):
    expected = {k: (model.reason_of(v), repaired(v)) for k, (_, v) in records(folder).items() if k[0] == "err-events" and repaired(v)}
    found = catalog.dead_letter_repair(spark, table_dir(folder)).collect()
    assert {tuple(r[k] for k in KEYS): (r.reason, r.value) for r in found} == expected and len(found) == len(expected) > 0


def shape(text):
    ok, doc = model.parse_strict(text)
    if not ok or not isinstance(doc, dict):
        return None
    types = {str: "string", model.IntToken: "integer", model.FloatToken: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return "{" + ",".join(f"{model.json_string(n)}:{model.json_string(types[type(doc[n])])}" for n in sorted(doc)) + "}"


def test_drafted_contracts(spark):
    counts, producers = collections.Counter(), collections.defaultdict(set)
    for (topic, _, _), (key, value) in records("sf0.01").items():
        if shape(value):
            counts[topic, shape(value)] += 1
            producers[topic, shape(value)] |= {key} - {None}
    drafts = catalog.contract_drafts(spark, table_dir("sf0.01")).collect()
    assert {(r.topic, r.members): (r.messages, r.producers) for r in drafts} == {k: (n, len(producers[k])) for k, n in counts.items()}
    for r in drafts:
        members = json.loads(r.members)
        assert (r.document is None) == bool({"null", "object", "array"} & set(members.values()))
        if r.document:
            document = json.loads(r.document)
            assert {n: p["type"] for n, p in document["properties"].items()} == members and document["required"] == sorted(members)


def test_messages_fit_their_own_draft(spark):
    texts = ["{}", '{"b":1,"a":1.0}', '{"":1e3,"a\\"`\\n":true}', '{"x":99999999999999999999}', '{"x":null}', '{"x":[]}', '{"x":{}}', '{"x":1,"x":"s"}', "[1]", None]
    rows = prepare_session(spark).createDataFrame([("t", 0, n, None, v) for n, v in enumerate(texts)], "topic string, partition int, offset long, key string, value string")
    drafts = contract_drafts(rows)
    assert {r.members for r in drafts.collect()} == {shape(t) for t in texts} - {None}
    loaded = analyse_documents(drafts.where("document IS NOT NULL")).collect()
    assert len(loaded) == 5 and all(r.usable for r in loaded)
    for r in loaded:
        declared = json.loads(r.document)
        own = spark.createDataFrame([(t,) for t in texts if shape(t) == r.members], "value string")
        contract = load_contract(spark, r.document)
        assert contract.names == tuple(declared["properties"])
        assert {x.reason for x in classify(own, contract).collect()} <= {None, "overflow"}


def reads(commits, offsets):
    """How often each offset is read by a run with these commits, in their order."""
    places = [min(offsets), *(c["next_offset"] for c in sorted(commits, key=lambda c: (c["committed_at"], c["next_offset"]))), max(offsets) + 1]
    return {o: sum(a <= o < b for a, b in zip(places, places[1:])) for o in offsets}


@pytest.mark.parametrize("moves", [[5], [3, 9, 4], [12, 5, 9, 2, 7, 7, 3], [30, 2], [-5, 4], [6, 6, 1, 6, 1], [40, 50]])
def test_stretches_read_again(spark, moves):
    commits = [{"committed_at": i, "next_offset": o} for i, o in enumerate(moves)]
    rows = spark.createDataFrame([(1, "t", 0, c["next_offset"], c["committed_at"]) for c in commits], "run_id long, topic string, partition int, next_offset long, committed_at int")
    found = collections.Counter()
    for r in replayed_stretches(rows).dropDuplicates(["since"]).collect():
        for offset in range(max(r.since, 0), min(r.until, 20)):
            found[offset] += r.deliveries
    assert found == {o: n for o, n in reads(commits, range(20)).items() if n > 1}


def test_repeated_deliveries(spark, tmp_path):
    # real records and job starts, with made-up commits that go back
    base = str(tmp_path)
    for name in ("topic_records", "job_launches"):
        os.symlink(f"{table_dir('sf0.001')}/{name}.parquet", f"{base}/{name}.parquet")
    stored = pq.read_table(f"{table_dir('sf0.001')}/committed_offsets.parquet")
    offsets = collections.defaultdict(set)
    for topic, partition, offset in records("sf0.001"):
        offsets[topic, partition].add(offset)
    inputs = {r.run_id: r.input_topic for r in catalog.launch_options_check(spark, base).where("accepted").collect()}
    rows, late = stored.to_pylist(), max(stored["committed_at"].to_pylist())
    for i, (run, topic) in enumerate(inputs.items()):
        for (name, partition), some in offsets.items():
            for j, part in enumerate([4, 2, 3][: i % 4]):
                place = min(some) + (max(some) - min(some)) // part
                rows.append({"commit_id": -len(rows), "run_id": run, "topic": name, "partition": partition, "next_offset": place, "committed_at": late + datetime.timedelta(seconds=j)})
    pq.write_table(pa.Table.from_pylist(rows, stored.schema), f"{base}/committed_offsets.parquet")
    commits = collections.defaultdict(list)
    for c in rows:
        if inputs.get(c["run_id"]) == c["topic"] and offsets[c["topic"], c["partition"]]:
            commits[c["run_id"], c["topic"], c["partition"]].append(c)
    often = {(*k, o): n for k, some in commits.items() for o, n in reads(some, offsets[k[1:]]).items() if n > 1}
    published = {(r.run_id, r.topic, r.partition, r.offset): (r.sink, r.sink_topic, r.value) for r in catalog.multi_launch_routing(spark, base).collect()}
    found = catalog.repeated_deliveries(spark, base).collect()
    assert {(r.run_id, r.topic, r.partition, r.offset): (r.sink, r.sink_topic, r.value, r.deliveries) for r in found} == {k: (*v, often[k]) for k, v in published.items() if k in often}
    assert len(found) == len({(r.run_id, r.topic, r.partition, r.offset) for r in found}) > 0
    assert {r.deliveries for r in found} >= {2, 3}

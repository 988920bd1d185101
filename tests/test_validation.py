"""Contract validation: edge cases, generated messages and whole tables."""

import collections
import json
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rules_model as model
from conftest import table_dir
from eventsieve.functions.contract import load_contract
from eventsieve.operators.route import route_label
from eventsieve.operators.validate import classify, flag_malformed, violations
from eventsieve.plans import catalog
from eventsieve.session import prepare_session

# Hand-written payloads covering each rule; the wanted code is 'e5'.
EDGE_CASES = [
    ("match", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}', "output"),
    ("other_case", '{"errorCode":"E5","timestamp":1,"description":"d","moreInfo":"m"}', "output"),
    ("reordered", '{ "moreInfo":"m", "description":"d", "timestamp":1, "errorCode":"e5" }', "output"),
    ("empty_strings", '{"errorCode":"e5","timestamp":1,"description":"","moreInfo":""}', "output"),
    ("escapes", '{"errorCode":"e5","timestamp":1,"description":"é\\/\\n\\"","moreInfo":"m"}', "output"),
    ("negative_ts", '{"errorCode":"e5","timestamp":-1,"description":"d","moreInfo":"m"}', "output"),
    ("max_long", '{"errorCode":"e5","timestamp":9223372036854775807,"description":"d","moreInfo":"m"}', "output"),
    ("min_long", '{"errorCode":"e5","timestamp":-9223372036854775808,"description":"d","moreInfo":"m"}', "output"),
    ("duplicate_key", '{"errorCode":"x","timestamp":1,"description":"d","moreInfo":"m","errorCode":"e5"}', "output"),
    ("blank_around", ' \t\r\n{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}\n ', "output"),
    ("longer_code", '{"errorCode":"e50","timestamp":1,"description":"d","moreInfo":"m"}', "dropped"),
    ("padded_code", '{"errorCode":"e5 ","timestamp":1,"description":"d","moreInfo":"m"}', "dropped"),
    ("missing_field", '{"errorCode":"e5","timestamp":1,"description":"d"}', "dead:required"),
    ("key_case", '{"ErrorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}', "dead:required"),
    ("empty_object", "{}", "dead:required"),
    ("numeric_code", '{"errorCode":205,"timestamp":1,"description":"d","moreInfo":"m"}', "dead:type"),
    ("string_ts", '{"errorCode":"e5","timestamp":"1","description":"d","moreInfo":"m"}', "dead:type"),
    ("fraction_ts", '{"errorCode":"e5","timestamp":1.0,"description":"d","moreInfo":"m"}', "dead:type"),
    ("exponent_ts", '{"errorCode":"e5","timestamp":1e3,"description":"d","moreInfo":"m"}', "dead:type"),
    ("huge_fraction_ts", '{"errorCode":"e5","timestamp":92233720368547758080.5,"description":"d","moreInfo":"m"}', "dead:type"),
    ("null_field", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":null}', "dead:type"),
    ("object_field", '{"errorCode":"e5","timestamp":1,"description":{"a":1},"moreInfo":"m"}', "dead:type"),
    ("bool_ts", '{"errorCode":"e5","timestamp":true,"description":"d","moreInfo":"m"}', "dead:type"),
    ("array_root", '[{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}]', "dead:not_object"),
    ("scalar_root", "42", "dead:not_object"),
    ("string_root", '"E503"', "dead:not_object"),
    ("null_root", "null", "dead:not_object"),
    ("truncated", '{"errorCode":"e5","timestamp":1', "dead:malformed"),
    ("single_quotes", "{'errorCode':'e5','timestamp':1,'description':'d','moreInfo':'m'}", "dead:malformed"),
    ("trailing_comma", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m",}', "dead:malformed"),
    ("nan_ts", '{"errorCode":"e5","timestamp":NaN,"description":"d","moreInfo":"m"}', "dead:malformed"),
    ("infinity_ts", '{"errorCode":"e5","timestamp":Infinity,"description":"d","moreInfo":"m"}', "dead:malformed"),
    ("leading_zero", '{"errorCode":"e5","timestamp":01,"description":"d","moreInfo":"m"}', "dead:malformed"),
    ("raw_tab", '{"errorCode":"e5","timestamp":1,"description":"a\tb","moreInfo":"m"}', "dead:malformed"),
    ("comment", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}/**/', "dead:malformed"),
    ("trailing_text", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"} x', "dead:malformed"),
    ("trailing_bracket", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}]', "dead:malformed"),
    ("trailing_bracket_text", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"} ] x', "dead:malformed"),
    ("trailing_brace", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}}', "dead:malformed"),
    ("two_values", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"},{}', "dead:malformed"),
    ("form_feed", '\f{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}', "dead:malformed"),
    ("empty", "", "dead:malformed"),
    ("blank", "  \n", "dead:malformed"),
    ("tombstone", None, "dead:malformed"),
    ("extra_field", '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m","host":"h"}', "dead:unknown_field"),
    ("overflow_ts", '{"errorCode":"e5","timestamp":9223372036854775808,"description":"d","moreInfo":"m"}', "dead:overflow"),
    ("underflow_ts", '{"errorCode":"e5","timestamp":-9223372036854775809,"description":"d","moreInfo":"m"}', "dead:overflow"),
    ("giant_ts", '{"errorCode":"e5","timestamp":' + "9" * 60 + ',"description":"d","moreInfo":"m"}', "dead:overflow"),
    ("case_twin_overflow", '{"errorCode":"e5","timestamp":92233720368547758080,"Timestamp":1.5,"description":"d","moreInfo":"m"}', "dead:unknown_field"),
    ("case_twin_code", '{"errorCode":"x","ErrorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}', "dead:unknown_field"),
]


@pytest.fixture(scope="module")
def contract(spark):
    prepare_session(spark)
    return load_contract(spark)


def _classified(spark, contract, texts, allow_unknown=False):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    return classify(df, contract, allow_unknown=allow_unknown)


def test_edge_cases_route_as_expected(spark, contract):
    texts = [t for _, t, _ in EDGE_CASES]
    out = _classified(spark, contract, texts).select("id", route_label("e5").alias("route")).collect()
    got = {r["id"]: r["route"] for r in out}
    for i, (name, _, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, name


def test_edge_cases_agree_with_python_model(spark, contract):
    texts = [t for _, t, _ in EDGE_CASES]
    out = _classified(spark, contract, texts).select("id", "reason").collect()
    for r in out:
        assert r["reason"] == model.reason_of(texts[r["id"]]), EDGE_CASES[r["id"]][0]


def test_equivalent_messages_serialize_identically(spark, contract):
    names = ["match", "reordered", "duplicate_key", "blank_around"]
    texts = [t for n, t, _ in EDGE_CASES if n in names]
    out = _classified(spark, contract, texts).select(F.to_json("event").alias("j")).collect()
    assert {r["j"] for r in out} == {'{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}'}


def test_open_contract_ignores_unknown_members_only(spark, contract):
    texts = [
        '{"errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m","host":"h"}',
        '{"errorCode":"e5","timestamp":9223372036854775808,"description":"d","moreInfo":"m","host":"h"}',
        '{"errorCode":"e5","timestamp":1,"description":"d","host":"h"}',
        '{"ErrorCode":"x","errorCode":"e5","timestamp":1,"description":"d","moreInfo":"m"}',
        '{"errorCode":"e5","timestamp":92233720368547758080,"Timestamp":1.5,"description":"d","moreInfo":"m"}',
    ]
    out = _classified(spark, contract, texts, allow_unknown=True).orderBy("id").collect()
    assert [r["reason"] for r in out] == [None, "overflow", "required", None, "overflow"]
    assert out[0]["event"].asDict() == {"errorCode": "e5", "timestamp": 1, "description": "d", "moreInfo": "m"}
    assert out[3]["event"].asDict() == {"errorCode": "e5", "timestamp": 1, "description": "d", "moreInfo": "m"}


def test_flag_malformed_matches_model(spark):
    texts = [t for _, t, _ in EDGE_CASES] + ["[1]]", "[1]", '"a]"', "-7.5", "1 2", "[]", "{}  ]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    for r in flag_malformed(df).collect():
        assert r["malformed"] == (not model.parse_strict(texts[r["id"]])[0]), texts[r["id"]]


def test_violation_report_lists_every_rule(spark, contract):
    texts = [t for _, t, _ in EDGE_CASES] + [
        '{"ErrorCode":"e5","timestamp":1.5,"description":"d","moreInfo":"m","x":1,"x":2}',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    rows = violations(df, contract).collect()
    got = collections.defaultdict(list)
    for r in rows:
        got[r["id"]].append((r["is_valid"], r["field"], r["rule"]))
    for i, text in enumerate(texts):
        expected = model.all_violations(text)
        if not expected:
            assert got[i] == [(True, None, None)]
        else:
            assert sorted(got[i], key=str) == sorted([(False, f, r) for f, r in expected], key=str)


# Building blocks for generated messages: fragments of well-formed and
# broken JSON, made up for the test.
_SCALARS = ['"e5"', '"E5"', "1", "-0", "1.0", "1e3", "9223372036854775808", "null", "true", '{"a":1}', "[]", '"\\u00e9"']
_KEYS = ["errorCode", "timestamp", "description", "moreInfo", "ErrorCode", "host"]


@st.composite
def messages(draw):
    members = draw(st.lists(st.tuples(st.sampled_from(_KEYS), st.sampled_from(_SCALARS)), max_size=7))
    body = ",".join(f'"{k}":{v}' for k, v in members)
    text = "{" + body + "}"
    noise = draw(st.sampled_from(["", " ", "]", "}", ",", " x", "\t", "\f", "[", ",{}"]))
    where = draw(st.sampled_from(["suffix", "prefix", "none"]))
    if where == "suffix":
        text = text + noise
    elif where == "prefix":
        text = noise + text
    return text


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=40))
def test_generated_messages_agree_with_model(spark, contract, texts):
    out = _classified(spark, contract, texts).select("id", "reason").collect()
    for r in out:
        assert r["reason"] == model.reason_of(texts[r["id"]]), texts[r["id"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic_agrees_with_model(spark, scale):
    base = table_dir(scale)
    got = collections.Counter(
        (r["partition"], r["offset"], r["reason"]) for r in catalog.validate_contract(spark, base).collect()
    )
    rows = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    expected = collections.Counter(
        (r["partition"], r["offset"], model.reason_of(model.decode(r["value"])))
        for r in rows
        if r["topic"] == "err-events"
    )
    assert got == expected


def test_contract_documents_are_checked(spark):
    rows = {r["schema_id"]: r for r in catalog.contract_load(spark, table_dir("sf0.01")).collect()}
    docs = {r["schema_id"]: r["document"] for r in pq.read_table(f"{table_dir('sf0.01')}/schema_docs.parquet").to_pylist()}
    for schema_id, text in docs.items():
        r = rows[schema_id]
        expected = _python_contract_reason(text)
        assert r["reason"] == expected[0], schema_id
        assert r["usable"] == (expected[0] is None)
        assert r["fields"] == expected[1]
        assert r["required"] == expected[2]


def _python_contract_reason(text):
    allowed = {"$schema", "title", "description", "type", "properties", "required"}
    types = {"string": "STRING", "integer": "BIGINT", "number": "DOUBLE", "boolean": "BOOLEAN"}
    if text is None or text.strip(" \t\n\r") == "":
        return "empty", None, None
    try:
        doc = json.loads(text, parse_constant=model._reject_constant)
    except ValueError:
        return "malformed", None, None
    if not isinstance(doc, dict):
        return "malformed", None, None
    props = doc.get("properties", {})
    required = doc.get("required", [])
    if (
        set(doc) - allowed
        or not isinstance(props, dict)
        or any(not isinstance(p, dict) or set(p) - allowed for p in props.values())
        or not isinstance(required, list)
        or any(not isinstance(r, str) for r in required)
    ):
        return "unsupported_keyword", None, None
    if doc.get("type") != "object":
        return "not_object", None, None
    if any(not isinstance(p.get("type"), str) or p.get("type") not in types for p in props.values()):
        return "unsupported_type", None, None
    fields = ", ".join(f"{n} {types[p['type']]}" for n, p in props.items())
    return None, fields, ", ".join(doc.get("required", []))


def test_contract_loader_refuses_unusable_documents(spark):
    from eventsieve.functions.contract import ContractError

    with pytest.raises(ContractError):
        load_contract(spark, '{"type":"object","properties":{"a":{"type":"string","minLength":1}}}')
    with pytest.raises(ContractError):
        load_contract(spark, "")
    c = load_contract(spark, '{"type":"object","properties":{"a":{"type":"boolean"},"b":{"type":"number"}},"required":["a"]}')
    assert c.members == (("a", "boolean"), ("b", "number")) and c.required == ("a",)


def test_other_contract_shapes_validate(spark):
    prepare_session(spark)
    c = load_contract(spark, '{"type":"object","properties":{"a":{"type":"boolean"},"b":{"type":"number"}},"required":["a"]}')
    texts = ['{"a":true}', '{"a":true,"b":1.5}', '{"a":1}', '{"b":2}', '{"a":false,"b":"x"}', '{"a":true,"c":1}']
    out = _classified(spark, c, texts).orderBy("id").collect()
    assert [r["reason"] for r in out] == [None, None, "type", "required", "type", "unknown_field"]


def test_random_bytes_never_fail_the_job(spark, contract):
    rng = random.Random(3)
    texts = ["".join(chr(rng.choice([0x7B, 0x7D, 0x22, 0x3A, 0x2C, 0x5B, 0x5D, 0x31, 0x20, 0x65, 0xE9])) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    out = _classified(spark, contract, texts).select("id", "reason").collect()
    for r in out:
        assert r["reason"] == model.reason_of(texts[r["id"]]), texts[r["id"]]


# Contract documents of unusual shapes, made up for the test.
ODD_DOCUMENTS = [
    '{"type":"object","properties":{"a":"string"}}',
    '{"type":"object","properties":{"a":{"type":["string","null"]}}}',
    '{"type":"object","properties":{"a":{"type":"string"},"a":{"type":"integer"}}}',
    '{"type":"object","properties":{"a":{"type":"object","properties":{}}}}',
    '{"type":"object","required":"a","properties":{"a":{"type":"string"}}}',
    '{"type":"array"}',
    '{"type":"object"}',
    '[{"type":"object"}]',
    '{"type":"object","properties":{"a":{"type":"string"}}} x',
    '{"type":"object","properties":{"a":{"type":"string","title":"A","description":"d"}},"title":"t"}',
    '  \n ',
    '{"type":"object","properties":{"a":{"type":"string"}},"required":["a","b"]}',
    '{"type":"object","properties":[]}',
    '{"properties":{"a":{"type":"string"}}}',
    '{"type":"object","properties":{"a":{"type":"string"}},"required":[]}',
    '{"type":"object","properties":{"a":{"type":"string"}},"required":[null]}',
    '{"type":"object","properties":{"a":{"type":"string"}},"required":["a",1]}',
    '{"type":"object","properties":{"b":{"type":"boolean"},"a":{"type":"number"},"b":{"type":"integer"}},"required":["b"]}',
    '{"type":"object","properties":{"a":{"type":"string","minLength":1},"a":{"type":"string"}}}',
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registered_documents_on_each_scale(spark, scale):
    rows = {r["schema_id"]: r for r in catalog.contract_load(spark, table_dir(scale)).collect()}
    docs = {r["schema_id"]: r["document"] for r in pq.read_table(f"{table_dir(scale)}/schema_docs.parquet").to_pylist()}
    assert set(rows) == set(docs)
    for schema_id, text in docs.items():
        expected = _python_contract_reason(text)
        assert (rows[schema_id]["reason"], rows[schema_id]["fields"], rows[schema_id]["required"]) == expected


def test_odd_documents_never_fail_the_check(spark):
    from eventsieve.functions.contract import analyse_documents

    df = spark.createDataFrame([(i, d) for i, d in enumerate(ODD_DOCUMENTS)], "schema_id int, document string")
    rows = {r["schema_id"]: r for r in analyse_documents(df).collect()}
    for i, text in enumerate(ODD_DOCUMENTS):
        got = (rows[i]["reason"], rows[i]["fields"], rows[i]["required"])
        expected = _python_contract_reason(text)
        assert got == expected, text


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=30))
def test_routing_conserves_messages_and_keeps_dead_letters_unchanged(spark, contract, texts):
    from eventsieve.operators.route import route_to_sinks

    classified = _classified(spark, contract, texts)
    routed = route_to_sinks(classified, contract, "e5", ["id"]).collect()
    dropped = classified.where(F.col("reason").isNull()).select("id").collect()
    routed_ids = [r["id"] for r in routed]
    assert len(set(routed_ids)) == len(routed_ids)
    matched = {r["id"] for r in routed if r["sink"] == "output"}
    dead = {r["id"] for r in routed if r["sink"] == "failure"}
    assert len(dead) + len({r["id"] for r in dropped}) == len(texts)
    assert matched <= {r["id"] for r in dropped}
    for r in routed:
        if r["sink"] == "failure":
            assert r["value"] == texts[r["id"]]

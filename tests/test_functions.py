"""Case folding, UTF-8 decoding, JSON output and windows."""

import datetime
import random

from pyspark.sql import functions as F

import rules_model as model
from eventsieve.functions.casefold import fold_table, fold_text, fold_unit, folded, matches_code
from eventsieve.operators.route import tumbling_window
from eventsieve.sources.topic import decode_records, is_bad_utf8


def test_fold_matches_the_jvm_on_every_bmp_character(jvm_fold):
    mismatches = [c for c, f in jvm_fold.items() if fold_unit(c) != f]
    assert mismatches == []


def test_fold_is_idempotent():
    src, dst = fold_table()
    assert all(fold_unit(d) == d for d in dst)


def test_translate_applies_the_whole_table(spark, jvm_fold):
    chars = [c for c in jvm_fold if c.isprintable()]
    text = "".join(chars)
    out = spark.createDataFrame([(text,)], "s string").select(folded(F.col("s")).alias("f")).first()["f"]
    assert out == "".join(jvm_fold[c] for c in chars)


def test_code_matching_examples(spark):
    rows = [
        ("E503", "e503", True),
        ("e503", "E503", True),
        ("E503 ", "e503", False),
        (" E503", "e503", False),
        ("E5030", "e503", False),
        ("ｅ503", "e503", False),
        ("İO-RETRY", "io-retry", True),
        ("ıo-retry", "io-retry", True),
        ("σφαλμα-ς", "ΣΦΑΛΜΑ-Σ", True),
        ("straße-9", "STRASSE-9", False),
        ("", "", True),
        ("", "e503", False),
        (None, "e503", None),
        ("😀a", "😀A", True),
        ("APP-007 ", "app-007 ", True),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "id int, code string")
    for i, (value, code, expected) in enumerate(rows):
        got = df.where(F.col("id") == i).select(matches_code(F.col("code"), code).alias("m")).first()["m"]
        assert got == expected, (value, code)


def test_code_matching_agrees_with_jvm_fold_on_random_pairs(spark, jvm_fold):
    rng = random.Random(5)
    alphabet = "eE5İıiIσςΣßsSkKK0 ｅǅǆǄ"
    pairs = [
        ("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 3))),
         "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 3))))
        for _ in range(400)
    ]
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(pairs)], "id int, a string")
    codes = {b for _, b in pairs}
    for code in codes:
        got = {r["id"]: r["m"] for r in df.select("id", matches_code(F.col("a"), code).alias("m")).collect()}
        for i, (a, b) in enumerate(pairs):
            if b != code:
                continue
            expected = len(a) == len(b) and model.fold_with(jvm_fold, a) == model.fold_with(jvm_fold, b)
            assert got[i] == expected, (a, b)
    assert fold_text("İO-RETRY") == fold_text("io-retry")


def test_decoding_replaces_each_ill_formed_subsequence(spark):
    rng = random.Random(11)
    pieces = [b"\xff", b"\xc0", b"\xe2\x82", b"\xe2\x82\xac", b"\xf0\x9f\x98", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80", b"A", b"\xc3\xa9"]
    blobs = [b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(500)]
    blobs += [b"A\xffB", None]
    rows = [(bytearray(b) if b is not None else None, bytearray(b"k") if i % 2 else None, "t", 0, i, datetime.datetime(2026, 3, 1), 0) for i, b in enumerate(blobs)]
    df = spark.createDataFrame(rows, "value binary, key binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    out = {r["offset"]: r for r in decode_records(df).select("offset", "value", "key").collect()}
    for i, b in enumerate(blobs):
        assert out[i]["value"] == model.decode(b)
    assert out[len(blobs) - 2]["value"] == "A�B"
    assert out[len(blobs) - 1]["value"] is None
    bad = {r["offset"]: r["bad"] for r in df.select("offset", is_bad_utf8(F.col("value")).alias("bad")).collect()}
    for i, b in enumerate(blobs):
        expected = False
        if b is not None:
            try:
                b.decode("utf-8")
            except UnicodeDecodeError:
                expected = True
        assert bad[i] == expected


def test_json_output_escapes_like_the_model(spark):
    texts = ["".join(chr(c) for c in range(0, 0x21)) + '"\\/é😀\u007f ', "plain", ""]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "errorCode string, timestamp bigint")
    df = df.withColumn("description", F.col("errorCode")).withColumn("moreInfo", F.lit("m"))
    got = [r[0] for r in df.select(F.to_json(F.struct("errorCode", "timestamp", "description", "moreInfo"))).collect()]
    expected = [model.serialize({"errorCode": t, "timestamp": i, "description": t, "moreInfo": "m"}) for i, t in enumerate(texts)]
    assert got == expected


def test_tumbling_windows_are_aligned_half_open_and_keep_nulls(spark):
    utc = datetime.timezone.utc
    times = [
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=utc),
        datetime.datetime(2026, 3, 1, 0, 2, 0, tzinfo=utc),
        datetime.datetime(2026, 3, 1, 0, 3, 59, 999999, tzinfo=utc),
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, t timestamp")
    start, end = tumbling_window(F.col("t"), 120)
    out = {
        r["id"]: (r["s"], r["e"])
        for r in df.select("id", F.unix_micros(start).alias("s"), F.unix_micros(end).alias("e")).collect()
    }
    minute = 60 * 1_000_000
    two_minutes = 2 * minute
    boundary = int(datetime.datetime(2026, 3, 1, 0, 2, tzinfo=utc).timestamp()) * 1_000_000
    assert out[0] == (-two_minutes, 0)
    assert out[1] == (boundary, boundary + two_minutes)
    assert out[2] == (boundary, boundary + two_minutes)
    assert out[3] == (None, None)

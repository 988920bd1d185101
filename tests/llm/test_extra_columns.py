"""Tables whose other columns carry the names that operators use inside."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventsieve.llm.mixing import mixed, mixed_copies
from eventsieve.llm.repeated_bytes import cut_repeated_bytes
from eventsieve.llm.repeated_words import cut_repeated_words
from eventsieve.llm.similar_lines import repeated_lines

NAMES = (
    "rounds cut_key cut_words _source plan copy size target taken source_size leaks found _cut cut key_id key_text digest "
    "n_words spans kept fingerprint component_id id no at range words stays"
).split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "ab"[i % 2]) for i in range(8)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", *(F.lit(f"my {n}").alias(n) for n in NAMES))


def kept_as_they_are(df, replaced=()):
    rows = df.select(*(f"`{n}`" for n in NAMES if n not in replaced)).distinct().collect()
    return [tuple(r) for r in rows] == [tuple(f"my {n}" for n in NAMES if n not in replaced)]


def test_operators_keep_other_columns(docs):
    assert kept_as_they_are(mixed(docs), ("size", "source_size", "target", "taken"))
    assert kept_as_they_are(mixed_copies(docs))
    assert kept_as_they_are(cut_repeated_bytes(docs), ("spans", "kept"))
    assert kept_as_they_are(cut_repeated_words(docs), ("n_words", "spans", "kept"))


def test_pipeline_stages_keep_other_columns(spark, docs, tmp_path):
    spark.createDataFrame([("q", "what is the answer to this made up question")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.clean_documents, corpus_pipeline.mixed_documents):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept_as_they_are(kept)


def test_lines_of_rows_without_an_id_stay(spark):
    rows = [(None, "only here\nagain and again"), (None, "another line\nonce more"), (3, "x y z\nagain and again")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["removed"] == [] for r in found) and len(found) == 3

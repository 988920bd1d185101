"""Lines, tokens, the classifier and the whole pipeline. All texts are made up for the
tests, but for those read from the tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventsieve.llm import similar_lines, token_store
from eventsieve.llm.boosting import fit
from eventsieve.llm.quality_model import document_scores, learn, score
from eventsieve.llm.token_store import Encoder, read_documents, write_tokens
from eventsieve.llm.wavelet import WaveletMatrix, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_similar_lines_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "BLOCK", 20)
    rng = random.Random(1)
    base = ["".join(rng.choice("abcdefgh é") for _ in range(200)).strip() for _ in range(6)]
    docs = []
    for i in range(80):
        lines = ["", " "]
        for _ in range(3):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice("XYZ")
            lines.append("".join(line))
        docs.append((i, "\n".join([*lines, f"only {i * 7919}", rng.choice(["tiny", "short line "])]), "x"))
    docs += [(90, None, "x"), (91, "", "x"), (92, "short line", "x")]
    got = {r.doc_id: r for r in similar_lines.repeated_lines(spark.createDataFrame(docs, "doc_id int, text string, line string")).collect()}
    grams = lambda x: {x.ljust(5, "\0")[i : i + 5] for i in range(max(1, len(x) - 4))}
    rows = [(i, no, x.strip(), grams(x.strip())) for i, text, _ in docs for no, x in enumerate((text or "").split("\n")) if x.strip()]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a in range(len(rows)):
        for b in range(a):
            if find(a) != find(b) and len(rows[a][3] & rows[b][3]) >= 0.8 * len(rows[a][3] | rows[b][3]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    want = {i: [no for k, (d, no, _, _) in enumerate(rows) if d == i and find(k) != k] for i, _, _ in docs}
    assert {i: list(r.removed) for i, r in got.items()} == want
    assert got[90].n_lines == 0 and got[0].n_lines == 5
    assert similar_lines.repeated_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_short_lines_that_differ_in_one_word(spark):
    line = "the harbour office opens daily at seven and closes shortly before the last evening {} leaves"
    docs = spark.createDataFrame([(1, line.format("ferry")), (2, "another line\n" + line.format("train"))], "doc_id int, text string")
    assert {r.doc_id: r.removed for r in similar_lines.repeated_lines(docs).collect()} == {1: [], 2: [1]}


@pytest.mark.parametrize("size, most", [(0, 5), (1, 1), (511, 9), (512, 2), (3000, 70000), (3000, 3)])
def test_wavelet_matrix(size, most):
    values = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    matrix = WaveletMatrix(pack(values))
    assert len(matrix) == size and (matrix.values() == values).all()
    for i in range(0, size, 97):
        value = int(values[i])
        assert matrix[i] == value
        assert matrix.count(value, i) == (values[:i] == value).sum()
        assert matrix.find(value, matrix.count(value, i)) == i
        assert matrix.count(value) == (values == value).sum()
    assert matrix.count(most) == 0


def test_encoder_like_the_tokenizer(monkeypatch):
    monkeypatch.setattr(token_store, "MOST_PIECES", 900)
    monkeypatch.setattr(token_store, "BYTES_TO_TOKENIZE", 300)
    whole = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    parts = ["a", "word", "é", "五", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", " ", "　", " ", "à", "'s", "12", "!?", ".", ",", "it's.", "é.", "<|endoftext|>", "😀", "\0"]
    texts = ["", " ", "  \n x", ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(3000)] + [""]
    import pyarrow as pa

    with open(TOKENIZER, "rb") as file:
        encoder = Encoder(file.read())
    for part in (texts[:7], texts[7:1500], texts[1500:], texts[:50], ["x" * 1000 + " y"]):
        tokens, edges = encoder.encode(pa.array(part).cast(pa.binary()))
        for text, a, b in zip(part, edges, edges[1:]):
            assert tokens[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 50)
    whole = Tokenizer.from_file(TOKENIZER)
    rows = [(i, "word " * (i % 37), "x") for i in range(200)] + [(None, "first", "x"), (500, None, "x"), (501, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string").repartition(5)
    path = str(tmp_path / "store")
    write_tokens(docs, path, TOKENIZER, 2)
    got = {r.id: r for r in read_documents(spark, path).collect()}
    start = 0
    for name, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[name].start, got[name].n_tokens, got[name].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    write_tokens(docs.limit(0), str(tmp_path / "none"), TOKENIZER, 2)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0


def test_trees_learn_and_tolerate_single_labels():
    random = np.random.default_rng(3)
    rows = random.normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    assert fit(rows[:9], np.ones(9)).probability(rows).min() > 0.9
    assert (fit(np.zeros((0, 5)), np.zeros(0)).probability(rows) == 0.5).all()


def test_scores_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    told = document_scores(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "quality").toPandas()
    assert len(told) > 300
    assert (told.predicted == told.quality).mean() > 0.95


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "x", 5), (2, "y", 5)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id int, quality int")
    got = docs.select(score(F.coalesce("text", F.lit("")), learn(docs, labels)).alias("s")).collect()
    assert len(got) == 4 and all(0 <= r.s <= 1 for r in got)


def test_pipeline_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        assert docs.columns == columns or name == "tokens"
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[5] == counts[4]
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "a b", "en", "s", 3), (1, "a b", "en", "s", 3)], spark.read.parquet(f"{folder}/documents.parquet").schema)
    for some in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, some, folder).collect()

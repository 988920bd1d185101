"""A quality classifier: boosted trees over statistics of a document's text.

The model learns from a bounded sample of labelled documents, whose statistics (not
their texts) come to the driver. Every document is then scored in one pass.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.boosting import Trees, fit
from eventsieve.llm.shared import text_of

#: Labelled documents to learn from, at most.
SAMPLE = 20_000

#: Groups of bytes whose share of the text is a statistic.
KINDS = [bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), bytes(range(128, 256)), b" ", b"\n", b".", b",", b"!", b"?", b"#*$%&", b"|<>", b"-_=+~^/\\", b"()[]{}", b"\"'`", b":;@"]
KIND_OF = np.full(256, len(KINDS))
for _i, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _i
#: Number of statistics.
WIDTH = len(KINDS) + 12


def statistics(text: str) -> list[float]:
    """Length, shares of kinds of characters, word lengths, and how much repeats."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * WIDTH
    shares = np.bincount(KIND_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256))[: len(KINDS)] / len(data)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x]
    pairs = len(set(zip(words, words[1:])))
    runs = sum(map(bytes.__eq__, words, words[1:]))
    n = len(words)
    return [
        *shares.tolist(), float(np.log(n)), float(sizes.mean()), float(sizes.std()), float(sizes.max()), float((sizes <= 3).mean()),
        len(counts) / n, len(counts) / n**0.7, max(counts.values()) / n, pairs / max(n - 1, 1), runs / n, len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1),
    ]


def score(text: Column, model: Trees) -> Column:
    """How likely each text has label 1, from 0 to 1."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([statistics(t) for t in texts]).reshape(-1, WIDTH)), dtype="float64")

    return probability(text)


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample: int = SAMPLE) -> Trees:
    """A model from at most ``sample`` labelled documents, the same ones in every run.

    Only the text's statistics are inputs. Missing labels and labels without a document
    are left out.
    """

    @F.pandas_udf("array<double>")
    def inputs(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    known = labels.where(F.col(label_column).isNotNull()).select(F.col(f"`{id_column}`").alias("label_id"), F.col(label_column).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64(F.col("label_id").cast("string")), "label_id", "label").limit(sample)
    texts = docs.select(F.col(f"`{id_column}`").alias("label_id"), text_of(text_column).alias("text"))
    rows = texts.join(F.broadcast(known), "label_id").select("label_id", "label", inputs("text").alias("inputs")).toPandas()
    rows = rows.sort_values(["label_id", "label"])
    return fit(np.array(rows["inputs"].tolist(), float).reshape(-1, WIDTH), rows["label"].to_numpy(float))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Per document, its quality score, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(text_of("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

"""From raw documents to a tokenized training corpus, stage by stage.

Each stage takes the documents that the one before it kept, as (spark, docs, folder of
tables), and is written to Parquet before the next one starts, so a stage that fails or
loses executors is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import decontaminate, mixing, quality_model, simhash, token_store
from eventsieve.llm.shared import plainly_named, text_of, written


def small_batches(spark: SparkSession) -> None:
    """Hands text to Python workers in small batches from now on, in the whole session. An
    idle worker keeps the memory that its largest batch took, beside later stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    small_batches(spark)
    model = quality_model.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_model.score(text_of("text"), model) >= 0.3)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    small_batches(spark)
    return simhash.one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    small_batches(spark)
    plain, (text,) = plainly_named(docs, "text")
    found = decontaminate.with_leaks(plain, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), text)
    return found.where(F.size("leaks.items") == 0).select(plain.columns).toDF(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their weights; documents taken twice stand twice."""
    return mixing.mixed_copies(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as searchable token shards, with each document's place in them."""
    small_batches(spark)
    return token_store.stored_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmarks", clean_documents),
    ("mix", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Draft contracts for topics that have none, from the messages found there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.contract import SPARK_TYPES
from eventsieve.operators.verdicts import with_kinds


def _document(shape: Column) -> Column:
    """A JSON Schema text that declares and requires a shape's members."""
    properties = F.transform_values(shape, lambda _, t: F.struct(t.alias("type")))
    document = F.to_json(F.struct(F.lit("object").alias("type"), properties.alias("properties"), F.map_keys(shape).alias("required")))
    return F.when(F.forall(F.map_values(shape), lambda t: t.isin(*SPARK_TYPES)), document)


def contract_drafts(messages: DataFrame) -> DataFrame:
    """The shapes of each topic's messages, how often they occur, and a contract for each.

    ``messages`` has topic, partition, offset, key and value. A shape is the set of member
    names of a JSON object with their types; other messages have none. ``document`` is NULL
    where a contract can't declare a type: null, object or array. Only shapes are shuffled,
    not texts; each producer's messages are counted first, so that a shape which most
    messages share is a few rows a task.
    """
    kinds = with_kinds(messages).where("kinds IS NOT NULL")
    members = F.array_sort(F.map_entries(F.transform_values("kinds", lambda _, k: F.when(k == "overflow", "integer").otherwise(k))))
    shapes = kinds.select("topic", "partition", "offset", "key", F.to_json(F.map_from_entries(members)).alias("members"))
    by_producer = shapes.dropDuplicates(["topic", "partition", "offset"]).groupBy("topic", "members", "key").agg(F.count("*").alias("messages"))
    counted = by_producer.groupBy("topic", "members").agg(F.sum("messages").alias("messages"), F.count("key").alias("producers"))
    return counted.withColumn("document", _document(F.from_json("members", "map<string, string>")))

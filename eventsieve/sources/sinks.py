"""Writing records to topics: Kafka, or parquet folders shaped like them.

Sinks write key-less records: ``key`` is NULL and ``value`` is the UTF-8
encoding of the text. A routed DataFrame carries its target topic per row, so
one write serves both the output and the failure topic, whether the target
is Kafka (which reads the ``topic`` column) or a folder partitioned by topic.
File sinks never overwrite: a batch write refuses an existing folder, and
streams use Spark's file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.sources.topic import DEFAULT_SERVERS


def as_topic_records(df: DataFrame, topic_col: str = "sink_topic", value_col: str = "value") -> DataFrame:
    """Records as a Kafka sink takes them: topic, key (NULL), value bytes."""
    return df.select(
        F.col(topic_col).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value_col), "UTF-8").alias("value"),
    )


def write_kafka(df: DataFrame, servers: str = DEFAULT_SERVERS) -> None:
    """Write records with a ``topic`` column to Kafka (at least once)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def in_parts(df: DataFrame) -> DataFrame:
    """Routed rows dealt into parts of a limited size.

    A task sorts its rows before it writes them to several folders. Dealt this way, what it
    sorts doesn't grow with the topic, nor with the number of jobs that take each record.
    """
    return df.hint("rebalance", *df.columns)


def write_topic_folders(df: DataFrame, root: str) -> None:
    """Write routed rows under ``root``, one folder per target topic.

    The folder must not exist yet; nothing already there is replaced. Rows keep their
    topic in ``topic_name`` as well, since a folder can't tell an empty name from none.
    """
    named = in_parts(df).withColumn("topic_name", F.col("sink_topic"))
    named.write.mode("errorifexists").partitionBy("sink_topic").parquet(root)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write routed rows as :func:`write_topic_folders` does and return what
    the folders then hold."""
    write_topic_folders(df, root)
    held = df.withColumn("topic_name", F.col("sink_topic")).schema
    stored = df.sparkSession.read.schema(held).parquet(root)
    return stored.withColumn("sink_topic", F.col("topic_name")).select(df.columns)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job appends to, its columns in the order of ``schema``;
    empty if it has not been written yet."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(path).select(empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty

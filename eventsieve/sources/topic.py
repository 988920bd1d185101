"""Reading topics: Kafka, or parquet dumps with the Kafka source's columns.

A topic record has the columns of Spark's Kafka source::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
    timestamp TIMESTAMP, timestampType INT

Offline, topic dumps are parquet files with exactly these columns, so the
same transforms run on a live topic and on a dump, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.session import parallelism

# The Kafka source's columns, in its order.
RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Broker address the job uses when none is given.
DEFAULT_SERVERS = "localhost:9092"


def table_path(base_dir: str, name: str) -> str:
    """Path of a parquet table named ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def tasks_to_spread(df: DataFrame) -> int | None:
    """How many tasks to deal a scan's rows to if it arrives in fewer splits than
    the cluster has cores; None if it is parallel enough or can't be told.

    Twice the cluster's parallelism, since message sizes vary and smaller
    tasks balance better.
    """
    cores = parallelism(df.sparkSession)
    if cores is None:
        return None
    try:
        return 2 * cores if df.rdd.getNumPartitions() < cores else None
    except (NotImplementedError, AttributeError):
        return None


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in too few splits across the cluster.

    Large dumps arrive as many files and row groups, so the scan is already
    parallel and this does nothing. A dump stored in fewer splits than the
    cluster has cores would leave cores idle while messages are parsed; then
    the rows are dealt out round-robin to ``min_partitions`` tasks, by default
    as many as :func:`tasks_to_spread` says.
    """
    tasks = tasks_to_spread(df)
    return df.repartition(min_partitions or tasks) if tasks else df


def read_topic(spark: SparkSession, dump_path: str, topic: str | None = None) -> DataFrame:
    """All records of ``topic`` in a parquet dump, from its earliest offset.

    Rows are unchanged, including NULL keys and values, late timestamps and
    repeated records. ``topic=None`` keeps every topic. The topic filter is
    pushed down to the parquet scan.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(dump_path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_topics(spark: SparkSession, dump_path: str, topics: list[str]) -> DataFrame:
    """Records of several topics in one scan."""
    return spark.read.schema(RECORD_SCHEMA).parquet(dump_path).where(F.col("topic").isin(*topics))


def single_file_glob(path: str) -> str:
    """A glob that matches only ``path``: a file stream reads folders or
    globs, so one dump file is streamed through a pattern naming it."""
    return f"{path[:-1]}[{path[-1]}]"


def read_topic_stream(
    spark: SparkSession,
    dump_glob: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of parquet topic dumps: each new file is new input.

    ``dump_glob`` is a folder, or a glob pattern for a single file.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(dump_glob)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def kafka_source_options(
    topic: str,
    servers: str = DEFAULT_SERVERS,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` that read ``topic`` from
    its earliest offset, or from per-partition ``starting_offsets`` JSON
    when resuming. No consumer group is committed to the broker: progress
    lives in the query's checkpoint. Records lost before they were read fail
    the query, unless ``fail_on_data_loss`` is off.

    ``min_partitions`` lets Spark cut a large topic partition into several
    offset ranges, each its own task, so a hot partition is read and
    validated in parallel without a shuffle.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_kafka_stream(spark: SparkSession, topic: str, servers: str = DEFAULT_SERVERS, **kw) -> DataFrame:
    """Streaming read of a live topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_source_options(topic, servers, **kw)).load()


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8; each maximal ill-formed subsequence becomes one
    U+FFFD and well-formed text is kept exactly. NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def is_bad_utf8(binary: Column) -> Column:
    """True when the bytes are not well-formed UTF-8; NULL bytes are not bad."""
    return F.coalesce(~F.is_valid_utf8(binary.cast("string")), F.lit(False))


def decode_records(records: DataFrame) -> DataFrame:
    """Keep provenance and record time; decode key and value as text.

    Columns: topic, partition, offset, record_time, key, value.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def project_values(decoded: DataFrame) -> DataFrame:
    """Drop the producer key; keep the message text and its provenance."""
    return decoded.select("topic", "partition", "offset", "record_time", "value")


# Expected result of reading the error topic, as DuckDB SQL over the dump
# registered as the view topic_records.
READ_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_records
WHERE topic = 'err-events'
"""

"""A lasting archive of a topic: every record once, however often its dumps are loaded.

Valid events lie in ``store=archive``, divided by ``event_date``; rejected records lie with
their reason in ``store=quarantine``. One write fills both, and a load adds only records
that neither holds, so a load that failed part-way is simply run again. Loads of one
archive must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.contract import Contract
from eventsieve.operators.validate import classify
from eventsieve.sources.sinks import read_appended
from eventsieve.sources.topic import decode_records

PLACE = ["topic", "partition", "offset"]
ARCHIVE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, event_date DATE, record_time TIMESTAMP, producer_key STRING, "
    "errorCode STRING, timestamp BIGINT, description STRING, moreInfo STRING, reason STRING, value STRING, store STRING"
)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All records of an archive; none if nothing was loaded yet."""
    return read_appended(spark, root, ARCHIVE_SCHEMA)


def load_archive(records: DataFrame, contract: Contract, root: str) -> None:
    """Add the topic records that the archive under ``root`` doesn't hold yet.

    Copies are dropped before messages are parsed. Rows are then dealt out by date, with
    large dates split, so that files are neither tiny nor huge.
    """
    held = read_archive(records.sparkSession, root).select(*PLACE)
    new = records.join(held, PLACE, "left_anti").dropDuplicates(PLACE)
    checked = classify(decode_records(new), contract)
    valid = F.col("reason").isNull()
    rows = checked.select(
        *PLACE,
        F.to_date("record_time").alias("event_date"),
        "record_time",
        F.col("key").alias("producer_key"),
        *(F.when(valid, F.col("event").getField(name)).alias(name) for name in contract.names),
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, "archive").otherwise("quarantine").alias("store"),
    )
    dealt = rows.hint("rebalance", "store", "event_date")
    dealt.write.mode("append").partitionBy("store", "event_date").parquet(root)

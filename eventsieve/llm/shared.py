"""Helpers that several corpus operators use."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.session import fresh_folder

#: ASCII white space, as ``bytes.split()`` knows it.
WHITE = " \t\n\r\x0b\f"


#: Folders that this process made with :func:`written`.
MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, read back from there.

    Several later steps can read it without running the earlier ones again, and
    it outlives lost executors. Shuffle files of finished steps stay on disk until
    the JVM collects the plans that made them, so that is asked for here.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    spark.sparkContext._jvm.System.gc()
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    MADE[table] = path
    return table


def erase(*tables: DataFrame) -> None:
    """Deletes tables that :func:`written` returned and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(MADE.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def plainly_named(docs: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns named by their numbers, which no new column's name can clash
    with, and the new names of ``columns``. ``toDF(*docs.columns)`` gives the names back."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [names[c] for c in columns]


def text_of(column: str) -> Column:
    """The column's text; a missing one counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

"""Long sequences of rows, such as conversations, without one task per sequence.

All rows are sorted by range over the cluster, so a sequence that holds a third of them
is spread over many tasks, and then numbered. Work on a sequence is done in pieces of
bounded size; only what one piece tells the next one runs through the whole sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.shared import written

#: A piece holds up to 2 to this power rows of one sequence.
PIECE_BITS = 9


def in_order(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` as a stored table with ``at``, which rises with the columns ``by``, nulls first.

    Neighbours have neighbouring numbers, except where one task's rows end.
    """
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    return written(placed, "in-order")


def piece_of(at: str) -> Column:
    """The piece that a row of :func:`in_order` is in, together with its sequence."""
    return F.shiftright(at, PIECE_BITS)


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """Rows of :func:`in_order` with their ``piece``, their ``place`` in the sequence ``key``,
    from 0, and the sequence's ``length``."""
    rows = rows.withColumn("piece", piece_of("at"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(key, "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    counts = counts.select(key, "piece", shift.alias("shift"), F.sum("n").over(whole).alias("length"))
    return rows.join(counts, [key, "piece"]).withColumn("place", F.col("at") + F.col("shift")).drop("shift")


def carried(pieces: DataFrame, start: Any, step: Callable[[Any, str], tuple[Any, str]], descending: bool = False) -> DataFrame:
    """Runs through each sequence's pieces and gives every piece what the ones before it tell.

    ``pieces`` has the sequence's number ``head``, the piece's number ``first`` and a text
    ``told``. ``step`` takes the state that reaches a piece, at first ``start``, and the text;
    it returns the next state and the text to give the piece: (``first``, ``given``).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, start
        for batch in batches:
            given = []
            for head, told in zip(batch["head"], batch["told"]):
                if head != now:
                    now, state = head, start
                state, text = step(state, told)
                given.append(text)
            yield pd.DataFrame({"first": batch["first"], "given": pd.Series(given, dtype=object)})

    order = F.col("first").desc() if descending else F.col("first")
    return pieces.select("head", "first", "told").repartition("head").sortWithinPartitions("head", order).mapInPandas(run, "first long, given string")


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """Per group of the integer columns ``keys``, the SHA-256 of its texts, joined in order.

    A group's texts pass through one task, as the digest asks for, but never stand in memory together.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(batch[k] for k in keys), batch[text]):
                if key != now:
                    if now is not None:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(value.encode())
            if done:
                yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if now is not None:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=[*keys, "sha256"])

    types = ", ".join(f"{k} long" for k in keys)
    thin = rows.select(*keys, *order, text).repartition(*keys).sortWithinPartitions(*keys, *order)
    return thin.mapInPandas(run, f"{types}, sha256 string")

"""Removing long byte strings that occur more than once, by the ranks of their prefixes.

A suffix array of every byte would be sorted many times over. Here the sorted suffixes
are sampled: each window's leader (see :mod:`eventsieve.llm.repeats`) stands for the
windows that it leads, about one suffix in 64 bytes. Spark gives every sampled suffix a
rank by the first half of the length that any repeated window must share, drops the
suffixes whose rank nobody shares, then compares the rest by the pair of ranks of both
halves. Ranks are hashes taken from the text, since only their equality matters. More and
shorter steps would find the same suffixes, but store more ranks for each. What survives
is settled exactly to the byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import repeats
from eventsieve.llm.repeats import KEYS
from eventsieve.llm.shared import erase, text_of, written

#: A window's leader is one of so many first bytes.
AMONG = 128


def shared_suffixes(docs: DataFrame, window: int, among: int, rounds: int = 1) -> DataFrame:
    """Sampled suffixes that start like another one for ``window - among + 1`` bytes."""
    reach = window - among + 1
    step = -(-reach // 2**rounds)
    offsets = [min(i * step, reach - step) for i in range(2**rounds)]

    def ranks_of(text: str) -> pd.DataFrame | None:
        u = repeats.bytes_of(text)
        at = np.unique(repeats.leaders(u, window, among))
        if not len(at):
            return None
        return pd.DataFrame({"at": at} | {f"rank_{i}": u.hashes64(at + o, at + o + step - 1) for i, o in enumerate(offsets)})

    ranks = ", ".join(f"rank_{i} long" for i in range(len(offsets)))
    every = live = written(docs.mapInPandas(repeats.per_text(ranks_of, KEYS, ["text"]), f"key_id long, key_text long, at int, {ranks}"), "suffix-ranks")
    for k in range(rounds + 1):
        pair = [f"rank_{i}" for i in range(2**k)]
        shared = live.groupBy(pair).count().where("count > 1").select(pair)
        live = live.join(shared, pair)
    marks = written(live.select(*KEYS, "at"), "shared-suffixes")
    erase(every)
    return marks


def cut_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 400) -> DataFrame:
    """``docs`` with every byte removed that a repeated string of ``window`` bytes covers.

    A string is repeated if it starts at another place too, in any row or the same one.
    All places lose it. Adds ``spans`` (array of start and end byte of what is removed)
    and ``kept`` (the remaining bytes); same-named columns of ``docs`` are replaced.
    A missing text counts as empty; texts shorter than ``window`` stay whole; equal rows
    are copies of each other. An empty table gives an empty result.
    """
    among = min(AMONG, window // 3)
    if among < 1 or window - among < 16:
        raise ValueError("the window must have at least 24 bytes")
    docs = docs.drop("spans", "kept")
    texts = repeats.with_keys(docs, id_column, text_column)
    marks = shared_suffixes(texts, window, among)
    spans = repeats.repeated_spans(texts, marks, repeats.bytes_of, window, among, among - 1)

    @F.pandas_udf("binary")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t.encode(), s) for t, s in zip(text, spans)], dtype=object)

    return repeats.with_spans(docs, id_column, text_column, spans).withColumn("kept", kept(text_of(text_column), "spans"))


def without(data: bytes, spans: np.ndarray) -> bytes:
    """``data`` without the bytes in ``spans``, which are in order and apart."""
    if not len(spans):
        return data
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_bytes(spark, sf_dir: str) -> DataFrame:
    """Per document, how much text repeated elsewhere was removed, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeated_bytes(docs).select(
        "doc_id", F.octet_length(text_of("text")).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

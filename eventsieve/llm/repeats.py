"""Exact search for long passages that occur more than once in a corpus.

A *window* is a fixed number of consecutive units (bytes or words) of one text. The
callers find *marks*: places whose surroundings occur elsewhere, such that every
repeated window has a mark within a known reach. This module settles exactly which
windows near the marks are repeated:

1. Each window has a leader: the unit with the least hash among its first few. The
   leader depends on the window's text only, so equal windows have equal leaders.
   Neighbouring windows with one leader form a block.
2. Blocks with the same text are counted. All windows of a repeated block are repeated;
   thousands of copies of a passage are settled by one count.
3. What is left are blocks at the ends of repeated passages. Those whose leader is
   followed by the same text as another block's leader give the hash of each of their
   windows, and so does one block of each group of equal ones that they compete with.
   These are counted.

Hashes that decide a result have 128 bits. Counts combine before the shuffle, and
only texts with marks are read again after the marks are known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.shared import erase, free_name, mix, text_of, written

KEYS = ["key_id", "key_text"]


@dataclass(frozen=True)
class Units:
    """A text as a run of units: unit i is ``data[starts[i]:ends[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def hashes64(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Of the passages from unit ``first`` to unit ``last``, both included."""
        data, h = self.data, xxhash.xxh3_64_intdigest
        return np.array([h(data[a:b]) for a, b in zip(self.starts[first].tolist(), self.ends[last].tolist())], np.uint64).view(np.int64)

    def hashes128(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """As above, two columns of 64 bits."""
        data, h = self.data, xxhash.xxh3_128_digest
        found = b"".join([h(data[a:b]) for a, b in zip(self.starts[first].tolist(), self.ends[last].tolist())])
        return np.frombuffer(found, np.int64).reshape(-1, 2)


def bytes_of(text: str) -> Units:
    data = text.encode()
    at = np.arange(len(data) + 1)
    return Units(data, at[:-1], at[1:])


def words_of(text: str) -> Units:
    """Words between ASCII white space, joined by one space each."""
    words = text.encode().split()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if words else ends
    return Units(b" ".join(words), starts, ends)


def leaders(units: Units, window: int, among: int) -> np.ndarray:
    """For each window, the unit with the least hash among its first ``among``.

    A unit's hash covers the 16 bytes from its start, which must lie in every window
    that it can lead.
    """
    count = len(units.starts) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    room = units.data + bytes(16)
    eight = np.ndarray(len(room) - 7, "<u8", room, strides=(1,))
    n = count + among - 1
    hashed = mix(eight[units.starts[:n]] * np.uint64(0x9E3779B97F4A7C15) + eight[units.starts[:n] + 8])
    least, span = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64), 1
    while span * 2 <= among:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < among:
        least = np.minimum(least[: span - among], least[among - span :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def with_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The text, and a key that equal rows share and other rows don't."""
    text = text_of(text_column)
    return docs.select(F.xxhash64(F.col(f"`{id_column}`").cast("string")).alias(KEYS[0]), F.xxhash64(text).alias(KEYS[1]), text.alias("text"))


def per_text(make: Callable[..., pd.DataFrame | None], keys: list[str], columns: list[str], rows: int = 200_000) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas``: ``make`` gets the named columns of each row and returns rows,
    to which the row's key is added. They leave in batches of about ``rows``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for values in zip(*(batch[c] for c in [*keys, *columns])):
                found = make(*values[len(keys) :])
                if found is None or not len(found):
                    continue
                held.append(found.assign(**dict(zip(keys, values))))
                size += len(found)
                if size >= rows:
                    yield pd.concat(held)
                    held, size = [], 0
        if held:
            yield pd.concat(held)

    return run


def repeated_spans(docs: DataFrame, marks: DataFrame, units: Callable[[str], Units], window: int, among: int, reach: int) -> DataFrame:
    """Per key, the unit ranges that repeated windows cover.

    ``docs`` comes from :func:`with_keys`. ``marks`` has a key and a unit number
    ``at``: if a window starting at unit p is repeated, a mark lies in [p, p + reach].
    Writes and returns the key with ``spans``, an array of (start, end), end excluded.
    ``marks`` is a written table, which is erased once it was read.
    """
    near = marks.groupBy(KEYS).agg(F.collect_set("at").alias("marks"))
    marked = written(docs.join(near, KEYS).withColumn("no", F.monotonically_increasing_id()), "marked-texts")
    erase(marks)

    def blocks_of(text: str, at: np.ndarray) -> pd.DataFrame | None:
        u = units(text)
        lead = leaders(u, window, among)
        edge = np.zeros(len(lead) + 1, np.int64)
        at = np.asarray(at, np.int64)
        at = at[at - reach < len(lead)]
        np.add.at(edge, np.maximum(at - reach, 0), 1)
        np.add.at(edge, np.minimum(at + 1, len(lead)), -1)
        leads = np.unique(lead[np.cumsum(edge[:-1]) > 0])
        first, last = np.searchsorted(lead, leads), np.searchsorted(lead, leads, "right") - 1
        if not len(leads):
            return None
        whole = u.hashes128(first, last + window - 1)
        return pd.DataFrame({"first": first, "last": last, "name": u.hashes64(leads, leads + window - among), "same_a": whole[:, 0], "same_b": whole[:, 1]})

    kinds = ["name", "same_a", "same_b"]
    blocks = written(marked.mapInPandas(per_text(blocks_of, ["no"], ["text", "marks"]), "no long, first int, last int, name long, same_a long, same_b long"), "blocks")
    found = blocks.groupBy(kinds).agg(F.count("*").alias("copies"), F.min(F.struct("no", "first")).alias("speaker"))
    rivals = found.groupBy("name").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    known = found.join(rivals, "name").where("copies > 1 or kinds > 1")
    settled = blocks.join(known, kinds).select(
        "no", "first", "last", (F.col("copies") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (F.col("fewest") == 1) & (F.struct("no", "first") == F.col("speaker"))).alias("speaks"),
    )
    plans = written(settled.groupBy("no").agg(F.collect_set(F.struct("first", "last", "repeated", "speaks")).alias("blocks")), "block-plans")
    erase(blocks)

    def windows_of(text: str, blocks: np.ndarray) -> pd.DataFrame | None:
        spoken = [b for b in blocks if b["speaks"]]
        if not spoken:
            return None
        u = units(text)
        at = np.concatenate([np.arange(b["first"], b["last"] + 1) for b in spoken])
        asks = np.concatenate([np.full(b["last"] + 1 - b["first"], not b["repeated"]) for b in spoken])
        whole = u.hashes128(at, at + window - 1)
        return pd.DataFrame({"at": at, "asks": asks, "same_a": whole[:, 0], "same_b": whole[:, 1]})

    speakers = plans.where(F.exists("blocks", lambda b: b["speaks"]))
    windows = written(marked.join(speakers, "no").mapInPandas(per_text(windows_of, ["no"], ["text", "blocks"]), "no long, at int, asks boolean, same_a long, same_b long"), "windows")
    again = windows.groupBy("same_a", "same_b").count().where("count > 1").drop("count")
    single = windows.where("asks").join(again, ["same_a", "same_b"]).select("no", F.col("at").alias("first"), F.col("at").alias("last"))
    whole = plans.select("no", F.explode("blocks").alias("b")).where("b.repeated").select("no", "b.first", "b.last")

    def joined(starts: pd.Series) -> pd.Series:
        return starts.map(lambda runs: cover([(r["first"], r["last"] + window) for r in runs]))

    merge = F.pandas_udf(joined, "array<struct<start:int,end:int>>")
    runs = whole.unionByName(single).groupBy("no").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    named = marked.select("no", *KEYS).join(runs, "no").dropDuplicates(KEYS)
    spans = written(named.select(*KEYS, merge("runs").alias("spans")), "spans")
    erase(marked, plans, windows)
    return spans


def cover(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The union of ranges, as maximal ones in order."""
    spans: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], int(end))
        else:
            spans.append({"start": int(start), "end": int(end)})
    return spans


def with_spans(docs: DataFrame, id_column: str, text_column: str, spans: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans``, empty where nothing is repeated."""
    text = text_of(text_column)
    keys = [free_name(docs, k) for k in KEYS]
    spans = spans.withColumnsRenamed(dict(zip(KEYS, keys)))
    keyed = docs.withColumns({keys[0]: F.xxhash64(F.col(f"`{id_column}`").cast("string")), keys[1]: F.xxhash64(text)})
    none = F.array().cast("array<struct<start:int,end:int>>")
    return keyed.join(spans, keys, "left").withColumn("spans", F.coalesce("spans", none)).drop(*keys)

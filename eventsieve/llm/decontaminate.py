"""Finding benchmark questions and answers inside training texts.

Every run of ten consecutive words of an item becomes a pattern of one Aho-Corasick
automaton. Each text is scanned once, whatever the number of patterns, and every
occurrence is mapped back to its place in the original text. Items whose automaton would
not fit an executor are cut into blocks; texts are scanned for one block after the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.shared import erase, free_name, text_of, written

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

#: Text of a block of items, in bytes, that is sent to every executor at a time. Its
#: automaton needs about 300 times as much memory.
BLOCK_BYTES = 2_000_000

SPANS = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
LEAKS = f"struct<n_words:long,spans:{SPANS},items:array<string>>"

#: The automaton that this process used last, by its items and window.
LAST: dict[tuple, ahocorasick.Automaton] = {}


def blocks_of(items: Iterable[tuple[str, bytes]], window: int) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items' words in blocks of at most ``BLOCK_BYTES``, or of one window if that is longer.

    An item that a block ends in goes on in the next one with the last ``window - 1``
    words again, so that every window stands whole in some block.
    """
    block, size = [], 0
    for item, text in items:
        words = text.translate(WORD_BYTES).split()
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        start = 0
        while start < len(words):
            end = int(np.searchsorted(ends, ends[start] + BLOCK_BYTES - size, "right")) - 1
            if end < min(start + window, len(words)):
                if block:
                    yield tuple(block)
                    block, size = [], 0
                    continue
                end = min(start + window, len(words))
            block.append((item, b" ".join(words[start:end])))
            size += int(ends[end] - ends[start])
            start = end if end == len(words) else end - window + 1
    if block:
        yield tuple(block)


def automaton(items: tuple[tuple[str, bytes], ...], window: int) -> ahocorasick.Automaton:
    """The patterns of a block; the one before it is let go first, as two may not fit."""
    if (items, window) not in LAST:
        LAST.clear()
        LAST[items, window] = built(items, window)
    return LAST[items, window]


def built(items: tuple[tuple[str, bytes], ...], window: int) -> ahocorasick.Automaton:
    """Patterns are words with a space around each; bytes stand as Latin-1 characters."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = text.decode("latin-1").split(" ")
        for i in range(max(1, len(words) - window + 1)):
            part = words[i : i + window]
            owners.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for pattern, (n, names) in owners.items():
        found.add_word(pattern, (len(pattern), n, names))
    if owners:
        found.make_automaton()
    return found


def scan(text: str, spans: Iterable[dict[str, int]], items: Iterable[str], patterns: ahocorasick.Automaton) -> tuple[int, list[dict[str, int]], list[str]]:
    """Number of words, maximal runs of hit words, and the items found, with those found before."""
    data = text.encode()
    plain = data.translate(WORD_BYTES)
    words = plain.split()
    if not words or not len(patterns):
        return len(words), spans, items
    hits = list(patterns.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not hits:
        return len(words), spans, items
    at = np.cumsum([1, *(len(w) + 1 for w in words)])
    hit, items = np.zeros(len(words) + 2, np.int8), set(items)
    for span in spans:
        hit[span["first_word"] + 1 : span["end_word"] + 1] = 1
    for last, (length, n, names) in hits:
        first = np.searchsorted(at, last - length + 2)
        hit[first + 1 : first + n + 1] = 1
        items |= names
    edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
    letters = np.frombuffer(plain, np.uint8) != 32
    change = np.diff(letters.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    chars = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    spans = [{"first_word": int(a), "end_word": int(b), "start": int(chars[starts[a]]) - 1, "end": int(chars[ends[b - 1] - 1])} for a, b in edges]
    return len(words), spans, sorted(items)


def with_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with the column ``leaks``: ``n_words``, the hit ``spans`` and the ``items`` found.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.
    ``window`` consecutive words of an item are a hit wherever they occur; an item with
    fewer words counts as one window. A span gives its words and, as ``start`` and
    ``end``, its characters in the original text. Missing texts have no words, an item
    without words is never found, repeated items are found under each of their ids, and
    an empty table of items leaves every document clean. A column ``leaks`` of ``docs``
    is replaced. Items of any size are searched for; for each block of them but the last,
    ``docs`` is written once with what was found so far.
    """
    known = items.select(F.coalesce(F.col(f"`{item_column}`").cast("string"), F.lit("")), text_of(item_text))
    blocks = blocks_of(((item, text.encode()) for item, text in known.toLocalIterator()), window)
    found = free_name(docs, "found")

    def scanned(docs: DataFrame, block: tuple[tuple[str, bytes], ...], spans: Column, names: Column) -> DataFrame:
        @F.pandas_udf(LEAKS)
        def leaks(texts: pd.Series, spans: pd.Series, names: pd.Series) -> pd.DataFrame:
            patterns = automaton(block, window)
            return pd.DataFrame([scan(*row, patterns) for row in zip(texts, spans, names)], columns=["n_words", "spans", "items"])

        return docs.withColumn(found, leaks(text_of(text_column), spans, names))

    out, before = scanned(docs, next(blocks, ()), F.array().cast(SPANS), F.array().cast("array<string>")), []
    for block in blocks:
        table = written(out, "leaks")  # so that executors hold one automaton at a time
        erase(*before)
        out, before = scanned(table, block, F.col(f"{found}.spans"), F.col(f"{found}.items")), [table]
    return out.withColumn("leaks", F.col(found)).drop(found)


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Per document, how many words come from benchmark items, and a digest of the items' ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        "doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.size("leaks.items") > 0).alias("contaminated"),
    )

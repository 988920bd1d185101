"""Removing passages of many words that occur more than once, by difference covers.

Hashing a window at every word is more than is needed. Let D be a difference cover of a
period: every remainder is the difference of two members of D. Then for any two places
there is one shift below the period that takes both to positions whose remainder is in
D. So two equal passages, wherever they start, share an anchor: a shorter window that
both texts hash, though each hashes only the positions in D, here 5 of 21. Around the
anchors that occur more than once, the match is extended to whole windows exactly.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import repeats
from eventsieve.llm.shared import erase, free_name, text_of, written


def difference_cover(period: int) -> tuple[int, ...]:
    """A smallest set of remainders whose differences give every remainder."""
    if period < 3:
        return tuple(range(period))
    for size in count(2):  # some pair differs by 1, and any cover may be shifted
        for rest in combinations(range(2, period), size - 2):
            cover = (0, 1, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def cut_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with every word removed that a repeated window of ``window`` words covers.

    Words lie between ASCII white space and are compared unchanged. A window is repeated
    if its words also start at another place, in any row or the same one; all places
    lose it. Adds ``n_words``, ``spans`` (array of first and end word of what is removed)
    and ``kept`` (the other words, joined by one space); same-named columns of ``docs``
    are replaced. A missing text has no words; shorter texts keep all words; equal rows
    are copies of each other. An empty table gives an empty result.
    """
    if window < 12:
        raise ValueError("the window must have at least 12 words")
    period = min(21, window * 3 // 5)
    cover = np.array(difference_cover(period))
    anchor = window - period + 1
    docs = docs.drop("n_words", "spans", "kept")
    texts = repeats.with_keys(docs, id_column, text_column)

    def anchors_of(text: str) -> pd.DataFrame | None:
        u = repeats.words_of(text)
        if len(u.starts) < window:
            return None
        at = np.arange(len(u.starts) - anchor + 1)
        at = at[np.isin(at % period, cover)]
        return pd.DataFrame({"at": at, "name": u.hashes64(at, at + anchor - 1)})

    anchors = written(texts.mapInPandas(repeats.per_text(anchors_of, repeats.KEYS, ["text"]), "key_id long, key_text long, at int, name long"), "anchors")
    again = anchors.groupBy("name").count().where("count > 1").select("name")
    marks = written(anchors.join(again, "name").select(*repeats.KEYS, "at"), "shared-anchors")
    erase(anchors)
    # 16 bytes from a leader's start stay in the window: 8 words and the spaces between them at least
    among = min(16, window - 8)
    found = repeats.repeated_spans(texts, marks, repeats.words_of, window, among, period - 1)

    @F.pandas_udf("n_words long, kept string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(text, spans):
            words = t.encode().split()
            edges = [0, *(x for r in s for x in (r["start"], r["end"])), len(words)]
            rows.append((len(words), b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode()))
        return pd.DataFrame(rows, columns=["n_words", "kept"])

    out = repeats.with_spans(docs, id_column, text_column, found)
    cut = free_name(out, "cut")
    return out.withColumn(cut, kept(text_of(text_column), "spans")).select("*", f"{cut}.*").drop(cut)


def repeated_words(spark, sf_dir: str) -> DataFrame:
    """Per document, how many words repeated elsewhere were removed, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeated_words(docs).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))

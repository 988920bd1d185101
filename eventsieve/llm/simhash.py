"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in few bits must be found without comparing all pairs.
They are cut into slices, so that similar fingerprints are very close in at least one:
with 4 differing bits and 5 slices, equal in one. Each slice has a vantage-point tree,
whose levels branch by the Hamming distance to a vantage point. By the triangle
inequality, fingerprints within r bits of each other have distances to any vantage
point that differ by r at most, so a search follows only the branches within r of its
own distance. Leaves are shards that Spark spreads over the cluster: each fingerprint
lives in one leaf per slice and also queries the leaves across near boundaries, where
whole fingerprints are compared exactly. Slices keep r, and with it the number of
branches to follow, small; one tree over all 64 bits would follow most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.components import components
from eventsieve.llm.shared import free_name, mix, text_of, written

#: Levels of a tree.
LEVELS = 10
#: A leaf with more fingerprints is compared in pairs of blocks of this size.
BLOCK = 4096


def fingerprint_of(text: str, shingle: int) -> int:
    """64 bits: each is set if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    h, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    pairs = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.array([h(data[a:b], 42) for a, b in pairs], "<u8")
    for i in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[i : i + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The SimHash of lower-cased words between white space, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def leaves(prints: DataFrame, bits: int, slices: int) -> DataFrame:
    """Each fingerprint (``print``) with the leaves that hold it or that it must query."""
    radius = bits // slices
    edges = [64 * i // slices for i in range(slices + 1)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = []
    for s, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = F.lit(signed(((1 << high) - 1) ^ ((1 << low) - 1)))
        points = mix(np.arange(1 + s * LEVELS, 1 + (s + 1) * LEVELS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        branch: Column = F.array(F.xxhash64(F.lit(s)))
        for point in points.tolist():
            distance = F.bit_count(F.col("print").bitwiseXOR(F.lit(signed(point))).bitwiseAND(mask)).cast("int")
            near = F.sequence(distance - radius, distance + radius)
            branch = F.flatten(F.transform(branch, lambda at: F.transform(near, lambda d: F.xxhash64(at, d))))
        found.append(branch)
    return prints.select("print", F.explode(F.concat(*found)).alias("leaf"))


def near_links(bits: int):
    """For ``mapInPandas`` over rows sorted by leaf and blocks: links that connect all
    fingerprints of a group that are within ``bits`` of each other, directly or not."""

    def links_of(prints: np.ndarray) -> Iterator[np.ndarray]:
        left = np.unique(prints)
        while len(left) > 1:
            root, left, queue = left[0], left[1:], [left[0]]
            while queue and len(left):
                near = np.bitwise_count(left ^ queue.pop()) <= bits
                if near.any():
                    reached, left = left[near], left[~near]
                    yield np.column_stack((np.full(len(reached), root), reached))
                    queue.extend(reached)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["leaf", "low", "high"]
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
            cut = new[-1] if len(new) else 0
            rest = batch.iloc[cut:]
            yield from out(batch["print"].to_numpy().view(np.uint64), [0, *new])
        if rest is not None:
            yield from out(rest["print"].to_numpy().view(np.uint64), [0, len(rest)])

    def out(prints: np.ndarray, edges: list[int]) -> Iterator[pd.DataFrame]:
        found = [x for a, b in zip(edges, edges[1:]) if b - a > 1 for x in links_of(prints[a:b])]
        if found:
            yield pd.DataFrame(np.concatenate(found).view(np.int64), columns=["a", "b"])

    return run


def near_prints(prints: DataFrame, bits: int, slices: int | None = None) -> DataFrame:
    """Links between distinct fingerprints that connect all within ``bits`` of each other.

    With ``bits + 1`` slices, the default, similar fingerprints share a leaf and none has
    to query others. Fewer slices make leaves smaller but add queries across boundaries.
    """
    placed = written(leaves(prints, bits, slices or bits + 1), "leaves")
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = placed.join(sizes, "leaf").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("print", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    keys = ["leaf", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(near_links(bits), "a long, b long")


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """Per row of ``docs``, its id, ``fingerprint`` (a signed integer) and ``component_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; the component
    is named by the least id that links can reach. A text without words, or a missing one,
    has fingerprint zero and is linked like any other. Where all ids of a component are
    missing, its name is missing.
    """
    one = docs.select(F.col(f"`{id_column}`").alias("id"), simhash(text_of(text_column), shingle).alias("fingerprint"))
    marked = written(one, "fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    linked = components(near_prints(prints.select(F.col("fingerprint").alias("print")), bits))
    roots = prints.join(linked, prints.fingerprint == linked.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = written(roots.join(names, "root").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """The document with the least id of each group of near copies, once if its row is repeated.

    Rows without an id stay only where their group has no other id.
    """
    groups = near_groups(docs, id_column, text_column, shingle, bits)
    stay = groups.where(F.col(f"`{id_column}`").eqNullSafe(F.col("component_id"))).select(F.col(f"`{id_column}`").alias("stays")).distinct()
    digest = free_name(docs, "digest")
    kept = docs.join(stay, docs[f"`{id_column}`"].eqNullSafe(stay.stays), "left_semi").withColumn(digest, F.xxhash64(text_of(text_column)))
    return kept.dropDuplicates([id_column, digest]).drop(digest)


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Per document, its fingerprint and the group of near copies that it belongs to."""
    groups = near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

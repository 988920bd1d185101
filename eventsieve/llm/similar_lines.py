"""Removing lines that are much like another line, anywhere in a corpus.

Equal lines are known by their hashes. Each line gets a MinHash signature of its character
shingles. Bands of the signature bring similar lines into one bucket with high probability;
lines that share buckets are compared by their exact Jaccard similarity. The links that are found join lines into components across all buckets with
a distributed union-find, and one line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.components import components
from eventsieve.llm.shared import WHITE, mix, text_of, written

#: Characters in a shingle; a shorter line is one shingle. A changed character touches as
#: many shingles, so long ones would part near copies among short lines.
SHINGLE = 5
#: Fewer rows in a band would bring more unlike lines into each bucket the larger a corpus is.
BANDS, ROWS = 18, 6
#: Lines of a group that are compared at a time; more are compared in pairs of blocks.
BLOCK = 1000
#: Lines times shingles up to which all pairs of lines are compared in one table.
TABLE = 2_000_000


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all lines' shingles, and where each line's begin."""
    padded = [x.ljust(SHINGLE, "\0") for x in lines]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    one = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    one ^= one >> np.uint32(15)
    hashed, span = one, 1
    while span < SHINGLE:
        step = min(span, SHINGLE - span)
        hashed = (hashed[:-step] * np.uint32(0x85EBCA6B)) ^ hashed[step:]
        hashed = (hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        span += step
    ends = np.cumsum(sizes)
    whole = np.ones(len(one), bool)
    for k in range(1, SHINGLE):
        whole[ends - k] = False
    counts = sizes - SHINGLE + 1
    return hashed[whole[: len(hashed)]], np.cumsum(counts) - counts


def bands_of(lines: list[str]) -> np.ndarray:
    """Each line's bucket in each band."""
    hashed, starts = shingles(lines)
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    least = np.array([np.minimum.reduceat(hashed * s, starts) for s in seeds], np.uint64).reshape(BANDS, ROWS, -1)
    buckets = np.arange(BANDS, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.zeros(len(lines), np.uint64)
    for row in range(ROWS):
        buckets = mix(buckets ^ least[:, row])
    return buckets.T.view(np.int64)


def in_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per line and band; copies within a batch count once."""
    for batch in batches:
        batch = batch.drop_duplicates("line_id")
        if len(batch):
            lines = batch["line"].tolist()
            part = np.cumsum([len(x) for x in lines]) // 100_000
            edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(lines)]
            buckets = np.concatenate([bands_of(lines[a:b]) for a, b in zip(edges, edges[1:])])
            yield pd.DataFrame({"bucket": buckets.ravel(), "line_id": np.repeat(batch["line_id"].to_numpy(), BANDS)})


def with_least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows sorted by bucket and line: every line with the least other one of its bucket."""
    bucket = least = None
    for batch in batches:
        if len(batch):
            buckets, lines = batch["bucket"].to_numpy(), batch["line_id"].to_numpy()
            begins = np.append(buckets[0] != bucket, buckets[1:] != buckets[:-1])
            first = np.maximum.accumulate(np.where(begins, np.arange(len(lines)), -1))
            leasts = np.where(first < 0, lines[0] if least is None else least, lines[first])
            bucket, least = buckets[-1], leasts[-1]
            others = lines != leasts
            yield pd.DataFrame({"line_id": lines[others], "least": leasts[others]}).drop_duplicates()


def in_table(hashed: np.ndarray, starts: np.ndarray, threshold: float):
    """A function that finds the similar lines among those ``left``, from a table of all pairs."""
    number = np.unique(hashed, return_inverse=True)[1]
    has = np.zeros((len(starts), number.max() + 1), np.float32)
    has[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashed))), number] = 1
    common = (has @ has.T).astype(np.int64)
    sizes = common.diagonal()
    near = common >= threshold * (sizes[:, None] + sizes - common)
    return lambda line, left: np.flatnonzero(near[line] & left)


def by_rare_shingles(hashed: np.ndarray, starts: np.ndarray, threshold: float):
    """As :func:`in_table`, for many lines.

    A line that is similar to another has one of the other's rarest shingles, as many as
    it may lack and one more. Only lines that have one of them are compared in full.
    """
    owners = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(starts, append=len(hashed)))
    held_by = np.sort(hashed.astype(np.uint64) << np.uint64(32) | owners)
    held_by = held_by[np.append(True, held_by[1:] != held_by[:-1])]
    shingle, owners = held_by >> np.uint64(32), held_by & np.uint64(0xFFFFFFFF)
    begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    often = np.diff(begins, append=len(shingle))
    order = np.argsort(often, kind="stable")  # shingles are numbered from the rarest on
    number = np.empty(len(order), np.uint64)
    number[order] = np.arange(len(order), dtype=np.uint64)
    own = np.sort(owners << np.uint64(32) | np.repeat(number, often)) & np.uint64(0xFFFFFFFF)
    owners, begins, often = owners.astype(np.int64), begins[order], often[order]
    sizes = np.bincount(owners, minlength=len(starts))
    own = np.split(own.astype(np.int64), np.cumsum(sizes)[:-1])
    may_lack = np.floor(sizes * (1 - threshold) + 1e-6).astype(np.int64)
    held = np.zeros(len(often), bool)

    def near(line: int, left: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(starts), bool)
        rare = own[line][: may_lack[line] + 1]
        counts = often[rare]
        seen[owners[np.repeat(begins[rare] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]] = True
        others = np.flatnonzero(seen & left)
        if not len(others):
            return others
        held[own[line]] = True
        firsts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(held[np.concatenate([own[x] for x in others])], firsts, dtype=np.int64)
        held[own[line]] = False
        return others[common >= threshold * (sizes[others] + sizes[line] - common)]

    return near


def links_within(lines: list[str], threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all lines whose similarity reaches ``threshold``."""
    hashed, starts = shingles(lines)
    search = in_table if len(lines) * len(hashed) <= TABLE else by_rare_shingles
    near_to, left = search(hashed, starts, threshold), np.ones(len(lines), bool)
    while left.any():
        root = int(np.argmax(left))
        left[root], queue = False, [root]
        while queue and left.any():
            near = near_to(queue.pop(), left)
            left[near] = False
            queue.extend(near.tolist())
            yield from ((root, x) for x in near.tolist())


def linked(threshold: float):
    """For ``mapInPandas`` over rows sorted by group and blocks: links between lines."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["least", "low", "high"]].to_numpy()
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
            rest = batch.iloc[edges[-1] :]
            yield from out(batch, edges)
        if rest is not None:
            yield from out(rest, [0, len(rest)])

    def out(batch: pd.DataFrame, edges: list[int]) -> Iterator[pd.DataFrame]:
        names, lines, found = batch["line_id"].tolist(), batch["line"].tolist(), []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                found += [(names[a + i], names[a + j]) for i, j in links_within(lines[a:b], threshold)]
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    return run


def similar_links(lines: DataFrame, firsts: DataFrame, threshold: float) -> DataFrame:
    """Links between distinct lines.

    ``lines`` has ``id``, ``line_id`` and ``line`` of every line, ``firsts`` the least ``id``
    of each ``line_id`` as ``first``. Buckets with the same least line are one group. Texts
    travel only for lines that share a bucket with another, once per group.
    """
    placed = lines.select("line_id", "line").mapInPandas(in_buckets, "bucket long, line_id long")
    placed = placed.repartition("bucket").sortWithinPartitions("bucket", "line_id")
    near = written(placed.mapInPandas(with_least, "line_id long, least long").distinct(), "near-lines")
    members = near.union(near.select("least", "least").distinct()).distinct()
    sizes = members.groupBy("least").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = written(members.join(sizes, "least"), "line-groups")
    wanted = members.select("line_id").distinct().join(firsts.select("line_id", "first"), "line_id")
    texts = lines.join(wanted, "line_id").where(F.col("id").eqNullSafe(F.col("first"))).select("line_id", "line").dropDuplicates(["line_id"])
    dealt = texts.join(members, "line_id")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("line_id", "line", "least", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    keys = ["least", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(linked(threshold), "a long, b long")


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``, its id, ``n_lines`` and the numbers of its lines to remove (``removed``).

    Lines are compared without white space at their ends; those without any other
    character don't count. Of all lines that are linked, by equality or a Jaccard
    similarity of at least ``threshold``, the first in the document with the least id
    stays. Rows that share an id lose the same lines; rows without an id keep all of theirs.
    Distinct lines are told apart by 64-bit hashes.
    """
    pieces = F.transform(F.split(text_of(text_column), "\n"), lambda x: F.btrim(x, F.lit(WHITE)))
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), pieces.alias("lines"))
    texts = texts.select("id", F.explode("lines").alias("line")).where("line <> ''").withColumn("line_id", F.xxhash64("line"))
    numbers = F.transform(pieces, lambda x: F.when(x != "", F.xxhash64(x)))
    rows = written(docs.select(F.col(f"`{id_column}`").alias("id"), numbers.alias("lines")), "line-numbers")
    lines = rows.select("id", F.posexplode("lines").alias("no", "line_id")).where("line_id IS NOT NULL")
    distinct = written(lines.groupBy("line_id").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-lines")
    roots = components(similar_links(texts, distinct, threshold))
    named = distinct.join(roots, distinct.line_id == roots.node, "left")
    named = written(named.where("copies > 1 or root is not null").select("line_id", "first", F.coalesce("root", "line_id").alias("root")), "line-components")
    stays = named.groupBy("root").agg(F.min("first").alias("stays"))
    found = lines.where("id IS NOT NULL").select("id", "no", "line_id").join(named.join(stays, "root").select("line_id", "root", "stays"), "line_id")
    groups = found.repartition("id").groupBy("id", "root", "stays").agg(F.sort_array(F.collect_set("no")).alias("lines"))
    others = F.when(F.col("id").eqNullSafe(F.col("stays")), F.slice("lines", F.lit(2), F.size("lines"))).otherwise(F.col("lines"))
    gone = groups.select("id", others.alias("lines")).groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("removed"))
    counted = rows.select("id", F.size(F.filter("lines", lambda x: x.isNotNull())).cast("long").alias("n_lines"))
    out = counted.join(gone.withColumnRenamed("id", "gone_id"), F.col("id").eqNullSafe(F.col("gone_id")), "left")
    return out.select(F.col("id").alias(id_column), "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def document_lines(spark, sf_dir: str) -> DataFrame:
    """Per document, its lines and which of them repeat another line or are much like one."""
    found = repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")

"""How outages spread and end: recoveries, codes that follow each other, shifts in rejects.

All work on record times, so the order in which records arrive doesn't matter. Messages
without a time, or where a producer counts without a known one, are left out as stated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded
from eventsieve.operators.triage import known_time
from eventsieve.session import fresh_folder

SECOND = 1_000_000  # microseconds
MINUTE = 60 * SECOND


def units(at: str, size: int) -> Column:
    """How many whole units of ``size`` microseconds lie before ``at``."""
    return ((F.col(at) - F.pmod(at, F.lit(size))) / size).cast("long")


def recovered_dead_letters(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Each dead letter with ``recovered_at``, the time of its producer's next valid event.

    ``messages`` has ``topic``, ``partition``, ``offset``, ``producer_key``, ``reason`` (NULL
    for valid events) and ``record_time``. The event must be later than the dead letter, by
    ``within_seconds`` at most; else, and for an unknown producer or time, ``recovered_at``
    is NULL. Copies of a dead letter give one row.

    A producer's messages are put in order minute by minute. What follows after a minute is
    read from one row per minute, so a busy producer is never sorted as a whole.
    """
    time = known_time("record_time")
    traced = messages.withColumn("_at", F.when(F.col("producer_key").isNotNull(), F.unix_micros(time)))
    columns = ["topic", "partition", "offset", "producer_key", "reason", "record_time"]
    unknown = traced.where("_at IS NULL AND reason IS NOT NULL").select(*columns, F.lit(None).cast("timestamp").alias("recovered_at"))

    traced = traced.where("_at IS NOT NULL").withColumn("_minute", units("_at", MINUTE))
    valid_at = F.when(F.col("reason").isNull(), F.col("_at"))
    firsts = traced.groupBy("producer_key", "_minute").agg(F.min(valid_at).alias("_first"))
    later = Window.partitionBy("producer_key").orderBy(F.col("_minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("producer_key", "_minute", F.min("_first").over(later).alias("_next_minutes"))
    same = Window.partitionBy("producer_key", "_minute").orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    dead = traced.withColumn("_same_minute", F.min(valid_at).over(same)).where("reason IS NOT NULL")
    found = dead.join(firsts, ["producer_key", "_minute"]).withColumn("_valid", F.coalesce("_same_minute", "_next_minutes"))
    in_time = F.col("_valid") - F.col("_at") <= within_seconds * SECOND
    recovered = found.select(*columns, F.when(in_time, F.timestamp_micros("_valid")).alias("recovered_at"))
    return recovered.union(unknown).dropDuplicates(["topic", "partition", "offset"])


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same sorted rows in batches that never part rows with equal ``keys``."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            done, rest = rows[~last], rows[last]
            if len(done):
                yield done
    if rest is not None:
        yield rest


def count_followers(rows: pd.DataFrame, before: Counter) -> tuple[list[tuple], Counter]:
    """Pairs by code among sorted ``rows`` of :func:`followers`, and the codes of the last tile.

    ``before`` has the codes of what came earlier in the tile that the first row is in.
    """
    tiles = rows[["who", "tile"]].ne(rows[["who", "tile"]].shift()).any(axis=1).cumsum().to_numpy() - 1
    # a row alone in its tile has no pair; the first and last tile may go on in other batches
    alone = (np.bincount(tiles) == 1)[tiles] & (tiles > 0) & (tiles < tiles[-1])
    rows, tile = rows[~alone], tiles[~alone]
    who, pos, old, events = (rows[c].to_numpy() for c in ("who", "pos", "old", "n"))
    here = np.arange(len(rows))
    new_tile = np.concatenate(([False], tile[1:] != tile[:-1]))
    new_pos = np.concatenate(([True], new_tile[1:] | (pos[1:] != pos[:-1])))
    tile_start = np.maximum.accumulate(np.where(new_tile, here, 0))
    in_first = tile == 0
    upto = np.where(old == 2, here, np.maximum.accumulate(np.where(new_pos, here, 0)))
    code, names = pd.factorize(rows["code"])
    signed = events * np.where(who == "", 1, -1)
    names = names.tolist()
    number = {name: i for i, name in enumerate(names)}
    found, after = [], Counter()
    for name in before.keys() | number.keys():
        total = np.concatenate(([0], np.cumsum(np.where((code == number.get(name, -1)) & (old == 0), events, 0))))
        seen = total[upto] - total[tile_start] + np.where(in_first, before[name], 0)
        for is_old in (False, True):
            pairs = np.zeros(len(names), np.int64)
            at = np.flatnonzero(((old > 0) == is_old) & (seen > 0))
            np.add.at(pairs, code[at], (signed * seen)[at])
            found += [(names[i], name, pairs[i]) if is_old else (name, names[i], pairs[i]) for i in np.flatnonzero(pairs)]
        after[name] = int(total[-1] - total[tile_start[-1]] + (before[name] if in_first[-1] else 0))
    return found, +after


def followers(places: DataFrame) -> DataFrame:
    """Counts pairs of events by code in rows of ``tile``s, without listing the pairs.

    Rows have ``who``, ``tile``, ``pos``, ``old``, ``code`` and ``n``, the number of events.
    An event is paired with those of its tile at lower positions. A row with ``old`` 2 stands for
    events before the tile and is paired with the tile's events at its own position as well. All positions of a tile pass one task in order,
    which keeps only a count per code. Pairs of one producer, ``who``, are taken off.
    """
    tile = ["tile", "who"]  # tiles first, as numbers are quick to sort

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, last, pairs = Counter(), None, Counter()
        for rows in whole_groups(batches, [*tile, "pos"]):
            goes_on = last == tuple(rows[tile].iloc[0])
            found, before = count_followers(rows, before if goes_on else Counter())
            last = tuple(rows[tile].iloc[-1])
            for code, next_code, n in found:
                pairs[code, next_code] += int(n)
            if len(pairs) > 100_000:
                yield as_rows(pairs)
                pairs.clear()
        yield as_rows(pairs)

    def as_rows(pairs: Counter) -> pd.DataFrame:
        return pd.DataFrame([(*codes, n) for codes, n in pairs.items()], columns=["code", "next_code", "pairs"])

    in_order = places.repartition(*tile).sortWithinPartitions(*tile, "pos", "old")
    counted = in_order.mapInPandas(run, "code string, next_code string, pairs long")
    return counted.groupBy("code", "next_code").agg(F.sum("pairs").alias("pairs")).where("pairs <> 0")


def code_cascades(events: DataFrame) -> DataFrame:
    """Which code follows which at another producer within a minute, and how much more often
    than by chance.

    ``events`` has ``producer_key``, ``record_time`` and ``errorCode``, one row per event; those
    without a producer or time don't count. ``pairs`` counts an event and a later one, by up
    to 60 seconds, of another producer; ``possible`` counts them whatever their times;
    ``lift`` is their ratio over that of all codes together.

    Pairs are counted, never listed: an event is met by those before it in its own minute,
    and by later ones in the next. They are counted over all events and then, to be taken
    off, over each producer's own. Events are read once; their counts go to a folder of their own.
    """
    timed = events.select("producer_key", folded(F.col("errorCode")).alias("code"), F.unix_micros(known_time("record_time")).alias("at"))
    counts = timed.where("producer_key IS NOT NULL AND at IS NOT NULL").groupBy("producer_key", "code", "at").agg(F.count("*").alias("n"))
    folder = fresh_folder(events.sparkSession, "event-counts")
    counts.write.parquet(folder)
    counts = events.sparkSession.read.schema(counts.schema).parquet(folder)

    minute = units("at", MINUTE)
    row = lambda tile, pos, old: F.struct(tile.alias("tile"), pos.alias("pos"), F.lit(old).alias("old"))
    rows = F.array(row(minute, F.col("at"), 0), row(minute + 1, F.col("at") + MINUTE, 2))
    who = F.array(F.lit(""), F.concat(F.lit("="), F.col("producer_key"))).alias("who")
    places = counts.select(who, "code", "n", rows.alias("rows")).select(F.explode("who").alias("who"), "code", "n", "rows").select("who", "code", "n", F.inline("rows"))
    pairs = followers(places)

    sizes = counts.groupBy("producer_key", "code").agg(F.sum("n").alias("n"))
    totals = sizes.groupBy("code").agg(F.sum("n").alias("total"))
    nexts = sizes.select("producer_key", F.col("code").alias("next_code"), F.col("n").alias("next_n"))
    own = sizes.join(nexts, "producer_key").groupBy("code", "next_code").agg(F.sum(F.col("n") * F.col("next_n")).alias("own"))
    possible = F.col("total") * F.col("next_total") - F.coalesce("own", F.lit(0))
    known = (
        pairs.join(totals, "code")
        .join(totals.select(F.col("code").alias("next_code"), F.col("total").alias("next_total")), "next_code")
        .join(own, ["code", "next_code"], "left")
        .select("code", "next_code", "pairs", possible.alias("possible"))
    )
    per_producer = sizes.groupBy("producer_key").agg(F.sum("n").cast("double").alias("n"))
    all_possible = per_producer.agg(F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).scalar()
    all_pairs = F.sum("pairs").over(Window.partitionBy(F.lit(0)))  # of the few rows left, one per pair of codes
    lift = (F.col("pairs") / F.col("possible")) / (all_pairs / all_possible)
    return known.select("code", "next_code", "pairs", "possible", lift.alias("lift"))


def likelihood(rejected: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Log-likelihood of so many rejects among so many records at their own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return sum(np.where(part > 0, part * np.log(part / records), 0.0) for part in (rejected, records - rejected))


def shifts(hours: np.ndarray, records: np.ndarray, rejected: np.ndarray, least_score: float) -> Iterator[tuple]:
    """Splits a producer's hours where its share of rejects changed most, then both parts alike."""
    n, x = np.concatenate(([0], np.cumsum(records))), np.concatenate(([0], np.cumsum(rejected)))
    parts = [(0, len(hours))]
    while parts:
        a, b = parts.pop()
        if b - a < 2:
            continue
        cut = np.arange(a + 1, b)
        n1, x1, n2, x2 = n[cut] - n[a], x[cut] - x[a], n[b] - n[cut], x[b] - x[cut]
        score = 2 * (likelihood(x1, n1) + likelihood(x2, n2) - likelihood(x[b] - x[a], n[b] - n[a]))
        best = int(np.argmax(score))
        if score[best] >= least_score:
            yield hours[cut[best]], x1[best] / n1[best], x2[best] / n2[best], score[best]
            parts += [(a, cut[best]), (cut[best], b)]


def reject_rate_shifts(messages: DataFrame, least_score: float = 12.0) -> DataFrame:
    """When each producer's share of rejected messages changed, and from what to what.

    ``messages`` has ``producer_key``, ``record_time`` and ``reason``, one row per record; those
    without a time don't count, and unknown producers are one. The score is twice the gain
    in log-likelihood of two shares over one. With 12, up to 2 producers in 100 show a
    shift in a week without any, and more over longer times.

    Messages are counted per hour first, so a task holds one producer's hours, not its messages.
    """
    timed = messages.withColumn("at", F.unix_micros(known_time("record_time")))
    hours = timed.withColumn("hour", units("at", 60 * MINUTE)).where("hour IS NOT NULL").groupBy("producer_key", "hour").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
    who = F.coalesce(F.concat(F.lit("="), F.col("producer_key")), F.lit(""))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["who"]):
            names, *counts = (rows[c].to_numpy() for c in ("who", "hour", "records", "rejected"))
            edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(rows)]
            found = [(names[a], *shift) for a, b in zip(edges, edges[1:]) for shift in shifts(*(c[a:b] for c in counts), least_score)]
            if found:
                yield pd.DataFrame(found, columns=["who", "hour", "share_before", "share_after", "score"])

    in_order = hours.withColumn("who", who).drop("producer_key").repartition("who").sortWithinPartitions("who", "hour")
    found = in_order.mapInPandas(search, "who string, hour long, share_before double, share_after double, score double")
    producer = F.when(F.col("who") != "", F.substring("who", 2, 2**31 - 1)).alias("producer_key")
    return found.select(producer, F.timestamp_seconds(F.col("hour") * 3600).alias("changed_at"), "share_before", "share_after", "score")

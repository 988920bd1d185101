"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.shared import written

#: A node with very many neighbours is joined in so many parts.
PARTS = 16


def with_least(links: DataFrame, by: str, least: DataFrame) -> DataFrame:
    """Adds each row's ``least`` of its ``by`` node, spreading the rows of one node."""
    spread = links.withColumn("part", F.pmod(F.xxhash64("a", "b"), F.lit(PARTS)))
    return spread.join(least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<long>"))), [by, "part"]).drop("part")


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (``node``, ``root``).

    ``links`` has two columns ``a`` and ``b`` of one integer type; direction, repeats and
    loops don't matter. This is a distributed union-find: in each round every node
    points its larger neighbours, then its smaller ones, at the least node it knows. The
    links become stars around the components' least nodes in a number of rounds that
    grows with the logarithm of the components' size.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        state = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = with_least(both, "a", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = written(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = with_least(larger, "a", least).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.union(least).distinct(), "links")

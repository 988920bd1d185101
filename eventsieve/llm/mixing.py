"""Mixing sources to target weights.

Documents get keys that are random but the same in every run. Each source is ordered by
key and read from the front until its budget is used up, starting again where the budget
is larger than the source. The order is kept by ranges of the keys: prefix sums over the
ranges' sizes tell in which range a source's budget ends, and only that range is looked
at row by row. So no text is moved, and no source has to fit anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.shared import free_name, plainly_named, text_of, written

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of keys in each source, as a power of two.
RANGE_BITS = 12


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with each one's ``target``.

    What a source would get beyond ``most`` times its size goes to the others by weight.
    Sources fill up in the order of size to weight; the first that doesn't fill sets the
    words per weight that the rest get.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - (F.sum("cap").over(everything) - F.sum("cap").over(rest))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest))
    level = level.withColumn("level", F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def size_of(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken`` words.

    The sources, by code point and a missing one last, have the given weights in turn and
    share ``share`` times all words. Each source's documents are taken whole, as often as
    its target allows, and the last round ends exactly at the target: the document there
    gives only the words still needed (equal rows share them). Documents without words
    are never taken from. Same-named columns of ``docs`` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    text = text_of(text_column)
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_column}`").cast("string"), text)
    source = F.col(f"`{source_column}`").cast("string")
    rows = written(docs.select(source.alias("source"), size_of(text).alias("size"), key.alias("key")), "sizes")
    rows = rows.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    plan = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = plan.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    plan = written(plan.withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")), "targets")

    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = ranges.withColumn("before", before)
    last = ranges.join(plan, ranges.source.eqNullSafe(plan.source)).where("before < rest and before + words >= rest").select(ranges.source.alias("last_source"), F.col("range").alias("last_range"), "before", "rest")
    in_last = rows.join(last, rows.source.eqNullSafe(last.last_source) & (rows.range == last.last_range)).groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies"), F.first("before").alias("before"), F.first("rest").alias("rest"))
    begun = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words")
    cut = in_last.withColumn("before", begun).where("before < rest and before + words >= rest").select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    plan = written(plan.join(cut, plan.source.eqNullSafe(cut.cut_source), "left").select("source", "source_size", "target", "rounds", "cut_key", "cut_words"), "cuts")

    name = free_name(docs, "plan")
    of = F.col(name)
    partly = F.when(key < of["cut_key"], F.col("size")).when(key == of["cut_key"], of["cut_words"]).otherwise(0)
    sized = docs.withColumn("size", size_of(text))
    out = sized.join(plan.select(F.struct("*").alias(name)), source.eqNullSafe(of["source"]))
    added = [of["source_size"].alias("source_size"), of["target"].alias("target"), (of["rounds"] * F.col("size") + partly).cast("long").alias("taken")]
    return out.select("*", *added).drop(name)


def mixed_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **how) -> DataFrame:
    """Each document as many times as :func:`mixed` takes from it, always whole: one that is
    taken in part stays whole, which adds less than a document to each source. All columns
    of ``docs`` are kept as they are."""
    plain, columns = plainly_named(docs, id_column, text_column, source_column)
    taken = mixed(plain, *columns, **how)
    times = F.ceil(F.try_divide("taken", "size")).cast("int")
    return taken.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), times))).select(plain.columns).toDF(*docs.columns)


def document_mix(spark, sf_dir: str) -> DataFrame:
    """Per document, how many of its words the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken")

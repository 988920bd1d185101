"""The templates behind error descriptions, learned from how often words stand where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.casefold import folded

#: Fixed words sent to every task; more are joined by a shuffle.
MAX_BROADCAST_WORDS = 200_000


def message_templates(events: DataFrame, least_events: int = 10, one_in: int = 2000) -> DataFrame:
    """Kinds of messages, with each word that varies replaced by ``*``.

    ``events`` has ``description`` and ``errorCode``. Only a description's first line counts. A
    word is fixed at its place if at least ``least_events`` events, and one in ``one_in`` of
    all, have it there in lines of as many words. Every event has exactly one template; a
    line without words has the empty one. ``lines`` and ``codes`` count distinct lines and codes.

    Equal lines are counted first and then treated as one, so a message that makes up a
    third of the topic costs one row. The counted lines are checkpointed, since they are
    read once to learn the words and once to apply them.
    """
    line = F.substring_index("description", "\n", 1).alias("line")
    counted = events.groupBy(line, folded(F.col("errorCode")).alias("code")).agg(F.count("*").alias("n")).checkpoint()
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    lines = counted.groupBy("line").agg(F.sum("n").alias("n"))
    split = lines.withColumn("words", F.filter(F.split("line", "[ \t]+"), lambda w: w != ""))
    words = split.select("line", "n", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    seen = words.groupBy("size", "place", "word").agg(F.sum("n").alias("n"))
    fixed = seen.where((F.col("n") >= least_events) & (F.col("n") * one_in >= total)).select("size", "place", "word", F.col("word").alias("fixed")).checkpoint()
    if fixed.count() <= MAX_BROADCAST_WORDS:
        fixed = F.broadcast(fixed)
    kept = words.join(fixed, ["size", "place", "word"], "left").select("line", F.struct("place", F.coalesce("fixed", F.lit("*")).alias("word")).alias("word"))
    template = F.array_join(F.transform(F.array_sort(F.collect_list("word")), lambda w: w["word"]), " ")
    templates = kept.groupBy("line").agg(template.alias("template"))

    known = counted.join(templates, "line", "left").withColumn("template", F.coalesce("template", F.lit("")))
    return known.groupBy("template").agg(F.sum("n").alias("events"), F.count_distinct("line").alias("lines"), F.count_distinct("code").alias("codes"))

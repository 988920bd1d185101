"""Quality rules whose cutoffs reject few good documents, with a guarantee.

Rules on a document's statistics need cutoffs. They are set on labelled documents, apart
for each stratum such as a language. All rules are tightened together, in an order that
doesn't depend on the documents they are tested on, as long as so few good documents are
rejected by any rule that, by the exact binomial distribution, their true share is over
the stated risk with a small chance only. Tests in a fixed order that end with the first
failure need no correction for their number, so the chance is shared among the strata
alone (Bonferroni's correction). Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.shared import text_of, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Each rule's statistic, in thousandths, and the value from which documents usually look bad.
RULES = {
    "symbols per character": ("1000 * n_symbols / greatest(word_chars, 1)", 20),
    "repeated lines per line": ("1000 * n_dup_lines / greatest(n_lines, 1)", 300),
    "repeated words per word": ("1000 * n_repeat_words / greatest(n_words, 1)", 300),
    "symbols per word": ("1000 * n_symbols / greatest(n_words, 1)", 100),
}
#: Statistics are compared by levels, which keep distinct values few without an upper end;
#: so many levels up, a statistic is twice as large.
STEPS = 8
#: Strata with so many good documents set a tenth of them aside, to see what is usual there.
AMPLE = 1000


def measured(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, in place of the column ``text``."""
    columns = [c for c in docs.columns if c != "text"]
    split = docs.select(
        *columns,
        F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counted = split.select(
        *columns, "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.withColumn("places", F.when(some, places).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))).drop("windows")
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    after = F.concat(F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))), none)
    before = F.concat(none, "places")
    same = F.zip_with("places", after, lambda a, b: F.struct(a["i"].alias("i"), a["h"].eqNullSafe(b["h"]).alias("next"), a["h"].alias("h")))
    both = F.zip_with(same, F.slice(before, 1, F.greatest(F.size("places"), F.lit(1))), lambda a, b: F.when(a["next"] | a["h"].eqNullSafe(b["h"]), a["i"]))
    repeated = ordered.withColumn("repeated", F.when(F.size("places") > 0, F.sort_array(F.array_compact(both))).otherwise(F.array().cast("array<int>"))).drop("places")
    gaps = F.zip_with("repeated", F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return repeated.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda n, x: n + x)).drop("repeated")


def most_beyond(n: Column, risk: Column, chance: Column) -> Column:
    """The largest k for which Binomial(n, risk) is at most k with no more than ``chance``; -1 if none."""
    start = F.struct((n * F.log1p(-risk)).alias("log_p"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def add(state: Column, j: Column) -> Column:
        below = state["below"] + F.exp(state["log_p"])
        step = F.log((n - j) / (j + 1)) + F.log(risk) - F.log1p(-risk)
        return F.struct((state["log_p"] + step).alias("log_p"), below.alias("below"), F.when(below <= chance, j).otherwise(state["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * risk).cast("long")), start, add, lambda s: s["k"])


def excess() -> Column:
    """How many levels a document is beyond what is usual, by the rule where it is most so."""
    return F.array_max(F.zip_with("levels", "usual", lambda level, usual: level - usual))


def cutoffs(good: DataFrame, risk: float, chance: float) -> DataFrame:
    """Per ``stratum``, each rule's ``usual`` level and the ``cutoff`` of the excess over them.

    Where more than one good document in a hundred is beyond a rule's usual level, that
    level is raised, so that the rule doesn't hold back the others.
    """
    good = written(good.select("stratum", "levels", (F.pmod(F.xxhash64("id"), F.lit(10)) == 0).alias("aside")), "good-documents")
    high = F.array(*(F.percentile_approx(F.when(F.col("aside"), F.col("levels")[i]), 0.99) for i in range(len(RULES))))
    strata = good.groupBy("stratum").agg((F.count("*") >= AMPLE).alias("ample"), high.alias("high"))
    usual = F.transform("high", lambda x: F.when(F.col("ample") & (x > 0), x).otherwise(F.lit(0)))
    tested = good.join(strata.withColumn("usual", usual), "stratum").where("not (ample and aside)")
    bars = tested.groupBy("stratum", "usual", excess().alias("excess")).count()
    group = Window.partitionBy("stratum")
    bars = bars.withColumn("n", F.sum("count").over(group)).withColumn("beyond", F.sum("count").over(group.orderBy(F.desc("excess"))) - F.col("count"))
    allowed = most_beyond(F.col("n"), F.lit(risk), F.lit(chance / max(strata.count(), 1)))
    sized = bars.select("stratum", "n").distinct().withColumn("allowed", allowed)
    return bars.join(sized, ["stratum", "n"]).where("beyond <= allowed").groupBy("stratum", "usual").agg(F.min("excess").alias("cutoff"))


def judged(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", risk: float = 0.01, chance: float = 0.05) -> DataFrame:
    """Per row of ``docs``: its id, the counts of its text, ``base_failed`` and ``kept``.

    ``labels`` has the id and ``quality``, 1 for good documents. At most a share ``risk``
    of the good documents of each stratum is rejected by all cutoffs together; the chance
    that this fails in any stratum is ``chance`` at most. A stratum with too few good
    documents to show this gets no cutoffs; with four strata, about 440 are enough. Documents of under 20 words or with over 30%
    of their words in repeated windows fail at once. A missing text has no words; a
    missing stratum counts as the empty one; labels without a document don't count. In
    strata with fewer than ``AMPLE`` good documents, all of them are tested and the usual
    level of each rule is its least; else a tenth of them sets these levels.
    """
    stratum = F.coalesce(F.col(f"`{stratum_column}`").cast("string"), F.lit(""))
    counts = measured(docs.select(F.col(f"`{id_column}`").alias("id"), stratum.alias("stratum"), text_of(text_column).alias("text")))
    levels = [F.ceil(STEPS * F.log2(F.greatest(F.expr(value), F.lit(1)) / bad)).cast("int") for value, bad in RULES.values()]
    counts = written(counts.withColumn("levels", F.array(*levels)), "document-counts")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    known = labels.where("quality = 1").select(F.col(f"`{id_column}`").alias("id")).distinct()
    found = written(cutoffs(counts.where(~base).join(known, "id", "left_semi"), risk, chance), "cutoffs")
    return counts.join(found, "stratum", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & F.coalesce(excess() <= F.col("cutoff"), F.lit(True))).alias("kept"),
    )


def document_verdicts(spark, sf_dir: str) -> DataFrame:
    """Per document, the counts that quality rules use and whether it is kept."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))

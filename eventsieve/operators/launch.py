"""Checking job command lines before any data is read.

A command line is a list of ``--name=value`` words, split at the first
``=``. Names are case-sensitive. The job needs ``errorCode``, ``inputTopic``,
``outputTopic`` and ``failureTopic``; ``runner`` may also be given. A start
is rejected with the first reason that applies, in this order:

``bad_argument``
    A word not starting with ``--`` or without ``=``.
``unknown_option``
    Any other name.
``repeated_option``
    A name given twice.
``missing_option``
    A required name absent (an empty command line misses all of them).

Values are kept verbatim; an empty value counts as given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Options of the routing job and the Spark names of their checked values.
REQUIRED_OPTIONS = {
    "errorCode": "error_code",
    "inputTopic": "input_topic",
    "outputTopic": "output_topic",
    "failureTopic": "failure_topic",
}
OPTIONAL_OPTIONS = ("runner",)


class LaunchError(ValueError):
    """The command line is not acceptable; the job must not start."""


@dataclass(frozen=True)
class LaunchOptions:
    error_code: str
    input_topic: str
    output_topic: str
    failure_topic: str


def _name(word: Column) -> Column:
    return F.substring_index(F.substring(word, 3, 1 << 30), "=", 1)


def _value(args: Column, name: str) -> Column:
    prefix = f"--{name}="
    hits = F.filter(args, lambda w: w.startswith(prefix))
    return F.substring(F.try_element_at(hits, F.lit(1)), len(prefix) + 1, 1 << 30)


def check_launches(launches: DataFrame, args_col: str = "args") -> DataFrame:
    """Add ``accepted``, ``reason`` and the four option values."""
    args = F.coalesce(F.col(args_col), F.array().cast("array<string>"))
    known = list(REQUIRED_OPTIONS) + list(OPTIONAL_OPTIONS)
    names = F.transform(args, _name)
    # A missing (NULL) word is as unusable as a malformed one.
    bad_argument = F.exists(
        args, lambda w: F.coalesce(~w.startswith("--") | (F.instr(w, "=") == 0), F.lit(True))
    )
    unknown = F.exists(names, lambda n: ~n.isin(*known))
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    missing = ~F.forall(
        F.array(*[F.lit(n) for n in REQUIRED_OPTIONS]), lambda r: F.array_contains(names, r)
    )
    reason = (
        F.when(bad_argument, F.lit("bad_argument"))
        .when(unknown, F.lit("unknown_option"))
        .when(repeated, F.lit("repeated_option"))
        .when(missing, F.lit("missing_option"))
    )
    out = launches.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    for option, column in REQUIRED_OPTIONS.items():
        out = out.withColumn(column, F.when(F.col("accepted"), _value(args, option)))
    return out


# Command lines already checked in this process.
_CHECKED: dict[tuple[str, ...], LaunchOptions | str] = {}


def parse_launch(spark: SparkSession, args: list[str]) -> LaunchOptions:
    """Check one command line at the entry point; raise :class:`LaunchError`
    if the job must not start. Uses the same rules as :func:`check_launches`,
    run over a one-row DataFrame."""
    key = tuple(args)
    if key not in _CHECKED:
        one = spark.createDataFrame([(list(args),)], "args array<string>")
        row = check_launches(one).first()
        if row["accepted"]:
            _CHECKED[key] = LaunchOptions(*(row[c] for c in REQUIRED_OPTIONS.values()))
        else:
            _CHECKED[key] = row["reason"]
    verdict = _CHECKED[key]
    if isinstance(verdict, str):
        raise LaunchError(f"job not started: {verdict}")
    return verdict


# Expected verdict on each recorded start, as DuckDB SQL over the view
# job_launches.
LAUNCH_OPTIONS_CHECK_SQL = """
WITH named AS (
  SELECT run_id, coalesce(args, []::VARCHAR[]) AS args,
         list_transform(coalesce(args, []::VARCHAR[]),
                        lambda w: CASE WHEN starts_with(w, '--') AND strpos(w, '=') > 0
                                       THEN substr(w, 3, strpos(w, '=') - 3) END) AS names
  FROM job_launches
), checked AS (
  SELECT run_id, args,
         CASE
           WHEN len(list_filter(args, lambda w: coalesce(NOT starts_with(w, '--') OR strpos(w, '=') = 0, true))) > 0
             THEN 'bad_argument'
           WHEN len(list_filter(names, lambda n: n NOT IN
                    ('errorCode', 'inputTopic', 'outputTopic', 'failureTopic', 'runner'))) > 0
             THEN 'unknown_option'
           WHEN len(list_distinct(names)) < len(names) THEN 'repeated_option'
           WHEN NOT list_has_all(names, ['errorCode', 'inputTopic', 'outputTopic', 'failureTopic'])
             THEN 'missing_option'
         END AS reason
  FROM named
)
SELECT run_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN substr(list_filter(args, lambda w: starts_with(w, '--errorCode='))[1], 13) END
         AS error_code,
       CASE WHEN reason IS NULL THEN substr(list_filter(args, lambda w: starts_with(w, '--inputTopic='))[1], 14) END
         AS input_topic,
       CASE WHEN reason IS NULL THEN substr(list_filter(args, lambda w: starts_with(w, '--outputTopic='))[1], 15) END
         AS output_topic,
       CASE WHEN reason IS NULL THEN substr(list_filter(args, lambda w: starts_with(w, '--failureTopic='))[1], 16) END
         AS failure_topic
FROM checked
"""

"""Mend dead letters whose meaning is beyond doubt.

Producers often break a contract in ways that leave no question what they meant: a quoted
timestamp, a number as an error code, ``errorcode`` for ``errorCode``, a member too many.
Such messages can be published after all. What has two readings stays dead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.contract import Contract
from eventsieve.functions.json_text import UNLIMITED
from eventsieve.functions.plan_fence import fence
from eventsieve.operators.route import event_json
from eventsieve.operators.verdicts import with_kinds

NUMBER_KINDS = ("integer", "overflow", "number")
#: A JSON number: sign, whole part, fraction and exponent.
NUMBER = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
#: In a JSON text, what stands before the next number (strings as wholes), and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_number(text: Column) -> Column:
    """The 64-bit integer that a JSON number stands for, in any notation: 1.5e3 is 1500.

    NULL if the text is no JSON number, has a fraction or doesn't fit. Digits are moved as
    text, so numbers of any length are exact.
    """
    part = lambda i: F.regexp_extract(text, NUMBER, i)
    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(4) == "", 0).otherwise(part(4).try_cast("bigint"))
    zeros = exponent - F.length(part(3)) + F.length(digits) - F.length(short)
    fits = zeros.between(0, 19) & (F.length(short) <= 19)
    value = F.concat(part(1), short, F.repeat(F.lit("0"), F.when(fits, zeros.cast("int")))).try_cast("bigint")
    return F.when(text.rlike(NUMBER), F.when(short == "", F.lit(0).cast("bigint")).otherwise(F.when(fits, value)))


def _named_like(name: str) -> Column:
    """The member that stands for ``name``: itself, or the only one that differs in ASCII case."""
    alike = F.filter(F.map_keys("kinds"), lambda k: F.translate(k, UPPER, LOWER) == name.translate(str.maketrans(UPPER, LOWER)))
    return F.when(F.map_contains_key("kinds", F.lit(name)), F.lit(name)).when(F.size(alike) == 1, F.try_element_at(alike, F.lit(1)))


def _mended(member: Column, json_type: str) -> Column:
    """A member's value as its declared type, NULL if that isn't beyond doubt."""
    kind, text = member["kind"], member["text"]
    if json_type == "string":
        return F.when(kind.isin("string", *NUMBER_KINDS), text)
    if json_type == "integer":
        return F.when(kind.isin("string", *NUMBER_KINDS), whole_number(text))
    if json_type == "number":
        return F.when(kind.isin(*NUMBER_KINDS), text.try_cast("double"))
    return F.when(kind == "boolean", text.try_cast("boolean"))


def repaired_dead_letters(classified: DataFrame, contract: Contract) -> DataFrame:
    """The rejected messages that these repairs make valid, with the repaired event as ``value``.

    A member that is missing is taken from the only one whose name differs in ASCII case.
    Members that the contract doesn't declare are dropped. A number becomes text as it was
    written where text is wanted, and text that is a JSON number counts as that number where
    an integer is wanted. The last of repeated members counts. Other columns stay, but
    ``event`` goes. Messages are repaired one by one, without a shuffle.
    """
    if set(contract.required) != set(contract.names):
        raise ValueError("only a contract that requires all its members tells what a message lacks")
    kept = [c for c in classified.columns if c not in ("value", "event")]
    dead = with_kinds(classified.where(F.col("reason").isin("required", "type", "unknown_field", "overflow")).drop("event"))
    # Spark's JSON functions rewrite numbers (1.50 as 1.5), so they are quoted before they are read.
    quoted = F.regexp_replace("value", NEXT_NUMBER, '$1"$2"')
    dead = dead.withColumn("_texts", F.map_entries(F.from_json(quoted, "map<string, string>", UNLIMITED)))

    def member(name: str) -> Column:
        chosen = _named_like(name)
        text = F.try_element_at(F.filter("_texts", lambda e: e["key"] == chosen), F.lit(-1))["value"]
        return F.struct(F.try_element_at("kinds", chosen).alias("kind"), text.alias("text")).alias(name)

    found = fence(dead.select(*kept, F.struct(*map(member, contract.names)).alias("_found")))
    mended = fence(found.select(*kept, F.struct(*(_mended(F.col("_found")[n], t).alias(n) for n, t in contract.members)).alias("_event")))
    whole = [F.col("_event")[n].isNotNull() for n in contract.names]
    return mended.where(reduce(Column.__and__, whole, F.lit(True))).select(*kept, event_json(contract, F.col("_event")).alias("value"))

"""Validate messages against a contract.

Every message gets the first rule it breaks, in this order:

``malformed``
    NULL, or not exactly one well-formed JSON value.
``not_object``
    The root is an array, a scalar or ``null``.
``required``
    A required member is absent. Names compare exactly.
``type``
    A declared member has the wrong JSON type. JSON ``null`` is a wrong type,
    and an integer member must be written without fraction or exponent.
``unknown_field``
    A member the contract does not declare. The plain JSON Schema lets these
    through; typed events cannot hold them, so they are dead-lettered unless
    the caller allows unknown members.
``overflow``
    An integer member outside the signed 64-bit range.

With a repeated member name the last occurrence counts. The work is one
variant parse per message: the wrapped parse of :mod:`json_text` both flags
malformed text and yields the document. Most messages are valid, and a valid
message has exactly one variant schema (every member present with its
canonical type, nothing else), so one ``schema_of_variant`` comparison
settles them. Only the others have their members read as a
``map<string, variant>`` and checked one by one; texts containing ``]`` get
one extra parse, and integer members that do not fit 64 bits have their token
text read back to tell ``overflow`` from ``type``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.contract import Contract, quoted
from eventsieve.functions.json_text import (
    UNLIMITED,
    INTEGER_TOKEN,
    first_element,
    malformed_flag,
    wrapped_parse,
)
from eventsieve.functions.plan_fence import fence

REASONS = ("malformed", "not_object", "required", "type", "unknown_field", "overflow")

_WRAPPED = "_vc_wrapped"
_DOC = "_vc_doc"
_MALFORMED = "_vc_malformed"
_COMPLETE = "_vc_complete"
_OBJ = "_vc_members"


def _member_type_col(i: int) -> str:
    return f"_vc_type_{i}"


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _with_facts(df: DataFrame, contract: Contract, value_col: str) -> DataFrame:
    """Add the parse and the per-member type names as internal columns."""
    text = F.col(value_col)
    df = df.withColumn(_WRAPPED, wrapped_parse(text))
    df = df.withColumn(_DOC, first_element(F.col(_WRAPPED)))
    df = df.withColumn(_MALFORMED, malformed_flag(text, F.col(_WRAPPED), F.col(_DOC)))
    if contract.complete_schema is None:
        complete = F.lit(False)
    else:
        complete = F.coalesce(F.schema_of_variant(F.col(_DOC)) == F.lit(contract.complete_schema), F.lit(False))
    df = df.withColumn(_COMPLETE, F.when(~F.col(_MALFORMED), complete).otherwise(F.lit(False)))
    df = df.withColumn(
        _OBJ,
        F.when(
            ~F.col(_MALFORMED) & ~F.col(_COMPLETE),
            F.try_variant_get(F.col(_DOC), "$", "map<string, variant>"),
        ),
    )
    for i, (name, _) in enumerate(contract.members):
        df = df.withColumn(
            _member_type_col(i),
            F.schema_of_variant(F.try_element_at(F.col(_OBJ), F.lit(name))),
        )
    # Token text of integer members stored as DECIMAL or DOUBLE (a fraction,
    # an exponent or an integer beyond 64 bits). from_json has no generated
    # code, so it gets a projection of its own and the main checks stay in
    # one whole-stage-generated span; it only runs for those rare members.
    integers = [(i, n) for i, (n, t) in enumerate(contract.members) if t == "integer"]
    if integers:
        fields = ", ".join(f"{quoted(n)}: string" for _, n in integers)
        tokens = F.from_json(F.col(value_col), f"struct<{fields}>", UNLIMITED)
        for i, name in integers:
            t = F.col(_member_type_col(i))
            df = df.withColumn(
                _token_col(i), F.when(t.startswith("DECIMAL") | (t == "DOUBLE"), tokens.getField(name))
            )
    return df


def _token_col(i: int) -> str:
    return f"_vc_token_{i}"


def _integer_state(contract: Contract, value_col: str, i: int) -> Column:
    """'ok', 'type' or 'overflow' for a present integer member."""
    t = F.col(_member_type_col(i))
    token = F.col(_token_col(i))
    return (
        F.when(t == "BIGINT", F.lit("ok"))
        .when(
            t.startswith("DECIMAL") | (t == "DOUBLE"),
            F.when(token.rlike(INTEGER_TOKEN), F.lit("overflow")).otherwise(F.lit("type")),
        )
        .otherwise(F.lit("type"))
    )


def _member_checks(contract: Contract, value_col: str):
    """Per-member Columns: (name, present, wrong_type, overflow)."""
    checks = []
    for i, (name, json_type) in enumerate(contract.members):
        t = F.col(_member_type_col(i))
        present = t.isNotNull()
        if json_type == "string":
            wrong, overflow = t != "STRING", F.lit(False)
        elif json_type == "boolean":
            wrong, overflow = t != "BOOLEAN", F.lit(False)
        elif json_type == "number":
            wrong = ~((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"))
            overflow = F.lit(False)
        else:
            state = _integer_state(contract, value_col, i)
            wrong, overflow = state == "type", state == "overflow"
        checks.append((name, present, present & wrong, present & overflow))
    return checks


def _absent(contract: Contract, name: str) -> Column:
    if name in contract.names:
        return F.col(_member_type_col(contract.names.index(name))).isNull()
    return F.try_element_at(F.col(_OBJ), F.lit(name)).isNull()


def _unknown_names(contract: Contract) -> Column:
    """Member names the contract does not declare (map keys are distinct)."""
    declared = F.array(*[F.lit(n) for n in contract.names]).cast("array<string>")
    return F.array_except(F.map_keys(F.col(_OBJ)), declared)


def _reason(contract: Contract, value_col: str, allow_unknown: bool) -> Column:
    checks = _member_checks(contract, value_col)
    missing = _any([_absent(contract, n) for n in contract.required])
    wrong_type = _any([c[2] for c in checks])
    overflow = _any([c[3] for c in checks])
    unknown = F.size(_unknown_names(contract)) > 0
    reason = (
        F.when(F.col(_MALFORMED), F.lit("malformed"))
        .when(F.col(_COMPLETE), F.lit(None).cast("string"))
        .when(F.col(_OBJ).isNull(), F.lit("not_object"))
        .when(missing, F.lit("required"))
        .when(wrong_type, F.lit("type"))
    )
    if not allow_unknown:
        reason = reason.when(unknown, F.lit("unknown_field"))
    return reason.when(overflow, F.lit("overflow"))


def _event(contract: Contract) -> Column:
    """Typed event cast from the document; exact for valid rows, whose
    member types were checked. Members it does not declare are ignored."""
    return F.try_variant_get(F.col(_DOC), "$", f"struct<{contract.struct_ddl}>")


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_vc_")])


def classify(
    df: DataFrame,
    contract: Contract,
    value_col: str = "value",
    allow_unknown: bool = False,
) -> DataFrame:
    """Add ``reason`` (first broken rule, NULL when valid) and ``event``
    (typed members when valid, else NULL). Other columns pass through.

    With ``allow_unknown`` members the contract does not declare are
    ignored instead of giving ``unknown_field``.
    """
    df = _with_facts(df, contract, value_col)
    df = df.withColumn("reason", _reason(contract, value_col, allow_unknown))
    df = df.withColumn("event", F.when(F.col("reason").isNull(), _event(contract)))
    return fence(_drop_internal(df))


def flag_malformed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``malformed``: the text is NULL or not exactly one JSON value."""
    wrapped = wrapped_parse(F.col(value_col))
    flagged = (
        df.withColumn(_WRAPPED, wrapped)
        .withColumn("malformed", malformed_flag(F.col(value_col), F.col(_WRAPPED)))
        .drop(_WRAPPED)
    )
    return fence(flagged)


def violations(df: DataFrame, contract: Contract, value_col: str = "value") -> DataFrame:
    """One row per broken rule of each message, ``is_valid``/``field``/``rule``.

    A malformed or non-object message gives one row with ``field`` NULL. A
    valid message gives one row with ``is_valid`` true and ``field``/``rule``
    NULL. Otherwise each absent required member, each present member of the
    wrong type, each distinct unknown member name and each out-of-range
    integer gives a row.
    """
    df = _with_facts(df, contract, value_col)
    checks = _member_checks(contract, value_col)

    def item(field: Column, rule: str) -> Column:
        return F.struct(field.cast("string").alias("field"), F.lit(rule).alias("rule"))

    def when_item(cond: Column, field: str, rule: str) -> Column:
        return F.when(cond, item(F.lit(field), rule))

    per_member = (
        [when_item(_absent(contract, n), n, "required") for n in contract.required]
        + [when_item(c[2], c[0], "type") for c in checks]
    )
    overflow_items = [when_item(c[3], c[0], "overflow") for c in checks]
    unknown_items = F.transform(_unknown_names(contract), lambda k: item(k, "unknown_field"))
    no_items = F.array().cast("array<struct<field: string, rule: string>>")
    items = (
        F.when(F.col(_MALFORMED), F.array(item(F.lit(None), "malformed")))
        .when(F.col(_COMPLETE), no_items)
        .when(F.col(_OBJ).isNull(), F.array(item(F.lit(None), "not_object")))
        .otherwise(
            F.concat(
                F.array_compact(F.array(*per_member)),
                unknown_items,
                F.array_compact(F.array(*overflow_items)),
            )
        )
    )
    df = df.withColumn("_vc_items", items)
    keep = [F.col(f"`{c}`") for c in df.columns if not c.startswith("_vc_")]
    df = fence(df.select(*keep, "_vc_items", (F.size("_vc_items") == 0).alias("is_valid")))
    return df.select(
        *keep,
        "is_valid",
        F.explode_outer("_vc_items").alias("_vc_item"),
    ).select(
        *keep,
        "is_valid",
        F.col("_vc_item.field").alias("field"),
        F.col("_vc_item.rule").alias("rule"),
    )


def schema_verdict(classified: DataFrame) -> DataFrame:
    """Verdict of the plain JSON Schema on classified rows.

    ``schema_valid``: the plain schema accepts the message, which it does for
    unknown members and out-of-range integers too. ``would_fail``: accepted
    by the schema but impossible to turn into a typed event.
    """
    r = F.col("reason")
    lenient = r.isin("unknown_field", "overflow")
    return classified.withColumn("schema_valid", r.isNull() | lenient).withColumn(
        "would_fail", F.coalesce(lenient, F.lit(False))
    )

"""Judge messages by several contracts, or by the one in force when each was recorded.

:mod:`eventsieve.operators.validate` builds its checks for one contract that is known
beforehand. Here the contract is data: each message is parsed once into the kinds of its
members, and any contract is then held against these kinds, whether it is the same for all
rows or comes from a join.

The kinds are ``string``, ``boolean``, ``integer`` (written without fraction or exponent),
``overflow`` (such an integer outside 64 bits), ``number`` (any other), ``null``, ``object``
and ``array``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.contract import Contract, analyse_documents
from eventsieve.functions.json_text import INTEGER_TOKEN, UNLIMITED, first_element, malformed_flag, wrapped_parse
from eventsieve.functions.plan_fence import fence

#: Days of contract history that are sent to every task; a longer history is joined by a shuffle.
MAX_BROADCAST_DAYS = 100_000


def with_kinds(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``malformed`` and ``kinds``, a map from each member's name to its kind, which is
    NULL unless the message is an object. The last of repeated members counts."""
    text = F.col(value_col)
    parsed = df.withColumn("_kd_wrapped", wrapped_parse(text)).withColumn("_kd_doc", first_element(F.col("_kd_wrapped")))
    parsed = parsed.withColumn("malformed", malformed_flag(text, F.col("_kd_wrapped"), F.col("_kd_doc")))
    members = F.when(~F.col("malformed"), F.try_variant_get("_kd_doc", "$", "map<string, variant>"))
    parsed = parsed.withColumn("_kd_types", F.transform_values(members, lambda _, v: F.schema_of_variant(v)))
    # A number that a variant doesn't hold as BIGINT is told by its text, read again only then.
    other_number = lambda t: t.startswith("DECIMAL") | (t == "DOUBLE")
    texts = F.map_entries(F.from_json(text, "map<string, string>", UNLIMITED))
    parsed = parsed.withColumn("_kd_texts", F.when(F.exists(F.map_values("_kd_types"), other_number), texts))

    def kind(name: Column, t: Column) -> Column:
        written = F.try_element_at(F.filter("_kd_texts", lambda e: e["key"] == name), F.lit(-1))["value"]
        number = F.when(written.rlike(INTEGER_TOKEN), "overflow").otherwise("number")
        return F.when(t == "STRING", "string").when(t == "BIGINT", "integer").when(t == "BOOLEAN", "boolean").when(other_number(t), number).when(t == "VOID", "null").when(t.startswith("OBJECT"), "object").otherwise("array")

    parsed = parsed.withColumn("kinds", F.transform_values("_kd_types", kind))
    return fence(parsed.drop("_kd_wrapped", "_kd_doc", "_kd_types", "_kd_texts"))


def verdict(declared: Column, required: Column) -> Column:
    """The first rule that a row of :func:`with_kinds` breaks, NULL if it breaks none.

    ``declared`` maps the contract's member names to JSON types; ``required`` lists names.
    """
    kinds = F.map_entries("kinds")
    declared_type = lambda member: F.try_element_at(declared, member["key"])

    def wrong(member: Column) -> Column:
        t, kind = declared_type(member), member["value"]
        fits = (kind == t) | ((t == "integer") & (kind == "overflow")) | ((t == "number") & kind.isin("integer", "overflow"))
        return t.isNotNull() & ~fits

    return (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("kinds").isNull(), "not_object")
        .when(F.exists(required, lambda name: ~F.map_contains_key("kinds", name)), "required")
        .when(F.exists(kinds, lambda m: F.coalesce(wrong(m), F.lit(False))), "type")
        .when(F.exists(kinds, lambda m: declared_type(m).isNull()), "unknown_field")
        .when(F.exists(kinds, lambda m: (m["value"] == "overflow") & (declared_type(m) == "integer")), "overflow")
    )


def verdict_under(contract: Contract) -> Column:
    """:func:`verdict` under one loaded contract."""
    declared = F.map_from_arrays(F.array(*map(F.lit, contract.names)).cast("array<string>"), F.array(*(F.lit(t) for _, t in contract.members)).cast("array<string>"))
    return verdict(declared, F.array(*map(F.lit, contract.required)).cast("array<string>"))


def contracts_by_day(documents: DataFrame, until: Column) -> DataFrame:
    """The usable contracts and when each was in force, a row per UTC day of that time.

    A contract is in force from ``registered_at`` until the next usable one is registered;
    the last one's time ends with ``until``. Of contracts registered together the one with
    the greatest ``schema_id`` counts.
    """
    usable = analyse_documents(documents).where("usable")
    history = Window.orderBy("registered_at", "schema_id")  # a registry has few rows
    ends = F.lead("registered_at").over(history)
    declared = F.map_from_arrays("member_names", "member_types")
    spans = usable.select("schema_id", declared.alias("declared"), F.col("required_names").alias("required"), F.col("registered_at").alias("since"), ends.alias("ends"))
    last_day = F.greatest(F.to_date("since"), F.to_date(F.coalesce("ends", until)))
    return spans.where("ends IS NULL OR ends > since").withColumn("day", F.explode(F.sequence(F.to_date("since"), last_day)))


def judge_in_force(messages: DataFrame, documents: DataFrame, time_col: str = "record_time", value_col: str = "value") -> DataFrame:
    """Adds the ``schema_id`` in force at each message's time and its ``reason`` under it.

    Messages older than the first usable contract get no ``schema_id`` and the reason
    ``no_contract``. Each message meets only the contracts of its own day.
    """
    newest = messages.agg(F.max(time_col)).first()[0]
    contracts = contracts_by_day(documents, F.lit(newest)).withColumnRenamed("schema_id", "_in_force")
    if contracts.count() <= MAX_BROADCAST_DAYS:
        contracts = F.broadcast(contracts)
    time = F.col(time_col)
    in_force = (F.to_date(time) == F.col("day")) & (time >= F.col("since")) & (F.col("ends").isNull() | (time < F.col("ends")))
    judged = with_kinds(messages, value_col).join(contracts, in_force, "left")
    reason = F.when(F.col("_in_force").isNull(), "no_contract").otherwise(verdict(F.col("declared"), F.col("required")))
    return judged.select(*(f"`{c}`" for c in messages.columns), F.col("_in_force").alias("schema_id"), reason.alias("reason"))

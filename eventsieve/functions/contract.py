"""Message contracts: flat JSON Schema (draft-04) documents.

A contract lists the members of an event object (``properties``), their JSON
types and which of them are ``required``. The jobs enforce a deliberately
small dialect: the keywords ``$schema``, ``title``, ``description``, ``type``,
``properties`` and ``required`` at the root or inside a property, a root
``type`` of ``object``, and property types ``string``, ``integer``, ``number``
and ``boolean``. Anything else is refused before a job starts, rather than
silently ignored.

:func:`analyse_documents` checks a whole column of documents with Spark's
JSON functions (the ``contract_load`` report). :func:`load_contract` runs the
same check on one document, collects its one-row answer and returns a
:class:`Contract`, or raises :class:`ContractError`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.json_text import is_malformed

# Keywords a contract may use, at its root or inside a property.
ALLOWED_KEYWORDS = ("$schema", "title", "description", "type", "properties", "required")

# JSON Schema property types the jobs enforce, and their Spark types.
SPARK_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "DOUBLE",
    "boolean": "BOOLEAN",
}

# The error-event contract the routing job enforces: four required members.
ERROR_EVENT_SCHEMA = """{
  "$schema": "http://json-schema.org/draft-04/schema#",
  "type": "object",
  "properties": {
    "errorCode": {
      "type": "string"
    },
    "timestamp": {
      "type": "integer"
    },
    "description": {
      "type": "string"
    },
    "moreInfo": {
      "type": "string"
    }
  },
  "required": [
    "errorCode",
    "timestamp",
    "description",
    "moreInfo"
  ]
}"""


class ContractError(ValueError):
    """The contract document cannot be enforced; the job must not start."""


@dataclass(frozen=True)
class Contract:
    """A usable contract: members in document order, with their JSON types."""

    members: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    # Spark's schema_of_variant of an object holding every member with its
    # canonical variant type; a message with exactly this schema is valid.
    complete_schema: str | None = None

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.members)

    def json_type(self, name: str) -> str:
        return dict(self.members)[name]

    @property
    def struct_ddl(self) -> str:
        """Spark DDL of the typed event, members in declaration order."""
        return ", ".join(f"{quoted(n)}: {SPARK_TYPES[t]}" for n, t in self.members)

    def sample_document(self) -> str:
        """A valid message holding every member (integers as 0, strings
        empty, booleans true)."""
        samples = {"string": "", "integer": 0, "number": 0, "boolean": True}
        return json.dumps({n: samples[t] for n, t in self.members})


def quoted(name: str) -> str:
    """A member name as a field name in a type's text."""
    return "`" + name.replace("`", "``") + "`"


def _in_list(col: Column, values: tuple[str, ...]) -> Column:
    return col.isin(*values)


def analyse_documents(docs: DataFrame, text_col: str = "document") -> DataFrame:
    """Add ``usable``, ``reason``, ``fields``, ``required`` and the member
    arrays ``member_names``/``member_types`` to a DataFrame of documents.

    ``reason`` is the first of: ``empty`` (blank text), ``malformed`` (not
    one JSON object), ``unsupported_keyword`` (a keyword outside the dialect,
    or ``properties``, a property definition or ``required`` of the wrong
    kind), ``not_object`` (root type is not ``object``), ``unsupported_type``;
    NULL when the contract is usable.
    ``fields`` is ``'name TYPE'`` per property in document order joined by
    ``', '`` and ``required`` the required names joined the same way; both are
    NULL for unusable documents.
    """
    text = F.col(text_col)
    no_names = F.array().cast("array<string>")
    # Stage 1: the root members as raw JSON text, parsed once per document.
    staged = docs.withColumn(
        "_cd_root", F.from_json(text, "struct<type: string, properties: string, required: string>")
    )
    props_text = F.col("_cd_root.properties")
    required_text = F.col("_cd_root.required")
    staged = staged.select(
        "*",
        F.json_object_keys(text).alias("_cd_root_keys"),
        F.json_object_keys(props_text).alias("_cd_prop_keys"),
        F.from_json(props_text, "map<string, string>").alias("_cd_prop_map"),
        F.from_json(required_text, "array<string>").alias("_cd_required"),
        F.schema_of_variant(F.try_parse_json(required_text)).alias("_cd_required_schema"),
    )
    # Stage 2: one struct per property, in document order. A repeated name
    # keeps its first position and its last definition.
    def last_definition(name: Column) -> Column:
        matches = F.filter(F.map_entries(F.col("_cd_prop_map")), lambda e: e.getField("key") == name)
        return F.try_element_at(matches, F.lit(-1)).getField("value")

    staged = staged.withColumn(
        "_cd_props",
        F.transform(
            F.coalesce(F.array_distinct(F.col("_cd_prop_keys")), no_names),
            lambda n: F.struct(n.alias("name"), last_definition(n).alias("definition")),
        ),
    )
    # Stage 3: each property's keywords and declared type.
    staged = staged.withColumn(
        "_cd_props",
        F.transform(
            F.col("_cd_props"),
            lambda p: F.struct(
                p.getField("name").alias("name"),
                F.json_object_keys(p.getField("definition")).alias("keys"),
                F.from_json(p.getField("definition"), "struct<type: string>").getField("type").alias("type"),
            ),
        ),
    )

    def bad_keys(keys: Column) -> Column:
        return F.exists(F.coalesce(keys, no_names), lambda k: ~_in_list(k, ALLOWED_KEYWORDS))

    props = F.col("_cd_props")
    required_list = F.col("_cd_required")
    required_schema = F.col("_cd_required_schema")
    bad_properties = props_text.isNotNull() & F.col("_cd_prop_keys").isNull()
    bad_prop_keyword = F.exists(props, lambda p: p.getField("keys").isNull() | bad_keys(p.getField("keys")))
    # required: absent, or an array of strings (an empty array is ARRAY<VOID>).
    good_required = required_text.isNull() | (
        ((required_schema == "ARRAY<STRING>") | ((required_schema == "ARRAY<VOID>") & (F.size(required_list) == 0)))
        & ~F.exists(required_list, lambda r: r.isNull())
    )
    type_mapping = F.create_map(*[x for k, v in SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))])
    bad_type = F.exists(
        props, lambda p: F.coalesce(~_in_list(p.getField("type"), tuple(SPARK_TYPES)), F.lit(True))
    )

    reason = (
        F.when(text.isNull() | (F.regexp_replace(text, r"[ \t\n\r]", "") == ""), F.lit("empty"))
        .when(is_malformed(text) | F.col("_cd_root_keys").isNull(), F.lit("malformed"))
        .when(
            bad_keys(F.col("_cd_root_keys")) | bad_properties | bad_prop_keyword
            | ~F.coalesce(good_required, F.lit(False)),
            F.lit("unsupported_keyword"),
        )
        .when(F.coalesce(F.col("_cd_root.type") != "object", F.lit(True)), F.lit("not_object"))
        .when(bad_type, F.lit("unsupported_type"))
    )
    out = staged.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    usable = F.col("usable")
    out = (
        out.withColumn("member_names", F.when(usable, F.transform(props, lambda p: p.getField("name"))))
        .withColumn("member_types", F.when(usable, F.transform(props, lambda p: p.getField("type"))))
        .withColumn(
            "fields",
            F.when(
                usable,
                F.array_join(
                    F.transform(
                        props,
                        lambda p: F.concat_ws(" ", p.getField("name"), type_mapping[p.getField("type")]),
                    ),
                    ", ",
                ),
            ),
        )
        .withColumn("required", F.when(usable, F.array_join(F.coalesce(required_list, no_names), ", ")))
        .withColumn("required_names", F.when(usable, F.coalesce(required_list, no_names)))
    )
    return out.drop(*[c for c in out.columns if c.startswith("_cd_")])


# Contracts already checked in this process, by document text.
_LOADED: dict[str, Contract] = {}


def load_contract(spark: SparkSession, document: str = ERROR_EVENT_SCHEMA) -> Contract:
    """Check one contract document once, on the driver, before a job starts.

    The check is the same Spark expression as :func:`analyse_documents`, run
    over a one-row DataFrame. Raises :class:`ContractError` with the reason
    when the document is not usable.
    """
    if document in _LOADED:
        return _LOADED[document]
    one = spark.createDataFrame([(document,)], "document string")
    row = analyse_documents(one).select(
        "reason", "member_names", "member_types", "required_names"
    ).first()
    if row["reason"] is not None:
        raise ContractError(f"contract cannot be enforced: {row['reason']}")
    contract = Contract(
        members=tuple(zip(row["member_names"], row["member_types"])),
        required=tuple(row["required_names"]),
    )
    if set(contract.required) <= set(contract.names):  # else no message with just these members is valid
        sample = spark.createDataFrame([(contract.sample_document(),)], "doc string")
        complete = sample.select(F.schema_of_variant(F.parse_json("doc"))).first()[0]
        contract = Contract(contract.members, contract.required, complete)
    _LOADED[document] = contract
    return contract

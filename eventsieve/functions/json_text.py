"""Strict JSON checks built from Spark's own JSON functions.

Spark's variant parser (``try_parse_json``) is strict about tokens: it rejects
single quotes, ``NaN`` and ``Infinity``, leading zeros, raw control
characters in strings, comments and trailing commas, and it only skips the
four JSON white-space characters. It does, however, stop after the first
value and ignore what follows. Two wrappers close that gap:

* ``[`` + text + ``]`` parses to an array with exactly one element only when
  nothing but white space or a closing ``]`` follows the first value (an
  empty or blank text gives an empty array).
* ``{"v":`` + text + ``}`` fails whenever a ``]`` follows the value.

The first parse is kept and its element becomes the parsed document, so a
well-formed message is parsed once; the second parse only runs for texts that
contain a ``]`` at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: The longest text that a JVM can hold; JSON itself sets no limits.
NO_LIMIT = str(2**31 - 1)
#: Limits of Spark's JSON parser that ``from_json`` lets callers lift. Nesting stays
#: limited to 1,000 levels: the parser calls itself for each, and a message with
#: thousands would end the job.
UNLIMITED = {"maxNumLen": NO_LIMIT, "maxStringLen": NO_LIMIT}
STRICT = UNLIMITED | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column) -> Column:
    """Variant of the text's first value, or NULL when it holds an invalid token.

    Very long numbers and strings are beyond the default parser's limits, so what
    it rejects is tried again without them.
    """
    return F.coalesce(F.try_parse_json(text), F.from_json(text, "variant", STRICT))


def wrapped_parse(text: Column) -> Column:
    """Variant of ``[text]``: NULL when the text holds an invalid token."""
    return parse(F.concat(F.lit("["), text, F.lit("]")))


def first_element(wrapped: Column) -> Column:
    """The parsed document: element 0 of :func:`wrapped_parse`, or NULL."""
    return F.try_variant_get(wrapped, "$[0]", "variant")


def has_second_element(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "variant").isNotNull()


def malformed_flag(text: Column, wrapped: Column, document: Column | None = None) -> Column:
    """True when ``text`` is NULL or not exactly one JSON value (never NULL).

    ``wrapped`` must be :func:`wrapped_parse` of ``text`` and ``document``, if
    given, :func:`first_element` of it; passing them in lets callers reuse
    one parse (and one extraction) for the flag and for the document.
    """
    if document is None:
        document = first_element(wrapped)
    closing_check = parse(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    return (
        F.when(text.isNull(), F.lit(True))
        .when(document.isNull() | has_second_element(wrapped), F.lit(True))
        .when(F.instr(text, "]") == 0, F.lit(False))
        .otherwise(closing_check)
    )


def is_malformed(text: Column) -> Column:
    """Stand-alone form of :func:`malformed_flag`."""
    return malformed_flag(text, wrapped_parse(text))


def variant_type(value: Column) -> Column:
    """Spark type name of a variant value: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


# Pattern of a JSON number token written without fraction or exponent.
INTEGER_TOKEN = r"^-?[0-9]+$"

"""Reading values out of JSON response bodies with Spark's Variant type.

A body is parsed once with ``try_parse_json``; invalid text gives SQL NULL and
never fails the job. JSON null and a missing key stay distinguishable: a
missing path gives SQL NULL, an explicit ``null`` gives a Variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number with optional outer whitespace, sign, point and exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Marks where a body ends; no response holds this text.
END_OF_BODY = "end of body 5b1f0c7e-93d2-4a68"
# Variant kinds (as named by schema_of_variant) that hold numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_body(body: Column) -> Column:
    """Parse a response body into a Variant; NULL unless it is exactly one JSON value.

    The parser stops after the first value, so the body is parsed as the first
    of two elements: text after its value then breaks the array or adds to it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == END_OF_BODY) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def get(v: Column, path: str) -> Column:
    """The Variant at ``path``: SQL NULL when missing, Variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the Variant is a JSON object (a cheap cast to an empty struct)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def kind(v: Column) -> Column:
    """The Variant's type name, e.g. STRING, BIGINT, DECIMAL(5,1), BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def id_text(v: Column) -> Column:
    """An id as text: a string unchanged, an integral number as its digits.

    Anything else, such as a fraction, a boolean or an object, gives NULL.
    """
    k = kind(v)
    as_decimal = F.try_variant_get(v, "$", "decimal(38,6)")
    integral = as_decimal.isNotNull() & (as_decimal == F.floor(as_decimal))
    return (
        F.when(~is_present(v), F.lit(None).cast("string"))
        .when(k == "STRING", F.try_variant_get(v, "$", "string"))
        .when(k.rlike(NUMBER_KIND) & integral, F.floor(as_decimal).cast("string"))
    )


def text(v: Column) -> Column:
    """A text field exactly as sent; non-string values give their JSON text."""
    return (
        F.when(~is_present(v), F.lit(None).cast("string"))
        .when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def number_or_numeric_text(v: Column) -> Column:
    """A double from a JSON number or from ASCII numeric text; otherwise NULL."""
    k = kind(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(k.rlike(NUMBER_KIND), F.try_variant_get(v, "$", "double"))
        .when((k == "STRING") & s.rlike(DECIMAL_TEXT), F.trim(s, F.lit(" \t\n\r")).try_cast("double"))
    )


def coerce_price(v: Column) -> Column:
    """The dimension price of a raw JSON price value, as decimal(18,2).

    A number, or text that is an ASCII decimal number, is rounded half-up to
    cents. Anything else present (other text, Persian digits, thousands commas,
    booleans, values beyond decimal(18,2)) becomes 0. Missing or JSON null stays
    NULL so callers can tell "no price" from "unusable price". Negatives pass.
    """
    k = kind(v)
    s = F.try_variant_get(v, "$", "string")
    parsed = (
        F.when(k.rlike(NUMBER_KIND), F.try_variant_get(v, "$", "decimal(18,2)"))
        .when((k == "STRING") & s.rlike(DECIMAL_TEXT),
              F.trim(s, F.lit(" \t\n\r")).try_cast("decimal(18,2)"))
    )
    return F.when(is_present(v), F.coalesce(parsed, F.lit(0).cast("decimal(18,2)")))


def coerce_price_text(raw: Column, raw_kind: Column) -> Column:
    """``coerce_price`` for a value already split into its text and kind."""
    parsed = (
        F.when(raw_kind == "number", raw.try_cast("decimal(18,2)"))
        .when((raw_kind == "string") & raw.rlike(DECIMAL_TEXT),
              F.trim(raw, F.lit(" \t\n\r")).try_cast("decimal(18,2)"))
    )
    return F.coalesce(parsed, F.lit(0).cast("decimal(18,2)"))

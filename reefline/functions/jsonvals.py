"""Lenient reading of JSON text columns.

Bodies and embedded documents are parsed once into a VARIANT with
``try_parse_json`` (JVM-side, no Python), then fields are pulled out with
``variant_get``. A value counts as a number when it is a JSON number or a string
holding a finite decimal number; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reefline.schemas import LIMIT_KEYS

# Optional sign, digits with optional fraction (or a bare fraction), optional
# exponent, surrounding white space allowed; group 1 is the number itself.
NUMBER_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
INF = float("inf")


def field(parsed: Column, key: str) -> Column:
    """The VARIANT under a top-level key (null when absent)."""
    return F.variant_get(parsed, f"$.{key}", "variant")


def variant_type(value: Column) -> Column:
    """Type name of a VARIANT, e.g. 'STRING', 'DOUBLE', 'OBJECT<...>', 'VOID'."""
    return F.schema_of_variant(value)


def number_from_text(text: Column) -> Column:
    """Double of a finite decimal number text; null for anything else.

    ``"1d"``, ``"0x10"``, ``"NaN"``, ``""`` and values that overflow to infinity
    give null. The text is referenced once, so an expensive text expression is
    not evaluated again for the checks.
    """
    num = F.regexp_extract(text, NUMBER_TEXT, 1).try_cast("double")
    return F.nullif(F.nullif(num, F.lit(INF)), F.lit(-INF))


def lenient_number(value: Column) -> Column:
    """Double of a JSON number or numeric string held in a VARIANT; null otherwise."""
    return number_from_text(F.try_variant_get(value, "$", "string"))


def number_at(parsed: Column, path: str) -> Column:
    """Lenient number under a JSON path such as ``$.readings.temperature``."""
    return number_from_text(F.try_variant_get(parsed, path, "string"))


def json_string(value: Column) -> Column:
    """The text of a JSON string value, null for every other JSON type."""
    return F.when(F.startswith(F.to_json(value), F.lit('"')), F.try_variant_get(value, "$", "string"))


def string_at(parsed: Column, path: str) -> Column:
    """Text of a JSON string under a path, null for other types."""
    return json_string(F.variant_get(parsed, path, "variant"))


def parsed_object(text: Column) -> Column:
    """VARIANT of the text when it is a JSON object, else null."""
    return F.when(text.rlike(r"^\s*\{"), F.try_parse_json(text))


def decode_location(text: Column) -> Column:
    """struct<address string, latitude double, longitude double> from location JSON.

    Null, non-JSON or non-object text gives all-null fields. For wide inputs
    prefer :func:`location_of` on a column already parsed once.
    """
    return location_of(parsed_object(text))


def location_of(parsed: Column) -> Column:
    """Location struct from a parsed object (null VARIANT gives all-null fields)."""
    return F.struct(
        string_at(parsed, "$.address").alias("address"),
        number_at(parsed, "$.latitude").alias("latitude"),
        number_at(parsed, "$.longitude").alias("longitude"),
    )


def decode_limits(text: Column) -> Column:
    """struct of the five limit doubles from ``order_thresholds`` JSON."""
    return limits_of(parsed_object(text))


def limits_of(parsed: Column) -> Column:
    """Limits struct from a parsed object (null VARIANT gives all-null fields)."""
    return F.struct(*[number_at(parsed, f"$.{key}").alias(name) for name, key in LIMIT_KEYS.items()])


def integer_text_key(text: Column) -> Column:
    """bigint named by a text that is an integer (white space allowed), else null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("bigint"))

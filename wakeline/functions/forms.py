"""Strict parsing of strings into typed values.

Spark's casts are too lenient for type inference: they accept ``Yes`` as a boolean, ``1d`` as a double and
``2018`` as a timestamp. Values must therefore match an anchored pattern before being cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Candidate types in priority order, each with the pattern its values must match.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?",
}

# Column name suffixes that indicate a date column.
DATE_SUFFIXES = ("_date", "_dt", "_timestamp")


def regexp_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Cast ``text`` to the given type, returning null if it does not match that type's pattern."""
    if type_name == "string":
        return text
    return F.when(
        regexp_full_match(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name)
    )


def parse_decimal(text: Column, target: DecimalType) -> Column:
    """Parse ``text`` as a decimal, returning null if ``target`` cannot represent it exactly."""
    value = text.try_cast(target)
    max_scale_type = DecimalType(38, 38 - target.precision + target.scale)
    exceeds_scale = text.rlike(rf"\.\d{{{target.scale}}}0*+[1-9]\d*+\z") | (
        value != text.try_cast(max_scale_type)
    )
    return F.when(
        regexp_full_match(text, TYPE_PATTERNS["double"]) & ~exceeds_scale, value
    )

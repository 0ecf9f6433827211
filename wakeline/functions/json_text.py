"""Strict reading and lossless writing of JSON messages, with built-in functions only.

On the wire, decimals are exact strings, timestamps are epoch microseconds and dates are epoch days.
"""

import secrets
from collections.abc import Callable, Iterator
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from wakeline.functions.columns import let
from wakeline.functions.forms import parse_decimal
from wakeline.functions.utc import local_from_micros, local_to_micros

# A field name that no message can guess, and so none can fake the end of its own text.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_NON_STRING_TOKEN_PATTERN = (
    r"(?m)^(?:[\[{]|(?:[-+.\deE]++|true|false|NaN|[-+]?(?:INF|Infinity))$)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _map_types(
    data_type: DataType, convert: Callable[[DataType], DataType]
) -> DataType:
    if not isinstance(data_type, StructType):
        return convert(data_type)
    return StructType(
        [
            StructField(field.name, _map_types(field.dataType, convert))
            for field in data_type
        ]
    )


def _leaf_types(data_type: DataType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    if not isinstance(data_type, StructType):
        yield (), data_type
        return
    for field in data_type:
        for path, leaf in _leaf_types(field.dataType):
            yield (field.name, *path), leaf


def _map_values(
    value: Column, data_type: DataType, converters: dict[type, Callable]
) -> Column:
    """Apply to each leaf of a nested struct the converter for its type, if there is one."""
    if not any(type(leaf) in converters for _, leaf in _leaf_types(data_type)):
        return value
    if not isinstance(data_type, StructType):
        return converters[type(data_type)](value, data_type)
    fields = (
        _map_values(value[field.name], field.dataType, converters).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _format_decimal(value: Column, decimal: DecimalType) -> Column:
    """Plain notation with every digit of the scale; a cast gives ``0E-8`` unless ANSI mode is on."""
    return F.replace(F.format_number(value, decimal.scale), F.lit(","))


def _leaf_wire_type(leaf: DataType) -> DataType:
    if isinstance(leaf, TimestampType | TimestampNTZType):
        return LongType()
    return {DecimalType: StringType(), DateType: IntegerType()}.get(type(leaf), leaf)


def to_json_text(value: Column, data_type: StructType) -> Column:
    """Compact JSON with nulls written out."""
    converters = {
        DecimalType: _format_decimal,
        TimestampType: lambda time, _: F.unix_micros(time),
        TimestampNTZType: lambda time, _: local_to_micros(time),
        DateType: lambda day, _: F.unix_date(day),
    }
    return F.to_json(
        _map_values(value, data_type, converters), {"ignoreNullFields": "false"}
    )


def _append_end_sentinel(message: Column) -> Column:
    """``from_json`` ignores whatever follows the first value, unless more input is due after it."""
    text = message.cast("string")
    before = f'{{"{_END_SENTINEL}":['
    after = f',{{"{_END_SENTINEL}":true}}]}}'
    return F.when(F.is_valid_utf8(text), F.concat(F.lit(before), text, F.lit(after)))


def is_json(message: Column) -> Column:
    """Whether the bytes are one whole JSON text in valid UTF-8."""
    items = F.from_json(
        _append_end_sentinel(message),
        f"{_END_SENTINEL} array<string>",
        _STRICT_JSON_OPTIONS,
    )[_END_SENTINEL]
    return F.coalesce(
        (F.size(items) == 2) & F.get(items, 1).contains(_END_SENTINEL), F.lit(False)
    )


def _text_fields_are_strings(
    text: Column, message: Column, wire_type: StructType, options: dict
) -> Column:
    """Whether every text field of a message was written as a string.

    ``from_json`` takes any token as text. So a message with a text that could have been another token
    is parsed a second time, into variants, which keep their type.
    """
    paths = [
        path for path, leaf in _leaf_types(wire_type) if isinstance(leaf, StringType)
    ]

    def texts_of(struct: Column) -> Column:
        return F.array(*(reduce(getitem, path, struct) for path in paths))

    def all_strings(struct: Column) -> Column:
        token_types = F.transform(texts_of(struct), F.schema_of_variant)
        return F.forall(
            F.array_compact(token_types),
            lambda token_type: token_type.isin("STRING", "VOID"),
        )

    as_variants = _map_types(
        wire_type, lambda leaf: VariantType() if isinstance(leaf, StringType) else leaf
    )
    doubtful = F.array_join(texts_of(message), "\n").rlike(_NON_STRING_TOKEN_PATTERN)
    return ~doubtful | let(F.from_json(text, as_variants, options), all_strings)


def from_json_text(
    raw: Column, data_type: StructType, accept: Callable[[Column], Column]
) -> Column:
    """A message as ``data_type``; null unless it is one whole object of those types that ``accept`` approves."""
    wire_type = _map_types(data_type, _leaf_wire_type)
    item = StructType([*wire_type, StructField(_END_SENTINEL, BooleanType())])
    # Floating-point fields carry NaN and infinities as words, which need this option.
    has_floats = any(
        isinstance(leaf, FloatType | DoubleType) for _, leaf in _leaf_types(data_type)
    )
    options = _STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": str(has_floats)}
    converters = {
        DecimalType: parse_decimal,
        TimestampType: lambda number, _: F.timestamp_micros(number),
        TimestampNTZType: lambda number, _: local_from_micros(number),
        DateType: lambda number, _: F.date_from_unix_date(number),
    }

    def typed(message: Column) -> Column:
        valid = accept(message) & _text_fields_are_strings(
            raw.cast("string"), message, wire_type, options
        )
        return F.when(
            valid, _map_values(message.dropFields(_END_SENTINEL), data_type, converters)
        )

    def only_item(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        return F.when(
            parsed["error"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL],
            F.get(items, 0),
        )

    schema = StructType().add(_END_SENTINEL, ArrayType(item)).add("error", "string")
    return let(
        let(F.from_json(_append_end_sentinel(raw), schema, options), only_item), typed
    )

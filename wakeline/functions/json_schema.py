"""The schema that a wrapped JSON message, ``{"schema":…,"payload":…}``, carries about itself.

A field has a ``type`` on the wire, and may have the ``name`` of a logical type, of which only the last segment counts.
"""

import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wakeline.functions.avro_schema import MAX_PRECISION
from wakeline.functions.columns import let
from wakeline.functions.forms import regexp_full_match, parse_decimal
from wakeline.functions.utc import floor_divide, local_from_micros

_WIRE_TYPES = {
    "boolean": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
    "float32": FloatType(),
    "double": DoubleType(),
    "float64": DoubleType(),
    "string": StringType(),
    "bytes": BinaryType(),
}
_PRECISION = "connect.decimal.precision"


def _parse_zoned_timestamp(text: Column) -> Column:
    return F.when(
        regexp_full_match(text, r"\d{4}-\d\d-\d\dT[\d:.]++(?:Z|[+-]\d\d:\d\d)"),
        text.try_cast("timestamp"),
    )


# The logical types of times by wire type and name: what each becomes, and how.
_TEMPORAL_CONVERTERS = {
    ("int32", "Date"): (DateType(), F.date_from_unix_date),
    ("int64", "MicroInstant"): (TimestampType(), F.timestamp_micros),
    ("int64", "MicroTimestamp"): (TimestampNTZType(), local_from_micros),
    ("int64", "Timestamp"): (
        TimestampNTZType(),
        lambda ms: local_from_micros(F.try_multiply(ms, F.lit(1000))),
    ),
    ("int64", "NanoTimestamp"): (
        TimestampNTZType(),
        lambda nanos: local_from_micros(floor_divide(nanos, 1000)),
    ),
    ("string", "ZonedTimestamp"): (TimestampType(), _parse_zoned_timestamp),
}


class FieldSpec(NamedTuple):
    """A field that is written as ``wire_type``, and that ``restore`` turns into ``data_type``."""

    name: str
    wire_type: DataType
    data_type: DataType
    restore: Callable[[Column], Column]


def _to_connect_schema(data_type: DataType, name: str) -> dict:
    if isinstance(data_type, StructType):
        fields = [
            _to_connect_schema(field.dataType, f"{name}.{field.name}")
            | {"optional": field.nullable, "field": field.name}
            for field in data_type
        ]
        return {"type": "struct", "fields": fields, "name": name}
    if isinstance(data_type, DecimalType):
        digits = {"scale": str(data_type.scale), _PRECISION: str(data_type.precision)}
        return {"type": "string", "name": "wakeline.DecimalText", "parameters": digits}
    for (kind, logical), (time_type, _) in _TEMPORAL_CONVERTERS.items():
        if time_type == data_type:
            return {"type": kind, "name": f"wakeline.{logical}"}
    for kind, wire_type in _WIRE_TYPES.items():
        if wire_type == data_type:
            return {"type": kind}
    raise TypeError(f"a wrapped message cannot describe {data_type.simpleString()}")


def wrap_with_schema(payload: Column, data_type: StructType, name: str) -> Column:
    """The JSON text of a payload together with its schema, for consumers that learn the types from each message."""
    schema = json.dumps(
        _to_connect_schema(data_type, name) | {"optional": False}, separators=(",", ":")
    )
    return F.concat(F.lit(f'{{"schema":{schema},"payload":'), payload, F.lit("}"))


def extract_row_schema(raw: Column) -> Column:
    """The JSON text with which a wrapped change lists the fields of its row; null if it has none."""
    entries = F.from_json(
        raw.cast("string"),
        "schema struct<fields array<struct<field string, fields string>>>",
    )
    return F.get(
        F.filter(entries["schema"]["fields"], lambda entry: entry["field"] == "after"),
        0,
    )["fields"]


def _decimal_from_bytes(raw: Column, target: DecimalType) -> Column:
    """The decimal whose unscaled value is written in big-endian two's complement, if the type can hold it."""

    def unscaled(digits: Column) -> Column:
        high = F.conv(F.left(digits, F.lit(16)), 16, -10)
        low = F.conv(F.right(digits, F.lit(16)), 16, 10)
        return F.try_add(
            F.try_multiply(high.cast("decimal(19,0)"), F.expr(f"{2**64}BD")),
            low.cast("decimal(20,0)"),
        )

    extended = F.lpad(F.hex(raw), 32, F.when(raw >= F.lit(b"\x80"), "F").otherwise("0"))
    text = F.concat(let(extended, unscaled).cast("string"), F.lit(f"E-{target.scale}"))
    return F.when(F.length(raw).between(1, 16), text.try_cast(target))


def _parse_field_spec(entry: dict) -> FieldSpec:
    name = entry["field"]
    wire_type = _WIRE_TYPES[entry["type"]]
    logical = entry["type"], (entry.get("name") or "").rpartition(".")[2]
    if parse := {
        ("bytes", "Decimal"): _decimal_from_bytes,
        ("string", "DecimalText"): parse_decimal,
    }.get(logical):
        digits = entry["parameters"]
        decimal = DecimalType(
            int(digits.get(_PRECISION, MAX_PRECISION)), int(digits["scale"])
        )
        if 0 <= decimal.scale <= decimal.precision <= MAX_PRECISION:
            return FieldSpec(name, wire_type, decimal, partial(parse, target=decimal))
    return FieldSpec(
        name,
        wire_type,
        *_TEMPORAL_CONVERTERS.get(logical, (wire_type, lambda value: value)),
    )


def parse_field_specs(description: str) -> list[FieldSpec]:
    """The fields that a ``row_description`` lists; none if it is malformed, nested or names a field twice."""
    try:
        fields = list(map(_parse_field_spec, json.loads(description)))
        return (
            fields
            if len({field.name.lower() for field in fields}) == len(fields)
            else []
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return []

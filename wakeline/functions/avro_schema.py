"""The subset of Avro schemas needed for change events: records, primitives, decimals and nullable unions."""

import json
import re
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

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
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SPARK_TYPES = {
    ("boolean", None): BooleanType(),
    ("int", None): IntegerType(),
    ("long", None): LongType(),
    ("float", None): FloatType(),
    ("double", None): DoubleType(),
    ("string", None): StringType(),
    ("bytes", None): BinaryType(),
    ("int", "date"): DateType(),
    ("long", "timestamp-micros"): TimestampType(),
    ("long", "timestamp-millis"): TimestampType(),
    ("long", "local-timestamp-micros"): TimestampNTZType(),
    ("long", "local-timestamp-millis"): TimestampNTZType(),
}

# Decimals use Avro's standard bytes encoding, or exact strings with a custom logical type that other readers ignore.
DECIMAL_BYTES = ("bytes", "decimal")
DECIMAL_TEXT = ("string", "decimal-text")
MAX_PRECISION = 38

# Avro numeric type promotion: a reader can widen a type to any later type in this list.
_WIDENING = ("int", "long", "float", "double")

# Field property that stores the original column name when it is not a valid Avro name.
_COLUMN_PROPERTY = "column"


class SchemaError(ValueError):
    """Raised when a schema is missing, unsupported or incompatible with the data."""


class Avro(NamedTuple):
    """A parsed Avro type. For nullable types, ``null_branch`` is the index of null in the union."""

    kind: str
    logical: str | None = None
    fields: "dict[str, Avro] | None" = None
    null_branch: int | None = None
    has_default: bool = False
    default: Any = None
    decimal: DecimalType | None = None


def parse_schema(text: str) -> Avro:
    return _parse_node(json.loads(text), "", {})


def _parse_node(node: Any, namespace: str, named_types: dict[str, Avro]) -> Avro:
    if isinstance(node, list):
        if len(node) != 2 or node.count("null") != 1:
            raise SchemaError(
                f"only unions of null and one other type are supported, not {node}"
            )
        null_branch = node.index("null")
        return _parse_node(node[1 - null_branch], namespace, named_types)._replace(
            null_branch=null_branch
        )
    if isinstance(node, str):
        resolved = (
            Avro(node)
            if (node, None) in SPARK_TYPES
            else named_types.get(_full_name(node, namespace))
        )
        if resolved is None:
            raise SchemaError(f"unsupported or undefined Avro type {node!r}")
        return resolved
    if node["type"] != "record":
        base = _parse_node(node["type"], namespace, named_types)
        logical = node.get("logicalType")
        precision = node.get("precision", 0)
        scale = node.get("scale", 0)
        if (base.kind, logical) in (DECIMAL_BYTES, DECIMAL_TEXT) and max(
            scale, 1
        ) <= precision <= MAX_PRECISION:
            return base._replace(logical=logical, decimal=DecimalType(precision, scale))
        return (
            base._replace(logical=logical)
            if (base.kind, logical) in SPARK_TYPES
            else base
        )
    name = _full_name(node["name"], node.get("namespace", namespace))
    fields = {}
    for field in node["fields"]:
        parsed = _parse_node(field["type"], name.rpartition(".")[0], named_types)
        column = field.get(_COLUMN_PROPERTY, field["name"])
        fields[column] = parsed._replace(
            has_default="default" in field, default=field.get("default")
        )
    named_types[name] = Avro("record", fields=fields)
    return named_types[name]


def _full_name(name: str, namespace: str) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def spark_type(avro: Avro) -> DataType:
    if avro.kind == "record":
        return StructType(
            [
                StructField(name, spark_type(field))
                for name, field in avro.fields.items()
            ]
        )
    return avro.decimal or SPARK_TYPES[avro.kind, avro.logical]


def with_raw_decimals(avro: Avro) -> Avro:
    """Return a schema that reads each decimal as its raw encoded bytes."""
    if avro.kind == "record":
        return avro._replace(
            fields={
                name: with_raw_decimals(field) for name, field in avro.fields.items()
            }
        )
    return (
        avro._replace(kind="bytes", logical=None, decimal=None)
        if avro.decimal
        else avro
    )


def _primitive(
    data_type: DataType, decimal_encoding: tuple[str, str] = DECIMAL_BYTES
) -> Avro:
    if isinstance(data_type, DecimalType):
        return Avro(*decimal_encoding, decimal=data_type)
    if isinstance(data_type, ByteType | ShortType):
        return Avro("int")
    for (kind, logical), candidate in SPARK_TYPES.items():
        if candidate == data_type:
            return Avro(kind, logical)
    raise SchemaError(f"{data_type.simpleString()} has no Avro counterpart")


def _is_type_compatible(reader: Avro, writer: Avro) -> bool:
    """Return whether the writer type can be read as the reader type, without comparing record fields."""
    if "record" in (reader.kind, writer.kind):
        return reader.kind == writer.kind
    if (
        reader.kind in _WIDENING
        and writer.kind in _WIDENING
        and not (reader.logical or writer.logical)
    ):
        return _WIDENING.index(reader.kind) >= _WIDENING.index(writer.kind)
    return spark_type(reader) == spark_type(writer)


def merge_reader_schema(versions: Sequence[Avro], path: str = "message") -> Avro:
    """Merge the fields of all versions into one reader schema. Fields missing from a version read as null."""
    widest = next(
        (
            version
            for version in versions
            if all(_is_type_compatible(version, other) for other in versions)
        ),
        None,
    )
    if widest is None:
        raise SchemaError(f"the versions of {path} have no common type")
    if widest.kind != "record":
        return Avro(widest.kind, widest.logical, decimal=widest.decimal)
    names = dict.fromkeys(name for version in versions for name in version.fields)
    fields = {
        name: merge_reader_schema(
            [version.fields[name] for version in versions if name in version.fields],
            f"{path}.{name}",
        )
        for name in names
    }
    return Avro("record", fields=fields)


def project_schema(record: Avro, paths: Iterable[str]) -> Avro:
    """Prune a record schema to the given dotted field paths, so other fields are not materialized."""
    split_paths = [path.partition(".") for path in paths]
    fields = {}
    for name, field in record.fields.items():
        if subpaths := [
            rest for head, _, rest in split_paths if head.lower() == name.lower()
        ]:
            fields[name] = field if "" in subpaths else project_schema(field, subpaths)
    return record._replace(fields=fields)


def find_compatibility_errors(
    reader: Avro, writer: Avro, path: str = "message", lossless: bool = False
) -> list[str]:
    """Return the errors that prevent the ``reader`` schema from reading data written with ``writer``.

    Set ``lossless`` when encoding with ``reader``: dropped fields are errors, but decimals may be encoded as strings.
    """
    if not _is_type_compatible(reader, writer) and not (
        lossless and writer.decimal and spark_type(reader) == StringType()
    ):
        return [
            f"{path} is {writer.logical or writer.kind}, not {reader.logical or reader.kind}"
        ]
    errors = (
        [f"{path} may be null"]
        if writer.null_branch is not None and reader.null_branch is None
        else []
    )
    for name, field in (reader.fields or {}).items():
        if name in writer.fields:
            errors += find_compatibility_errors(
                field, writer.fields[name], f"{path}.{name}", lossless
            )
        elif not field.has_default:
            errors.append(f"{path}.{name} is absent and has no default")
    if lossless:
        errors += [
            f"{path}.{name} is not in the schema"
            for name in writer.fields or {}
            if name not in reader.fields
        ]
    return errors


def require_compatible_type(data_type: DataType, schema: Avro) -> None:
    """Raise ``SchemaError`` if ``schema`` cannot losslessly encode values of the given Spark type."""

    def to_avro_type(dtype):
        if isinstance(dtype, StructType):
            return Avro(
                "record",
                fields={field.name: to_avro_type(field.dataType) for field in dtype},
            )
        return _primitive(dtype)

    if errors := find_compatibility_errors(
        schema, to_avro_type(data_type), lossless=True
    ):
        raise SchemaError("the columns don't fit the schema: " + "; ".join(errors))


def derive_schema(struct: StructType, name: str, decimals_as_text: bool = False) -> str:
    """Generate Avro schema JSON from a Spark struct, with every field nullable.

    Characters that are invalid in Avro names are replaced with underscores. The original name is stored
    as a field property and restored when decoding.
    """
    record_names: dict[str, str] = {}

    def sanitize_name(text):
        return re.sub(r"\A(?=[0-9])|[^A-Za-z0-9_]", "_", text)

    def build_node(data_type, record_name):
        if not isinstance(data_type, StructType):
            avro = _primitive(
                data_type, DECIMAL_TEXT if decimals_as_text else DECIMAL_BYTES
            )
            decimal_props = (
                {"precision": data_type.precision, "scale": data_type.scale}
                if avro.decimal
                else {}
            )
            return (
                {"type": avro.kind, "logicalType": avro.logical, **decimal_props}
                if avro.logical
                else avro.kind
            )
        type_signature = data_type.simpleString()
        if type_signature in record_names:
            return record_names[type_signature]
        if len({sanitize_name(column) for column in data_type.names}) < len(data_type):
            raise SchemaError(f"the columns {data_type.names} collide as Avro names")
        record_names[type_signature] = record_name
        fields = []
        for field in data_type:
            field_type = build_node(
                field.dataType, f"{record_name}_{sanitize_name(field.name)}"
            )
            name_props = (
                {}
                if sanitize_name(field.name) == field.name
                else {_COLUMN_PROPERTY: field.name}
            )
            fields.append(
                {
                    "name": sanitize_name(field.name),
                    "type": ["null", field_type],
                    "default": None,
                    **name_props,
                }
            )
        return {"type": "record", "name": record_name, "fields": fields}

    return json.dumps(
        build_node(struct, ".".join(sanitize_name(part) for part in name.split("."))),
        separators=(",", ":"),
    )

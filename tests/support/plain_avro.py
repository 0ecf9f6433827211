"""Reference Avro binary encoder and decoder that follows the specification, processing one value at a time."""

import io
import struct

_STRUCT_FORMATS = {"double": "<d", "float": "<f"}


def resolve_schema(schema, named_types=None):
    """Return the schema with all named record references inlined."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        return [resolve_schema(branch, named_types) for branch in schema]
    if isinstance(schema, str):
        return named_types.get(schema.rpartition(".")[2], schema)
    if schema["type"] != "record":
        return schema["type"]
    fields = {
        field["name"]: resolve_schema(field["type"], named_types)
        for field in schema["fields"]
    }
    named_types[schema["name"].rpartition(".")[2]] = fields
    return fields


def encode(schema, value) -> bytes:
    if isinstance(schema, list):
        branch = schema.index("null") if value is None else 1 - schema.index("null")
        return encode("long", branch) + encode(schema[branch], value)
    if isinstance(schema, dict):
        return b"".join(
            encode(field, value.get(name)) for name, field in schema.items()
        )
    if schema in ("string", "bytes"):
        raw = value.encode() if isinstance(value, str) else value
        return encode("long", len(raw)) + raw
    if schema in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[schema], value)
    if schema in ("null", "boolean"):
        return b"" if schema == "null" else bytes([value])
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    varint_bytes = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, zigzag])


def frame(schema_id: int, schema, value) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + encode(schema, value)


def _check(condition: bool) -> None:
    if not condition:
        raise ValueError("not a valid datum")


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    _check(0 <= size <= len(stream.getbuffer()) - stream.tell())
    return stream.read(size)


def _decode(schema, stream: io.BytesIO):
    if isinstance(schema, list):
        branch = _decode("long", stream)
        _check(branch in (0, 1))
        return None if schema[branch] == "null" else _decode(schema[branch], stream)
    if isinstance(schema, dict):
        return {name: _decode(field, stream) for name, field in schema.items()}
    if schema in ("string", "bytes"):
        raw = _read_exact(stream, _decode("long", stream))
        return raw.decode() if schema == "string" else raw
    if schema in _STRUCT_FORMATS:
        return struct.unpack(
            _STRUCT_FORMATS[schema],
            _read_exact(stream, struct.calcsize(_STRUCT_FORMATS[schema])),
        )[0]
    encoded_bytes = list(_read_exact(stream, 1))
    if schema == "boolean":
        _check(encoded_bytes[0] < 2)
        return bool(encoded_bytes[0])
    while encoded_bytes[-1] >= 128:
        encoded_bytes += _read_exact(stream, 1)
    zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(encoded_bytes))
    _check(len(encoded_bytes) <= 10 and zigzag < (2**32 if schema == "int" else 2**64))
    return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2


def decode_frame(raw: bytes, schemas: dict) -> tuple[dict | None, str | None]:
    """Decode a Confluent wire-format frame, returning ``(datum, None)`` on success or ``(None, reason)`` on failure."""
    if len(raw) < 5:
        return None, "too_short"
    if raw[0]:
        return None, "bad_magic"
    if (schema := schemas.get(int.from_bytes(raw[1:5], "big"))) is None:
        return None, "unknown_schema"
    stream = io.BytesIO(raw[5:])
    try:
        value = _decode(schema, stream)
    except ValueError:
        return None, "bad_body"
    return (None, "bad_body") if stream.read() else (value, None)

"""Vectorized Avro binary encoding and decoding of Arrow batches, used inside Spark tasks.

Spark's own Avro module is an optional jar, and it accepts payloads with trailing bytes. This module
processes one field at a time across all rows of a batch, so no Python code runs per row.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from wakeline.functions.avro_schema import MAX_PRECISION, Avro, spark_type

HEADER_BYTES = 5

_FIXED_WIDTH = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_MAX_MILLIS = 2**63 // 1000
_UNSCALED = pa.decimal128(MAX_PRECISION, 0)
_DECIMAL_BYTES = _UNSCALED.byte_width


def _encode_header(schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(HEADER_BYTES - 1, "big")


def _arrow_type(avro: Avro) -> pa.DataType:
    return to_arrow_type(spark_type(avro))


def _is_millis_type(avro: Avro) -> bool:
    return (avro.logical or "").endswith("millis")


def _binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, split at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _decode_decimals(values: pa.Array, avro: Avro) -> pa.Array:
    """Decode decimals from exact strings or big-endian two's complement. Values that don't fit become null."""
    precision = avro.decimal.precision
    scale = avro.decimal.scale
    if avro.kind == "string":
        fits_type = pc.match_substring_regex(
            values, rf"^[+-]?(0+|0*\d{{0,{precision - scale}}})(\.\d{{0,{scale}}})?$"
        )
        return pc.if_else(
            pc.and_(fits_type, pc.match_substring_regex(values, r"\d")), values, None
        ).cast(_arrow_type(avro))
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.append(np.frombuffer(values.buffers()[2], np.uint8), np.uint8(0))
    lengths = np.diff(offsets)
    byte_indices = np.arange(_DECIMAL_BYTES)
    sign_bytes = (data[offsets[:-1]] > 0x7F) * (lengths > 0) * np.uint8(0xFF)
    value_bytes = data.take(offsets[1:, None] - 1 - byte_indices, mode="clip")
    little_endian = pa.py_buffer(
        np.where(byte_indices < lengths[:, None], value_bytes, sign_bytes[:, None])
    )
    unscaled = pa.Array.from_buffers(_UNSCALED, len(values), [None, little_endian])
    limit = pa.scalar(10**precision - 1, _UNSCALED)
    fits_type = pc.and_(
        pc.less_equal(unscaled, limit), pc.greater_equal(unscaled, pc.negate(limit))
    )
    has_valid_length = (lengths > 0) & (lengths <= _DECIMAL_BYTES)
    return pc.if_else(pc.and_(fits_type, has_valid_length), unscaled, None).view(
        _arrow_type(avro)
    )


def _encode_decimals(values: pa.Array, avro: Avro) -> pa.Array:
    """Encode decimals as full-scale fixed-point strings or minimal-length big-endian two's complement."""
    unscaled = values.view(_UNSCALED).fill_null(0)
    scale = values.type.scale
    if avro.kind == "string":
        padded = pc.replace_substring_regex(
            unscaled.cast(pa.string()), r"^(-?)(\d+)$", rf"\1{'0' * scale}\2"
        )
        return pc.replace_substring_regex(
            padded, rf"^(-?)0*(\d+)(\d{{{scale}}})$", r"\1\2.\3" if scale else r"\1\2"
        )
    raw_bytes = np.frombuffer(unscaled.buffers()[1], np.int8)[
        unscaled.offset * _DECIMAL_BYTES :
    ]
    little_endian = raw_bytes[: len(values) * _DECIMAL_BYTES].reshape(
        -1, _DECIMAL_BYTES
    )
    # A high-order byte is redundant if it only sign-extends the next lower byte.
    is_significant = little_endian[:, 1:] != little_endian[:, :-1] >> 7
    lengths = (is_significant * np.arange(2, _DECIMAL_BYTES + 1)).max(axis=1, initial=1)
    big_endian = np.take_along_axis(
        little_endian, lengths[:, None] - 1 - np.arange(_DECIMAL_BYTES), axis=1
    )
    return _matrix_to_binary_array(big_endian, lengths)


def _default_array(avro: Avro, size: int) -> pa.Array:
    value = avro.default
    if value is not None and _is_millis_type(avro):
        value *= 1000
    elif value is not None and avro.kind == "bytes":
        value = value.encode("latin-1")
    if value is not None and avro.decimal:
        return _decode_decimals(pa.repeat(value, size), avro)
    return pa.repeat(pa.scalar(value, _arrow_type(avro)), size)


def _is_utf8(texts: pa.Array) -> np.ndarray:
    """Return a mask of valid UTF-8 values. Arrow only validates whole arrays, so bisect to find invalid ones."""
    try:
        texts.cast(pa.large_string())
        return np.ones(len(texts), bool)
    except pa.ArrowInvalid:
        mid = len(texts) // 2
        return (
            np.concatenate([_is_utf8(texts[:mid]), _is_utf8(texts[mid:])])
            if mid
            else np.zeros(1, bool)
        )


class _FrameCursors:
    """Vectorized decoder with one read position per frame. The ``active`` mask selects the frames to read from."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data
        self.position = starts
        self.ends = ends
        self.valid = np.ones(len(starts), bool)

    def _require(self, condition: np.ndarray, active: np.ndarray) -> None:
        self.valid &= condition | ~active

    def _integers(self, active: np.ndarray) -> np.ndarray:
        byte = self.data.take(self.position, mode="clip")
        self.position += active
        zigzag = (byte & 0x7F).astype(np.uint64)
        pending_indices = np.flatnonzero(active & (byte > 0x7F))
        for shift in range(7, 64, 7):
            if not pending_indices.size:
                break
            byte = self.data.take(self.position[pending_indices], mode="clip")
            self.position[pending_indices] += 1
            zigzag[pending_indices] |= (byte & 0x7F).astype(np.uint64) << shift
            pending_indices = pending_indices[byte > (1 if shift == 63 else 0x7F)]
        self.valid[pending_indices] = False
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _bytes(self, active: np.ndarray) -> pa.Array:
        length = self._integers(active)
        self._require((length >= 0) & (length <= self.ends - self.position), active)
        length *= active & self.valid
        start = np.minimum(self.position, self.ends)
        self.position += length
        values_and_gaps = _binary_array_from_offsets(
            self.data, np.column_stack([start, start + length]).ravel()
        )
        return values_and_gaps.take(
            pa.array(np.arange(0, 2 * len(start), 2), mask=~active)
        )

    def _primitive(self, writer: Avro, active: np.ndarray) -> pa.Array:
        if writer.kind == "bytes":
            return self._bytes(active)
        if writer.kind == "string":
            texts = self._bytes(active)
            is_valid_utf8 = _is_utf8(texts)
            self.valid &= is_valid_utf8
            return (
                texts if is_valid_utf8.all() else pc.if_else(is_valid_utf8, texts, None)
            ).view(pa.large_string())
        if writer.kind in _FIXED_WIDTH:
            dtype = _FIXED_WIDTH[writer.kind]
            values = (
                self.data.take(
                    self.position[:, None] + np.arange(dtype.itemsize), mode="clip"
                )
                .view(dtype)
                .ravel()
            )
            self.position += active * dtype.itemsize
        else:
            values = self._integers(active)
        if writer.kind in ("boolean", "int"):
            downcast = values.astype(bool if writer.kind == "boolean" else np.int32)
            self._require(downcast == values, active)
            values = downcast
        if _is_millis_type(writer):
            values, active = values * 1000, active & (values > -_MAX_MILLIS) & (
                values < _MAX_MILLIS
            )
        return pa.array(values, mask=~active)

    def read(
        self, writer: Avro, reader: Avro | None, active: np.ndarray
    ) -> pa.Array | None:
        """Read each frame's next value as the ``reader`` type. If ``reader`` is None, validate and skip it."""
        if writer.null_branch is not None:
            branch = self._integers(active)
            self._require((branch == 0) | (branch == 1), active)
            active = active & (branch == 1 - writer.null_branch)
        if not active.any():
            return reader and pa.nulls(len(active), _arrow_type(reader))
        if writer.kind != "record":
            values = self._primitive(writer, active)
            values = (
                _decode_decimals(values, writer)
                if reader and writer.decimal
                else values
            )
            return reader and values.cast(_arrow_type(reader), safe=False)
        reader_fields = reader.fields if reader else {}
        decoded = {
            name: self.read(field, reader_fields.get(name), active)
            for name, field in writer.fields.items()
        }
        columns = [
            decoded[name] if name in decoded else _default_array(field, len(active))
            for name, field in reader_fields.items()
        ]
        return reader and pa.StructArray.from_arrays(
            columns, list(reader_fields), mask=pa.array(~active)
        )


def decode_frames(
    frames: pa.Array, writer_schemas: Mapping[int, Avro], reader: Avro
) -> pa.Array:
    """Decode frames as the ``reader`` type. A frame that isn't exactly one datum of a known schema becomes null."""
    frames = frames.cast(pa.large_binary())
    decoded = [pa.nulls(1, _arrow_type(reader))]
    take_indices = np.zeros(len(frames), np.int64)
    for schema_id, writer in writer_schemas.items():
        row_indices = pc.indices_nonzero(
            pc.starts_with(frames, _encode_header(schema_id))
        ).to_numpy()
        if not row_indices.size:
            continue
        _, offsets, data = frames.buffers()
        offsets = np.frombuffer(offsets, np.int64)[frames.offset :]
        cursors = _FrameCursors(
            np.frombuffer(data, np.uint8),
            offsets[row_indices] + HEADER_BYTES,
            offsets[row_indices + 1],
        )
        values = cursors.read(writer, reader, np.ones(len(row_indices), bool))
        valid_indices = np.flatnonzero(
            cursors.valid & (cursors.position == cursors.ends)
        )
        take_indices[row_indices[valid_indices]] = valid_indices + sum(
            map(len, decoded)
        )
        decoded.append(values)
    return pa.concat_arrays(decoded).take(take_indices)


def _matrix_to_binary_array(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from the first ``lengths[i]`` bytes of each row ``i`` of a byte matrix."""
    data = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    return _binary_array_from_offsets(data, np.concatenate([[0], np.cumsum(lengths)]))


def _encode_varints(values: np.ndarray, active: np.ndarray) -> pa.Array:
    values = values.astype(np.int64) * active
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    continuation = shifted > 0x7F
    return _matrix_to_binary_array(
        shifted.astype(np.uint8) | (continuation.view(np.uint8) << 7),
        (continuation.sum(axis=1) + 1) * active,
    )


def _encode_parts(
    values: pa.Array, schema: Avro, active: np.ndarray, path: str
) -> Iterator[pa.Array]:
    """Yield binary arrays that, concatenated element-wise, encode the ``active`` rows of ``values``."""
    non_null = active & values.is_valid().to_numpy(zero_copy_only=False)
    if schema.null_branch is not None:
        yield _encode_varints(non_null ^ bool(schema.null_branch), active)
    elif (non_null != active).any():
        raise ValueError(f"{path} is null, which its schema forbids")
    if not non_null.any():
        return
    if schema.kind == "record":
        for name, field in schema.fields.items():
            child = (
                values.field(name)
                if name in values.type.names
                else _default_array(field, len(values))
            )
            yield from _encode_parts(child, field, non_null, f"{path}.{name}")
    elif schema.kind in ("string", "bytes"):
        values = (
            _encode_decimals(values, schema)
            if pa.types.is_decimal(values.type)
            else values
        )
        raw_bytes = pc.if_else(
            non_null, values.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary())
        )
        yield _encode_varints(pc.binary_length(raw_bytes).to_numpy(), non_null)
        yield raw_bytes
    elif schema.kind in _FIXED_WIDTH:
        dtype = _FIXED_WIDTH[schema.kind]
        numbers = (
            values.cast(pa.from_numpy_dtype(dtype), safe=False).fill_null(0).to_numpy()
        )
        yield _matrix_to_binary_array(
            numbers.view(np.uint8).reshape(-1, dtype.itemsize),
            non_null * dtype.itemsize,
        )
    else:
        integers = (
            values.cast(pa.int32() if schema.kind == "int" else pa.int64())
            .fill_null(0)
            .to_numpy()
        )
        yield _encode_varints(
            integers // 1000 if _is_millis_type(schema) else integers, non_null
        )


def encode_frames(values: pa.Array, schema_id: int, schema: Avro) -> pa.Array:
    """Encode each value as a frame using ``schema``, matching fields by name. Null values produce null frames."""
    header, separator = (
        pa.scalar(constant, pa.large_binary())
        for constant in (_encode_header(schema_id), b"")
    )
    non_null = values.is_valid()
    parts = _encode_parts(
        values, schema, non_null.to_numpy(zero_copy_only=False), "message"
    )
    return pc.binary_join_element_wise(
        pc.if_else(non_null, header, None), *parts, separator
    ).cast(pa.binary())

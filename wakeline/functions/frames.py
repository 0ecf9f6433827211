"""Column expressions for framed Avro messages: magic byte 0, a 4-byte big-endian schema ID and a body."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions import avro_arrays, avro_schema
from wakeline.functions.avro_arrays import HEADER_BYTES, decode_frames, encode_frames
from wakeline.functions.avro_schema import Avro, spark_type

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(avro_arrays)
cloudpickle.register_pickle_by_value(avro_schema)


def framing(value: Column) -> Column:
    """Classify a message as ``tombstone``, ``too_short``, ``bad_magic`` or ``framed``."""
    return (
        F.when(value.isNull(), "tombstone")
        .when(F.length(value) < HEADER_BYTES, "too_short")
        .when(F.substring(value, 1, 1) != F.lit(b"\0"), "bad_magic")
        .otherwise("framed")
    )


def schema_id(value: Column) -> Column:
    """Return the schema ID from the frame header, or null if the value is not a valid frame."""
    header_id = F.conv(F.hex(F.substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "bigint"
    )
    return F.when(framing(value) == "framed", header_id)


def body(value: Column) -> Column:
    """Return the bytes after the frame header, or null if the value is not a valid frame."""
    return F.when(framing(value) == "framed", F.substr(value, F.lit(HEADER_BYTES + 1)))


def from_frame(
    value: Column, writer_schemas: Mapping[int, Avro], reader_schema: Avro
) -> Column:
    """Decode each frame using the writer schema identified by its header, returning null on failure."""
    if reader_schema.fields == {}:
        # Spark doesn't support empty structs, but an empty reader schema must still show which frames are decodable.
        reader_schema = reader_schema._replace(fields={"_nothing": Avro("boolean")})

    @F.arrow_udf(spark_type(reader_schema))
    def decode_avro(frames: pa.Array) -> pa.Array:
        return decode_frames(frames, writer_schemas, reader_schema)

    return decode_avro(value)


def to_frame(value: Column, header_id: int, schema: Avro) -> Column:
    """Encode a struct column as Avro frames, preserving nulls."""

    @F.arrow_udf("binary")
    def encode_avro(values: pa.Array) -> pa.Array:
        return encode_frames(values, header_id, schema)

    return encode_avro(value)

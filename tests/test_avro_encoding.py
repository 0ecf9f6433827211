"""Test the Avro codec against known bytes, a row-based reference codec and Apache Avro's Java library."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tests.support import plain_avro
from tests.support.compare import assert_rows_equal, collect_rows
from wakeline.functions import frames
from wakeline.functions.avro_arrays import decode_frames, encode_frames
from wakeline.functions.avro_schema import (
    SchemaError,
    merge_reader_schema,
    derive_schema,
    parse_schema,
    project_schema,
    find_compatibility_errors,
    require_compatible_type,
    spark_type,
)


def record(name="Row", defaults=None, **fields):
    field_defs = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    for field in field_defs:
        if field["name"] in (defaults or {}):
            field["default"] = defaults[field["name"]]
    return {"type": "record", "name": name, "fields": field_defs}


def parse_schema_dict(schema):
    return parse_schema(json.dumps(schema))


def encode_values(schema, values, schema_id=1):
    avro_schema = parse_schema_dict(schema)
    return encode_frames(
        pa.array(values, to_arrow_type(spark_type(avro_schema))), schema_id, avro_schema
    ).to_pylist()


def decoded(schema, encoded, reader=None):
    return decode_frames(
        pa.array(encoded, pa.binary()),
        {1: parse_schema_dict(schema)},
        reader or parse_schema_dict(schema),
    ).to_pylist()


ALL_TYPES_SCHEMA = record(
    flag="boolean",
    small=["int", "null"],
    big="long",
    single=["null", "float"],
    inner=["null", record("Inner", text=["null", "string"], real="double")],
    again=["null", "Inner"],
    raw="bytes",
)
_INNER_RECORD_STRATEGY = st.none() | st.fixed_dictionaries(
    {"text": st.none() | st.text(), "real": st.floats()}
)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "small": st.none() | st.integers(-(2**31), 2**31 - 1),
        "big": st.integers(-(2**63), 2**63 - 1),
        "single": st.none() | st.floats(width=32, allow_nan=False),
        "inner": _INNER_RECORD_STRATEGY,
        "again": _INNER_RECORD_STRATEGY,
        "raw": st.binary(max_size=200),
    }
)
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.mark.parametrize(
    ("kind", "value", "body"),
    [
        ("long", 0, "00"),
        ("long", -1, "01"),
        ("long", 64, "8001"),
        ("long", -(2**63), "ffffffffffffffffff01"),
        ("double", 3.5, "0000000000000c40"),
        ("boolean", True, "01"),
        ("string", "ż", "04c5bc"),
        (["null", "string"], None, "00"),
        (["null", "string"], "a", "020261"),
        (["string", "null"], None, "02"),
    ],
)
def test_codec_matches_known_bytes(kind, value, body):
    frame = bytes.fromhex("0000000001" + body)
    assert encode_values(record(value=kind), [{"value": value}]) == [frame]
    assert decoded(record(value=kind), [frame]) == [{"value": value}]


def test_encodes_schema_id_in_header_and_floors_timestamps_to_millis():
    schema = record(at={"type": "long", "logicalType": "timestamp-millis"})
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    assert [
        frame.hex()
        for frame in encode_values(schema, [{"at": ts} for ts in timestamps], 258)
    ] == [
        "0000000102d00f",
        "000000010201",
    ]


@deterministic_settings
@given(st.lists(st.none() | RECORD_STRATEGY, max_size=8))
def test_batch_codec_matches_reference_codec(values):
    expected = [
        value
        and plain_avro.frame(1, plain_avro.resolve_schema(ALL_TYPES_SCHEMA), value)
        for value in values
    ]
    assert encode_values(ALL_TYPES_SCHEMA, values) == expected
    assert repr(decoded(ALL_TYPES_SCHEMA, expected)) == repr(
        [value and _to_schema_order(value) for value in values]
    )


def _to_schema_order(value):
    schema = plain_avro.resolve_schema(ALL_TYPES_SCHEMA)
    return plain_avro.decode_frame(plain_avro.frame(1, schema, value), {1: schema})[0]


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            RECORD_STRATEGY,
            st.integers(0, 40),
            st.integers(0, 3),
            st.binary(max_size=11),
        ),
        max_size=8,
    )
)
def test_corrupt_frames_match_reference_codec_without_affecting_other_rows(cases):
    """The corruption is synthetic: a short slice of each frame is replaced with random bytes."""
    schema = plain_avro.resolve_schema(ALL_TYPES_SCHEMA)
    corrupted = []
    for value, offset, n_removed, inserted in cases:
        frame = plain_avro.frame(1, schema, value)
        corrupted.append(frame[:offset] + inserted + frame[offset + n_removed :])
    expected = [plain_avro.decode_frame(frame, {1: schema})[0] for frame in corrupted]
    assert repr(decoded(ALL_TYPES_SCHEMA, corrupted)) == repr(expected)
    projection = project_schema(parse_schema_dict(ALL_TYPES_SCHEMA), ["big"])
    assert decoded(ALL_TYPES_SCHEMA, corrupted, projection) == [
        value and {"big": value["big"]} for value in expected
    ]


def _decimal_record_schema(avro_type, logical_type, precision, scale):
    return record(
        n=[
            "null",
            {
                "type": avro_type,
                "logicalType": logical_type,
                "precision": precision,
                "scale": scale,
            },
        ]
    )


@deterministic_settings
@given(
    st.lists(st.none() | st.integers(-300, 300) | st.integers(1 - 10**38, 10**38 - 1)),
    st.sampled_from([0, 8, 38]),
)
def test_decimals_round_trip_as_minimal_bytes_or_plain_text(numbers, scale):
    def to_minimal_bytes(number):
        return number.to_bytes(max(number, ~number).bit_length() // 8 + 1, signed=True)

    numbers = [0, 128, -42, -128, *numbers]
    values = [
        {"n": None if number is None else Decimal(f"{number}e-{scale}")}
        for number in numbers
    ]
    as_bytes = [
        None if number is None else to_minimal_bytes(number) for number in numbers
    ]
    as_text = [None if value["n"] is None else f"{value['n']:f}" for value in values]
    assert [encoded.hex() for encoded in as_bytes[:4]] == ["00", "0080", "d6", "80"]
    for avro_type, logical_type, payloads in (
        ("bytes", "decimal", as_bytes),
        ("string", "decimal-text", as_text),
    ):
        schema = _decimal_record_schema(avro_type, logical_type, 38, scale)
        encoded = encode_values(schema, values)
        assert encoded == [
            plain_avro.frame(1, {"n": ["null", avro_type]}, {"n": payload})
            for payload in payloads
        ]
        assert decoded(schema, encoded) == values


@pytest.mark.parametrize(
    ("kind", "logical", "carried"),
    [
        ("bytes", "decimal", [b"\xff\xff\xce", b"\x27\x10", b"", b"\1" * 17]),
        ("string", "decimal-text", ["-.5", "100", "1.005", "."]),
    ],
)
def test_unrepresentable_decimals_decode_to_null(kind, logical, carried):
    encoded = encode_values(
        record(n=["null", kind]), [{"n": payload} for payload in carried]
    )
    assert [
        row["n"]
        for row in decoded(_decimal_record_schema(kind, logical, 4, 2), encoded)
    ] == [-0.5, None, None, None]


def test_decoding_respects_array_slice_offset():
    schema = record(text="string")
    encoded = pa.array(
        encode_values(schema, [{"text": text} for text in ("skipped", "a", "b")])
    )
    assert decode_frames(
        encoded[1:], {1: parse_schema_dict(schema)}, parse_schema_dict(schema)
    ).to_pylist() == [{"text": "a"}, {"text": "b"}]


def test_rejects_null_in_non_nullable_field():
    with pytest.raises(ValueError, match="message.text is null"):
        encode_values(record(text="string"), [{"text": None}])


def test_newer_reader_schema_applies_defaults_and_promotes_types():
    old = record(n="int", gone="string")
    new = record(defaults={"mode": "day"}, mode="string", n=["null", "long"])
    encoded = encode_values(old, [{"n": -5, "gone": "x"}])
    assert not find_compatibility_errors(parse_schema_dict(new), parse_schema_dict(old))
    assert decoded(old, encoded, parse_schema_dict(new)) == [{"mode": "day", "n": -5}]
    assert decoded(
        old,
        encoded,
        merge_reader_schema([parse_schema_dict(new), parse_schema_dict(old)]),
    ) == [{"mode": None, "n": -5, "gone": "x"}]


@pytest.mark.parametrize(
    ("reader", "complaint"),
    [
        (record(n=["null", "int"]), "message.n is long, not int"),
        (record(n="long"), "message.n may be null"),
        (
            record(n=["null", "long"], added=["null", "string"]),
            "message.added is absent and has no default",
        ),
    ],
)
def test_reports_incompatible_reader_schemas(reader, complaint):
    assert find_compatibility_errors(
        parse_schema_dict(reader), parse_schema_dict(record(n=["null", "long"]))
    ) == [complaint]


@pytest.mark.parametrize(
    "columns", ["n string", "n bigint", "n int, extra string", "other int"]
)
def test_rejects_columns_incompatible_with_schema(spark, columns):
    with pytest.raises(SchemaError, match="don't fit"):
        require_compatible_type(
            StructType.fromDDL(columns), parse_schema_dict(record(n="int"))
        )


@pytest.mark.parametrize(
    "kind", [{"type": "array", "items": "long"}, ["int", "string"], "Undefined", "Row"]
)
def test_rejects_unsupported_schemas_at_parse_time(kind):
    with pytest.raises(SchemaError):
        parse_schema_dict(record(value=kind))


def test_rejects_colliding_avro_field_names(spark):
    with pytest.raises(SchemaError, match="collide"):
        derive_schema(StructType.fromDDL("`a b` int, a_b int"), "topic.value")


def test_derived_schema_is_java_compatible_and_restores_column_names(spark):
    df = spark.sql(
        """SELECT named_struct('Returns (%)', 1.5D, '1st.name', 'żuk', 'n', 7S, 'day', :day, 'at', :at,
                               'local', TIMESTAMP_NTZ '2024-10-06 02:30:00', 'none', string(NULL)) AS row""",
        {"day": date(1969, 12, 31), "at": datetime(2025, 1, 1, 0, 0, 0, 1, UTC)},
    ).selectExpr("struct(row AS before, row AS after) AS value")
    schema_json = derive_schema(df.schema["value"].dataType, "some-topic.2025.value")
    schema = parse_schema(schema_json)
    encoded_df = df.select(frames.to_frame(F.col("value"), 7, schema).alias("frame"))
    assert_rows_equal(
        encoded_df.select(
            frames.from_frame(F.col("frame"), {7: schema}, schema).alias("value")
        ),
        df,
    )

    avro = spark._jvm.org.apache.avro
    decoder = avro.io.DecoderFactory.get().binaryDecoder(
        collect_rows(encoded_df)[0]["frame"][5:], None
    )
    datum = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(schema_json)
    ).read(None, decoder)
    assert decoder.isEnd()
    assert json.loads(datum.toString())["after"] == {
        "Returns____": 1.5,
        "_1st_name": "żuk",
        "n": 7,
        "day": -1,
        "at": 1735689600000001,
        "local": 1728181800000000,
        "none": None,
    }

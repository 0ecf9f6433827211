"""Tests for JSON topics whose column types come from the schema embedded in each message."""

import json
from base64 import b64encode
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal, select_columns, collect_rows
from tests.support.dataset import POSITION_COLUMNS
from wakeline.operators.decoding import LINEAGE_COLUMNS
from wakeline.operators.formats import SelfDescribedJson
from wakeline.plans import layout
from wakeline.plans.consuming import self_described_json_to_lake
from wakeline.sources.topics import TopicLog
from wakeline.streaming.ingest import route_topics
from wakeline.streaming.progress import Progress

TOPIC = "db.public.things"


def _build_message(row_id, **fields):
    """Build a JSON message with an embedded schema. Each field is a ``(value, type[, schema attributes])`` tuple."""
    fields = {"id": (row_id, "int64")} | fields
    field_schemas = [
        {"field": name, "type": field_type, **dict(*attrs)}
        for name, (_, field_type, *attrs) in fields.items()
    ]
    payload = {
        "op": "c",
        "source": {"lsn": 1, "ts_ms": 1},
        "after": {name: field[0] for name, field in fields.items()},
    }
    return json.dumps(
        {
            "payload": payload,
            "schema": {"fields": [{"field": "after", "fields": field_schemas}]},
        }
    ).encode()


@pytest.fixture
def ingest(spark, lake, out):
    log = TopicLog(spark, f"{out}/topics")

    def run(*messages):
        rows = [(TOPIC, None, message) for message in messages]
        log.publish(
            spark.createDataFrame(
                rows, "topic string, msg_key binary, msg_value binary"
            )
        )
        route_topics(
            log.stream([TOPIC]),
            SelfDescribedJson(),
            [TOPIC],
            lake,
            Progress(f"{out}/progress"),
        )
        return lake.table("things").read().drop(*LINEAGE_COLUMNS)

    return run


def test_self_described_json_to_lake(spark, data):
    expected = []
    for change in data.changes("json_log", layout.SURVEY_TOPIC):
        envelope_fields = (
            json.loads(change["msg_value"]).get("schema", {}).get("fields", [])
            if change["after"]
            else []
        )
        for field in next(
            (entry["fields"] for entry in envelope_fields if entry["field"] == "after"),
            [],
        ):
            value = change["after"].get(field["field"])
            column = {
                "column_name": field["field"],
                "column_type": field["type"].replace("int64", "bigint"),
            }
            text = (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
            expected.append(
                select_columns(change, *POSITION_COLUMNS)
                | column
                | {"value_text": text}
            )
    assert_rows_equal(self_described_json_to_lake(spark, data.path), expected)


def test_maps_primitive_and_logical_types_to_spark_types(ingest):
    def build_decimal_field(unscaled, **parameters):
        encoded = b64encode(
            unscaled.to_bytes(abs(unscaled).bit_length() // 8 + 1, signed=True)
        ).decode()
        return (
            encoded,
            "bytes",
            {"name": "org.apache.kafka.connect.data.Decimal", "parameters": parameters},
        )

    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999000)
    zoned_timestamp = "1970-01-01T00:59:59.999+01:00"
    cases = {
        "tiny": ((-5, "int8"), "tinyint", -5),
        "small": ((300, "int16"), "smallint", 300),
        "single": ((0.5, "float"), "float", 0.5),
        "whole.double": ((7, "double"), "double", 7.0),
        "digits": (("007", "string"), "string", "007"),
        "day": (
            (-1, "int32", {"name": "org.apache.kafka.connect.data.Date"}),
            "date",
            date(1969, 12, 31),
        ),
        "millis": ((-1, "int64", {"name": "a.Timestamp"}), "timestamp_ntz", timestamp),
        "micros": (
            (-1000, "int64", {"name": "a.MicroTimestamp"}),
            "timestamp_ntz",
            timestamp,
        ),
        "nanos": (
            (-999_001, "int64", {"name": "a.NanoTimestamp"}),
            "timestamp_ntz",
            timestamp,
        ),
        "zoned": (
            (zoned_timestamp, "string", {"name": "ZonedTimestamp"}),
            "timestamp",
            timestamp.replace(tzinfo=UTC),
        ),
        "fee": (
            build_decimal_field(-42, scale="2", **{"connect.decimal.precision": "4"}),
            "decimal(4,2)",
            Decimal("-0.42"),
        ),
        "vast": (
            build_decimal_field(1 - 10**37, scale="8"),
            "decimal(38,8)",
            Decimal(f"{1 - 10**37}e-8"),
        ),
    }
    result_df = ingest(
        _build_message(1, **{name: case[0] for name, case in cases.items()})
    ).drop("id")
    assert dict(result_df.dtypes) == {name: case[1] for name, case in cases.items()}
    assert collect_rows(result_df) == [{name: case[2] for name, case in cases.items()}]


def test_schema_evolution_allows_new_fields_and_rejects_incompatible_types(
    ingest, lake
):
    ingest(_build_message(1, n=(1, "int32")))
    # Deliberately invalid messages: a value that mismatches its declared type, a nested field, and a missing schema.
    invalid_messages = [
        _build_message(4, n=(4, "string"), junk=(1, "int8")),
        _build_message(5, n=({}, "struct")),
        b'{"payload":{}}',
    ]
    result_df = ingest(
        _build_message(2, n=(2**40, "int64"), note=("new", "string")),
        _build_message(3, n=(3, "int32")),
        *invalid_messages,
    )
    expected = [
        {"id": 1, "n": 1, "note": None},
        {"id": 2, "n": 2**40, "note": "new"},
        {"id": 3, "n": 3, "note": None},
    ]
    assert_rows_equal(result_df, expected)
    assert {row["msg_value"] for row in collect_rows(lake.quarantine.read())} == set(
        invalid_messages
    )
    with pytest.raises(
        StreamingQueryException, match="column n is bigint in the table but string"
    ):
        ingest(_build_message(6, n=("6", "string")))
    assert lake.table("things").read().count() == 3

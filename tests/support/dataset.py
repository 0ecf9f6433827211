"""Load a data folder as Python rows, decoded independently of the library, to compute expected results."""

import json
import re
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_avro
from tests.support.compare import group_by
from wakeline.plans import layout

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
POSITION_COLUMNS = ("topic", "partition_no", "log_offset")

_SOURCE_FIELD_TYPES = {
    "connector": str,
    "name": str,
    "ts_ms": int,
    "db": str,
    "schema": str,
    "table": str,
    "txId": int,
    "lsn": int,
}
_JSON_TYPES = {"bigint": int, "timestamp_ntz": int, "boolean": bool}


def parse_ddl_columns(ddl: str) -> dict[str, str]:
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl))


def table_columns(table: str) -> list[str]:
    return list(parse_ddl_columns(layout.TABLE_SCHEMAS[table]))


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def latest(changes: list[dict]) -> dict[int, dict]:
    """Return the change with the highest LSN for each row ID."""
    return {
        key: max(rows, key=lambda row: row["lsn"])
        for (key,), rows in group_by(changes, "row_id").items()
    }


def _has_type(value, expected) -> bool:
    if value is None:
        return True
    if isinstance(expected, dict):
        return isinstance(value, dict) and all(
            _has_type(value.get(name), field) for name, field in expected.items()
        )
    return type(value) is expected and (
        expected is not int or -(2**63) <= value < 2**63
    )


def _parse_json_message(topic: str, raw: bytes) -> tuple[dict | None, str | None]:
    try:
        message = json.loads(raw.decode(), parse_constant=int)
    except ValueError:
        return None, "not_json"
    if topic == layout.SURVEY_TOPIC:
        message = message.get("payload") if isinstance(message, dict) else None
    row_ddl = (layout.SHOP_ROW_SCHEMAS | dict(layout.SURVEY_JSON_FORMAT.rows)).get(
        topic, "id bigint"
    )
    row_schema = {
        name: _JSON_TYPES.get(dtype, str)
        for name, dtype in parse_ddl_columns(row_ddl).items()
    }
    envelope_schema = {
        "before": row_schema,
        "after": row_schema,
        "source": _SOURCE_FIELD_TYPES,
        "op": str,
        "ts_ms": int,
    }
    if message is None or not _has_type(
        message, envelope_schema | {"transaction": {"id": str, "total_order": int}}
    ):
        return None, "not_envelope"
    source = message.get("source") or {}
    image = message.get("before" if message.get("op") == "d" else "after") or {}
    required_values = source.get("lsn"), source.get("ts_ms"), image.get("id")
    if message.get("op") not in ("r", "c", "u", "d") or None in required_values:
        return None, "not_envelope"
    return message, None


class Dataset:
    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)
        self.table = cache(
            lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        )
        self.records = cache(self._records)

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return pa.table(connection.sql(statement))

    @cached_property
    def schemas(self) -> dict[str, dict[int, dict]]:
        """Return each subject's schemas keyed by schema ID, oldest version first."""
        subjects: dict[str, dict] = {}
        for entry in sorted(
            self.table("registry_entries"), key=lambda entry: entry["schema_version"]
        ):
            response = json.loads(entry["entry_json"])
            subjects.setdefault(entry["subject"], {})[response["id"]] = (
                plain_avro.resolve_schema(json.loads(response["schema"]))
            )
        return subjects

    def newest_frame(self, subject: str, value: dict) -> bytes:
        return plain_avro.frame(*list(self.schemas[subject].items())[-1], value)

    def avro_key(self, record: dict) -> dict | None:
        return plain_avro.decode_frame(
            record["msg_key"] or b"", self.schemas[f"{record['topic']}-key"]
        )[0]

    def _records(self, log_table: str, *topics: str) -> list[dict]:
        """Return records for the given topics (default: all) with the decoded ``message`` or a failure ``reason``."""
        if topics:
            return [
                record
                for record in self.records(log_table)
                if record["topic"] in topics
            ]

        def decode_value(topic, raw):
            if raw is None:
                return None, None
            schemas = self.schemas.get(f"{topic}-value", {})
            return (
                _parse_json_message(topic, raw)
                if log_table == "json_log"
                else plain_avro.decode_frame(raw, schemas)
            )

        return [
            record
            | dict(
                zip(
                    ("message", "reason"),
                    decode_value(record["topic"], record["msg_value"]),
                    strict=True,
                )
            )
            for record in self.table(log_table)
        ]

    def changes(self, log_table: str, *topics: str) -> list[dict]:
        """Return successfully decoded records with their CDC envelope fields flattened."""
        return [
            record
            | {
                "op": message["op"],
                "before": message.get("before"),
                "after": message.get("after"),
                "row_id": message["before" if message["op"] == "d" else "after"]["id"],
                "lsn": message["source"]["lsn"],
                "tx_id": message["source"].get("txId"),
                "commit_ts": EPOCH + timedelta(milliseconds=message["source"]["ts_ms"]),
            }
            for record in self.records(log_table, *topics)
            if (message := record["message"])
        ]

    def lake_rows(self, table: str) -> list[dict]:
        """Return the partition, offset and after image of a main table's changes, skipping those with no after image."""
        return [
            {"partition_no": change["partition_no"], "log_offset": change["log_offset"]}
            | {name: change["after"].get(name) for name in table_columns(table)}
            for change in self.changes("avro_log", layout.MAIN_CONNECTOR.topic(table))
            if change["after"]
        ]

    def unreadable(self, log_table: str, *topics: str) -> list[dict]:
        """Return the expected quarantine table rows: the records that failed to decode."""
        invalid_records = (
            record for record in self.records(log_table, *topics) if record["reason"]
        )
        return [
            {name: value for name, value in record.items() if name != "message"}
            for record in invalid_records
        ]

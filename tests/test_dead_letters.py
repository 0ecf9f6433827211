"""Test replaying quarantined records after their schema is registered."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import plain_avro
from tests.support.compare import assert_rows_equal, select_columns, collect_rows
from tests.support.dataset import EPOCH, POSITION_COLUMNS, table_columns
from wakeline.plans.consuming import REPLAY_TIMESTAMPS, replay_dead_letters
from wakeline.sources.lake import LakeTable

COLUMNS = [
    *table_columns("educational_data"),
    "exam_board",
    *table_columns("investment_data"),
    "annual_fee",
]


def _simulate_retries(data, replay_timestamps):
    """Yield each non-tombstone record with the number and result of its first successful or final decode attempt."""
    entries = data.table("registry_entries") + data.table("late_registry_entries")
    entries = [entry | json.loads(entry["entry_json"]) for entry in entries]
    schemas = {
        entry["id"]: plain_avro.resolve_schema(json.loads(entry["schema"]))
        for entry in entries
    }
    for record in data.table("late_schema_log"):
        subject_entries = [
            entry for entry in entries if entry["subject"] == f"{record['topic']}-value"
        ]
        for attempt, ts in enumerate(
            [record["msg_ts"], *replay_timestamps] * (record["msg_value"] is not None)
        ):
            registered = {
                entry["id"]: schemas[entry["id"]]
                for entry in subject_entries
                if entry.get("registered_ts", EPOCH) <= ts
            }
            message, reason = plain_avro.decode_frame(record["msg_value"], registered)
            if message or attempt == len(replay_timestamps):
                yield record, attempt, message, reason
                break


def _expected_rows(data, replay_timestamps=REPLAY_TIMESTAMPS):
    for record, attempt, message, reason in _simulate_retries(data, replay_timestamps):
        row = (
            select_columns(record, *POSITION_COLUMNS)
            | select_columns(message and message["after"], *COLUMNS)
            | {"reason": reason}
        )
        if row["annual_fee"] is not None:
            row["annual_fee"] = (
                Decimal(int.from_bytes(row["annual_fee"], signed=True)) / 100
            )
        if reason:
            yield row | {"status": "dead", "replay_no": None}
        elif message["after"]:
            yield row | {
                "status": "replayed" if attempt else "ingested",
                "replay_no": attempt or None,
            }


def test_replay_dead_letters(spark, data, out, lake):
    versions = []
    for replay_timestamps in (REPLAY_TIMESTAMPS, REPLAY_TIMESTAMPS[1:]):
        assert_rows_equal(
            replay_dead_letters(spark, data.path, out, replay_timestamps),
            _expected_rows(data),
        )
        versions.append(
            [
                lake.table(name).version()
                for name in ("educational_data", "investment_data", "_quarantine")
            ]
        )
    assert versions[0] == versions[1]
    if dead_letters := [
        record | {"reason": reason}
        for record, *_, reason in _simulate_retries(data, REPLAY_TIMESTAMPS)
        if reason
    ]:
        assert_rows_equal(lake.quarantine.read(), dead_letters)


def test_crash_after_lake_write_causes_no_data_loss_or_duplicates(
    spark, handmade, out, lake, monkeypatch
):
    with monkeypatch.context() as patch:
        rewrite = LakeTable.rewrite
        patch.setattr(
            LakeTable,
            "rewrite",
            lambda table, old, *args: 1 / 0 if old else rewrite(table, old, *args),
        )
        with pytest.raises(ZeroDivisionError):
            replay_dead_letters(spark, handmade.path, out)
    table = lake.table("educational_data")
    replay_timestamps = [datetime(2025, 3, 1, tzinfo=UTC)]
    committed_folders = table.folders()
    assert "credits" not in table.read().columns
    rows = collect_rows(
        replay_dead_letters(spark, handmade.path, out, replay_timestamps)
    )
    assert {row["status"] for row in rows} == {"ingested", "replayed", "dead"}
    assert_rows_equal(rows, _expected_rows(handmade, replay_timestamps))
    assert "credits" in table.read().columns and set(committed_folders) < set(
        table.folders()
    )

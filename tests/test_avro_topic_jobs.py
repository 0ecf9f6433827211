"""Test jobs that read Avro topics against expected results computed record by record."""

import json
import re
from collections import Counter
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.support import plain_avro
from tests.support.compare import assert_rows_equal, group_by, select_columns
from tests.support.dataset import (
    EPOCH,
    MILLISECOND,
    POSITION_COLUMNS,
    latest,
    table_columns,
)
from wakeline.plans import (
    auditing,
    consuming,
    lake_tables,
    layout,
    merging,
    streams,
    topic_upkeep,
)
from wakeline.plans.layout import (
    ADDICTION_TOPIC,
    EDUCATION_TOPIC,
    INVESTMENT_TOPIC,
    MAIN_TOPICS,
    SIGNUP_TOPIC,
)
from wakeline.sources.topics import RECORD_COLUMNS, TopicLog

EDUCATION, ADDICTION, INVESTMENT = map(table_columns, layout.MAIN_TABLES)
PARTITION_OFFSET_COLUMNS = ("partition_no", "log_offset")


def _get_decodable_records(data, *topics):
    """Return the records without a decode error: change events and tombstones."""
    return [
        record for record in data.records("avro_log", *topics) if not record["reason"]
    ]


def _diff_columns(left, right, columns):
    def nan_safe_equal(a, b):
        return a == b or (a != a and b != b)

    return ",".join(
        name for name in columns if not nan_safe_equal(left.get(name), right.get(name))
    )


def _deduplicate_changes(changes):
    arrival_order = itemgetter("msg_ts", "partition_no", "log_offset")
    groups = group_by(changes, "topic", "row_id", "lsn").values()
    return [
        min(duplicates, key=arrival_order) | {"n_copies": len(duplicates)}
        for duplicates in groups
    ]


def test_route_to_lake(spark, data, out, lake):
    null_row = dict.fromkeys(
        [*PARTITION_OFFSET_COLUMNS, *EDUCATION, *ADDICTION, *INVESTMENT]
    )
    expected = [
        null_row | row | {"table_name": name}
        for name in layout.MAIN_TABLES
        for row in data.lake_rows(name)
    ]
    assert_rows_equal(consuming.route_to_lake(spark, data.path, out), expected)
    assert_rows_equal(consuming.route_to_lake(spark, data.path, out), expected)
    if unreadable := data.unreadable("avro_log", *MAIN_TOPICS):
        assert_rows_equal(lake.quarantine.read(), unreadable)


def test_strict_routing_fails_before_writing(spark, handmade, out, lake):
    with pytest.raises(StreamingQueryException, match="UnreadableRecord"):
        consuming.route_to_lake(spark, handmade.path, out, strict=True)
    assert not Path(lake.root).exists()


def test_signup_consumer(spark, data, out, lake):
    def decode_key(key):
        return (
            None
            if key is None or key.decode(errors="ignore").encode() != key
            else key.decode()
        )

    expected = [
        select_columns(record, *PARTITION_OFFSET_COLUMNS)
        | record["message"]
        | {
            "key_text": decode_key(record["msg_key"]),
            "signup_ts": EPOCH + record["message"]["signup_ts"] * MILLISECOND,
        }
        for record in data.records("avro_log", SIGNUP_TOPIC)
        if record["message"]
    ]
    assert_rows_equal(consuming.signup_consumer(spark, data.path, out), expected)
    if unreadable := data.unreadable("avro_log", SIGNUP_TOPIC):
        assert_rows_equal(lake.quarantine.read(), unreadable)
    assert_rows_equal(consuming.signup_consumer(spark, data.path, out), expected)
    assert_rows_equal(
        consuming.signup_consumer(spark, data.path, out, group="another"), expected
    )


def test_education_change_consumer(spark, data):
    tombstones = [
        record
        for record in _get_decodable_records(data, EDUCATION_TOPIC)
        if not record["message"]
    ]
    expected = [
        select_columns(
            record, *PARTITION_OFFSET_COLUMNS, "op", "lsn", "tx_id", "commit_ts"
        )
        | {"key_id": select_columns(data.avro_key(record), "id")["id"]}
        | {
            f"{image}_{name}": value
            for image in ("before", "after")
            for name, value in select_columns(record.get(image), *EDUCATION).items()
        }
        for record in data.changes("avro_log", EDUCATION_TOPIC) + tombstones
    ]
    assert_rows_equal(consuming.education_change_consumer(spark, data.path), expected)


def test_after_image_null_rows(spark, data):
    messages = [
        record["message"] for record in _get_decodable_records(data, ADDICTION_TOPIC)
    ]
    expected = [
        select_columns(message and message["after"], *ADDICTION) for message in messages
    ]
    assert_rows_equal(consuming.after_image_null_rows(spark, data.path), expected)


def test_avro_decode_latest(spark, data):
    latest_schema_by_id = dict(
        [list(data.schemas[f"{INVESTMENT_TOPIC}-value"].items())[-1]]
    )
    status_by_reason = {
        None: "decoded",
        "bad_body": "bad_body",
        "unknown_schema": "other_schema",
    }
    expected = []
    for record in data.records("avro_log", INVESTMENT_TOPIC):
        if record["msg_value"] is not None:
            message, reason = plain_avro.decode_frame(
                record["msg_value"], latest_schema_by_id
            )
            payload = select_columns(message, "op") | select_columns(
                message and message["after"], *INVESTMENT
            )
            expected.append(
                select_columns(record, *PARTITION_OFFSET_COLUMNS)
                | {"status": status_by_reason.get(reason, "bad_frame")}
                | payload
            )
    assert_rows_equal(topic_upkeep.avro_decode_latest(spark, data.path), expected)


def test_strict_decoding_fails_even_on_count(spark, handmade):
    with pytest.raises(PySparkException, match=f"at {INVESTMENT_TOPIC}, partition"):
        topic_upkeep.avro_decode_latest(spark, handmade.path, strict=True).count()


def test_upgrade_records_to_newest_schema(spark, data, out, lake):
    def extract_schema_id(frame):
        return frame and int.from_bytes(frame[1:5], "big")

    expected, expected_log = [], []
    for record in _get_decodable_records(data, *MAIN_TOPICS):
        upgraded = record["message"] and data.newest_frame(
            f"{record['topic']}-value", record["message"]
        )
        ids = {
            "old_schema_id": extract_schema_id(record["msg_value"]),
            "new_schema_id": extract_schema_id(upgraded),
        }
        expected.append(
            select_columns(record, *POSITION_COLUMNS)
            | ids
            | {"value_hex": upgraded and upgraded.hex().upper()}
        )
        expected_log.append(
            select_columns(record, *RECORD_COLUMNS) | {"msg_value": upgraded}
        )
    assert_rows_equal(
        topic_upkeep.upgrade_records_to_newest_schema(spark, data.path, out), expected
    )
    assert_rows_equal(TopicLog(spark, f"{out}/topics").records(), expected_log)
    assert_rows_equal(lake.quarantine.read(), data.unreadable("avro_log", *MAIN_TOPICS))


def test_avro_to_json_bridge(spark, data, out, lake):
    def to_json(value):
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return value and re.sub(
            r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
        )

    expected = [
        select_columns(record, *PARTITION_OFFSET_COLUMNS)
        | {
            "key_json": to_json(data.avro_key(record)),
            "value_json": to_json(record["message"]),
        }
        for record in _get_decodable_records(data, INVESTMENT_TOPIC)
    ]
    topic_upkeep.avro_to_json_bridge(spark, data.path, out)
    assert_rows_equal(topic_upkeep.avro_to_json_bridge(spark, data.path, out), expected)
    assert_rows_equal(
        lake.quarantine.read(), data.unreadable("avro_log", INVESTMENT_TOPIC)
    )


def test_drop_redelivered_changes(spark, data, out):
    deduplicated = _deduplicate_changes(data.changes("avro_log", *MAIN_TOPICS))
    expected = [
        select_columns(
            change, *POSITION_COLUMNS, "row_id", "lsn", "op", "commit_ts", "n_copies"
        )
        for change in deduplicated
    ]
    assert_rows_equal(
        topic_upkeep.drop_redelivered_changes(spark, data.path, out), expected
    )
    assert_rows_equal(
        TopicLog(spark, f"{out}/topics").records(),
        [select_columns(change, *RECORD_COLUMNS) for change in deduplicated],
    )


def test_lake_preview(spark, data):
    rows = sorted(
        data.lake_rows("educational_data"),
        key=itemgetter("id", *PARTITION_OFFSET_COLUMNS),
    )
    assert_rows_equal(
        lake_tables.lake_preview(spark, data.path),
        [row | {"n_rows": len(rows)} for row in rows[:5]],
    )


def test_lake_schema_evolution(spark, data, out, lake):
    high_grade_rows = [
        row
        for row in data.lake_rows("educational_data")
        if 3.5 <= (row["average_grade"] or 0) <= 4
    ]
    expected = [
        select_columns(
            row,
            *PARTITION_OFFSET_COLUMNS,
            "id",
            "full_name",
            "average_grade",
            "study_mode",
        )
        for row in high_grade_rows
    ]
    assert_rows_equal(
        lake_tables.lake_schema_evolution(spark, data.path, out), expected
    )
    table = lake.table("educational_data")
    stored_columns = [
        pq.read_table(f"{table.path}/{folder}").column_names
        for folder in table.folders()
    ]
    assert ["study_mode" in columns for columns in stored_columns] == [False, True]


def test_lake_compaction(spark, data, out, lake):
    assert_rows_equal(
        lake_tables.lake_compaction(spark, data.path, out),
        data.lake_rows("investment_data"),
    )
    assert len(list(Path(lake.table("investment_data").path).rglob("*.parquet"))) <= 1


def test_erase_deleted_rows(spark, data, out, lake):
    deleted_ids = {
        key
        for key, change in latest(data.changes("avro_log", ADDICTION_TOPIC)).items()
        if change["op"] == "d"
    }
    rows = data.lake_rows("addiction_data")
    counts = Counter(row["id"] for row in rows if row["id"] in deleted_ids)
    for _ in range(2):
        assert_rows_equal(
            lake_tables.erase_deleted_rows(spark, data.path, out),
            [r for r in rows if r["id"] not in deleted_ids],
        )
        audit_df = lake.table("_erased").read().drop("erased_ts")
        assert_rows_equal(
            audit_df,
            [
                {"id": key, "n_rows": count, "status": "erased"}
                for key, count in counts.items()
            ],
        )
    for path in Path(lake.table("addiction_data").path).rglob("*.parquet"):
        assert deleted_ids.isdisjoint(pq.ParquetFile(path).read()["id"].to_pylist())


def test_current_rows_from_topic(spark, data):
    changes = data.changes("avro_log", EDUCATION_TOPIC)
    counts = Counter(row_id for row_id, _ in group_by(changes, "row_id", "lsn"))
    expected = [
        select_columns(change["after"], *EDUCATION)
        | {
            "last_op": change["op"],
            "last_lsn": change["lsn"],
            "n_changes": counts[row_id],
        }
        for row_id, change in latest(changes).items()
        if change["op"] != "d"
    ]
    assert_rows_equal(merging.current_rows_from_topic(spark, data.path), expected)


def test_changed_columns_audit(spark, data):
    def to_string(value):
        return None if value is None else str(value)

    expected = [
        select_columns(change, "row_id", "lsn", "commit_ts")
        | {
            "column_name": name,
            "old_value": to_string(change["before"][name]),
            "new_value": to_string(change["after"][name]),
        }
        for change in _deduplicate_changes(data.changes("avro_log", ADDICTION_TOPIC))
        if change["op"] == "u" and change["before"]
        for name in ADDICTION
        if change["before"][name] != change["after"][name]
    ]
    assert_rows_equal(auditing.changed_columns_audit(spark, data.path), expected)


def test_before_image_breaks(spark, data):
    expected = [
        select_columns(change, "topic", "row_id", "lsn")
        | {"previous_lsn": previous["lsn"], "differing_columns": differing_columns}
        for topic, columns in (
            (EDUCATION_TOPIC, EDUCATION),
            (ADDICTION_TOPIC, ADDICTION),
        )
        for changes in group_by(
            _deduplicate_changes(data.changes("avro_log", topic)), "row_id"
        ).values()
        for previous, change in pairwise(sorted(changes, key=itemgetter("lsn")))
        if change["before"] and previous["after"]
        if (
            differing_columns := _diff_columns(
                change["before"], previous["after"], columns
            )
        )
    ]
    assert_rows_equal(auditing.before_image_breaks(spark, data.path), expected)


def test_reconcile_topics_with_source(spark, data, out, lake):
    expected, expected_counts = [], []
    for table, topic in zip(layout.MAIN_TABLES, MAIN_TOPICS, strict=True):
        latest_changes = latest(data.changes("avro_log", topic))
        captured = {
            row_id: change["after"]
            for row_id, change in latest_changes.items()
            if change["after"]
        }
        source = {row["id"]: row for row in data.table(table)}
        n_matching = 0
        for row_id in captured.keys() | source.keys():
            problem = (
                "missing"
                if row_id not in captured
                else "extra" if row_id not in source else "different"
            )
            columns = (
                _diff_columns(source[row_id], captured[row_id], source[row_id])
                if problem == "different"
                else None
            )
            n_matching += columns == ""
            mismatch = {
                "problem": problem,
                "differing_columns": columns,
                "last_lsn": latest_changes.get(row_id, {}).get("lsn"),
            }
            expected += [{"table_name": table, "id": row_id} | mismatch] * (
                columns != ""
            )
        row_counts = {
            "n_source": len(source),
            "n_captured": len(captured),
            "n_matching": n_matching,
        }
        expected_counts.append({"table_name": table} | row_counts)
    assert_rows_equal(
        auditing.reconcile_topics_with_source(spark, data.path, out), expected
    )
    assert_rows_equal(
        lake.table("_agreement").read(),
        [row for row in expected_counts if row["n_source"] or row["n_captured"]],
    )


def test_stream_upsert_mirror(spark, data):
    upserts = [
        change
        for change in latest(data.changes("avro_log", INVESTMENT_TOPIC)).values()
        if change["after"]
    ]
    expected = [change["after"] | {"last_lsn": change["lsn"]} for change in upserts]
    assert_rows_equal(streams.stream_upsert_mirror(spark, data.path), expected)


def test_stream_hourly_change_counts(spark, data):
    column_by_op = {
        "r": "n_snapshot",
        "c": "n_inserts",
        "u": "n_updates",
        "d": "n_deletes",
    }
    hourly_counts = {}
    for change in _deduplicate_changes(data.changes("avro_log", *MAIN_TOPICS)):
        key = {
            "topic": change["topic"],
            "hour_start": change["commit_ts"].replace(
                minute=0, second=0, microsecond=0
            ),
        }
        hourly_counts.setdefault(
            tuple(key.values()), key | dict.fromkeys(column_by_op.values(), 0)
        )[column_by_op[change["op"]]] += 1
    assert_rows_equal(
        streams.stream_hourly_change_counts(spark, data.path), hourly_counts.values()
    )


def test_stream_stale_changes(spark, data):
    expected = []
    for changes in group_by(
        data.changes("avro_log", *MAIN_TOPICS), "topic", "partition_no", "row_id"
    ).values():
        max_lsn = float("-inf")
        for change in sorted(changes, key=itemgetter("log_offset")):
            if max_lsn > change["lsn"]:
                expected.append(
                    select_columns(change, *POSITION_COLUMNS, "row_id", "op", "lsn")
                    | {"newer_lsn": max_lsn}
                )
            max_lsn = max(max_lsn, change["lsn"])
    assert_rows_equal(streams.stream_stale_changes(spark, data.path), expected)

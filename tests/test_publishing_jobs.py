"""Tests for jobs that publish records, compared with expected messages serialized in plain Python."""

import json
import re
from datetime import datetime, timedelta
from operator import itemgetter

from tests.support.compare import (
    assert_rows_equal,
    group_by,
    select_columns,
    collect_rows,
)
from tests.support.dataset import epoch_millis
from wakeline.operators.capture import Connector
from wakeline.plans import layout, publishing
from wakeline.sources.topics import TopicLog


def _expected_frames(data, table, row_id, op, before, after, ts_ms, tx_id, lsn):
    topic = f"data_source.public.{table}"
    source = {
        "connector": "postgresql",
        "name": "data_source",
        "db": "data",
        "schema": "public",
        "table": table,
    }
    source |= {"ts_ms": ts_ms, "txId": tx_id, "lsn": lsn}
    envelope = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": ts_ms,
    }
    key = data.newest_frame(f"{topic}-key", {"id": row_id})
    value = data.newest_frame(f"{topic}-value", envelope)
    return {
        "topic": topic,
        "key_hex": key.hex().upper(),
        "value_hex": value.hex().upper(),
    }


def _assert_valid_partitioning(records):
    for partition in group_by(records, "topic", "partition_no").values():
        assert sorted(record["log_offset"] for record in partition) == list(
            range(len(partition))
        )
    assert len(group_by(records, "topic", "key_hex")) == len(
        group_by(records, "topic", "key_hex", "partition_no")
    )


def test_snapshot_tables_to_avro_topics(spark, data):
    expected = [
        {"id": row["id"]}
        | _expected_frames(
            data, table, row["id"], "r", None, row, 1738368000000, None, 0
        )
        for table in layout.MAIN_TABLES
        for row in data.table(table)
    ]
    assert_rows_equal(
        publishing.snapshot_tables_to_avro_topics(spark, data.path), expected
    )


def test_capture_changes_to_avro_topics(spark, data):
    expected = []
    for change, *_ in group_by(data.table("wal_changes"), "lsn").values():
        table, row_id, op, lsn = itemgetter("source_table", "row_id", "op", "lsn")(
            change
        )
        if change["source_schema"] == "public" and table in layout.MAIN_TABLES:
            image = (change[layout.FEED_IMAGE_COLUMNS[table]] or {}) | {"id": row_id}
            images = ({"id": row_id}, None) if op == "d" else (None, image)
            record = _expected_frames(
                data,
                table,
                row_id,
                op,
                *images,
                epoch_millis(change["commit_ts"]),
                change["tx_id"],
                lsn,
            )
            expected.append(record | {"lsn": lsn, "is_tombstone": False})
            expected += [
                record | {"lsn": lsn, "is_tombstone": True, "value_hex": None}
            ] * (op == "d")
    result_df = publishing.capture_changes_to_avro_topics(spark, data.path)
    assert_rows_equal(result_df.drop("partition_no", "log_offset"), expected)
    _assert_valid_partitioning(records := collect_rows(result_df))
    for key_records in group_by(records, "topic", "key_hex").values():
        assert sorted(key_records, key=itemgetter("log_offset")) == sorted(
            key_records, key=itemgetter("lsn", "is_tombstone")
        )


def test_include_lists_use_anchored_regexes_and_tombstones_can_be_disabled(
    spark, handmade
):
    connector = Connector(
        "data_source",
        "data",
        ["pub.*", "stag"],
        [r".*\.(add|inv).*", "educ"],
        tombstones=False,
    )
    records = collect_rows(
        publishing.capture_changes_to_avro_topics(
            spark, handmade.path, connector=connector
        )
    )
    report = collect_rows(
        publishing.cdc_table_routing(spark, handmade.path, connector).where("captured")
    )
    assert {row["topic"] for row in report} == {
        layout.ADDICTION_TOPIC,
        layout.INVESTMENT_TOPIC,
    }
    assert {(row["topic"],): row["n_records"] for row in report} == {
        topic: len(published) for topic, published in group_by(records, "topic").items()
    }
    assert not any(record["is_tombstone"] for record in records)


def test_signup_producer(spark, data, out, lake):
    expected, rejected = [], []
    for row in data.table("user_signups"):
        event = {"id": row["user_id"]} | select_columns(
            row, "email", "full_name", "signup_ts"
        )
        if failing_field := next(
            (name for name in ("email", "full_name") if row[name] is None), None
        ):
            rejected.append(event | {"failing_field": failing_field})
            continue
        value = data.newest_frame(
            "users.avro-value", event | {"signup_ts": epoch_millis(row["signup_ts"])}
        )
        frames = {
            "key_hex": row["user_id"].encode().hex().upper(),
            "value_hex": value.hex().upper(),
        }
        expected.append({"topic": "users.avro", "user_id": row["user_id"]} | frames)
    first_run_df = publishing.signup_producer(spark, data.path, out)
    assert_rows_equal(first_run_df.drop("partition_no", "log_offset"), expected)
    assert_rows_equal(lake.quarantine.read(), rejected)
    _assert_valid_partitioning(collect_rows(first_run_df))
    all_records = collect_rows(first_run_df) + collect_rows(
        publishing.signup_producer(spark, data.path, out)
    )
    assert len(all_records) == 2 * len(expected)
    _assert_valid_partitioning(all_records)


def test_survey_capture_to_wrapped_json(spark, data, out, lake):
    rows = [row for row in data.table("survey_loads") if row["load_no"] in (1, 2)]
    invalid_ids = {None} | {
        key
        for (_, key), key_rows in group_by(rows, "load_no", "id").items()
        if len(key_rows) > 1
    }

    def to_wire_format(row):
        decimals = {
            name: None if row[name] is None else f"{row[name]:f}"
            for name in ("sleep_hours", "savings")
        }
        micros = row["survey_date"] and (
            row["survey_date"] - datetime(1970, 1, 1)
        ) // timedelta(microseconds=1)
        return (
            {name: value for name, value in row.items() if name != "load_no"}
            | decimals
            | {"survey_date": micros}
        )

    old, new = (
        {
            row["id"]: to_wire_format(row)
            for row in rows
            if row["load_no"] == load_no and row["id"] not in invalid_ids
        }
        for load_no in (1, 2)
    )
    expected = {(key, "r"): (None, row) for key, row in old.items()}
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            expected[key, "c" if key not in old else "d" if key not in new else "u"] = (
                old.get(key),
                new.get(key),
            )

    published = collect_rows(
        publishing.survey_capture_to_wrapped_json(spark, data.path, out)
    )
    assert sorted((row["id"], row["op"]) for row in published) == sorted(expected)
    for row in published:
        message, (before, after) = (
            json.loads(row["msg_text"]),
            expected[row["id"], row["op"]],
        )
        assert (message["payload"]["before"], message["payload"]["after"]) == (
            before,
            after,
        )
        assert [field["field"] for field in message["schema"]["fields"]] == list(
            message["payload"]
        )
        expected_fields = select_columns(
            after, "city", "depressed", "survey_date", "sleep_hours", "savings"
        )
        assert list(row.values())[3:] == list(expected_fields.values())
    for (key,), records in group_by(
        collect_rows(TopicLog(spark, f"{out}/topics").records()), "msg_key"
    ).items():
        assert list(json.loads(key)) == ["schema", "payload"]
        sorted_records = sorted(records, key=itemgetter("log_offset"))
        ops = [
            json.loads(record["msg_value"])["payload"]["op"]
            for record in sorted_records
        ]
        assert "r" not in ops[1:]
    assert_rows_equal(
        lake.table("_left_out").read(),
        [row for row in rows if row["id"] in invalid_ids],
    )

"""Tests that streaming jobs handle crashes, replayed batches, late records and schema evolution."""

import json
from datetime import timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, group_by, collect_rows
from wakeline.functions.avro_schema import SchemaError
from wakeline.functions.columns import create_empty_df
from wakeline.operators import capture, transcoding
from wakeline.operators.formats import AvroFormat
from wakeline.plans import layout, streams
from wakeline.plans.job import Job
from wakeline.sources import connectors
from wakeline.sources.lake import LakeTable
from wakeline.sources.registry import ENTRY_SCHEMA, Registry, WritableRegistry
from wakeline.sources.topics import RECORD_SCHEMA, TopicLog
from wakeline.streaming.ingest import route_topics
from wakeline.streaming.monitors import HourlyEventCounts
from wakeline.streaming.progress import Progress
from wakeline.streaming.replay import replay
from wakeline.streaming.views import TableReplica

CONNECTOR = capture.Connector("test", "db")
TOPICS = PEOPLE, IDLE = CONNECTOR.topic("people"), CONNECTOR.topic("idle")


class SimulatedCrash(Exception):
    pass


def test_deduplicates_records_across_batches(spark, handmade, monkeypatch):
    expected = collect_rows(streams.stream_edit_sessions(spark, handmade.path))
    original_replay = Job.replay

    def replay_twice(job, df, _):
        return original_replay(
            job, df.withColumn("copy", F.explode(F.lit([0, 1]))), F.col("copy")
        )

    monkeypatch.setattr(Job, "replay", replay_twice)
    assert_rows_equal(streams.stream_edit_sessions(spark, handmade.path), expected)


@pytest.fixture
def pipeline(spark, lake, out):
    """Return callables to publish query results with derived schemas and route them using a preloaded registry."""
    log = TopicLog(spark, f"{out}/topics")
    registry_table = LakeTable(spark, f"{out}/registry")
    producer_format = AvroFormat(WritableRegistry(registry_table))

    def publish(query, table="people"):
        messages_df = capture.encode_snapshots(
            {table: spark.sql(query)},
            producer_format,
            CONNECTOR,
            0,
            layout.SNAPSHOT_TIME,
        )
        log.publish(messages_df, capture.PUBLISH_ORDER)

    publish("SELECT 1L AS id, 30 AS `Age (years)`")
    publish("SELECT 1L AS id WHERE false", "idle")
    publish("SELECT 1L AS id", "unlisted")
    consumer_format = AvroFormat(Registry(registry_table.read))
    return publish, lambda: route_topics(
        log.stream(TOPICS), consumer_format, TOPICS, lake, Progress(f"{out}/progress")
    )


def test_only_tables_with_new_records_are_written(pipeline, lake):
    _, route = pipeline
    route()
    written_paths = sorted(Path(lake.root).rglob("*"))
    route()
    assert sorted(Path(lake.root).rglob("*")) == written_paths
    assert [path.name for path in Path(lake.root).iterdir()] == ["people"]


def test_loads_schema_registered_after_startup(pipeline, lake):
    publish, route = pipeline
    route()
    publish("SELECT 2L AS id, 5000000000 AS `Age (years)`, -0.00000042BD AS savings")
    route()
    rows = (
        lake.table("people")
        .read()
        .select("id", "Age (years)", "savings")
        .sort("id")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (1, 30, None),
        (2, 5000000000, Decimal("-0.00000042")),
    ]
    with pytest.raises(SchemaError, match="cannot read the last one"):
        publish("SELECT 3L AS id, 'thirty' AS `Age (years)`")


def test_source_columns_colliding_with_lineage_columns_are_renamed(pipeline, lake):
    publish, route = pipeline
    publish("SELECT 2L AS id, 'buy' AS op, 9 AS LSN")
    route()
    row = (
        lake.table("people")
        .read()
        .where("id = 2")
        .select("op", "lsn", "op_", "LSN_")
        .first()
    )
    assert tuple(row) == ("r", 0, "buy", 9)


def test_late_events_for_closed_windows_are_dropped(spark, lake, out):
    counts = HourlyEventCounts(lake, "at", lateness=timedelta(hours=2))
    events_df = spark.sql(
        """SELECT delivery, timestamp_seconds(3600 * hour) AS at
           FROM VALUES (0, 100), (0, 103), (1, 100), (1, 101), (1, 103) AS sent (delivery, hour)"""
    )
    for stream in replay(events_df, F.col("delivery"), [1], f"{out}/replay"):
        counts.follow(stream, Progress(f"{out}/progress"))
    hourly_df = counts.read().selectExpr(
        "unix_seconds(hour_start) DIV 3600", "n_events"
    )
    assert dict(hourly_df.collect()) == {100: 1, 101: 1, 103: 2}


def test_rejects_adding_topic_to_existing_checkpoint(spark, pipeline, lake, out):
    pipeline[1]()
    with pytest.raises(ValueError, match="is the progress of the topics"):
        route_topics(
            spark.range(0),
            layout.SHOP_JSON_FORMAT,
            [*TOPICS, "test.public.new"],
            lake,
            Progress(f"{out}/progress"),
        )


def test_rejects_topics_with_same_target_table(spark, lake, out):
    with pytest.raises(ValueError, match="share a lake table"):
        route_topics(
            spark.range(0),
            layout.SHOP_JSON_FORMAT,
            ["a.public.t", "a.staging.t"],
            lake,
            Progress(out),
        )


def test_missing_or_incompatible_schema_fails_before_reading(spark, handmade):
    def build_registry_entry(version, field_type):
        schema = {
            "type": "record",
            "name": "Row",
            "fields": [{"name": "n", "type": field_type}],
        }
        return (
            "narrowed-value",
            version,
            json.dumps({"id": version, "schema": json.dumps(schema)}),
        )

    records_df = Job(spark, handmade.path).table("avro_log")
    registry = Registry(
        lambda: spark.createDataFrame(
            [build_registry_entry(1, "long"), build_registry_entry(2, "int")],
            ENTRY_SCHEMA,
        )
    )
    with pytest.raises(SchemaError, match="absent-value is not registered"):
        transcoding.decode_with_latest_schema(records_df, registry, "absent")
    with pytest.raises(SchemaError, match="cannot read version 1"):
        transcoding.upgrade_to_latest_schema(records_df, registry, ["narrowed"])


def test_kafka_layout_round_trip(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary(string(id)) AS value, 't' AS topic, 0 AS partition, 2 - id AS offset,
                  timestamp_seconds(id) AS timestamp, 0 AS timestampType FROM range(3)"""
    )
    records_df = connectors.from_kafka_layout(kafka_df)
    assert records_df.dtypes == create_empty_df(spark, RECORD_SCHEMA).dtypes
    (batch_df,) = connectors.split_into_ordered_batches(records_df, ["log_offset"])
    assert collect_rows(batch_df) == [
        {"topic": "t", "key": b"k", "value": value} for value in (b"2", b"1", b"0")
    ]


def test_kafka_batches_assign_each_key_to_one_task_and_preserve_order(
    spark, monkeypatch, request
):
    monkeypatch.setattr(connectors, "MESSAGES_PER_KEY_AND_WAVE", 400)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    key_expr = "binary(string(IF(id % 3 = 0, -1, id % 50))) AS msg_key"
    messages_df = spark.range(3000).selectExpr(
        "'t' AS topic", key_expr, "binary(string(id)) AS msg_value", "-id AS lsn"
    )
    sent_rows = []
    for batch_df in connectors.split_into_ordered_batches(messages_df, ["lsn"]):
        rows = collect_rows(batch_df.withColumn("task", F.spark_partition_id()))
        assert len(group_by(rows, "key")) == len(group_by(rows, "key", "task"))
        assert max(map(len, group_by(rows, "key").values())) <= 400
        sent_rows += rows
    assert len(sent_rows) == 3000 and len(group_by(sent_rows, "task")) > 1
    for key_rows in group_by(sent_rows, "key").values():
        assert key_rows == sorted(key_rows, key=lambda row: -int(row["value"]))

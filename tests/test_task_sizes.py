"""Tests that the amount of data each task decodes and caches stays bounded regardless of backlog size."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wakeline.operators.capture import Connector, encode_snapshots
from wakeline.operators.dead_letters import replay_letters
from wakeline.operators.formats import AvroFormat, JsonFormat
from wakeline.sources.lake import Lake
from wakeline.sources.registry import WritableRegistry
from wakeline.sources.topics import TopicLog
from wakeline.streaming.ingest import consume_topic
from wakeline.streaming.progress import Progress
from wakeline.streaming.replay import replay
from wakeline.workspace import SMALL_SPLIT_BYTES, SPLIT_SETTING, small_splits

TOPIC = "shop.public.notes"

# 4 KB of synthetic, incompressible text.
NOTE_EXPR = "array_join(transform(sequence(1, 32), part -> sha2(concat(id, '-', part), 512)), '')"


def _records(spark, n_records):
    envelope = f"('r' AS op, (0 AS lsn, 1 AS ts_ms) AS source, (id AS id, {NOTE_EXPR} AS note) AS after)"
    return spark.range(n_records, numPartitions=1).selectExpr(
        f"'{TOPIC}' AS topic",
        "0 AS partition_no",
        "id AS log_offset",
        "timestamp_seconds(id) AS msg_ts",
        "binary(string(id)) AS msg_key",
        f"binary(to_json({envelope})) AS msg_value",
    )


def _read_from_log(records, folder):
    log = TopicLog(records.sparkSession, folder)
    log.store(records)
    return log.stream([TOPIC])


def _read_from_replay(records, folder):
    return next(replay(records, F.col("log_offset"), [], folder))


@pytest.fixture
def session(spark):
    """Return a session that partitions input as if it had one core, so a small log simulates a large backlog."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.mark.parametrize("stream_of", [_read_from_log, _read_from_replay])
def test_backlog_is_decoded_in_small_tasks(session, lake, out, stream_of):
    def with_partition_id(messages_df):
        return messages_df.select(
            "message.after.id", F.spark_partition_id().alias("task")
        )

    stream = stream_of(_records(session, 20_000), f"{out}/source")
    table = lake.table("notes")
    wire_format = JsonFormat({TOPIC: "id bigint, note string"})
    consume_topic(
        stream,
        wire_format,
        TOPIC,
        with_partition_id,
        table,
        None,
        Progress(f"{out}/progress"),
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(20_000))
    assert table.version() == 1
    assert table.read().groupBy("task").count().agg(F.max("count")).first()[0] < 9_000


def test_dead_letters_are_replayed_in_small_tasks(session, out):
    lake = Lake(session, out)
    avro_format = AvroFormat(WritableRegistry(lake.table("_schemas")))
    notes_df = session.range(20_000, numPartitions=1).selectExpr(
        "id", f"{NOTE_EXPR} AS note"
    )
    messages_df = encode_snapshots(
        {"notes": notes_df},
        avro_format,
        Connector("shop", "db"),
        0,
        datetime(2025, 1, 1, tzinfo=UTC),
    )
    position_exprs = (
        "0 AS partition_no",
        "monotonically_increasing_id() AS log_offset",
        "timestamp_seconds(0) AS msg_ts",
    )
    lake.quarantine.append(
        messages_df.selectExpr(
            "topic", *position_exprs, "msg_key", "msg_value", "'unknown_schema' reason"
        )
    )
    replay_letters(lake.quarantine, avro_format, lake, label="1")
    replayed_df = lake.table("notes").read()
    assert sorted(
        row.id
        for row in replayed_df.where(f"note = {NOTE_EXPR}").select("id").collect()
    ) == list(range(20_000))
    assert lake.quarantine.read().isEmpty()
    rows_per_task_df = (
        replayed_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_task_df.agg(F.max("count")).first()[0] < 9_000
    assert session.conf.get(SPLIT_SETTING, None) is None


@pytest.mark.parametrize(
    ("own", "used"),
    [(None, SMALL_SPLIT_BYTES), ("1g", SMALL_SPLIT_BYTES), ("1m", 2**20)],
)
def test_failed_stream_restores_split_size(session, out, own, used):
    def fail(*_):
        raise ValueError(f"splits of {session.conf.get(SPLIT_SETTING)} bytes")

    if own:
        session.conf.set(SPLIT_SETTING, own)
    with pytest.raises(StreamingQueryException, match=f"splits of {used} bytes"):
        Progress(f"{out}/progress").run(
            _read_from_log(_records(session, 1), f"{out}/source"), fail
        )
    assert session.conf.get(SPLIT_SETTING, None) == own


def test_split_size_is_restored_only_after_last_context_exits(session):
    first_context = small_splits(session)
    second_context = small_splits(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SPLIT_SETTING) == str(SMALL_SPLIT_BYTES)
    assert session.conf.get(SPLIT_SETTING, None) is None

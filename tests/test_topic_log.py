"""Tests for topic logs: atomic writes without renames, contiguous offsets and end-to-end pipelines."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, group_by, collect_rows
from tests.support.costs import measure_job_metrics
from wakeline import files
from wakeline.operators.capture import Connector
from wakeline.sources.lake import BatchId
from wakeline.sources.manifest import Manifest
from wakeline.sources.topics import TopicLog
from wakeline.streaming.flow import LakeFlow, build_wire_format
from wakeline.streaming.progress import Progress


def _messages(df):
    return df.selectExpr(
        "'a topic' AS topic",
        "binary(string(id)) AS msg_key",
        "binary('value') AS msg_value",
    )


def _assert_contiguous_offsets(records_df):
    for partition in group_by(collect_rows(records_df), "partition_no").values():
        assert sorted(record["log_offset"] for record in partition) == list(
            range(len(partition))
        )


@pytest.fixture
def no_renames(monkeypatch):
    """Treat the local file system as an object store without rename support."""
    monkeypatch.setattr(files, "OBJECT_STORES", {"file"})
    monkeypatch.delattr(files.Files, "rename")


def test_readers_see_only_committed_writes_exactly_once(
    spark, lake, tmp_path, no_renames, monkeypatch
):
    path = str(tmp_path / "the log")
    sink = lake.table("seen")
    batch_ids = count()
    stream = TopicLog(spark, path).stream(["a topic"])
    for n_writes in (3, 9):
        with monkeypatch.context() as patch:
            patch.setattr(Manifest, "add", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                TopicLog(spark, path).publish(
                    _messages(spark.range(100)), batch=BatchId("s", 11)
                )
        for _ in range(n_writes):
            TopicLog(spark, path).publish(
                _messages(spark.range(5, numPartitions=1)),
                batch=BatchId("s", next(batch_ids)),
            )
        Progress(str(tmp_path / "progress")).run(stream, sink.append)
    assert (
        TopicLog(spark, path)
        .publish(_messages(spark.range(100)), batch=BatchId("s", 1))
        .count()
        == 5
    )
    assert sink.read().count() == 60
    assert_rows_equal(sink.read(), TopicLog(spark, path).records())
    _assert_contiguous_offsets(sink.read())


def test_publish_appends_to_existing_archive(spark, out):
    published_df = TopicLog(spark, f"{out}/first").publish(_messages(spark.range(9)))
    published_df.write.parquet(f"{out}/archive/write_id=old", partitionBy="topic")
    log = TopicLog(spark, f"{out}/archive")
    log.publish(_messages(spark.range(9)))
    assert log.records().count() == 18
    _assert_contiguous_offsets(log.records())


def test_unordered_messages_are_written_once(spark, out):
    assert (
        measure_job_metrics(
            spark, lambda: TopicLog(spark, out).publish(_messages(spark.range(10_000)))
        ).rows_written
        < 11_000
    )


def test_nondeterministic_input_gets_contiguous_offsets(spark, out):
    log = TopicLog(spark, out)
    random_df = spark.range(10_000).where(
        F.java_method(F.lit("java.lang.Math"), F.lit("random")).cast("double") < 0.5
    )
    assert log.publish(_messages(random_df)).count() == log.records().count() > 4000
    _assert_contiguous_offsets(log.records())


def test_pipelines_for_different_tables_share_topic_log(spark, lake, out, no_renames):
    connector = Connector("shop", "db")
    log = TopicLog(spark, f"{out}/topics")
    for name in ("trades", "orders"):
        tables = {
            name: spark.sql(
                "SELECT 1L AS id, 'buy' AS op, 9 AS lsn, 'w-17' AS write_id, 3 AS op_"
            )
        }
        pipeline = LakeFlow(
            tables,
            build_wire_format("avro", tables, connector, lake),
            connector,
            log,
            lake,
            Progress(out),
        )
        pipeline.send_snapshot()
        assert_rows_equal(pipeline.arrived()[name], tables[name])

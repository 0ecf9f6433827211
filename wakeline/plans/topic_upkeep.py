"""Jobs that clean, transcode and compact archived topic logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import conform_to_schema, create_empty_df
from wakeline.operators import decoding, log_audit, transcoding
from wakeline.operators.formats import JsonFormat
from wakeline.plans import layout
from wakeline.plans.consuming import POSITION_SCHEMA
from wakeline.plans.job import Job, union_with_source
from wakeline.sources.lake import BatchId
from wakeline.sources.topics import (
    RECORD_POSITION_COLUMNS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from wakeline.streaming.ingest import bridge_to_json
from wakeline.workspace import collect_metadata, frees_scratch, meanwhile

# Jobs that rewrite an entire log use a fixed batch ID so that retries are idempotent.
_REWRITE_BATCH_ID = BatchId("rewritten", 0)


@frees_scratch
def strip_wire_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record into its schema ID and raw Avro payload, for readers that don't support the wire format."""
    parsed = transcoding.parse_wire_frames(Job(spark, data_dir).table("avro_log"))
    return parsed.selectExpr(
        *RECORD_POSITION_COLUMNS,
        "framing",
        "schema_id",
        "length(payload) n_bytes",
        "hex(payload) payload_hex",
    )


STRIP_WIRE_HEADER_SQL = """
SELECT topic, partition_no, log_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN octet_length(msg_value) < 5 THEN 'too_short'
            WHEN hex(msg_value) NOT LIKE '00%' THEN 'bad_magic' ELSE 'framed' END AS framing,
       CASE framing WHEN 'framed' THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id,
       CASE framing WHEN 'framed' THEN octet_length(msg_value)::INT - 5 END AS n_bytes,
       CASE framing WHEN 'framed' THEN hex(msg_value)[11:] END AS payload_hex
FROM avro_log
"""


@frees_scratch
def avro_decode_latest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode the investment topic with its latest schema only, without misreading records that use other schemas."""
    job = Job(spark, data_dir)
    decoded = transcoding.decode_with_latest_schema(
        job.table("avro_log"), job.avro.registry, layout.INVESTMENT_TOPIC, strict
    )
    return conform_to_schema(
        decoded,
        f"{POSITION_SCHEMA}, status string, op string, {layout.TABLE_SCHEMAS['investment_data']}",
    )


@frees_scratch
def upgrade_records_to_newest_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-encode the main topics' old records with the latest schemas so that any reader can replay the full log."""
    job = Job(spark, data_dir, out_dir)
    records = job.table("avro_log")
    upgraded = transcoding.upgrade_to_latest_schema(
        records, job.avro.registry, layout.MAIN_TOPICS
    )
    undecodable = decoding.find_undecodable_records(
        records, job.avro, layout.MAIN_TOPICS
    )
    with meanwhile(spark, partial(job.lake.quarantine.replace, undecodable)):
        stored = job.topics.store(upgraded, _REWRITE_BATCH_ID)
    return stored.selectExpr(
        *RECORD_POSITION_COLUMNS,
        "old_schema_id",
        "new_schema_id",
        "hex(msg_value) AS value_hex",
    )


@frees_scratch
def avro_to_json_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the investment topic as schemaless JSON for consumers without a schema registry."""
    job = Job(spark, data_dir, out_dir)
    topic = layout.INVESTMENT_TOPIC
    records = job.archived_log("avro_log").stream([topic])
    bridge_to_json(
        records,
        job.avro.registry,
        topic,
        job.topics,
        job.lake.quarantine,
        job.progress("bridge"),
    )
    json_records = (
        job.topics.records()
        if job.topics.exists()
        else create_empty_df(spark, RECORD_SCHEMA)
    )
    json_exprs = "string(msg_key) AS key_json", "string(msg_value) AS value_json"
    return json_records.selectExpr("partition_no", "log_offset", *json_exprs)


@frees_scratch
def dead_letter_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dead-letter the undecodable records from both logs, unmodified and with a reason, for repair and replay."""
    job = Job(spark, data_dir, out_dir)
    avro_log = job.table("avro_log")
    json_log = job.table("json_log")
    registered_topics = job.avro.registry.topics()
    unregistered_records = avro_log.where(
        ~F.col("topic").isin(registered_topics) & F.col("msg_value").isNotNull()
    )
    avro_dead_letters = decoding.find_undecodable_records(
        avro_log, job.avro, registered_topics
    ).unionByName(
        unregistered_records.withColumn(
            "reason", job.avro.problem(None, F.col("msg_value"))
        )
    )
    # For topics without a declared schema, only the row ID can be validated.
    other_topics = (
        json_log.select("topic").where(F.col("topic") != layout.SURVEY_TOPIC).distinct()
    )
    json_format = JsonFormat(
        {row.topic: "id bigint" for row in collect_metadata(other_topics, "topics")}
        | layout.SHOP_ROW_SCHEMAS
    )
    json_dead_letters = decoding.find_undecodable_records(
        json_log, json_format, list(json_format.rows)
    ).unionByName(
        decoding.find_undecodable_records(
            json_log, layout.SURVEY_JSON_FORMAT, [layout.SURVEY_TOPIC]
        )
    )
    dead_letters = union_with_source(
        {"avro_log": avro_dead_letters, "json_log": json_dead_letters}, "log_name"
    )
    stored = job.lake.table("dead_letters").replace(dead_letters).read()
    return stored.selectExpr(
        "log_name", *RECORD_POSITION_COLUMNS, "length(msg_value) AS n_bytes", "reason"
    )


@frees_scratch
def drop_redelivered_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated log of the main topics, which are delivered at least once, preserving the raw bytes."""
    job = Job(spark, data_dir, out_dir)
    changes = job.topic_changes(layout.MAIN_TOPICS).select(
        *RECORD_COLUMNS, "row_id", "lsn", "op", "commit_ts"
    )
    deduplicated = job.topics.store(
        decoding.deduplicate_changes(changes), _REWRITE_BATCH_ID
    )
    return deduplicated.select(
        "topic",
        "row_id",
        "lsn",
        "op",
        "commit_ts",
        "partition_no",
        "log_offset",
        "n_copies",
    )


@frees_scratch
def topic_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the Avro log to the latest record per key, preserving offsets and raw bytes."""
    job = Job(spark, data_dir, out_dir)
    compacted = job.topics.store(
        log_audit.compact(job.table("avro_log")), _REWRITE_BATCH_ID
    )
    fingerprint_exprs = (
        "hex(msg_key) AS key_hex",
        "sha2(msg_value, 256) AS value_sha256",
    )
    return compacted.selectExpr(
        *RECORD_POSITION_COLUMNS, "msg_ts", *fingerprint_exprs, "n_replaced"
    )


TOPIC_COMPACTION_SQL = """
SELECT topic, partition_no, log_offset, msg_ts, hex(msg_key) AS key_hex, sha256(msg_value) AS value_sha256,
       count(*) OVER same_key - 1 AS n_replaced
FROM avro_log WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY log_offset = max(log_offset) OVER same_key AND msg_value IS NOT NULL
"""

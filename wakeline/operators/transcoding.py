"""Avro wire format operations: frame parsing, strict decoding, schema upgrades and JSON conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import frames
from wakeline.functions.avro_schema import (
    SchemaError,
    project_schema,
    find_compatibility_errors,
    spark_type,
)
from wakeline.functions.columns import union_all, with_column_no_pushdown
from wakeline.functions.json_text import to_json_text
from wakeline.operators.formats import AvroFormat
from wakeline.sources.registry import Registry, parse_entries
from wakeline.sources.topics import (
    RECORD_POSITION_COLUMNS,
    RECORD_COLUMNS,
    filter_topics,
)


def parse_wire_frames(records: DataFrame) -> DataFrame:
    """Return each record's position and ``framing``, plus ``schema_id`` and ``payload`` for framed values."""
    raw = F.col("msg_value")
    frame_fields = {
        "framing": frames.framing(raw),
        "schema_id": frames.schema_id(raw),
        "payload": frames.body(raw),
    }
    return records.withColumns(frame_fields).select(
        *RECORD_POSITION_COLUMNS, *frame_fields
    )


def decode_with_latest_schema(
    records: DataFrame, registry: Registry, topic: str, strict: bool = False
) -> DataFrame:
    """Decode values using only the topic's latest schema, returning ``status``, ``op`` and the after image.

    Records written with another schema are flagged, never decoded incorrectly. If ``strict`` is set,
    any record that cannot be decoded raises an error.
    """
    latest = registry.newest(f"{topic}-value")
    raw = F.col("msg_value")
    message = frames.from_frame(
        raw, {latest.id: latest.schema}, project_schema(latest.schema, ["op", "after"])
    )
    status = (
        F.when(frames.framing(raw) != "framed", "bad_frame")
        .when(frames.schema_id(raw) != latest.id, "other_schema")
        .when(F.col("message").isNull(), "bad_body")
        .otherwise("decoded")
    )
    non_tombstones = filter_topics(records, [topic]).where(raw.isNotNull())
    decoded = with_column_no_pushdown(non_tombstones, "message", message).withColumn(
        "status", status
    )
    if strict:
        error_message = F.format_string(
            "%s at %s, partition %d, offset %d", "status", *RECORD_POSITION_COLUMNS
        )
        decoded = decoded.where(
            F.when(F.col("status") == "decoded", True).otherwise(
                F.raise_error(error_message)
            )
        )
    return decoded.select(
        "partition_no", "log_offset", "status", "message.op", "message.after.*"
    )


def upgrade_to_latest_schema(
    records: DataFrame, registry: Registry, topics: Sequence[str]
) -> DataFrame:
    """Re-encode record values with the latest schema, and add the old and new schema ids.

    New fields take their defaults and numeric types are widened. Values already on the latest schema
    and tombstones pass through unchanged. Records that cannot be decoded are dropped.
    """
    return union_all(
        [
            _upgrade_topic(filter_topics(records, [topic]), registry, topic)
            for topic in topics
        ]
    )


def _upgrade_topic(records: DataFrame, registry: Registry, topic: str) -> DataFrame:
    latest = registry.newest(f"{topic}-value")
    versions = registry.versions(f"{topic}-value")
    raw = F.col("msg_value")
    for entry in versions:
        if errors := find_compatibility_errors(latest.schema, entry.schema):
            raise SchemaError(
                f"the newest schema of {topic} cannot read version {entry.version}: {errors}"
            )
    message = frames.from_frame(
        raw, {version.id: version.schema for version in versions}, latest.schema
    )
    decoded = with_column_no_pushdown(records, "message", message).withColumn(
        "old_schema_id", frames.schema_id(raw)
    )
    outdated_message = F.when(F.col("old_schema_id") != latest.id, F.col("message"))
    upgrade_exprs = {
        "new_schema_id": F.when(raw.isNotNull(), F.lit(latest.id).cast("bigint")),
        "msg_value": F.coalesce(
            frames.to_frame(outdated_message, latest.id, latest.schema), raw
        ),
    }
    return (
        decoded.where("message IS NOT NULL OR msg_value IS NULL")
        .withColumns(upgrade_exprs)
        .drop("message")
    )


def to_schemaless_json(records: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Convert a topic's keys and values to JSON, each with exactly the fields of its writer schema.

    An undecodable key becomes null. A record with an undecodable value keeps its original bytes and gets a ``reason``.
    """

    def convert_to_json(part: str) -> Column:
        subject = f"{topic}-{part}"
        raw = F.col(f"msg_{part}")
        registry.newest(subject)
        json_candidates = (
            to_json_text(
                frames.from_frame(raw, {entry.id: entry.schema}, entry.schema),
                spark_type(entry.schema),
            )
            for entry in registry.versions(subject)
        )
        return F.coalesce(*json_candidates).cast("binary").alias(f"msg_{part}")

    converted = with_column_no_pushdown(
        filter_topics(records, [topic]),
        "json",
        F.struct(convert_to_json("key"), convert_to_json("value")),
    )
    decode_failed = F.expr("msg_value IS NOT NULL AND json.msg_value IS NULL")
    output_exprs = {
        name: F.when(decode_failed, F.col(name)).otherwise(F.col("json")[name])
        for name in ("msg_key", "msg_value")
    }
    reason = F.when(
        decode_failed, AvroFormat(registry).problem(topic, F.col("msg_value"))
    )
    return converted.withColumns({"reason": reason, **output_exprs}).select(
        *RECORD_COLUMNS, "reason"
    )


def summarize_schema_usage(
    records: DataFrame, registry_entries: DataFrame
) -> DataFrame:
    """Return the record count and time range per topic and schema id, including unused registered versions."""
    usage = (
        records.withColumn("schema_id", frames.schema_id(F.col("msg_value")))
        .groupBy("topic", "schema_id")
        .agg(
            F.count("*").alias("n_records"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .where("schema_id IS NOT NULL")
    )
    is_latest = F.col("schema_version") == F.max("schema_version").over(
        Window.partitionBy("subject")
    )
    registered = (
        parse_entries(registry_entries)
        .where(F.col("subject").endswith("-value"))
        .select(
            F.regexp_replace("subject", r"-value\z", ""),
            "schema_id",
            "schema_version",
            is_latest,
        )
        .toDF("topic", "schema_id", "schema_version", "is_newest")
    )
    return registered.join(usage, ["topic", "schema_id"], "full").fillna(
        {"is_newest": False, "n_records": 0}
    )

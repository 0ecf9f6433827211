"""Replay dead-letter topic records after their missing schema has been registered."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import conform_to_schema
from wakeline.operators.decoding import Decoded, get_change_fields, decode, lake_rows
from wakeline.operators.formats import AvroFormat
from wakeline.operators.lake_upkeep import DAY_COLUMN, with_day_column
from wakeline.operators.skew import broadcast_if_small
from wakeline.sources.lake import Lake, LakeTable
from wakeline.sources.topics import RECORD_POSITION_COLUMNS, topic_to_table_name
from wakeline.workspace import cached, collect_metadata, run_concurrently, small_splits

# Holds the label of the replay that wrote a row to the lake; null for rows that were not replayed.
REPLAY_COLUMN = "_replay"


def _exclude_existing_offsets(table: LakeTable, df: DataFrame) -> DataFrame:
    """Drop rows whose partition and offset are already in the table. Only the relevant offset range is scanned."""
    if not table.exists():
        return df
    positions = df.select("partition_no", "log_offset")
    in_offset_range = F.col("log_offset").between(
        *positions.agg(F.min("log_offset"), F.max("log_offset")).first()
    )
    existing = (
        table.read()
        .where(in_offset_range)
        .join(broadcast_if_small(positions), positions.columns, "semi")
    )
    return df.join(existing, positions.columns, "anti")


def replay_letters(
    dead_letters: LakeTable, avro: AvroFormat, lake: Lake, label: str
) -> None:
    """Move dead letters that can now be decoded into their topics' lake tables, tagged with ``label``.

    Decodable deletes are discarded. Records that still fail keep their raw bytes and get an updated ``reason``.
    The lake is written first and skips existing offsets, so an interruption causes no data loss or duplicates,
    even if more schemas are registered before the retry. Dead letters added concurrently by a running stream
    are left for the next replay.
    """
    if not (folders := dead_letters.folders()):
        return
    pending = dead_letters.read(folders)
    pending_topics = {
        row.topic
        for row in collect_metadata(pending.select("topic").distinct(), "topics")
    }
    if not (topics := sorted(pending_topics.intersection(avro.registry.topics()))):
        return

    def append_to_lake(decoded: Decoded, topic: str) -> None:
        table = lake.table(topic_to_table_name(topic))
        new_rows = _exclude_existing_offsets(
            table, lake_rows(decoded.changes(topic, ["after"]))
        ).withColumn(REPLAY_COLUMN, F.lit(label))
        table.append(
            with_day_column(new_rows)
            if DAY_COLUMN in table.partition_columns()
            else new_rows
        )

    decoded = decode(
        pending, avro, topics, get_change_fields(avro, topics, ["after"])
    ).without_decoded_bytes()
    with small_splits(dead_letters.spark), cached(decoded.rows):
        topics_with_rows = {
            outcome.topic for outcome in decoded.outcomes().collect() if outcome.has_row
        }
        run_concurrently(
            lake.spark,
            (partial(append_to_lake, decoded, topic) for topic in topics_with_rows),
        )
        remaining = pending.where(~F.col("topic").isin(topics)).union(
            conform_to_schema(decoded.unreadable(), pending.schema)
        )
        if not pending.join(
            remaining, [*RECORD_POSITION_COLUMNS, "reason"], "anti"
        ).isEmpty():
            dead_letters.rewrite(folders, remaining).purge()

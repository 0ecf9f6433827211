"""Build and encode change events from snapshots, table versions and a database's change feed.

A *feed* has one row per change across all tables: ``lsn``, ``tx_id``, ``commit_ts``, ``source_schema``,
``source_table``, ``op``, ``row_id`` and one struct column per table type holding the after image without its id.
Delivery is at-least-once, so rows with the same ``lsn`` are duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.functions.columns import (
    flatten_struct,
    create_empty_df,
    quoted,
    union_all,
)
from wakeline.functions.forms import regexp_full_match
from wakeline.functions.utc import instant
from wakeline.operators.formats import Format, build_envelope_schema
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.workspace import collect_metadata

TABLE_KEY_COLUMNS = ("source_schema", "source_table")
ROW_KEY_COLUMNS = (*TABLE_KEY_COLUMNS, "row_id")

# Publishing in this order preserves per-key ordering and puts each tombstone after its delete.
PUBLISH_ORDER = ("lsn", "is_tombstone")

_MESSAGE_SCHEMA = (
    "topic string, lsn bigint, is_tombstone boolean, msg_key binary, msg_value binary"
)


@dataclass(frozen=True)
class Connector:
    """CDC connector configuration: which tables to capture and how to publish their changes.

    The include lists contain regular expressions that must fully match the schema name and the
    ``schema.table`` name. If ``tombstones`` is set, each delete is followed by a null-valued record
    so that log compaction can remove the key.
    """

    topic_prefix: str
    database: str
    schemas: Sequence[str] = (".*",)
    tables: Sequence[str] = (".*",)
    tombstones: bool = True
    kind: str = "postgresql"

    def topic(self, table: str, schema: str = "public") -> str:
        return f"{self.topic_prefix}.{schema}.{table}"

    def captures(self) -> Column:
        """Return a predicate for feed rows whose table matches both include lists."""

        def matches_any(name: Column, patterns: Sequence[str]) -> Column:
            return (
                regexp_full_match(
                    name, "|".join(f"(?:{pattern})" for pattern in patterns)
                )
                if patterns
                else F.lit(False)
            )

        return matches_any(F.col("source_schema"), self.schemas) & matches_any(
            F.concat_ws(".", *TABLE_KEY_COLUMNS), self.tables
        )


def with_log_position(changes: DataFrame, lsn: int, commit_ts: datetime) -> DataFrame:
    """Add a log position and commit timestamp to changes derived from tables, which have neither."""
    log_columns = {
        "lsn": F.lit(lsn).cast("bigint"),
        "tx_id": F.lit(None).cast("bigint"),
        "commit_ts": instant(commit_ts),
    }
    return changes.withColumns(log_columns)


def snapshot(table: DataFrame, key: str = SERIAL_ID_COLUMN, op: str = "r") -> DataFrame:
    """Return one change per row with a null before image: snapshot reads, or inserts with ``op="c"``."""
    return table.select(
        F.col(quoted(key)).alias("row_id"),
        F.lit(op).alias("op"),
        F.lit(None).cast(table.schema).alias("before"),
        F.struct("*").alias("after"),
    )


def build_delete_changes(table: DataFrame, key: str = SERIAL_ID_COLUMN) -> DataFrame:
    """Return one delete per row, with the row as its before image."""
    return snapshot(table, key, "d").selectExpr(
        "row_id", "op", "after AS before", "before AS after"
    )


def diff_tables(
    old: DataFrame, new: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. ``key`` must be a primary key of both."""
    row_id = F.col(quoted(key)).alias("row_id")
    row = F.struct(*map(quoted, old.columns))
    joined = old.select(row_id, row.alias("before")).join(
        new.select(row_id, row.alias("after")), "row_id", "full"
    )
    op = (
        F.when(F.col("before").isNull(), "c")
        .when(F.col("after").isNull(), "d")
        .otherwise("u")
    )
    return joined.where("NOT before <=> after").select(
        "row_id", op.alias("op"), "before", "after"
    )


def is_source_table(table: str, schema: str = "public") -> Column:
    return (F.col("source_schema") == schema) & (F.col("source_table") == table)


def get_table_changes(
    feed: DataFrame, table: str, image_column: str, schema: str = "public"
) -> DataFrame:
    """Return one table's changes from the feed, including duplicates. A delete's before image has only the id set."""
    is_delete = F.col("op") == "d"
    row_id = F.col("row_id").alias(SERIAL_ID_COLUMN)
    null_fields = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in feed.schema[image_column].dataType
    )
    before = F.when(is_delete, F.struct(row_id, *null_fields)).alias("before")
    after = F.when(
        ~is_delete, F.struct(row_id, *flatten_struct(feed, image_column))
    ).alias("after")
    return feed.where(is_source_table(table, schema)).select(
        "row_id", "op", "lsn", "tx_id", "commit_ts", before, after
    )


def encode_changes(
    changes: DataFrame,
    wire_format: Format,
    connector: Connector,
    table: str,
    schema: str = "public",
) -> DataFrame:
    """Encode one table's changes as messages: ``topic``, ``lsn``, ``is_tombstone``, ``msg_key`` and ``msg_value``."""
    topic = connector.topic(table, schema)
    commit_ms = F.unix_millis("commit_ts").alias("ts_ms")
    key = wire_format.key_column(topic)
    key_type = StructType(
        [StructField(key, changes.schema["row_id"].dataType, nullable=False)]
    )
    value_type = build_envelope_schema(changes.schema["after"].dataType)
    source = F.struct(
        F.lit(connector.kind).alias("connector"),
        F.lit(connector.topic_prefix).alias("name"),
        commit_ms,
        F.lit(connector.database).alias("db"),
        F.lit(schema).alias("schema"),
        F.lit(table).alias("table"),
        F.col("tx_id").alias("txId"),
        "lsn",
    )
    transaction = (
        F.lit(None).cast(value_type["transaction"].dataType).alias("transaction")
    )
    envelope = F.struct(
        "before", "after", source.alias("source"), "op", commit_ms, transaction
    )
    messages = changes.select(
        F.lit(topic).alias("topic"),
        "lsn",
        (F.lit(connector.tombstones) & (F.col("op") == "d")).alias("needs_tombstone"),
        wire_format.encode(
            topic, "key", F.struct(F.col("row_id").alias(key)), key_type
        ).alias("msg_key"),
        wire_format.encode(topic, "value", envelope, value_type).alias("msg_value"),
    )
    with_tombstones = messages.selectExpr(
        "*",
        "explode(IF(needs_tombstone, array(false, true), array(false))) AS is_tombstone",
    )
    return with_tombstones.selectExpr(
        "topic",
        "lsn",
        "is_tombstone",
        "msg_key",
        "IF(is_tombstone, NULL, msg_value) msg_value",
    )


def encode_snapshots(
    tables: Mapping[str, DataFrame],
    wire_format: Format,
    connector: Connector,
    lsn: int,
    snapshot_ts: datetime,
    op: str = "r",
    schema: str = "public",
) -> DataFrame:
    """Encode all rows of the given tables as snapshot messages at a single log position."""

    def encode_table(name: str, table: DataFrame) -> DataFrame:
        changes = snapshot(
            table, wire_format.key_column(connector.topic(name, schema)), op
        )
        return encode_changes(
            with_log_position(changes, lsn, snapshot_ts),
            wire_format,
            connector,
            name,
            schema,
        )

    return union_all(encode_table(name, table) for name, table in tables.items())


def encode_feed(
    feed: DataFrame,
    wire_format: Format,
    connector: Connector,
    image_columns: Mapping[str, str],
) -> DataFrame:
    """Deduplicate and encode the captured tables' changes. ``image_columns`` maps each table to its struct column."""
    captured = feed.where(connector.captures())
    messages = [create_empty_df(feed.sparkSession, _MESSAGE_SCHEMA)]
    for schema, table in sorted(
        collect_metadata(
            captured.select(*TABLE_KEY_COLUMNS).distinct(), "captured tables"
        )
    ):
        if table not in image_columns:
            raise ValueError(
                f"{schema}.{table} is captured, but no column of the feed is named for its rows"
            )
        changes = get_table_changes(
            captured, table, image_columns[table], schema
        ).dropDuplicates(["lsn"])
        messages.append(encode_changes(changes, wire_format, connector, table, schema))
    return union_all(messages)


def build_routing_report(feed: DataFrame, connector: Connector) -> DataFrame:
    """Report the capture status, topic, change count and published record count for each table in the feed."""
    counts = (
        feed.select(*TABLE_KEY_COLUMNS, "lsn", "op")
        .distinct()
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(F.col("op") == "d").alias("n_deletes"),
        )
    )
    is_captured = connector.captures()
    n_records = F.col("n_changes") + (F.col("n_deletes") if connector.tombstones else 0)
    return counts.select(
        *TABLE_KEY_COLUMNS,
        is_captured.alias("captured"),
        F.when(
            is_captured,
            F.concat_ws(".", F.lit(connector.topic_prefix), *TABLE_KEY_COLUMNS),
        ).alias("topic"),
        "n_changes",
        F.when(is_captured, n_records).otherwise(0).alias("n_records"),
    )

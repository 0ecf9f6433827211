"""Decode batch or streaming topic records into messages and change events.

A *change* is a row with ``row_id``, ``op``, ``lsn``, ``tx_id``, ``commit_ts`` and, optionally, the
``before`` and ``after`` row images. The capture operators produce the same schema from tables and feeds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import (
    deduplicate_names,
    flatten_struct,
    quoted,
    alias_with_original_name,
    with_column_no_pushdown,
)
from wakeline.functions.utc import from_epoch_millis
from wakeline.operators.formats import Format
from wakeline.sources.topics import RECORD_COLUMNS, filter_topics

# Lineage metadata that precedes the row image columns in a lake table.
LINEAGE_COLUMNS = ("partition_no", "log_offset", "msg_ts", "op", "lsn")


@dataclass(frozen=True)
class Decoded:
    """Decoded records with ``is_tombstone``, any decoding error in ``problem``, and one message column per topic.

    ``idle_topics`` are known to have no after images in these records.
    """

    rows: DataFrame
    wire_format: Format
    topics: Sequence[str]
    idle_topics: frozenset[str] = frozenset()

    def _column(self, topic: str) -> str:
        return f"_message_{self.topics.index(topic)}"

    def without_decoded_bytes(self) -> "Decoded":
        """Keep ``msg_value`` only for undecodable records, to avoid caching both the raw and decoded values."""
        return replace(
            self,
            rows=self.rows.withColumn(
                "msg_value", F.expr("IF(problem IS NULL, NULL, msg_value)")
            ),
        )

    def unreadable(self) -> DataFrame:
        """Return the full records whose non-null value failed to decode, with the ``reason``."""
        return self.rows.where("problem IS NOT NULL").select(
            *RECORD_COLUMNS, F.col("problem").alias("reason")
        )

    def outcomes(self) -> DataFrame:
        """Return distinct combinations of ``topic``, ``problem`` and ``has_row`` (whether there is an after image)."""
        columns = (self.rows.schema[self._column(topic)] for topic in self.topics)
        has_after_image = [
            F.isnotnull(f"{column.name}.after")
            for column in columns
            if "after" in column.dataType.names
        ]
        return self.rows.select(
            "topic",
            "problem",
            reduce(or_, has_after_image, F.lit(False)).alias("has_row"),
        ).distinct()

    def messages(self, topic: str) -> DataFrame:
        """Return a topic's decoded records and tombstones with their ``message``, which is null for tombstones."""
        records = filter_topics(self.rows, [topic]).where("problem IS NULL")
        return records.select(
            *RECORD_COLUMNS, F.col(self._column(topic)).alias("message")
        )

    def changes(
        self,
        topic: str | None = None,
        images: Sequence[str] = (),
        tombstones: bool = False,
    ) -> DataFrame:
        """Return the change records, including duplicates. Topics can be combined if ``images`` is empty.

        If ``tombstones`` is set, tombstones are included with nulls in the change columns.
        """

        def build_change_struct(topic_name: str) -> Column:
            message = self._column(topic_name)
            key = quoted(self.wire_format.key_column(topic_name))
            field_exprs = [
                f"IF({message}.op = 'd', {message}.before.{key}, {message}.after.{key}) AS row_id",
                f"{message}.source.lsn AS lsn",
                f"{message}.source.txId AS tx_id",
                f"{message}.source.ts_ms AS commit_ts",
                *(f"{message}.{field} AS {field}" for field in ("op", *images)),
            ]
            return F.expr(
                f"IF({message} IS NULL, NULL, struct({', '.join(field_exprs)}))"
            )

        topics = [topic] if topic else self.topics
        records = filter_topics(self.rows, topics).where("problem IS NULL")
        records = records if tombstones else records.where("NOT is_tombstone")
        records = records.withColumn(
            "_change", F.coalesce(*map(build_change_struct, topics))
        )
        flattened = records.select(*RECORD_COLUMNS, "is_tombstone", "_change.*")
        return flattened.withColumn("commit_ts", from_epoch_millis(F.col("commit_ts")))


def build_decoder(
    wire_format: Format, topics: Sequence[str], fields: Sequence[str] | None = None
) -> Callable[[DataFrame], Decoded]:
    """Build a function that decodes several topics' values in one pass and can be reused across micro-batches.

    ``fields`` lists the dotted paths to decode; by default, all fields are decoded.
    """
    topics, raw_value = list(topics), F.col("msg_value")
    messages, errors = [], []
    for index, topic in enumerate(topics):
        name = f"_message_{index}"
        value = F.when(F.col("topic") == topic, raw_value)
        messages.append(wire_format.decode(topic, value, fields).alias(name))
        errors.append(
            F.when(
                F.col(name).isNull() & value.isNotNull(),
                wire_format.problem(topic, raw_value),
            )
        )
    status_columns = {
        "is_tombstone": raw_value.isNull(),
        "problem": F.coalesce(*errors),
    }

    def decode_records(records: DataFrame) -> Decoded:
        rows = with_column_no_pushdown(
            filter_topics(records, topics), "_messages", F.struct(*messages)
        )
        return Decoded(
            rows.select(*RECORD_COLUMNS, "_messages.*").withColumns(status_columns),
            wire_format,
            topics,
        )

    return decode_records


def decode(
    records: DataFrame,
    wire_format: Format,
    topics: Sequence[str],
    fields: Sequence[str] | None = None,
) -> Decoded:
    return build_decoder(wire_format, topics, fields)(records)


def get_change_fields(
    wire_format: Format, topics: Sequence[str], images: Sequence[str] = ()
) -> list[str]:
    """Return the envelope field paths needed to build changes with the given images."""
    key_paths = {
        f"{image}.{wire_format.key_column(topic)}"
        for topic in topics
        for image in ("before", "after")
    }
    return [
        "op",
        "source.lsn",
        "source.txId",
        "source.ts_ms",
        *sorted(key_paths),
        *images,
    ]


def read_changes(
    records: DataFrame,
    wire_format: Format,
    topics: Sequence[str],
    images: Sequence[str] = (),
) -> DataFrame:
    """Read changes from the given topics, keeping duplicates and skipping tombstones and undecodable values."""
    return decode(
        records, wire_format, topics, get_change_fields(wire_format, topics, images)
    ).changes(images=images)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the earliest published record and counting occurrences in ``n_copies``.

    Partial aggregation combines duplicates before the shuffle.
    """
    dedup_keys = ["topic", "row_id", "lsn"]
    order_columns = ["msg_ts", "partition_no", "log_offset"]
    earliest_record = F.min_by(
        F.struct(*changes.drop(*dedup_keys).columns), F.struct(*order_columns)
    )
    deduplicated = changes.groupBy(*dedup_keys).agg(
        earliest_record.alias("_first"), F.count("*").alias("n_copies")
    )
    return deduplicated.select(*dedup_keys, "_first.*", "n_copies")


def map_lake_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map each source column name to its name in the lake table."""
    return dict(
        zip(
            columns,
            deduplicate_names([*LINEAGE_COLUMNS, *columns])[len(LINEAGE_COLUMNS) :],
            strict=True,
        )
    )


def lake_rows(changes: DataFrame) -> DataFrame:
    """Return the lineage columns followed by the flattened after image, for each change that has one.

    A column whose name collides with one of ``LINEAGE_COLUMNS`` is renamed with an extra underscore.
    """
    name_mapping = map_lake_column_names(changes.schema["after"].dataType.names)
    after_columns = (
        alias_with_original_name(F.col("after")[name], lake_name, name)
        for name, lake_name in name_mapping.items()
    )
    return changes.where("after IS NOT NULL").select(*LINEAGE_COLUMNS, *after_columns)


def select_after_images_with_nulls(messages: DataFrame) -> DataFrame:
    """Select only the after image columns. Deletes and tombstones produce all-null rows."""
    return messages.select("message.after.*")


def flat_envelopes(messages: DataFrame, key_id: Column) -> DataFrame:
    """Return the partition, offset, key and flattened envelope. Envelope columns are null for tombstones."""
    with_images = messages.select("*", "message.before", "message.after")
    return with_images.select(
        "partition_no",
        "log_offset",
        key_id.alias("key_id"),
        "message.op",
        "message.source.lsn",
        F.col("message.source.txId").alias("tx_id"),
        from_epoch_millis(F.col("message.source.ts_ms")).alias("commit_ts"),
        *flatten_struct(with_images, "before", "before_"),
        *flatten_struct(with_images, "after", "after_"),
    )


def flat_events(messages: DataFrame) -> DataFrame:
    """Return the partition, offset, string key and fields of each application event, skipping tombstones."""
    key_text = F.try_validate_utf8(F.col("msg_key").cast("string")).alias("key_text")
    return messages.where("message IS NOT NULL").select(
        "partition_no", "log_offset", key_text, "message.*"
    )


def find_undecodable_records(
    records: DataFrame, wire_format: Format, topics: Sequence[str]
) -> DataFrame:
    """Return the full non-tombstone records in the given topics that fail to decode, with the ``reason``."""
    return decode(records, wire_format, topics, fields=[]).unreadable()

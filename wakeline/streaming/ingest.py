"""Streaming ingestion: route change topics to lake tables, consume topics and republish them as JSON."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wakeline.operators.decoding import (
    Decoded,
    get_change_fields,
    build_decoder,
    lake_rows,
)
from wakeline.operators.formats import Format
from wakeline.operators.lake_upkeep import DAY_COLUMN, with_day_column
from wakeline.operators.transcoding import to_schemaless_json
from wakeline.sources.lake import BatchId, Lake, LakeTable
from wakeline.sources.registry import Registry
from wakeline.sources.topics import (
    RECORD_POSITION_COLUMNS,
    TopicLog,
    filter_topics,
    topic_to_table_name,
)
from wakeline.streaming.progress import Progress
from wakeline.workspace import cached, meanwhile, run_concurrently


class UnreadableRecord(ValueError):
    """Raised when a stream in strict mode cannot decode a record's value."""


class BatchDecoder:
    """Decodes each micro-batch once for all of its writes and quarantines unreadable records.

    Without a ``quarantine``, an unreadable record fails the stream before anything is written. An unknown
    schema id triggers a registry refresh first, as it may have been registered after the stream started.
    """

    def __init__(
        self,
        wire_format: Format,
        topics: Sequence[str],
        fields: Sequence[str] | None,
        quarantine: LakeTable | None,
    ):
        self._format = wire_format
        self._topics = topics
        self._fields = fields
        self._quarantine = quarantine
        self._decoders: dict[tuple, Callable[[DataFrame], Decoded]] = {}

    @classmethod
    def of_new_rows(
        cls, wire_format: Format, topics: Sequence[str], quarantine: LakeTable | None
    ) -> "BatchDecoder":
        """Create a decoder that reads change events with only their ``after`` image."""
        return cls(
            wire_format,
            topics,
            get_change_fields(wire_format, topics, ["after"]),
            quarantine,
        )

    @contextmanager
    def open(self, records: DataFrame, batch_id: BatchId) -> Iterator[Decoded]:
        wire_format = self._format.for_records(filter_topics(records, self._topics))
        while True:
            if (schemas := wire_format.known_schemas()) not in self._decoders:
                self._decoders = {
                    schemas: build_decoder(wire_format, self._topics, self._fields)
                }
            decoded = self._decoders[schemas](records).without_decoded_bytes()
            with cached(decoded.rows):
                unreadable_df, outcomes = (
                    decoded.unreadable(),
                    decoded.outcomes().collect(),
                )
                reject_reasons = {outcome.problem for outcome in outcomes} - {None}
                idle_topics = frozenset(self._topics) - {
                    outcome.topic for outcome in outcomes if outcome.has_row
                }
                if (
                    "unknown_schema" in reject_reasons
                    and wire_format.known_schemas(refresh=True) != schemas
                ):
                    continue
                if reject_reasons and self._quarantine is None:
                    raise UnreadableRecord(
                        str(
                            unreadable_df.select(*RECORD_POSITION_COLUMNS, "reason")
                            .first()
                            .asDict()
                        )
                    )
                with meanwhile(
                    records.sparkSession,
                    lambda: reject_reasons
                    and self._quarantine.append(unreadable_df, batch_id),
                ):
                    yield replace(decoded, idle_topics=idle_topics)
                return


def route_topics(
    records: DataFrame,
    wire_format: Format,
    topics: Sequence[str],
    lake: Lake,
    progress: Progress,
    strict: bool = False,
    partition_by_day: bool = False,
) -> None:
    """Append each change's ``after`` image to the lake table named after the last segment of its topic.

    Writes are append-only: updates and redelivered duplicates each add a row, while deletes and tombstones add
    none. Each table tracks its last committed batch, so restarting after a crash between table writes neither loses
    nor duplicates rows. No rows are shuffled. ``partition_by_day`` partitions new tables by publish date.
    """
    if len({topic_to_table_name(topic) for topic in topics}) < len(topics):
        raise ValueError(f"two of the topics {list(topics)} would share a lake table")
    decoder = BatchDecoder.of_new_rows(
        wire_format, topics, None if strict else lake.quarantine
    )

    def append_topic_changes(decoded: Decoded, topic: str, batch_id: BatchId) -> None:
        if topic not in decoded.idle_topics:
            df = lake_rows(decoded.changes(topic, ["after"]))
            table = lake.table(
                topic_to_table_name(topic), [DAY_COLUMN] if partition_by_day else []
            )
            table.append(with_day_column(df) if partition_by_day else df, batch_id)

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with decoder.open(batch_df, batch_id) as decoded:
            run_concurrently(
                lake.spark,
                (
                    partial(append_topic_changes, decoded, topic, batch_id)
                    for topic in topics
                ),
            )

    progress.for_topics(lake.spark, topics).run(records, route_batch)


def consume_topic(
    records: DataFrame,
    wire_format: Format,
    topic: str,
    transform: Callable[[DataFrame], DataFrame],
    table: LakeTable,
    quarantine: LakeTable | None,
    progress: Progress,
) -> None:
    """Apply ``transform`` to a topic's decoded messages and tombstones, appending to ``table`` exactly once."""
    decoder = BatchDecoder(wire_format, [topic], None, quarantine)

    def consume_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with decoder.open(batch_df, batch_id) as decoded:
            table.append(transform(decoded.messages(topic)), batch_id)

    progress.for_topics(records.sparkSession, [topic]).run(records, consume_batch)


def bridge_to_json(
    records: DataFrame,
    registry: Registry,
    topic: str,
    target: TopicLog,
    quarantine: LakeTable,
    progress: Progress,
) -> None:
    """Republish an Avro topic as schemaless JSON, preserving record positions and thus per-partition order."""

    def republish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        registry.refresh()
        with cached(to_schemaless_json(batch_df, registry, topic)) as converted_df:
            target.store(converted_df.where("reason IS NULL").drop("reason"), batch_id)
            quarantine.append(converted_df.where("reason IS NOT NULL"), batch_id)

    progress.for_topics(records.sparkSession, [topic]).run(records, republish_batch)

"""End-to-end pipeline from source tables through topics into the lake, for tables without a change feed."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wakeline.functions.columns import quoted
from wakeline.operators.capture import Connector, encode_snapshots
from wakeline.operators.decoding import map_lake_column_names
from wakeline.operators.formats import AvroFormat, Format, JsonFormat
from wakeline.sources.catalog import Namespace
from wakeline.sources.lake import BatchId, Lake
from wakeline.sources.registry import WritableRegistry
from wakeline.sources.topics import TopicLog
from wakeline.streaming.ingest import route_topics
from wakeline.streaming.progress import Progress

MESSAGE_FORMATS = ("avro", "json", "wrapped-json")


def build_wire_format(
    message_format: str,
    tables: Mapping[str, DataFrame],
    connector: Connector,
    lake: Lake,
) -> Format:
    """Build one of the ``MESSAGE_FORMATS`` for the given tables. Avro schemas are registered in the lake."""
    if message_format not in MESSAGE_FORMATS:
        raise ValueError(f"{message_format} is none of {MESSAGE_FORMATS}")
    if message_format == "avro":
        return AvroFormat(WritableRegistry(lake.table("_schemas")))
    row_schemas = {connector.topic(name): df.schema for name, df in tables.items()}
    return JsonFormat(row_schemas, wrapped=message_format == "wrapped-json")


@dataclass(frozen=True)
class LakeFlow:
    """Publishes rows of ``tables`` and then runs lake ingestion until it has caught up."""

    tables: Mapping[str, DataFrame]
    wire_format: Format
    connector: Connector
    log: TopicLog
    lake: Lake
    progress: Progress

    def send_snapshot(self) -> None:
        """Publish a full snapshot of the tables. Idempotent: a repeated call only completes unfinished work."""
        self._send(self.tables, "r", lsn=0)

    def insert(
        self, namespace: Namespace, table_name: str, df: DataFrame, lsn: int
    ) -> None:
        """Append rows to a source table and publish them as inserts. ``lsn`` must increase with each call."""
        self._send({table_name: namespace.append(table_name, df)}, "c", lsn)

    def arrived(self) -> dict[str, DataFrame]:
        """Return the rows ingested into the lake for each table, using the source table's columns."""

        def read_with_source_schema(name: str, source_df: DataFrame) -> DataFrame:
            column_mapping = map_lake_column_names(source_df.columns)
            lake_df = self.lake.table(name).read_as(
                source_df.toDF(*column_mapping.values()).schema
            )
            source_columns = (
                lake_df[quoted(column_mapping[field.name])].alias(
                    field.name, metadata=field.metadata
                )
                for field in source_df.schema
            )
            return lake_df.select(*source_columns)

        return {
            name: read_with_source_schema(name, df) for name, df in self.tables.items()
        }

    def _send(self, tables: Mapping[str, DataFrame], op: str, lsn: int) -> None:
        if not tables:
            return
        topics = sorted(self.connector.topic(name) for name in self.tables)
        # Derive the id from the topics: pipelines for other tables may share the log, prefix and checkpoint directory.
        pipeline_id = f"flow-{hashlib.sha256(repr(topics).encode()).hexdigest()[:16]}"
        messages = encode_snapshots(
            tables, self.wire_format, self.connector, lsn, datetime.now(UTC), op
        )
        self.log.publish(messages, batch=BatchId(pipeline_id, lsn))
        route_topics(
            self.log.stream(topics),
            self.wire_format,
            topics,
            self.lake,
            self.progress.of_group(pipeline_id),
        )

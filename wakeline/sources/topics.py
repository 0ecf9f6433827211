"""Topics stored as a folder of Parquet files, used to archive or emulate a message broker's log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.files import Files
from wakeline.functions.columns import as_schema, create_local_df
from wakeline.operators.ordering import (
    add_row_numbers_with_tiebreaker,
    add_row_numbers_from_counts,
)
from wakeline.sources.lake import BatchId
from wakeline.sources.manifest import Manifest
from wakeline.workspace import (
    SMALL_SPLIT_BYTES,
    collect_metadata,
    discard,
    allocate_unique_path,
    parallelism,
)

RECORD_SCHEMA = "topic string, partition_no int, log_offset bigint, msg_ts timestamp, msg_key binary, msg_value binary"
PARTITION_COLUMNS = ("topic", "partition_no")
RECORD_POSITION_COLUMNS = (*PARTITION_COLUMNS, "log_offset")
RECORD_COLUMNS = (*RECORD_POSITION_COLUMNS, "msg_ts", "msg_key", "msg_value")

# Micro-batch size scales with the cluster, but is capped so that a whole backlog is not processed at once.
BATCH_BYTES_PER_TASK = 128 * 2**20
BATCH_RECORDS_PER_TASK = 2_000_000

# Messages compress well and are slow to decode, so the default row group size would produce oversized tasks.
_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 20_000,
    "parquet.block.size": SMALL_SPLIT_BYTES,
}


def topic_to_table_name(topic: str) -> str:
    return topic.rpartition(".")[2]


def filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the records whose topic exactly matches one of ``topics``."""
    return records.where(F.col("topic").isin(*topics))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream, oldest file first."""
    if Files(spark, path).is_file(path):
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    batch_bytes = batch_bytes or BATCH_BYTES_PER_TASK * parallelism(spark)
    # Files copied in with an old modification time must not be skipped as expired.
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(path)
    )


class TopicLog:
    """A record log for any number of topics. It assigns offsets itself, so concurrent publishers are not supported.

    Each write goes to its own folder, which becomes visible to readers once it is committed to the manifest.
    """

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 4):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitions = num_partitions
        self._files, self._manifest = Files(spark, path), Manifest(spark, self.path)
        self._scanned: set[str] = set()
        self._ends: dict[tuple[str, int], int] = {}

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def records(self) -> DataFrame:
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .parquet(self.path)
            .select(*RECORD_COLUMNS)
        )

    def topics(self, prefix: str = "") -> list[str]:
        topics_df = (
            self.records()
            .select("topic")
            .where(F.col("topic").startswith(prefix))
            .distinct()
        )
        return sorted(row.topic for row in collect_metadata(topics_df, "topics"))

    def stream(
        self, topics: Sequence[str], batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the given topics, starting from the earliest records."""
        if not self.exists():
            self._manifest.create()
        # Partition columns derived from folder names must come last, even if no folders exist yet.
        topic_field, *other_fields = as_schema(f"{RECORD_SCHEMA}, write_id string")
        records = stream_parquet(
            self.spark, self.path, StructType([*other_fields, topic_field]), batch_bytes
        )
        return filter_topics(records, topics).select(*RECORD_COLUMNS)

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        batch: BatchId | None = None,
    ) -> DataFrame:
        """Append messages (``topic``, ``msg_key``, ``msg_value``) in order and return them with partition and offset.

        Equal keys go to the same partition, and offsets are contiguous within each partition. Extra columns are
        stored as well. If order does not matter, omit ``order_by`` to avoid a copy and a shuffle.
        """
        partition_hash = F.when(F.isnull("msg_key"), F.spark_partition_id()).otherwise(
            F.xxhash64("msg_key")
        )
        partitioned_df = messages.withColumns(
            {
                "partition_no": F.pmod(partition_hash, F.lit(self.partitions)).cast(
                    "int"
                ),
                "msg_ts": F.current_timestamp(),
            }
        )
        if folder := self._folder_of(batch):
            return self._read(
                folder, partitioned_df.withColumn("log_offset", F.expr("0L"))
            )
        if order_by:
            return self.store(
                self._continued(
                    add_row_numbers_with_tiebreaker(
                        partitioned_df, PARTITION_COLUMNS, order_by, "log_offset", 0
                    )
                ),
                batch,
            )
        folder, written_df = self._write(
            self._continued(
                add_row_numbers_from_counts(
                    partitioned_df, PARTITION_COLUMNS, "log_offset", 0
                )
            ),
            batch,
        )
        if self._continues_log(written_df):
            self._manifest.add(folder)
            return written_df
        # The input changed between the two passes, so reassign offsets from the stable copy just written.
        renumbered_df = add_row_numbers_with_tiebreaker(
            written_df.drop("log_offset"), PARTITION_COLUMNS, [], "log_offset", 0
        )
        committed_df = self.store(self._continued(renumbered_df), batch)
        discard(self.spark, folder)
        return committed_df

    def store(self, records: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append records with preassigned offsets, unless ``batch`` is already committed, and return them as stored."""
        if folder := self._folder_of(batch):
            return self._read(folder, records)
        folder, written_df = self._write(records, batch)
        self._manifest.add(folder)
        return written_df

    def _folder_of(self, batch: BatchId | None) -> str | None:
        names = (
            name
            for name in self._manifest.names()
            if batch and name.rpartition("-")[0] == _batch_folder_name(batch)
        )
        return next((f"{self.path}/{name}" for name in names), None)

    def _write(
        self, records: DataFrame, batch: BatchId | None
    ) -> tuple[str, DataFrame]:
        self._manifest.create()
        folder = allocate_unique_path(self.path, _batch_folder_name(batch))
        records.write.options(**_WRITE_OPTIONS).parquet(folder, partitionBy="topic")
        return folder, self._read(folder, records)

    def _read(self, folder: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(folder)

    def _continued(self, records: DataFrame) -> DataFrame:
        """Shift zero-based offsets so that they start at their partition's end offset."""
        if not (
            end_offsets := [
                (*partition, end) for partition, end in self._end_offsets().items()
            ]
        ):
            return records
        end_offsets_df = F.broadcast(
            create_local_df(
                self.spark, end_offsets, "topic string, partition_no int, _end bigint"
            )
        )
        joined_df = records.join(end_offsets_df, list(PARTITION_COLUMNS), "left")
        return joined_df.withColumn(
            "log_offset", F.expr("log_offset + coalesce(_end, 0)")
        ).drop("_end")

    def _continues_log(self, records: DataFrame) -> bool:
        """Return whether the offsets continue the log without gaps, assuming they are distinct and new."""
        start_offset = F.expr(
            "IF(count(log_offset) = count(*), max(log_offset) + 1 - count(*), NULL)"
        )
        start_offsets = collect_metadata(
            records.groupBy(*PARTITION_COLUMNS).agg(start_offset), "topic partitions"
        )
        end_offsets = self._end_offsets()
        return all(
            start == end_offsets.get((topic, partition_no), 0)
            for topic, partition_no, start in start_offsets
        )

    def _end_offsets(self) -> dict[tuple[str, int], int]:
        """Return the next offset of each partition, scanning only data written since the last call."""
        self._manifest.create()
        if unscanned := self._manifest.names() - self._scanned:
            reader = self.spark.read.schema(RECORD_SCHEMA).option("basePath", self.path)
            max_offsets_df = (
                reader.parquet(*(f"{self.path}/{name}" for name in unscanned))
                .groupBy(*PARTITION_COLUMNS)
                .max("log_offset")
            )
            for topic, partition_no, offset in collect_metadata(
                max_offsets_df, "topic partitions"
            ):
                self._ends[topic, partition_no] = max(
                    self._ends.get((topic, partition_no), 0), offset + 1
                )
            self._scanned |= unscanned
        return self._ends


def _batch_folder_name(batch: BatchId | None) -> str:
    return f"write_id={batch.stream}-{batch.number}" if batch else "write_id=once"

"""Shared job context: input tables and output locations."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import union_all
from wakeline.operators.capture import Connector, get_table_changes
from wakeline.operators.decoding import read_changes
from wakeline.operators.formats import AvroFormat, Format
from wakeline.plans import layout
from wakeline.sources.catalog import Namespace
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.lake import Lake
from wakeline.sources.registry import Registry
from wakeline.sources.topics import TopicLog, stream_parquet
from wakeline.streaming.flow import LakeFlow
from wakeline.streaming.progress import Progress
from wakeline.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    compute_batch_boundaries,
    replay,
)
from wakeline.workspace import allocate_unique_path, get_checkpoint_dir

LIVE = 0


class Job:
    """Reads from ``data_dir`` and writes to ``lake``, ``topics``, ``tables`` and ``progress`` under ``out_dir``.

    ``deliveries`` is the number of batches used to replay a table as a stream. If it is ``LIVE``, no data is
    copied: the table's directory is the streaming source, and each run processes the files added since the last run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        deliveries: int = DEFAULT_NUM_BATCHES,
    ):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._out_dir = out_dir
        self._deliveries = deliveries

    def input_path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(layout.TABLE_SCHEMAS[name])
            if name in layout.TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.input_path(name))

    def arriving(self, name: str) -> DataFrame:
        """Read an input table for ``replay``: a streaming DataFrame in ``LIVE`` mode, otherwise a batch one."""
        if self._deliveries == LIVE:
            return stream_parquet(
                self.spark, self.input_path(name), layout.TABLE_SCHEMAS[name]
            )
        return self.table(name)

    def main_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in layout.MAIN_TABLES}

    def main_feed(self) -> DataFrame:
        """Return the change feed filtered to the main tables."""
        public_changes_df = self.table("wal_changes").where("source_schema = 'public'")
        return public_changes_df.where(F.col("source_table").isin(*layout.MAIN_TABLES))

    def feed_changes(self, table_name: str) -> DataFrame:
        return get_table_changes(
            self.table("wal_changes"), table_name, layout.FEED_IMAGE_COLUMNS[table_name]
        )

    def topic_changes(self, topics: Sequence[str], *images: str) -> DataFrame:
        return read_changes(self.table("avro_log"), self.avro, topics, images)

    def archived_log(self, name: str) -> TopicLog:
        return TopicLog(self.spark, self.input_path(name))

    def csv(self, *paths: str, below: str = "") -> CsvFiles:
        """Select the files at ``paths`` or, if none are given, every ``.csv`` file under the ``below`` prefix."""
        path_col = F.col("file_path")
        path_filter = (
            path_col.isin(*paths)
            if paths
            else path_col.startswith(below) & path_col.endswith(".csv")
        )
        return CsvFiles(self.table("csv_files"), self.table("csv_records")).where(
            path_filter
        )

    @cached_property
    def avro(self) -> AvroFormat:
        return AvroFormat(
            Registry.from_parquet(self.spark, self.input_path("registry_entries"))
        )

    @cached_property
    def out_dir(self) -> str:
        return (
            str(self._out_dir).rstrip("/")
            if self._out_dir
            else allocate_unique_path(get_checkpoint_dir(self.spark), "job")
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, f"{self.out_dir}/lake")

    @cached_property
    def topics(self) -> TopicLog:
        return TopicLog(self.spark, f"{self.out_dir}/topics")

    @cached_property
    def namespace(self) -> Namespace:
        """A catalog schema named from a hash of ``out_dir``, so jobs don't overwrite each other's tables."""
        name = f"wakeline_{hashlib.sha256(self.out_dir.encode()).hexdigest()[:12]}"
        return Namespace(self.spark, name, f"{self.out_dir}/tables")

    def progress(self, group: str) -> Progress:
        return Progress(f"{self.out_dir}/progress").of_group(group)

    def flow(
        self, tables: Mapping[str, DataFrame], wire_format: Format, connector: Connector
    ) -> LakeFlow:
        return LakeFlow(
            tables,
            wire_format,
            connector,
            self.topics,
            self.lake,
            self.progress("lake"),
        )

    def replay(self, df: DataFrame, order_col: Column) -> Iterator[DataFrame]:
        """Replay ``df`` as a stream, adding one batch per iteration in ascending order of ``order_col``."""
        if df.isStreaming:
            return iter([df])
        return replay(
            df,
            order_col,
            compute_batch_boundaries(df, order_col, self._deliveries),
            f"{self.out_dir}/replay",
        )


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*")
        for name, df in dfs_by_source.items()
    )

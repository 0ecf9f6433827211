"""Run streaming queries with checkpointing."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import Files
from wakeline.sources.keyed import KeyedTable
from wakeline.sources.lake import BatchId, LakeTable
from wakeline.workspace import scratch_scope, small_splits


@dataclass(frozen=True)
class Progress:
    """A stream's checkpoint location and trigger. ``folder`` must be on storage shared by all executors.

    Without an ``interval``, a run processes the available data and returns. With one, such as
    ``"30 seconds"``, it triggers at that interval until stopped.
    """

    folder: str
    interval: str | None = None

    def of_group(self, group: str) -> "Progress":
        """Return the checkpoint for a consumer group. Each group receives every record independently."""
        return replace(self, folder=f"{self.folder}/{group}")

    def for_topics(self, spark: SparkSession, topics: Sequence[str]) -> "Progress":
        """Bind the checkpoint to a fixed list of topics, as a topic added later would silently miss its history."""
        files = Files(spark, self.folder)
        path = f"{self.folder}/topics"
        if not files.exists(path):
            files.write_text(path, json.dumps(sorted(topics)))
        elif (saved_topics := json.loads(files.read_text(path))) != sorted(topics):
            raise ValueError(
                f"{self.folder} is the progress of the topics {saved_topics}; give others a folder of their own"
            )
        return self

    def run(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, BatchId], None]
    ) -> None:
        """Call ``batch_handler`` for each micro-batch. After a crash, the batch is retried with the same rows and id."""
        spark = stream.sparkSession

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint directory, so include its query id in the batch id.
            stream_id = json.loads(
                Files(spark, self.folder).read_text(f"{self.folder}/metadata")
            )["id"]
            with scratch_scope(spark):
                batch_handler(batch_df, BatchId(stream_id, batch_number))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        # Each split is decoded and cached as one block, many times its compressed size. File sources have
        # no split size option: they read it from the session config on every batch.
        with small_splits(spark):
            query = writer.option("checkpointLocation", self.folder).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def run_stateful(self, stream: DataFrame, table: LakeTable | KeyedTable) -> None:
        """Run a streaming aggregation and append the groups updated by each micro-batch to ``table``."""

        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if table.has_batch(batch_id):
                # State is committed as the batch is evaluated, so force evaluation even if it was already written.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(batch_df, batch_id)

        self.run(stream, write_batch)

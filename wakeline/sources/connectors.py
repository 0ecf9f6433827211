"""Kafka and Delta Lake replacements for ``TopicLog`` and ``Lake``, for routing, consuming and publishing.

Both require their connector JARs on the classpath. Neither has been run against a real broker or
Delta installation: the tests only cover the conversion between record schemas.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.ordering import add_row_numbers_with_tiebreaker
from wakeline.sources.lake import BatchId
from wakeline.sources.topics import BATCH_RECORDS_PER_TASK
from wakeline.workspace import materialize, parallelism

MESSAGES_PER_KEY_AND_WAVE = 1_000_000


def from_kafka_layout(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS log_offset",
        "timestamp AS msg_ts",
        "key AS msg_key",
        "value AS msg_value",
    )


def split_into_ordered_batches(
    messages: DataFrame, order_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield batches for the Kafka sink. They must be written sequentially to preserve per-key ordering.

    Within a batch, one task handles all messages for a key. Hot keys are split across batches in bounded chunks.
    """
    sink_exprs = ("topic", "msg_key AS key", "msg_value AS value")
    if not order_by:
        yield messages.selectExpr(*sink_exprs)
        return
    numbered = add_row_numbers_with_tiebreaker(
        messages, ["topic", "msg_key"], order_by, "turn", start=0
    )
    staged = materialize(
        numbered.withColumn("wave", F.expr(f"turn DIV {MESSAGES_PER_KEY_AND_WAVE}")),
        "wave",
    )
    for batch_index in range(
        staged.agg(F.coalesce(F.max("wave") + 1, F.lit(0))).first()[0]
    ):
        batch_df = staged.where(F.col("wave") == batch_index).repartition(
            "topic", "msg_key"
        )
        yield batch_df.sortWithinPartitions("turn").selectExpr(*sink_exprs)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka source and sink.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            subscribe=",".join(topics), startingOffsets="earliest"
        )
        # Without minPartitions, a hot Kafka partition would be read by a single task.
        n_tasks = parallelism(self.spark)
        tuned_reader = reader.options(
            minPartitions=n_tasks, maxOffsetsPerTrigger=BATCH_RECORDS_PER_TASK * n_tasks
        )
        return from_kafka_layout(tuned_reader.options(**self._options()).load())

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        batch: BatchId | None = None,
    ) -> None:
        """Publish with at-least-once delivery: a replayed ``batch`` is sent again. The broker assigns offsets."""
        for batch_df in split_into_ordered_batches(messages, order_by):
            batch_df.write.format("kafka").options(**self._options()).save()


@dataclass(frozen=True)
class DeltaTable:
    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> "DeltaTable":
        idempotency_options = (
            {"txnAppId": batch.stream, "txnVersion": batch.number} if batch else {}
        )
        writer = (
            rows.write.format("delta")
            .mode("append")
            .options(mergeSchema=True, **idempotency_options)
        )
        writer.save(self.path, partitionBy=self.partition_by or None)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.format("delta").load(self.path)


@dataclass(frozen=True)
class DeltaLake:
    spark: SparkSession
    root: str

    def table(self, name: str, partition_by: Sequence[str] = ()) -> DeltaTable:
        return DeltaTable(self.spark, f"{self.root.rstrip('/')}/{name}", partition_by)

    @property
    def quarantine(self) -> DeltaTable:
        return self.table("_quarantine")

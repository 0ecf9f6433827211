"""Publish application events, such as sign-ups, as framed Avro with a plain text key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import quoted
from wakeline.operators.formats import AvroFormat
from wakeline.sources.lake import LakeTable
from wakeline.sources.topics import TopicLog
from wakeline.workspace import meanwhile


def produce_events(
    events: DataFrame,
    avro: AvroFormat,
    log: TopicLog,
    topic: str,
    quarantine: LakeTable,
    key: str = "id",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish events using the topic's latest schema and return their log positions.

    Events with a null in a non-nullable field are written to ``quarantine``, with the field name in
    ``failing_field``. Events with the same key are ordered by ``order_by``, if given.
    """
    value = avro.encode(
        topic, "value", F.struct(*map(quoted, events.columns)), events.schema
    )
    fields = avro.registry.newest(f"{topic}-value").schema.fields
    required_fields = [
        name
        for name, field in fields.items()
        if field.null_branch is None and name in events.columns
    ]
    failing_field = F.coalesce(
        *(F.when(F.col(quoted(name)).isNull(), name) for name in required_fields),
        F.expr("string(NULL)"),
    )
    messages = events.where(failing_field.isNull()).select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").cast("binary").alias("msg_key"),
        value.alias("msg_value"),
        *order_by,
    )
    rejected = events.withColumn("failing_field", failing_field).where(
        failing_field.isNotNull()
    )
    with meanwhile(events.sparkSession, partial(quarantine.append, rejected)):
        return log.publish(messages, order_by)

"""Deduplicate streaming events, regardless of how late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.lake import LakeTable
from wakeline.streaming.progress import Progress


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Emit one row per key: the lowest by ``order_by`` in the key's first batch. Use with ``run_stateful``.

    Without ``keys``, whole rows are compared. Unlike ``dropDuplicates``, an aggregate combines duplicates
    before the shuffle, so a hot key does not overload one task. The current timestamp is constant within
    a micro-batch, so a key is new as long as it has been seen with only one timestamp.
    """
    keys = list(keys or stream.columns)
    value_columns = stream.drop(*keys).columns
    first_row_agg = (
        [F.min_by(F.struct(*value_columns), order_by).alias("_first")]
        if value_columns
        else []
    )
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new"), *first_row_agg
    )
    return aggregated_df.where("_is_new").select(
        *(name if name in keys else f"_first.{name}" for name in stream.columns)
    )


def append_deduplicated(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: str,
    table: LakeTable,
    progress: Progress,
) -> None:
    """Append the first row for each key to ``table``. Deduplication state survives restarts."""
    progress.run_stateful(deduplicate_stream(stream, keys, order_by), table)

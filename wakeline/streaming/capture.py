"""Publish a streaming change feed and take incremental table snapshots without pausing it."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import conform_to_schema
from wakeline.operators import capture
from wakeline.operators.capture import PUBLISH_ORDER, Connector
from wakeline.operators.formats import Format
from wakeline.sources.lake import BatchId, Lake
from wakeline.sources.topics import TopicLog
from wakeline.streaming.progress import Progress


class IncrementalSnapshot:
    """A table snapshot published in id-range chunks, interleaved with the batches of its change feed.

    ``rows`` is the table as of log position ``lsn``, and the feed contains every later change.
    Each chunk excludes the rows that the feed has already changed, so a snapshot record never follows
    a newer change and even a consumer that orders by offset reaches the correct state.

    ``replica_ids`` contains the ``row_id`` of each row in a replica. Ids missing from the table are published as
    deletes, which repairs replicas that missed a delete.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: str,
        lsn: int,
        snapshot_ts: datetime,
        state_lake: Lake,
        num_chunks: int,
        replica_ids: DataFrame | None = None,
        schema: str = "public",
    ):
        self._rows = rows
        self._table = table
        self._schema = schema
        self._position = (lsn, snapshot_ts)
        state_dir = f"_resnapshots/{schema}.{table}/{lsn}"
        self._changed = state_lake.table(f"{state_dir}/changed_ids")
        self._pending = state_lake.table(f"{state_dir}/pending_chunks")
        self._chunks = num_chunks
        self._believed = replica_ids

    def note(self, feed: DataFrame, batch_id: BatchId) -> None:
        """Record the ids of the rows that a feed batch changes after the snapshot's ``lsn``."""
        newer_changes = feed.where(
            capture.is_source_table(self._table, self._schema)
            & (F.col("lsn") > self._position[0])
        )
        self._changed.append(newer_changes.select("row_id").distinct(), batch_id)

    def send_chunk(
        self, wire_format: Format, connector: Connector, log: TopicLog
    ) -> bool:
        """Publish the next pending chunk, if any, and return whether more remain. Progress survives restarts."""
        key_column = wire_format.key_column(connector.topic(self._table, self._schema))
        snapshot_df = capture.snapshot(self._rows, key_column)
        if not self._pending.exists():
            self._pending.replace(self._plan(snapshot_df))
        next_chunks = self._pending.read().orderBy("chunk_no").take(2)
        if not next_chunks:
            return False
        snapshot_id, chunk_no, lower_bound, upper_bound = next_chunks[0]
        if self._believed is not None:
            deleted_df = conform_to_schema(
                self._believed.join(snapshot_df, "row_id", "anti").toDF(key_column),
                self._rows.schema,
            )
            snapshot_df = snapshot_df.unionByName(
                capture.build_delete_changes(deleted_df, key_column)
            )
        snapshot_df = (
            snapshot_df
            if lower_bound is None
            else snapshot_df.where(F.col("row_id") > lower_bound)
        )
        snapshot_df = (
            snapshot_df
            if upper_bound is None
            else snapshot_df.where(F.col("row_id") <= upper_bound)
        )
        unchanged_df = snapshot_df.join(
            self._changed.read_as(snapshot_df.select("row_id").schema), "row_id", "anti"
        )
        changes = capture.with_log_position(unchanged_df, *self._position)
        messages = capture.encode_changes(
            changes, wire_format, connector, self._table, self._schema
        )
        log.publish(messages, batch=BatchId(snapshot_id, chunk_no))
        self._pending.replace(
            self._pending.read().where(F.col("chunk_no") > chunk_no)
        ).purge()
        return len(next_chunks) > 1

    def finish(self, wire_format: Format, connector: Connector, log: TopicLog) -> None:
        """Publish all remaining chunks. Call this once the feed is idle and its stream has stopped."""
        while self.send_chunk(wire_format, connector, log):
            pass

    def _plan(self, snapshot_df: DataFrame) -> DataFrame:
        """Compute id ranges with similar row counts, even for sparse ids. The first and last are open-ended."""
        quantiles = [i / self._chunks for i in range(1, self._chunks + 1)]
        bounds = snapshot_df.agg(
            F.slice(
                F.percentile_approx("row_id", quantiles), 1, self._chunks - 1
            ).alias("bounds")
        )
        return bounds.selectExpr(
            "*", f"explode(sequence(0, {self._chunks - 1})) AS chunk_no"
        ).selectExpr(
            "uuid() AS snapshot_id",
            "chunk_no",
            "get(bounds, chunk_no - 1) AS above",
            "get(bounds, chunk_no) AS up_to",
        )


def publish_feed(
    feed: DataFrame,
    wire_format: Format,
    connector: Connector,
    images: Mapping[str, str],
    log: TopicLog,
    progress: Progress,
    incremental_snapshot: IncrementalSnapshot | None = None,
) -> None:
    """Publish each micro-batch of a change feed, followed by one chunk of ``incremental_snapshot``, if given.

    Changes are not deduplicated across batches: one that is redelivered in a later batch is published again.
    """

    def publish_batch(rows: DataFrame, batch_id: BatchId) -> None:
        if incremental_snapshot:
            incremental_snapshot.note(rows, batch_id)
        log.publish(
            capture.encode_feed(rows, wire_format, connector, images),
            PUBLISH_ORDER,
            batch_id,
        )
        if incremental_snapshot:
            incremental_snapshot.send_chunk(wire_format, connector, log)

    progress.run(feed.where(connector.captures()), publish_batch)

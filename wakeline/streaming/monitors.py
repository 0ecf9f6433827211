"""Streaming monitors for a change data capture (CDC) pipeline.

Each monitor has ``follow``, which processes a stream in micro-batches, and ``read``, which returns the current
result. All except ``HourlyEventCounts`` are exact regardless of how late records arrive.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import union_all
from wakeline.functions.utc import (
    MILLISECOND,
    floor_divide,
    micros,
    period_number,
    utc_hour,
)
from wakeline.operators.capture import ROW_KEY_COLUMNS
from wakeline.operators.change_audit import PARTITION_ROW_KEY, stale_changes
from wakeline.operators.decoding import get_change_fields, decode
from wakeline.operators.formats import Format
from wakeline.operators.tombstones import PARTITION_MESSAGE_KEY, match_tombstones
from wakeline.operators.transactions import OP_COUNT_COLUMNS
from wakeline.sources.keyed import ClusteredTable, KeyedTable
from wakeline.sources.lake import BatchId, Lake
from wakeline.sources.topics import RECORD_POSITION_COLUMNS
from wakeline.streaming.dedup import deduplicate_stream
from wakeline.streaming.progress import Progress
from wakeline.workspace import materialize


class HourlyChangeCounts:
    """Counts deduplicated snapshot reads, inserts, updates and deletes per topic and UTC commit hour."""

    _COUNTS = {"n_snapshot": "r", **OP_COUNT_COLUMNS}

    def __init__(self, lake: Lake):
        sum_aggs = {name: F.sum(name) for name in self._COUNTS}
        self._hours = KeyedTable(
            lake.table("hourly_changes"), ["topic", "hour_start"], **sum_aggs
        )

    def follow(self, changes: DataFrame, progress: Progress) -> None:
        hourly_df = changes.select(
            "topic", "row_id", "lsn", "op", utc_hour("commit_ts").alias("hour_start")
        )
        op_indicators = {
            name: (F.col("op") == op).cast("int") for name, op in self._COUNTS.items()
        }
        progress.run_stateful(
            deduplicate_stream(hourly_df).withColumns(op_indicators), self._hours
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class HourlyEventCounts:
    """Counts events per UTC hour, bounding state with a watermark that trails event time by ``lateness``."""

    def __init__(self, lake: Lake, time_column: str, lateness: timedelta):
        self._time, self._lateness = time_column, lateness
        # An hour's count only increases, so the maximum is the latest value.
        self._hours = KeyedTable(
            lake.table("hourly_events"), ["hour_start"], n_events=F.max("n_events")
        )

    def follow(self, events: DataFrame, progress: Progress) -> None:
        watermarked_df = events.withWatermark(
            self._time, f"{micros(self._lateness)} microseconds"
        )
        counts = watermarked_df.groupBy(F.window(self._time, "1 hour")).count()
        progress.run_stateful(
            counts.selectExpr("window.start AS hour_start", "count AS n_events"),
            self._hours,
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class _ActivityTracker:
    """Tracks each key's first and last event time in every period of length ``gap``.

    Inactivity longer than ``gap`` cannot fit within one period, so these bounds are enough to detect it. Each key
    has only one row per period regardless of volume, and a late record only widens its period's time range.
    """

    def __init__(
        self, lake: Lake, name: str, keys: Sequence[str], gap: timedelta, **extra_aggs
    ):
        self._keys, self._gap = keys, micros(gap)
        time_range_aggs = {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts")}
        self._periods = KeyedTable(
            lake.table(name), [*keys, "period"], **time_range_aggs, **extra_aggs
        )

    def _at(self, df: DataFrame, time_column: str) -> DataFrame:
        period = period_number(time_column, self._gap)
        return df.withColumns(
            {
                "period": period,
                "first_ts": F.col(time_column),
                "last_ts": F.col(time_column),
            }
        )

    def _with_pauses(self) -> DataFrame:
        """Return active periods with the prior event time (``previous_ts``) and the ``pause`` since, in microseconds."""
        previous_ts = F.lag("last_ts").over(
            Window.partitionBy(*self._keys).orderBy("period")
        )
        periods = self._periods.read().withColumn("previous_ts", previous_ts)
        return periods.withColumn(
            "pause", F.unix_micros("first_ts") - F.unix_micros("previous_ts")
        )


class CaptureStalls(_ActivityTracker):
    """Detects intervals longer than ``gap`` in which a topic received no records."""

    def __init__(self, lake: Lake, gap: timedelta = timedelta(hours=1)):
        super().__init__(lake, "topic_activity", ["topic"], gap)

    def follow(self, records: DataFrame, progress: Progress) -> None:
        progress.run(
            self._at(records.select("topic", "msg_ts"), "msg_ts"), self._periods.append
        )

    def read(self) -> DataFrame:
        stalls = self._with_pauses().where(F.col("pause") > self._gap)
        stalls = stalls.withColumn(
            "silent_ms", floor_divide(F.col("pause"), MILLISECOND)
        )
        return stalls.selectExpr(
            "topic",
            "previous_ts AS silent_from",
            "first_ts AS silent_until",
            "silent_ms",
        )


class EditSessions(_ActivityTracker):
    """Sessionizes each row's changes, splitting on inactivity longer than ``gap``. Late changes can merge sessions."""

    def __init__(self, lake: Lake, gap: timedelta = timedelta(minutes=30)):
        super().__init__(
            lake,
            "row_activity",
            ROW_KEY_COLUMNS,
            gap,
            n_changes=F.sum("n_changes"),
            last=F.max("last"),
        )

    def follow(self, feed: DataFrame, progress: Progress) -> None:
        changes = self._at(
            deduplicate_stream(feed.select(*ROW_KEY_COLUMNS, "lsn", "op", "commit_ts")),
            "commit_ts",
        )
        activity_df = changes.withColumns(
            {"n_changes": F.lit(1), "last": F.struct("lsn", "op")}
        )
        progress.run_stateful(activity_df, self._periods)

    def read(self) -> DataFrame:
        session_no = F.count_if(F.col("pause") > self._gap).over(
            Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("period")
        )
        sessions = (
            self._with_pauses()
            .withColumn("session_no", session_no)
            .groupBy(*ROW_KEY_COLUMNS, "session_no")
        )
        return sessions.agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n_changes").alias("n_changes"),
            F.max("last").op.alias("last_op"),
        ).drop("session_no")


class StaleChanges:
    """Detects changes that arrive after a newer change to the same row. Partitions must be read in offset order."""

    def __init__(self, lake: Lake):
        self._stale = lake.table("stale_changes")
        self._highest = ClusteredTable(
            lake.table("highest_lsn"), PARTITION_ROW_KEY, lsn=F.max("lsn")
        )

    def follow(self, changes: DataFrame, progress: Progress) -> None:
        progress.run(
            changes.select(*RECORD_POSITION_COLUMNS, "row_id", "op", "lsn"), self._check
        )

    def read(self) -> DataFrame:
        return self._stale.read()

    def _check(self, changes: DataFrame, batch_id: BatchId) -> None:
        changes = materialize(changes)
        high_water_marks = (
            [materialize(self._highest.lookup(changes))]
            if self._highest.table.exists()
            else []
        )
        # Write the stale changes first: they depend on the LSN high-water marks from before this batch.
        self._stale.append(
            stale_changes(union_all([changes, *high_water_marks])), batch_id
        )
        self._highest.append(changes, batch_id)


class TombstoneMatches:
    """Matches each delete to the offset of the tombstone that follows it ``within`` a time limit, or null."""

    def __init__(
        self,
        lake: Lake,
        wire_format: Format,
        topics: Sequence[str],
        within: timedelta = timedelta(minutes=10),
    ):
        self._format = wire_format
        self._topics = topics
        self._within = within
        marker_aggs = {
            name: F.max(name) for name in ("msg_ts", "row_id", "is_tombstone")
        }
        self._markers = ClusteredTable(
            lake.table("deletes_and_tombstones"),
            ["period", "msg_key", *RECORD_POSITION_COLUMNS],
            **marker_aggs,
        )
        match_aggs = {
            "row_id": F.max("row_id"),
            "tombstone_offset": F.min("tombstone_offset"),
        }
        self._matches = KeyedTable(
            lake.table("tombstone_matches"), RECORD_POSITION_COLUMNS, **match_aggs
        )

    def follow(self, records: DataFrame, progress: Progress) -> None:
        raw_value = F.col("msg_value")
        candidates = records.where(
            raw_value.isNull() | self._format.may_have_op(raw_value, "d")
        )
        decoded = decode(
            candidates,
            self._format,
            self._topics,
            get_change_fields(self._format, self._topics),
        )
        markers = decoded.changes(tombstones=True).where("is_tombstone OR op = 'd'")
        progress.run(
            markers.select(
                *RECORD_POSITION_COLUMNS, "msg_key", "msg_ts", "row_id", "is_tombstone"
            ),
            self._match,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, markers: DataFrame, batch_id: BatchId) -> None:
        """Match deletes and tombstones in either arrival order. A pair shares a key and is at most one period apart."""
        markers = materialize(
            markers.withColumn(
                "period", period_number("msg_ts", max(micros(self._within), 1))
            )
        )
        self._markers.append(markers.where("msg_key IS NOT NULL"), batch_id)
        periods = F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1)).alias(
            "period"
        )
        nearby_markers = self._markers.lookup(
            markers.select(periods, *PARTITION_MESSAGE_KEY)
        )
        candidates = materialize(
            nearby_markers.unionByName(markers.where("msg_key IS NULL"))
        )
        self._matches.append(match_tombstones(candidates, self._within), batch_id)

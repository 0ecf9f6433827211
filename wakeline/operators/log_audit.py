"""Topic log health checks and maintenance based on offsets, keys and timestamps, without decoding messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.utc import HOUR, instant, period_number
from wakeline.operators.ordering import previous, with_running_aggregates
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.sources.topics import PARTITION_COLUMNS

_HOURS_PER_BLOCK = 10_000


def compact(records: DataFrame) -> DataFrame:
    """Apply log compaction: return the latest record per key and partition, with ``n_replaced``.

    Drops keys whose latest record is a tombstone, and records with a null key.
    """
    latest = F.max_by(
        F.struct("log_offset", "msg_ts", "msg_value"), "log_offset"
    ).alias("last")
    latest_per_key = (
        records.where("msg_key IS NOT NULL")
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(latest, F.count("*").alias("n"))
    )
    return latest_per_key.where("last.msg_value IS NOT NULL").selectExpr(
        *PARTITION_COLUMNS,
        "last.log_offset",
        "last.msg_ts",
        "msg_key",
        "last.msg_value",
        "n - 1 AS n_replaced",
    )


def find_offset_gaps(
    records: DataFrame, partition_columns: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Return the ranges of missing offsets, with the timestamps of the records before and after each gap."""
    offsets = records.select(*partition_columns, "log_offset", "msg_ts")
    with_previous = with_running_aggregates(
        offsets,
        partition_columns,
        ["log_offset"],
        last=previous(F.struct("log_offset", "msg_ts")),
    )
    return with_previous.where("log_offset > last.log_offset + 1").selectExpr(
        *partition_columns,
        "last.log_offset + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - last.log_offset - 1 AS n_missing",
        "last.msg_ts AS ts_before",
        "msg_ts AS ts_after",
    )


def compute_consumer_backlog(records: DataFrame, stopped_at: datetime) -> DataFrame:
    """Return the resume offset and lag per partition for a consumer that stopped at ``stopped_at``.

    Timestamps are not necessarily in offset order, so some pending records may predate ``stopped_at``.
    """
    resume_offset = F.min(
        F.when(F.col("msg_ts") >= instant(stopped_at), F.col("log_offset"))
    ).alias("resume_offset")
    joined = join_broadcast_or_salted(
        records,
        records.groupBy(*PARTITION_COLUMNS).agg(resume_offset),
        PARTITION_COLUMNS,
        ["log_offset"],
    )
    is_pending = F.col("log_offset") >= F.col("resume_offset")
    end_offset = F.max("log_offset") + 1
    record_bytes = F.expr(
        "bigint(coalesce(length(msg_key), 0)) + coalesce(length(msg_value), 0)"
    )
    return joined.groupBy(*PARTITION_COLUMNS).agg(
        F.coalesce(F.max("resume_offset"), end_offset).alias("resume_offset"),
        end_offset.alias("end_offset"),
        F.count_if(is_pending).alias("n_pending"),
        F.sum(F.when(is_pending, record_bytes).otherwise(0)).alias("pending_bytes"),
        F.min(F.when(is_pending, F.col("msg_ts"))).alias("oldest_pending_ts"),
    )


def detect_hourly_spikes(
    records: DataFrame, factor: float = 3, min_records: int = 10
) -> DataFrame:
    """Count records per topic and UTC hour, including empty hours, and flag spikes against the hour-of-day median."""
    counts = records.groupBy(
        "topic", period_number("msg_ts", HOUR).alias("busy_hour")
    ).count()
    next_active_hour = F.lead("busy_hour").over(
        Window.partitionBy("topic").orderBy("busy_hour")
    )
    # Fill gaps in blocks, so an outlier timestamp centuries away does not create one huge array.
    hourly_counts = (
        counts.withColumn("until", F.coalesce(next_active_hour - 1, "busy_hour"))
        .selectExpr(
            "*", f"explode(sequence(busy_hour, until, {_HOURS_PER_BLOCK})) AS block"
        )
        .selectExpr(
            "*",
            f"explode(sequence(block, least(until, block + {_HOURS_PER_BLOCK - 1}))) AS hour",
        )
        .selectExpr("topic", "hour", "IF(hour = busy_hour, count, 0) AS n_records")
    )
    with_baseline = hourly_counts.withColumn(
        "baseline",
        F.median("n_records").over(Window.partitionBy("topic", F.pmod("hour", 24))),
    )
    is_spike = (F.col("n_records") >= min_records) & (
        F.col("n_records") > factor * F.col("baseline")
    )
    hour_start = F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start")
    return with_baseline.select(
        "topic", hour_start, "n_records", "baseline", is_spike.alias("is_spike")
    )

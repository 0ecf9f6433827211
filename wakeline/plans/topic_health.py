"""Jobs that measure topic health: offset gaps, backlogs, traffic, lag, hot keys and schema usage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import log_audit, sketches, transcoding
from wakeline.plans import layout
from wakeline.plans.job import Job, union_with_source
from wakeline.sources.topics import PARTITION_COLUMNS
from wakeline.workspace import frees_scratch

CONSUMER_STOPPED_AT = datetime(2025, 1, 20, tzinfo=UTC)


@frees_scratch
def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the archived Avro and JSON logs."""
    job = Job(spark, data_dir)
    records = union_with_source(
        {name: job.table(name) for name in ("avro_log", "json_log")}, "log_name"
    )
    return log_audit.find_offset_gaps(records, ["log_name", *PARTITION_COLUMNS])


OFFSET_GAPS_SQL = """
SELECT log_name, topic, partition_no, lag(log_offset) OVER in_order + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS n_missing,
       lag(msg_ts) OVER in_order AS ts_before, msg_ts AS ts_after
FROM (SELECT 'avro_log' AS log_name, * FROM avro_log UNION ALL SELECT 'json_log', * FROM json_log)
WINDOW in_order AS (PARTITION BY log_name, topic, partition_no ORDER BY log_offset)
QUALIFY n_missing > 0
"""


@frees_scratch
def consumer_backlog(
    spark: SparkSession, data_dir: str, stopped_at: datetime = CONSUMER_STOPPED_AT
) -> DataFrame:
    """Compute the backlog in each partition of the Avro log for a consumer that stopped at ``stopped_at``."""
    return log_audit.compute_consumer_backlog(
        Job(spark, data_dir).table("avro_log"), stopped_at
    )


CONSUMER_BACKLOG_SQL = f"""
SELECT topic, partition_no, resume_offset, end_offset, count(*) FILTER (pending) AS n_pending,
       sum(if(pending, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0), 0))::BIGINT
           AS pending_bytes,
       min(msg_ts) FILTER (pending) AS oldest_pending_ts
FROM (SELECT *, max(log_offset) OVER same_partition + 1 AS end_offset,
             coalesce(min(log_offset) FILTER (msg_ts >= TIMESTAMPTZ '{CONSUMER_STOPPED_AT}') OVER same_partition,
                      end_offset) AS resume_offset,
             log_offset >= resume_offset AS pending
      FROM avro_log WINDOW same_partition AS (PARTITION BY topic, partition_no))
GROUP BY topic, partition_no, resume_offset, end_offset
"""


@frees_scratch
def change_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a topic's traffic far exceeds its baseline, such as after a reload or replay."""
    return log_audit.detect_hourly_spikes(Job(spark, data_dir).table("avro_log"))


CHANGE_VOLUME_SPIKES_SQL = """
WITH counts AS (
    SELECT topic, date_trunc('hour', msg_ts AT TIME ZONE 'UTC') AS hour, count(*) AS n FROM avro_log GROUP BY ALL
), hours AS (
    SELECT topic, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts GROUP BY topic
)
SELECT topic, hour AT TIME ZONE 'UTC' AS hour_start, coalesce(n, 0) AS n_records,
       median(coalesce(n, 0)) OVER (PARTITION BY topic, hour(hour)) AS baseline,
       n_records >= 10 AND n_records > 3 * baseline AS is_spike
FROM hours LEFT JOIN counts USING (topic, hour)
"""


@frees_scratch
def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema versions each topic uses and when, for review before retiring or changing a schema."""
    job = Job(spark, data_dir)
    return transcoding.summarize_schema_usage(
        job.table("avro_log"), job.table("registry_entries")
    )


SCHEMA_VERSION_USAGE_SQL = """
WITH used AS (
    SELECT topic, ('0x' || hex(msg_value)[3:10])::BIGINT AS schema_id, count(*) AS n_records,
           min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
    FROM avro_log WHERE hex(msg_value) LIKE '00________%' GROUP BY ALL
), registered AS (
    SELECT subject[:-7] AS topic, (entry_json ->> 'id')::BIGINT AS schema_id, schema_version,
           schema_version = max(schema_version) OVER (PARTITION BY subject) AS is_newest
    FROM registry_entries WHERE subject LIKE '%-value'
)
SELECT topic, schema_id, schema_version, coalesce(is_newest, false) AS is_newest, coalesce(n_records, 0) AS n_records,
       first_ts, last_ts
FROM used FULL JOIN registered USING (topic, schema_id)
"""


@frees_scratch
def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of commit-to-publish latency on the main topics."""
    return sketches.compute_capture_lag(
        Job(spark, data_dir).topic_changes(layout.MAIN_TOPICS)
    )


@frees_scratch
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of a topic's records and would skew a partition or merge."""
    return sketches.find_frequent_keys(Job(spark, data_dir).table("avro_log"))

"""Streaming jobs that update their results incrementally.

Each job replays its stored input in ``deliveries`` batches. The stream stops after every batch and resumes from
its checkpoint, as a scheduled job would. With ``deliveries=LIVE``, it streams from the input directory instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.capture import get_table_changes
from wakeline.operators.decoding import read_changes
from wakeline.plans import layout
from wakeline.plans.job import Job
from wakeline.plans.merging import MERGE_CHANGES_INTO_TABLE_SQL
from wakeline.sources.topics import filter_topics
from wakeline.streaming import monitors, views
from wakeline.streaming.dedup import append_deduplicated
from wakeline.streaming.replay import DEFAULT_NUM_BATCHES
from wakeline.workspace import frees_scratch

SIGNUP_WATERMARK_DELAY = timedelta(hours=2)


@frees_scratch
def stream_upsert_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a replica of the investment table in the lake by upserting from its CDC topic."""
    job = Job(spark, data_dir, out_dir, deliveries)
    replica = views.TableReplica(job.lake, job.avro, layout.INVESTMENT_TOPIC)
    for records in job.replay(
        filter_topics(job.arriving("avro_log"), [replica.topic]), F.col("log_offset")
    ):
        replica.follow(records, job.progress("mirror"))
    return replica.read_as(
        f"{layout.TABLE_SCHEMAS['investment_data']}, last_lsn bigint"
    )


@frees_scratch
def stream_portfolio_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain portfolio totals per investment type, retracting old values on updates and deletes."""
    job = Job(spark, data_dir, out_dir, deliveries)
    totals = views.GroupTotals(job.lake, "investment_type", "portfolio_value")
    totals.start_from(job.table("investment_data"))
    feed = get_table_changes(
        job.arriving("wal_changes"),
        "investment_data",
        layout.FEED_IMAGE_COLUMNS["investment_data"],
    )
    for changes in job.replay(feed.select("row_id", "lsn", "after"), F.col("lsn")):
        totals.follow(changes, job.progress("totals"))
    return totals.read().withColumnRenamed("n_rows", "n_investors")


STREAM_PORTFOLIO_TOTALS_SQL = f"""
SELECT investment_type, count(*) AS n_investors, count(portfolio_value) AS n_valued,
       coalesce(sum(portfolio_value), 0)::DECIMAL(38, 0) AS total_value
FROM ({MERGE_CHANGES_INTO_TABLE_SQL}) GROUP BY investment_type
"""


@frees_scratch
def stream_order_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a view of current orders joined to their customers and products, exposing orphaned orders."""
    job = Job(spark, data_dir, out_dir, deliveries)
    topics = layout.ORDERS_TOPIC, layout.CUSTOMERS_TOPIC, layout.PRODUCTS_TOPIC
    view = views.OrderView(job.lake, layout.SHOP_JSON_FORMAT, *topics)
    for records in job.replay(
        filter_topics(job.arriving("json_log"), topics), F.unix_micros("msg_ts")
    ):
        view.follow(records, job.progress("order_view"))
    return view.read()


@frees_scratch
def stream_dedup_signups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Deduplicate sign-up events by ``user_id`` to handle producer retries."""
    job = Job(spark, data_dir, out_dir, deliveries)
    table = job.lake.table("signups")
    for events in job.replay(
        job.arriving("user_signups"), F.unix_micros("received_ts")
    ):
        append_deduplicated(
            events, ["user_id"], "received_ts", table, job.progress("signups")
        )
    return table.read()


STREAM_DEDUP_SIGNUPS_SQL = (
    "SELECT DISTINCT ON (user_id) * FROM user_signups ORDER BY received_ts"
)


@frees_scratch
def stream_signups_with_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count sign-ups per hour, using a two-hour watermark to bound state and drop late events."""
    job = Job(spark, data_dir, out_dir, deliveries)
    counts = monitors.HourlyEventCounts(job.lake, "signup_ts", SIGNUP_WATERMARK_DELAY)
    signup_times = job.arriving("user_signups").select("signup_ts", "received_ts")
    for events in job.replay(signup_times, F.unix_micros("received_ts")):
        counts.follow(events, job.progress("hourly_signups"))
    return counts.read().withColumnRenamed("n_events", "n_signups")


@frees_scratch
def stream_hourly_change_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count snapshot reads, inserts, updates and deletes per main topic and commit hour."""
    job = Job(spark, data_dir, out_dir, deliveries)
    counts = monitors.HourlyChangeCounts(job.lake)
    for records in job.replay(
        filter_topics(job.arriving("avro_log"), layout.MAIN_TOPICS),
        F.unix_micros("msg_ts"),
    ):
        counts.follow(
            read_changes(records, job.avro, layout.MAIN_TOPICS),
            job.progress("hourly_changes"),
        )
    return counts.read()


@frees_scratch
def stream_stale_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Detect out-of-order changes that would overwrite a newer row version if applied in offset order."""
    job = Job(spark, data_dir, out_dir, deliveries)
    stale_changes = monitors.StaleChanges(job.lake)
    for records in job.replay(
        filter_topics(job.arriving("avro_log"), layout.MAIN_TOPICS), F.col("log_offset")
    ):
        stale_changes.follow(
            read_changes(records, job.avro, layout.MAIN_TOPICS),
            job.progress("stale_changes"),
        )
    return stale_changes.read()


@frees_scratch
def stream_delete_tombstone_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Match each delete on the shop topics to its tombstone to find deletes that compaction will never remove."""
    job = Job(spark, data_dir, out_dir, deliveries)
    matches = monitors.TombstoneMatches(
        job.lake, layout.SHOP_JSON_FORMAT, layout.SHOP_TOPICS
    )
    for records in job.replay(
        filter_topics(job.arriving("json_log"), layout.SHOP_TOPICS),
        F.unix_micros("msg_ts"),
    ):
        matches.follow(records, job.progress("tombstones"))
    return matches.read()


@frees_scratch
def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Sessionize each row's changes, closing a session after more than 30 minutes of inactivity."""
    job = Job(spark, data_dir, out_dir, deliveries)
    sessions = monitors.EditSessions(job.lake)
    for changes in job.replay(
        job.arriving("wal_changes").drop(*layout.FEED_IMAGE_COLUMNS.values()),
        F.col("lsn"),
    ):
        sessions.follow(changes, job.progress("edit_sessions"))
    return sessions.read()


STREAM_EDIT_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(commit_ts) - lag(epoch_us(commit_ts))
              OVER (PARTITION BY source_schema, source_table, row_id ORDER BY commit_ts) > 1800000000 AS starts
    FROM wal_changes
), numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY source_schema, source_table, row_id ORDER BY commit_ts) AS session_no
    FROM paused
)
SELECT source_schema, source_table, row_id, min(commit_ts) AS session_start, max(commit_ts) AS session_end,
       count(DISTINCT lsn) AS n_changes, arg_max(op, lsn) AS last_op
FROM numbered GROUP BY source_schema, source_table, row_id, session_no
"""


@frees_scratch
def stream_capture_stalls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Detect gaps of over an hour between a topic's records, such as during a connector outage."""
    job = Job(spark, data_dir, out_dir, deliveries)
    stalls = monitors.CaptureStalls(job.lake)
    for records in job.replay(
        job.arriving("avro_log").select("topic", "log_offset", "msg_ts"),
        F.col("log_offset"),
    ):
        stalls.follow(records, job.progress("stalls"))
    return stalls.read()


STREAM_CAPTURE_STALLS_SQL = """
SELECT topic, lag(msg_ts) OVER (PARTITION BY topic ORDER BY msg_ts) AS silent_from, msg_ts AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM avro_log QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
"""

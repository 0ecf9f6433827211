"""Approximate aggregations using mergeable sketches. Only the sketches are shuffled, so hot keys cause no skew."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.utc import utc_day
from wakeline.operators.capture import TABLE_KEY_COLUMNS

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_row_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the changed row ids per table and day."""
    by_day = feed.groupBy(*TABLE_KEY_COLUMNS, utc_day("commit_ts").alias("commit_day"))
    return by_day.agg(F.hll_sketch_agg("row_id", DISTINCT_PRECISION).alias("sketch"))


def estimate_changed_rows_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed rows per table."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("commit_day")
    )
    return sketches.select(
        *TABLE_KEY_COLUMNS,
        "commit_day",
        F.hll_sketch_estimate("sketch").alias("approx_rows"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_rows_to_date"),
    )


def estimate_changed_rows_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct rows changed in an inclusive date range, without rescanning the feed."""
    in_range = sketches.where(F.col("commit_day").between(first_day, last_day))
    return in_range.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_rows")
    )


def compute_capture_lag(changes: DataFrame) -> DataFrame:
    """Compute commit-to-publish lag percentiles in milliseconds per topic and day, excluding snapshot reads."""
    lag_ms = F.unix_millis("msg_ts") - F.unix_millis("commit_ts")
    by_day = changes.where("op != 'r'").groupBy(
        "topic", utc_day("commit_ts").alias("commit_day")
    )
    lag_stats = by_day.agg(
        F.count("*").alias("n_changes"),
        F.percentile_approx(lag_ms, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("lags"),
        F.max(lag_ms).alias("max_ms"),
    )
    return lag_stats.selectExpr(
        "topic",
        "commit_day",
        "n_changes",
        "lags[0] AS p50_ms",
        "lags[1] AS p95_ms",
        "lags[2] AS p99_ms",
        "max_ms",
    )


def find_frequent_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least ``min_share`` of its topic's keyed records, and none with under half that share."""
    # Tracking this many items limits the frequency error to min_share / 8.
    max_items_tracked = int(32 / min_share)
    top_k = F.expr(
        f"approx_top_k(hex(msg_key), {int(2 / min_share) + 1}, {max_items_tracked})"
    )
    keyed_records = records.where("msg_key IS NOT NULL")
    topic_stats = keyed_records.groupBy("topic").agg(
        top_k.alias("top"), F.count("*").alias("n_keyed")
    )
    key_counts = topic_stats.select(
        "topic", F.inline("top").alias("key_hex", "approx_records"), "n_keyed"
    )
    return key_counts.where(
        F.col("approx_records") >= 0.75 * min_share * F.col("n_keyed")
    )

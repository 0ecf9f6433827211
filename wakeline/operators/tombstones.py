"""Matching of delete events to their tombstones without a per-key Cartesian product."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.utc import micros
from wakeline.operators.ordering import following, lowest_after, with_running_aggregates
from wakeline.operators.skew import join_salted
from wakeline.sources.topics import RECORD_POSITION_COLUMNS
from wakeline.workspace import materialize

PARTITION_MESSAGE_KEY = ("topic", "partition_no", "msg_key")

_RESULT_COLUMNS = (*RECORD_POSITION_COLUMNS, "row_id", "tombstone_offset")


def match_tombstones(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match each delete to the next tombstone by offset with the same key, sent 0 to ``max_delay`` after it.

    ``events`` is a materialized table of deletes and tombstones with the record position, ``msg_key``,
    ``msg_ts``, ``row_id`` and ``is_tombstone``. When timestamps are monotonic, only the key's next
    tombstone needs to be checked.
    """
    ts_micros = F.unix_micros("msg_ts")
    max_delay_micros = micros(max_delay)
    is_keyed_tombstone = F.expr("is_tombstone AND msg_key IS NOT NULL")
    with_lookahead = with_running_aggregates(
        events,
        PARTITION_MESSAGE_KEY,
        ["log_offset"],
        next=following(
            F.when(is_keyed_tombstone, F.struct("log_offset", ts_micros.alias("time")))
        ),
        earliest=lowest_after(F.when(is_keyed_tombstone, ts_micros)),
    )
    next_in_range = F.col("next.time").between(ts_micros, ts_micros + max_delay_micros)
    is_unresolved = F.coalesce(
        ~next_in_range & (F.col("earliest") <= ts_micros + max_delay_micros),
        F.lit(False),
    )
    flagged = with_lookahead.withColumns(
        {
            "tombstone_offset": F.when(next_in_range, F.col("next.log_offset")),
            "in_doubt": is_unresolved,
        }
    )
    deletes = materialize(flagged.where("NOT is_tombstone").drop("next", "earliest"))
    resolved = deletes.where("NOT in_doubt").select(*_RESULT_COLUMNS)
    unresolved = deletes.where("in_doubt")
    if unresolved.isEmpty():
        return resolved
    unresolved_keys = unresolved.select(*PARTITION_MESSAGE_KEY).distinct()
    tombstones = join_salted(
        events.where(is_keyed_tombstone),
        unresolved_keys,
        PARTITION_MESSAGE_KEY,
        ["log_offset"],
        "semi",
    )
    return resolved.unionByName(
        _match_by_time_buckets(
            unresolved.select(*events.columns), tombstones, max_delay_micros
        )
    )


def _match_by_time_buckets(
    deletes: DataFrame, tombstones: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Match exactly despite out-of-order timestamps, using O(log(max_delay_micros)) rows per record.

    Time is divided into buckets of 1, 2, 4, ... microseconds (dyadic intervals). A delete's time range is
    covered by the first and last fully contained buckets of each size, so every tombstone in those buckets
    is in range. Each bucket's candidate is its next tombstone by offset, and the lowest offset is the match.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(max_delay_micros.bit_length()))).alias(
        "level"
    )
    bucket_ranges = deletes.select("*", level).withColumns(
        {
            "first": F.expr("shiftright(unix_micros(msg_ts) - 1, level) + 1"),
            "last": F.expr(
                f"shiftright(unix_micros(msg_ts) + {max_delay_micros + 1}, level) - 1"
            ),
        }
    )
    bucketed_deletes = bucket_ranges.where("first <= last").withColumn(
        "cell", F.expr("explode(array_distinct(array(first, last)))")
    )
    bucketed_tombstones = tombstones.select("*", level).withColumn(
        "cell", F.expr("shiftright(unix_micros(msg_ts), level)")
    )
    candidates = with_running_aggregates(
        materialize(
            bucketed_deletes.drop("first", "last").unionByName(bucketed_tombstones)
        ),
        [*PARTITION_MESSAGE_KEY, "level", "cell"],
        ["log_offset"],
        candidate=following(F.expr("IF(is_tombstone, log_offset, NULL)")),
    )
    min_offset = F.min("candidate").alias("tombstone_offset")
    return (
        candidates.where("NOT is_tombstone")
        .groupBy(*RECORD_POSITION_COLUMNS, "row_id")
        .agg(min_offset)
    )

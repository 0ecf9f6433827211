"""Skew-resistant running aggregates and consecutive row numbering.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices by the sort order. Each slice is aggregated independently, and a second window over one
summary row per slice supplies the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.skew import (
    find_hot_keys,
    join_broadcast_or_salted,
    key_hash_sql,
)
from wakeline.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, or following it if ``backwards`` is set."""

    value: Column
    fold: str
    backwards: bool = False

    def scan(
        self, value: Column, partition_cols: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.backwards else F.asc, order_by)
        )
        agg_expr = (
            F.last(value, ignorenulls=True)
            if self.fold == "last"
            else F.call_function(self.fold, value)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, sort_key: Column) -> Column:
        if self.fold != "last":
            return F.call_function(self.fold, self.value)
        return (F.min_by if self.backwards else F.max_by)(
            self.value, F.when(self.value.isNotNull(), sort_key)
        )

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        if self.fold == "sum":
            return F.coalesce(within_slice, F.lit(0)) + F.coalesce(
                across_slices, F.lit(0)
            )
        return {"last": F.coalesce, "min": F.least, "max": F.greatest}[self.fold](
            within_slice, across_slices
        )


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(value, "last")


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return RunningAggregate(value, "last", backwards=True)


def highest_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, "max")


def lowest_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, "min")


def lowest_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, "min", backwards=True)


def total_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding rows, which is 0 for the first row."""
    return RunningAggregate(value.cast("bigint"), "sum")


def total_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value.cast("bigint"), "sum", backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by``, which must be unique within a key.

    The key and sort columns are scanned several times, so ``rows`` should be materialized.
    """
    sort_key = F.struct(
        *(F.col(name).alias(f"by_{i}") for i, name in enumerate(order_by))
    )
    hot_keys = find_hot_keys(rows, keys, sort_key)
    is_hot = hot_keys.holds(keys) if hot_keys else F.lit(False)
    # The hash comes first because sorting is fastest on a numeric prefix. The struct makes the join null-safe.
    key_exprs = {
        "_hash": F.expr(key_hash_sql(keys)),
        "_key": F.struct(*keys, is_hot.alias("_is_hot")),
    }
    slice_no = (
        F.when(is_hot, hot_keys.slice_of(sort_key)).otherwise(0)
        if hot_keys
        else F.lit(0)
    )
    sliced = rows.withColumns({**key_exprs, "_slice": slice_no})
    partition_cols = [*key_exprs, "_slice"]
    windowed = sliced.withColumns(
        {
            name: agg.scan(agg.value, partition_cols, order_by)
            for name, agg in columns.items()
        }
    )
    carryover = dict.fromkeys(columns, F.lit(None))
    if hot_keys:
        summary_exprs = (
            agg.summary(sort_key).alias(name) for name, agg in columns.items()
        )
        summaries = sliced.where(is_hot).groupBy(*partition_cols).agg(*summary_exprs)
        carryover_exprs = (
            agg.scan(F.col(name), list(key_exprs), ["_slice"]).alias(name)
            for name, agg in columns.items()
        )
        windowed = windowed.join(
            summaries.select(
                *partition_cols, F.struct(*carryover_exprs).alias("_carried")
            ),
            partition_cols,
            "left",
        )
        carryover = {name: F.col("_carried")[name] for name in columns}
    combined = windowed.withColumns(
        {
            name: agg.combine(F.col(name), carryover[name])
            for name, agg in columns.items()
        }
    )
    return combined.drop(*partition_cols, "_carried")


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per key to a materialized DataFrame. ``order_by`` must be unique within a key."""
    counted = with_running_aggregates(
        rows, keys, order_by, _earlier=total_before(F.lit(1))
    )
    return counted.withColumn(output_col, F.col("_earlier") + start).drop("_earlier")


def _add_row_numbers_by_run(
    indexed: DataFrame, keys: Sequence[str], run_col: str, output_col: str, start: int
) -> DataFrame:
    run_key = [*keys, run_col]
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy(run_col))
    run_offsets = materialize(
        indexed.groupBy(*run_key)
        .agg(
            F.count("*").alias("_size"),
            F.min("_place").alias("_first"),
            F.max("_place").alias("_last"),
        )
        .select(
            *run_key,
            "_first",
            "_last",
            (running_count - F.col("_last") + (start - 1)).alias("_shift"),
        )
    )
    row_number = F.expr("IF(_place BETWEEN _first AND _last, _place + _shift, NULL)")
    numbered = join_broadcast_or_salted(
        indexed, run_offsets, run_key, ["_place"], "left"
    ).withColumn(output_col, row_number)
    return numbered.drop(run_col, "_place", "_first", "_last", "_shift")


def add_row_numbers_without_shuffle(
    rows: DataFrame, keys: Sequence[str], run_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows per key in their existing order, without shuffling them.

    Rows with the same key and ``run_col`` must be contiguous within one partition. Runs are numbered in
    ascending order: a row's number is its position in its run plus the sizes of the preceding runs.
    """
    return _add_row_numbers_by_run(
        materialize(rows.withColumn("_place", F.monotonically_increasing_id())),
        keys,
        run_col,
        output_col,
        start,
    )


def add_row_numbers_from_counts(
    rows: DataFrame, keys: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows per key without shuffling or materializing them, using counts from a key-only scan.

    Both scans must partition the rows identically, as they do for a materialized table. Otherwise some
    row numbers are null or skipped, though never duplicated, so the caller must validate the written output.
    """
    position_exprs = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return _add_row_numbers_by_run(
        rows.sortWithinPartitions(*keys).withColumns(position_exprs),
        keys,
        "_task",
        output_col,
        start,
    )


def add_row_numbers_with_tiebreaker(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Like ``add_row_numbers``, but for any DataFrame and sort order. Tied rows get consecutive numbers.

    Rows are first materialized with a tiebreaker, so even large groups of identical rows can be split
    and numbering is stable across task retries. If ``order_by`` is empty, the rows are not shuffled.
    """
    if not order_by:
        clustered = rows.sortWithinPartitions(*keys) if keys else rows
        return add_row_numbers_without_shuffle(
            clustered.withColumn("_task", F.spark_partition_id()),
            keys,
            "_task",
            output_col,
            start,
        )
    materialized = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()))
    return add_row_numbers(
        materialized, keys, [*order_by, "_tie"], output_col, start
    ).drop("_tie")

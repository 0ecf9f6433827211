"""Shard documents into contiguous ranges of a Hilbert curve over several metadata columns.

Adjacent points on the curve are close in every dimension, so each shard has a small bounding box, and a filter
on any of the columns can skip most files using their min/max statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import total_before, with_running_aggregates
from wakeline.workspace import materialize


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per axis (Skilling 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Rotate each sub-cube so that its entry point lines up with the previous sub-cube's exit.
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; each decoded bit is the parity of the bits so far.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


@dataclass(frozen=True)
class Axis:
    """The non-empty grid cells of one dimension and the minimum value in each."""

    starts: np.ndarray
    cells: np.ndarray

    def quantise(self, values: pa.Array) -> np.ndarray:
        cells = np.zeros(len(values), np.int64)
        indices = np.searchsorted(
            self.starts, values.drop_null().to_numpy(zero_copy_only=False), side="right"
        )
        cells[values.is_valid().to_numpy(zero_copy_only=False)] = self.cells[
            indices - 1
        ]
        return cells


def _fit_axes(points: DataFrame, bits: int) -> list[Axis]:
    """Bucket each column's values into cells by exact global rank, so that skewed columns also fill the grid."""
    names = points.columns

    def to_axis_entry(name: str) -> Column:
        value = F.struct(
            *(
                F.when(F.lit(other == name), F.col(other)).alias(other)
                for other in names
            )
        )
        return F.struct(
            F.lit(name).alias("axis"),
            value.alias("value"),
            F.isnotnull(name).alias("known"),
        )

    counts = materialize(
        points.select(F.inline(F.array(*map(to_axis_entry, names))))
        .groupBy("axis", "value", "known")
        .count()
    )
    ranked = with_running_aggregates(
        counts, ["axis"], ["value"], below=total_before(F.col("count"))
    )
    cell = F.floor(
        (F.col("below") + F.col("count") / 2) / max(points.count(), 1) * 2**bits
    )
    cell_starts = (
        ranked.where("known")
        .groupBy("axis", cell.alias("cell"))
        .agg(F.min("value").alias("start"))
    )
    grid = cell_starts.select("axis", "cell", "start.*").toArrow().sort_by("cell")
    axis_tables = {name: grid.filter(pc.field("axis") == name) for name in names}
    return [
        Axis(table[name].to_numpy(), table["cell"].to_numpy())
        for name, table in axis_tables.items()
    ]


def compute_hilbert_position(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> Column:
    """Compute the Hilbert index of each row in a grid with ``2 ** bits`` cells per dimension."""
    if not 0 < bits <= 16 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "a curve needs 1 to 16 bits for each dimension and at most 63 in all"
        )
    axes = _fit_axes(
        df.select(
            *(F.col(name).alias(f"axis_{i}") for i, name in enumerate(dimensions))
        ),
        bits,
    )

    @F.arrow_udf("bigint")
    def hilbert_index_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array(list(map(Axis.quantise, axes, columns))), bits)
        )

    return hilbert_index_udf(*dimensions)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    size: Column | None = None,
    bits: int = 10,
) -> DataFrame:
    """Add ``curve``, ``shard`` (0-based) and ``slot`` (consecutive from 0), replacing columns with those names.

    Rows are sorted by Hilbert index, then ``doc_id``, and split into contiguous ranges. Shard row counts differ by
    at most one. If ``size`` is given, each shard's total size is instead within one row's size of the mean; sizes
    that are null or below 1 count as 1. Dimensions may be numeric, string or temporal, and nulls sort first. Ties
    and duplicate rows get consecutive slots and may span a shard boundary, so a hot value can't skew a shard.
    Some shards are empty if there are too few rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    indexed = materialize(
        docs.select(
            F.struct("*").alias("row"),
            compute_hilbert_position(docs, dimensions, bits).alias("curve"),
            "doc_id",
            F.monotonically_increasing_id().alias("tie"),
            (F.lit(1) if size is None else F.greatest(size, F.lit(1)))
            .cast("bigint")
            .alias("weight"),
        )
    )
    total_weight = indexed.agg(F.sum("weight")).first()[0] or 1
    running_totals = {
        "rows_before": total_before(F.lit(1)),
        "weight_before": total_before(F.col("weight")),
    }
    shard = F.expr(
        f"int(cast(2 * weight_before + weight AS decimal(20, 0)) * {n_shards} div {2 * total_weight})"
    )
    sharded = with_running_aggregates(
        indexed, [], ["curve", "doc_id", "tie"], **running_totals
    ).withColumn("shard", shard)
    offsets = sharded.groupBy("shard").agg(F.min("rows_before").alias("opening"))
    with_slots = sharded.join(F.broadcast(offsets), "shard").withColumn(
        "slot", F.col("rows_before") - F.col("opening")
    )
    added_cols = ["curve", "shard", "slot"]
    return with_slots.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*added_cols).columns),
        *added_cols,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")

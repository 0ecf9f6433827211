"""Apply CDC changes to tables. The highest ``lsn`` wins, so duplicates and arrival order don't affect the result.

Changes are reduced per row with an aggregate rather than a window, so even a hot key is partially
aggregated to one candidate per task before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import differing_fields, quoted, union_all
from wakeline.functions.utc import instant
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.ordering import previous, with_running_aggregates
from wakeline.operators.skew import fits_broadcast
from wakeline.sources.lake import LakeTable
from wakeline.workspace import materialize


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return ``row_id``, ``lsn`` and the given columns from each row's latest change."""
    latest = F.max_by(F.struct("lsn", *columns), "lsn").alias("_latest")
    return changes.groupBy("row_id").agg(latest).select("row_id", "_latest.*")


def get_current_rows(changes: DataFrame) -> DataFrame:
    """Return the non-deleted rows based on the changes alone, with ``last_op``, ``last_lsn`` and ``n_changes``."""
    latest = changes.groupBy("row_id").agg(
        F.max_by(F.struct("op", "lsn", "after"), "lsn").alias("last"),
        F.count_distinct("lsn").alias("n_changes"),
    )
    live_rows = latest.where("last.op != 'd'")
    return live_rows.selectExpr(
        "last.after.*", "last.op AS last_op", "last.lsn AS last_lsn", "n_changes"
    )


def _pack_stored_rows(table: DataFrame, key: str) -> DataFrame:
    return table.select(
        F.col(quoted(key)).alias("row_id"), F.struct("*").alias("stored")
    )


def _full_join_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Full join a table with one update per ``row_id``. If the ids can be broadcast, unmatched rows skip the shuffle."""
    stored = _pack_stored_rows(table, key)
    update_ids = updates.select("row_id")
    if not fits_broadcast(update_ids):
        return stored.join(updates, "row_id", "full")
    matched, unmatched = (
        stored.join(F.broadcast(update_ids), "row_id", how) for how in ("semi", "anti")
    )
    return union_all([matched.join(updates, "row_id", "full"), unmatched])


def _build_merge_expressions(condition: str, column_names: Sequence[str]) -> list[str]:
    return [
        f"IF({condition}, after.{name}, stored.{name}) AS {name}"
        for name in map(quoted, column_names)
    ]


def merge_changes(
    table: DataFrame, changes: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Return the table with the changes applied, including each row's ``last_lsn``.

    An update to a missing row inserts it. If the table is the result of an earlier merge, changes
    older than the stored row are ignored.
    """
    column_names = [name for name in table.columns if name != "last_lsn"]
    if "last_lsn" not in table.columns:
        table = table.withColumn("last_lsn", F.lit(None).cast("bigint"))
    joined = _full_join_updates(table, get_latest_changes(changes, "after"), key)
    flagged = joined.withColumn(
        "changed", F.expr("coalesce(lsn > stored.last_lsn, lsn IS NOT NULL)")
    )
    return flagged.where("NOT changed OR after IS NOT NULL").selectExpr(
        *_build_merge_expressions("changed", column_names),
        "IF(changed, lsn, stored.last_lsn) AS last_lsn",
    )


def merge_into(
    table: LakeTable,
    deletes: LakeTable,
    changes: DataFrame,
    start: DataFrame,
    key: str = SERIAL_ID_COLUMN,
) -> None:
    """Incrementally merge changes into a lake table initialized from ``start``. Batches may arrive in any order.

    ``deletes`` stores the latest delete ``lsn`` per id, so a late-arriving older change cannot restore a deleted row.
    It is written first, so a failure before the table write only requires rerunning the same merge.
    """
    new_deletes = changes.where("after IS NULL").select("row_id", "lsn")
    latest_deletes = (
        new_deletes.union(deletes.read_as(new_deletes.schema))
        .groupBy("row_id")
        .agg(F.max("lsn").alias("lsn"))
    )
    deletes.replace(latest_deletes).purge()
    table.replace(
        merge_changes(
            table.read() if table.exists() else start,
            union_all([changes, deletes.read()]),
            key,
        )
    )


def repair_from_chunks(
    merged: DataFrame,
    changes: DataFrame,
    chunk_reads: DataFrame,
    key: str = SERIAL_ID_COLUMN,
) -> DataFrame:
    """Repair the result of ``merge_changes`` using incremental snapshot chunks (id ranges re-read from the source).

    ``chunk_reads`` has the table's columns plus each chunk's ``first_id``, ``last_id``, ``read_lsn`` and ``finished``
    flag, with one row per source row, or a single null-key row for an empty chunk. Ranges must not overlap. A finished
    chunk is authoritative for its range, including for missing rows, unless a later change exists. ``repair`` indicates
    whether a row was ``restored``, ``corrected`` or ``removed``; removed rows are returned with their previous values.
    """
    column_names = merged.drop("last_lsn").columns
    finished_reads = chunk_reads.where("finished")
    chunks = finished_reads.selectExpr(
        "first_id AS row_id", "0 AS turn", "struct(last_id, read_lsn) AS chunk"
    ).distinct()
    row_id = F.col(quoted(key)).alias("row_id")
    row = F.struct(*map(quoted, column_names))
    source_rows = finished_reads.select(row_id, row.alias("after")).where(
        "row_id IS NOT NULL"
    )
    joined = (
        merged.select(row_id, row.alias("stored"))
        .join(source_rows, "row_id", "full")
        .withColumn("turn", F.lit(1))
    )
    rows_and_chunks = materialize(
        union_all([joined.join(get_latest_changes(changes), "row_id", "left"), chunks])
    )
    with_chunk = with_running_aggregates(
        rows_and_chunks, [], ["row_id", "turn"], within=previous(F.col("chunk"))
    ).where("turn = 1")
    needs_repair = "row_id <= within.last_id AND coalesce(lsn <= within.read_lsn, true) AND NOT stored <=> after"
    repair_type = "CASE WHEN stored IS NULL THEN 'restored' WHEN after IS NULL THEN 'removed' ELSE 'corrected' END"
    flagged = with_chunk.withColumn(
        "repair", F.expr(f"IF({needs_repair}, {repair_type}, NULL)")
    )
    merge_exprs = _build_merge_expressions(
        "repair IN ('restored', 'corrected')", column_names
    )
    return flagged.where("stored IS NOT NULL OR repair IS NOT NULL").selectExpr(
        *merge_exprs, "repair"
    )


def restore_as_of(
    table: DataFrame, changes: DataFrame, as_of: datetime, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Return the table after applying the changes committed at or before ``as_of``."""
    return merge_changes(
        table, changes.where(F.col("commit_ts") <= instant(as_of)), key
    ).drop("last_lsn")


def merge_with_soft_deletes(
    table: DataFrame, changes: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Return all rows, including deleted ones, with their last known values, ``is_deleted`` and ``deleted_ts``."""
    is_delete = F.col("op") == "d"
    latest = changes.groupBy("row_id").agg(
        F.max_by("after", F.when(~is_delete, F.col("lsn"))).alias("after"),
        F.max_by(F.when(is_delete, F.col("commit_ts")), "lsn").alias("deleted_ts"),
    )
    merge_exprs = _build_merge_expressions("after IS NOT NULL", table.drop(key).columns)
    joined = _full_join_updates(table, latest, key)
    return joined.selectExpr(
        f"row_id AS {quoted(key)}",
        *merge_exprs,
        "deleted_ts IS NOT NULL AS is_deleted",
        "deleted_ts",
    )


def upsert(
    table: DataFrame, updates: DataFrame, order_by: str, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Upsert rows by key and add an ``outcome`` column: inserted, updated or unchanged.

    If a key has several updates, the latest by ``order_by`` wins. Columns missing from ``updates`` are preserved.
    """
    update_columns = [quoted(name) for name in updates.drop(order_by).columns]
    latest = updates.groupBy(F.col(quoted(key)).alias("row_id")).agg(
        F.max_by(F.struct(*update_columns), order_by).alias("after")
    )
    merge_exprs = (
        (
            f"IF(after IS NULL, stored.{name}, after.{name}) AS {name}"
            if name in update_columns
            else f"stored.{name}"
        )
        for name in map(quoted, table.columns)
    )
    is_unchanged = " AND ".join(
        f"after.{name} <=> stored.{name}" for name in update_columns
    )
    outcome = f"IF(stored IS NULL, 'inserted', IF(after IS NULL OR ({is_unchanged}), 'unchanged', 'updated')) AS outcome"
    return _full_join_updates(table, latest, key).selectExpr(*merge_exprs, outcome)


def reconcile_with_source(
    table: DataFrame, changes: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Compare the source table with its CDC replica, returning every row in either, with any mismatch in ``problem``.

    ``missing`` rows exist only in the source and ``extra`` rows only in the replica. ``different`` rows list
    their ``differing_columns``.
    """
    latest = get_latest_changes(changes, "after")
    for name in set(table.columns) - set(latest.schema["after"].dataType.names):
        latest = latest.withColumn(
            "after", F.col("after").withField(quoted(name), F.lit(None))
        )
    joined = (
        _pack_stored_rows(table, key)
        .join(latest, "row_id", "full")
        .where("stored IS NOT NULL OR after IS NOT NULL")
    )
    in_both = F.expr("stored IS NOT NULL AND after IS NOT NULL")
    compared = joined.withColumn(
        "differing", F.when(in_both, differing_fields("stored", "after", table.columns))
    )
    return compared.selectExpr(
        f"row_id AS {quoted(key)}",
        "CASE WHEN after IS NULL THEN 'missing' WHEN stored IS NULL THEN 'extra' "
        "WHEN differing != '' THEN 'different' END AS problem",
        "nullif(differing, '') AS differing_columns",
        "lsn AS last_lsn",
    )


def summarize_reconciliation(reconciliation: DataFrame, *group_by: str) -> DataFrame:
    """Count the source, captured and matching rows in a reconciliation result."""
    return reconciliation.groupBy(*group_by).agg(
        F.expr("count_if(NOT problem <=> 'extra') AS n_source"),
        F.expr("count_if(NOT problem <=> 'missing') AS n_captured"),
        F.expr("count_if(problem IS NULL) AS n_matching"),
    )

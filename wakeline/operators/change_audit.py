"""Detect missing, invalid and out-of-order changes by comparing each with earlier changes to the same row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import differing_fields, union_all
from wakeline.operators.history import build_initial_snapshot
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.ordering import (
    highest_before,
    previous,
    with_running_aggregates,
)
from wakeline.workspace import materialize

PARTITION_ROW_KEY = ("row_id", "topic", "partition_no")


def find_before_image_mismatches(
    changes: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Find one table's changes whose before image differs from the previous after image, indicating a lost change."""
    deduplicated = materialize(
        changes.select("row_id", "lsn", "before", "after").dropDuplicates(
            ["row_id", "lsn"]
        )
    )
    with_previous = with_running_aggregates(
        deduplicated, ["row_id"], ["lsn"], last=previous(F.struct("lsn", "after"))
    )
    ordered_fields = sorted(
        changes.schema["after"].dataType.names, key=lambda name: name != key
    )
    differing_columns = differing_fields("before", "last.after", ordered_fields).alias(
        "differing_columns"
    )
    mismatches = with_previous.where(
        "before IS NOT NULL AND last.after IS NOT NULL AND before != last.after"
    )
    return mismatches.select(
        "row_id", "lsn", F.col("last.lsn").alias("previous_lsn"), differing_columns
    )


def find_invalid_changes(tables: Mapping[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Find inserts of existing rows and updates or deletes of missing rows. ``feed`` must cover only ``tables``."""
    changes = materialize(feed.select("source_table", "row_id", "lsn", "op").distinct())
    events = union_all([build_initial_snapshot(tables), changes])
    with_previous = with_running_aggregates(
        events,
        ["source_table", "row_id"],
        ["lsn"],
        last=previous(F.struct("lsn", "op")),
    )
    violation = (
        F.when(F.col("last.op") != "d", F.when(F.col("op") == "c", "insert_existing"))
        .when(F.col("op") == "u", "update_absent")
        .when(F.col("op") == "d", "delete_absent")
    )
    validated = with_previous.withColumns(
        {"previous_lsn": F.col("last.lsn"), "problem": violation}
    )
    return validated.where("problem IS NOT NULL").select(
        "source_table", "row_id", "lsn", "previous_lsn", "problem"
    )


def stale_changes(changes: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer change (``newer_lsn``) to the same row in the same partition.

    A row with a null ``log_offset`` represents all previously read changes.
    """
    with_max_lsn = with_running_aggregates(
        changes,
        PARTITION_ROW_KEY,
        ["log_offset"],
        newer_lsn=highest_before(F.col("lsn")),
    )
    return with_max_lsn.where("newer_lsn > lsn")

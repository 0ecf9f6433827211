"""Lake table maintenance: compaction, backfills and purges. Each job rewrites only the affected folders.

Rewrites are atomic, so an interrupted job leaves the table complete and readable.
"""

from collections import defaultdict
from datetime import datetime
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import frames
from wakeline.functions.columns import deduplicate_names, quoted
from wakeline.functions.utc import instant, utc_day
from wakeline.operators.decoding import LINEAGE_COLUMNS, lake_rows, read_changes
from wakeline.operators.formats import AvroFormat, Format
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.merge import get_latest_changes
from wakeline.operators.skew import join_salted
from wakeline.sources.lake import BatchId, LakeTable
from wakeline.sources.topics import filter_topics
from wakeline.workspace import materialize

DEFAULT_FILE_BYTES = 128 * 2**20
FOLDERS_PER_REWRITE = 10_000

# Optional partition column for lake tables, so that backfills rewrite only the affected days.
DAY_COLUMN = "msg_day"


def with_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_COLUMN, utc_day("msg_ts"))


def append_by_schema_version(
    table: LakeTable, records: DataFrame, avro: AvroFormat, topic: str
) -> None:
    """Idempotently load an archived topic in one batch per schema version, each with only that version's columns."""
    for version in reversed(avro.registry.versions(f"{topic}-value")):
        version_records = records.where(
            frames.schema_id(F.col("msg_value")) == version.id
        )
        columns = deduplicate_names(
            [*LINEAGE_COLUMNS, *version.schema.fields["after"].fields]
        )
        df = lake_rows(read_changes(version_records, avro, [topic], ["after"])).select(
            *map(quoted, columns)
        )
        table.append(df, BatchId(version.subject, version.version))


def compact_files(table: LakeTable, target_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Compact folders of small files into files of about ``target_bytes``, where that reduces the file count."""
    sizes = table.folder_sizes()
    small_file_counts = defaultdict(dict)
    for folder, size in sizes.items():
        if size < (n_files := len(table.data_files(folder))) * target_bytes / 2:
            small_file_counts[folder.partition("/")[2]][folder] = n_files
    to_compact = [
        folder
        for partition in small_file_counts.values()
        if sum(partition.values())
        > ceil(sum(sizes[folder] for folder in partition) / target_bytes)
        for folder in partition
    ]
    if not to_compact:
        return
    df = table.read(to_compact)
    n_files = ceil(sum(sizes[folder] for folder in to_compact) / target_bytes)
    if partition_columns := table.partition_columns():
        compacted = df.repartitionByRange(
            n_files, *partition_columns, F.xxhash64(*map(quoted, df.columns))
        )
    else:
        compacted = df.coalesce(n_files)
    table.rewrite(to_compact, compacted).purge()


def _collect_folders(df: DataFrame) -> list[str]:
    """Collect the distinct folders. The result is bounded by the folder list that the table version already holds."""
    return sorted(row[0] for row in df.select("_folder").distinct().collect())


def backfill(
    table: LakeTable,
    records: DataFrame,
    wire_format: Format,
    topic: str,
    start: datetime,
    end: datetime,
) -> None:
    """Replace the rows published between ``start`` (inclusive) and ``end`` (exclusive) by replaying the topic.

    Raises ``ValueError`` without changing the table if the topic no longer retains a stored row in that range.
    """
    in_range = (F.col("msg_ts") >= instant(start)) & (F.col("msg_ts") < instant(end))
    replayed = lake_rows(
        read_changes(records.where(in_range), wire_format, [topic], ["after"])
    )
    stored = table.read(folder_column="_folder").where(in_range)
    if DAY_COLUMN in table.partition_columns():
        replayed = with_day_column(replayed)
        stored = stored.where(
            F.col(DAY_COLUMN).between(utc_day(instant(start)), utc_day(instant(end)))
        )
    join_keys = ["partition_no", "log_offset"]
    if (
        missing := stored.select(*join_keys)
        .join(filter_topics(records, [topic]).where(in_range), join_keys, "anti")
        .first()
    ):
        raise ValueError(
            f"{topic} no longer covers the range: it lacks offset {missing[1]} of partition {missing[0]}"
        )
    folders = _collect_folders(stored)
    table.rewrite(
        folders, table.read(folders).where(~in_range).unionByName(replayed, True)
    ).purge()


def purge_deleted_rows(
    table: LakeTable, changes: DataFrame, audit: LakeTable, key: str = SERIAL_ID_COLUMN
) -> list[str]:
    """Remove every stored version of the rows whose latest change is a delete.

    The library never deletes files from earlier runs, so this returns the unreferenced folders that are still
    in storage. While any remain, ``audit`` records each id and its row count (but no other row data) as
    ``pending``. The first run after they have all been deleted marks those entries ``erased``.
    """
    deleted_keys = (
        get_latest_changes(changes, "op")
        .where("op = 'd'")
        .select(F.col("row_id").alias(key))
    )
    version_counts = table.read(folder_column="_folder").groupBy(key, "_folder").count()
    to_purge = materialize(version_counts.join(deleted_keys, key, "semi"))
    purge_counts = to_purge.groupBy(key).agg(F.sum("count").alias("n_rows"))
    is_pending = F.col("status") == "pending"
    new_entries = (
        purge_counts.join(audit.read().where(is_pending), key, "anti")
        if audit.exists()
        else purge_counts
    )
    audit.append(
        new_entries.selectExpr(
            "*", "'pending' AS status", "timestamp(NULL) AS erased_ts"
        )
    )
    for folders in batched(_collect_folders(to_purge), FOLDERS_PER_REWRITE):
        remaining = join_salted(
            table.read(folders),
            purge_counts.select(key),
            [key],
            ["partition_no", "log_offset"],
            "anti",
        )
        table.rewrite(folders, remaining).purge()
    if not (unused_folders := table.unused_folders()):
        audit_updates = {
            "status": F.lit("erased"),
            "erased_ts": F.coalesce("erased_ts", F.current_timestamp()),
        }
        audit.replace(audit.read().withColumns(audit_updates)).purge()
    return unused_folders

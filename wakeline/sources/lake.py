"""Lake tables: Parquet folders with atomic writes.

Every write goes to a new folder and is committed by a small numbered file in ``_versions`` that lists
it. No files are overwritten, so a job that fails midway leaves the table unchanged. An append-only
table can also be read as a plain Parquet folder, for example by pandas.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.files import Files
from wakeline.functions.columns import (
    conform_to_schema,
    create_empty_df,
    quoted,
    source_file,
)
from wakeline.workspace import SMALL_SPLIT_BYTES, discard, allocate_unique_path

# (narrow, wide) type pairs: Parquet files written with the narrow type can be read as the wide one.
_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}

# Version files store only deltas until the commits since the last full snapshot reach this fraction of the
# folder count. This keeps the total size of the version files proportional to the number of writes.
_RELIST_FRACTION = 1 / 16

_FILE_FOLDER_PATTERN = r".*/(write-\d+-\w+(/[^/]*=[^/]*)*)/"


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch, making writes idempotent when the batch is replayed."""

    stream: str
    number: int


class _Version(NamedTuple):
    number: int
    schema: dict
    partition_by: list[str]
    folders: list[str]
    last_batches: dict[str, int]
    listed_at: int = 0

    def after(self, commit: dict) -> "_Version":
        """Return the version produced by a commit, which is either a full snapshot or a delta on this version."""
        fields = {name: commit[name] for name in self._fields if name in commit}
        if "folders" not in commit:
            removed = set(commit["removed"])
            fields["folders"] = [
                folder for folder in self.folders if folder not in removed
            ] + commit["added"]
        return _Version(**fields)


def evolve(stored: StructType, arriving: StructType) -> StructType:
    """Merge schemas for an append. Columns and nested fields may be added or widened; incompatible types raise."""
    fields = {field.name.lower(): field for field in stored}
    for field in arriving:
        existing = fields.setdefault(field.name.lower(), field)
        type_change = (existing.dataType.simpleString(), field.dataType.simpleString())
        if isinstance(existing.dataType, StructType) and isinstance(
            field.dataType, StructType
        ):
            fields[field.name.lower()] = StructField(
                existing.name, evolve(existing.dataType, field.dataType)
            )
        elif type_change in _TYPE_WIDENINGS:
            fields[field.name.lower()] = StructField(
                existing.name, field.dataType, metadata=existing.metadata
            )
        elif (
            type_change[0] != type_change[1]
            and type_change[::-1] not in _TYPE_WIDENINGS
        ):
            raise TypeError(
                f"column {field.name} is {type_change[0]} in the table but {type_change[1]} in the new rows"
            )
    return StructType(list(fields.values()))


class LakeTable:
    """A versioned table in the lake. ``partition_by`` only applies when the table is first written."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = Files(spark, path)
        self._known = _Version(0, StructType().jsonValue(), list(partition_by), [], {})
        self._replaced: list[str] = []
        self.write_options: Mapping[str, int] = {}

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has_batch(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self._current().last_batches.get(batch.stream, -1) >= batch.number
        )

    def partition_columns(self) -> list[str]:
        return self._current().partition_by

    def folders(self) -> list[str]:
        """Return the active data folders, oldest first, relative to the table path."""
        return self._current().folders

    def folder_sizes(self) -> dict[str, int]:
        return {
            folder: self._files.size(f"{self.path}/{folder}")
            for folder in self.folders()
        }

    def data_files(self, folder: str) -> list[str]:
        return self._files.names(f"{self.path}/{folder}")

    def read(
        self, folders: Sequence[str] | None = None, folder_column: str | None = None
    ) -> DataFrame:
        """Read the table or the given folders, optionally adding each row's source folder as ``folder_column``."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/{folder}"
            for folder in (version.folders if folders is None else folders)
        ]
        if not paths:
            return create_empty_df(
                self.spark,
                schema.add(folder_column, "string") if folder_column else schema,
            )
        columns = [quoted(name) for name in schema.names]
        if folder_column:
            columns.append(
                F.regexp_extract(source_file(), _FILE_FOLDER_PATTERN, 1).alias(
                    folder_column
                )
            )
        # Partitions are nested under multiple write folders, which Spark would otherwise treat as separate tables.
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*paths).select(*columns)

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Read the table conformed to ``schema``, or return an empty DataFrame if the table does not exist."""
        return (
            conform_to_schema(self.read(), schema)
            if self.exists()
            else create_empty_df(self.spark, schema)
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> "LakeTable":
        """Append rows, matching columns by name. New columns read as null in existing rows."""
        return self.rewrite([], rows, batch)

    def rewrite(
        self, folders: Sequence[str], rows: DataFrame, batch: BatchId | None = None
    ) -> "LakeTable":
        """Replace the given folders with ``rows``. All other folders are kept, including concurrent appends."""
        return self._write(
            rows, folders, batch, lambda stored: evolve(stored, rows.schema)
        )

    def replace(self, rows: DataFrame) -> "LakeTable":
        """Overwrite the schema and data. ``rows`` may be derived from this same table."""
        return self._write(rows, self.folders(), None, lambda _: rows.schema)

    def purge(self) -> None:
        """Delete the folders this instance replaced, but only those written by the current process."""
        while self._replaced:
            discard(self.spark, f"{self.path}/{self._replaced.pop()}")

    def unused_folders(self) -> list[str]:
        """Return the paths of orphaned folders left by replaced or uncommitted writes, for manual cleanup."""
        all_folders = self._leaves(self._files.names(self.path))
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self.folders()))
        ]

    def _leaves(self, folders: list[str]) -> list[str]:
        for _ in self.partition_columns():
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self.data_files(folder)
            ]
        return folders

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010}"

    def _current(self) -> _Version:
        number = self._known.number or int(
            max(self._files.names(f"{self.path}/_versions"), default=0)
        )
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        version = self._known
        if number != version.number:
            replay_from = max(
                version.number + 1, self._record(number).get("listed_at", number)
            )
            self._known = version = reduce(
                _Version.after,
                map(self._record, range(replay_from, number + 1)),
                version,
            )
        return version

    def _record(self, number: int) -> dict:
        return json.loads(self._files.read_text(self._version_path(number)))

    def _write(
        self,
        rows: DataFrame,
        replaced_folders: Sequence[str],
        batch: BatchId | None,
        resolve_schema: Callable[[StructType], StructType],
    ) -> "LakeTable":
        if self.has_batch(batch):
            return self
        base = self._current()
        removed = set(replaced_folders)
        schema = resolve_schema(StructType.fromJson(base.schema))
        folder = allocate_unique_path(self.path, f"write-{base.number + 1:010}")
        rows.write.options(**self.write_options).parquet(
            folder, partitionBy=base.partition_by or None
        )
        if (latest := self._current()) != base:
            if not removed.issubset(latest.folders) or self.has_batch(batch):
                raise RuntimeError(
                    f"another job has changed the same rows of {self.path}"
                )
            schema = resolve_schema(StructType.fromJson(latest.schema))
        commit = {
            "number": latest.number + 1,
            "schema": schema.jsonValue(),
            "partition_by": latest.partition_by,
            "last_batches": latest.last_batches
            | ({batch.stream: batch.number} if batch else {}),
            "listed_at": latest.listed_at,
            "removed": sorted(removed),
            "added": self._leaves([folder.rpartition("/")[2]]),
        }
        version = latest.after(commit)
        if version.number - version.listed_at >= _RELIST_FRACTION * len(
            version.folders
        ):
            version = version._replace(listed_at=version.number)
            commit = version._asdict()
        # If a concurrent writer has just committed this version number, this fails and leaves the table unchanged.
        self._files.write_text(self._version_path(version.number), json.dumps(commit))
        self._known = version
        self._replaced += removed
        return self


class Lake:
    """A folder with one table per subfolder. Report and quarantine table names start with an underscore."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._tables: dict[str, LakeTable] = {}

    def table(self, name: str, partition_by: Sequence[str] = ()) -> LakeTable:
        if name not in self._tables:
            self._tables[name] = LakeTable(
                self.spark, f"{self.root}/{name}", partition_by
            )
        return self._tables[name]

    def below(self, name: str) -> "Lake":
        """Return a lake rooted at a subfolder, to isolate one step's reports from those of other steps."""
        return Lake(self.spark, f"{self.root}/{name}")

    @property
    def quarantine(self) -> LakeTable:
        quarantine_table = self.table("_quarantine")
        # Tasks read whole row groups, so row groups must not exceed the split size used for replay.
        quarantine_table.write_options = {"parquet.block.size": SMALL_SPLIT_BYTES}
        return quarantine_table

"""Distributed validation and extraction of ZIP archives.

Archive DataFrames have an ``archive_id``, an ``archive_path`` and either ``zip_bytes`` or a ``location``. A first pass
reads only the central directories. Members are then repartitioned across tasks and extracted once each. An archive
is marked ``damaged`` if any of its members is corrupt.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.files import Files
from wakeline.functions.columns import create_local_df, union_all
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.zip_members import (
    CORRUPT_ARCHIVE_ERRORS,
    ZIP_ENTRY_SCHEMA,
    iter_csv_chunks,
    entries,
    fingerprint,
)
from wakeline.workspace import materialize, parallelism

_MANIFEST_COLUMNS = (
    "archive_id",
    "member_no",
    "member_path",
    "n_bytes",
    "sha256",
    "status",
)
_UNPACKED_SCHEMA = """
    member_no int, member_path string, n_bytes bigint, sha256 string, status string,
    file_id string, header_line binary, first_no bigint, texts array<binary>"""
_ROWS_PER_BATCH = 32


def read_archive_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List a directory's top-level ``*.zip`` files, keyed by name. Tasks open them in place, regardless of size."""
    zip_files = Files(spark, directory).find(directory, ".zip", deep=False)
    archives = create_local_df(
        spark, ([file.location] for file in zip_files), "location string"
    )
    file_name = F.substring_index("location", "/", -1)
    return archives.withColumns({"archive_id": file_name, "archive_path": file_name})


def list_members(archives: DataFrame) -> DataFrame:
    """Return each member's size, checksum and status, or a single ``damaged`` row for a corrupt archive."""
    return _unpack(archives, F.lit(True), load=False).select(*_MANIFEST_COLUMNS)


def unpack_csv_members(
    archives: DataFrame, allowlist: Collection[str] | None = None
) -> tuple[CsvFiles, DataFrame]:
    """Return the safe, non-empty CSV members of valid archives, and a manifest of other members and corrupt archives.

    Members with the same name and header are treated as parts of one file, so the file list stays
    small regardless of the number of archives. Each record ID identifies its source archive and member.
    If ``allowlist`` is given, members not listed by either name or path get the status ``not_allowed``.
    """
    name = F.substring_index("member_path", "/", -1)
    is_allowed = (
        F.lit(True)
        if allowlist is None
        else name.isin(*allowlist) | F.col("member_path").isin(*allowlist)
    )
    unpacked = _unpack(archives, is_allowed, load=True)
    headers = unpacked.where("header_line IS NOT NULL")
    files = headers.select(
        "file_id", name.alias("file_path"), _decode_line("header_line")
    ).distinct()
    record_id = F.struct(
        "archive_id", "member_no", F.expr("first_no + place AS record_no")
    ).alias("record_id")
    exploded = unpacked.select("*", F.posexplode("texts").alias("place", "raw_text"))
    records = exploded.select("file_id", record_id, _decode_line("raw_text"))
    return CsvFiles(materialize(files), records), unpacked.where(
        "status != 'csv'"
    ).select(*_MANIFEST_COLUMNS)


def _decode_line(col_name: str) -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(F.col(col_name).cast("string")), r"\r?\n\z|\r\z", ""
    ).alias(col_name)


def _member_status(is_allowed: Column) -> Column:
    path = F.col("member_path")
    return (
        F.when(
            path.startswith("/") | F.array_contains(F.split(path, "/"), ".."), "unsafe"
        )
        .when(path.endswith("/"), "folder")
        .when(~path.endswith(".csv"), "other")
        .when(F.col("n_bytes") == 0, "empty")
        .when(is_allowed, "csv")
        .otherwise("not_allowed")
    )


def _unpack(archives: DataFrame, is_allowed: Column, load: bool) -> DataFrame:
    """Return ``_UNPACKED_SCHEMA`` rows for the members of valid archives, plus one row per corrupt archive."""

    def unpack_member(entry: dict) -> Iterator[dict]:
        member = {
            key: entry[key] for key in ("member_no", "member_path", "status", "damaged")
        }
        if entry["damaged"]:
            yield member
        elif load and entry["status"] == "csv":
            for chunk in iter_csv_chunks(entry):
                if header := chunk.get("header_line"):
                    file_key = (
                        entry["member_path"].rpartition("/")[2].encode() + b"/" + header
                    )
                    member["file_id"] = hashlib.blake2b(
                        file_key, digest_size=16
                    ).hexdigest()
                yield member | chunk
        else:
            yield member | fingerprint(entry)

    members = _flat_map_archives(archives, entries, ZIP_ENTRY_SCHEMA).withColumn(
        "status", _member_status(is_allowed)
    )
    repartitioned = members.repartition(
        parallelism(archives.sparkSession), "archive_id", "member_no"
    )
    unpacked = materialize(
        _flat_map_archives(repartitioned, unpack_member, _UNPACKED_SCHEMA)
    )
    corrupt_ids = materialize(unpacked.where("damaged").select("archive_id").distinct())
    valid_rows = join_broadcast_or_salted(
        unpacked, corrupt_ids, ["archive_id"], ["member_no", "first_no"], "anti"
    )
    return union_all(
        [
            valid_rows,
            corrupt_ids.selectExpr(
                "archive_id", "0 AS member_no", "'damaged' AS status"
            ),
        ]
    )


def _flat_map_archives(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], output_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over rows, keeping ``archive_id``. Corruption ends a row's output with a ``damaged`` marker."""
    schema = StructType(
        [df.schema["archive_id"], *StructType.fromDDL(f"damaged boolean, {output_ddl}")]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def expand_row(row: dict) -> Iterator[dict]:
        try:
            yield from (
                output_row | {"archive_id": row["archive_id"]}
                for output_row in func(row)
            )
        except CORRUPT_ARCHIVE_ERRORS:
            yield {"archive_id": row["archive_id"], "damaged": True}

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for chunk in batched(
            (output_row for row in input_rows for output_row in expand_row(row)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, schema)

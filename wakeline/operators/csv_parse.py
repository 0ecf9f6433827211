"""Parse raw CSV records into fields and quarantine malformed records.

A record's ``kind`` is ``blank``, ``misquoted``, or otherwise ``short``, ``full`` or ``long`` depending on
how its field count compares with the header's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions import csv_text
from wakeline.functions.columns import as_schema, let, with_column_no_pushdown
from wakeline.functions.forms import parse_as
from wakeline.operators.ordering import add_row_numbers
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.lake import LakeTable
from wakeline.workspace import materialize

# Accepted record kinds. Short records are padded unless an exact field count is required.
LENIENT_RECORD_KINDS = ("short", "full")
EXACT_RECORD_KINDS = ("full",)

REJECT_COLUMNS = (
    "file_path",
    "record_id",
    "reason",
    "n_fields",
    "n_expected",
    "raw_text",
)


def column_names() -> Column:
    """Parse a file's column names from its ``header_line``."""
    return let(csv_text.header_names(F.col("header_line")), csv_text.number_repeats)


def parse_header_columns(csv: CsvFiles) -> DataFrame:
    """Return ``file_id``, ``file_path``, ``column_no`` and ``column_name`` for every column of every file."""
    columns = csv.files.select(
        "file_id",
        "file_path",
        F.posexplode(column_names()).alias("column_no", "column_name"),
    )
    return columns.withColumn("column_no", F.col("column_no") + 1)


def parse_records(csv: CsvFiles) -> DataFrame:
    """Parse each record, adding its file metadata, ``kind``, ``fields``, ``n_fields`` and ``n_expected``."""
    n_expected = F.size(csv_text.split_fields(F.col("header_line")))
    files = csv.files.withColumn("n_expected", n_expected).drop("header_line")
    text = F.col("raw_text")
    fields = F.when(csv_text.is_well_quoted(text), csv_text.field_values(text))
    parsed = with_column_no_pushdown(
        join_broadcast_or_salted(csv.records, files, ["file_id"], ["record_id"]),
        "fields",
        fields,
    )
    n_fields = F.array_size("fields")
    kind = (
        F.when(csv_text.is_blank(text), "blank")
        .when(n_fields.isNull(), "misquoted")
        .when(n_fields < F.col("n_expected"), "short")
        .when(n_fields > F.col("n_expected"), "long")
        .otherwise("full")
    )
    return parsed.withColumns({"n_fields": n_fields, "kind": kind})


def shape_reject_reason(accepted_kinds: Sequence[str] = LENIENT_RECORD_KINDS) -> Column:
    """Return a parsed record's ``kind`` as its reject reason, or null if the kind is accepted."""
    return F.when(~F.col("kind").isin(*accepted_kinds), F.col("kind"))


def with_reject_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    """Drop blank records and add the reject ``reason``, if any. Only rejected records keep their raw text."""
    validated = parsed.where("kind != 'blank'").withColumn("reason", reason)
    return validated.withColumn(
        "raw_text", F.expr("IF(reason IS NULL, NULL, raw_text)")
    )


def quarantine_invalid_records(
    parsed: DataFrame, reason: Column, quarantine: LakeTable, *partition_by: str
) -> DataFrame:
    """Write records with a reject ``reason`` to ``quarantine`` and return the rest, materialized to parse only once."""
    materialized = materialize(with_reject_reason(parsed, reason), *partition_by)
    quarantine.replace(materialized.where("reason IS NOT NULL").select(*REJECT_COLUMNS))
    return materialized.where("reason IS NULL").drop("reason", "raw_text")


def scan_rows(csv: CsvFiles, quarantine: LakeTable, strict: bool = False) -> DataFrame:
    """Return ``file_path``, ``row_no`` and ``fields``, null-padded to the header's length.

    If ``strict`` is set, a record with too many fields raises an error.
    """
    reason = shape_reject_reason()
    if strict:
        message = F.format_string(
            "record %s of %s has too many fields",
            F.col("record_id").cast("string"),
            "file_path",
        )
        reason = F.when(F.col("kind") == "long", F.raise_error(message)).otherwise(
            reason
        )
    rows = add_row_numbers(
        quarantine_invalid_records(parse_records(csv), reason, quarantine),
        ["file_id"],
        ["record_id"],
        "row_no",
    )
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("n_expected") - F.col("n_fields")
    )
    return rows.select(
        "file_path", "row_no", F.concat("fields", padding).alias("fields")
    )


def cells(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode non-null fields into ``column_no`` and ``value``, so one aggregation covers all columns of all files."""
    exploded = df.select(
        *passthrough_columns, F.posexplode("fields").alias("column_no", "value")
    )
    return exploded.where("value IS NOT NULL").withColumn(
        "column_no", F.col("column_no") + 1
    )


def cast_fields(schema: StructType | str) -> list[Column]:
    """Cast the leading fields to the columns of ``schema``. Fields that fail to parse become null."""
    return [
        parse_as(F.get("fields", index), field.dataType.simpleString()).alias(
            field.name
        )
        for index, field in enumerate(as_schema(schema))
    ]


def value_reject_reason(schema: StructType | str) -> Column:
    """Return ``bad_value:<column>`` for the first column of ``schema`` that fails to parse, or null if none fails."""
    schema = as_schema(schema)
    cast_errors = (
        F.when(
            F.get("fields", index).isNotNull() & cast_value.isNull(),
            f"bad_value:{schema[index].name}",
        )
        for index, cast_value in enumerate(cast_fields(schema))
    )
    return F.coalesce(*cast_errors)

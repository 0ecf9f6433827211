"""Jobs that inspect CSV files and archives before they are loaded."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.csv_text import MISSING_TOKENS
from wakeline.operators import csv_dates, csv_parse, csv_types
from wakeline.operators.csv_tables import TextTables
from wakeline.plans.job import Job
from wakeline.sources.archives import list_members
from wakeline.sources.csv_files import CsvFiles
from wakeline.workspace import frees_scratch, materialize, run_concurrently

# Shared CTEs for the CSV queries, exposing each file's columns, records and typed values.
PARSED_CSV_SQL = rf"""
WITH split_lines AS (
    SELECT *, [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END
               FOR piece IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM (SELECT file_id, record_id, raw_text FROM csv_records
          UNION ALL SELECT file_id, NULL, header_line FROM csv_files)
    JOIN csv_files USING (file_id) WHERE file_path LIKE '%.csv'
), headers AS (
    SELECT file_path, texts, len(texts)::INT AS n_expected FROM split_lines WHERE record_id IS NULL
), file_columns AS (
    SELECT file_path, column_no, concat_ws('.', name,
           nullif(row_number() OVER (PARTITION BY file_path, name ORDER BY column_no) - 1, 0)) AS column_name
    FROM (SELECT file_path, unnest(range(1, n_expected + 1))::INT AS column_no, texts FROM headers),
         (SELECT coalesce(nullif(texts[column_no], ''), 'Unnamed: ' || (column_no - 1)) AS name)
), records AS (
    SELECT file_path, record_id, raw_text, n_expected, len(line.texts)::INT AS n_fields,
           [CASE WHEN text NOT IN {MISSING_TOKENS} THEN text END
            FOR text IN list_resize(line.texts, n_expected)] AS fields,
           CASE WHEN trim(raw_text, ' ') = '' THEN 'blank'
                WHEN NOT regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*)?,)+') THEN 'misquoted'
                WHEN n_fields < n_expected THEN 'short' WHEN n_fields > n_expected THEN 'long' ELSE 'full' END AS kind
    FROM split_lines line JOIN headers USING (file_path) WHERE record_id IS NOT NULL
), csv_rows AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_id) AS row_no,
           [TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT) FOR text IN fields] AS integers,
           [TRY_CAST(regexp_extract(text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
            FOR text IN fields] AS doubles
    FROM records WHERE kind IN ('short', 'full')
), cells AS (
    SELECT file_path, column_no, column_name, row_no, kind, fields[column_no] AS value,
           regexp_matches(lower(column_name), '_(date|dt|timestamp)$') AS is_date_name,
           CASE lower(value) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS as_boolean,
           integers[column_no] AS as_bigint, doubles[column_no] AS as_double,
           TRY_CAST(regexp_extract(value,
               '^\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?$') AS TIMESTAMP) AS as_time
    FROM file_columns LEFT JOIN csv_rows USING (file_path)
)"""


@frees_scratch
def csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse CSV files into numbered rows of strings, quarantining records with extra fields or invalid quoting."""
    job = Job(spark, data_dir, out_dir)
    return csv_parse.scan_rows(job.csv(), job.lake.quarantine, strict)


CSV_SCAN_SQL = f"{PARSED_CSV_SQL} SELECT file_path, row_no, fields FROM csv_rows"


@frees_scratch
def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records that match their header, partitioned by file, and return quarantined records with a reason."""
    job = Job(spark, data_dir, out_dir)
    parsed = csv_parse.parse_records(job.csv())
    accepted = csv_parse.quarantine_invalid_records(
        parsed,
        csv_parse.shape_reject_reason(csv_parse.EXACT_RECORD_KINDS),
        job.lake.quarantine,
    )
    job.lake.table("accepted_rows", ["file_id"]).replace(
        accepted.select("file_id", "file_path", "record_id", "fields")
    )
    return job.lake.quarantine.read()


CSV_QUARANTINE_SQL = f"""{PARSED_CSV_SQL}
SELECT file_path, record_id, kind AS reason, CASE WHEN kind != 'misquoted' THEN n_fields END AS n_fields,
       n_expected, raw_text
FROM records WHERE kind NOT IN ('blank', 'full')
"""


@frees_scratch
def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and show where incomplete records change the result."""
    return csv_types.infer_types(Job(spark, data_dir).csv())


INFER_COLUMN_TYPES_SQL = f"""{PARSED_CSV_SQL}
SELECT file_path, column_no, column_name, count(value) AS n_values, count(as_boolean) AS n_boolean,
       count(as_bigint) AS n_bigint, count(as_double) AS n_double,
       CASE n_values WHEN 0 THEN 'string' WHEN n_boolean THEN 'boolean' WHEN n_bigint THEN 'bigint'
            WHEN n_double THEN 'double' ELSE 'string' END AS inferred_type,
       CASE count(value) FILTER (kind = 'full') WHEN 0 THEN 'string'
            WHEN count(as_boolean) FILTER (kind = 'full') THEN 'boolean'
            WHEN count(as_bigint) FILTER (kind = 'full') THEN 'bigint'
            WHEN count(as_double) FILTER (kind = 'full') THEN 'double' ELSE 'string' END AS strict_type
FROM cells GROUP BY file_path, column_no, column_name
"""


def _convert_dates(job: Job, csv: CsvFiles, converter) -> DataFrame:
    """Write each file's converted rows to the lake table ``files/<escaped path>`` and return the conversion report."""
    tables, report = converter(
        TextTables.parse(csv, F.col("file_path"), job.lake.quarantine)
    )
    writes = (
        partial(job.lake.table(f"files/{quote(path, safe='')}").replace, df)
        for path, df in tables.items()
    )
    run_concurrently(job.spark, writes)
    return report.withColumnRenamed("table_name", "file_path")


@frees_scratch
def coerce_dates_by_suffix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast each CSV column with a date suffix to timestamp, but only if every value is an ISO date."""
    job = Job(spark, data_dir, out_dir)
    return _convert_dates(job, job.csv(), csv_dates.coerce_iso_dates)


COERCE_DATES_BY_SUFFIX_SQL = f"""{PARSED_CSV_SQL}
SELECT file_path, column_no, column_name, count(value) AS n_values, n_values - count(as_time) AS n_bad,
       CASE WHEN n_values = 0 THEN 'empty' WHEN count(as_double) = n_values THEN 'numeric'
            WHEN n_bad > 0 THEN 'unchanged' ELSE 'converted' END AS outcome,
       CASE outcome WHEN 'converted' THEN min(as_time) END AS earliest,
       CASE outcome WHEN 'converted' THEN max(as_time) END AS latest
FROM cells WHERE is_date_name GROUP BY file_path, column_no, column_name
"""


@frees_scratch
def guess_date_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the format of each CSV column with a date suffix, and convert the column if every value matches."""
    job = Job(spark, data_dir, out_dir)
    return _convert_dates(job, job.csv(), csv_dates.guess_and_coerce_dates)


@frees_scratch
def convert_export_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer formats and convert dates in the CSV exports, which mix day/month order, month names and time zones."""
    job = Job(spark, data_dir, out_dir)
    exports = job.table("dated_csv_records")
    files = materialize(
        exports.select("file_id", "file_path", "header_line").distinct()
    )
    csv = CsvFiles(files, exports.select("file_id", "record_id", "raw_text"))
    return _convert_dates(job, csv, csv_dates.guess_and_coerce_dates)


@frees_scratch
def approx_csv_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every CSV column to identify candidate keys before loading."""
    return csv_types.estimate_cardinality(Job(spark, data_dir).csv())


@frees_scratch
def zip_member_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archive members with their checksums, flagging corrupt archives and unsafe paths."""
    return list_members(Job(spark, data_dir).table("zip_archives"))

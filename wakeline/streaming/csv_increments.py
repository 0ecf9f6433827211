"""Incrementally load CSV records into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.columns import as_schema
from wakeline.operators import csv_parse
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.lake import BatchId, LakeTable
from wakeline.streaming.progress import Progress
from wakeline.workspace import cached


def load_increments(
    csv: CsvFiles,
    schema: StructType | str,
    table: LakeTable,
    quarantine: LakeTable,
    progress: Progress,
) -> None:
    """Parse the ``csv.records`` stream with ``schema`` and append each record to ``table`` exactly once.

    The schema is fixed, so malformed values cannot change column types. Records with the wrong field count,
    or with a value that is invalid for its column's type, go to ``quarantine`` instead.
    """
    schema = as_schema(schema)
    header_mismatch = F.when(F.col("n_expected") != len(schema), "other_header")
    reject_reason = F.coalesce(
        csv_parse.shape_reject_reason(csv_parse.EXACT_RECORD_KINDS),
        header_mismatch,
        csv_parse.value_reject_reason(schema),
    )
    typed_columns = csv_parse.cast_fields(schema)

    def load_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        parsed_df = csv_parse.parse_records(CsvFiles(csv.files, batch_df))
        with cached(
            csv_parse.with_reject_reason(parsed_df, reject_reason)
        ) as validated_df:
            table.append(
                validated_df.where("reason IS NULL").select(
                    "record_id", *typed_columns
                ),
                batch_id,
            )
            quarantine.append(
                validated_df.where("reason IS NOT NULL").select(
                    *csv_parse.REJECT_COLUMNS
                ),
                batch_id,
            )

    progress.run(csv.records, load_batch)

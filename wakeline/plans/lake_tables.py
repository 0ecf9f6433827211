"""Jobs that query and maintain lake tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import lake_upkeep
from wakeline.operators.decoding import lake_rows
from wakeline.plans import layout
from wakeline.plans.consuming import POSITION_SCHEMA
from wakeline.plans.job import Job
from wakeline.sources.topics import filter_topics
from wakeline.streaming.ingest import route_topics
from wakeline.workspace import frees_scratch

_log = logging.getLogger(__name__)


def _rows(job: Job, table_name: str) -> DataFrame:
    return job.lake.table(table_name).read_as(
        f"{POSITION_SCHEMA}, {layout.TABLE_SCHEMAS[table_name]}"
    )


@frees_scratch
def lake_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Write the education lake table and return its first ``size`` rows with the total row count."""
    job = Job(spark, data_dir, out_dir)
    job.lake.table("educational_data").replace(
        lake_rows(job.topic_changes([layout.EDUCATION_TOPIC], "after"))
    )
    education_df = _rows(job, "educational_data")
    preview_df = education_df.orderBy("id", "partition_no", "log_offset").limit(size)
    return preview_df.withColumn("n_rows", F.lit(education_df.count()).cast("bigint"))


@frees_scratch
def lake_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evolve the education lake table's schema with a new column, then query top grades across schema versions."""
    job = Job(spark, data_dir, out_dir)
    table = job.lake.table("educational_data")
    lake_upkeep.append_by_schema_version(
        table, job.table("avro_log"), job.avro, layout.EDUCATION_TOPIC
    )
    top_grades_df = _rows(job, "educational_data").where(
        F.col("average_grade").between(3.5, 4.0)
    )
    return top_grades_df.select(
        "partition_no", "log_offset", "id", "full_name", "average_grade", "study_mode"
    )


@frees_scratch
def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = lake_upkeep.DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Stream the investment topic into the lake in batches, then compact the resulting small files."""
    job = Job(spark, data_dir, out_dir, deliveries=4)
    topics = [layout.INVESTMENT_TOPIC]
    for records_df in job.replay(
        filter_topics(job.table("avro_log"), topics), F.col("log_offset")
    ):
        route_topics(records_df, job.avro, topics, job.lake, job.progress("lake"))
    lake_upkeep.compact_files(job.lake.table("investment_data"), target_bytes)
    return _rows(job, "investment_data")


@frees_scratch
def erase_deleted_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the addiction lake table, then purge all row versions for people deleted at the source."""
    job = Job(spark, data_dir, out_dir)
    topics = [layout.ADDICTION_TOPIC]
    table = job.lake.table("addiction_data")
    if not table.exists():
        table.append(lake_rows(job.topic_changes(topics, "after")))
    for orphaned_dir in lake_upkeep.purge_deleted_rows(
        table, job.topic_changes(topics), job.lake.table("_erased")
    ):
        _log.warning(
            "the erasure is pending: delete %s, which has left the table, and run it again",
            orphaned_dir,
        )
    return _rows(job, "addiction_data")

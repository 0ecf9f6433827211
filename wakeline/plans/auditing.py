"""Jobs that audit captured changes and check for data loss."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import change_audit, history, merge, sketches, transactions
from wakeline.plans import layout
from wakeline.plans.job import Job, union_with_source
from wakeline.workspace import frees_scratch, map_concurrently, materialize

FIRST_COUNT_DAY = date(2025, 2, 1)
LAST_COUNT_DAY = date(2025, 2, 14)

# Shared CTE for queries on the main tables: their initial rows as snapshot reads, plus their change events.
MAIN_EVENTS_SQL = f"""
WITH events AS (
    SELECT DISTINCT source_table, row_id, op, lsn, commit_ts FROM wal_changes
    WHERE source_schema = 'public' AND source_table IN {layout.MAIN_TABLES}
    UNION ALL SELECT 'educational_data', id, 'r', NULL, NULL FROM educational_data
    UNION ALL SELECT 'addiction_data', id, 'r', NULL, NULL FROM addiction_data
    UNION ALL SELECT 'investment_data', id, 'r', NULL, NULL FROM investment_data
)"""


@frees_scratch
def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source transactions in the change feed to identify bulk and multi-table transactions."""
    return transactions.summarize_transactions(
        Job(spark, data_dir).table("wal_changes")
    )


TRANSACTION_SUMMARY_SQL = """
SELECT tx_id, min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ts) AS commit_ts, count(*) AS n_changes,
       count(*) FILTER (op = 'c') AS n_inserts, count(*) FILTER (op = 'u') AS n_updates,
       count(*) FILTER (op = 'd') AS n_deletes, count(DISTINCT (source_schema, source_table)) AS n_tables,
       count(DISTINCT (source_schema, source_table, row_id)) AS n_rows
FROM (SELECT DISTINCT ON (lsn) * FROM wal_changes) GROUP BY tx_id
"""


@frees_scratch
def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into groups of transactions that can be replayed in parallel without conflicts."""
    return transactions.assign_replay_groups(Job(spark, data_dir).table("wal_changes"))


@frees_scratch
def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of primary key changes back to each row's original id."""
    return history.resolve_original_ids(Job(spark, data_dir).table("wal_changes"))


KEY_CHANGE_LINEAGE_SQL = """
WITH RECURSIVE links AS (
    SELECT source_schema, source_table, row_id, arg_min(moved_from, lsn) AS former_id
    FROM wal_changes WHERE op = 'c' AND moved_from IS NOT NULL GROUP BY ALL
), reached AS (
    SELECT *, row_id AS original_id, 0::BIGINT AS n_moves
    FROM (SELECT source_schema, source_table, former_id AS row_id FROM links
          EXCEPT SELECT source_schema, source_table, row_id FROM links)
    UNION ALL
    SELECT l.source_schema, l.source_table, l.row_id, original_id, n_moves + 1 FROM reached r JOIN links l
    ON l.source_schema = r.source_schema AND l.source_table = r.source_table AND l.former_id = r.row_id
)
SELECT * EXCLUDE (former_id) FROM links LEFT JOIN reached USING (source_schema, source_table, row_id)
"""


@frees_scratch
def daily_row_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_COUNT_DAY,
    last_day: date = LAST_COUNT_DAY,
) -> DataFrame:
    """Count the live rows in each main table at the end of each day."""
    job = Job(spark, data_dir)
    return history.count_live_rows_per_day(
        job.main_tables(), job.main_feed(), first_day, last_day
    )


DAILY_ROW_COUNTS_SQL = f"""{MAIN_EVENTS_SQL}, days AS (
    SELECT unnest({list(layout.MAIN_TABLES)}) AS source_table, day::DATE AS count_day
    FROM generate_series(DATE '{FIRST_COUNT_DAY}', DATE '{LAST_COUNT_DAY}', INTERVAL 1 DAY) series (day)
), states AS (
    SELECT DISTINCT ON (d.source_table, count_day, row_id) d.*, op FROM days d JOIN events e
    ON e.source_table = d.source_table AND (lsn IS NULL OR (commit_ts AT TIME ZONE 'UTC')::DATE <= count_day)
    ORDER BY lsn DESC NULLS LAST
), counts AS (
    SELECT source_table, count_day, count(*) FILTER (op != 'd') AS n_rows
    FROM days LEFT JOIN states USING (source_table, count_day) GROUP BY ALL
)
SELECT *, n_rows - coalesce(lag(n_rows) OVER (PARTITION BY source_table ORDER BY count_day),
       (SELECT count(*) FROM events WHERE lsn IS NULL AND source_table = counts.source_table)) AS net_change
FROM counts
"""


@frees_scratch
def approx_changed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each table's daily and cumulative distinct changed rows."""
    job = Job(spark, data_dir, out_dir)
    sketch_table = job.lake.table("changed_row_sketches").replace(
        sketches.build_daily_row_sketches(job.table("wal_changes"))
    )
    return sketches.estimate_changed_rows_per_day(sketch_table.read())


@frees_scratch
def invalid_change_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that cannot be applied: inserts of existing rows, and updates or deletes of missing rows."""
    job = Job(spark, data_dir)
    return change_audit.find_invalid_changes(job.main_tables(), job.main_feed())


INVALID_CHANGE_SEQUENCES_SQL = f"""{MAIN_EVENTS_SQL}
SELECT source_table, row_id, lsn, lag(lsn) OVER in_order AS previous_lsn,
       CASE op WHEN 'c' THEN 'insert_existing' WHEN 'u' THEN 'update_absent' ELSE 'delete_absent' END AS problem
FROM events WINDOW in_order AS (PARTITION BY source_table, row_id ORDER BY lsn NULLS FIRST)
QUALIFY op != 'r' AND (op = 'c') = (lag(op, 1, 'd') OVER in_order != 'd')
"""


@frees_scratch
def changed_columns_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a column-level audit trail of the addiction topic's updates, with old and new values."""
    job = Job(spark, data_dir, out_dir)
    audit_trail = history.get_column_changes(
        job.topic_changes([layout.ADDICTION_TOPIC], "before", "after")
    )
    return job.lake.table("addiction_audit").replace(audit_trail).read()


@frees_scratch
def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes on topics with before images by comparing each to the row's previous after image."""
    job = Job(spark, data_dir)
    topics = [layout.EDUCATION_TOPIC, layout.ADDICTION_TOPIC]
    changes_by_topic = {
        topic: job.topic_changes([topic], "before", "after") for topic in topics
    }
    return union_with_source(
        map_concurrently(
            spark,
            lambda _, df: change_audit.find_before_image_mismatches(df),
            changes_by_topic,
        ),
        "topic",
    )


@frees_scratch
def reconcile_topics_with_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rows that differ between each topic and its source table, and write counts to ``_agreement``."""
    job = Job(spark, data_dir, out_dir)
    comparisons = {
        name: merge.reconcile_with_source(
            table, job.topic_changes([layout.MAIN_CONNECTOR.topic(name)], "after")
        )
        for name, table in job.main_tables().items()
    }
    reconciliation = materialize(union_with_source(comparisons))
    job.lake.table("_agreement").replace(
        merge.summarize_reconciliation(reconciliation, "table_name")
    )
    return reconciliation.where("problem IS NOT NULL")

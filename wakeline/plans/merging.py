"""Jobs that build current and historical table state from change data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import history, merge
from wakeline.operators.capture import TABLE_KEY_COLUMNS
from wakeline.operators.decoding import read_changes
from wakeline.operators.keys import split_by_key_validity
from wakeline.plans import layout
from wakeline.plans.job import Job
from wakeline.workspace import frees_scratch, materialize

RESTORE_POINT = datetime(2025, 2, 8, tzinfo=UTC)


@frees_scratch
def merge_changes_into_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the investment lake table."""
    job = Job(spark, data_dir, out_dir)
    name = "investment_data"
    target_table = job.lake.table(name)
    merge.merge_into(
        target_table,
        job.lake.table(f"_{name}_deletes"),
        job.feed_changes(name),
        start=job.table(name),
    )
    return target_table.read()


MERGE_CHANGES_INTO_TABLE_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (row_id) * FROM wal_changes
    WHERE source_schema = 'public' AND source_table = 'investment_data' ORDER BY lsn DESC
)
SELECT *, NULL::BIGINT AS last_lsn FROM investment_data WHERE id NOT IN (SELECT row_id FROM latest)
UNION ALL SELECT row_id, investment.*, lsn FROM latest WHERE op != 'd'
"""


@frees_scratch
def repair_table_from_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the merged investment table with incremental snapshot chunks to recover changes the feed missed.

    Writes the repaired table. Returns its rows plus the removed rows, each with the ``repair`` applied, if any.
    """
    job = Job(spark, data_dir, out_dir)
    name = "investment_data"
    merged_df = merge.merge_changes(job.table(name), job.feed_changes(name))
    reconciled_df = materialize(
        merge.repair_from_chunks(
            merged_df, job.feed_changes(name), job.table("investment_resnapshot")
        )
    )
    job.lake.table(name).replace(
        reconciled_df.where("NOT repair <=> 'removed'").drop("repair")
    )
    return reconciled_df


REPAIR_TABLE_FROM_CHUNKS_SQL = f"""
WITH merged AS (SELECT * EXCLUDE (last_lsn) FROM ({MERGE_CHANGES_INTO_TABLE_SQL})
), found AS (
    SELECT * EXCLUDE (entry_id, read_id, first_id, last_id, read_lsn, finished) FROM investment_resnapshot
    WHERE finished AND id IS NOT NULL
), wrong AS (
    SELECT id FROM ((FROM merged EXCEPT FROM found) UNION (FROM found EXCEPT FROM merged)) differing
    JOIN (SELECT DISTINCT first_id, last_id, read_lsn FROM investment_resnapshot WHERE finished)
      ON id BETWEEN first_id AND last_id
    WHERE NOT EXISTS (FROM wal_changes WHERE source_schema = 'public' AND source_table = 'investment_data'
                                         AND row_id = differing.id AND lsn > read_lsn)
)
SELECT *, if(id IN (FROM wrong), 'removed', NULL) AS repair FROM merged
WHERE id NOT IN (SELECT id FROM wrong SEMI JOIN found USING (id))
UNION ALL SELECT *, if(id IN (SELECT id FROM merged), 'corrected', 'restored') FROM found SEMI JOIN wrong USING (id)
"""


@frees_scratch
def current_rows_from_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the education table's current state using only its CDC topic."""
    job = Job(spark, data_dir, out_dir)
    current_df = merge.get_current_rows(
        job.topic_changes([layout.EDUCATION_TOPIC], "after")
    )
    schema = f"{layout.TABLE_SCHEMAS['educational_data']}, last_op string, last_lsn bigint, n_changes bigint"
    return job.lake.table("educational_data").replace(current_df).read_as(schema)


@frees_scratch
def soft_delete_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the addiction table with soft deletes, retaining each row's last known values."""
    job = Job(spark, data_dir, out_dir)
    name = "addiction_data"
    return (
        job.lake.table(name)
        .replace(merge.merge_with_soft_deletes(job.table(name), job.feed_changes(name)))
        .read()
    )


SOFT_DELETE_TABLE_SQL = """
WITH changes AS (FROM wal_changes WHERE source_schema = 'public' AND source_table = 'addiction_data'
), last_values AS (
    SELECT DISTINCT ON (id) * EXCLUDE (lsn)
    FROM (SELECT row_id AS id, addiction.*, lsn FROM changes WHERE op != 'd' UNION ALL BY NAME FROM addiction_data)
    ORDER BY lsn DESC NULLS LAST
), last_changes AS (SELECT DISTINCT ON (row_id) row_id AS id, op, commit_ts FROM changes ORDER BY lsn DESC)
SELECT * EXCLUDE (op, commit_ts), coalesce(op = 'd', false) AS is_deleted, if(op = 'd', commit_ts, NULL) AS deleted_ts
FROM last_values FULL JOIN last_changes USING (id)
"""


@frees_scratch
def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Reconstruct the education table as of a point in time."""
    job = Job(spark, data_dir)
    return merge.restore_as_of(
        job.table("educational_data"), job.feed_changes("educational_data"), moment
    )


TABLE_AS_OF_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (row_id) * FROM wal_changes
    WHERE source_schema = 'public' AND source_table = 'educational_data' AND commit_ts <= TIMESTAMPTZ '{RESTORE_POINT}'
    ORDER BY lsn DESC
)
FROM educational_data WHERE id NOT IN (SELECT row_id FROM latest)
UNION ALL SELECT row_id, education.* FROM latest WHERE op != 'd'
"""


@frees_scratch
def row_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the investment table, with a validity interval for each row version."""
    job = Job(spark, data_dir, out_dir)
    history_df = history.build_scd2_history(
        job.table("investment_data"), job.feed_changes("investment_data")
    )
    return job.lake.table("investment_history").replace(history_df).read()


ROW_HISTORY_SQL = """
SELECT id, count(*) FILTER (op IS DISTINCT FROM 'd') OVER in_order AS version_no, lsn AS from_lsn,
       commit_ts AS valid_from, lead(lsn) OVER in_order AS to_lsn, lead(commit_ts) OVER in_order AS valid_to,
       to_lsn IS NULL AS is_current, * EXCLUDE (id, lsn, commit_ts, op)
FROM (FROM investment_data UNION ALL BY NAME
      SELECT DISTINCT row_id AS id, lsn, commit_ts, op, investment.* FROM wal_changes
      WHERE source_schema = 'public' AND source_table = 'investment_data')
WINDOW in_order AS (PARTITION BY id ORDER BY lsn NULLS FIRST)
QUALIFY op IS DISTINCT FROM 'd'
"""


@frees_scratch
def history_from_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct each respondent's history from successive full loads of the survey."""
    job = Job(spark, data_dir, out_dir)
    loads_df = job.table("survey_loads")
    valid_df, rejected_df = split_by_key_validity(loads_df, "id", scope=["load_no"])
    job.lake.table("_left_out").replace(rejected_df)
    history_df = history.build_history_from_loads(
        valid_df, loads_df.agg(F.max("load_no")).first()[0]
    )
    return job.lake.table("respondent_history").replace(history_df).read()


HISTORY_FROM_LOADS_SQL = """
WITH runs AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY id, age, city, occupation, sleep_hours, work_pressure, savings,
                                           family_illness, depressed, survey_date ORDER BY load_no) AS run
    FROM survey_loads
    SEMI JOIN (SELECT id FROM survey_loads GROUP BY id HAVING count(*) = count(DISTINCT load_no)) USING (id)
), versions AS (
    SELECT min(load_no) AS first_load, max(load_no) AS last_load, * EXCLUDE (load_no) FROM runs GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY first_load))::INT AS version_no, first_load, last_load,
       last_load = (SELECT max(load_no) FROM survey_loads) AS is_current, * EXCLUDE (id, first_load, last_load, run)
FROM versions
"""


@frees_scratch
def net_changes_per_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each row's daily net change with its latest row image, partitioned by table and day."""
    job = Job(spark, data_dir, out_dir)
    image_cols = list(layout.FEED_IMAGE_COLUMNS.values())
    partition_cols = ["table_name", "commit_day"]
    net_df = history.net_changes(job.table("wal_changes"), *image_cols).withColumn(
        "table_name", F.concat_ws(".", *TABLE_KEY_COLUMNS)
    )
    # Rebalancing keeps the file count per partition low and, unlike repartitioning, splits skewed partitions.
    export_table = job.lake.table("net_changes", partition_cols).replace(
        net_df.hint("rebalance", *partition_cols)
    )
    return export_table.read().drop("table_name", *image_cols)


NET_CHANGES_PER_DAY_SQL = """
SELECT source_schema, source_table, row_id, (commit_ts AT TIME ZONE 'UTC')::DATE AS commit_day,
       CASE WHEN arg_min(op, lsn) = 'c' THEN 'c' WHEN arg_max(op, lsn) = 'd' THEN 'd' ELSE 'u' END AS net_op,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, count(DISTINCT lsn) AS n_changes
FROM wal_changes GROUP BY ALL HAVING arg_min(op, lsn) != 'c' OR arg_max(op, lsn) != 'd'
"""


@frees_scratch
def orders_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order using the product price in effect when the order was inserted."""
    records_df = Job(spark, data_dir).table("json_log")
    candidate_inserts_df = records_df.where(
        layout.SHOP_JSON_FORMAT.may_have_op(F.col("msg_value"), "c")
    )
    orders_df = read_changes(
        candidate_inserts_df, layout.SHOP_JSON_FORMAT, [layout.ORDERS_TOPIC], ["after"]
    )
    products_df = read_changes(
        records_df, layout.SHOP_JSON_FORMAT, [layout.PRODUCTS_TOPIC], ["after"]
    )
    return history.price_orders_as_of(orders_df, products_df)

"""Jobs that publish table snapshots, CDC events and application events to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import flatten_struct, union_all
from wakeline.operators import capture
from wakeline.operators.capture import PUBLISH_ORDER, Connector
from wakeline.operators.events import produce_events
from wakeline.operators.keys import split_by_key_validity
from wakeline.plans import layout
from wakeline.plans.job import Job
from wakeline.workspace import frees_scratch

_HEX_EXPRESSIONS = ("hex(msg_key) AS key_hex", "hex(msg_value) AS value_hex")


@frees_scratch
def snapshot_tables_to_avro_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the initial CDC snapshot of the main tables, with one framed Avro record per row."""
    job = Job(spark, data_dir, out_dir)
    messages_df = capture.encode_snapshots(
        job.main_tables(), job.avro, layout.MAIN_CONNECTOR, 0, layout.SNAPSHOT_TIME
    )
    published_df = job.topics.publish(messages_df)
    id_cols = (
        job.avro.decode(
            topic, F.when(F.col("topic") == topic, F.col("msg_key")), part="key"
        ).id
        for topic in layout.MAIN_TOPICS
    )
    return published_df.withColumn("id", F.coalesce(*id_cols)).selectExpr(
        "topic", "id", *_HEX_EXPRESSIONS
    )


@frees_scratch
def capture_changes_to_avro_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    connector: Connector = layout.MAIN_CONNECTOR,
) -> DataFrame:
    """Publish change events for the captured tables as framed Avro, with a tombstone after each delete."""
    job = Job(spark, data_dir, out_dir)
    messages_df = capture.encode_feed(
        job.table("wal_changes"), job.avro, connector, layout.FEED_IMAGE_COLUMNS
    )
    published_df = job.topics.publish(messages_df, PUBLISH_ORDER)
    return published_df.selectExpr(
        "topic", "lsn", "is_tombstone", "partition_no", "log_offset", *_HEX_EXPRESSIONS
    )


@frees_scratch
def cdc_table_routing(
    spark: SparkSession, data_dir: str, connector: Connector = layout.MAIN_CONNECTOR
) -> DataFrame:
    """Report which change feed tables match the include lists, their topics, and how many changes are excluded."""
    return capture.build_routing_report(
        Job(spark, data_dir).table("wal_changes"), connector
    )


CDC_TABLE_ROUTING_SQL = """
SELECT source_schema, source_table,
       source_schema = 'public' AND source_table IN ('educational_data', 'addiction_data', 'investment_data') captured,
       CASE WHEN captured THEN concat_ws('.', 'data_source', source_schema, source_table) END AS topic,
       count(DISTINCT lsn) AS n_changes,
       if(captured, n_changes + count(DISTINCT lsn) FILTER (op = 'd'), 0) AS n_records
FROM wal_changes GROUP BY source_schema, source_table
"""


def _read_loads_with_valid_keys(job: Job, *load_numbers: int) -> list[DataFrame]:
    """Read the given survey loads, excluding ids invalid in any of them. Rejected rows are written to ``_left_out``."""
    loads_df = job.table("survey_loads").where(F.col("load_no").isin(*load_numbers))
    valid_df, rejected_df = split_by_key_validity(loads_df, "id", scope=["load_no"])
    job.lake.table("_left_out").replace(rejected_df)
    return [
        valid_df.where(F.col("load_no") == load_no).drop("load_no")
        for load_no in load_numbers
    ]


@frees_scratch
def cdc_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_load: int = 2,
    new_load: int = 3,
) -> DataFrame:
    """Diff two survey loads to derive inserts, updates and deletes."""
    changes_df = capture.diff_tables(
        *_read_loads_with_valid_keys(Job(spark, data_dir, out_dir), old_load, new_load)
    )
    image_cols = (
        col
        for image in ("before", "after")
        for col in flatten_struct(changes_df, image, f"{image}_", ["id"])
    )
    return changes_df.select(F.col("row_id").alias("id"), "op", *image_cols)


CDC_CHANGES_SQL = r"""
WITH usable AS (
    FROM survey_loads SEMI JOIN (SELECT id FROM survey_loads WHERE load_no IN (2, 3)
                                 GROUP BY id HAVING count(*) = count(DISTINCT load_no)) USING (id)
), old_rows AS (SELECT * EXCLUDE (load_no) FROM usable WHERE load_no = 2
), new_rows AS (SELECT * EXCLUDE (load_no) FROM usable WHERE load_no = 3)
SELECT id, CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.* EXCLUDE (id), n.* EXCLUDE (id)
FROM (SELECT id, COLUMNS(* EXCLUDE (id)) AS "before_\0" FROM (FROM old_rows EXCEPT FROM new_rows)) o
FULL JOIN (SELECT id, COLUMNS(* EXCLUDE (id)) AS "after_\0" FROM (FROM new_rows EXCEPT FROM old_rows)) n USING (id)
"""


@frees_scratch
def survey_capture_to_wrapped_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of survey load 1 and its diff to load 2 as schema-wrapped JSON, with decimals as strings."""
    job = Job(spark, data_dir, out_dir)
    old_df, new_df = _read_loads_with_valid_keys(job, 1, 2)
    batches = [capture.snapshot(old_df), capture.diff_tables(old_df, new_df)]
    changes_df = union_all(
        capture.with_log_position(df, lsn, layout.SNAPSHOT_TIME)
        for lsn, df in enumerate(batches)
    )
    messages_df = capture.encode_changes(
        changes_df,
        layout.SURVEY_JSON_FORMAT,
        layout.SURVEY_CONNECTOR,
        layout.SURVEY_TABLE,
    )
    json_df = job.topics.publish(messages_df, PUBLISH_ORDER).select(
        F.col("msg_value").cast("string").alias("msg_text")
    )
    wire_schema = "id bigint, city string, depressed boolean, survey_date bigint, sleep_hours string, savings string"
    parsed = F.from_json(
        "msg_text",
        f"payload struct<op string, before struct<id bigint>, after struct<{wire_schema}>>",
    )
    return json_df.select("msg_text", F.inline(F.array(parsed.payload))).selectExpr(
        "coalesce(after.id, before.id) AS id",
        "op",
        "msg_text",
        "after.city",
        "after.depressed",
        "after.survey_date AS survey_date_micros",
        "after.sleep_hours AS sleep_hours_text",
        "after.savings AS savings_text",
    )


@frees_scratch
def signup_producer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate sign-up events against their Avro schema, publish them and return their partitions and offsets."""
    job = Job(spark, data_dir, out_dir)
    events_df = (
        job.table("user_signups").withColumnRenamed("user_id", "id").drop("received_ts")
    )
    published_df = produce_events(
        events_df, job.avro, job.topics, layout.SIGNUP_TOPIC, job.lake.quarantine
    )
    return published_df.selectExpr(
        "topic",
        "partition_no",
        "log_offset",
        "string(msg_key) AS user_id",
        *_HEX_EXPRESSIONS,
    )

"""Jobs that ingest topics into the data lake."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import (
    as_schema,
    create_empty_df,
    original_name,
    quoted,
    union_all,
)
from wakeline.operators import decoding
from wakeline.operators.dead_letters import REPLAY_COLUMN, replay_letters
from wakeline.operators.formats import AvroFormat, SelfDescribedJson
from wakeline.plans import layout
from wakeline.plans.job import Job, union_with_source
from wakeline.sources.lake import Lake
from wakeline.sources.registry import Registry
from wakeline.sources.topics import filter_topics, topic_to_table_name
from wakeline.streaming.ingest import consume_topic, route_topics
from wakeline.workspace import frees_scratch

POSITION_SCHEMA = "partition_no int, log_offset bigint"
_VALUE_LISTING_SCHEMA = f"topic string, {POSITION_SCHEMA}, column_name string, column_type string, value_text string"

REPLAY_TIMESTAMPS = (
    datetime(2025, 2, 3, tzinfo=UTC),
    datetime(2025, 2, 10, tzinfo=UTC),
)


def _union_lake_tables(
    lake: Lake, common_schema: str, schemas: Mapping[str, str]
) -> DataFrame:
    """Union several lake tables, filling missing columns with nulls."""
    return union_with_source(
        {
            name: lake.table(name).read_as(f"{common_schema}, {schema}")
            for name, schema in schemas.items()
        }
    )


def _unpivot_as_text(topic: str, df: DataFrame) -> DataFrame:
    value_structs = (
        F.struct(
            F.lit(original_name(field)),
            F.typeof(quoted(field.name)),
            F.col(quoted(field.name)).cast("string"),
        )
        for field in df.drop(*decoding.LINEAGE_COLUMNS).schema
    )
    unpivoted_df = df.select(
        F.lit(topic), "partition_no", "log_offset", F.inline(F.array(*value_structs))
    )
    return unpivoted_df.toDF(*as_schema(_VALUE_LISTING_SCHEMA).names)


def read_main_lake_rows(lake: Lake) -> DataFrame:
    """Return the rows of the three main lake tables with their table name, partition and offset."""
    return _union_lake_tables(
        lake,
        POSITION_SCHEMA,
        {name: layout.TABLE_SCHEMAS[name] for name in layout.MAIN_TABLES},
    )


@frees_scratch
def route_to_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream the three main Avro topics into one append-only lake table per source table."""
    job = Job(spark, data_dir, out_dir)
    records_df = job.archived_log("avro_log").stream(layout.MAIN_TOPICS)
    route_topics(
        records_df, job.avro, layout.MAIN_TOPICS, job.lake, job.progress("lake"), strict
    )
    return read_main_lake_rows(job.lake)


@frees_scratch
def json_shop_to_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the schemaless JSON topics for customers, products and orders into typed lake tables."""
    job = Job(spark, data_dir, out_dir)
    records_df = job.archived_log("json_log").stream(layout.SHOP_TOPICS)
    route_topics(
        records_df,
        layout.SHOP_JSON_FORMAT,
        layout.SHOP_TOPICS,
        job.lake,
        job.progress("lake"),
    )
    schemas = {
        topic_to_table_name(topic): schema
        for topic, schema in layout.SHOP_ROW_SCHEMAS.items()
    }
    return _union_lake_tables(
        job.lake, f"{POSITION_SCHEMA}, op string, lsn bigint", schemas
    )


@frees_scratch
def json_survey_to_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the schema-wrapped JSON survey topic into the lake, decoding its decimals and timestamps."""
    job = Job(spark, data_dir, out_dir)
    topics = [layout.SURVEY_TOPIC]
    records_df = job.archived_log("json_log").stream(topics)
    route_topics(
        records_df, layout.SURVEY_JSON_FORMAT, topics, job.lake, job.progress("lake")
    )
    schema = f"{POSITION_SCHEMA}, op string, id bigint, {layout.SURVEY_SCHEMA}"
    return job.lake.table(layout.SURVEY_TABLE).read_as(schema)


@frees_scratch
def self_described_json_to_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = "pg.public.",
) -> DataFrame:
    """Stream JSON topics for unknown tables into the lake, using the schemas embedded in the messages.

    The tables can have arbitrary schemas, so the result is unpivoted to one row per value, cast to string.
    """
    job = Job(spark, data_dir, out_dir)
    log = job.archived_log("json_log")
    if topics := log.topics(prefix):
        route_topics(
            log.stream(topics),
            SelfDescribedJson(),
            topics,
            job.lake,
            job.progress("lake"),
        )
    tables = {topic: job.lake.table(topic_to_table_name(topic)) for topic in topics}
    unpivoted_dfs = (
        _unpivot_as_text(topic, table.read())
        for topic, table in tables.items()
        if table.exists()
    )
    return union_all([create_empty_df(spark, _VALUE_LISTING_SCHEMA), *unpivoted_dfs])


@frees_scratch
def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = REPLAY_TIMESTAMPS,
) -> DataFrame:
    """Ingest records that may arrive before their schema, then replay the dead letters as schemas are registered.

    Replay n uses the registry as of the n-th timestamp in ``moments``. Returns all lake rows and remaining dead letters.
    """
    job = Job(spark, data_dir, out_dir)
    topics = [layout.EDUCATION_TOPIC, layout.INVESTMENT_TOPIC]
    registry = Registry(
        lambda: union_all(
            [job.table("registry_entries"), job.table("late_registry_entries")]
        )
    )
    log = job.archived_log("late_schema_log")
    max_msg_ts = log.records().agg(F.max("msg_ts")).toArrow()[0][0].as_py()
    ingest_format = AvroFormat(
        registry.as_of(max_msg_ts) if max_msg_ts else registry, as_published=True
    )
    route_topics(
        log.stream(topics), ingest_format, topics, job.lake, job.progress("lake")
    )
    for replay_no, replay_ts in enumerate(moments, 1):
        replay_letters(
            job.lake.quarantine,
            AvroFormat(registry.as_of(replay_ts)),
            job.lake,
            label=str(replay_no),
        )

    row_schemas = [
        f"id bigint, {layout.EDUCATION_SCHEMA}, exam_board string",
        f"id bigint, {layout.INVESTMENT_SCHEMA}, annual_fee decimal(12,2)",
    ]
    dfs_by_topic = {
        topic: job.lake.table(topic_to_table_name(topic)).read_as(
            f"{POSITION_SCHEMA}, {REPLAY_COLUMN} int, {schema}"
        )
        for topic, schema in zip(topics, row_schemas, strict=True)
    }
    ingested_df = union_with_source(dfs_by_topic, "topic").withColumnRenamed(
        REPLAY_COLUMN, "replay_no"
    )
    dlq_df = job.lake.quarantine.read_as(
        f"topic string, {POSITION_SCHEMA}, status string, replay_no int, reason string"
    )
    status_expr = "CASE WHEN reason IS NOT NULL THEN 'dead' WHEN replay_no IS NULL THEN 'ingested' ELSE 'replayed' END"
    return union_all([dlq_df, ingested_df]).withColumn("status", F.expr(status_expr))


@frees_scratch
def signup_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = "signups",
) -> DataFrame:
    """Consume the sign-up topic as a consumer group, stopping and resuming between two batches."""
    job = Job(spark, data_dir, out_dir, deliveries=2)
    topic = layout.SIGNUP_TOPIC
    table = job.lake.table(group)
    for records_df in job.replay(
        filter_topics(job.table("avro_log"), [topic]), F.col("log_offset")
    ):
        consume_topic(
            records_df,
            job.avro,
            topic,
            decoding.flat_events,
            table,
            job.lake.quarantine,
            job.progress(group),
        )
    return table.read()


@frees_scratch
def education_change_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = "education_changes",
) -> DataFrame:
    """Decode the education topic's keys and full CDC envelopes, each with the schema referenced in its header."""
    job = Job(spark, data_dir, out_dir)
    topic = layout.EDUCATION_TOPIC
    flatten = partial(
        decoding.flat_envelopes,
        key_id=job.avro.decode(topic, F.col("msg_key"), part="key").id,
    )
    records_df = job.archived_log("avro_log").stream([topic])
    table = job.lake.table(group)
    consume_topic(
        records_df,
        job.avro,
        topic,
        flatten,
        table,
        job.lake.quarantine,
        job.progress(group),
    )
    row_fields = [
        field.strip() for field in layout.TABLE_SCHEMAS["educational_data"].split(",")
    ]
    images_schema = ", ".join(
        f"{image}_{field}" for image in ("before", "after") for field in row_fields
    )
    envelope_schema = (
        f"op string, lsn bigint, tx_id bigint, commit_ts timestamp, {images_schema}"
    )
    return table.read_as(f"{POSITION_SCHEMA}, key_id bigint, {envelope_schema}")


@frees_scratch
def after_image_null_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the addiction topic's after images to the lake, writing each delete and tombstone as a row of nulls."""
    job = Job(spark, data_dir, out_dir)
    topic = layout.ADDICTION_TOPIC
    messages_df = decoding.decode(
        job.table("avro_log"), job.avro, [topic], ["after"]
    ).messages(topic)
    table = job.lake.table("addiction_data").append(
        decoding.select_after_images_with_nulls(messages_df)
    )
    return table.read_as(layout.TABLE_SCHEMAS["addiction_data"])

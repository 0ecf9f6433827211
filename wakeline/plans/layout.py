"""Data directory layout: input tables, each stored as ``<name>.parquet``, and the topics in the Avro and JSON logs."""

from datetime import UTC, datetime

from wakeline.operators.capture import Connector
from wakeline.operators.formats import JsonFormat
from wakeline.sources.registry import ENTRY_SCHEMA
from wakeline.sources.topics import RECORD_SCHEMA

# Source table schemas, excluding the id column. The education CSV file has no study_mode column.
EDUCATION_CSV_SCHEMA = """
    full_name string, age bigint, education_level string, major string, year_started bigint,
    year_completed bigint, institution_type string, average_grade double"""
EDUCATION_SCHEMA = f"{EDUCATION_CSV_SCHEMA}, study_mode string"
ADDICTION_SCHEMA = """
    full_name string, age bigint, home_state string, frequency_of_use string, years_using bigint,
    tried_quitting string, treatment_sought string, employment_status string, education_level string,
    family_history string"""
INVESTMENT_SCHEMA = """
    investor_name string, age bigint, home_state string, investment_type string, years_experience bigint,
    portfolio_value bigint, risk_preference string, recent_investment string, returns_pct bigint,
    active_investments bigint"""
SURVEY_SCHEMA = """
    age bigint, city string, occupation string, sleep_hours decimal(4,2), work_pressure bigint,
    savings decimal(20,8), family_illness boolean, depressed boolean, survey_date timestamp_ntz"""

TABLE_SCHEMAS = {
    # Source database snapshot as of SNAPSHOT_TIME, and the subsequent change feed.
    "educational_data": f"id bigint, {EDUCATION_SCHEMA}",
    "addiction_data": f"id bigint, {ADDICTION_SCHEMA}",
    "investment_data": f"id bigint, {INVESTMENT_SCHEMA}",
    "wal_changes": f"""
        lsn bigint, tx_id bigint, commit_ts timestamp, source_schema string, source_table string, op string,
        row_id bigint, moved_from bigint, education struct<{EDUCATION_SCHEMA}>,
        addiction struct<{ADDICTION_SCHEMA}>, investment struct<{INVESTMENT_SCHEMA}>""",
    # Archived topics and the schema registry.
    "avro_log": RECORD_SCHEMA,
    "json_log": RECORD_SCHEMA,
    "registry_entries": ENTRY_SCHEMA,
    # Later records, some published before their schema was registered, and the late-registered schemas.
    "late_schema_log": RECORD_SCHEMA,
    "late_registry_entries": f"{ENTRY_SCHEMA}, registered_ts timestamp",
    # Incremental snapshot of the investment table, read in id-range chunks while the change feed was running.
    "investment_resnapshot": f"""
        entry_id bigint, read_id bigint, first_id bigint, last_id bigint, read_lsn bigint, finished boolean,
        id bigint, {INVESTMENT_SCHEMA}""",
    # CSV exports with mixed date formats; each record includes its source file path.
    "dated_csv_records": "record_id bigint, file_id bigint, raw_text string, file_path string, header_line string",
    # A directory tree of CSV files, and downloaded ZIP archives with additional CSV files.
    "csv_files": "file_id bigint, file_path string, header_line string",
    "csv_records": "record_id bigint, file_id bigint, raw_text string",
    "zip_archives": "archive_id bigint, archive_path string, zip_bytes binary",
    # Successive full loads of a wellbeing survey, and sign-up events before serialization.
    "survey_loads": f"load_no int, id bigint, {SURVEY_SCHEMA}",
    "user_signups": "user_id string, email string, full_name string, signup_ts timestamp, received_ts timestamp",
}

SNAPSHOT_TIME = datetime(2025, 2, 1, tzinfo=UTC)

# Maps each main table to the change feed column that holds its row images.
FEED_IMAGE_COLUMNS = {
    "educational_data": "education",
    "addiction_data": "addiction",
    "investment_data": "investment",
}
MAIN_TABLES = tuple(FEED_IMAGE_COLUMNS)

# Topics in the Avro log: CDC events for the main tables, and sign-up events.
MAIN_CONNECTOR = Connector(
    "data_source", "data", ["public"], [f"public.{table}" for table in MAIN_TABLES]
)
MAIN_TOPICS = EDUCATION_TOPIC, ADDICTION_TOPIC, INVESTMENT_TOPIC = tuple(
    map(MAIN_CONNECTOR.topic, MAIN_TABLES)
)
SIGNUP_TOPIC = "users.avro"

# Shop topics in the JSON log. Messages have no schema/payload wrapper.
SHOP_CONNECTOR = Connector("debezium", "shop")
SHOP_ROW_SCHEMAS = {
    SHOP_CONNECTOR.topic(
        "customers"
    ): "id bigint, full_name string, email string, city string",
    SHOP_CONNECTOR.topic(
        "products"
    ): "id bigint, title string, category string, price_cents bigint",
    SHOP_CONNECTOR.topic(
        "orders"
    ): "id bigint, customer_id bigint, product_id bigint, quantity bigint, status string",
}
SHOP_TOPICS = CUSTOMERS_TOPIC, PRODUCTS_TOPIC, ORDERS_TOPIC = tuple(SHOP_ROW_SCHEMAS)
SHOP_JSON_FORMAT = JsonFormat(SHOP_ROW_SCHEMAS)

# Wellbeing survey topic in the JSON log. Messages have a schema/payload wrapper, and tombstones are disabled.
SURVEY_CONNECTOR = Connector("pg", "data", tombstones=False)
SURVEY_TABLE = "kaggle_wellbeing_survey"
SURVEY_TOPIC = SURVEY_CONNECTOR.topic(SURVEY_TABLE)
SURVEY_JSON_FORMAT = JsonFormat(
    {SURVEY_TOPIC: f"id bigint, {SURVEY_SCHEMA}"}, wrapped=True
)

"""Jobs that check the data quality of loaded tables and impute missing answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import models, quality
from wakeline.operators.keys import split_by_key_validity
from wakeline.plans import layout
from wakeline.plans.job import Job, union_with_source
from wakeline.workspace import frees_scratch, allocate_unique_path


@frees_scratch
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the source tables: row, null and distinct counts, and value ranges."""
    return union_with_source(
        {
            name: quality.profile_columns(df)
            for name, df in Job(spark, data_dir).main_tables().items()
        }
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
           count(DISTINCT value) AS n_distinct, min(number) FILTER (isfinite(number)) AS min_value,
           max(number) FILTER (isfinite(number)) AS max_value, avg(number) FILTER (isfinite(number)) AS mean_value,
           if({dtype == "string"}, max(length(value::TEXT))::INT, NULL) AS max_length,
           if({dtype == "string"}, count(*) FILTER (value::TEXT LIKE ' %' OR value::TEXT LIKE '% '), NULL) AS n_padded
    FROM (SELECT {name} AS value, {"NULL" if dtype == "string" else name}::DOUBLE AS number FROM {table})"""
    for table in layout.MAIN_TABLES
    for name, dtype in map(str.split, layout.TABLE_SCHEMAS[table].split(","))
)


@frees_scratch
def education_rule_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid education rows to the lake, quarantine the rest and return one row per rule violation."""
    job = Job(spark, data_dir, out_dir)
    valid_df, rejected_df = quality.split_by_rules(
        job.table("educational_data"), quality.build_education_rules()
    )
    job.lake.table("educational_data").replace(valid_df)
    return (
        job.lake.quarantine.replace(rejected_df)
        .read()
        .select("id", F.explode("broken_rules").alias("rule_name"))
    )


EDUCATION_RULE_CHECKS_SQL = """
SELECT id, rule_name FROM (
    SELECT id, trim(coalesce(full_name, ''), ' ') != '' AS name_present, age BETWEEN 18 AND 60 AS age_range,
           education_level IN ('Primary', 'Secondary', 'Tertiary') AS level_known,
           institution_type IN ('Public', 'Private') AS institution_known,
           year_completed::HUGEINT - year_started BETWEEN 2 AND 6 AS duration_range,
           average_grade BETWEEN 0 AND 4 AND NOT isnan(average_grade) AS grade_range
    FROM educational_data
) UNPIVOT (holds FOR rule_name IN (COLUMNS(* EXCLUDE (id)))) WHERE NOT holds
"""


@frees_scratch
def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows from repeated loads or inserts that differ only in their serial id."""
    return union_with_source(
        {
            name: quality.find_duplicates(df)
            for name, df in Job(spark, data_dir).main_tables().items()
        }
    )


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest(ids) AS id, list_min(ids) AS first_id, len(ids) AS group_size
    FROM (SELECT * EXCLUDE (id), list(id) AS ids FROM {table} GROUP BY ALL) WHERE len(ids) > 1"""
    for table in layout.MAIN_TABLES
)

DRIFT_COLUMNS = (
    "age",
    "city",
    "occupation",
    "work_pressure",
    "family_illness",
    "depressed",
)


@frees_scratch
def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between consecutive survey loads."""
    return quality.compute_load_drift(
        Job(spark, data_dir).table("survey_loads"), DRIFT_COLUMNS
    )


LOAD_DRIFT_SQL = f"""
WITH shares AS (
    SELECT load_no, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY load_no, column_name) AS share
    FROM (SELECT load_no, unnest({list(DRIFT_COLUMNS)}) AS column_name,
                 unnest([{", ".join(f"coalesce('=' || {name}, 'null')" for name in DRIFT_COLUMNS)}]) AS value
          FROM survey_loads)
    GROUP BY load_no, column_name, value
)
SELECT load_no, column_name, sum(abs(coalesce(this.share, 0) - coalesce(past.share, 0))) / 2 AS distance,
       count(*) - count(past.share) AS n_new_values, count(*) - count(this.share) AS n_lost_values
FROM shares this FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM shares) past
USING (load_no, column_name, value)
GROUP BY load_no, column_name HAVING count(this.share) > 0 AND count(past.share) > 0
"""


@frees_scratch
def survey_depression_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier for ``depressed`` on the first survey load, save the model and score the third load."""
    job = Job(spark, data_dir, out_dir)
    train_df, scoring_df = (
        job.table("survey_loads").where(F.col("load_no") == load_no)
        for load_no in (1, 3)
    )
    feature_cols = ["age", "sleep_hours", "work_pressure", "family_illness"]
    model = models.fit_binary_classifier(train_df, F.col("depressed"), feature_cols)
    model.save(allocate_unique_path(f"{job.out_dir}/models", "depression"))
    valid_df, _ = split_by_key_validity(scoring_df, "id")
    train_ids_df = train_df.select("id", F.lit(False).alias("is_new")).distinct()
    return (
        models.score(model, valid_df)
        .select("id", "probability")
        .join(train_ids_df, "id", "left")
        .fillna(True)
    )


@frees_scratch
def treatment_answer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for ``treatment_sought`` on the labelled addiction rows, then score all rows."""
    addiction_df = Job(spark, data_dir).table("addiction_data")
    label = models.parse_yes_no(F.col("treatment_sought"))
    categorical_cols = [
        "frequency_of_use",
        "tried_quitting",
        "employment_status",
        "family_history",
    ]
    model = models.fit_binary_classifier(
        addiction_df, label, ["years_using"], categorical_cols
    )
    return models.score(model, addiction_df).select(
        "id", label.isNotNull().alias("is_labelled"), "probability"
    )

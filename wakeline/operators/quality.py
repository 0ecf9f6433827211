"""Data quality checks for loaded tables: control totals, profiling, validation rules, duplicates and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from wakeline.functions.columns import exact_sum, finite_or_null, original_name, quoted
from wakeline.functions.utc import SECOND, floor_divide, local_to_micros
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.skew import join_salted, join_broadcast_or_salted
from wakeline.sources import generators


def _control_total(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    match field.dataType:
        case DoubleType():
            return F.coalesce(F.sum(value), F.lit(0.0))
        case StringType():
            value = F.length(value)
        case TimestampNTZType():
            value = floor_divide(local_to_micros(value), SECOND)
    return exact_sum(value).cast("double")


def compute_control_totals(df: DataFrame, key: str | None = None) -> DataFrame:
    """Compute one row of control totals per column in a single scan, to reconcile a load with its source.

    ``total`` sums numbers, epoch seconds, string lengths or true values. If ``key`` is given, ``id_sum``
    sums it over the rows where the column is not null, to check that values stayed in the right rows.
    """

    def build_metrics(column_no: int, field: StructField) -> Column:
        name = quoted(field.name)
        id_sum = (
            [
                F.expr(
                    f"coalesce(sum(IF({name} IS NULL, 0, {quoted(key)})), 0) AS id_sum"
                )
            ]
            if key
            else []
        )
        return F.struct(
            F.lit(original_name(field)).alias("column_name"),
            F.expr(f"{column_no} AS column_no"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({name} IS NULL) AS n_nulls"),
            *id_sum,
            _control_total(field).alias("total"),
        )

    metrics = F.array(
        *(
            build_metrics(column_no, field)
            for column_no, field in enumerate(df.schema, 1)
        )
    )
    return df.agg(metrics.alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, numeric range and mean, and string lengths.

    All columns share one scan and one shuffle. Partial aggregation shuffles each distinct value once per task.
    """

    def to_value_struct(field: StructField) -> Column:
        name = quoted(field.name)
        data_type = field.dataType
        is_float = isinstance(data_type, FloatType | DoubleType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr(f"string({'NULL' if is_float else name}) AS text"),
            F.expr(
                f"double({name if isinstance(data_type, NumericType) else 'NULL'}) AS number"
            ),
        )

    value_counts = (
        df.select(F.inline(F.array(*map(to_value_struct, df.schema))))
        .groupBy("column_name", "text", "number")
        .count()
    )
    is_null = F.expr("text IS NULL AND number IS NULL")
    number = finite_or_null(F.col("number"))
    count = F.col("count")
    stats = value_counts.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(is_null, count)).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * count) / F.sum(F.when(number.isNotNull(), count))).alias(
            "mean_value"
        ),
        F.max(F.length("text")).alias("max_length"),
        F.sum(F.when(F.trim("text") != F.col("text"), count)).alias("n_padded"),
    )
    # Left join from the column names so that an empty table still yields one row per column.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    profile = column_names.join(stats, "column_name", "left").fillna(
        0, ["n_rows", "n_nulls", "n_distinct", "n_padded"]
    )
    is_string = F.col("column_name").isin(
        [name for name, type_name in df.dtypes if type_name == "string"]
    )
    return profile.withColumns(
        {name: F.when(is_string, F.col(name)) for name in ("max_length", "n_padded")}
    )


def build_education_rules() -> dict[str, Column]:
    """Return the validation rules for education rows, using the same ranges as the data generator."""
    duration = F.col("year_completed").cast("decimal(20,0)") - F.col("year_started")
    return {
        "name_present": F.coalesce(F.trim("full_name"), F.lit("")) != "",
        "age_range": F.col("age").between(*generators.AGES),
        "level_known": F.col("education_level").isin(*generators.EDUCATION_LEVELS),
        "institution_known": F.col("institution_type").isin(
            *generators.INSTITUTION_TYPES
        ),
        "duration_range": duration.between(*generators.STUDY_YEARS),
        "grade_range": F.col("average_grade").between(*generators.GRADES),
    }


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with their ``broken_rules``. A rule that evaluates to null passes."""
    broken_rules = F.array_compact(
        F.array(*(F.when(~condition, name) for name, condition in rules.items()))
    )
    return df.where(F.size(broken_rules) == 0), df.withColumn(
        "broken_rules", broken_rules
    ).where("size(broken_rules) > 0")


def find_duplicates(df: DataFrame, key: str = SERIAL_ID_COLUMN) -> DataFrame:
    """Return the keys of rows that are duplicates on all non-key columns, with ``first_id`` and ``group_size``."""
    rows = df.select(key, F.struct(*map(quoted, df.drop(key).columns)).alias("content"))
    groups = rows.groupBy("content").agg(
        F.min(key).alias("first_id"), F.count("*").alias("group_size")
    )
    return join_salted(
        rows, groups.where("group_size > 1"), ["content"], [key], "inner"
    ).drop("content")


def compute_load_drift(loads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's total variation ``distance`` from the previous load, and count new and lost values."""
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"), F.expr(f"string({quoted(name)}) AS value")
        )
        for name in columns
    )

    def pair_with_previous_load(counts: DataFrame, *keys: str) -> DataFrame:
        stacked = counts.selectExpr(
            *keys,
            "stack(2, load_no, count, 0L, load_no + 1, 0L, count) AS (load_no, now, past)",
        )
        return stacked.groupBy("load_no", *keys).agg(
            F.sum("now").alias("now"), F.sum("past").alias("past")
        )

    value_counts = (
        loads.select("load_no", F.inline(F.array(*value_structs)))
        .groupBy("load_no", "column_name", "value")
        .count()
    )
    load_sizes = pair_with_previous_load(loads.groupBy("load_no").count()).where(
        "now > 0 AND past > 0"
    )
    paired_counts = pair_with_previous_load(value_counts, "column_name", "value")
    with_totals = join_broadcast_or_salted(
        paired_counts,
        load_sizes.toDF("load_no", "n_now", "n_past"),
        ["load_no"],
        ["value"],
    )
    return with_totals.groupBy("load_no", "column_name").agg(
        F.expr("least(sum(abs(now / n_now - past / n_past)) / 2, 1) AS distance"),
        F.expr("count_if(past = 0) AS n_new_values"),
        F.expr("count_if(now = 0) AS n_lost_values"),
    )

"""Helpers for naming, transforming and comparing columns."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Column metadata key that stores the original source name of a renamed column.
HEADER_PROPERTY = "header"


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique, ignoring case, by appending underscores to later duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def alias_with_original_name(value: Column, name: str, source_name: str) -> Column:
    return value.alias(
        name, metadata={} if name == source_name else {HEADER_PROPERTY: source_name}
    )


def original_name(field: StructField) -> str:
    return field.metadata.get(HEADER_PROPERTY, field.name)


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def flatten_struct(
    df: DataFrame, struct_col: str, prefix: str = "", without: Sequence[str] = ()
) -> list[Column]:
    """Return the fields of a struct column as top-level columns."""
    names = [
        name for name in df.schema[struct_col].dataType.names if name not in without
    ]
    return [
        F.expr(f"{quoted(struct_col)}.{quoted(name)} AS {quoted(prefix + name)}")
        for name in names
    ]


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns of ``schema`` by name, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name, data_type):
        if source_types.get(name) == data_type:
            return quoted(name)
        return (
            (F.col(quoted(name)) if name in source_types else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(
        *(conform_column(field.name, field.dataType) for field in as_schema(schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame that can be evaluated without Python workers."""
    schema = as_schema(schema)
    values = pa.array(map(tuple, rows), pa.struct(to_arrow_schema(schema)))
    return (
        spark.createDataFrame(pa.Table.from_struct_array(values), schema)
        if len(values)
        else create_empty_df(spark, schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst inlines a projected expression into every filter it pushes down. It does not inline
    generator output, and filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def differing_fields(left: str, right: str, names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    mismatches = (
        F.when(F.expr(f"NOT {left}.{quoted(name)} <=> {right}.{quoted(name)}"), name)
        for name in names
    )
    return F.concat_ws(",", *mismatches)


def exact_sum(value: Column | str) -> Column:
    """Sum integers as decimals to avoid overflow, returning 0 if there are no values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def source_file() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )

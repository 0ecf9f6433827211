"""Serial ids and primary keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import quoted, union_all
from wakeline.operators.ordering import add_row_numbers_with_tiebreaker
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.workspace import materialize

SERIAL_ID_COLUMN = "id"

# Column metadata property that tells a database to enforce the column as the primary key.
KEY_PROPERTY = "primary_key"


def has_serial_id(columns: Sequence[str]) -> bool:
    return any(name.lower() == SERIAL_ID_COLUMN for name in columns)


def add_serial_id(
    df: DataFrame, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Append a sequential ``id`` column in the given order, unless one already exists (case-insensitive)."""
    if has_serial_id(df.columns):
        return df
    return add_row_numbers_with_tiebreaker(
        df, [], [quoted(name) for name in order_by], SERIAL_ID_COLUMN, start
    )


def find_key_violations(
    df: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``key`` values that are null or duplicated within ``scope``, with total and distinct row counts."""
    variants = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    counts = variants.groupBy(*scope, key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    violation = F.when(F.col(key).isNull(), "null_key").when(
        F.col("n_rows") > 1, "duplicate_key"
    )
    return counts.select(
        *scope, key, violation.alias("violation"), "n_rows", "n_variants"
    ).dropna(subset="violation")


def mark_primary_key(df: DataFrame, key: str = SERIAL_ID_COLUMN) -> DataFrame:
    """Mark a column (matched case-insensitively) as the primary key, without validating its values."""
    return df.withMetadata(
        next(name for name in df.columns if name.lower() == key.lower()),
        {KEY_PROPERTY: True},
    )


def validate_primary_keys(
    tables: Mapping[str, DataFrame], key: str = SERIAL_ID_COLUMN
) -> None:
    """Raise ``ValueError`` if ``key`` is null or duplicated in any table, checking all tables in one pass."""
    key_dfs = [
        df.select(F.lit(name).alias("table_name"), F.col(key).cast("string"))
        for name, df in tables.items()
    ]
    if key_dfs and (
        violation := find_key_violations(
            union_all(key_dfs), key, ["table_name"]
        ).first()
    ):
        raise ValueError(
            f"{key} is not a primary key of {violation[0]}: {violation[1]} occurs in {violation.n_rows} rows"
        )


def split_by_key_validity(
    df: DataFrame, key: str, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique, non-null ``key``, and the rest. A key duplicated in one scope is invalid in all."""
    duplicate_keys = (
        df.groupBy(*scope, key)
        .count()
        .where("count > 1")
        .select(key, F.lit(True).alias("_repeated"))
    )
    flagged = join_broadcast_or_salted(
        df, materialize(duplicate_keys.distinct()), [key], None, "left"
    )
    is_valid = F.col(key).isNotNull() & F.col("_repeated").isNull()
    columns = [quoted(name) for name in df.columns]
    return flagged.where(is_valid).select(*columns), flagged.where(~is_valid).select(
        *columns
    )

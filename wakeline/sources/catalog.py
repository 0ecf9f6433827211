"""Spark catalog tables that users can query and insert into with SQL."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType

from wakeline.files import Files
from wakeline.functions.columns import conform_to_schema, quoted
from wakeline.operators.keys import (
    SERIAL_ID_COLUMN,
    add_serial_id,
    has_serial_id,
    validate_primary_keys,
)
from wakeline.workspace import discard, allocate_unique_path

DEFAULT_NAMESPACE = "public"


def _cast_lossless(field: StructField, data_type: DataType) -> Column:
    """Cast a column to ``data_type``, raising an error for any value that does not round-trip."""
    value = F.col(quoted(field.name))
    converted = F.col(quoted(field.name)).try_cast(data_type)
    error_msg = F.concat(
        F.lit(f"{field.name} is {data_type.simpleString()} and cannot hold "),
        value.cast("string"),
    )
    return F.when(
        converted.try_cast(field.dataType).eqNullSafe(value), converted
    ).otherwise(F.raise_error(error_msg))


class Namespace:
    """A catalog schema. If missing, it is created at ``location``, or in the warehouse directory by default.

    Table locations are recorded in the schema's directory, so later sessions can find them without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_NAMESPACE,
        location: str | None = None,
    ):
        self.spark, self.name = spark, name
        if location:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION :location",
                {"location": location},
            )
        else:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)}")
        self.location = spark.catalog.getDatabase(quoted(name)).locationUri.rstrip("/")
        self._files, self._records = (
            Files(spark, self.location),
            f"{self.location}/_tables",
        )
        self._written: dict[str, str] = {}
        for metadata_dir in (
            f"{self._records}/{table}" for table in self._files.names(self._records)
        ):
            for latest_version in self._files.names(metadata_dir)[-1:]:
                self._register(
                    **json.loads(
                        self._files.read_text(f"{metadata_dir}/{latest_version}")
                    )
                )

    def _full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def _is_managed(self, table: str) -> bool:
        name = self._full_name(table)
        catalog = self.spark.catalog
        return (
            catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL"
        )

    def _register(self, table: str, folder: str, schema: dict) -> None:
        name = self._full_name(table)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name,
                f"{self.location}/{folder}",
                "parquet",
                StructType.fromJson(schema),
            )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._full_name(table))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's schema and rows, and return the table.

        The rows are written to a new directory first, so they may come from a query on the table itself, and a failed
        write leaves the table unchanged. If the catalog update is interrupted, the next session completes it.
        """
        if self._is_managed(table):
            raise ValueError(
                f"{table} is not an external table, so replacing it would destroy it; drop it first"
            )
        data_dir = allocate_unique_path(self.location, f"table-{table}")
        metadata_dir = f"{self._records}/table-{table.lower()}"
        rows.write.parquet(data_dir)
        metadata = {
            "table": table,
            "folder": data_dir.rpartition("/")[2],
            "schema": rows.schema.jsonValue(),
        }
        self._files.write_text(
            f"{metadata_dir}/{len(self._files.names(metadata_dir)):010}",
            json.dumps(metadata),
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full_name(table)}")
        self._register(**metadata)
        if table in self._written:
            discard(self.spark, self._written[table])
        self._written[table] = data_dir
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows by column name, leaving existing rows unchanged, and return the inserted rows.

        Omitted columns are null, except the serial ID, which continues from the table's maximum in
        ``order_by`` order. Only ``order_by`` columns may be absent from the table's schema. Null or
        duplicate IDs and lossy casts are rejected before any row is inserted.
        """
        target = self.read(table)
        canonical_names = {name.lower(): name for name in target.columns}
        if unknown_cols := [
            name
            for name in rows.columns
            if name.lower() not in canonical_names and name not in order_by
        ]:
            raise ValueError(
                f"{self._full_name(table)} has no column {', '.join(unknown_cols)}"
            )
        if SERIAL_ID_COLUMN in canonical_names and not has_serial_id(rows.columns):
            max_id = target.agg(
                F.max(F.col(SERIAL_ID_COLUMN).try_cast("bigint"))
            ).first()[0]
            with_ids = add_serial_id(
                rows, order_by, start=1 if max_id is None else max_id + 1
            )
        else:
            with_ids = rows
        renamed = with_ids.toDF(
            *(canonical_names.get(name.lower(), name) for name in with_ids.columns)
        )
        types = {field.name: field.dataType for field in target.schema}
        input_fields = (
            field
            for field in renamed.schema
            if field.name in types and field.dataType != NullType()
        )
        fields_to_cast = [
            field for field in input_fields if field.dataType != types[field.name]
        ]
        converted = renamed.withColumns(
            {
                field.name: _cast_lossless(field, types[field.name])
                for field in fields_to_cast
            }
        )
        new_rows = conform_to_schema(converted, target.schema)
        if SERIAL_ID_COLUMN in canonical_names and with_ids is rows:
            conflicting_ids = target.select(SERIAL_ID_COLUMN).join(
                new_rows, SERIAL_ID_COLUMN, "semi"
            )
            validate_primary_keys(
                {table: new_rows.select(SERIAL_ID_COLUMN).union(conflicting_ids)}
            )
        new_rows.write.insertInto(self._full_name(table))
        return new_rows

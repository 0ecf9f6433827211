"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from wakeline.operators.keys import KEY_PROPERTY, SERIAL_ID_COLUMN
from wakeline.workspace import collect_metadata, is_local_mode

URL_SETTING = "spark.wakeline.database.url"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_table_name(table: str) -> str:
    return ".".join(map(_quote_identifier, table.split(".")))


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the credentials; ``connections`` limits how many tasks connect at once.

    Table names, optionally schema-qualified, and column names are quoted and therefore case-sensitive.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    _replacing: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of_session(
        cls, spark: SparkSession, embedded_name: str = "wakeline"
    ) -> "Database":
        """Return the database configured for the session, falling back to an embedded one in local mode.

        The embedded database is held in this process's memory, so it cannot be used on a cluster.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{embedded_name};create=true")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's schema and rows, and return the table. ``mark_primary_key`` columns form its primary key.

        Rows are written to a staging table, which is swapped in within a single transaction. A failed write,
        a primary key violation or duplicates from a task retry therefore leave the target table unchanged.
        """
        schema, dot, name = table.rpartition(".")
        staging_table = f"{schema}{dot}staged_{uuid.uuid4().hex[:16]}"
        keys = [
            _quote_identifier(column.name)
            for column in rows.schema
            if column.metadata.get(KEY_PROPERTY)
        ]
        alter_clauses = [f"ALTER COLUMN {key} SET NOT NULL" for key in keys]
        alter_clauses += [f"ADD PRIMARY KEY ({', '.join(keys)})"] if keys else []
        rename_template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._replacing:
            try:
                self._write(staging_table, rows, "errorifexists")
                if self._count(staging_table) != rows.count():
                    raise RuntimeError(
                        f"a retried task wrote rows of {table} twice; run the job again"
                    )
                self._execute(
                    *(
                        f"ALTER TABLE {_quote_table_name(staging_table)} {clause}"
                        for clause in alter_clauses
                    ),
                    *self._dropping(table),
                    rename_template.format(
                        _quote_table_name(staging_table), _quote_identifier(name)
                    ),
                )
            finally:
                self._execute(*self._dropping(staging_table))
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Omitted columns get their database defaults."""
        self._write(table, rows, "append")

    def read(
        self,
        table: str,
        partition_column: str = SERIAL_ID_COLUMN,
        slices: int | None = None,
    ) -> DataFrame:
        """Read a whole table, in parallel range partitions if it has the integer column ``partition_column``.

        Equal-width ranges would be skewed when IDs are sparse, so the database selects every n-th ID as a
        partition bound. The first and last ranges are open-ended, and the first also includes null keys.
        """
        row_count = self._count(table)
        table = _quote_table_name(table)
        # Without a fetch size, some JDBC drivers load an entire partition at once.
        properties = {"fetchsize": "10000", **self.properties}
        table_df = self.spark.read.jdbc(self.url, table, properties=properties)
        integer_columns = {
            col.name.lower(): col.name
            for col in table_df.schema
            if isinstance(col.dataType, IntegralType)
        }
        if partition_column.lower() not in integer_columns:
            return table_df
        column = _quote_identifier(integer_columns[partition_column.lower()])
        stride = row_count // (slices or self.connections) + 1
        sorted_sql = f"SELECT {column} AS bound FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        numbered_sql = (
            f"SELECT bound, ROW_NUMBER() OVER () AS place FROM ({sorted_sql}) in_order"
        )
        bounds_df = self._query(
            f"SELECT bound FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0"
        )
        bounds = sorted(
            {int(row[0]) for row in collect_metadata(bounds_df, "slice bounds")}
        ) or [0]
        predicates = [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} > {low} AND {column} <= {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} > {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    def _count(self, table: str) -> int:
        return self._query(
            f"SELECT COUNT(*) AS n FROM {_quote_table_name(table)}"
        ).first()[0]

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        writer = rows.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, _quote_table_name(table), mode, dict(self.properties))

    def _dropping(self, table: str) -> list[str]:
        """Return the ``DROP TABLE`` statement if the table exists. Not every database supports ``IF EXISTS``."""
        try:
            self._execute(f"SELECT 1 FROM {_quote_table_name(table)} WHERE 1 = 0")
        except Py4JJavaError:
            return []
        return [f"DROP TABLE {_quote_table_name(table)}"]

    def _execute(self, *statements: str) -> None:
        """Execute statements that Spark's JDBC source does not support, in a single transaction."""
        java = self.spark._jvm.java
        connection_properties = java.util.Properties()
        connection_properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(
            self.url, connection_properties
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

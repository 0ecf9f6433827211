"""A schema registry backed by a table of registry API responses."""

import json
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.avro_schema import (
    Avro,
    SchemaError,
    parse_schema,
    find_compatibility_errors,
)
from wakeline.functions.columns import conform_to_schema
from wakeline.functions.utc import instant
from wakeline.sources.lake import LakeTable
from wakeline.workspace import collect_metadata

ENTRY_SCHEMA = "subject string, schema_version int, entry_json string"


class RegisteredSchema(NamedTuple):
    """One schema version of a subject. ``since`` is the registration time in epoch microseconds, if available."""

    subject: str
    version: int
    id: int
    text: str
    since: int | None = None

    @property
    def schema(self) -> Avro:
        return parse_schema(self.text)


def parse_entries(entries: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse entries into ``subject``, ``schema_version``, ``schema_id`` and ``schema_text``, plus any extra columns."""
    response = F.from_json("entry_json", "id bigint, schema string")
    schema_columns = response.id.alias("schema_id"), response.schema.alias(
        "schema_text"
    )
    return entries.select("subject", "schema_version", *schema_columns, *extra_columns)


class Registry:
    """Holds all schema versions of all subjects. ``load`` is called on each refresh to pick up new versions.

    Entries may have an optional ``registered_ts``; those without one are treated as having always existed.
    """

    def __init__(self, load: Callable[[], DataFrame]):
        self._load = load
        self.entries: tuple[RegisteredSchema, ...] = ()
        self.refresh()

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "Registry":
        return cls(
            lambda: spark.read.schema(ENTRY_SCHEMA).parquet(
                path, recursiveFileLookup=True
            )
        )

    def as_of(self, timestamp: datetime) -> "Registry":
        return Registry(
            lambda: self._dated().where(
                F.coalesce(F.col("registered_ts") <= instant(timestamp), F.lit(True))
            )
        )

    def refresh(self) -> None:
        rows = collect_metadata(
            parse_entries(self._dated(), F.unix_micros("registered_ts")),
            "registered schemas",
        )
        self.entries = tuple(
            sorted(
                {RegisteredSchema(*row) for row in rows},
                key=lambda entry: entry[:3],
                reverse=True,
            )
        )

    def _dated(self) -> DataFrame:
        return conform_to_schema(
            self._load(), f"{ENTRY_SCHEMA}, registered_ts timestamp"
        )

    def versions(self, subject: str) -> list[RegisteredSchema]:
        """Return the versions of a subject, newest first."""
        return [entry for entry in self.entries if entry.subject == subject]

    def newest(self, subject: str) -> RegisteredSchema:
        if not (versions := self.versions(subject)):
            raise SchemaError(f"the subject {subject} is not registered")
        return versions[0]

    def topics(self) -> list[str]:
        """Return the topics that have a value schema."""
        subjects = {
            entry.subject for entry in self.entries if entry.subject.endswith("-value")
        }
        return sorted(subject.removesuffix("-value") for subject in subjects)


class WritableRegistry(Registry):
    """A registry stored in a lake table, for topics whose schemas are derived from their source tables."""

    def __init__(self, table: LakeTable):
        self._table = table
        super().__init__(lambda: table.read_as(ENTRY_SCHEMA))

    def register(self, subject: str, schema_text: str) -> RegisteredSchema:
        """Register the subject's latest schema, which must be backward compatible with the previous version."""
        versions = self.versions(subject)
        if versions and versions[0].text == schema_text:
            return versions[0]
        if versions and (
            errors := find_compatibility_errors(
                parse_schema(schema_text), versions[0].schema
            )
        ):
            raise SchemaError(
                f"the new schema of {subject} cannot read the last one: "
                + "; ".join(errors)
            )
        version = versions[0].version + 1 if versions else 1
        entry = RegisteredSchema(
            subject,
            version,
            max((existing.id for existing in self.entries), default=0) + 1,
            schema_text,
        )
        entry_json = json.dumps(
            {
                "subject": subject,
                "version": version,
                "id": entry.id,
                "schema": schema_text,
            }
        )
        query = "SELECT ? AS subject, ? AS schema_version, ? AS entry_json"
        self._table.append(self._table.spark.sql(query, [subject, version, entry_json]))
        self.entries = tuple(sorted([entry, *self.entries], reverse=True))
        return entry

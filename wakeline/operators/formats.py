"""Topic wire formats (framed Avro and JSON) with a common interface.

``decode`` returns a value as a struct, or null if it cannot be decoded, in which case ``problem`` gives the reason.
``may_have_op`` is a cheap pre-filter on operation type that avoids needless decoding; it has no false negatives.
``for_records`` returns the format for a batch, which differs only if the schema is embedded in the messages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wakeline.functions import frames, json_schema, json_text
from wakeline.functions.avro_schema import (
    merge_reader_schema,
    derive_schema,
    project_schema,
    require_compatible_type,
)
from wakeline.functions.columns import as_schema, let
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.sources.lake import evolve
from wakeline.sources.registry import Registry, WritableRegistry
from wakeline.workspace import collect_metadata

# Snapshot read, insert, update and delete.
OPS = ("r", "c", "u", "d")


def _build_struct_type(**fields) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_envelope_schema(row_schema: StructType) -> StructType:
    """Build the CDC envelope schema for the given row schema."""
    string_type, long_type = StringType(), LongType()
    source = _build_struct_type(
        connector=string_type,
        name=string_type,
        ts_ms=long_type,
        db=string_type,
        schema=string_type,
        table=string_type,
        txId=long_type,
        lsn=long_type,
    )
    transaction = _build_struct_type(id=string_type, total_order=long_type)
    return _build_struct_type(
        before=row_schema,
        after=row_schema,
        source=source,
        op=string_type,
        ts_ms=long_type,
        transaction=transaction,
    )


@dataclass(frozen=True)
class AvroFormat:
    """Framed Avro with schemas registered under the subjects ``<topic>-key`` and ``<topic>-value``.

    With a writable registry, schemas are derived from the data and registered during encoding. Decimals are
    encoded as bytes unless ``decimals_as_text`` is set, and decode to decimals either way. ``keys`` overrides the
    default key column, ``id``, per topic. With ``as_published``, a record can only be decoded with a schema
    registered at or before its ``msg_ts``, so replaying an archive matches what a live consumer saw.
    """

    registry: Registry
    keys: Mapping[str, str] = field(default_factory=dict)
    decimals_as_text: bool = False
    as_published: bool = False

    def for_records(self, records: DataFrame) -> "AvroFormat":
        return self

    def key_column(self, topic: str) -> str:
        return self.keys.get(topic, SERIAL_ID_COLUMN)

    def known_schemas(self, refresh: bool = False) -> tuple:
        """Return the schemas used for decoding. Decode expressions become stale when these change."""
        if refresh:
            self.registry.refresh()
        return self.registry.entries

    def encode(
        self, topic: str, part: str, value: Column, data_type: StructType
    ) -> Column:
        """Encode a ``key`` or ``value`` with the subject's latest schema, which must be compatible with its columns."""
        subject = f"{topic}-{part}"
        if isinstance(self.registry, WritableRegistry):
            self.registry.register(
                subject,
                derive_schema(data_type, f"{topic}.{part}", self.decimals_as_text),
            )
        latest = self.registry.newest(subject)
        require_compatible_type(data_type, latest.schema)
        return frames.to_frame(value, latest.id, latest.schema)

    def decode(
        self,
        topic: str,
        raw: Column,
        fields: Sequence[str] | None = None,
        part: str = "value",
    ) -> Column:
        """Decode each frame from its writer schema to the merged reader schema, projected to ``fields`` if given."""
        subject = f"{topic}-{part}"
        self.registry.newest(subject)
        writer_schemas = {
            version.id: version.schema for version in self.registry.versions(subject)
        }
        projected = [
            schema if fields is None else project_schema(schema, fields)
            for schema in writer_schemas.values()
        ]
        raw = F.when(self._has_schema(subject, raw), raw) if self.as_published else raw
        return frames.from_frame(raw, writer_schemas, merge_reader_schema(projected))

    def may_have_op(self, raw: Column, op: str) -> Column:
        return raw.isNotNull()

    def problem(self, topic: str | None, raw: Column) -> Column:
        has_schema = self._has_schema(f"{topic}-value", raw)
        framing = frames.framing(raw)
        return (
            F.when(framing != "framed", framing)
            .when(has_schema, "bad_body")
            .otherwise("unknown_schema")
        )

    def _has_schema(self, subject: str, raw: Column) -> Column:
        versions = self.registry.versions(subject)
        is_registered = frames.schema_id(raw).isin([version.id for version in versions])
        for version in versions:
            if self.as_published and version.since is not None:
                is_registered &= (frames.schema_id(raw) != version.id) | (
                    F.unix_micros("msg_ts") >= version.since
                )
        return is_registered


@dataclass(frozen=True)
class JsonFormat:
    """CDC envelopes as JSON, either plain or ``wrapped`` with their schema.

    Decoding requires each topic's row schema in ``rows``. ``keys`` works as in ``AvroFormat``.
    """

    rows: Mapping[str, StructType | str] = field(default_factory=dict)
    wrapped: bool = False
    keys: Mapping[str, str] = field(default_factory=dict)

    def for_records(self, records: DataFrame) -> "JsonFormat":
        return self

    def key_column(self, topic: str) -> str:
        return self.keys.get(topic, SERIAL_ID_COLUMN)

    def known_schemas(self, refresh: bool = False) -> tuple:
        return ()

    def encode(
        self, topic: str, part: str, value: Column, data_type: StructType
    ) -> Column:
        text = json_text.to_json_text(value, data_type)
        text = (
            json_schema.wrap_with_schema(text, data_type, f"{topic}.{part}")
            if self.wrapped
            else text
        )
        return text.cast("binary")

    def decode(
        self, topic: str, raw: Column, fields: Sequence[str] | None = None
    ) -> Column:
        """Decode all fields regardless of ``fields``, since a type mismatch in any of them invalidates the message."""
        key = self.key_column(topic)
        envelope_schema = build_envelope_schema(as_schema(self.rows[topic]))

        def is_valid_change(message: Column) -> Column:
            change = message.payload if self.wrapped else message
            row_id = F.when(change.op == "d", change.before[key]).otherwise(
                change.after[key]
            )
            source = change.source
            return (
                change.op.isin(*OPS)
                & row_id.isNotNull()
                & source.lsn.isNotNull()
                & source.ts_ms.isNotNull()
            )

        if self.wrapped:
            return json_text.from_json_text(
                raw, _build_struct_type(payload=envelope_schema), is_valid_change
            ).payload
        return json_text.from_json_text(raw, envelope_schema, is_valid_change)

    def may_have_op(self, raw: Column, op: str) -> Column:
        """Search for the op code in both its literal and Unicode-escaped forms, which is far cheaper than parsing."""
        text = raw.cast("string")
        return text.contains(f'"{op}"') | text.contains(f'"\\u{ord(op):04x}"')

    def problem(self, topic: str | None, raw: Column) -> Column:
        return F.when(json_text.is_json(raw), "not_envelope").otherwise("not_json")


@dataclass(frozen=True)
class SelfDescribedJson(JsonFormat):
    """Wrapped JSON for tables with no declared schema: each message is decoded with its embedded schema.

    A message without a usable row schema cannot be decoded. Valid messages may add fields or widen
    types; any other type conflict makes decoding fail. ``descriptions`` holds the schemas of the current batch.
    """

    wrapped: bool = True
    descriptions: tuple[tuple[str, str], ...] = ()

    def for_records(self, records: DataFrame) -> "SelfDescribedJson":
        raw = F.col("msg_value")

        def collect_schemas(df: DataFrame) -> list[tuple[str, str]]:
            distinct = df.select(
                "topic", F.coalesce(json_schema.extract_row_schema(raw), F.lit(""))
            ).distinct()
            return sorted(
                tuple(pair)
                for pair in collect_metadata(distinct, "row types")
                if self._is_keyed(*pair)
            )

        schemas = collect_schemas(records)
        if len(schemas) > len(dict(schemas)):
            # A malformed message must not add a column or fail the stream with a schema conflict.
            decodable = (
                (F.col("topic") == pair[0]) & self._written_as(*pair, raw).isNotNull()
                for pair in schemas
            )
            schemas = collect_schemas(
                records.where(F.array_contains(F.array(*decodable), True))
            )
        return replace(self, descriptions=tuple(schemas))

    def known_schemas(self, refresh: bool = False) -> tuple:
        return self.descriptions

    def decode(
        self, topic: str, raw: Column, fields: Sequence[str] | None = None
    ) -> Column:
        versions = {
            text: json_schema.parse_field_specs(text)
            for name, text in self.descriptions
            if name == topic
        }
        if not versions:
            return F.lit(None).cast(
                build_envelope_schema(
                    _build_struct_type(**{self.key_column(topic): LongType()})
                )
            )
        merged_schema = reduce(
            evolve,
            (
                _build_struct_type(**{spec.name: spec.data_type for spec in specs})
                for specs in versions.values()
            ),
        )

        def cast_to_merged_schema(schema_json: str, message: Column) -> Column:
            for image_name, image in (
                ("before", message.before),
                ("after", message.after),
            ):
                decoded = {
                    spec.name.lower(): spec.restore(image[spec.name])
                    for spec in versions[schema_json]
                }
                values = (
                    decoded.get(target.name.lower(), F.lit(None))
                    .cast(target.dataType)
                    .alias(target.name)
                    for target in merged_schema
                )
                message = message.withField(
                    image_name, F.when(image.isNotNull(), F.struct(*values))
                )
            return message

        return F.coalesce(
            *(
                let(
                    self._written_as(topic, text, raw),
                    partial(cast_to_merged_schema, text),
                )
                for text in versions
            )
        )

    def _is_keyed(self, topic: str, schema_json: str) -> bool:
        names = [
            spec.name.lower() for spec in json_schema.parse_field_specs(schema_json)
        ]
        return self.key_column(topic).lower() in names

    def _written_as(self, topic: str, schema_json: str, raw: Column) -> Column:
        """Decode the envelope using wire types. Return null unless it embeds and conforms to ``schema_json``."""
        wire_schema = _build_struct_type(
            **{
                spec.name: spec.wire_type
                for spec in json_schema.parse_field_specs(schema_json)
            }
        )
        wire_format = JsonFormat({topic: wire_schema}, wrapped=True, keys=self.keys)
        return F.when(
            json_schema.extract_row_schema(raw) == schema_json,
            wire_format.decode(topic, raw),
        )


Format = AvroFormat | JsonFormat

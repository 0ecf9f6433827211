"""Generate a small dataset consisting mostly of edge cases. All data, including the corrupted bytes, is synthetic."""

import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_avro
from tests.support.dataset import parse_ddl_columns, epoch_millis
from wakeline.plans import layout

JANUARY = datetime(2025, 1, 8, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
HOT_KEY_ID = 7

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(20,8)": pa.decimal128(20, 8),
}
_EDGE_VALUES_BY_TYPE = {
    "string": [
        "",
        " ",
        "Yes",
        " yes ",
        "NO",
        "Public",
        "Tertiary",
        "null",
        'a "quoted", word',
        "two\nlines",
        "żółć 😀",
        "back\\slash/\t\x00\x1f\x7f",
        "long " * 40,
    ],
    "int": [0, -1, 2**31 - 1],
    "bigint": [0, -1, 2, 18, 60, 61, 64, 2014, 2018, 2**31, -(2**40)],
    "double": [
        0.0,
        -0.0,
        0.125,
        -0.125,
        3.5,
        4.0,
        4.01,
        1e-7,
        float("nan"),
        float("inf"),
    ],
    "boolean": [True, False],
    "timestamp_ntz": [
        datetime(2024, 10, 6, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1500, 3, 1),
    ],
    "decimal(4,2)": [Decimal("0"), Decimal("7.50"), Decimal("-99.99")],
    "decimal(20,8)": [
        Decimal("0"),
        Decimal("-0.00000042"),
        Decimal("999999999999.99999999"),
    ],
}
_SHOP_TABLES = {
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_size int, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}


def _fields(ddl: str) -> list[pa.Field]:
    return [
        pa.field(name, _ARROW_TYPES[dtype])
        for name, dtype in parse_ddl_columns(ddl).items()
    ]


def _schema(table: str) -> pa.Schema:
    if table != "wal_changes":
        return pa.schema(_fields((layout.TABLE_SCHEMAS | _SHOP_TABLES)[table]))
    image_fields = [
        (column, pa.struct(_fields(layout.TABLE_SCHEMAS[name])[1:]))
        for name, column in layout.FEED_IMAGE_COLUMNS.items()
    ]
    return pa.schema(
        _fields(layout.TABLE_SCHEMAS[table].partition("education struct")[0])
        + image_fields
    )


def _generate_row(draw: random.Random, ddl: str, **overrides) -> dict:
    return {
        name: draw.choice([None, *_EDGE_VALUES_BY_TYPE[dtype]])
        for name, dtype in parse_ddl_columns(ddl).items()
    } | overrides


def _generate_row_id(draw: random.Random) -> int:
    return (
        HOT_KEY_ID
        if draw.random() < 0.4
        else draw.choice([-3, 0, 2**62, *range(1, 40)])
    )


def _generate_source_table(draw: random.Random, table: str) -> list[dict]:
    template_row = _generate_row(draw, layout.TABLE_SCHEMAS[table])
    rows = [
        _generate_row(draw, layout.TABLE_SCHEMAS[table], id=row_id)
        for row_id in (-3, 2**62, *range(1, 30))
    ]
    return (
        rows
        + [template_row | {"id": row_id} for row_id in range(100, 170)]
        + [{"id": 200}, {"id": 201}]
    )


def _generate_change_feed(draw: random.Random) -> list[dict]:
    tables = [("public", table) for table in layout.MAIN_TABLES]
    tables += [
        ("staging", "investment_data"),
        ("Public", "addiction_data"),
        ("public", "educational_data_old"),
    ]
    changes = [
        (
            *draw.choice(tables[:3] * 3 + tables),
            draw.choice("cuuud"),
            _generate_row_id(draw),
            None,
        )
        for _ in range(700)
    ]
    key_changes = [(1001 + step, 1000 + step) for step in range(20)] + [
        (2000 + step, 1005) for step in range(70)
    ]
    key_changes += [
        (1003, 5),
        (500, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (603, 602),
    ]
    changes += [
        ("public", "investment_data", "c", *key_change) for key_change in key_changes
    ] + [(*tables[3], "c", 1000, 999)]
    changes += [
        ("public", "addiction_data", "u", 3000 + (step + 1) // 2, None)
        for step in range(120)
    ]
    rows = []
    for index, (schema, table, op, row_id, moved_from) in enumerate(changes):
        main_table = table.removesuffix("_old")
        image = (
            _generate_row(draw, layout.TABLE_SCHEMAS[main_table])
            if op != "d" and draw.random() < 0.9
            else None
        )
        delay = timedelta(
            minutes=30 * (index + draw.randint(-30, 30)),
            microseconds=draw.choice([0, 0, 1, -1]),
        )
        rows.append(
            {
                "lsn": 2**53 + index * 3,
                "tx_id": index // 2 * 37 % 1009,
                "commit_ts": FEBRUARY + delay,
                "op": op,
            }
            | {
                "source_schema": schema,
                "source_table": table,
                "row_id": row_id,
                "moved_from": moved_from,
            }
            | {layout.FEED_IMAGE_COLUMNS[main_table]: image}
        )
    return rows + draw.sample(rows, 60) + [rows[3]] * 80


def _record(name: str, required: dict | None = None, **nullable) -> dict:
    fields = [
        {"name": field, "type": ["null", dtype], "default": None}
        for field, dtype in nullable.items()
    ]
    fields += [
        {"name": field, "type": dtype} for field, dtype in (required or {}).items()
    ]
    return {"type": "record", "name": name, "fields": fields}


def _envelope_schema(table: str, **type_overrides) -> dict:
    columns = {
        name: dtype.replace("bigint", "long")
        for name, dtype in parse_ddl_columns(layout.TABLE_SCHEMAS[table]).items()
    }
    nullable = {
        name: dtype
        for name, dtype in (columns | type_overrides).items()
        if dtype and name != "id"
    }
    row_schema = _record("Value", {"id": "long"}, **nullable)
    string_fields = dict.fromkeys(
        ("connector", "name", "db", "schema", "table"), "string"
    )
    source_schema = _record(
        "Source", string_fields | {"ts_ms": "long", "lsn": "long"}, txId="long"
    )
    transaction_schema = _record("Block", {"id": "string", "total_order": "long"})
    required = {"source": source_schema, "op": "string"}
    return _record(
        "Envelope",
        required,
        before=row_schema,
        after="Value",
        ts_ms="long",
        transaction=transaction_schema,
    )


_USER_FIELDS = dict.fromkeys(("id", "email", "full_name"), "string") | {
    "signup_ts": {"type": "long", "logicalType": "timestamp-millis"}
}
_SCHEMAS_BY_SUBJECT = {
    f"{layout.EDUCATION_TOPIC}-value": {
        2: _envelope_schema("educational_data", study_mode=None),
        2**32 - 1: _envelope_schema("educational_data"),
    },
    f"{layout.ADDICTION_TOPIC}-value": {4: _envelope_schema("addiction_data")},
    f"{layout.INVESTMENT_TOPIC}-value": {
        131: _envelope_schema("investment_data", portfolio_value="int"),
        6: _envelope_schema("investment_data"),
    },
    f"{layout.SIGNUP_TOPIC}-value": {258: _record("User", _USER_FIELDS)},
    "unused-value": {9: _record("Unused", {"id": "long"})},
} | {
    f"{topic}-key": {20 + index: _record("Key", {"id": "long"})}
    for index, topic in enumerate(layout.MAIN_TOPICS)
}
_FEE_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}
# Schema ID -> (subject, version, registration day in February, schema).
_LATE_SCHEMAS = {
    31: (
        f"{layout.EDUCATION_TOPIC}-value",
        3,
        3,
        _envelope_schema("educational_data", exam_board="string"),
    ),
    32: (
        f"{layout.EDUCATION_TOPIC}-value",
        4,
        12,
        _envelope_schema("educational_data", credits="long"),
    ),
    33: (
        f"{layout.INVESTMENT_TOPIC}-value",
        3,
        5,
        _envelope_schema("investment_data", annual_fee=_FEE_TYPE),
    ),
}


def _build_registry_rows() -> list[dict]:
    return [
        {"subject": subject, "schema_version": version}
        | {"entry_json": json.dumps({"id": schema_id, "schema": json.dumps(schema)})}
        for subject, schemas in _SCHEMAS_BY_SUBJECT.items()
        for version, (schema_id, schema) in enumerate(schemas.items(), 1)
    ]


def _encode_frame(subject: str, value: dict) -> bytes:
    """Encode a value with a random schema version of the subject, whose types may be too narrow for it.

    The choice is seeded by the value, so duplicates use the same version.
    """
    schema_id, schema = random.Random(repr(value)).choice(
        list(_SCHEMAS_BY_SUBJECT[subject].items())
    )
    return plain_avro.frame(schema_id, plain_avro.resolve_schema(schema), value)


def _generate_envelopes(draw: random.Random, ddl: str, count: int, minutes: int):
    """Generate (row ID, envelope, publish time) tuples for a change stream with late and duplicate events."""
    latest_rows, events = {}, []
    for index in range(count):
        op, row_id = (
            ("r", index)
            if index < 12
            else (draw.choice("ccuuud"), _generate_row_id(draw))
        )
        foreign_keys = {
            name: draw.choice([None, _generate_row_id(draw)] + [HOT_KEY_ID] * 2)
            for name in ("customer_id", "product_id")
        }
        row = _generate_row(
            draw, ddl, id=row_id, **(foreign_keys if "product_id" in ddl else {})
        )
        old_row = draw.choice(
            [latest_rows.get(row_id, row)] * 4
            + [row, _generate_row(draw, ddl, id=row_id)]
        )
        before = old_row if op == "d" or (op == "u" and draw.random() < 0.8) else None
        latest_rows[row_id], commit_ts = row, JANUARY + timedelta(
            minutes=minutes * index
        )
        source = dict.fromkeys(
            ("connector", "name", "db", "schema", "table"), "made up"
        )
        source |= {
            "ts_ms": epoch_millis(commit_ts),
            "txId": draw.choice([None, index]),
            "lsn": max(index, 11),
        }
        envelope = {
            "before": before,
            "after": None if op == "d" else row,
            "source": source,
            "op": op,
            "ts_ms": None,
        }
        envelope["transaction"] = draw.choice([None, {"id": "t", "total_order": index}])
        for _ in range(draw.choice([1, 1, 1, 2])):
            lag = timedelta(
                minutes=draw.choice([-20, 0, 0, 60]),
                microseconds=draw.choice([0, 0, 1, 1500]),
            )
            events.append(
                (index + draw.choice([0, 0, 0, 25]), row_id, envelope, commit_ts + lag)
            )
    return [event[1:] for event in sorted(events, key=lambda event: event[0])]


def _assign_log_positions(draw: random.Random, messages: list[tuple]) -> list[dict]:
    offsets, records = {}, []
    for topic, key, value, msg_ts in messages:
        partition = draw.choice([0, 0, 0, 0, 1, 5])
        step = draw.choice([1] * 20 + [2, 900])
        offsets[topic, partition] = (
            offsets.get((topic, partition), partition * 2**60) + step
        )
        records.append(
            {
                "topic": topic,
                "partition_no": partition,
                "log_offset": offsets[topic, partition],
                "msg_ts": msg_ts,
            }
            | {
                "msg_key": draw.choice([key] * 30 + [None, b"", b"\xff"]),
                "msg_value": value,
            }
        )
    return records


def _generate_tombstones(
    draw: random.Random, topic: str, key: bytes, envelope: dict, msg_ts: datetime
) -> list[tuple]:
    delays = [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(0),
        timedelta(microseconds=-1),
    ]
    count = draw.choice([0, 1, 3]) if envelope["op"] == "d" else 0
    return [(topic, key, None, msg_ts + draw.choice(delays)) for _ in range(count)]


def _generate_avro_log(draw: random.Random) -> list[dict]:
    messages = []
    for table, topic in zip(layout.MAIN_TABLES, layout.MAIN_TOPICS, strict=True):
        for row_id, envelope, msg_ts in _generate_envelopes(
            draw, layout.TABLE_SCHEMAS[table], 330, minutes=60
        ):
            key = _encode_frame(f"{topic}-key", {"id": row_id})
            messages.append(
                (topic, key, _encode_frame(f"{topic}-value", envelope), msg_ts)
            )
            messages += _generate_tombstones(draw, topic, key, envelope, msg_ts)
    for text in _EDGE_VALUES_BY_TYPE["string"] + [b"\xc3\x28", b"\xed\xa0\x80"]:
        user = {
            "id": "some id",
            "email": text,
            "full_name": text,
            "signup_ts": draw.choice([-1, 0, 1736000000123]),
        }
        messages += [
            (
                layout.SIGNUP_TOPIC,
                "żuk".encode(),
                _encode_frame("users.avro-value", user),
                JANUARY,
            )
        ] * 2
    for topic, key, frame, msg_ts in [message for message in messages if message[2]][
        ::-200
    ]:
        corrupt_frames = [
            b"",
            frame[:4],
            frame[:5],
            frame[:-1],
            frame + b"\0",
            b"\1" + frame[1:],
            b"\0\0\0\0\x09" + frame[5:],
        ]
        corrupt_frames += [
            frame[:5] + b"\x04" + frame[6:],
            frame[:5] + b"\xff" * 30,
            None,
        ]
        messages += [(topic, key, value, msg_ts) for value in corrupt_frames] + [
            ("unregistered", key, frame, msg_ts)
        ]
    return _assign_log_positions(draw, messages)


def _generate_late_schema_log(draw: random.Random) -> list[dict]:
    """Generate frames using both initial and late-registered schema versions.

    Many are published before their schema is registered, and some are corrupt.
    """
    messages = []
    for table, topic in (
        ("educational_data", layout.EDUCATION_TOPIC),
        ("investment_data", layout.INVESTMENT_TOPIC),
    ):
        late_schemas = [
            (key, schema)
            for key, (subject, _, _, schema) in _LATE_SCHEMAS.items()
            if subject == f"{topic}-value"
        ]
        for _, envelope, msg_ts in _generate_envelopes(
            draw, layout.TABLE_SCHEMAS[table], 120, minutes=120
        ):
            added_fields = {
                "exam_board": "board",
                "credits": 5,
                "annual_fee": draw.choice([None, b"\0", b"\xd6", b"\0\x80"]),
            }
            message = envelope | {
                "after": envelope["after"] and envelope["after"] | added_fields
            }
            schema_id, schema = draw.choice(
                [
                    *_SCHEMAS_BY_SUBJECT[f"{topic}-value"].items(),
                    *late_schemas,
                    *late_schemas,
                ]
            )
            frame = plain_avro.frame(
                draw.choice([schema_id] * 15 + [31, 33, 99]),
                plain_avro.resolve_schema(schema),
                message,
            )
            value = draw.choice(
                [frame] * 15 + [None, frame[:3], frame[:-1], b"\1" + frame[1:]]
            )
            messages.append((topic, b"key", value, msg_ts + timedelta(days=21)))
    return _assign_log_positions(draw, messages)


def _generate_resnapshot(draw: random.Random, source_rows: list[dict]) -> list[dict]:
    id_ranges = [
        (-9, 5),
        (6, 7),
        (8, 20),
        (25, 40),
        (100, 140),
        (141, 199),
        (200, 200),
        (1000, 2010),
        (2**62, 2**62),
    ]
    rows = source_rows + [
        _generate_row(draw, layout.TABLE_SCHEMAS["investment_data"], id=row_id)
        for row_id in (-9, 35, 180, 1004, 2001)
    ]
    entries = []
    for read_id, (first_id, last_id) in enumerate(id_ranges):
        chunk_rows = [
            row
            for row in rows
            if first_id <= row["id"] <= last_id
            and row["id"] != 200
            and draw.random() < 0.8
        ]
        chunk_metadata = {
            "read_id": read_id,
            "first_id": first_id,
            "last_id": last_id,
            "finished": first_id != 141,
        }
        chunk_metadata["read_lsn"] = 2**53 + draw.choice([0, 1200, 2100, 9000])
        entries += [
            chunk_metadata | draw.choice([row, row, row | {"age": 99}])
            for row in chunk_rows or [{"age": 1}]
        ]
    return [entry | {"entry_id": index} for index, entry in enumerate(entries)]


_SURVEY_FIELDS = [
    {
        "field": name,
        "type": {"bigint": "int64", "timestamp_ntz": "int64", "boolean": "boolean"}.get(
            dtype, "string"
        ),
    }
    for name, dtype in parse_ddl_columns(f"id bigint, {layout.SURVEY_SCHEMA}").items()
]


def _encode_json_message(topic: str, message, ascii_only: bool = False) -> bytes:
    def serialise_value(value):
        is_timestamp = isinstance(value, datetime)
        return (
            (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            if is_timestamp
            else f"{value:f}"
        )

    schema = {
        "fields": [{"field": "after", "fields": _SURVEY_FIELDS}] * (not ascii_only)
    }
    wrapped = (
        {"schema": schema, "payload": message}
        if topic == layout.SURVEY_TOPIC
        else message
    )
    return json.dumps(
        wrapped, default=serialise_value, ensure_ascii=ascii_only
    ).encode()


def _generate_json_log(draw: random.Random) -> list[dict]:
    messages = []
    for topic, ddl in (
        layout.SHOP_ROW_SCHEMAS
        | dict(layout.SURVEY_JSON_FORMAT.rows)
        | {"undeclared": "id bigint"}
    ).items():
        events = _generate_envelopes(draw, ddl, 300, minutes=1)
        for row_id, envelope, msg_ts in events:
            key = _encode_json_message(topic, {"id": row_id})
            value = _encode_json_message(topic, envelope, draw.random() < 0.5)
            escaped = value.replace(b'"c"', rb'"\u0063"').replace(b'"d"', rb'"\u0064"')
            messages.append((topic, key, draw.choice([value, escaped]), msg_ts))
            messages += _generate_tombstones(draw, topic, key, envelope, msg_ts)
        valid_envelope = next(
            envelope for _, envelope, _ in events if envelope["after"]
        )
        images = [{"id": "1"}, {"id": 1.0}, {"id": 2**63}, {"id": None}, [], "", 5]
        images += [
            {"id": 900, "city": non_string, "title": non_string, "status": non_string}
            for non_string in (5, True, {}, ["x"])
        ]
        decimals = (
            "4.755",
            "4.750",
            "100",
            " 4",
            "1e1",
            "1e-3",
            "NaN",
            "",
            ".5",
            "0." + "0" * 40 + "1",
        )
        images += [
            {"id": 901 + index, "sleep_hours": text, "savings": text}
            for index, text in enumerate(decimals)
        ]
        variants = [valid_envelope | {"after": image} for image in images]
        variants += [
            valid_envelope | {"unknown": [{"op": 1}]},
            [valid_envelope],
            None,
            5,
            {},
        ]
        variants += [
            valid_envelope | override
            for override in (
                {"op": 1},
                {"op": None},
                {"source": {"lsn": 1}},
                {"ts_ms": "1"},
            )
        ]
        valid_json = _encode_json_message(topic, valid_envelope)
        values = [_encode_json_message(topic, variant) for variant in variants] + [
            json.dumps({"payload": {}}).encode()
        ]
        values += [b"", b" ", b"NaN", valid_json[:-1], valid_json + b"x"]
        values += [
            valid_json + b',{"wakeline_end_of_message":true}]} junk',
            b'1],"items":[' + valid_json,
        ]
        values += [
            valid_json + b"," + valid_json,
            valid_json + b"]}",
            b" " + valid_json + b"\n",
        ]
        values += [
            b"\xef\xbb\xbf" + valid_json,
            valid_json.replace(b"made up", b"\xff"),
            valid_json.replace(b'"op"', b"'op'"),
        ]
        messages += [(topic, b"{}", value, JANUARY) for value in values]
    return _assign_log_positions(draw, messages)


def _generate_survey_loads(draw: random.Random) -> list[dict]:
    rows = []
    for respondent_id in [None, None, *range(60)]:
        variants = [
            _generate_row(draw, layout.SURVEY_SCHEMA, id=respondent_id)
            for _ in range(2)
        ]
        for load_no in (1, 2, 3, 5):
            rows += [
                draw.choice(variants) | {"load_no": load_no}
                for _ in range(draw.choice([0, 0, 2] + [1] * 12))
            ]
    return rows + [_generate_row(draw, layout.SURVEY_SCHEMA, id=99, load_no=2)] * 100


def _generate_signups(draw: random.Random) -> list[dict]:
    events = {}
    for index in range(200):
        received_ts = JANUARY + timedelta(minutes=10 * (index // 2))
        user_id = draw.choice(["", "A", "a", "\uffff", "😀", *map(str, range(60))])
        signup_ts = received_ts - timedelta(
            minutes=draw.choice([0, 0, -15, 119, 120, 900]), microseconds=index
        )
        profile = _generate_row(draw, "email string, full_name string")
        events[user_id, received_ts] = profile | {
            "user_id": user_id,
            "signup_ts": signup_ts,
            "received_ts": received_ts,
        }
    rows = list(events.values())
    return rows + [next(row for row in rows if row["email"] and row["full_name"])] * 100


def _generate_csv_records(
    draw: random.Random, columns: list[list[str]], count: int, misquoted: bool = True
) -> list[str]:
    def generate_record():
        return ",".join(
            draw.choice([*values, *values, "", "NA", '"null"', '""'])
            for values in columns
        )

    edge_cases = [
        "",
        "   ",
        draw.choice(columns[0]),
        f"{generate_record()},",
        f"{generate_record()},extra",
    ]
    edge_cases += (
        ['"open', '"closed" late', "line\nbreak", 'a,"b"c'] if misquoted else []
    )
    records = [generate_record() for _ in range(count)] + edge_cases
    return draw.sample(records, len(records)) + records[:2]


_TEXTS = [
    "Ada",
    " padded ",
    '"a, b"',
    '"say ""hi"""',
    '"two\nlines"',
    '"ends\n"',
    'in"side',
    "back\\",
    "żółć😀",
    "Na",
]
_INTEGERS = ["0", "1", "-7", "+42", "007", '"12"', str(2**53 + 1)]
_DOUBLES = ["7", ".5", "5.", "-1.5e-2", "3.5", "1E3"]
_TIMES = ["2024-02-29", "1969-12-31 23:59:59.5", "2024-10-06T02:30:00"]
_MALFORMED_VALUES = [
    "1d",
    " 5",
    "1e",
    ".",
    "٣",
    "Yes",
    "Infinity",
    "2023-02-29",
    str(2**63),
    '"5\n"',
]
_TYPED_COLUMNS = {
    "flag": ["true", "FALSE", "True"],
    "count": _INTEGERS,
    "huge": ["1", str(2**63)],
    '"price, net"': _DOUBLES,
    "Seen_DATE": _TIMES,
    "bad_dt": [*_TIMES, "2023-02-29", "2024-01-01 24:00:00"],
    "us_date": ["07/01/2024", "12/31/2024"],
    "epoch_timestamp": _INTEGERS,
    "void_dt": [""],
    "birthday": _TIMES,
    "`no.te`": _TEXTS + _MALFORMED_VALUES,
}


def _generate_csv_files(draw: random.Random) -> dict[str, tuple[str, list[str]]]:
    csv_files = {}
    for table in layout.MAIN_TABLES:
        column_types = parse_ddl_columns(
            layout.TABLE_SCHEMAS[table]
            .removeprefix("id bigint")
            .removesuffix("study_mode string")
        )
        columns = [
            {"string": _TEXTS, "bigint": _INTEGERS, "double": _DOUBLES}[dtype]
            for dtype in column_types.values()
        ]
        columns[1] = _INTEGERS * 4 + _MALFORMED_VALUES
        csv_files[f"base/{table}.csv"] = (
            ",".join(f"{name} (%)" for name in column_types),
            _generate_csv_records(draw, columns, 110),
        )
    typed_csv = (
        ",".join(_TYPED_COLUMNS),
        _generate_csv_records(draw, list(_TYPED_COLUMNS.values()), 50),
    )
    two_column_csv = ("a,b", _generate_csv_records(draw, [_TEXTS, _INTEGERS], 5))
    survey_records = _generate_csv_records(
        draw,
        [
            [*map(str, range(70)), "x"],
            [*map(str, _EDGE_VALUES_BY_TYPE["bigint"]), "x"],
            ["Yes", " "],
        ],
        90,
    )
    return csv_files | {
        "datasets/deep/er/Typed-Values.v2.csv": typed_csv,
        "datasets/Mood Survey.csv": ("ID,Age,City", survey_records),
        "datasets/Żółć (%).csv": (
            ",a,NA,a,A,a",
            _generate_csv_records(draw, [_INTEGERS] * 6, 8),
        ),
        "datasets/planned.csv": ("item,due_date", []),
        "datasets/2023/Regions.csv": two_column_csv,
        "datasets/2024/regions.csv": two_column_csv,
        "datasets/EXPORT.CSV": two_column_csv,
        "elsewhere/other.csv": two_column_csv,
    }


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def _generate_archives(draw: random.Random) -> list[dict]:
    def generate_csv(columns, line_end="\n"):
        records = _generate_csv_records(
            draw, [_TYPED_COLUMNS[name] for name in columns], 40, misquoted=False
        )
        return line_end.join([",".join(columns), *records])

    columns = list(_TYPED_COLUMNS)
    typed_csv = generate_csv(columns[:-2]) + "\n"
    first_zip = build_zip(
        {
            "a/": "",
            "a/Typed Values.csv": typed_csv,
            "a/own.csv": "Id,x\n5,a\n5\n",
            "e.csv": "",
        }
    )
    edge_case_members = {
        "../up.csv": "a\n1",
        "/root.csv": "a\n1",
        "a..b/c.csv": "a,a,\n1",
        "UPPER.CSV": "a\n1",
        "in.zip": first_zip,
    }
    second_zip = build_zip(
        {
            "b/typed-values.csv": "\ufeff" + generate_csv(columns[::-1], "\r\n"),
            "bare.csv": "a,b",
        }
        | edge_case_members
    )
    uncompressed_zip = build_zip(
        {"good.csv": "a\n1\n", "bad.csv": "a\nchecksum\n"}, zipfile.ZIP_STORED
    )
    archives = [("one.zip", first_zip), ("one.zip", first_zip), ("two.zip", second_zip)]
    archives += [("old/three.zip", first_zip), ("four.ZIP", first_zip)]
    archives += [
        ("cut.zip", first_zip[:-30]),
        ("flipped.zip", uncompressed_zip.replace(b"checksum", b"Checksum")),
    ]
    archives += [("void.zip", b""), ("hollow.zip", build_zip({}))]
    return [
        {"archive_id": archive_id, "archive_path": path, "zip_bytes": raw}
        for archive_id, (path, raw) in enumerate(archives)
    ]


def write(folder: Path, empty: bool = False) -> Path:
    """Write all tables in random row order. If ``empty``, populate only the registry schemas and CSV headers."""
    draw = random.Random(20250101)
    csv_files = _generate_csv_files(draw)
    csv_records = [
        (file_id, text)
        for file_id, (_, records) in enumerate(csv_files.values())
        for text in records
    ]
    tables = {
        table: _generate_source_table(draw, table) for table in layout.MAIN_TABLES
    } | {
        "wal_changes": _generate_change_feed(draw),
        "avro_log": _generate_avro_log(draw),
        "json_log": _generate_json_log(draw),
        "survey_loads": _generate_survey_loads(draw),
        "user_signups": _generate_signups(draw),
        "zip_archives": _generate_archives(draw),
        "csv_records": [
            {"record_id": 7 * index, "file_id": file_id, "raw_text": text}
            for index, (file_id, text) in enumerate(csv_records)
        ],
    }
    for table, ddl in _SHOP_TABLES.items():
        tables[table] = [
            _generate_row(draw, ddl, **{ddl.split()[0]: key})
            for key in (2**63 - 1, 2**62, *range(-2, 60))
        ]
    tables["late_schema_log"] = _generate_late_schema_log(draw)
    tables["investment_resnapshot"] = _generate_resnapshot(
        draw, tables["investment_data"]
    )
    tables["dated_csv_records"] = [
        {
            "record_id": record_id,
            "file_id": 1,
            "raw_text": text,
            "file_path": "exports/a.csv",
            "header_line": "a_dt,b_dt",
        }
        for record_id, text in enumerate(
            [
                "NA,2024-01-05 23:00-03:30",
                "13/01/2024,2024-01-06 10:00-03:30",
                "1/2/2024",
                "",
            ]
        )
    ]
    tables = dict.fromkeys(tables, []) if empty else tables
    tables["registry_entries"] = _build_registry_rows()
    tables["late_registry_entries"] = [
        {
            "subject": subject,
            "schema_version": version,
            "registered_ts": FEBRUARY.replace(day=day),
        }
        | {"entry_json": json.dumps({"id": schema_id, "schema": json.dumps(schema)})}
        for schema_id, (subject, version, day, schema) in _LATE_SCHEMAS.items()
    ]
    tables["csv_files"] = [
        {"file_id": file_id, "file_path": path, "header_line": header}
        for file_id, (path, (header, _)) in enumerate(csv_files.items())
    ]
    for table, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(draw.sample(rows, len(rows)), _schema(table)),
            folder / f"{table}.parquet",
        )
    return folder

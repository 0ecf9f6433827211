"""Tests for jobs that read JSON topics, compared with expected results computed in plain Python."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.compare import assert_rows_equal, group_by, select_columns
from tests.support.dataset import POSITION_COLUMNS, parse_ddl_columns, latest
from wakeline.plans import consuming, layout, merging, streams, topic_upkeep
from wakeline.plans.layout import (
    CUSTOMERS_TOPIC,
    ORDERS_TOPIC,
    PRODUCTS_TOPIC,
    SHOP_TOPICS,
    SURVEY_TOPIC,
)


def _parse_decimal(text, precision, scale):
    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    number = Decimal(text)
    return (
        number
        if abs(number) < 10 ** (precision - scale) and number == round(number, scale)
        else None
    )


def test_json_shop_to_lake(spark, data, out, lake):
    null_row = dict.fromkeys(
        parse_ddl_columns(", ".join(layout.SHOP_ROW_SCHEMAS.values()))
    )
    expected = [
        null_row
        | select_columns(change, "partition_no", "log_offset", "op", "lsn")
        | select_columns(
            change["after"],
            *parse_ddl_columns(layout.SHOP_ROW_SCHEMAS[change["topic"]]),
        )
        | {"table_name": change["topic"].rpartition(".")[2]}
        for change in data.changes("json_log", *SHOP_TOPICS)
        if change["after"]
    ]
    assert_rows_equal(consuming.json_shop_to_lake(spark, data.path, out), expected)
    if unreadable := data.unreadable("json_log", *SHOP_TOPICS):
        assert_rows_equal(lake.quarantine.read(), unreadable)


def test_json_survey_to_lake(spark, data):
    expected = []
    for change in data.changes("json_log", SURVEY_TOPIC):
        if change["after"]:
            row = select_columns(
                change["after"], "id", *parse_ddl_columns(layout.SURVEY_SCHEMA)
            )
            row |= {
                "sleep_hours": _parse_decimal(row["sleep_hours"], 4, 2),
                "savings": _parse_decimal(row["savings"], 20, 8),
            }
            if row["survey_date"] is not None:
                row["survey_date"] = datetime(1970, 1, 1) + timedelta(
                    microseconds=row["survey_date"]
                )
            expected.append(
                select_columns(change, "partition_no", "log_offset", "op") | row
            )
    assert_rows_equal(consuming.json_survey_to_lake(spark, data.path), expected)


def test_dead_letter_records(spark, data, out, lake):
    dead_letters = [
        record | {"log_name": log}
        for log in ("avro_log", "json_log")
        for record in data.unreadable(log)
    ]
    expected = [
        select_columns(row, "log_name", *POSITION_COLUMNS, "reason")
        | {"n_bytes": len(row["msg_value"])}
        for row in dead_letters
    ]
    assert_rows_equal(topic_upkeep.dead_letter_records(spark, data.path, out), expected)
    assert_rows_equal(lake.table("dead_letters").read(), dead_letters)


def test_orders_at_historic_price(spark, data):
    product_changes = group_by(data.changes("json_log", PRODUCTS_TOPIC), "row_id")
    expected = []
    for (order_id, lsn), (order, *_) in group_by(
        data.changes("json_log", ORDERS_TOPIC), "row_id", "lsn"
    ).items():
        if order["op"] == "c":
            row = {"order_id": order_id, "order_lsn": lsn} | select_columns(
                order["after"], "product_id", "quantity"
            )
            prior_changes = [
                change
                for change in product_changes.get((row["product_id"],), [])
                if change["lsn"] < lsn
            ]
            as_of_change = max(
                prior_changes, key=lambda change: change["lsn"], default={}
            )
            row |= {"price_lsn": as_of_change.get("lsn")} | select_columns(
                as_of_change.get("after"), "price_cents"
            )
            amount = (
                None
                if None in (row["quantity"], row["price_cents"])
                else row["quantity"] * row["price_cents"]
            )
            expected.append(
                row
                | {
                    "amount_cents": (
                        amount if amount is None or abs(amount) < 2**63 else None
                    )
                }
            )
    assert_rows_equal(merging.orders_at_historic_price(spark, data.path), expected)


def test_stream_order_view(spark, data):
    orders, customers, products = (
        {
            key: change["after"]
            for key, change in latest(data.changes("json_log", topic)).items()
            if change["after"]
        }
        for topic in (ORDERS_TOPIC, CUSTOMERS_TOPIC, PRODUCTS_TOPIC)
    )
    expected = []
    for order_id, order in orders.items():
        row = {"order_id": order_id} | select_columns(
            order, "customer_id", "product_id", "quantity", "status"
        )
        customer = customers.get(row["customer_id"])
        product = products.get(row["product_id"])
        row |= {"customer_found": customer is not None} | select_columns(
            customer, "full_name", "city"
        )
        expected.append(
            row
            | {"product_found": product is not None}
            | select_columns(product, "title", "price_cents")
        )
    assert_rows_equal(streams.stream_order_view(spark, data.path), expected)


def test_stream_delete_tombstone_match(spark, data):
    keyed_records = [
        record
        for record in data.records("json_log", *SHOP_TOPICS)
        if record["msg_key"] is not None
    ]
    tombstones = group_by(
        (record for record in keyed_records if record["msg_value"] is None),
        "topic",
        "partition_no",
        "msg_key",
    )

    def find_first_tombstone_offset(delete):
        offsets = (
            tombstone["log_offset"]
            for tombstone in tombstones.get(
                (delete["topic"], delete["partition_no"], delete["msg_key"]), []
            )
            if tombstone["log_offset"] > delete["log_offset"]
            and timedelta(0)
            <= tombstone["msg_ts"] - delete["msg_ts"]
            <= timedelta(minutes=10)
        )
        return min(offsets, default=None)

    deletes = [
        change
        for change in data.changes("json_log", *SHOP_TOPICS)
        if change["op"] == "d"
    ]
    expected = [
        select_columns(delete, *POSITION_COLUMNS, "row_id")
        | {"tombstone_offset": find_first_tombstone_offset(delete)}
        for delete in deletes
    ]
    assert_rows_equal(streams.stream_delete_tombstone_match(spark, data.path), expected)

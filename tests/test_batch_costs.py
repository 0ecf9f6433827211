"""Test that the number of rows a small micro-batch reads stays roughly constant when stored state grows 100x."""

from functools import partial

import pytest

from tests.support.costs import measure_job_metrics
from wakeline.plans import layout
from wakeline.sources.lake import Lake
from wakeline.sources.topics import stream_parquet
from wakeline.streaming.monitors import StaleChanges, TombstoneMatches
from wakeline.streaming.progress import Progress
from wakeline.streaming.views import GroupTotals, OrderView

SHOP_TOPICS = layout.ORDERS_TOPIC, layout.CUSTOMERS_TOPIC, layout.PRODUCTS_TOPIC


def _build_changes(ids, lsn):
    position_exprs = (
        "'t' AS topic",
        "0 AS partition_no",
        f"id + {lsn} * 1000000 AS log_offset",
    )
    return ids.selectExpr(
        *position_exprs,
        "id row_id",
        "'u' op",
        f"{lsn}L lsn",
        "(id % 5 AS kind, id AS n) AS after",
    )


def _records(ids, lsn, op):
    row_expr = (
        "(id AS id, id - id % 3 + 1 AS customer_id, id - id % 3 + 2 AS product_id)"
    )
    image = "before" if op == "d" else "after"
    return ids.selectExpr(
        f"array{SHOP_TOPICS}[int(id % 3)] AS topic",
        "0 AS partition_no",
        f"id + {lsn} * 1000000 AS log_offset",
        "timestamp_seconds(id * 10) AS msg_ts",
        "binary(string(id)) AS msg_key",
        f"binary(to_json(('{op}' AS op, ({lsn} AS lsn, 1 AS ts_ms) AS source, {row_expr} AS {image}))) AS msg_value",
    )


STREAMS = {
    "totals": (lambda lake: GroupTotals(lake, "kind", "n"), _build_changes),
    "stale": (StaleChanges, _build_changes),
    "orders": (
        lambda lake: OrderView(lake, layout.SHOP_JSON_FORMAT, *SHOP_TOPICS),
        lambda *args: _records(*args, "u"),
    ),
    "tombstones": (
        lambda lake: TombstoneMatches(lake, layout.SHOP_JSON_FORMAT, SHOP_TOPICS),
        lambda *args: _records(*args, "d"),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_rows_read_do_not_scale_with_state_size(spark, out, name):
    make_consumer, make_batch = STREAMS[name]

    def measure_rows_read(state_size):
        work_dir = f"{out}/{state_size}"
        consumer = make_consumer(Lake(spark, work_dir))
        if name == "totals":
            consumer.start_from(spark.sql("SELECT -1L AS id, 0L AS kind, 0L AS n"))
        for lsn, ids in enumerate(
            [spark.range(state_size), spark.range(0, state_size, state_size // 4)]
        ):
            batch_df = make_batch(ids, lsn)
            batch_df.write.parquet(f"{work_dir}/inbox", "append")
            stream = stream_parquet(spark, f"{work_dir}/inbox", batch_df.schema)
            metrics = measure_job_metrics(
                spark,
                partial(consumer.follow, stream, Progress(f"{work_dir}/progress")),
            )
        return metrics.rows_read

    assert measure_rows_read(400_000) <= 2 * measure_rows_read(4_000)

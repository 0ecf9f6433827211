"""Reconstruction of source transactions from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.capture import ROW_KEY_COLUMNS, TABLE_KEY_COLUMNS
from wakeline.operators.graph import connected_components
from wakeline.operators.ordering import (
    lowest_after,
    lowest_before,
    total_after,
    total_before,
    with_running_aggregates,
)
from wakeline.operators.skew import join_salted
from wakeline.workspace import materialize

OP_COUNT_COLUMNS = {"n_inserts": "c", "n_updates": "u", "n_deletes": "d"}


def summarize_transactions(feed: DataFrame) -> DataFrame:
    """Return each transaction's LSN range and its change, table and row counts.

    Counts are aggregated by row and then by table, so a large transaction stays distributed across
    tasks until it is reduced to one row per table.
    """
    count_exprs = {"n_changes": F.lit(1)} | {
        name: (F.col("op") == op).cast("int") for name, op in OP_COUNT_COLUMNS.items()
    }
    changes = feed.select(
        "tx_id", *ROW_KEY_COLUMNS, "lsn", "commit_ts", "op"
    ).distinct()
    agg_exprs = [
        F.min("first_lsn").alias("first_lsn"),
        F.max("last_lsn").alias("last_lsn"),
        F.max("commit_ts").alias("commit_ts"),
        *(F.sum(name).alias(name) for name in count_exprs),
    ]
    return (
        changes.withColumns(
            {"first_lsn": F.col("lsn"), "last_lsn": F.col("lsn"), **count_exprs}
        )
        .groupBy("tx_id", *TABLE_KEY_COLUMNS)
        .agg(*agg_exprs, F.count_distinct("row_id").alias("n_rows"))
        .groupBy("tx_id")
        .agg(
            *agg_exprs, F.count("*").alias("n_tables"), F.sum("n_rows").alias("n_rows")
        )
    )


def assign_replay_groups(feed: DataFrame) -> DataFrame:
    """Split transactions into groups that modify disjoint rows and can be replayed in parallel.

    ``group_id`` is the group's lowest ``tx_id``, and ``replay_no`` orders its transactions by last LSN.
    Transactions that share a row link only to that row's lowest ``tx_id``, which keeps the edge count linear.
    """
    changes = feed.select(*ROW_KEY_COLUMNS, "tx_id", "lsn")
    shared_rows = (
        changes.groupBy(*ROW_KEY_COLUMNS)
        .agg(F.min("tx_id").alias("a"), F.max("tx_id").alias("last"))
        .where("a != last")
    )
    row_tx_pairs = changes.selectExpr(*ROW_KEY_COLUMNS, "tx_id AS b").distinct()
    edges = join_salted(
        row_tx_pairs, shared_rows, ROW_KEY_COLUMNS, ["b"], "inner", sampled=changes
    )
    components = connected_components(edges.where("a != b").select("a", "b").distinct())
    transactions = changes.groupBy("tx_id").agg(F.max("lsn").alias("last_lsn"))
    with_components = transactions.join(
        components.withColumnRenamed("node", "tx_id"), "tx_id", "left"
    )
    ranked = with_running_aggregates(
        materialize(
            with_components.withColumn("component", F.coalesce("component", "tx_id"))
        ),
        ["component"],
        ["last_lsn"],
        n_before=total_before(F.lit(1)),
        n_after=total_after(F.lit(1)),
        id_before=lowest_before(F.col("tx_id")),
        id_after=lowest_after(F.col("tx_id")),
    )
    return ranked.selectExpr(
        "tx_id",
        "least(tx_id, id_before, id_after) AS group_id",
        "n_before + 1 + n_after AS group_size",
        "n_before + 1 AS replay_no",
    )

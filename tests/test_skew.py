"""Tests that windows, joins and graph algorithms return exact results and distribute hot keys across tasks."""

import random
from operator import itemgetter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, group_by, collect_rows
from wakeline.operators import graph, ordering, skew
from wakeline.operators.keys import add_serial_id
from wakeline.plans.auditing import transaction_replay_groups

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key in a third of the rows, null keys in another third and a skewed sort column."""
    return spark.range(N_ROWS, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "IF(id < 10, -id * 100000000000000000, id) AS place",
        "IF(id % 7 = 0 OR id BETWEEN 5000 AND 12000, NULL, hash(id) % 1000) AS value",
    )


@pytest.fixture
def large_cluster(spark):
    """Simulate query plans for large inputs by disabling auto-broadcast and AQE and using 32 shuffle partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    settings["spark.sql.shuffle.partitions"] = "32"
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def _largest_task_share(df):
    partition_sizes = [
        len(rows)
        for rows in group_by(
            collect_rows(df.withColumn("task", F.spark_partition_id())), "task"
        ).values()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_match_native_window_functions(skewed, large_cluster):
    value = F.col("value")
    key_window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    preceding_window = key_window.orderBy("place")
    following_window = key_window.orderBy(F.desc("place"))
    cases = {
        "previous": (ordering.previous, F.last(value, True).over(preceding_window)),
        "following": (ordering.following, F.last(value, True).over(following_window)),
        "highest_before": (
            ordering.highest_before,
            F.max(value).over(preceding_window),
        ),
        "lowest_before": (ordering.lowest_before, F.min(value).over(preceding_window)),
        "lowest_after": (ordering.lowest_after, F.min(value).over(following_window)),
        "total_before": (
            ordering.total_before,
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
        "total_after": (
            ordering.total_after,
            F.coalesce(F.sum(value).over(following_window), F.lit(0)),
        ),
    }
    result_df = ordering.with_running_aggregates(
        skewed,
        ["key"],
        ["place"],
        **{name: agg_fn(value) for name, (agg_fn, _) in cases.items()},
    )
    assert_rows_equal(
        result_df,
        skewed.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        ),
    )
    assert _largest_task_share(result_df) < 0.15


def test_add_serial_id_distributes_duplicate_rows_across_tasks(spark, large_cluster):
    df = spark.range(N_ROWS).selectExpr("IF(id % 2 = 0, 15000, id) AS `sort.key`")
    numbered_df = add_serial_id(df, ["sort.key"], start=5)
    sorted_rows = sorted(collect_rows(numbered_df), key=itemgetter("id"))
    assert [row["id"] for row in sorted_rows] == list(range(5, N_ROWS + 5))
    assert [row["sort.key"] for row in sorted_rows] == sorted(
        row["sort.key"] for row in collect_rows(df)
    )
    assert _largest_task_share(numbered_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("spread_by", [["place"], None])
def test_salted_join_matches_unsalted_join(
    spark, skewed, large_cluster, how, spread_by
):
    lookup_df = spark.range(500).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    result_df = skew.join_salted(skewed, lookup_df, ["key"], spread_by, how)
    assert_rows_equal(result_df, skewed.join(lookup_df, "key", how))
    assert _largest_task_share(result_df) < 0.15


def test_salt_count_scales_linearly_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "parallelism", lambda _: 2000)
    hot_keys = skew.find_hot_keys(
        spark.range(2_000_000).selectExpr("id % 4000 AS key"),
        ["key"],
        F.struct(F.lit(0)),
    )
    total_salts = (
        spark.range(4000).toDF("key").agg(F.sum(hot_keys.n_salts(["key"]))).first()[0]
    )
    assert 4000 < total_salts <= 4 * 4000


def test_salted_join_matches_int_and_bigint_keys(spark):
    facts_df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    assert (
        skew.join_salted(
            facts_df, spark.sql("SELECT 1 AS key"), ["key"], ["id"], "inner"
        ).count()
        == 500
    )


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, large_cluster, monkeypatch, capsys
):
    lookup_df = spark.range(500).selectExpr("IF(id = 0, 'hot', string(id)) AS key")
    skew.join_broadcast_or_salted(skewed, lookup_df, ["key"], ["place"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    salted_df = skew.join_broadcast_or_salted(skewed, lookup_df, ["key"], ["place"])
    salted_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_rows_equal(salted_df, skewed.join(lookup_df, "key"))


def _find_connected_components(edges):
    neighbours, components = {}, []
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.append(frozenset(component))
    return components


def test_connected_components_spanning_multiple_blocks(spark, monkeypatch):
    rng = random.Random(1)
    path = [rng.randrange(-(2**63), 2**63) for _ in range(20_000)]
    edges = [
        *zip(path, path[1:], strict=False),
        *((0, leaf) for leaf in range(1, 15_000)),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(10**5, 10**5 + 900), rng.randrange(10**5, 10**5 + 900))
        for _ in range(400)
    ]
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", 1)
    actual = collect_rows(
        graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    expected = _find_connected_components(edges)
    assert len(actual) == sum(map(len, expected))
    assert {
        frozenset(row["node"] for row in rows)
        for rows in group_by(actual, "component").values()
    } == set(expected)


def test_transaction_replay_groups(spark, data):
    wal_changes = data.table("wal_changes")
    last_lsn = {
        tx_id: max(change["lsn"] for change in changes)
        for (tx_id,), changes in group_by(wal_changes, "tx_id").items()
    }
    tx_row_edges = [
        (change["tx_id"], itemgetter("source_schema", "source_table", "row_id")(change))
        for change in wal_changes
    ]
    expected = []
    for component in _find_connected_components(tx_row_edges):
        tx_ids = sorted(component & last_lsn.keys(), key=last_lsn.get)
        group_fields = {"group_id": min(tx_ids), "group_size": len(tx_ids)}
        expected += [
            group_fields | {"tx_id": tx_id, "replay_no": replay_no}
            for replay_no, tx_id in enumerate(tx_ids, 1)
        ]
    assert_rows_equal(transaction_replay_groups(spark, data.path), expected)

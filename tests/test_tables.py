"""Tests for catalog tables, database tables and merges."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal
from wakeline.operators import capture, merge
from wakeline.operators.keys import add_serial_id, mark_primary_key
from wakeline.plans import layout, merging
from wakeline.plans.job import Job
from wakeline.sources.catalog import Namespace
from wakeline.sources.database import Database


def test_append_matches_columns_by_name_and_continues_id_sequence(
    spark, namespace, tmp_path
):
    namespace.replace(
        "people",
        spark.sql("SELECT 'Ada' AS `Full Name`, 30L AS age, 'Oslo' AS town, 41L AS ID"),
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    new_df = spark.sql(
        "SELECT * FROM VALUES (2, 'Cy', 5), (1, 'Bo', 6) AS new (line, `full name`, age)"
    )
    namespace.append("people", new_df, order_by=["line"])
    assert [
        tuple(row)
        for row in spark.sql(
            f"SELECT * FROM {namespace.name}.people ORDER BY id"
        ).collect()
    ] == [
        ("Ada", 30, "Oslo", 41),
        ("Bo", 6, None, 42),
        ("Cy", 5, None, 43),
    ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    with pytest.raises(ValueError, match="has no column line"):
        namespace.append("people", new_df)


def test_ids_start_at_one_for_empty_table(spark, namespace):
    namespace.replace("people", spark.sql("SELECT 'x' AS name, 1L AS id WHERE false"))
    namespace.append("people", spark.sql("SELECT 'Ada' AS name"))
    assert_rows_equal(namespace.read("people"), [{"name": "Ada", "id": 1}])


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ("(1, 5)", "primary key"),
        ("(2, 5), (2, 6)", "primary key"),
        ("(NULL, 5)", "primary key"),
        ("(2, 3.9)", "3.9"),
    ],
)
def test_append_rejects_primary_key_violations_and_lossy_casts(
    spark, namespace, values, complaint
):
    namespace.replace("people", spark.sql("SELECT 1L AS id, 30L AS age"))
    with pytest.raises((ValueError, PySparkException), match=complaint):
        namespace.append(
            "people", spark.sql(f"SELECT * FROM VALUES {values} AS new (id, age)")
        )
    namespace.append("people", spark.sql("SELECT 2 AS id, 4.0 AS age"))
    assert_rows_equal(
        namespace.read("people"), [{"id": 1, "age": 30}, {"id": 2, "age": 4}]
    )


def test_replace_recovers_from_failed_catalog_registration(
    spark, namespace, monkeypatch
):
    namespace.replace("people", spark.sql("SELECT 'Ada' AS name"))
    with monkeypatch.context() as patch:
        patch.setattr(Namespace, "_register", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            namespace.replace("people", spark.sql("SELECT 'Bo' AS other"))
    assert_rows_equal(
        Namespace(spark, namespace.name).read("people"), [{"other": "Bo"}]
    )


def test_database_enforces_primary_key(spark):
    database = Database.of_session(spark)
    df = spark.sql("SELECT 1L AS ID, 'Ada' AS `Full \"Name\" (%)`")
    for _ in range(2):
        database.replace("order", mark_primary_key(df))
    for invalid_id in ("1L", "bigint(NULL)"):
        with pytest.raises(Py4JJavaError, match="duplicate key|NULL value"):
            database.append("order", spark.sql(f"SELECT {invalid_id} AS ID"))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace("order", mark_primary_key(df.union(df)))
    assert_rows_equal(database.read("order"), df)


def test_deleted_row_is_restored_only_by_newer_change(spark, lake):
    initial_df = spark.sql("SELECT 1L AS id, 'first' AS name")
    table = lake.table("t")

    def merge_and_read(lsn, name):
        after_expr = f"nvl2({name}, (1L AS id, string({name}) AS name), NULL)"
        changes_df = spark.sql(
            f"SELECT 1L AS row_id, {lsn}L AS lsn, {after_expr} AS after"
        )
        merge.merge_into(table, lake.table("_deletes"), changes_df, initial_df)
        return [row.name for row in table.read().collect()]

    assert [
        merge_and_read(20, "NULL"),
        merge_and_read(10, "'late'"),
        merge_and_read(30, "'back'"),
    ] == [[], [], ["back"]]


def test_add_serial_id_detects_existing_id_case_insensitively(spark):
    df = spark.sql("SELECT 5 AS Id")
    assert add_serial_id(df) is df


def test_failed_replace_preserves_existing_table(spark, namespace):
    namespace.replace("people", spark.sql("SELECT 'Ada' AS name"))
    with pytest.raises(PySparkException):
        namespace.replace(
            "people",
            spark.range(3).selectExpr("IF(id = 2, raise_error('stop'), id) AS other"),
        )
    assert_rows_equal(namespace.read("people"), [{"name": "Ada"}])


def test_replace_rejects_managed_table(spark, namespace):
    spark.range(1).write.saveAsTable(f"{namespace.name}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        namespace.replace("managed", spark.range(2))
    assert namespace.read("managed").count() == 1


@pytest.mark.parametrize("slices", [1, 4, 500])
def test_partitioned_database_read_returns_each_row_exactly_once(spark, slices):
    key_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN -9223372036854775808 WHEN 2 THEN 9223372036854775807 ELSE id DIV 2 END"
    source_df = spark.range(100).selectExpr(
        f"{key_expr} AS id", "repeat('ż ', int(id * 700)) AS text"
    )
    database = Database.of_session(spark)
    database.replace("sparse", source_df.where("length(text) < 5000"))
    database.append(
        "sparse", source_df.where("length(text) >= 5000").select("text", "id")
    )
    result_df = database.read("sparse", slices=slices)
    assert_rows_equal(result_df, source_df)
    partition_sizes_df = (
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 100 / slices + 3


def test_merging_diff_reproduces_new_table(spark, handmade):
    job = Job(spark, handmade.path)
    old_df = job.table("educational_data")
    new_df = merging.table_as_of(spark, handmade.path)
    changes_df = capture.with_log_position(
        capture.diff_tables(old_df, new_df), 1, layout.SNAPSHOT_TIME
    )
    assert {row.op for row in changes_df.select("op").collect()} == {"c", "u", "d"}
    assert_rows_equal(merge.merge_changes(old_df, changes_df).drop("last_lsn"), new_df)


def test_merge_is_idempotent_and_retains_previous_version(spark, handmade, out):
    first_run_df = merging.merge_changes_into_table(spark, handmade.path, out)
    assert_rows_equal(
        merging.merge_changes_into_table(spark, handmade.path, out), first_run_df
    )
    assert len(list(Path(out, "lake", "investment_data").glob("write-*"))) == 2


def test_merge_ignores_stale_changes(spark):
    target_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'new', 20L), (2L, 'kept', 20L) AS merged (id, name, last_lsn)"
    )
    stale_df = spark.range(1, 3).selectExpr(
        "id AS row_id", "10L AS lsn", "IF(id = 1, (id, 'old' AS name), NULL) AS after"
    )
    assert_rows_equal(merge.merge_changes(target_df, stale_df), target_df)


def test_upsert_is_idempotent(spark):
    target_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a', 'x'), (2, 'b', 'y') AS stored (id, city, job)"
    )
    updates_df = spark.sql(
        "SELECT * FROM VALUES (9, 1, NULL), (8, 1, 'z'), (7, 3, 'c') AS sent (line, id, city)"
    )
    first_run_df = merge.upsert(target_df, updates_df, "line")
    assert sorted(map(tuple, first_run_df.collect())) == [
        (1, None, "x", "updated"),
        (2, "b", "y", "unchanged"),
        (3, "c", None, "inserted"),
    ]
    second_run_df = merge.upsert(first_run_df.drop("outcome"), updates_df, "line")
    assert_rows_equal(
        second_run_df,
        first_run_df.selectExpr("id", "city", "job", "'unchanged' AS outcome"),
    )

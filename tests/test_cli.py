"""End-to-end CLI tests, from source files to lake tables."""

import shlex
import shutil
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows_equal, group_by, collect_rows
from tests.support.odd_tables import build_zip
from wakeline.cli import EXIT_ERASURE_PENDING, main
from wakeline.plans.lake_tables import erase_deleted_rows
from wakeline.plans.layout import ADDICTION_TOPIC
from wakeline.plans.streams import STREAM_PORTFOLIO_TOTALS_SQL
from wakeline.sources.database import Database
from wakeline.sources.topics import TopicLog


@pytest.fixture
def wakeline(spark, capsys):
    def run(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run


def test_ingests_files_into_lake(wakeline, tmp_path, out, lake):
    (tmp_path / "People.csv").write_text("Full Name,Returns (%)\nAda,5\nBo,\n")
    assert (
        wakeline(f"load-files {tmp_path}/People.csv --reports {out}/reports")
        == "people: 2 rows\n"
    )
    topic_args = f"people --topics {out}/topics --registry {out}/schemas --prefix shop"
    for _ in range(2):
        wakeline(f"snapshot {topic_args} --derive-schemas")
        wakeline(
            f"ingest {topic_args} --lake {lake.root} --progress {out}/progress --by-day"
        )
    wakeline(f"compact {lake.root}/people")
    assert wakeline(f"preview {lake.root}/people").endswith("people: 4 rows\n")
    rows = [
        {"Full Name": "Ada", "Returns (%)": 5, "id": 1},
        {"Full Name": "Bo", "Returns (%)": None, "id": 2},
    ]
    assert_rows_equal(lake.table("people").read().select(*rows[0]), rows * 2)


def test_loads_folders_and_archives_with_table_prefix(wakeline, tmp_path, out):
    (tmp_path / "in").mkdir()
    assert (
        wakeline(f"load-folder {tmp_path}/in --namespace downloads --reports {out}")
        == ""
    )
    (tmp_path / "in" / "loose.csv").write_text("a\n1\n")
    (tmp_path / "in" / "set.zip").write_bytes(
        build_zip({"packed.csv": "a\n1\n2\n", "other.csv": "a\n"})
    )
    load_args = f"{tmp_path}/in --namespace downloads --reports {out}"
    assert wakeline(f"load-folder {load_args} --prefix raw_") == "raw_loose: 1 rows\n"
    assert (
        wakeline(f"load-archives {load_args} --prefix raw_ --allow packed.csv")
        == "raw_packed: 2 rows\n"
    )


def test_capture_feed_is_idempotent(wakeline, spark, handmade, out):
    command = (
        f"capture-feed {handmade.path}/wal_changes.parquet --registry {handmade.path}/registry_entries.parquet "
        f"--topics {out}/topics --progress {out}/progress --prefix data_source "
        "--tables public.addiction_data --images addiction_data=addiction --no-tombstones"
    )
    for _ in range(2):
        wakeline(command)
    changes = group_by(handmade.table("wal_changes"), "source_schema", "source_table")[
        "public", "addiction_data"
    ]
    assert TopicLog(spark, f"{out}/topics").records().count() == len(
        group_by(changes, "lsn")
    )


def test_backfills_lake_table_and_erases_deleted_rows(
    wakeline, spark, handmade, out, lake
):
    source_args = f"--topics {handmade.path}/avro_log.parquet --registry {handmade.path}/registry_entries.parquet"
    wakeline(
        f"ingest addiction_data {source_args} --prefix data_source --lake {lake.root} --progress {out}/progress"
    )
    table = lake.table("addiction_data")
    original_rows = collect_rows(table.read())
    table_args = f"{table.path} {source_args} --topic {ADDICTION_TOPIC}"
    table.replace(
        table.read().where("msg_ts >= TIMESTAMP '2025-01-12 00:00:00Z'")
    ).purge()
    wakeline(f"backfill {table_args} --start 2025-01-01 --end 2025-01-12")
    assert_rows_equal(table.read(), original_rows)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        wakeline(
            f"backfill {table_args} --start 2025-01-01 --end 2025-01-12 --topics {out}/mistyped"
        )
    assert wakeline(f"erase {table_args} --audit {out}/audit") == ""
    expected_df = erase_deleted_rows(spark, handmade.path)
    assert_rows_equal(table.read_as(expected_df.schema), expected_df)


def test_tables_persist_across_cli_processes(wakeline, spark, tmp_path, out, lake):
    def run_in_subprocess(command: str, expected_exit_code: int = 0) -> str:
        conf_args = f"--conf spark.sql.warehouse.dir={out}/tables --conf spark.checkpoint.dir={out}/scratch"
        argv = [
            sys.executable,
            "-m",
            "wakeline",
            *f"--master local[2] {conf_args} {command}".split(),
        ]
        result = subprocess.run(
            argv,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == expected_exit_code, result.stderr
        return result.stdout

    (tmp_path / "people.csv").write_text("name\nAda\nBo\n")
    spark.sql(
        """SELECT 5L lsn, 1L tx_id, now() commit_ts, 'public' source_schema, 'people' source_table, 'd' op,
                  2L row_id, named_struct('name', 'Bo') person"""
    ).write.parquet(f"{out}/feed")
    topic_args = f"--topics {out}/topics --registry {out}/schemas"
    table_path = f"{lake.root}/people"
    run_in_subprocess(f"load-files {tmp_path}/people.csv --reports {out}/reports")
    run_in_subprocess(f"snapshot people {topic_args} --prefix shop --derive-schemas")
    wakeline(
        f"capture-feed {out}/feed {topic_args} --prefix shop --images people=person --progress {out}/capture"
    )
    run_in_subprocess(
        f"ingest people {topic_args} --prefix shop --lake {lake.root} --progress {out}/ingest"
    )
    erase_command = f"erase {table_path} {topic_args} --topic shop.public.people --audit {lake.root}/audit"
    (pending_path,) = run_in_subprocess(erase_command, EXIT_ERASURE_PENDING).split()
    assert run_in_subprocess(f"compact {table_path}").split()[0] == pending_path
    assert lake.table("audit").read().first().status == "pending"

    for folder in lake.table("people").unused_folders():
        shutil.rmtree(folder)
    assert wakeline(erase_command) == ""
    assert_rows_equal(
        lake.table("audit").read().drop("erased_ts"),
        [{"id": 2, "n_rows": 1, "status": "erased"}],
    )
    assert list(pd.read_parquet(table_path)["name"]) == ["Ada"]


@pytest.mark.parametrize("message_format", ["avro", "json", "wrapped-json"])
def test_ingests_files_into_lake_via_database(
    wakeline, spark, tmp_path, out, lake, message_format
):
    (tmp_path / "trades.csv").write_text("ID,op,lsn,write_id,paid\n7,buy,9,w-17,true\n")
    path_args = f"--reports {out}/reports --topics {out}/topics --lake {lake.root} --progress {out}/progress"
    command = f"files-to-lake {tmp_path}/trades.csv --database {Database.of_session(spark).url} --prefix shop {path_args}"
    for _ in range(2):
        assert wakeline(f"{command} --format {message_format}") == "trades: 1 rows\n"
    stored_df = (
        lake.table("trades").read().select("ID", "op_", "lsn_", "write_id", "paid")
    )
    assert tuple(stored_df.first()) == (7, "buy", 9, "w-17", True)


@pytest.mark.parametrize(
    "options",
    ["json --columns 'funds=id bigint, fee decimal(4,2), day date'", "wrapped-json"],
)
def test_snapshots_database_table_as_json(wakeline, spark, out, lake, options):
    df = spark.sql("SELECT 1L id, 10.50 fee, DATE '2024-02-29' day")
    database = Database.of_session(spark)
    database.replace("funds", df)
    topic_args = f"funds --topics {out}/topics --prefix shop"
    wakeline(
        f"snapshot {topic_args} --database {database.url} --format {options.split()[0]}"
    )
    wakeline(
        f"ingest {topic_args} --lake {lake.root} --progress {out}/progress --format {options}"
    )
    assert_rows_equal(lake.table("funds").read().select(*df.columns), df)


def test_produces_and_consumes_events(wakeline, spark, out, lake):
    events_df = spark.range(20).selectExpr(
        "string(id) AS id", "timestamp_seconds(id) AS at"
    )
    events_df.write.parquet(f"{out}/events")
    topic_args = f"--topics {out}/topics --registry {out}/schemas --topic clicks"
    assert "partition 0" in wakeline(
        f"produce {out}/events {topic_args} --derive-schemas --reports {out}/reports"
    )
    for _ in range(2):
        wakeline(
            f"consume clicks {topic_args} --lake {lake.root} --progress {out}/progress"
        )
    assert_rows_equal(lake.table("clicks").read().select(*events_df.columns), events_df)


def test_replays_dead_letters_after_schema_registration(
    wakeline, spark, handmade, out, lake
):
    def register_schemas(table):
        spark.read.parquet(f"{handmade.path}/{table}.parquet").write.parquet(
            f"{out}/schemas", "append"
        )

    common_args = f"--registry {out}/schemas --lake {lake.root}"
    register_schemas("registry_entries")
    source_args = f"investment_data --topics {handmade.path}/late_schema_log.parquet --prefix data_source"
    wakeline(f"ingest {source_args} {common_args} --progress {out}/progress --by-day")
    n_quarantined = lake.quarantine.read().count()
    register_schemas("late_registry_entries")
    assert (
        int(wakeline(f"replay {common_args}").split()[-2])
        == lake.quarantine.read().count()
        < n_quarantined
    )
    assert (
        not lake.table("investment_data").read().where("annual_fee = -0.42").isEmpty()
    )


def test_live_job_processes_new_files_incrementally(wakeline, spark, handmade, out):
    changes_df = spark.read.parquet(f"{handmade.path}/wal_changes.parquet")
    spark.read.parquet(f"{handmade.path}/investment_data.parquet").write.parquet(
        f"{out}/in/investment_data.parquet"
    )
    for batch_no in (0, 1):
        changes_df.where(f"lsn % 2 = {batch_no}").write.parquet(
            f"{out}/in/wal_changes.parquet", "append"
        )
        wakeline(
            f"run stream_portfolio_totals {out}/in --live --out-dir {out}/job --result {out}/{batch_no}"
        )
    assert_rows_equal(
        spark.read.parquet(f"{out}/1"),
        handmade.sql(STREAM_PORTFOLIO_TOTALS_SQL).to_pylist(),
    )
    assert not Path(out, "job", "replay").exists()

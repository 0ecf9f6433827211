"""Test that approximate results and synthetic data stay within their error bounds."""

from collections import Counter
from datetime import date, timedelta
from math import sqrt

from tests.support.compare import group_by, collect_rows
from tests.support.dataset import MILLISECOND
from wakeline.operators import sketches
from wakeline.plans import auditing, layout, raw_files, streams, topic_health
from wakeline.sources import generators


def _is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_csv_cardinality(spark, data):
    cells = data.sql(f"{raw_files.PARSED_CSV_SQL} FROM cells").to_pylist()
    cells_by_column = group_by(cells, "file_path", "column_no", "column_name")
    result = collect_rows(raw_files.approx_csv_cardinality(spark, data.path))
    assert len(result) == len(cells_by_column)
    for row in result:
        column_cells = cells_by_column[
            row["file_path"], row["column_no"], row["column_name"]
        ]
        values = [cell["value"] for cell in column_cells if cell["value"] is not None]
        assert row["n_values"] == len(values)
        assert (
            _is_within_tolerance(row["approx_distinct"], len(set(values)))
            if values
            else row["approx_distinct"] == 0
        )


def test_approx_changed_rows(spark, data, out, lake):
    feed = [
        change | {"day": change["commit_ts"].date()}
        for change in data.table("wal_changes")
    ]
    changes_by_table = group_by(feed, "source_schema", "source_table")

    def count_distinct_rows(row, start_date, end_date):
        changes = changes_by_table[row["source_schema"], row["source_table"]]
        return len(
            {
                change["row_id"]
                for change in changes
                if start_date <= change["day"] <= end_date
            }
        )

    result = collect_rows(auditing.approx_changed_rows(spark, data.path, out))
    assert len(result) == len(group_by(feed, "source_schema", "source_table", "day"))
    for row in result:
        assert _is_within_tolerance(
            row["approx_rows"],
            count_distinct_rows(row, row["commit_day"], row["commit_day"]),
        )
        assert _is_within_tolerance(
            row["approx_rows_to_date"],
            count_distinct_rows(row, date.min, row["commit_day"]),
        )
    week = date(2025, 2, 3), date(2025, 2, 9)
    for row in collect_rows(
        sketches.estimate_changed_rows_between(
            lake.table("changed_row_sketches").read(), *week
        )
    ):
        assert _is_within_tolerance(row["approx_rows"], count_distinct_rows(row, *week))


def test_approx_capture_lag(spark, data):
    lags = {}
    for change in data.changes("avro_log", *layout.MAIN_TOPICS):
        if change["op"] != "r":
            lag = (change["msg_ts"] - change["commit_ts"]) // MILLISECOND
            lags.setdefault((change["topic"], change["commit_ts"].date()), []).append(
                lag
            )
    result = collect_rows(topic_health.approx_capture_lag(spark, data.path))
    assert len(result) == len(lags)
    for row in result:
        sorted_lags = sorted(lags[row["topic"], row["commit_day"]])
        count = len(sorted_lags)
        assert (row["n_changes"], row["max_ms"]) == (count, sorted_lags[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = [
                rank for rank, lag in enumerate(sorted_lags, 1) if lag == row[name]
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def _assert_frequent_keys(result, records):
    records_by_topic = group_by(
        (record for record in records if record["msg_key"] is not None), "topic"
    )
    assert {(row["topic"],) for row in result} <= records_by_topic.keys()
    for (topic,), keyed_records in records_by_topic.items():
        counts = Counter(record["msg_key"].hex().upper() for record in keyed_records)
        reported = {row["key_hex"]: row for row in result if row["topic"] == topic}
        assert {
            key for key, count in counts.items() if count >= 0.01 * len(keyed_records)
        } <= reported.keys()
        for key, row in reported.items():
            assert row["n_keyed"] == len(keyed_records)
            assert (
                abs(row["approx_records"] - counts[key])
                <= 0.005 * len(keyed_records)
                <= counts[key]
            )


def test_approx_hot_keys(spark, data):
    _assert_frequent_keys(
        collect_rows(topic_health.approx_hot_keys(spark, data.path)),
        data.table("avro_log"),
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 < 30 THEN id % 100 WHEN id % 250 = 99 THEN -1 ELSE id + 100 END"
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "'t' AS topic", f"binary(string({key_expr})) AS msg_key"
    )
    result = collect_rows(sketches.find_frequent_keys(df))
    assert len(result) == 30
    _assert_frequent_keys(result, collect_rows(df))


def test_stream_signups_with_lateness(spark, data):
    upper_bounds = Counter()
    lower_bounds = Counter()
    max_event_time = None
    for _, batch in sorted(group_by(data.table("user_signups"), "received_ts").items()):
        event_times = [event["signup_ts"] for event in batch]
        max_event_time = max(filter(None, [max_event_time, *event_times]))
        for event_time in event_times:
            hour = event_time.replace(minute=0, second=0, microsecond=0)
            upper_bounds[hour] += 1
            lower_bounds[hour] += max_event_time - event_time < timedelta(hours=2)
    result = collect_rows(streams.stream_signups_with_lateness(spark, data.path))
    actual_counts = Counter({row["hour_start"]: row["n_signups"] for row in result})
    assert len(actual_counts) == len(result)
    assert lower_bounds <= actual_counts <= upper_bounds


def test_generated_rows_are_uniform_and_independent(spark):
    rows = collect_rows(generators.generate_education_rows(spark, 60_000, seed=3))
    names = [
        f"{first} {last}"
        for first in generators.FIRST_NAMES
        for last in generators.LAST_NAMES
    ]
    distributions = [
        (lambda row: row["full_name"], names),
        (lambda row: row["age"], range(18, 61)),
        (lambda row: row["education_level"], ["Primary", "Secondary", "Tertiary"]),
        (lambda row: row["year_started"], range(1990, 2021)),
        (lambda row: row["year_completed"] - row["year_started"], range(2, 7)),
        (
            lambda row: row["average_grade"],
            [(half_step + 1) // 2 / 10 for half_step in range(80)],
        ),
        (
            lambda row: (row["major"], row["institution_type"]),
            [
                (major, institution_type)
                for major in generators.MAJORS
                for institution_type in ("Public", "Private")
            ],
        ),
    ]
    assert len(set(names)) == 100
    for get_value, domain in distributions:
        counts = Counter(map(get_value, rows))
        weights = Counter(domain)
        assert counts.keys() == weights.keys()
        for value, weight in weights.items():
            expected = len(rows) * weight / len(domain)
            assert abs(counts[value] - expected) <= 3 + 6 * sqrt(expected)


def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate(seed):
        return collect_rows(
            generators.generate_education_rows(spark, 200, seed).sort("id")
        )

    baseline = generate(1)
    monkeypatch.setattr(generators, "_ROWS_PER_TASK", 3)
    assert generate(1) == baseline != generate(2)

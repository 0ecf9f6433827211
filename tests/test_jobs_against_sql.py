"""Test that every job with a reference SQL query returns the same columns, types and rows as that query."""

import inspect

import pyarrow as pa
import pytest

from tests.support.compare import assert_rows_equal
from wakeline.operators import skew
from wakeline.plans.index import discover_jobs

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def describe_type(data_type):
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, describe_type(field.type)) for field in schema]


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data, name):
    actual = JOBS[name](spark, data.path).toArrow()
    expected = data.sql(SQL_BY_JOB[name])
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "name",
    ["table_as_of", "soft_delete_table", "consumer_backlog", "stream_portfolio_totals"],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, handmade, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert_rows_equal(
        JOBS[name](spark, handmade.path), handmade.sql(SQL_BY_JOB[name]).to_pylist()
    )

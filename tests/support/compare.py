"""Order-independent comparison helpers for test results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalise_value(value):
    """Return a comparison key that makes nulls sortable, treats NaNs as equal and converts aware datetimes to UTC."""
    if value is None:
        return (0, "")
    if isinstance(value, float) and math.isnan(value):
        return (1, "")
    if isinstance(value, datetime) and value.tzinfo:
        return (2, value.astimezone(UTC))
    if isinstance(value, Mapping):
        return (
            2,
            tuple(
                (name, _normalise_value(field)) for name, field in sorted(value.items())
            ),
        )
    return (
        2,
        tuple(map(_normalise_value, value)) if isinstance(value, list) else value,
    )


def _is_close(left, right) -> bool:
    use_tolerance = isinstance(left[1], float) and isinstance(
        right[1], float | int | Decimal
    )
    return left == right or (
        use_tolerance and math.isclose(left[1], right[1], rel_tol=1e-9, abs_tol=1e-12)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Doubles are compared with a tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if actual and expected:
        assert set(actual[0]) == set(expected[0]), set(actual[0]) ^ set(expected[0])
    columns = list((actual or expected or [{}])[0])
    actual_rows, expected_rows = (
        sorted(tuple(_normalise_value(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    rows_match = len(actual_rows) == len(expected_rows) and all(
        all(map(_is_close, *pair))
        for pair in zip(actual_rows, expected_rows, strict=True)
    )
    unexpected = sorted(set(actual_rows) - set(expected_rows))[:2]
    missing = sorted(set(expected_rows) - set(actual_rows))[:2]
    assert (
        rows_match
    ), f"{len(actual_rows)} rows for {len(expected_rows)} of {columns}\nsurplus: {unexpected!s:.900}\nmissing: {missing!s:.900}"


def select_columns(row: Mapping | None, *columns: str) -> dict:
    """Select the given columns from a row, filling missing columns with null."""
    return {name: (row or {}).get(name) for name in columns}


def group_by(rows: Iterable[Mapping], *key_columns: str) -> dict[tuple, list]:
    groups: dict[tuple, list] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups

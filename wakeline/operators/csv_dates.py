"""Convert CSV columns with date-like names to timestamps. A column with any unparseable value stays a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import with_column_no_pushdown
from wakeline.functions.date_layouts import (
    DATE_FORMATS,
    parse_date_candidates,
    parse_date,
)
from wakeline.functions.forms import parse_as
from wakeline.operators.csv_tables import COLUMN_KEY, TextTables, column_types
from wakeline.workspace import materialize

_METRIC_COLUMNS = ("n_values", "n_bad", "outcome", "earliest", "latest")


def _aggregate_parse_stats(values: DataFrame, n_formats: int, *extra_aggs) -> DataFrame:
    """Aggregate per-column parse statistics for each candidate format in the ``readings`` array."""
    stats_sql = ", ".join(
        f"struct({index} AS place, count(readings[{index}]) AS n_good, "
        f"min(readings[{index}]) AS earliest, max(readings[{index}]) AS latest)"
        for index in range(n_formats)
    )
    return values.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("n_values"),
        F.count(parse_as(F.col("value"), "double")).alias("n_numbers"),
        F.expr(f"array({stats_sql}) AS tallies"),
        *extra_aggs,
    )


def _decide_date_conversions(
    columns: DataFrame, parse_stats: DataFrame, *extra_columns: str
) -> DataFrame:
    """Determine each column's conversion outcome from the selected format's statistics (``tally``).

    Numeric columns are not converted because their time unit is unknown.
    """
    report = (
        columns.join(parse_stats, COLUMN_KEY, "left")
        .fillna({"n_values": 0})
        .withColumn("n_bad", F.expr("n_values - coalesce(tally.n_good, 0)"))
    )
    outcome = (
        F.when(F.col("n_values") == 0, "empty")
        .when(F.col("n_numbers") == F.col("n_values"), "numeric")
        .when(F.col("n_bad") > 0, "unchanged")
        .otherwise("converted")
    )
    date_bounds = {
        name: F.when(outcome == "converted", F.col("tally")[name])
        for name in ("earliest", "latest")
    }
    report = report.withColumns({"outcome": outcome, **date_bounds})
    return materialize(
        report.select(*COLUMN_KEY, "column_name", *extra_columns, *_METRIC_COLUMNS)
    )


def coerce_iso_dates(tables: TextTables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the tables with ISO date columns converted, and a report on every column with a date-like name."""
    columns, values = tables.date_columns()
    parsed = with_column_no_pushdown(
        values, "readings", F.array(parse_as(F.col("value"), "timestamp_ntz"))
    )
    report = _decide_date_conversions(
        columns,
        _aggregate_parse_stats(parsed, 1).withColumn("tally", F.col("tallies")[0]),
    )
    return (
        tables.typed(
            column_types(report.where("outcome = 'converted'"), F.lit("timestamp_ntz"))
        ),
        report,
    )


def guess_and_coerce_dates(
    tables: TextTables,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Like ``coerce_iso_dates``, but infer each column's format and report it as ``date_format``.

    A column's first value determines the candidate formats. If it matches several, as ``07/01/2024``
    does, the format that parses the most values is selected, with ties broken by ``DATE_FORMATS`` order.
    """
    columns, values = tables.date_columns()
    parsed_dates = parse_date_candidates(F.col("value"))
    first_parsed_dates = F.min_by("readings", "record_id").alias("first_readings")
    parse_stats = _aggregate_parse_stats(
        with_column_no_pushdown(values, "readings", parsed_dates),
        len(DATE_FORMATS),
        first_parsed_dates,
    )
    candidates = F.filter(
        "tallies", lambda stats: F.get("first_readings", stats.place).isNotNull()
    )
    ranked = F.transform(
        candidates,
        lambda stats: F.struct((-stats.n_good).alias("rank"), stats.alias("tally")),
    )
    best_stats = parse_stats.withColumn("tally", F.array_min(ranked).tally)
    with_format = best_stats.withColumn(
        "date_format", F.get(F.lit(list(DATE_FORMATS)), "tally.place")
    )
    report = _decide_date_conversions(columns, with_format, "date_format")
    return (
        tables.typed(
            column_types(report.where("outcome = 'converted'"), F.col("date_format")),
            parse_date,
        ),
        report,
    )

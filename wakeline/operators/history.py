"""Row history: SCD Type 2 versions, net changes, audit trails and point-in-time lookups."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import flatten_struct, quoted, union_all
from wakeline.functions.utc import utc_day
from wakeline.operators.capture import ROW_KEY_COLUMNS, TABLE_KEY_COLUMNS
from wakeline.operators.graph import resolve_chains
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.ordering import (
    following,
    previous,
    total_before,
    with_running_aggregates,
)
from wakeline.workspace import materialize


def build_scd2_history(
    table: DataFrame, changes: DataFrame, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Build an SCD Type 2 history with every version of each row and its validity interval.

    Rows in ``table`` are the initial versions and have a null start. A delete only closes the previous version.
    """
    deduplicated = materialize(
        changes.select("row_id", "lsn", "commit_ts", "after").dropDuplicates(
            ["row_id", "lsn"]
        )
    )
    events = union_all(
        [
            table.select(
                F.col(quoted(key)).alias("row_id"), F.struct("*").alias("after")
            ),
            deduplicated,
        ]
    )
    is_version = F.col("after").isNotNull()
    intervals = with_running_aggregates(
        events,
        ["row_id"],
        ["lsn"],
        earlier=total_before(is_version),
        next=following(F.struct("lsn", "commit_ts")),
    )
    return intervals.where(is_version).select(
        F.col("row_id").alias(key),
        F.expr("earlier + 1 AS version_no"),
        F.expr("lsn AS from_lsn"),
        F.expr("commit_ts AS valid_from"),
        F.expr("next.lsn AS to_lsn"),
        F.expr("next.commit_ts AS valid_to"),
        F.expr("next IS NULL AS is_current"),
        *flatten_struct(intervals, "after", without=[key]),
    )


def build_history_from_loads(
    loads: DataFrame, latest_load_no: int | None, key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Build one version per run of consecutive ``load_no`` values in which a row was present and unchanged.

    ``key`` must be unique within each load, so no window partition has more rows than there are loads.
    """
    load_window = Window.partitionBy(key).orderBy("load_no")
    rows = loads.select(
        key,
        "load_no",
        F.struct(*map(quoted, loads.drop(key, "load_no").columns)).alias("row"),
    )
    previous_load = F.lag(F.struct("load_no", "row")).over(load_window)
    is_same_version = (previous_load.load_no == F.col("load_no") - 1) & (
        previous_load.row == F.col("row")
    )
    numbered = rows.withColumn(
        "version_no",
        F.count_if(~is_same_version.eqNullSafe(True)).over(load_window).cast("int"),
    )
    versions = numbered.groupBy(key, "version_no").agg(
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
        F.first("row").alias("row"),
    )
    is_current = (F.col("last_load") == latest_load_no).alias("is_current")
    return versions.select(
        key, "version_no", "first_load", "last_load", is_current, "row.*"
    )


def net_changes(feed: DataFrame, *image_columns: str) -> DataFrame:
    """Return one net change per row and UTC day, with the latest values of ``image_columns``.

    A row inserted and then deleted on the same day has no net change.
    """
    deduplicated = feed.select(
        *ROW_KEY_COLUMNS, "lsn", "commit_ts", "op", *image_columns
    ).dropDuplicates(["lsn"])
    daily_changes = deduplicated.groupBy(
        *ROW_KEY_COLUMNS, utc_day("commit_ts").alias("commit_day")
    ).agg(
        F.min_by(F.col("op") != "c", "lsn").alias("existed"),
        F.max_by(
            F.struct((F.col("op") != "d").alias("exists"), *image_columns), "lsn"
        ).alias("last"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.count("*").alias("n_changes"),
    )
    net_op = "CASE WHEN NOT existed THEN 'c' WHEN last.exists THEN 'u' ELSE 'd' END AS net_op"
    return daily_changes.where("existed OR last.exists").selectExpr(
        *ROW_KEY_COLUMNS,
        "commit_day",
        net_op,
        "first_lsn",
        "last_lsn",
        "n_changes",
        *(f"last.{image}" for image in image_columns),
    )


def get_column_changes(changes: DataFrame) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    column_names = changes.schema["after"].dataType.names
    value_pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"string(before.{quoted(name)}) AS old_value"),
            F.expr(f"string(after.{quoted(name)}) AS new_value"),
        )
        for name in column_names
    )
    updates = changes.where("op = 'u' AND before IS NOT NULL")
    unpivoted = updates.select(
        "row_id", "lsn", "commit_ts", F.inline(F.array(*value_pairs))
    )
    # Duplicate changes are identical, so deduplicate last to shuffle only the changed values.
    return unpivoted.where("NOT old_value <=> new_value").distinct()


def build_initial_snapshot(
    tables: Mapping[str, DataFrame], key: str = SERIAL_ID_COLUMN
) -> DataFrame:
    """Return ``source_table`` and ``row_id`` for every stored row, as a snapshot read that precedes all changes."""
    return union_all(
        table.select(
            F.lit(name).alias("source_table"),
            F.col(quoted(key)).alias("row_id"),
            F.lit("r").alias("op"),
        )
        for name, table in tables.items()
    )


def count_live_rows_per_day(
    tables: Mapping[str, DataFrame], feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each table's ``n_rows`` at the end of each UTC day and the ``net_change`` from the previous day.

    ``feed`` must contain changes for these tables only. Changes are pre-aggregated to one per row and day,
    so window partition sizes are bounded by the date range.
    """
    n_days = (last_day - first_day).days + 1
    day_index = F.greatest(F.datediff(utc_day("commit_ts"), F.lit(first_day)), F.lit(0))
    changes = feed.select(
        "source_table", "row_id", "lsn", "op", day_index.alias("day")
    ).where(F.col("day") < n_days)
    events = union_all(
        [build_initial_snapshot(tables).withColumn("day", F.lit(-1)), changes]
    )
    row_window = Window.partitionBy("source_table", "row_id").orderBy("day")
    deltas = (
        events.groupBy("source_table", "row_id", "day")
        .agg(F.max(F.struct("lsn", F.expr("int(op != 'd') AS alive"))).alias("last"))
        .withColumn("alive", F.max("last").over(row_window).alive)
        .select(
            "source_table",
            "day",
            (F.col("alive") - F.lag("alive", default=0).over(row_window)).alias("step"),
        )
    )
    date_spine = feed.sparkSession.range(n_days, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("source_table"),
        F.expr("int(id) AS day"),
        F.lit(0).alias("step"),
    )
    daily_deltas = (
        deltas.unionByName(date_spine)
        .groupBy("source_table", "day")
        .agg(F.sum("step").alias("net_change"))
    )
    totals = daily_deltas.withColumn(
        "n_rows",
        F.sum("net_change").over(Window.partitionBy("source_table").orderBy("day")),
    )
    count_day = F.date_add(F.lit(first_day), "day").alias("count_day")
    return totals.where("day >= 0").select(
        "source_table", count_day, "n_rows", "net_change"
    )


def join_as_of(
    facts: DataFrame, changes: DataFrame, foreign_key: str, fact_id: str
) -> DataFrame:
    """Join each fact to the referenced row's latest change with a lower ``lsn``, as ``as_of`` (``lsn``, ``after``).

    Facts and changes are unioned and ordered per join key, which avoids a many-to-many join. ``fact_id``
    breaks ties between facts with the same ``lsn``.
    """
    versions = changes.select(
        F.col("row_id").alias(foreign_key),
        "lsn",
        F.struct("lsn", "after").alias("_version"),
    )
    events = union_all([facts, versions.dropDuplicates([foreign_key, "lsn"])])
    flagged = materialize(
        events.withColumn("_is_version", F.col("_version").isNotNull())
    )
    merged = with_running_aggregates(
        flagged,
        [foreign_key],
        ["lsn", "_is_version", fact_id],
        as_of=previous(F.col("_version")),
    )
    return merged.where("NOT _is_version").drop("_version", "_is_version")


def price_orders_as_of(
    order_changes: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Price each inserted order using its product's price as of the order's ``lsn``."""
    inserts = (
        order_changes.where("op = 'c'")
        .select("row_id", "lsn", "after.product_id", "after.quantity")
        .distinct()
    )
    prices = product_changes.select(
        "row_id", "lsn", F.struct("after.price_cents").alias("after")
    )
    return join_as_of(inserts, prices, "product_id", "row_id").selectExpr(
        "row_id AS order_id",
        "lsn AS order_lsn",
        "product_id",
        "quantity",
        "as_of.lsn AS price_lsn",
        "as_of.after.price_cents",
        "try_multiply(quantity, as_of.after.price_cents) AS amount_cents",
    )


def resolve_original_ids(feed: DataFrame) -> DataFrame:
    """Return ``original_id`` and ``n_moves`` for each id created by a primary key change; both are null for cycles."""
    key_changes = feed.where("op = 'c' AND moved_from IS NOT NULL")
    links = key_changes.groupBy(*TABLE_KEY_COLUMNS, F.col("row_id").alias("node")).agg(
        F.min_by("moved_from", "lsn").alias("target")
    )
    return resolve_chains(links, TABLE_KEY_COLUMNS).selectExpr(
        *TABLE_KEY_COLUMNS, "node AS row_id", "target AS original_id", "hops AS n_moves"
    )

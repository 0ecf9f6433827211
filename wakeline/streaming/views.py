"""Materialized views maintained incrementally from a change stream: a replica, grouped totals and a join.

Each has ``follow``, which processes a stream in micro-batches, and ``read``. The change with the highest ``lsn``
determines a row's state, so duplicates, arrival order and batch boundaries don't affect the result. A batch reads
and writes only the rows that it affects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.columns import conform_to_schema, create_empty_df
from wakeline.operators.decoding import Decoded
from wakeline.operators.formats import Format
from wakeline.operators.keys import SERIAL_ID_COLUMN
from wakeline.operators.skew import join_salted
from wakeline.sources.keyed import ClusteredTable, KeyedTable
from wakeline.sources.lake import BatchId, Lake
from wakeline.sources.topics import topic_to_table_name
from wakeline.streaming.ingest import BatchDecoder
from wakeline.streaming.progress import Progress
from wakeline.workspace import cached, materialize, run_concurrently

_MIN_LSN = -(2**63)


class TableReplica:
    """Maintains a replica of a source table from its change topic.

    Deletes are retained so that older changes cannot restore a deleted row. When two records for a row have the
    same ``lsn``, the later arrival takes precedence, so a repeated snapshot corrects errors in an earlier one.
    """

    def __init__(self, lake: Lake, wire_format: Format, topic: str):
        self.topic = topic
        self._batches = BatchDecoder.of_new_rows(wire_format, [topic], lake.quarantine)
        latest_aggs = {
            name: F.max_by(name, F.struct("lsn", "revision"))
            for name in ("lsn", "revision", "after")
        }
        self.latest = ClusteredTable(
            lake.table(f"{topic_to_table_name(topic)}_mirror"),
            ["row_id"],
            **latest_aggs,
        )

    def apply(self, changes: DataFrame, batch_id: BatchId | None = None) -> None:
        self.latest.append(
            changes.withColumn("revision", F.lit(self.latest.table.version())), batch_id
        )

    def follow(self, records: DataFrame, progress: Progress) -> None:
        def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with self._batches.open(batch_df, batch_id) as decoded:
                self.apply(decoded.changes(self.topic, ["after"]), batch_id)

        progress.for_topics(records.sparkSession, [self.topic]).run(
            records, upsert_batch
        )

    def read(self) -> DataFrame:
        return (
            self.latest.read()
            .where("after IS NOT NULL")
            .selectExpr("after.*", "lsn AS last_lsn")
        )

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Return the non-deleted rows conformed to ``schema``, or an empty DataFrame before the first batch."""
        table = self.latest.table
        return (
            conform_to_schema(self.read(), schema)
            if table.exists()
            else create_empty_df(table.spark, schema)
        )


class GroupTotals:
    """Incrementally maintains each group's row count and the non-null count and sum of an integer column.

    Changes have no ``before`` image, so each row's last group and value are stored to retract them later.
    """

    def __init__(self, lake: Lake, group: str, value: str):
        self._group, self._value = group, value
        latest_aggs = {"lsn": F.max("lsn"), "after": F.max_by("after", "lsn")}
        self._rows = ClusteredTable(
            lake.table("counted_rows"), ["row_id"], **latest_aggs
        )
        sum_aggs = {name: F.sum(name) for name in ("n_rows", "n_valued", "total_value")}
        self._totals = KeyedTable(lake.table("totals"), [group], **sum_aggs)

    def start_from(
        self, snapshot_df: DataFrame, key_column: str = SERIAL_ID_COLUMN
    ) -> None:
        """Initialize the totals from a snapshot that precedes all changes. Repeated calls are no-ops."""
        after = F.struct(self._group, self._value).alias("after")
        initial_df = snapshot_df.select(
            F.col(key_column).alias("row_id"), F.lit(_MIN_LSN).alias("lsn"), after
        )
        self._store(
            initial_df,
            initial_df.selectExpr("after AS image", "1 AS sign"),
            BatchId("start", 0),
        )

    def follow(self, changes: DataFrame, progress: Progress) -> None:
        image = F.struct(
            *(F.col("after")[name].alias(name) for name in (self._group, self._value))
        )
        progress.run(
            changes.withColumn("after", F.when(F.col("after").isNotNull(), image)),
            self._apply,
        )

    def read(self) -> DataFrame:
        return self._totals.read().where("n_rows > 0")

    def _apply(self, changes: DataFrame, batch_id: BatchId) -> None:
        with cached(self._rows.combined(changes)) as latest_df:
            joined_df = latest_df.join(
                self._rows.lookup(latest_df).toDF("row_id", "known_lsn", "before"),
                "row_id",
                "left",
            )
            with cached(
                joined_df.where("known_lsn IS NULL OR lsn > known_lsn")
            ) as newer_changes:
                self._store(
                    newer_changes,
                    newer_changes.selectExpr(
                        "stack(2, after, 1, before, -1) AS (image, sign)"
                    ),
                    batch_id,
                )

    def _store(
        self, row_states: DataFrame, signed_images: DataFrame, batch_id: BatchId
    ) -> None:
        sign = F.col("sign")
        value = F.col("image")[self._value]
        deltas = signed_images.where("image IS NOT NULL").select(
            F.col("image")[self._group].alias(self._group),
            sign.alias("n_rows"),
            F.when(value.isNull(), 0).otherwise(sign).alias("n_valued"),
            (F.coalesce(value, F.lit(0)).cast("decimal(28,0)") * sign).alias(
                "total_value"
            ),
        )
        # Write the totals first: they depend on the row state from before this batch.
        self._totals.append(deltas, batch_id)
        self._rows.append(row_states, batch_id)


class OrderView:
    """Maintains a view of current orders left-joined to their customers and products.

    Each batch recomputes the join only for orders that changed or whose customer or product changed. A narrow
    reverse index maps customers and products to their orders.
    """

    # The dimensions an order references, and the columns the view selects from each.
    _DETAILS = {"customer": ("full_name", "city"), "product": ("title", "price_cents")}

    def __init__(
        self,
        lake: Lake,
        wire_format: Format,
        orders: str,
        customers: str,
        products: str,
    ):
        self._batches = BatchDecoder.of_new_rows(
            wire_format, [orders, customers, products], lake.quarantine
        )
        self._orders = TableReplica(lake, wire_format, orders)
        self._sides = {
            "customer": TableReplica(lake, wire_format, customers),
            "product": TableReplica(lake, wire_format, products),
        }
        latest_aggs = {
            "revision": F.max("revision"),
            "row": F.max_by("row", "revision"),
        }
        self._view = KeyedTable(lake.table("order_view"), ["order_id"], **latest_aggs)
        self._pointers = ClusteredTable(
            lake.table("order_pointers"),
            ["row_id", "topic", "order_id"],
            lsn=F.max("lsn"),
        )

    def follow(self, records: DataFrame, progress: Progress) -> None:
        replicas = [self._orders, *self._sides.values()]

        def refresh_view(batch_df: DataFrame, batch_id: BatchId) -> None:
            with self._batches.open(batch_df, batch_id) as decoded:
                writes = [
                    partial(
                        replica.apply,
                        decoded.changes(replica.topic, ["after"]),
                        batch_id,
                    )
                    for replica in replicas
                ]
                writes.append(
                    partial(
                        self._pointers.append, self._new_pointers(decoded), batch_id
                    )
                )
                run_concurrently(batch_df.sparkSession, writes)
                self._view.append(
                    self._joined(self._affected_orders(decoded)), batch_id
                )

        progress.run(records, refresh_view)

    def read(self) -> DataFrame:
        return self._view.read().where("row IS NOT NULL").select("order_id", "row.*")

    def _new_pointers(self, decoded: Decoded) -> DataFrame:
        stack_args = ", ".join(
            f"'{replica.topic}', after.{dimension}_id"
            for dimension, replica in self._sides.items()
        )
        orders = decoded.changes(self._orders.topic, ["after"]).selectExpr(
            "row_id AS order_id", "lsn", "after"
        )
        return orders.selectExpr(
            "order_id", "lsn", f"stack(2, {stack_args}) AS (topic, row_id)"
        ).dropna()

    def _affected_orders(self, decoded: Decoded) -> DataFrame:
        """Return the orders affected by a batch. Stale index entries may add others, which are safe to recompute."""
        changed_keys = decoded.changes().select("topic", "row_id")
        is_order = F.col("topic") == self._orders.topic
        dependent_orders = materialize(
            self._pointers.lookup(changed_keys.where(~is_order))
        )
        orders = self._orders.latest.lookup(
            changed_keys.where(is_order)
            .select("row_id")
            .union(dependent_orders.select("order_id"))
        )
        return materialize(
            orders.selectExpr(
                "row_id AS order_id", "after IS NOT NULL AS is_live", "after.*"
            )
        )

    def _joined(self, orders: DataFrame) -> DataFrame:
        joined_df = orders
        columns = ["customer_id", "product_id", "quantity", "status"]
        for dimension, replica in self._sides.items():
            join_key = f"{dimension}_id"
            dimension_df = replica.latest.lookup(
                orders.select(F.col(join_key).alias("row_id"))
            ).select("row_id", "after")
            joined_df = join_salted(
                joined_df,
                dimension_df.toDF(join_key, dimension),
                [join_key],
                ["order_id"],
                sampled=orders,
            )
            columns.append(F.col(dimension).isNotNull().alias(f"{dimension}_found"))
            columns.extend(f"{dimension}.{name}" for name in self._DETAILS[dimension])
        revision = F.lit(self._view.table.version() + 1).alias("revision")
        return joined_df.select(
            "order_id",
            revision,
            F.when(F.col("is_live"), F.struct(*columns)).alias("row"),
        )

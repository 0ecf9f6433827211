"""Lake tables with one row per key, where upsert cost scales with batch size rather than table size."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import join_salted
from wakeline.sources.lake import BatchId, LakeTable
from wakeline.workspace import set_default_conf

MAX_UNMERGED_WRITES = 16
MAX_BROADCAST_KEYS = 100_000
MAX_LISTED_KEYS = 16_384
KEYS_PER_LIST = 256
MAX_MEAN_GAP = 16
PAGE_ROWS = 512


class KeyedTable:
    """A merge-on-read table: updates are appended, and reads merge each key's rows using ``aggregates``.

    The aggregates must be associative and preserve column names, e.g. the latest version, a sum or a
    maximum. This allows any consecutive writes to be compacted ahead of time, which ``append`` does as
    they accumulate.
    """

    def __init__(self, table: LakeTable, keys: Sequence[str], **aggregates: Column):
        self.table = table
        self.keys = list(keys)
        self._combine = aggregates

    def combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in self._combine.items())
        )

    def read(self) -> DataFrame:
        return self._finished(self.table.read())

    def has_batch(self, batch: BatchId) -> bool:
        return self.table.has_batch(batch)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Merge ``df`` into the table, unless ``batch`` has already been committed."""
        self.table.append(self._laid_out(df), batch)
        if len(self.table.folders()) > MAX_UNMERGED_WRITES:
            self._merge_recent_writes()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self.combined(df)

    def _finished(self, df: DataFrame) -> DataFrame:
        return df if len(self.table.folders()) == 1 else self.combined(df)

    def _merge_recent_writes(self) -> None:
        """Run size-tiered compaction on recent writes, so each row is rewritten O(log n) times."""
        # Folders replaced by the previous compaction were retained until now for in-flight readers.
        self.table.purge()
        recent_folders, total_bytes = [], 0
        for folder, size in reversed(self.table.folder_sizes().items()):
            if len(recent_folders) >= MAX_UNMERGED_WRITES // 2 and size > total_bytes:
                break
            recent_folders.append(folder)
            total_bytes += size
        self.table.rewrite(
            recent_folders, self._laid_out(self.table.read(recent_folders))
        )


class ClusteredTable(KeyedTable):
    """A keyed table for lookups. Each write is sorted by the first key (an integer) and uses small Parquet pages."""

    def __init__(self, table: LakeTable, keys: Sequence[str], **aggregates: Column):
        super().__init__(table, keys, **aggregates)
        table.write_options = {"parquet.page.row.count.limit": PAGE_ROWS}
        # IN lists longer than this threshold are pushed down to Parquet only as a min/max range.
        set_default_conf(
            table.spark,
            "spark.sql.parquet.pushdown.inFilterThreshold",
            str(KEYS_PER_LIST),
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys occur in ``lookup_df``. Only the first key column is required.

        The lookup values are pushed down to the scan, so Parquet statistics can prune other files and pages.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        cluster_key = self.keys[0]
        keys_df = lookup_df.select(*join_keys).dropna().distinct()
        table_df = self.table.read()
        values = (
            keys_df.select(cluster_key)
            .limit(MAX_BROADCAST_KEYS + 1)
            .toArrow()[cluster_key]
            .to_pylist()
        )
        if len(values) > MAX_BROADCAST_KEYS:
            return self._finished(
                join_salted(table_df, keys_df, join_keys, self.keys, "semi")
            )
        candidates_df = table_df.where(
            _build_key_predicate(cluster_key, sorted(set(values)))
        )
        return self._finished(
            candidates_df.join(F.broadcast(keys_df), join_keys, "semi")
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self.combined(df).sort(*self.keys)


def _build_key_predicate(column: str, values: Sequence[int]) -> str:
    """Build a bounded-size SQL predicate covering the sorted values: IN lists, or ranges if dense or numerous."""
    predicates = ["false"]
    for chunk in batched(
        values, KEYS_PER_LIST if len(values) <= MAX_LISTED_KEYS else len(values)
    ):
        is_sparse = (
            len(chunk) <= KEYS_PER_LIST
            and chunk[-1] - chunk[0] > len(chunk) * MAX_MEAN_GAP
        )
        in_clause = (
            f" AND {column} IN ({', '.join(f'{value}L' for value in chunk)})"
            if is_sparse
            else ""
        )
        predicates.append(
            f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]}{in_clause}"
        )
    return " OR ".join(predicates)

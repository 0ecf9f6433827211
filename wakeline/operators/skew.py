"""Hot key detection and skew-resistant joins.

Hot keys are detected from a sample of bounded size. The sample only affects how work is
partitioned, never the results.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wakeline.functions.columns import let
from wakeline.workspace import materialize, parallelism

SAMPLES_PER_SLICE = 32
SLICES_PER_TASK = 4
MAX_SLICES = 20_000
MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than fit in one slice, and the range boundaries (``cuts``) that split them.

    Holds at most about ``MAX_SLICES`` hashes and as many boundaries, regardless of data size.
    """

    cuts_by_hash: dict[int, int]
    cuts: Column

    @property
    def n_cuts(self) -> int:
        return sum(self.cuts_by_hash.values())

    def holds(self, keys: Sequence[str]) -> Column:
        return _key_hash_in(keys, self.cuts_by_hash)

    def n_salts(self, keys: Sequence[str]) -> Column:
        """Return each key's salt count: its slice count, rounded up to a power of two to limit CASE branches."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, n_cuts in self.cuts_by_hash.items():
            hashes_by_salt_count[2 ** n_cuts.bit_length()].append(key_hash)
        return F.coalesce(
            *(
                F.when(_key_hash_in(keys, hashes), n)
                for n, hashes in hashes_by_salt_count.items()
            ),
            F.lit(1),
        )

    def slice_of(self, sort_key: Column) -> Column:
        """Return the slice index, the number of boundaries at or before ``sort_key``, using binary search.

        The search is deliberately a loop: unrolling it into projections makes query planning time exponential.
        """
        steps = F.lit([2**power for power in reversed(range(self.n_cuts.bit_length()))])

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.try_element_at(self.cuts, index + step) <= target, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return let(sort_key, binary_search)


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes zero or more key columns."""
    return f"xxhash64({', '.join(['0', *keys])})"


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return F.expr(
        f"{key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> HotKeys | None:
    """Sample ``rows`` to find hot keys and the boundaries on the ``sort_key`` struct that split them evenly."""
    sample_size = SAMPLES_PER_SLICE * min(
        SLICES_PER_TASK * parallelism(rows.sparkSession), MAX_SLICES
    )
    projected = rows.select(
        F.expr(key_hash_sql(keys)).alias("hash"), sort_key.alias("order")
    )
    if (n_rows := projected.count()) < SAMPLES_PER_SLICE:
        return None
    sample = projected.sample(min(1.0, sample_size / n_rows), seed=0)
    boundaries = F.filter(
        F.sort_array(F.collect_list("order")),
        lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0,
    )
    hot_keys_df = (
        sample.groupBy("hash").agg(boundaries.alias("cuts")).where(F.size("cuts") > 0)
    )
    hot_key_rows = hot_keys_df.selectExpr(
        "hash", "size(cuts) AS n_cuts", "to_json(cuts) AS cuts"
    ).collect()
    if not hot_key_rows:
        return None
    boundaries_json = f"[{','.join(row.cuts for row in hot_key_rows)}]"
    boundary_type = projected.schema["order"].dataType
    sorted_boundaries = F.sort_array(
        F.flatten(
            F.from_json(F.lit(boundaries_json), ArrayType(ArrayType(boundary_type)))
        )
    )
    return HotKeys({row.hash: row.n_cuts for row in hot_key_rows}, sorted_boundaries)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] | None,
    how: str = "left",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    ``salt_cols`` names columns that vary among the fact rows of a key, or is None if rows may be
    identical. Hot keys are detected in ``facts``, or in ``sampled`` if given, which should have the same
    keys and be cheaper to scan. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    hot_keys = find_hot_keys(
        facts if sampled is None else sampled, keys, F.struct(F.lit(0))
    )
    if hot_keys is None:
        return facts.join(lookup, list(keys), how)
    if salt_cols is None:
        # Materialize the generated ids: a nondeterministic salt could lose rows on a task retry.
        facts, salt_cols = materialize(
            facts.withColumn("_copy", F.monotonically_increasing_id())
        ), ["_copy"]
    n_salts = hot_keys.n_salts(keys)
    key_casts = {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_salts))
    replicated_lookup = lookup.withColumns(key_casts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt", "_copy"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the JSON-serialized size of ``rows`` is within the broadcast limit.

    Spark's own estimate is based on compressed file sizes and can be far too low.
    """
    return (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the broadcast limit. Intended for joins without hot keys."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_broadcast_or_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] | None,
    how: str = "inner",
) -> DataFrame:
    """Join to a typically small lookup table, broadcasting it if it fits and falling back to a salted join."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, salt_cols, how)

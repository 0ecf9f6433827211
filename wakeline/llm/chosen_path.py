"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen 2018).

Buckets of sets are split recursively on tokens sampled from their MinHash signatures: sets that share a token go
to the same child bucket. With 1 / threshold tokens per split, a pair at the threshold is expected to share one
bucket at every depth, while less similar pairs are quickly separated. Small buckets are compared by brute force,
and the tree is built in as many independent runs as the target recall requires.

Splitting never separates near-duplicates, so a group that dominates a bucket is emitted as a single cluster.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import union_all
from wakeline.llm.batches import iter_equal_runs, iter_sorted_groups
from wakeline.llm.shingles import SIGNATURE_SIZE, mix64
from wakeline.operators.graph import label_local_components
from wakeline.operators.skew import join_salted, join_broadcast_or_salted
from wakeline.workspace import (
    frees_scratch,
    materialize,
    materialize_narrow,
    parallelism,
)

# Probability that a pair at the threshold has too few matching sketch tokens to become a candidate.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6
CENTRE_SAMPLE_SIZE = 128


def _group_duplicate_indices(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted indices of each value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    return (
        order[run] for run in iter_equal_runs(values[order]) if run.stop - run.start > 1
    )


def _unpack_sketches(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(batch.column("sketch").to_pylist()), np.uint16
    ).reshape(-1, SIGNATURE_SIZE)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search that finds a pair at ``threshold`` with probability ``recall``, even after ``max_depth`` splits.

    Buckets of up to ``task_rows`` sets are split within a task, down to ``leaf_rows``. Spark splits larger ones.
    """

    threshold: float = 0.8
    recall: float = 0.999
    max_depth: int = 10
    leaf_rows: int = 96
    task_rows: int = 32_768

    def __post_init__(self):
        if (
            not 0.3 <= self.threshold <= 1
            or not 0 < self.recall < 1 - 2 * SKETCH_FALSE_NEGATIVE_RATE
        ):
            raise ValueError(
                "the threshold must lie between 0.3 and 1, and the recall below 1"
            )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def min_agreement(self) -> int:
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), SKETCH_FALSE_NEGATIVE_RATE
            )
        )

    @cached_property
    def n_runs(self) -> int:
        """Minimum number of runs for the target recall, derived from the probability that one run misses a pair."""
        frac_part, int_part = math.modf(1 / self.threshold)
        agreement, miss_prob = (
            np.arange(self.min_agreement, SIGNATURE_SIZE + 1) / SIGNATURE_SIZE,
            0.0,
        )
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**int_part * (
                1 - frac_part + frac_part * branch_miss_prob
            )
        agreement_probs = self._agreement_chances[self.min_agreement :]
        return next(
            runs
            for runs in count(1)
            if agreement_probs @ (1 - miss_prob**runs) >= self.recall
        )

    def _sample(self, path: int) -> np.ndarray:
        """Sample the tokens that split the bucket at ``path``, as random integers that map to signature indices."""
        rng = random.Random(path)
        return np.array(
            [
                rng.getrandbits(64)
                for _ in range(int(1 / self.threshold + rng.random()))
            ],
            np.uint64,
        )

    @cached_property
    def _first_samples(self) -> np.ndarray:
        return np.concatenate(list(map(self._sample, range(self.n_runs))))

    @staticmethod
    def _extend(signatures: np.ndarray, sample: np.ndarray) -> np.ndarray:
        return mix64(signatures[..., sample % SIGNATURE_SIZE] ^ sample).astype(np.int64)

    def enter(self, signature: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return a set's ``sketch`` (16 bits per token) and its ``paths`` after the first split of each run."""
        return mix64(signature).astype(np.uint16).tobytes(), self._extend(
            signature, self._first_samples
        )

    def split(self, path: int, sketches: np.ndarray) -> np.ndarray:
        """Return every set's child path for each token sampled at ``path``."""
        return self._extend(sketches, self._sample(path)).T

    def clusters(
        self, path: int, depth: int, ids: np.ndarray, sketches: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate clusters in a complete bucket, splitting it recursively."""
        if len(ids) <= self.leaf_rows:
            is_similar = (sketches[:, None] == sketches).sum(
                axis=2, dtype=np.uint8
            ) >= self.min_agreement
            if np.count_nonzero(is_similar) > len(ids):
                yield from (
                    ids[members]
                    for members in _group_duplicate_indices(
                        label_local_components(len(ids), *is_similar.nonzero())
                    )
                )
        elif depth == self.max_depth:
            yield ids
        else:
            cluster_mask, remaining_mask = self.peel(sketches, self.centre(sketches))
            if cluster_mask.any():
                yield ids[cluster_mask]
            ids, sketches = ids[remaining_mask], sketches[remaining_mask]
            for paths in self.split(path, sketches):
                for members in _group_duplicate_indices(paths):
                    yield from self.clusters(
                        int(paths[members[0]]),
                        depth + 1,
                        ids[members],
                        sketches[members],
                    )

    def centre(self, sketches: np.ndarray) -> bytes | None:
        """Return the bucket's element-wise median sketch, or None if median similarity to it is below the threshold."""
        median = np.sort(sketches, axis=0)[len(sketches) // 2]
        return (
            median.tobytes()
            if np.median((sketches == median).mean(axis=1)) >= self.threshold
            else None
        )

    def peel(
        self, sketches: np.ndarray, centre: bytes | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the sets clustered around the centre and of the sets to split further. They may overlap.

        Sets close to the centre are not split again, so the cluster must include all of their possible candidates.
        """
        if centre is None:
            return np.zeros(len(sketches), bool), np.ones(len(sketches), bool)
        agreement = (sketches == np.frombuffer(centre, np.uint16)).sum(axis=1)
        return (
            agreement >= 2 * self.min_agreement - SIGNATURE_SIZE,
            agreement < self.min_agreement,
        )


def _search_in_tasks(
    members: DataFrame, search: ChosenPathSearch, depth: int
) -> DataFrame:
    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_memberships() -> Iterator[tuple[int, int]]:
            for path, path_batches in iter_sorted_groups(batches, "path"):
                bucket = pa.concat_batches(path_batches)
                for cluster in search.clusters(
                    path,
                    depth,
                    bucket.column("set_id").to_numpy(),
                    _unpack_sketches(bucket),
                ):
                    yield from ((cluster[0], member) for member in cluster)

        for memberships in batched(iter_memberships(), search.task_rows):
            yield pa.record_batch(
                list(zip(*set(memberships), strict=True)), ["cluster", "set_id"]
            )

    buckets = members.repartition(
        parallelism(members.sparkSession), "path"
    ).sortWithinPartitions("path", "set_id")
    return buckets.mapInArrow(search_buckets, "cluster bigint, set_id bigint")


def _estimate_centres(
    large_buckets: DataFrame, sketches: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Estimate the ``centre`` of each ``path`` from a sample. A poor estimate only affects performance."""

    def find_centre(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "path": sample["path"][:1],
                "centre": pa.array([search.centre(_unpack_sketches(sample))], "binary"),
            }
        )

    sample = large_buckets.where(
        F.pmod(F.xxhash64("set_id", "path"), F.col("n_sets")) < CENTRE_SAMPLE_SIZE
    )
    return (
        sample.join(sketches, "set_id")
        .groupBy("path")
        .applyInArrow(find_centre, "path bigint, centre binary")
    )


def _split_large_buckets(
    large_buckets: DataFrame, sketches: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Return a row per ``set_id`` and assigned ``target``: a cluster if ``grouped``, otherwise a child path."""

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, path_batches in iter_sorted_groups(batches, "path"):
            for batch in path_batches:
                clustered, remaining = map(
                    batch.filter,
                    search.peel(
                        _unpack_sketches(batch), batch.column("centre")[0].as_py()
                    ),
                )
                assignments = [
                    (remaining, paths, False)
                    for paths in search.split(path, _unpack_sketches(remaining))
                ]
                for sets, targets, is_clustered in [
                    *assignments,
                    (clustered, clustered.column("cluster"), True),
                ]:
                    columns = [
                        sets.column("set_id"),
                        targets,
                        np.full(len(sets), is_clustered),
                    ]
                    yield pa.record_batch(columns, ["set_id", "target", "grouped"])

    centres = materialize_narrow(_estimate_centres(large_buckets, sketches, search))
    members = join_broadcast_or_salted(
        large_buckets.join(sketches, "set_id"), centres, ["path"], ["set_id"], "left"
    )
    return members.sortWithinPartitions("path").mapInArrow(
        split_buckets, "set_id long, target long, grouped boolean"
    )


@frees_scratch
def candidate_clusters(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Cluster similar sets with the target recall and return a materialized table of ``cluster`` and ``set_id``.

    ``sets`` must have ``set_id``, ``sketch`` and ``paths``, and is scanned several times. A cluster's id is its
    smallest member, and a set may belong to several. Listing members instead of pairs keeps the output size linear.
    """
    sketches = sets.select("set_id", "sketch")
    members = sets.select("set_id", F.explode("paths").alias("path"))
    cluster_dfs = []
    fits_in_task = F.col("n_sets") <= search.task_rows
    for depth in range(1, search.max_depth + 1):
        bucket_stats = members.groupBy("path").agg(
            F.count("*").alias("n_sets"), F.min("set_id").alias("cluster")
        )
        candidates = materialize_narrow(
            join_salted(
                members, bucket_stats.where("n_sets > 1"), ["path"], ["set_id"], "inner"
            )
        )
        small_buckets = candidates.where(fits_in_task).select("set_id", "path")
        large_buckets = candidates.where(~fits_in_task)
        cluster_dfs.append(
            _search_in_tasks(small_buckets.join(sketches, "set_id"), search, depth)
        )
        if depth == search.max_depth or large_buckets.isEmpty():
            break
        assignments = materialize(_split_large_buckets(large_buckets, sketches, search))
        cluster_dfs.append(
            assignments.where("grouped").selectExpr("target AS cluster", "set_id")
        )
        members = assignments.where("NOT grouped").selectExpr(
            "set_id", "target AS path"
        )
    return materialize_narrow(
        union_all([*cluster_dfs, large_buckets.select("cluster", "set_id")]).distinct()
    )

"""Verify clusters of candidate sets by exact Jaccard similarity, without materializing candidate pairs.

Each candidate belongs to one comparison group (``party``) of likely similar sets, and each group is split into
blocks of bounded size. Blocks whose groups share a cluster are compared once, as a *tile*, so each link is
counted once.

On its own, this takes quadratic time for a very large group of near-duplicates. Members very close to the
group's consensus set therefore form a separate group, the *core*, in which every pair is guaranteed to be linked.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import create_empty_df
from wakeline.llm.batches import iter_sorted_groups
from wakeline.llm.shingles import (
    majority_shingles,
    is_in_core,
    jaccard_matrix,
    shingle_set,
)
from wakeline.operators.graph import label_local_components
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.workspace import materialize_narrow, parallelism

BLOCK_SETS = 1024
BLOCK_SHINGLES = 2**20
# Approximate sample size for computing a large group's consensus set. Affects performance only, not results.
VOTERS = 15


def assign_home_clusters(clusters: DataFrame) -> DataFrame:
    """Assign each ``set_id`` a ``home``: the minimum id among its clusters and the clusters that overlap them."""
    min_cluster = F.min("cluster").over(Window.partitionBy("set_id"))
    cluster_homes = (
        clusters.withColumn("home", min_cluster)
        .groupBy("cluster")
        .agg(F.min("home").alias("home"))
    )
    candidate_homes = join_broadcast_or_salted(
        clusters, materialize_narrow(cluster_homes), ["cluster"], ["set_id"]
    )
    return candidate_homes.groupBy("set_id").agg(F.min("home").alias("home"))


def _find_large_groups(sets: DataFrame, group: str) -> DataFrame:
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    )
    group_sizes = sets.groupBy(group).agg(
        n_blocks.alias("n_blocks"), F.count("*").alias("n_sets")
    )
    return materialize_narrow(group_sizes.where("n_blocks > 1"))


def _assign_block() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))


def _explode_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))


def _find_core_sets(candidates: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return the ``set_id`` of each core member of a home cluster that spans multiple blocks."""
    if (large_groups := _find_large_groups(candidates, "home")).isEmpty():
        return create_empty_df(candidates.sparkSession, "set_id bigint")

    def select_core(block: pa.Table) -> pa.Table:
        sets = [
            (row["set_id"], shingle_set(row["text"], width))
            for row in block.to_pylist()
        ]
        consensus = majority_shingles(
            [shingles for set_id, shingles in sets if set_id is None]
        )
        core_ids = [
            set_id
            for set_id, shingles in sets
            if set_id is not None and is_in_core(shingles, consensus, threshold)
        ]
        return pa.table({"set_id": pa.array(core_ids, pa.int64())})

    members = join_broadcast_or_salted(
        candidates.select("set_id", "home", "text"), large_groups, ["home"], ["set_id"]
    )
    sample = members.where(
        F.pmod(F.hash("set_id"), F.col("n_sets")) < VOTERS
    ).withColumn("set_id", F.lit(None))
    blocks = members.withColumn("block", _assign_block()).unionByName(
        sample.withColumn("block", _explode_blocks())
    )
    return blocks.groupBy("home", "block").applyInArrow(select_core, "set_id bigint")


def _assign_comparison_groups(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each set's group (``party``) and its ``n_blocks``. Home cluster ids are >= 0; core ids are negative."""
    flagged = candidates.drop("text").join(
        cores.withColumn("in_core", F.lit(True)), "set_id", "left"
    )
    groups = materialize_narrow(
        flagged.selectExpr(
            "set_id", "size", "n_rows", "IF(in_core, -1 - home, home) AS party"
        )
    )
    return join_broadcast_or_salted(
        groups, _find_large_groups(groups, "party"), ["party"], ["set_id"], "left"
    ).fillna({"n_blocks": 1})


def _replicate_to_tiles(
    candidates: DataFrame, clusters: DataFrame, groups: DataFrame
) -> DataFrame:
    """Replicate each candidate's text and ``block`` once per ``other`` block it must be compared with."""
    cluster_groups = materialize_narrow(
        clusters.join(groups, "set_id")
        .select("cluster", "party", "n_blocks")
        .distinct()
    )
    set_group_pairs = (
        join_broadcast_or_salted(clusters, cluster_groups, ["cluster"], ["set_id"])
        .drop("cluster")
        .distinct()
    )
    to_verify = set_group_pairs.join(
        groups.where("party < 0"), ["set_id", "party"], "anti"
    ).withColumn("no", _explode_blocks())
    other_blocks = to_verify.select("set_id", F.xxhash64("party", "no").alias("other"))
    own_blocks = groups.select(
        "set_id", F.xxhash64("party", _assign_block()).alias("block")
    )
    return (
        candidates.select("set_id", "n_rows", "text")
        .join(own_blocks, "set_id")
        .join(other_blocks, "set_id")
    )


def _verify_tiles(members: DataFrame, threshold: float, width: int) -> DataFrame:
    def verify_tile(tile: pa.RecordBatch) -> np.ndarray:
        ids, n_rows, block, other = (
            tile.column(name).to_numpy()
            for name in ("set_id", "n_rows", "block", "other")
        )
        left = np.flatnonzero(block <= other)
        right = np.flatnonzero(block >= other)
        sets = [shingle_set(text.as_py(), width) for text in tile.column("text")]
        # Rows are sorted by block, so left < right keeps every cross-block pair and each within-block pair once.
        row, column = np.nonzero(
            (jaccard_matrix(sets, left, right) >= threshold) & (left[:, None] < right)
        )
        src, dst = left[row], right[column]
        n_links = (
            np.bincount(src, n_rows[dst], len(ids))
            + np.bincount(dst, n_rows[src], len(ids))
        ).astype(np.int64)
        return np.array(
            [ids, n_links, ids[label_local_components(len(ids), src, dst)]]
        )[:, n_links > 0]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(parts) for _, parts in iter_sorted_groups(batches, "tile")
        )
        for results in batched(map(verify_tile, tiles), 256):
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "n_links", "connected"]
            )

    tiled = members.withColumn(
        "tile", F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    )
    tiles = tiled.repartition(
        parallelism(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", "block", "set_id")
    return tiles.mapInArrow(
        verify_partition, "set_id bigint, n_links bigint, connected bigint"
    )


def _links_within_cores(groups: DataFrame) -> DataFrame:
    members = groups.where("party < 0")
    core_stats = members.groupBy("party").agg(
        F.sum("n_rows").alias("total"), F.min("set_id").alias("connected")
    )
    return join_broadcast_or_salted(
        members, core_stats, ["party"], ["set_id"]
    ).selectExpr("set_id", "total - n_rows n_links", "connected")


def compute_verified_links(
    candidates: DataFrame, clusters: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return enough (``set_id``, ``connected``) edges to recover the connected components of linked sets.

    Summing ``n_links`` per ``set_id`` gives its number of links to rows of other sets. ``candidates`` must be a
    materialized DataFrame with ``set_id``, ``home``, ``size``, ``n_rows`` and ``text``.
    """
    groups = _assign_comparison_groups(
        candidates, _find_core_sets(candidates, threshold, width)
    )
    tile_links = _verify_tiles(
        _replicate_to_tiles(candidates, clusters, groups), threshold, width
    )
    links = tile_links.unionByName(_links_within_cores(groups))
    return links.groupBy("set_id", "connected").agg(F.sum("n_links").alias("n_links"))

"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import union_all
from wakeline.operators.skew import join_salted
from wakeline.workspace import materialize, materialize_narrow

EDGES_PER_BLOCK = 2_000_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``node`` -> ``target`` links, one per node within ``scope``, to each chain's terminal node.

    Returns the scope columns, ``node``, the terminal ``target`` and the number of ``hops``; the last two are null
    if the path enters a cycle. Uses pointer jumping: each iteration doubles the length of unresolved paths.
    """
    unresolved = materialize(
        links.select(
            *scope, "node", "target", F.expr("1L AS hops"), F.expr("false AS ended")
        )
    )
    resolved: list[DataFrame] = []
    while True:
        successors = union_all([unresolved, *resolved]).select(
            *scope,
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = materialize(
            join_salted(
                unresolved, successors, [*scope, "target"], ["node"]
            ).selectExpr(
                *scope,
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        resolved.append(extended_paths.where("ended"))
        unresolved = extended_paths.where("NOT ended")
        # A chain has a node at every distance from its end, so if no path was resolved, only cycles remain.
        if not extended_paths.agg(F.bool_or("ended") & ~F.bool_and("ended")).first()[0]:
            return union_all([*resolved, unresolved.select(*scope, "node")]).drop(
                "ended"
            )


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _label_block_components(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` and its component's ``leader`` per block of edges; a node may appear in many blocks."""
    block_size = EDGES_PER_BLOCK
    # Leaders are chosen in a new pseudo-random order each iteration, which shrinks any graph geometrically.
    hash_multiplier = np.random.default_rng(iteration).integers(2**63) | 1

    def label_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in ("a", "b") for batch in batches]
        )
        _, first_indices, ranks = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes[
                    label_local_components(len(nodes), *np.split(ranks, 2))
                ],
            }
        )

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield label_block(block)
                block = []
        if block:
            yield label_block(block)

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Range partitioning co-locates a node's neighbours but can still split a high-degree node.
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    return sorted_edges.mapInArrow(label_blocks, "node bigint, leader bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (a representative node) for the bigint edges (``a``, ``b``).

    Each iteration contracts the components found within blocks of bounded size. Leaders that share a node
    across blocks are linked, and those links form the smaller graph for the next iteration.
    """
    edges = materialize(edges.select("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        # A node has at most one row per block, which bounds the window partition size.
        min_leader = F.min("leader").over(Window.partitionBy("node"))
        leaders = materialize_narrow(
            _label_block_components(edges, len(leader_mappings))
            .withColumn("chosen", min_leader)
            .distinct()
        )
        leader_mappings.append(
            leaders.where("leader = chosen").select("node", "leader")
        )
        edges = (
            leaders.where("leader != chosen")
            .selectExpr("leader AS a", "chosen AS b")
            .distinct()
        )
    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for mapping in reversed(leader_mappings):
        joined = join_salted(
            mapping,
            components.withColumnRenamed("node", "leader"),
            ["leader"],
            ["node"],
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components

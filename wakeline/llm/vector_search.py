"""Exact top-k inner product search using a pivot-distance index (iDistance, Jagadish et al. 2005).

Adding one dimension projects all vectors onto a unit sphere, which reduces maximum inner product search to
nearest neighbour search. Each vector is indexed by its nearest pivot and its distance to that pivot. By the
triangle inequality, the difference between the pivot distances of a vector and a query is a lower bound on
the distance between them. The search therefore scans annuli starting at the query's pivot distance and stops
once the lower bound exceeds the distance to the k-th best match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import finite_or_null, create_empty_df, union_all
from wakeline.llm.batches import iter_sorted_groups
from wakeline.workspace import materialize

RESULT_COLUMNS = "query_id bigint, rank int, vec_id bigint, score bigint"
ANNULUS_ROWS = 256
REFINEMENTS = 4
# Pruning tolerance: bounds are computed in floating point, so rounding errors must not exclude a match.
SLACK = 1e-6
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; non-finite components become null."""
    return F.transform(
        vector, lambda x: F.floor(finite_or_null(x.cast("double")) * scale)
    )


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    is_valid = F.col(id_column).isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull()
    )
    return rows.where(is_valid).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _clamped_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    float_scores = queries.astype(float) @ vectors.T.astype(float)
    if _clamped_norms(queries).max() * _clamped_norms(vectors).max() < 2**52:
        return float_scores.astype(np.int64)
    return np.select(
        [float_scores >= HIGHEST, float_scores <= LOWEST],
        [HIGHEST, LOWEST],
        queries @ vectors.T,
    )


@dataclass(frozen=True)
class UnitSphereProjection:
    """Projects vectors with ``width`` dimensions and a norm of at most ``reach`` onto the unit sphere."""

    width: int
    reach: float

    def place_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.reach
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def place_queries(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [queries / _clamped_norms(queries)[:, None], np.zeros(len(queries))]
        )

    def radii(self, query_norms: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius, which covers all vectors that meet its minimum score."""
        squared_radii = np.maximum(2 - 2 * (min_scores / query_norms / self.reach), 0)
        return np.where(min_scores == LOWEST, np.inf, np.sqrt(squared_radii) + SLACK)


@dataclass(frozen=True)
class PivotDirectory:
    """Routing metadata: each pivot, the minimum and maximum distance to its vectors, and its cell count."""

    sphere: UnitSphereProjection
    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    n_cells: np.ndarray

    @property
    def first_cells(self) -> np.ndarray:
        return np.cumsum(self.n_cells) - self.n_cells

    def route(self, queries: pa.RecordBatch, home: bool) -> Iterator[pa.RecordBatch]:
        """Route each query to one cell of its nearest pivot if ``home``, else to all other cells within its radius."""
        vectors = _to_matrix(queries.column("vector"), self.sphere.width)
        radii = self.sphere.radii(
            _clamped_norms(vectors), queries.column("floor").to_numpy()
        )
        distances = _pairwise_distances(self.sphere.place_queries(vectors), self.pivots)
        nearest = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        home_cells = (
            self.first_cells[nearest]
            + queries.column("draw").to_numpy() % self.n_cells[nearest]
        )
        for pivot, (first_cell, distance) in enumerate(
            zip(self.first_cells, distances.T, strict=True)
        ):
            # The last bound holds because every vector is assigned to its nearest pivot.
            lower_bounds = np.max(
                [
                    distance - self.outer[pivot],
                    self.inner[pivot] - distance,
                    (distance - min_distances) / 2,
                ],
                axis=0,
            )
            for cell in range(first_cell, first_cell + self.n_cells[pivot]):
                query_indices = np.flatnonzero(
                    home_cells == cell
                    if home
                    else (home_cells != cell) & (lower_bounds <= radii)
                )
                if len(query_indices):
                    probes = queries.take(query_indices).append_column(
                        "distance", pa.array(distance[query_indices])
                    )
                    yield probes.append_column(
                        "cell", pa.array(np.full(len(query_indices), cell))
                    )


class IndexCell:
    """A size-bounded shard of one pivot's vectors, sorted by distance and split into annuli."""

    def __init__(self, entries: pa.Table, sphere: UnitSphereProjection):
        ids = entries["id"].to_numpy()
        vectors = _to_matrix(entries["vector"], sphere.width)
        distinct_mask = np.ones(len(ids), bool)
        distinct_mask[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(
            axis=1
        )
        self.sphere = sphere
        self.ids = ids[distinct_mask]
        self.vectors = vectors[distinct_mask]
        self.distances = entries["distance"].to_numpy()[distinct_mask]
        self.annuli = [
            slice(start, start + ANNULUS_ROWS)
            for start in range(0, len(self.ids), ANNULUS_ROWS)
        ]

    def _expand(self, distances: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each annulus with a lower bound on its distance to each query.

        Scans outwards from each query's pivot distance, then inwards. The bound is NaN for queries
        that visit the annulus in the other pass.
        """
        for annulus in self.annuli:
            inner, outer = self.distances[annulus][[0, -1]]
            yield annulus, np.where(distances <= outer, inner - distances, np.nan)
        for annulus in reversed(self.annuli):
            outer = self.distances[annulus][-1]
            yield annulus, np.where(distances > outer, distances - outer, np.nan)

    def search(
        self, probes: pa.RecordBatch, k: int, skip_own_id: bool
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` matches that meet its minimum score (the ``floor`` column)."""
        query_ids = probes.column("id").to_numpy()
        queries = _to_matrix(probes.column("vector"), self.sphere.width)
        min_scores = probes.column("floor").to_numpy().copy()
        query_norms = _clamped_norms(queries)
        top_k = np.empty((3, 0), np.int64)
        for annulus, lower_bounds in self._expand(probes.column("distance").to_numpy()):
            active = np.flatnonzero(
                lower_bounds <= self.sphere.radii(query_norms, min_scores)
            )
            if not len(active):
                continue
            ids = self.ids[annulus]
            scores = _inner_products(queries[active], self.vectors[annulus])
            self_match_mask = skip_own_id & (query_ids[active, None] == ids)
            row, column = np.nonzero(
                (scores >= min_scores[active, None]) & ~self_match_mask
            )
            top_k = np.hstack([top_k, [ids[column], scores[row, column], active[row]]])
            top_k = top_k[:, np.lexsort((top_k[0], ~top_k[1], top_k[2]))]
            ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(
                top_k[2], top_k[2]
            )
            min_scores[top_k[2, ranks == k]] = top_k[1, ranks == k]
            top_k = top_k[:, ranks <= k]
        return pa.record_batch(
            {"query_id": query_ids[top_k[2]], "vec_id": top_k[0], "score": top_k[1]}
        )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their ``cell`` and ``distance``, plus the cell directory (None for an empty index)."""

    entries: DataFrame
    directory: PivotDirectory | None

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Find up to ``k`` matches with the highest inner product for each ``query_id`` and ``vector``.

        Returns ``RESULT_COLUMNS``. Ties are broken by ascending ``vec_id``, and scores saturate at the int64 limits.
        Queries with a null id, vector or component are dropped, and duplicate ids are deduplicated by keeping
        the maximum vector. Queries are neither collected nor broadcast, so there is no limit on their number.
        """
        if self.directory is None:
            return create_empty_df(queries.sparkSession, RESULT_COLUMNS)
        unique_queries = materialize(
            _filter_valid_vectors(queries, "query_id")
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        home_matches = materialize(
            self._visit(
                unique_queries.withColumn("floor", F.lit(None)),
                k,
                skip_own_id,
                home=True,
            )
        )
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        min_scores = home_matches.groupBy(F.col("query_id").alias("id")).agg(kth_score)
        other_matches = self._visit(
            unique_queries.join(min_scores, "id", "left"), k, skip_own_id, home=False
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return (
            home_matches.union(other_matches)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k)
        )

    def _visit(
        self, queries: DataFrame, k: int, skip_own_id: bool, home: bool
    ) -> DataFrame:
        directory = self.directory

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from directory.route(batch, home)

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, cell_batches in iter_sorted_groups(batches, "cell"):
                entries, cell = [], None
                for batch in cell_batches:
                    if n_entries := batch.column("floor").null_count:
                        entries.append(batch[:n_entries])
                    if entries and n_entries < len(batch):
                        cell = cell or IndexCell(
                            pa.Table.from_batches(entries), directory.sphere
                        )
                        yield cell.search(batch[n_entries:], k, skip_own_id)

        min_score = F.coalesce("floor", F.lit(LOWEST)).alias("floor")
        probes = queries.select(
            "id", "vector", min_score, F.xxhash64("id").alias("draw")
        ).mapInArrow(
            route_queries,
            "id bigint, vector array<bigint>, floor bigint, draw bigint, distance double, cell bigint",
        )
        # Sort each cell's vectors before its queries, so only the vectors are buffered and the queries are streamed.
        combined = union_all([self.entries, probes.drop("draw")]).repartition("cell")
        ordered = combined.sortWithinPartitions(
            "cell", F.isnotnull("floor"), "distance", "id", "vector"
        )
        return ordered.mapInArrow(
            search_cells, "query_id bigint, vec_id bigint, score bigint"
        )


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Compute centroids of the sampled points with a few k-means iterations."""
    pivots = points[:n_pivots]
    for _ in range(REFINEMENTS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def build_index(
    vectors: DataFrame,
    max_pivots: int = 512,
    sample_rows: int = 8192,
    cell_rows: int = 32_768,
) -> PivotIndex:
    """Build an index from the ``vec_id`` and integer ``vector`` columns.

    Pivots are fitted on at most ``sample_rows`` vectors; they affect performance but not results. A pivot with
    more than ``cell_rows`` vectors is split into cells, even if the vectors are identical. Rows with a null id,
    vector or component are dropped, short vectors are zero-padded, and duplicate rows count once.
    """
    rows = _filter_valid_vectors(vectors, "vec_id")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, width, max_squared_norm = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if not n_rows:
        return PivotIndex(rows, None)
    sphere = UnitSphereProjection(width, max(math.sqrt(max_squared_norm), 1))
    sample = _to_matrix(
        rows.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()["vector"], width
    )
    pivots = _fit_pivots(
        sphere.place_vectors(sample), min(max_pivots, math.isqrt(n_rows // 16) + 1)
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = sphere.place_vectors(_to_matrix(batch.column("vector"), width))
            nearest = _pairwise_distances(points, pivots).argmin(axis=1)
            distances = np.linalg.norm(points - pivots[nearest], axis=1)
            yield batch.append_column("pivot", pa.array(nearest)).append_column(
                "distance", pa.array(distances)
            )

    assigned = materialize(
        rows.mapInArrow(
            assign_pivots,
            "id bigint, vector array<bigint>, pivot bigint, distance double",
        )
    )
    pivot_stats = assigned.groupBy("pivot").agg(
        F.min("distance"), F.max("distance"), F.ceil(F.count("*") / cell_rows)
    )
    pivot_ids, inner, outer, n_cells = map(
        np.array, zip(*sorted(pivot_stats.collect()), strict=True)
    )
    directory = PivotDirectory(sphere, pivots[pivot_ids], inner, outer, n_cells)
    cell_ranges = np.zeros((2, len(pivots)), np.int64)
    cell_ranges[:, pivot_ids] = directory.first_cells, n_cells
    first_cell, cell_count = (
        F.lit(values)[F.col("pivot").cast("int")] for values in cell_ranges
    )
    cell = first_cell + F.pmod(F.xxhash64("id"), cell_count)
    return PivotIndex(
        assigned.select(cell.alias("cell"), "distance", "id", "vector"), directory
    )

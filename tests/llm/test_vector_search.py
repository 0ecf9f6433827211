import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import Corpus, write_table
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, vector_search
from wakeline.llm.vector_search import (
    HIGHEST,
    LOWEST,
    IndexCell,
    UnitSphereProjection,
    build_index,
)


def frame(spark, id_column, vectors):
    columns = [
        pa.array([vec_id for vec_id, _ in vectors]),
        pa.array([vector for _, vector in vectors], pa.list_(pa.int64())),
    ]
    return spark.createDataFrame(pa.table(columns, [id_column, "vector"]))


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        scores = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
        )
        ranked = sorted(
            (-min(max(score, LOWEST), HIGHEST), vec_id) for score, vec_id in scores
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -neg_score,
            }


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (12, 6))
    return list(
        enumerate(
            (
                centroids[rng.integers(12, size=n_rows)]
                + rng.integers(-20, 20, (n_rows, 6))
            ).tolist()
        )
    )


@pytest.mark.parametrize("name", ["sample", "empty"])
def test_nearest_vectors(spark, request, name):
    corpus = request.getfixturevalue(name)
    assert_rows_equal(
        queries.nearest_vectors(spark, corpus.path),
        corpus.sql(queries.NEAREST_VECTORS_SQL, "embeddings"),
    )


def test_excludes_invalid_embeddings(spark, tmp_path):
    vectors = [
        [0.5, -0.0001],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [0.0, 0.0],
        [0.3, 0.7],
    ]
    columns = {
        "vec_id": range(0, 700, 100),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "vector": range(7),
    }
    write_table(tmp_path, "embeddings", pa.table(columns))
    expected = Corpus(tmp_path).sql(queries.NEAREST_VECTORS_SQL, "embeddings")
    assert {row["query_id"] for row in expected} == {0, 500, 600} and len(expected) == 6
    assert_rows_equal(queries.nearest_vectors(spark, str(tmp_path)), expected)


def test_splits_hot_vector_across_cells_and_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 8)
    vectors = [
        (vec_id, [900] * 6 if vec_id % 3 == 0 else vector)
        for vec_id, vector in generate_clustered_vectors(1500)
    ]
    index = build_index(frame(spark, "vec_id", vectors), sample_rows=200, cell_rows=60)
    assert index.entries.count() == len(vectors)
    assert index.entries.groupBy("cell").count().where("count > 120").isEmpty()
    assert_rows_equal(
        index.search(frame(spark, "query_id", vectors[::20]), 7),
        brute_force_top_k(vectors, vectors[::20], 7),
    )


def test_handles_ragged_large_magnitude_and_duplicate_vectors(spark):
    vectors = list(
        enumerate(
            [[], [3], [1, 2], [0, 0, 5], [2**40 + 1, 1], [-(2**62), 0], [2**62, 2**62]]
        )
    )
    index = build_index(frame(spark, "vec_id", [*vectors, *vectors, (None, [9, 9])]))
    query_vectors = [*vectors, (7, [2**20 + 1, 1, 1, 1])]
    assert_rows_equal(
        index.search(frame(spark, "query_id", [*query_vectors, *query_vectors]), 4),
        brute_force_top_k(vectors, query_vectors, 4),
    )


def test_bounds_prune_distant_cells(spark):
    vectors = generate_clustered_vectors(3000)
    directory = build_index(frame(spark, "vec_id", vectors)).directory
    max_norm_row = max(vectors, key=lambda row: np.linalg.norm(row[1]))
    *_, kth_result = brute_force_top_k(vectors, [max_norm_row], 10)
    query = pa.record_batch(
        {
            "id": [0],
            "vector": [max_norm_row[1]],
            "floor": [kth_result["score"]],
            "draw": [0],
        }
    )
    assert len(list(directory.route(query, home=False))) < len(directory.pivots) / 3


def test_search_stops_early_when_remaining_annuli_cannot_improve_top_k(monkeypatch):
    angles = np.linspace(0, 3, 20 * vector_search.ANNULUS_ROWS)
    vectors = (np.column_stack([np.cos(angles), np.sin(angles)]) * 10**6).astype(
        np.int64
    )
    projection = UnitSphereProjection(2, 10**6)
    distances = np.linalg.norm(projection.place_vectors(vectors) - [1, 0, 0], axis=1)
    entries = pa.table(
        {"id": range(len(vectors)), "vector": vectors.tolist(), "distance": distances}
    )
    scoring_calls = []
    inner_products = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda *args: scoring_calls.append(1) or inner_products(*args),
    )
    query = entries[2000:2001].append_column("floor", [[LOWEST]]).to_batches()[0]
    assert (
        2000
        in IndexCell(entries, projection)
        .search(query, 50, skip_own_id=False)
        .column("vec_id")
        .to_pylist()
    )
    assert len(scoring_calls) <= 2

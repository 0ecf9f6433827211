import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows_equal,
    group_by,
    select_columns,
    collect_rows,
)
from wakeline.llm import queries
from wakeline.llm.sharding import assign_shards, hilbert_index, write_shards


def assert_contiguous_shards(rows):
    for shard_rows in group_by(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    hilbert_indices = [
        row["curve"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert hilbert_indices == sorted(hilbert_indices)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_shards(spark, corpus):
    rows = collect_rows(queries.hilbert_shards(spark, corpus.path))
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text.encode()) + 16,
            "text_crc32": zlib.crc32(text.encode()),
            "law": "rows",
        }
        for doc_id, text in corpus.texts
    ]
    assert_rows_equal(
        (select_columns(row, "doc_id", "size", "text_crc32", "law") for row in rows),
        expected,
    )
    counts = [
        sum(row["shard"] == shard for row in rows) for shard in range(queries.N_SHARDS)
    ]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert_contiguous_shards(rows)


def test_shard_sizes_are_balanced_with_many_duplicate_rows(spark):
    columns = [
        "if(id % 3 = 0, 0, id) AS doc_id",
        "doc_id % 7 AS kind",
        "doc_id * 37 % 100 + 1 AS size",
    ]
    rows = collect_rows(
        assign_shards(
            spark.range(6000).selectExpr(*columns),
            ["kind", "size"],
            9,
            size=F.col("size"),
        )
    )
    shard_sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_by(rows, "shard").values()
    ]
    assert (
        len(shard_sizes) == 9
        and max(abs(size - np.mean(shard_sizes)) for size in shard_sizes) <= 100
    )
    assert_contiguous_shards(rows)


def test_other_columns_pass_through(spark, odd):
    docs = odd.read(spark).withColumn("nothing", F.lit(None).cast("double"))
    sharded_df = assign_shards(docs, ["nothing", "source"], 3)
    assert_rows_equal(
        sharded_df.drop("curve", "shard", "slot"), docs.drop("curve", "shard", "slot")
    )


def test_filter_on_any_clustering_column_prunes_most_shards(spark, tmp_path):
    columns = [
        "id AS doc_id",
        "exp(id % 97 / 10) AS score",
        "date_add(DATE '2024-01-01', int(id % 101)) AS day",
    ]
    write_shards(
        assign_shards(spark.range(9797).selectExpr(*columns), ["score", "day"], 64),
        str(tmp_path / "out"),
    )
    shards = [
        pq.read_table(shard_dir).to_pandas()
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert len(shards) == 64 and sum(map(len, shards)) == 9797
    for column in ("score", "day"):
        value = shards[0][column][0]
        assert (
            sum(shard[column].min() <= value <= shard[column].max() for shard in shards)
            <= 16
        )

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows_equal,
    group_by,
    select_columns,
    collect_rows,
)
from wakeline.llm import queries
from wakeline.llm.mixing import SourceMixture
from wakeline.operators import skew


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def count_words_by(column, rows):
    return {
        key: sum(n_words(row["text"]) for row in group)
        for (key,), group in group_by(rows, column).items()
    }


def expected_word_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
            strict=False,
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_source_mix(spark, corpus):
    rows = collect_rows(queries.source_mix(spark, corpus.path))
    source_sizes = count_words_by("source", corpus.documents)
    targets = expected_word_targets(source_sizes)
    expected = [
        {"doc_id": row["doc_id"], "size": n_words(row["text"])}
        | {
            "source_size": source_sizes[row["source"]],
            "target": float(targets[row["source"]]),
        }
        for row in corpus.documents
    ]
    assert_rows_equal(
        (
            select_columns(row, "doc_id", "size", "source_size", "target")
            for row in rows
        ),
        expected,
    )
    for (source,), group in group_by(rows, "source").items():
        max_rows_per_id = max(Counter(row["doc_id"] for row in group).values())
        assert sum(row["taken"] for row in group) == pytest.approx(
            targets[source], abs=max_rows_per_id - 0.5
        )
        epochs = [row["taken"] / row["size"] for row in group if row["size"]] or [0]
        assert max(epochs) <= 2 and max(epochs) - min(epochs) <= 1
        assert sum(epoch % 1 > 0 for epoch in epochs) <= max_rows_per_id


def test_mixed_corpus_word_counts_match_plan(spark, odd):
    docs = odd.read(spark)
    mixture = queries.build_default_mixture(docs)
    planned_counts = dict(mixture.plan(docs).groupBy("doc_id").sum("taken").collect())
    mixed_rows = collect_rows(mixture.apply(docs))
    assert +Counter(count_words_by("doc_id", mixed_rows)) == +Counter(planned_counts)
    assert list(mixed_rows[0]) == docs.columns
    for row in mixed_rows:
        assert (row["n_chars"] or 0) == len(row["text"] or "")
        assert any(
            text.startswith(row["text"] or "")
            for doc_id, text in odd.texts
            if doc_id == row["doc_id"]
        )


def test_skewed_source_sampling_depends_on_seed_not_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "if(id % 3 = 0, 'cold', 'hot') AS source"
    )
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("absent", 9.0)], "source string, weight double"
    )

    def get_sampled_counts(df, seed):
        plan_df = SourceMixture(weights_df, volume=0.25, seed=seed).plan(df)
        return dict(plan_df.where("taken > 0").select("doc_id", "taken").collect())

    baseline = get_sampled_counts(docs, 0)
    assert sum(baseline.values()) == 2250 and all(doc_id % 3 for doc_id in baseline)
    assert (
        get_sampled_counts(docs.repartition(5, F.hash("doc_id")), 0)
        == baseline
        != get_sampled_counts(docs, 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_duplicate_rows_at_cutoff_split_remaining_budget_evenly(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = spark.range(200_000).selectExpr(
        "bigint(NULL) AS doc_id", "'a b c d' AS text", "'hot' AS source"
    )
    mixture = SourceMixture(
        spark.sql("SELECT 'hot' AS source, 1D AS weight"), volume=1.5, max_epochs=2
    )
    assert dict(mixture.plan(docs).groupBy("taken").count().collect()) == {6: 200_000}
    assert dict(mixture.apply(docs).groupBy("text").count().collect()) == {
        "a b c d": 200_000,
        "a b": 200_000,
    }

import re

from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, sha256
from tests.support.compare import assert_rows_equal, group_by, collect_rows
from wakeline.llm import queries
from wakeline.llm.exact_dedup import (
    build_chunk_recipes,
    split_content_defined_chunks,
    drop_copies,
    find_exact_duplicates,
)


def rank_duplicate_groups(rows):
    normalized_rows = (
        row | {"bare": re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")}
        for row in rows
    )
    for group in group_by(normalized_rows, "bare").values():
        yield sorted(
            group,
            key=lambda row: (
                -len(row["text"] or ""),
                row["doc_id"] is None,
                row["doc_id"] or 0,
            ),
        )


def brute_force_dedup(rows):
    return [
        {
            "doc_id": row["doc_id"],
            "keep_id": group[0]["doc_id"],
            "group_size": len(group),
        }
        | {"kept": rank == 0, "text_sha256": sha256(row["bare"])}
        for group in rank_duplicate_groups(rows)
        for rank, row in enumerate(group)
    ]


def test_exact_dedup_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.exact_copies(spark, corpus.path), brute_force_dedup(corpus.documents)
    )


def test_reference_sql_matches_brute_force(sample):
    assert_rows_equal(
        sample.sql(queries.EXACT_COPIES_SQL, "documents"),
        brute_force_dedup(sample.documents),
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, odd):
    assert_rows_equal(
        find_exact_duplicates(odd.read(spark), fingerprint_bits=2).drop("doc_key"),
        brute_force_dedup(odd.documents),
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [
        generate_text(1, 5000),
        "A new opening. " + generate_text(1, 5000),
        "😀" * 300_000,
    ]
    rows = collect_rows(
        documents(spark, texts).select(
            split_content_defined_chunks(F.col("text")).alias("chunks")
        )
    )
    original_chunks, prefixed_chunks, emoji_chunks = (row["chunks"] for row in rows)
    assert [
        "".join(chunks) for chunks in (original_chunks, prefixed_chunks, emoji_chunks)
    ] == texts
    assert (
        len(original_chunks) > 10
        and len(set(original_chunks) - set(prefixed_chunks)) <= 1
    )
    assert len(emoji_chunks) > 1


def test_chunk_recipes_preserve_order(spark):
    chunks = (
        documents(spark, [generate_text(1, 2000).replace(" ", "")])
        .select(split_content_defined_chunks(F.col("text")))
        .first()[0]
    )
    texts = [chunks[1] + chunks[2], chunks[2] + chunks[1]]
    forward_recipe, reversed_recipe = (
        row["recipe"]
        for row in collect_rows(build_chunk_recipes(documents(spark, texts)))
    )
    assert forward_recipe == reversed_recipe[::-1] != reversed_recipe


def test_skewed_duplicate_group_is_not_split(spark):
    docs = documents(
        spark,
        (f"text {i}" if i % 3 else "the same" + " " * (i == 900) for i in range(3000)),
    )
    assert_rows_equal(
        find_exact_duplicates(docs).drop("doc_key"),
        brute_force_dedup(collect_rows(docs)),
    )


def test_dedup_keeps_one_complete_row_per_group(spark, odd):
    expected = [
        {column: group[0][column] for column in odd.documents[0]}
        for group in rank_duplicate_groups(odd.documents)
    ]
    assert_rows_equal(drop_copies(odd.read(spark)), expected)

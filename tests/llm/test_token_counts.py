import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, token_counts
from wakeline.llm.documents import tokenizer_file


def count_tokens_unchunked(texts):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.SENTENCEPIECE_MODEL))
    )
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(model.encode(text)),
        }
        for doc_id, text in texts
    ]


def count_tokens_chunked(spark, texts, chunk_chars, overlap):
    return token_counts.count_tokens(
        documents(spark, texts),
        tokenizer_file(queries.SENTENCEPIECE_MODEL),
        chunk_chars,
        overlap,
    )


@pytest.fixture
def overlaps(monkeypatch):
    """Record the chunk overlap used by each token counting attempt."""
    attempted_overlaps = []
    original_fn = token_counts._spliced_counts
    monkeypatch.setattr(
        token_counts,
        "_spliced_counts",
        lambda *args: attempted_overlaps.append(args[-1]) or original_fn(*args),
    )
    return attempted_overlaps


def test_token_counts(spark, corpus):
    expected = [
        row | {"over_limit": row["n_tokens"] > 4096}
        for row in count_tokens_unchunked(corpus.texts)
    ]
    assert_rows_equal(queries.token_counts(spark, corpus.path), expected)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(7, 3), (50, 20)])
def test_counts_are_exact_across_chunk_boundaries(spark, chunk_chars, overlap):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "a",
        "aaa",
        "the",
        "ing",
        "=",
        "====",
        "\n",
        "▁",
        "日本",
        "𠀀",
        "😀",
        "\x00",
        "<s>",
        "12",
        "é",
    ]
    texts = [
        "".join(rng.choices(rng.sample(fragments, 4), k=rng.randint(1, 120)))
        for _ in range(400)
    ]
    assert_rows_equal(
        count_tokens_chunked(spark, texts, chunk_chars, overlap),
        count_tokens_unchunked(enumerate(texts)),
    )


def test_prose_chunks_align_on_first_attempt(spark, overlaps):
    texts = [generate_text(seed, 3000) for seed in range(5)]
    assert_rows_equal(
        count_tokens_chunked(spark, texts, 500, 40),
        count_tokens_unchunked(enumerate(texts)),
    )
    assert overlaps == [40]


def test_retries_with_larger_overlap_until_chunks_align(spark, overlaps):
    texts = [generate_text(1, 500) + " " * 900 + generate_text(2, 2000)]
    assert_rows_equal(
        count_tokens_chunked(spark, texts, 101, 20),
        count_tokens_unchunked(enumerate(texts)),
    )
    assert overlaps == [20, 160, 1280]

import hashlib
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import sha256
from tests.support.compare import assert_rows_equal
from wakeline.llm import batches, bpe, queries
from wakeline.llm.bpe import BacktrackingEncoder, Vocabulary, decoded, encode_texts
from wakeline.llm.byte_words import split_words
from wakeline.llm.documents import tokenizer_file


@cache
def library():
    return Tokenizer.from_file(str(tokenizer_file(queries.BYTE_VOCABULARY)))


@cache
def vocabulary():
    return Vocabulary.from_json(tokenizer_file(queries.BYTE_VOCABULARY))


@cache
def encoder():
    return BacktrackingEncoder(vocabulary())


def library_ids(text):
    return library().encode(text, add_special_tokens=False).ids


def library_words(text):
    return [
        text[start:end].encode()
        for _, (start, end) in library().pre_tokenizer.pre_tokenize_str(text)
    ]


def packed_ids(text):
    return b"".join(struct.pack("<I", token_id) for token_id in library_ids(text))


def expected_digests(doc_id, text):
    token_fields = {
        "n_tokens": len(library_ids(text)),
        "ids_sha256": hashlib.sha256(packed_ids(text)).hexdigest(),
    }
    return {"doc_id": doc_id, **token_fields, "decoded_sha256": sha256(text)}


def test_token_ids_decode_to_original_text(spark, odd):
    encoded_df = encode_texts(odd.read(spark), vocabulary()).withColumn(
        "text", decoded(F.col("ids"), vocabulary())
    )
    assert_rows_equal(
        encoded_df,
        (
            {"doc_id": doc_id, "ids": library_ids(text), "text": text}
            for doc_id, text in odd.texts
        ),
    )


def test_bpe_round_trip(spark, corpus):
    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus.path),
        (expected_digests(*row) for row in corpus.texts),
    )


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("ae=-. \n'stl0\x1c\xa0", max_size=200))
def test_encoding_matches_reference_for_arbitrary_text(text):
    assert encoder().encode(text).tolist() == library_ids(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 50_256), max_size=8))
def test_encoding_matches_reference_for_concatenated_tokens(ids):
    text = library().decode(ids, skip_special_tokens=False).replace(" ", "")
    assert encoder().encode(text).tolist() == library_ids(text)


def test_pre_tokenization_matches_reference_across_unicode_scripts():
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000, 3)]
    )
    assert split_words([text], vocabulary().classes).to_pylist() == [
        library_words(text)
    ]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"'' \n\xa0stmdrvelS7.é😀", "'ll", "'re", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_batched_texts_are_encoded_independently(texts):
    assert split_words(texts, vocabulary().classes).to_pylist() == list(
        map(library_words, texts)
    )
    assert [ids.tolist() for ids in encoder().encode_all(texts)] == list(
        map(library_ids, texts)
    )


def test_encodes_text_spanning_multiple_batches(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 100_000)
    texts = ["it'", "s a  wörd\n\n" * 30_000 + "<|endoftext|> ", "", " more"]
    assert [ids.tolist() for ids in encoder().encode_all(texts)] == list(
        map(library_ids, texts)
    )


def test_encodes_very_long_words_with_small_cache(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    small_cache_encoder = BacktrackingEncoder(vocabulary())
    text = "=" * 20_001 + " " + "therhaouenin" * 5000
    assert small_cache_encoder.encode(text).tolist() == library_ids(text)
    assert len(small_cache_encoder._compatible) <= 50


def test_decoding_handles_edge_case_ids(spark):
    id_sequences = [[], [15496, 50256], [8582], [127, 15496, 102], [99_999, 0]]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 0]]], "ids array<int>"
    )
    texts = [row[0] for row in df.select(decoded(F.col("ids"), vocabulary())).collect()]
    assert texts == [
        *library().decode_batch(id_sequences, skip_special_tokens=False),
        None,
        "!",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(tokenizer_file("word_bpe_49k.json"))

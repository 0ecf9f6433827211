"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last preserve the input
columns, including extra ones. Stages accept nulls and duplicate rows, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.exact_dedup import drop_copies
from wakeline.llm.jaccard_join import drop_near_copies
from wakeline.llm.language import fit_trigram_model, keep_languages
from wakeline.llm.queries import read_table, round_trip_digests, build_default_mixture
from wakeline.workspace import frees_scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in any language found in the ``lang`` column."""
    return keep_languages(docs, fit_trigram_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingle Jaccard >= 0.8) and keep one row with the smallest id per cluster."""
    return drop_near_copies(docs)


@frees_scratch
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Repeated documents keep their ``doc_id``."""
    return build_default_mixture(docs).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``packed_ids``, with digests of the token ids and the decoded text."""
    return round_trip_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to Parquet. Keep only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

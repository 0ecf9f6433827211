"""Document keys, and helpers that filter full documents using decisions computed on narrow projections."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import broadcast_if_small
from wakeline.workspace import materialize_narrow


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def doc_key() -> Column:
    """Build a join key that identifies documents even with null or reused ids. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def id_order() -> Column:
    """Build a sort key from ``doc_key`` that orders by id, nulls last, with deterministic tie-breaking."""
    return F.struct(F.isnull("doc_key.doc_id").alias("no_id"), "doc_key")


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(doc_key(), F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(keys.select("doc_key")), "doc_key", how)


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_key`` is not in ``keys``, preserving all columns."""
    return _filter_by_keys(docs, keys, "anti").select("row.*")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter by ``decisions``, which must have ``doc_key`` and ``kept`` for every row and keep at most one per key."""
    by_key = decisions.groupBy("doc_key").agg(
        F.bool_or("kept").alias("one"), F.bool_and("kept").alias("each")
    )
    affected_keys = materialize_narrow(by_key.where(~F.col("each")))
    unaffected_docs = exclude_keys(docs, affected_keys)
    duplicate_keys = affected_keys.where(F.col("one"))
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated = (
        _filter_by_keys(docs, duplicate_keys, "semi")
        .groupBy("doc_key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))

"""Language identification by Bayesian fusion of text content and source metadata.

The posterior is the product of four factors: the text's likelihood under a byte trigram model, the likelihoods
of its declared language and of its top-level domain (TLD), and its host prior. The prior is estimated from the
host's other texts and smoothed towards its domain, its TLD and the whole corpus.
The reliability of declared languages and TLDs is also estimated from the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import array_sum, let
from wakeline.llm.batches import prepare_for_python_workers, map_texts
from wakeline.llm.documents import doc_key, exclude_keys
from wakeline.llm.web_pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.workspace import frees_scratch, materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# Fraction of each language's probability mass spread uniformly over all buckets to cover unseen trigrams.
SMOOTHING = 0.02
# Predominant language for each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "uk": "en",
    "us": "en",
}

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def trigram_buckets(text: str) -> np.ndarray:
    """Hash the byte trigrams of a text's lower-cased words into bucket indices."""
    words = b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 2654435761) >> (
        32 - BUCKET_BITS
    )


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of trigram buckets by language. The first, ``UNDETERMINED``, has a uniform distribution."""

    languages: list[str]
    log_probabilities: np.ndarray

    def score(self, text: str) -> tuple[np.ndarray | None]:
        """Compute log likelihoods if the text has letters, dividing by 3 because each byte is in three trigrams."""
        buckets = trigram_buckets(text)
        chunks = [
            buckets[start : start + BUCKETS]
            for start in range(0, len(buckets), BUCKETS)
        ]
        return (
            (
                sum(
                    self.log_probabilities.take(chunk, axis=1).sum(axis=1)
                    for chunk in chunks
                )
                / 3
                if chunks
                else None
            ),
        )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language_index, text in zip(
            batch.column("language_no").to_pylist(), batch.column("text"), strict=True
        ):
            np.add.at(counts[language_index], trigram_buckets(text.as_py()), 1)
    for language_index, histogram in counts.items():
        yield pa.record_batch(
            {
                "cell": language_index * BUCKETS + np.flatnonzero(histogram),
                "n": histogram[histogram > 0],
            }
        )


def fit_trigram_model(
    docs: DataFrame, examples_per_language: int = 10_000, max_languages: int = 200
) -> TrigramModel:
    """Fit a model on a deterministic sample of about ``examples_per_language`` rows per ``lang`` label.

    Unlabelled rows are ignored. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
    """
    labelled = docs.where(~F.col("lang").isin("", UNDETERMINED))
    row_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(row_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    counts = np.zeros((len(row_counts) + 1, BUCKETS))
    if row_counts:
        language_index = F.array_position(F.lit(list(row_counts)), F.col("lang")).cast(
            "int"
        )
        sample_hash = F.pmod(
            F.xxhash64("doc_id", "text"),
            F.lit(list(row_counts.values()))[language_index - 1],
        )
        examples = labelled.where(sample_hash < examples_per_language).select(
            language_index.alias("language_no"), "text"
        )
        partial_counts = prepare_for_python_workers(examples).mapInArrow(
            _count_trigrams, "cell bigint, n bigint"
        )
        cell_counts = partial_counts.groupBy("cell").sum("n").toArrow()
        counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(axis=1, keepdims=True)
    frequencies = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / BUCKETS)
    return TrigramModel(
        [UNDETERMINED, *row_counts],
        np.log((1 - SMOOTHING) * frequencies + SMOOTHING / BUCKETS),
    )


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            array_sum(values), lambda total: F.transform(values, lambda x: x / total)
        )

    return let(weights, divide_by_sum)


def _sum_votes(n_languages: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(n_languages))
    ).alias("votes")


def _with_host_priors(
    texts: DataFrame, corpus_prior: list[float], prior_strength: float
) -> DataFrame:
    """Add a leave-one-out ``prior``. Other texts count once, at the most specific level shared with the row."""
    vote_totals = _sum_votes(len(corpus_prior))
    hosts = materialize(
        texts.where("host IS NOT NULL").groupBy("host").agg(vote_totals)
    )
    hosts = hosts.withColumns(
        {"domain": extract_domain(F.col("host")), "suffix": extract_tld(F.col("host"))}
    )
    hierarchy = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = (
            hosts.groupBy(level)
            .agg(vote_totals)
            .withColumnRenamed("votes", f"{level}_votes")
        )
        hierarchy = join_broadcast_or_salted(
            hierarchy, level_votes, [level], ["host"], "left"
        )
    joined = join_broadcast_or_salted(
        texts, materialize(hierarchy), ["host"], ["key"], "left"
    )
    prior = F.lit(corpus_prior)
    for parent_col, child_col in pairwise(
        ["suffix_votes", "domain_votes", "host_votes", "votes"]
    ):
        other_votes = F.zip_with(
            parent_col,
            child_col,
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )
        other_votes = F.coalesce(
            other_votes, F.array_repeat(F.lit(0.0), len(corpus_prior))
        )
        prior = _normalise_weights(
            F.zip_with(
                other_votes, prior, lambda votes, prob: votes + prior_strength * prob
            )
        )
    return joined.withColumn("prior", prior)


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the language's index in the model, or null if it is unknown."""
    index = F.array_position(F.lit(list(languages)), language).cast("int") - 1
    return F.when(index > 0, index)


def identify_languages(
    texts: DataFrame, model: TrigramModel, prior_strength: float = 4.0
) -> DataFrame:
    """Return ``key``, the most probable ``language`` and its posterior as ``confidence`` for each row of ``texts``.

    ``texts`` must have a ``key`` of any type, ``text``, ``declared`` and ``host``. Null hints and hints for unknown
    languages are ignored. Texts without letters, including null and empty ones, are ``UNDETERMINED`` with
    confidence 0. Texts that match no known language are ``UNDETERMINED`` with the corresponding posterior.
    ``prior_strength`` is the pseudo-count, in texts, given to the parent level's prior. Every row gets a result,
    and duplicate rows all contribute to the priors.
    """
    languages = model.languages
    scored = map_texts(
        texts.select("key", "declared", "host", "text"),
        model.score,
        "scores array<double>",
    )
    suffix_to_language = F.create_map(
        *(F.lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    likelihoods = let(
        F.array_max("scores"),
        lambda max_score: F.transform("scores", lambda score: F.exp(score - max_score)),
    )
    evidence = materialize(
        scored.select(
            "key",
            "host",
            F.isnotnull("scores").alias("has_letters"),
            F.coalesce(
                _normalise_weights(likelihoods),
                F.array_repeat(F.lit(0.0), len(languages)),
            ).alias("votes"),
            _language_index(F.col("declared"), languages).alias("by_markup"),
            _language_index(
                suffix_to_language[extract_tld(F.col("host"))], languages
            ).alias("by_suffix"),
        )
    )

    def estimate_reliability(hint_col: str) -> Column:
        """Estimate how often a hint agrees with the text, smoothed with a prior of 3 matches out of 4."""
        return (F.coalesce(F.sum(F.col("votes")[F.col(hint_col)]), F.lit(0)) + 3) / (
            F.count(hint_col) + 4
        )

    hint_cols = ("by_markup", "by_suffix")
    votes, *reliabilities = (
        evidence.where("has_letters")
        .agg(_sum_votes(len(languages)), *map(estimate_reliability, hint_cols))
        .first()
    )
    corpus_prior = [(n_votes + 1) / (sum(votes) + len(votes)) for n_votes in votes]

    def compute_joint_prob(prior: Column, index: Column) -> Column:
        product = prior * F.col("votes")[index]
        for hint_col, reliability in zip(hint_cols, reliabilities, strict=True):
            product *= F.when(F.col(hint_col) == index, reliability).otherwise(
                (1 - reliability) / max(len(languages) - 2, 1)
            )
        return product

    posterior = F.when(
        F.col("has_letters"),
        _normalise_weights(F.transform("prior", compute_joint_prob)),
    ).otherwise(F.col("votes"))
    posteriors = _with_host_priors(evidence, corpus_prior, prior_strength).select(
        "key", posterior.alias("posterior")
    )
    best_index = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    return posteriors.select(
        "key",
        F.lit(languages)[best_index].alias("language"),
        F.array_max("posterior").alias("confidence"),
    )


def extract_page_features(pages: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``identify_languages`` from web pages with ``url`` and ``html`` columns."""
    features = pages.select(
        key,
        extract_visible_text(F.col("html")),
        extract_declared_language(F.col("html")),
        extract_host(F.col("url")),
    )
    return features.toDF("key", "text", "declared", "host")


def extract_document_features(docs: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``identify_languages`` from documents without markup, using ``source`` as the host."""
    return docs.select(
        key.alias("key"),
        "text",
        F.expr("string(NULL) AS declared"),
        F.col("source").alias("host"),
    )


def is_accepted_language(
    languages: Sequence[str], min_confidence: float = 0.5
) -> Column:
    """Check whether an ``identify_languages`` result is in ``languages`` with at least ``min_confidence``."""
    accepted = [language for language in languages if language != UNDETERMINED]
    return F.col("language").isin(accepted) & (F.col("confidence") >= min_confidence)


@frees_scratch
def keep_languages(
    docs: DataFrame, model: TrigramModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents that are likely in one of ``languages`` (default: any known language), preserving all columns.

    Texts without letters are dropped. A model fitted without labels cannot classify, so it keeps all documents.
    """
    if model.languages == [UNDETERMINED]:
        return docs
    predictions = identify_languages(extract_document_features(docs, doc_key()), model)
    rejected = predictions.where(~is_accepted_language(languages or model.languages))
    return exclude_keys(
        docs, materialize(rejected.select(F.col("key").alias("doc_key")))
    )

"""Queries that run each corpus operator on a data directory's tables and return easily comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import language
from wakeline.llm.bpe import Vocabulary, encode_and_decode
from wakeline.llm.documents import text_or_empty, tokenizer_file
from wakeline.llm.exact_dedup import find_exact_duplicates
from wakeline.llm.jaccard_join import find_near_copies
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.mixing import SourceMixture, assign_round_robin_weights
from wakeline.llm.secret_scan import DEFAULT_SECRET_PATTERNS, scan_secrets
from wakeline.llm.sharding import assign_shards
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.vector_search import build_index, quantise
from wakeline.workspace import frees_scratch

VECTOR_SCALE = 1024
N_NEIGHBOURS = 10
QUERY_STRIDE = 100
N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 4096
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# License phrases whose exact matches are counted separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vector = quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return build_index(vectors).search(queries, N_NEIGHBOURS, skip_own_id=True)


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % {QUERY_STRIDE} = 0 AND q.vec_id <> v.vec_id)
QUALIFY rank <= {N_NEIGHBOURS}"""


@frees_scratch
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)"""


@frees_scratch
def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and length."""
    size = (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", *SHARD_DIMENSIONS, size, checksum
    )
    return assign_shards(docs, SHARD_DIMENSIONS, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by its license notices; ``score`` is the similarity of the best match."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        _format_spans(F.col("matches"), "label").alias("spans"),
    )


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each document; return ``doc_id``, ``n_tokens``, digests of both forms and ``packed_ids``."""
    return encode_and_decode(
        docs, Vocabulary.from_json(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and the decoded text."""
    return round_trip_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("packed_ids")


def build_default_mixture(docs: DataFrame) -> SourceMixture:
    """Build a mixture 1.5x the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return SourceMixture(
        assign_round_robin_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


@frees_scratch
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the default mixture samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    return (
        build_default_mixture(docs)
        .plan(docs)
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


@frees_scratch
def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page with a model trained on the document labels.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = language.fit_trigram_model(docs)
    features = language.extract_document_features(
        docs, F.expr("struct(doc_id, bigint(NULL) AS page_id)")
    ).unionByName(
        language.extract_page_features(
            pages, F.expr("struct(bigint(NULL) AS doc_id, page_id)")
        )
    )
    is_accepted = language.is_accepted_language(model.languages).alias("kept")
    return language.identify_languages(features, model).select(
        "key.*", "language", "confidence", is_accepted
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_copies(read_table(spark, data_dir, "documents")).drop("doc_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, with counts and a digest of the spans that match a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in DEFAULT_SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(_format_spans(filter_spans(*pattern_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[field], span["start"], span["end"]),
        ),
        ",",
    )

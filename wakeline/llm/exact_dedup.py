"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Texts are cut where their content says so, so copies and shared passages give the same chunks. Distinct
chunks cross the network once, to prove which fingerprints stand for one content only. From then on a text
is its recipe, the ordered list of its chunks' identifiers. No hash is trusted: equal recipes mean equal texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import let
from wakeline.llm.documents import doc_key, id_order, filter_kept_rows, text_or_empty
from wakeline.operators.skew import join_salted, join_broadcast_or_salted
from wakeline.workspace import frees_scratch, materialize

# A piece runs to the next end of a sentence or statement, or for 256 characters if there is none.
PIECE_PATTERN = r"(?s)[^.!?;。]{0,255}."
MEAN_PIECES_PER_CHUNK = 16
MAX_PIECES_PER_CHUNK = 1024


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def split_content_defined_chunks(text: Column) -> Column:
    """The text as an array of chunks. A piece opens a new chunk if its own hash says so."""

    def opening(piece: Column, place: Column) -> Column:
        chosen = F.pmod(F.xxhash64(piece), MEAN_PIECES_PER_CHUNK) == 0
        return F.when(chosen | (place % MAX_PIECES_PER_CHUNK == 0), place)

    def chunks(pieces: Column, starts: Column) -> Column:
        def chunk(start: Column, number: Column) -> Column:
            end = F.coalesce(F.get(starts, number + 1), F.size(pieces))
            return F.concat_ws(
                "", F.transform(F.sequence(start, end - 1), lambda place: pieces[place])
            )

        return F.transform(starts, chunk)

    return let(
        F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0),
        lambda pieces: let(
            F.array_compact(F.transform(pieces, opening)),
            lambda starts: chunks(pieces, starts),
        ),
    )


def _resolve_fingerprint_collisions(placed: DataFrame) -> DataFrame:
    """A ``variant`` number for each distinct chunk whose fingerprint another chunk has too."""
    contents = placed.groupBy("fingerprint").agg(F.collect_set("chunk").alias("chunks"))
    clashes = contents.where(F.size("chunks") > 1)
    return clashes.select(
        "fingerprint", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )


def build_chunk_recipes(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Per ``doc_key``: ``n_rows``, ``n_chars``, and the ``recipe`` and ``text_sha256`` of the normalised text.

    A chunk's identifier is its fingerprint and variant. Fewer ``fingerprint_bits`` only make more variants.
    """
    texts = docs.select(
        doc_key(),
        F.length(text_or_empty()).alias("n_chars"),
        normalise(text_or_empty()).alias("text"),
    )
    described = texts.withColumn("text_sha256", F.sha2("text", 256))
    chunked = described.select(
        "*",
        F.posexplode_outer(split_content_defined_chunks(F.col("text"))).alias(
            "place", "chunk"
        ),
    )
    fingerprint = F.when(
        F.isnotnull("chunk"), F.shiftright(F.xxhash64("chunk"), 64 - fingerprint_bits)
    )
    placed = chunked.drop("text").withColumn("fingerprint", fingerprint)
    variants = materialize(_resolve_fingerprint_collisions(placed))
    identified = join_broadcast_or_salted(
        placed, variants, ["fingerprint", "chunk"], ["doc_key", "place"], "left"
    )
    identifier = F.struct(
        "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    return identified.groupBy("doc_key", "n_chars", "text_sha256").agg(
        F.sort_array(F.collect_set(F.struct("place", identifier.alias("chunk"))))[
            "chunk"
        ].alias("recipe"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Group the rows whose texts are identical after ``normalise``, and choose the one of each group that stays.

    Returns for every row ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``doc_key``.
    The longest original text stays, then the smallest id, null last. Null and empty texts are equal.
    Repeated rows all count towards their group, and only one of them can be kept. No rows give no rows.
    """
    recipes = materialize(build_chunk_recipes(docs, normalise, fingerprint_bits))
    ranked = recipes.withColumn(
        "claim",
        F.struct((-F.col("n_chars")).alias("shortness"), id_order().alias("id")),
    )
    groups = ranked.groupBy("recipe").agg(
        F.min("claim").alias("best"), F.sum("n_rows").alias("group_size")
    )
    judged = join_salted(ranked, groups, ["recipe"], ["doc_key"], "inner")
    return judged.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "doc_key.doc_id",
        F.col("best.id.doc_key.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("claim") == F.col("best")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "doc_key",
    )


@frees_scratch
def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))

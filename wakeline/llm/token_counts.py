"""Exact SentencePiece token counts, with long texts encoded in parallel as overlapping chunks.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own
text: the first merge across any boundary would also occur in that pair alone. So when two chunks have the same
token at the same offset, the left chunk's tokens before it and the right chunk's tokens from it onward are
guaranteed to match the full text's encoding. If an overlap has no such token, the text is re-chunked with a
larger overlap.
"""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wakeline.functions.columns import let, union_all
from wakeline.llm.batches import map_texts
from wakeline.llm.documents import text_or_empty
from wakeline.workspace import frees_scratch, materialize, parallelism

WIDENING = 8
SPACE_MARK = "▁"


@dataclass
class SentencePieceEncoder:
    """A SentencePiece model that is serialized as raw bytes and loaded once per task."""

    model: bytes

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def widths(self) -> np.ndarray:
        """The length of each token in characters. For byte-fallback tokens, only the UTF-8 lead byte counts."""
        ids = list(range(self.processor.vocab_size()))
        pieces = zip(
            self.processor.id_to_piece(ids), self.processor.is_byte(ids), strict=True
        )
        return np.array(
            [
                int(piece[1:-1], 16) >> 6 != 2 if is_byte else len(piece)
                for piece, is_byte in pieces
            ]
        )

    def can_splice(self) -> bool:
        """Check whether this is a BPE model (scores are ranks) whose normalization only adds a leading space."""
        probe = " Ａ  ﬁ\té "
        is_bpe = all(
            score.is_integer()
            for score in self.processor.get_score(
                list(range(self.processor.vocab_size()))
            )
        )
        return is_bpe and self.processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )

    def count(self, text: str) -> tuple[int]:
        return (len(self.processor.encode(text)),)

    def count_with_edges(
        self, chunk: str, stride: int, overlap: int
    ) -> tuple[int, dict, dict]:
        """Return a chunk's token count and the splice points in its head and tail overlaps.

        Each maps a token, keyed by its offset in the overlap and its id, to the number of tokens that splicing
        there would discard.
        """
        ids = np.array(self.processor.encode(chunk), np.int64)
        widths = self.widths[ids]
        if widths.sum() != len(chunk) + 1:
            return len(ids), {}, {}
        starts = np.cumsum(widths) - widths - 1

        def find_splice_points(
            overlap_start: int, n_discarded: np.ndarray
        ) -> dict[int, int]:
            in_overlap = (
                (starts >= overlap_start)
                & (starts < overlap_start + overlap)
                & (widths > 0)
            )
            keys = (starts[in_overlap] - overlap_start) * len(self.widths) + ids[
                in_overlap
            ]
            return dict(
                zip(keys.tolist(), n_discarded[in_overlap].tolist(), strict=True)
            )

        return (
            len(ids),
            find_splice_points(0, np.arange(len(ids))),
            find_splice_points(stride, np.arange(len(ids), 0, -1)),
        )


def _split_overlapping_chunks(text: Column, stride: int, overlap: int) -> Column:
    def append_overlap(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.concat_ws(
                "", part, F.substring(F.get(parts, i + 1), 1, overlap)
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{stride}}}+"), 0), append_overlap
    )


def _spliced_counts(
    texts: DataFrame, encoder: SentencePieceEncoder, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row_no``, or null if two adjacent chunks have no splice point in common."""
    key_cols = ["row_no", "doc_id", "n_bytes"]
    chunks = texts.select(
        *key_cols,
        F.posexplode(_split_overlapping_chunks(F.col("text"), stride, overlap)).alias(
            "no", "text"
        ),
    )
    encoded = map_texts(
        chunks.repartition(parallelism(texts.sparkSession), "row_no", "no"),
        lambda chunk: encoder.count_with_edges(chunk, stride, overlap),
        "n_tokens bigint, head map<bigint, int>, tail map<bigint, int>",
    )
    boundaries = encoded.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("row_no").orderBy("no"))
    )
    splice_key = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    n_discarded = let(
        splice_key, lambda key: F.col("tail")[key] + F.col("next_head")[key]
    )
    net_counts = boundaries.withColumn(
        "share",
        F.col("n_tokens") - F.when(F.isnull("next_head"), 0).otherwise(n_discarded),
    )
    return net_counts.groupBy(*key_cols).agg(
        F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens")
    )


def _count_long_texts(
    texts: DataFrame, encoder: SentencePieceEncoder, stride: int, overlap: int
) -> DataFrame:
    pending = materialize(texts.withColumn("row_no", F.monotonically_increasing_id()))
    results = []
    while True:
        counts = materialize(
            _spliced_counts(pending, encoder, max(stride, overlap), overlap)
        )
        results.append(counts.where("n_tokens IS NOT NULL").drop("row_no"))
        unaligned = counts.where("n_tokens IS NULL")
        if unaligned.isEmpty():
            return union_all(results)
        pending = materialize(pending.join(unaligned, "row_no", "semi"))
        overlap = overlap * WIDENING


@frees_scratch
def count_tokens(
    docs: DataFrame,
    model_file: str | Path,
    chunk_chars: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row; counts match encoding the full text at once.

    No special tokens are added. Texts of up to ``chunk_chars`` characters form a single chunk and are not shuffled.
    Null and empty texts have a count of 0. Every row gets a result, including rows with a null or duplicate id.
    """
    encoder = SentencePieceEncoder(Path(model_file).read_bytes())
    if not encoder.can_splice():
        raise ValueError(
            f"{model_file} is not a BPE model that leaves text unchanged, so splices can't be proven"
        )
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty(),
    )
    is_long = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    long_text_counts = _count_long_texts(
        texts.where(is_long), encoder, chunk_chars, overlap
    )
    return map_texts(
        texts.where(~is_long), encoder.count, "n_tokens bigint"
    ).unionByName(long_text_counts)

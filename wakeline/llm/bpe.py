"""Byte-level BPE with a longest-match backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens. The encoder therefore never applies merges: it takes
the longest token compatible with the previous one and backtracks when there is none. Dead-end positions
are never revisited, which keeps the running time linear (van Antwerpen and Neubeck 2024).
"""

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.batches import map_text_batches, split_by_size
from wakeline.llm.byte_words import build_character_classes, split_words

MEMO_ENTRIES = 300_000
NEVER = sys.maxsize

# Long texts are pre-tokenized in chunks. Chunks end where whitespace begins, which is always a word boundary.
_STRETCH = re.compile(r"(?s).{1,65536}.*?(?:(?<=\S)(?=[ \n])|\Z)")


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by ID, merges as (left, right, merged) IDs in rank order, special tokens and character classes."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    classes: np.ndarray

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary from a Hugging Face ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file stores printable non-space bytes as themselves and maps the rest to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        ids = model["vocab"]
        special = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            idx: token.translate(byte_decoder).encode("latin-1")
            for token, idx in ids.items()
            if token not in special
        }
        id_to_bytes |= {idx: token.encode() for token, idx in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            merges,
            special,
            build_character_classes(),
        )


class _BoundedCache(dict):
    """Memoization cache that evicts its newest half when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            while len(self) > MEMO_ENTRIES // 2:
                self.popitem()
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """BPE encoder whose lookup tables are built once and shipped to tasks. Each task populates its own caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._classes = vocabulary.classes
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._sizes = list(map(len, vocabulary.tokens))
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._origins = {
            token: (-1, token, token)
            for token, size in enumerate(self._sizes)
            if size == 1
        }
        reachable = set(self._origins)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            self._origins[merged] = rank, left, right
            if {left, right} <= reachable and self._stay_apart(left, right, until=rank):
                reachable.add(merged)
        ids = {vocabulary.tokens[token]: token for token in reachable}
        self._shorter = [-1] * len(self._sizes)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, token in ids.items():
            prefixes = (
                token_bytes[:size] for size in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), -1
            )
            self._automaton.add_word(token_bytes.decode("latin-1"), token)
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Check that no merge ranked before ``until`` joins the two tokens or the subtokens at their boundary.

        Undoes the tokens' own merges in reverse order. When ranks tie, the left merge applies first.
        """
        while self._ranks.get((left, right), NEVER) >= until:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False

    @cached_property
    def _compatible(self) -> _BoundedCache:
        """Lazily populated pair-compatibility cache, keyed by ``left * len(tokens) + right``."""
        return _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, len(self._sizes)))
        )

    @cached_property
    def _encoded_words(self) -> _BoundedCache:
        return _BoundedCache(lambda word: array("i", self.encode_word(word)).tobytes())

    def encode_word(self, word: bytes) -> list[int]:
        sizes = self._sizes
        next_prefix = self._shorter
        compatible = self._compatible
        vocab_size = len(self._sizes)
        longest_match = [-1] * (len(word) + 1)
        dead_end = [False] * (len(word) + 1)
        for last_pos, token in self._automaton.iter(word.decode("latin-1")):
            longest_match[last_pos + 1 - sizes[token]] = token
        tokens, pos, token = [], 0, longest_match[0]
        while token >= 0:
            end = pos + sizes[token]
            if not dead_end[end] and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif next_prefix[token] >= 0:
                token = next_prefix[token]
            else:
                dead_end[pos], token = True, tokens.pop()
                pos -= sizes[token]
        return tokens

    def _stretches(self, text: str) -> Iterator[str]:
        """Split a text into special tokens and chunks of whole words."""
        for part in self._special_pattern.split(text):
            yield from [part] if part in self._special else _STRETCH.findall(part)

    def _encode_stretches(self, chunks: Sequence[str]) -> Iterator[bytes]:
        """Yield packed IDs per chunk. Python encodes each distinct word once, and Arrow copies it to each occurrence."""
        words = split_words(chunks, self._classes)
        distinct = words.values.dictionary_encode()
        encoded = [
            self._encoded_words[word]
            for word in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids_by_chunk = pa.ListArray.from_arrays(
            words.offsets, pa.array(encoded, pa.binary()).take(distinct.indices)
        )
        for chunk, packed_ids in zip(
            chunks, pc.binary_join(ids_by_chunk, b"").to_pylist(), strict=True
        ):
            yield (
                array("i", [self._special[chunk]]).tobytes()
                if chunk in self._special
                else packed_ids
            )

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text to token IDs, mapping special-token strings to their reserved IDs."""
        chunks_by_text = [list(self._stretches(text)) for text in texts]
        chunks = list(chain.from_iterable(chunks_by_text))
        batches = (
            chunks[batch_slice] for batch_slice in split_by_size(list(map(len, chunks)))
        )
        packed_ids = chain.from_iterable(map(self._encode_stretches, batches))
        return [
            np.frombuffer(b"".join(islice(packed_ids, len(text_chunks))), np.int32)
            for text_chunks in chunks_by_text
        ]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


class OffsetDecoder:
    """BPE decoder backed by a contiguous array of token bytes and an offset table indexed by token ID."""

    def __init__(self, vocabulary: Vocabulary):
        self._spelling = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, vocabulary.tokens)])

    def _gather(self, ids: np.ndarray) -> bytes:
        ends = self._offsets[ids + 1]
        sizes = ends - self._offsets[ids]
        return self._spelling[
            np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        chunks = (
            valid_ids[start : start + 2**16]
            for start in range(0, len(valid_ids), 2**16)
        )
        return b"".join(map(self._gather, chunks)).decode(errors="replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and token ``ids``, without adding special tokens.

    Null and empty texts yield no tokens. Every row is kept, even with a null or duplicate ``doc_id``. No shuffle occurs.
    """
    encoder = BacktrackingEncoder(vocabulary)
    df = docs.select("doc_id", "text")
    return map_text_batches(
        df, lambda texts: zip(encoder.encode_all(texts)), "ids array<int>"
    )


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens. Null arrays stay null, and null IDs are skipped."""
    decoder = OffsetDecoder(vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = (
            (
                decoder.decode(row.values.fill_null(-1).to_numpy())
                if row.is_valid
                else None
            )
            for row in rows
        )
        return pa.array(texts, pa.string())

    return decode(ids)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode_texts``, but also return the text ``decoded`` on the same worker for round-trip verification.

    ``packed_ids`` holds little-endian 32-bit integers, the format that training data loaders expect.
    """
    encoder = BacktrackingEncoder(vocabulary)
    decoder = OffsetDecoder(vocabulary)

    def round_trip(texts: list[str]) -> Iterator[tuple[bytes, str]]:
        return (
            (ids.astype("<u4").tobytes(), decoder.decode(ids))
            for ids in encoder.encode_all(texts)
        )

    return map_text_batches(
        docs.select("doc_id", "text"), round_trip, "packed_ids binary, decoded string"
    )

"""Fuzzy matching of short license notices in full texts.

A notice that allows k edits is split into k + 1 seeds, so at least one seed must match exactly. A single
Aho-Corasick pass finds all seeds, and the slower fuzzy matching runs only on the text around them.
"""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from wakeline.llm.batches import map_texts

# License names and opening phrases, mapped to license labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
MATCH_FIELDS = "label string, phrase string, word bigint, start bigint, end bigint, edits int, similarity double"

# Words consist of ASCII letters, digits and any non-ASCII characters. The table lower-cases ASCII
# letters and replaces separators with spaces, which preserves character offsets.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class Notice:
    phrase: str
    label: str
    max_edits: int

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into ``max_edits + 1`` seeds and yield each with its end offset."""
        boundaries = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return ((self.phrase[start:end], end) for start, end in pairwise(boundaries))

    def verify(self, text: str, start: int) -> tuple[int, int, int] | None:
        """Return (start, end, edits) of the best whole-word match near ``start`` within ``max_edits``, or None."""
        if start > 0 and text.startswith(f" {self.phrase} ", start - 1):
            return start, start + len(self.phrase), 0
        margin = self.max_edits + 1
        window_start = max(start - margin, 0)
        pattern = (
            f"(?b)(?<= )(?:{regex.escape(self.phrase)}){{e<={self.max_edits}}}(?= )"
        )
        match = regex.search(
            pattern, text[window_start : start + len(self.phrase) + margin]
        )
        return match and (
            window_start + match.start(),
            window_start + match.end(),
            sum(match.fuzzy_counts),
        )

    def places(self, text: str, candidates: set[int]) -> list[tuple[int, int, int]]:
        """Return verified matches, keeping all exact ones and dropping fuzzy ones that overlap a better match."""
        matches = []
        for start, end, edits in sorted(
            {self.verify(text, start) for start in candidates} - {None}
        ):
            if not matches or start >= matches[-1][1] or edits == matches[-1][2] == 0:
                matches.append((start, end, edits))
            elif edits < matches[-1][2]:
                matches[-1] = start, end, edits
        return matches


class NoticeFinder:
    def __init__(self, notices: Mapping[str, str], chars_per_edit: int):
        if not notices or chars_per_edit < 2:
            raise ValueError(
                "a scan needs a notice, and at least two characters for each edit"
            )
        self.seeds = ahocorasick.Automaton()
        for raw_phrase, label in notices.items():
            phrase = b" ".join(
                raw_phrase.encode().translate(_NORMALISATION_TABLE).split()
            ).decode()
            notice = Notice(phrase, label, len(phrase) // chars_per_edit)
            for seed, end in notice.seeds():
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and a tuple of ``MATCH_FIELDS`` for each matched notice."""
        translated = text.encode().translate(_NORMALISATION_TABLE)
        words = translated.split()
        normalised = f" {b' '.join(words).decode()} "
        candidates: dict[Notice, set[int]] = {}
        for last_index, seed_entries in self.seeds.iter(normalised):
            for notice, seed_end in seed_entries:
                candidates.setdefault(notice, set()).add(last_index + 1 - seed_end)
        hits = [
            (*hit, notice)
            for notice, starts in candidates.items()
            for hit in notice.places(normalised, starts)
        ]
        word_spans = (
            [word.span() for word in re.finditer("[^ ]+", translated.decode())]
            if hits
            else []
        )
        matches, word_index, prev_start = [], 0, 1
        for start, end, edits, notice in sorted(hits, key=lambda hit: hit[:3]):
            word_index = word_index + normalised.count(" ", prev_start, start)
            prev_start = start
            span = (
                word_spans[word_index][0],
                word_spans[word_index + normalised.count(" ", start, end)][1],
            )
            matches.append(
                (
                    notice.label,
                    notice.phrase,
                    word_index,
                    *span,
                    edits,
                    1 - edits / len(notice.phrase),
                )
            )
        return len(words), matches


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, chars_per_edit: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (``MATCH_FIELDS`` structs in text order) for each row.

    ``notices`` maps phrases to labels. Matching ignores ASCII case, punctuation and spacing, and additionally allows
    one edit per ``chars_per_edit`` characters of a phrase. ``word`` is the zero-based index of a match's first word;
    ``start`` and the exclusive ``end`` are code point offsets in the original text. Null and empty texts have no
    words or matches. Every row gets a result, even with a null or duplicate id, and no shuffle is needed.
    """
    schema = f"n_words bigint, matches array<struct<{MATCH_FIELDS}>>"
    return map_texts(
        docs.select("doc_id", "text"),
        NoticeFinder(notices, chars_per_edit).scan,
        schema,
    )

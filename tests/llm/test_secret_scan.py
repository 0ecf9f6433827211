"""Secret scanning tests. All keys and tokens are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sha256
from tests.support.compare import assert_rows_equal, collect_rows
from wakeline.llm import queries
from wakeline.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from wakeline.llm.secret_scan import RANDOM_KIND, _compute_fdr_cutoffs, scan_secrets

ASSIGNMENT = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def expected_pattern_spans(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = {
        f"n_{kind}": sum(span[3] == kind for span in spans)
        for kind, *_ in SECRET_PATTERNS
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(serialized_spans),
        "spans": serialized_spans,
    }


def without_random(row):
    return row | {
        "spans": ",".join(
            span for span in row["spans"].split(",") if not span.startswith(RANDOM_KIND)
        )
    }


def test_secret_spans(spark, corpus):
    rows = collect_rows(queries.secret_spans(spark, corpus.path))
    assert_rows_equal(
        map(without_random, rows),
        (expected_pattern_spans(*row) for row in corpus.texts),
    )


def test_reports_all_spans_in_text_with_many_matches(spark):
    text = "".join(f"{'é😀'[: i % 3]} {i:016x} " for i in range(20_000))
    [row] = collect_rows(scan_secrets(documents(spark, [text])))
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        f"{i:016x}" for i in range(20_000)
    ]


def test_flags_random_keys_but_not_identifiers(spark):
    rng = random.Random(0)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    keys = [
        "".join(rng.choices(alphabet, k=rng.choice([32, 40, 64])))
        for alphabet in alphabets * 50
    ]
    words = "get set user name element request handler factory default manager service context value item".split()
    identifiers = [
        "".join(word.title() for word in rng.sample(words, 6)) for _ in range(400)
    ]
    non_random_tokens = [
        "0123456789abcdef" * 2,
        "a1" * 20,
        "usr/share/doc/python3/examples",
        "0" * 30 + "ff",
    ]
    result_df = scan_secrets(
        documents(
            spark, [f"use {token}." for token in keys + identifiers + non_random_tokens]
        ),
        shapes=(),
    )
    flagged = [
        bool(row["spans"])
        for row in sorted(collect_rows(result_df), key=lambda row: row["doc_id"])
    ]
    assert sum(flagged[:400]) >= 0.96 * 400
    assert sum(flagged[400:800]) <= 0.02 * 400
    assert not any(flagged[800:])


def test_infers_narrowest_encoding(spark):
    cases = {
        "0af": "hex",
        "0AF": "upper_hex",
        "Z27": "base32",
        "z09": "base36",
        "Z09": "upper_base36",
    }
    cases |= {
        "aZ": "base62",
        "a+/": "base64",
        "a-_": "base64url",
        "a+_": None,
        "word": None,
        "123": None,
    }
    assert (
        dict(
            documents(spark, cases)
            .select("text", infer_encoding(F.col("text")))
            .collect()
        )
        == cases
    )


def test_randomness_p_values_match_reference_formulas(spark):
    token = "f95017526fc608ad71587f8ea5418b66ff2e6d38"
    values = [int(symbol, 16) for symbol in token]
    n = len(token)
    normal_sf = lambda z: 1 - NormalDist().cdf(z)

    def chi_squared_p_value(observed, expected_probs):
        statistic = sum(
            (observed[category] - n * prob) ** 2 / (n * prob)
            for category, prob in enumerate(expected_probs)
        )
        variance = 2 / (9 * (len(expected_probs) - 1))
        return normal_sf(
            ((statistic / (len(expected_probs) - 1)) ** (1 / 3) - 1 + variance)
            / variance**0.5
        )

    n_runs = 1 + sum((a < 8) != (b < 8) for a, b in pairwise(values))
    correlation = (
        sum((a - 7.5) * (b - 7.5) for a, b in pairwise(values)) / (255 / 12) / (n - 1)
    )
    expected = [
        chi_squared_p_value(Counter(values), [1 / 16] * 16),
        chi_squared_p_value(Counter(value > 9 for value in values), [10 / 16, 6 / 16]),
        2 * normal_sf(abs(n_runs - (n + 1) / 2) / math.sqrt((n - 1) / 4)),
        2 * normal_sf(abs(correlation) * math.sqrt(n - 1)),
    ]
    [log_p_values] = (
        documents(spark, [token])
        .select(run_randomness_tests(F.col("text"), F.lit("hex")))
        .first()
    )
    assert list(map(math.exp, log_p_values)) == pytest.approx(expected, rel=0.01)


def test_fdr_cutoffs_are_computed_per_stratum(spark):
    # Bin 32 holds p-values just below 0.01.
    tokens = (
        [("mostly words", 32)] * 9
        + [("mostly words", 0)]
        + [("mostly keys", 32)]
        + [("mostly keys", 0)] * 9
    )
    assert _compute_fdr_cutoffs(
        spark.createDataFrame(tokens, "stratum string, bin int"), 0.02
    ) == {"mostly words": 32}

"""Finding credentials in whole texts by their shape and by their randomness, in built-in functions only.

Keys of unknown make give themselves away by being random. Every long token goes through a battery of
randomness tests, and those that fail are dismissed as ordinary text. What counts as failing is set by the
Benjamini-Hochberg procedure over all tokens of the corpus, separately for each encoding and band of lengths,
because the tests' power and the share of real keys differ widely between those. That bounds the share of real
random strings among the dismissed ones in each group.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import let
from wakeline.llm.documents import text_or_empty
from wakeline.llm.randomness import infer_encoding, randomness_p_value
from wakeline.workspace import materialize

RANDOM_KIND = "random"
# P-values are counted in bins of equal width on a log scale, with all tiny ones in the last.
BINS_PER_DECADE = 16
LAST_BIN = 20 * BINS_PER_DECADE


class SecretPattern(NamedTuple):
    """A Java regular expression for one kind of secret. Matches in which ``required`` isn't found are dropped."""

    kind: str
    pattern: str
    required: str = ""


DEFAULT_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""",
        required=r"""^[^:=]*+[:=]\x20*+["']?+.{12}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)


def _prefix_sums(values: Column) -> Column:
    """Prefix sums in a logarithmic number of passes, so that a text with very many matches stays cheap."""

    def add_earlier(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums,
            lambda total, no: total + F.coalesce(F.get(sums, no - reach), F.lit(0)),
        )

    def scan(known: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(known)))), known, add_earlier
        )

    return let(values, scan)


def locate_matches(text: Column, pattern: str) -> Column:
    """``start``, exclusive ``end`` and ``value`` of the leftmost non-overlapping matches, in code points."""

    def locate(values: Column) -> Column:
        def located(ends: Column) -> Column:
            def span(value: Column, no: Column) -> Column:
                start = ends[no] - F.length(value)
                return F.struct(
                    start.alias("start"), ends[no].alias("end"), value.alias("value")
                )

            return F.transform(values, span)

        steps = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return let(F.when(F.size(values) > 0, _prefix_sums(steps)), located)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _build_span(match: Column, kind_no: int, kind: str) -> Column:
    fields = {
        "start": match["start"],
        "kind_no": F.lit(kind_no),
        "end": match["end"],
        "kind": F.lit(kind),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_pattern_spans(text: Column, kind_no: int, shape: SecretPattern) -> Column:
    matches = F.filter(
        locate_matches(text, shape.pattern),
        lambda match: match["value"].rlike(shape.required),
    )
    return F.transform(matches, lambda match: _build_span(match, kind_no, shape.kind))


def _score_tokens(text: Column, min_length: int) -> Column:
    """``start``, ``end``, ``stratum`` and p-value ``bin`` of each long token that fits an encoding."""

    def test(match: Column, encoding: Column) -> Column:
        stratum = F.concat_ws(
            "/", encoding, F.floor(2 * F.log2(F.length(match["value"])))
        )
        p_value = randomness_p_value(match["value"], encoding)
        p_bin = F.least(F.floor(-BINS_PER_DECADE * F.log10(p_value)), F.lit(LAST_BIN))
        result = (
            match.dropFields("value")
            .withField("stratum", stratum)
            .withField("bin", p_bin)
        )
        return F.when(encoding.isNotNull(), result)

    def classify(match: Column) -> Column:
        return let(
            infer_encoding(match["value"]), lambda encoding: test(match, encoding)
        )

    return F.array_compact(
        F.transform(locate_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), classify)
    )


def _compute_fdr_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """The Benjamini-Hochberg cut of each stratum that has one. Counting a p-value as its bin's largest is cautious.

    The histogram has at most one row per encoding, band and bin, whatever the size of the corpus.
    """
    histograms = defaultdict(dict)
    for stratum, p_bin, n_tokens in tokens.groupBy("stratum", "bin").count().collect():
        histograms[stratum][p_bin] = n_tokens
    cuts = {}
    for stratum, histogram in histograms.items():
        n_tests, n_failed = sum(histogram.values()), 0
        for p_bin in sorted(histogram, reverse=True):
            n_failed += histogram[p_bin]
            if (
                10 ** (-p_bin / BINS_PER_DECADE)
                <= false_discovery_rate * n_failed / n_tests
            ):
                cuts[stratum] = p_bin
    return cuts


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = DEFAULT_SECRET_PATTERNS,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of each row: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are the whole matches of the ``shapes``, and as kind ``RANDOM`` the tokens of ``min_length`` or more symbols
    that the tests don't dismiss. They are sorted by start, then by kind in that order; kinds may overlap. Null and
    empty texts have none. Every row gets a result, also with a null or repeated id. Texts are read once and not
    shuffled, and no secret is copied, not even to scratch storage.
    """
    text = text_or_empty()
    shaped = F.array(
        *(
            _find_pattern_spans(text, kind_no, shape)
            for kind_no, shape in enumerate(shapes)
        )
    )
    shaped = F.flatten(
        shaped.cast(
            "array<array<struct<start int, kind_no int, end int, kind string>>>"
        )
    )
    found = materialize(
        docs.select(
            "doc_id",
            shaped.alias("shaped"),
            _score_tokens(text, min_length).alias("tokens"),
        )
    )
    cuts = _compute_fdr_cutoffs(found.select(F.inline("tokens")), false_discovery_rate)
    cut_of = F.create_map(*(F.lit(part) for cut in cuts.items() for part in cut)).cast(
        "map<string, int>"
    )
    passed = F.filter(
        "tokens",
        lambda token: F.coalesce(token["bin"] < cut_of[token["stratum"]], F.lit(True)),
    )
    spans = F.sort_array(
        F.concat(
            "shaped",
            F.transform(
                passed, lambda token: _build_span(token, len(shapes), RANDOM_KIND)
            ),
        )
    )
    return found.select(
        "doc_id",
        F.transform(spans, lambda span: span.dropFields("kind_no")).alias("spans"),
    )

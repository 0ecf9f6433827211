"""Testing whether a string looks drawn at random from its alphabet, in built-in functions only."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import array_sum, let

# The alphabets of common encodings, narrowest first, each as its classes of symbols.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: Column) -> Column:
    """The narrowest encoding that has all symbols of the token; null for a plain number or a word in one case."""
    fitting = (
        F.when(F.translate(token, "".join(classes), "") == "", name)
        for name, classes in ENCODINGS.items()
    )
    return F.when(~token.rlike("^([0-9]++|[a-z]++|[A-Z]++)$"), F.coalesce(*fitting))


def _log_normal_tail(deviate: Column) -> Column:
    """The log of the chance that a normal variable exceeds the value, within 0.3% (Börjesson and Sundberg 1979)."""

    def log_tail(z: Column) -> Column:
        beyond = -z * z / 2 - F.log(
            (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)) * math.sqrt(2 * math.pi)
        )
        return F.when(z >= 0, beyond).otherwise(F.log1p(-F.exp(beyond)))

    return let(deviate, log_tail)


def _log_two_sided_p_value(deviate: Column) -> Column:
    return F.least(_log_normal_tail(F.abs(deviate)) + math.log(2), F.lit(0.0))


def _uniformity_test(values: Column, cell_ends: Column) -> Column:
    """The log p-value of a chi-squared test that values fall into cells in proportion to the cells' widths."""

    def deviation(end: Column, no: Column) -> Column:
        start = F.coalesce(F.get(cell_ends, no - 1), F.lit(0))
        observed = let(
            start,
            lambda first: F.size(
                F.filter(values, lambda value: (value >= first) & (value < end))
            ),
        )
        expected = (end - start) / F.element_at(cell_ends, -1) * F.size(values)
        return F.pow(observed - expected, 2) / expected

    # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty 1931).
    statistic = array_sum(F.transform(cell_ends, deviation))
    freedom = F.size(cell_ends) - 1
    variance = 2 / (9 * freedom)
    return _log_normal_tail(
        (F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance)
    )


def _serial_correlation_test(scores: Column) -> Column:
    """The log p-value of the sum of neighbours' products, for independent scores of mean 0 and variance 1."""

    def test(values: Column) -> Column:
        products = F.transform(
            values,
            lambda value, no: value * F.coalesce(F.get(values, no + 1), F.lit(0)),
        )
        return _log_two_sided_p_value(
            array_sum(products) / F.sqrt(F.greatest(F.size(values) - 1, F.lit(1)))
        )

    return let(scores, test)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Log p-values that the token is random: uniform symbols, uniform classes, runs, and serial correlation.

    Short tokens see few symbols twice, so the classes, such as digits and capitals, are tested as well.
    """

    def described(classes: tuple[str, ...]) -> Column:
        ends = [len("".join(classes[: no + 1])) for no in range(len(classes))]
        return F.struct(
            F.lit("".join(classes)).alias("symbols"), F.lit(ends).alias("class_ends")
        )

    def tests(alphabet: Column, values: Column) -> Column:
        size = F.element_at(alphabet["class_ends"], -1)
        middle = (size - 1) / 2
        spread = F.sqrt((size * size - 1) / 12)
        return F.array(
            _uniformity_test(values, F.sequence(F.lit(1), size)),
            _uniformity_test(values, alphabet["class_ends"]),
            # Each run above or below the middle ends where the product of two signs is negative.
            _serial_correlation_test(
                F.transform(values, lambda value: F.signum(value - middle))
            ),
            _serial_correlation_test(
                F.transform(values, lambda value: (value - middle) / spread)
            ),
        )

    def run(alphabet: Column) -> Column:
        values = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet["symbols"], symbol) - 1
        )
        return let(values, lambda known: tests(alphabet, known))

    alphabets = F.map_from_arrays(
        F.lit(list(ENCODINGS)), F.array(*map(described, ENCODINGS.values()))
    )
    return let(alphabets[encoding], run)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """The chance that a random token fails the battery at least as badly, joining its tests by Simes's rule.

    That rule stays valid although the tests are positively correlated.
    """

    def joined(ordered: Column) -> Column:
        return F.array_min(
            F.transform(
                ordered, lambda log_p, no: F.exp(log_p) * F.size(ordered) / (no + 1)
            )
        )

    return F.when(
        encoding.isNotNull(),
        let(F.sort_array(run_randomness_tests(token, encoding)), joined),
    )

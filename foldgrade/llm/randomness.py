"""Statistical tests of whether a string is uniformly random over its encoding, as Spark expressions.

The tests are from Knuth, The Art of Computer Programming, volume 2, section 3.3.2.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldgrade.llm.frames import bind_once

# The alphabet of each encoding. A string is assigned the first encoding that covers all its characters.
# Symbols are in ASCII order, so the characters of ordinary words cluster at one end of an alphabet.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}


def encoding(token: Column) -> Column:
    """Return the name of a string's encoding, or null for a number, a single-case word or mixed alphabets."""
    has_mixed_chars = token.rlike("[A-Za-z]") & (
        token.rlike("[0-9]") | token.rlike("[a-z][A-Z]")
    )
    candidates = [
        F.when(token.rlike(rf"\A[{_escape_char_class(alphabet)}]++\z"), name)
        for name, alphabet in ALPHABETS.items()
    ]
    return F.when(has_mixed_chars, F.coalesce(*candidates))


def p_values(token: Column, encoding_name: Column) -> Column:
    """Return a struct with each test's p-value under the null hypothesis that the string is random.

    ``uniformity`` tests the frequencies of individual symbols. ``quarters`` bins the alphabet into four
    ranges, which has more power on short strings. ``runs`` and ``serial`` test the order of the symbols.
    """
    alphabet = F.map_from_arrays(F.lit([*ALPHABETS]), F.lit([*ALPHABETS.values()]))[
        encoding_name
    ]

    def run_tests(symbols: Column) -> Column:
        alphabet_size = F.length(symbols)
        return bind_once(
            F.transform(F.split(token, ""), lambda char: F.instr(symbols, char) - 1),
            lambda values: F.struct(
                _uniformity_test(values, alphabet_size).alias("uniformity"),
                _quarter_uniformity_test(values, alphabet_size).alias("quarters"),
                _runs_test(values, alphabet_size).alias("runs"),
                _serial_correlation_test(values, alphabet_size).alias("serial"),
            ),
        )

    return bind_once(alphabet, run_tests)


def combine_p_values(test_results: Column) -> Column:
    """Combine the four :func:`p_values` with Fisher's method (chi-squared with eight degrees of freedom)."""
    product = bind_once(
        test_results,
        lambda p: p["uniformity"] * p["quarters"] * p["runs"] * p["serial"],
    )
    half_statistic = -F.log(F.greatest(product, F.lit(1e-300)))
    return bind_once(
        half_statistic, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6)
    )


def _escape_char_class(alphabet: str) -> str:
    return alphabet.replace("-", r"\-")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def _uniformity_test(values: Column, alphabet_size: Column) -> Column:
    """Return the chi-squared p-value of the symbol counts, using the Wilson-Hilferty approximation."""
    length, dof = F.size(values), alphabet_size - 1

    def compute_squared_counts(sorted_values: Column) -> Column:
        nullable_run_ends = F.transform(
            sorted_values,
            lambda value, i: F.when(
                ~value.eqNullSafe(F.get(sorted_values, i + 1)), i + 1
            ),
        )
        return bind_once(
            F.array_compact(nullable_run_ends),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, i: F.pow(
                    end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)), 2
                ),
            ),
        )

    statistic = (
        alphabet_size
        * _array_sum(bind_once(F.sort_array(values), compute_squared_counts))
        / length
        - length
    )
    variance = 2 / (9 * dof)
    return _normal_survival_function(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _quarter_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    return _uniformity_test(
        F.transform(values, lambda value: F.floor(4 * value / alphabet_size)), F.lit(4)
    )


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for the number of runs in the lower or upper half of the alphabet.

    In a random string, each adjacent pair of symbols is a run boundary with probability 1/2.
    """
    n_pairs = F.size(values) - 1
    boundary_flags = F.transform(
        values,
        lambda value, i: (2 * value < alphabet_size)
        != (2 * F.get(values, i + 1) < alphabet_size),
    )
    n_boundaries = F.size(F.filter(boundary_flags, lambda is_boundary: is_boundary))
    return 2 * _normal_survival_function(
        F.abs(2 * n_boundaries - n_pairs) / F.sqrt(n_pairs)
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation, using the mean and variance of uniform symbols."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.transform(
        values, lambda value, i: (value - mean) * (F.get(values, i + 1) - mean)
    )
    return 2 * _normal_survival_function(
        F.abs(_array_sum(products)) / variance / F.sqrt(F.size(values) - 1)
    )


def _normal_survival_function(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``, to within 1e-7."""
    # Constants from Abramowitz and Stegun, formula 26.2.17.
    scale = 0.2316419
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

    def compute_upper_tail(z: Column) -> Column:
        polynomial = bind_once(
            1 / (1 + scale * F.abs(z)),
            lambda t: reduce(
                lambda acc, coef: (acc + coef) * t, coefficients[::-1], 0.0
            ),
        )
        tail_probability = polynomial * F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        return F.abs((z < 0).cast("double") - tail_probability)

    return bind_once(z_score, compute_upper_tail)

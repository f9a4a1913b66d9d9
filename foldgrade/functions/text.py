"""Spark SQL expression builders for text and numbers. Arguments and results are SQL fragments."""

import string
from collections.abc import Iterable

WHITE_SPACE = r"' \t\n\u000B\u000C\r'"

# An ASCII decimal with optional sign, point and exponent. Unlike a cast, it rejects "NaN" and "1f".
NUMBER_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"


def literal(value: str) -> str:
    """Quote and escape any ``value`` as a Spark SQL string literal."""
    # Spark substitutes ${name} variables even inside quotes, so escape the dollar sign in octal.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", r"\044")
    return f"'{escaped}'"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a lossless array literal. A single string keeps planning fast even with thousands of ``values``."""
    serialized = " ".join(repr(float(value)) for value in values)
    return f"CAST(split('{serialized}', ' ') AS ARRAY<DOUBLE>)"


def linear_combination(vector: str, weights: Iterable[float], intercept: float) -> str:
    """Return ``intercept`` plus the dot product of the array ``vector`` and the constant ``weights``."""
    terms = f"zip_with({vector}, {double_array_literal(weights)}, (x, weight) -> x * weight)"
    return f"aggregate({terms}, {float(intercept)!r}D, (total, term) -> total + term)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``. Spark's ``trim`` removes spaces only."""
    return f"btrim({text}, {WHITE_SPACE})"


def tokens(text: str) -> str:
    """Split ``text`` into whitespace-separated tokens."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def last_path_segment(path: str) -> str:
    """Return the part of ``path`` after the last slash."""
    return f"substring_index({path}, '/', -1)"


def ascii_lower(text: str) -> str:
    """Lowercase A to Z in ``text``. Unicode homoglyphs such as the Kelvin sign are left unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def number(text: str) -> str:
    """Parse ``text`` as a double, or return null if it is not a finite decimal."""
    value = f"try_cast({text} AS DOUBLE)"
    return rf"IF({text} RLIKE r'\A{NUMBER_PATTERN}\z' AND {is_finite(value)}, {value}, NULL)"


def once(expr: str, alias: str) -> str:
    """Build a select expression that evaluates the expensive ``expr`` once per row, as column ``alias``.

    Spark inlines a regular column's expression into every filter that references the column,
    but never does so for the output of a generator.
    """
    return f"explode(array({expr})) AS {alias}"

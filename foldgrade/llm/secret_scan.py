"""Detect secrets with known patterns and randomness tests, using only built-in Spark functions.

Every long run of encoding characters is scored with the tests in :mod:`foldgrade.llm.randomness`. Random
keys have uniformly distributed p-values, while those of names and paths concentrate near 0, though less so
for shorter strings. The minimum p-value for a secret is therefore calibrated per encoding and length class,
over all distinct strings in the corpus, to keep the estimated false discovery rate within a limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldgrade.llm import randomness
from foldgrade.llm.frames import bind_once
from foldgrade.session import materialize_table

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind to its regex and an optional match validator. Listed in tie-breaking order.
PATTERNS: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}+", None),
    "hex": ("[0-9a-f]{32,}+", None),
}

# Candidate p-value thresholds for a class. A threshold of t misses a fraction t of real keys.
THRESHOLDS = (0.0001, 0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3)

# Nearly all strings above this p-value are assumed to be truly random (Storey 2002).
_RANDOM_P_VALUE_CUTOFF = 0.5


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, dropping other columns to avoid copying secrets.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive). Each kind in
    :data:`PATTERNS` contributes its leftmost non-overlapping matches. Kind ``random`` covers strings of
    at least ``min_length`` characters that pass the randomness tests, unless a pattern match ends at the
    same offset. Spans are sorted by start, then kind. Null and empty texts have no spans. Duplicate rows
    are preserved, but each distinct string counts once towards the thresholds. Texts of any length are
    read once and never shuffled. Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    pattern_spans = [_find_pattern_spans(text, kind) for kind in PATTERNS]
    scanned_df = materialize_table(
        docs.select(
            "doc_id",
            F.concat(*pattern_spans).alias("known"),
            _extract_candidates(text, min_length).alias("tested"),
        )
    )
    # Safe to collect: one row per encoding and length class, a few hundred at most.
    threshold_rows = compute_class_thresholds(
        scanned_df.select(F.inline("tested")), false_discovery_rate
    ).collect()
    threshold_by_class = F.create_map(
        *(F.lit(value) for row in threshold_rows for value in row)
    ).cast("MAP<STRING, DOUBLE>")
    random_candidates = F.filter(
        "tested",
        lambda candidate: candidate["p"]
        >= F.try_element_at(threshold_by_class, candidate["class"]),
    )
    spans = F.concat(
        "known",
        F.transform(
            random_candidates, lambda candidate: _make_span("random", candidate)
        ),
    )
    return scanned_df.select(
        "doc_id", _deduplicate_and_sort_spans(spans).alias("spans")
    )


def compute_class_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest ``threshold`` for each ``class`` that satisfies ``false_discovery_rate``.

    ``candidates_df`` has each string's ``class``, ``digest`` and ``p``. The number of truly random strings
    is estimated from those with high p-values, plus one standard error. Any excess over the expected count
    above a threshold is treated as false discoveries. Classes with no qualifying threshold are omitted.
    """
    thresholds_met = F.filter(
        F.lit([*THRESHOLDS, _RANDOM_P_VALUE_CUTOFF]),
        lambda threshold: threshold <= F.col("p"),
    )
    distinct_df = (
        candidates_df.filter(F.col("p") >= THRESHOLDS[0])
        .select("class", "digest", "p")
        .distinct()
    )
    counts_df = (
        distinct_df.select("class", F.explode(thresholds_met).alias("threshold"))
        .groupBy("class", "threshold")
        .count()
    )
    cutoff_count = F.when(
        F.col("threshold") == _RANDOM_P_VALUE_CUTOFF, F.col("count")
    ).otherwise(0)
    class_stats_df = counts_df.withColumn(
        "surely", F.max(cutoff_count).over(Window.partitionBy("class"))
    )
    estimated_random_count = (F.col("surely") + F.sqrt("surely") + 1) / (
        1 - _RANDOM_P_VALUE_CUTOFF
    )
    estimated_fdr = 1 - estimated_random_count * (1 - F.col("threshold")) / F.col(
        "count"
    )
    eligible_df = class_stats_df.filter(
        (estimated_fdr <= false_discovery_rate)
        & (F.col("threshold") < _RANDOM_P_VALUE_CUTOFF)
    )
    return eligible_df.groupBy("class").agg(F.min("threshold").alias("threshold"))


def matches(text: Column, pattern: str) -> Column:
    """Return ``match``, ``start`` and ``end`` for each leftmost non-overlapping match of ``pattern``."""

    def add_offsets(matched_strings: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matched_strings))
        ends = _prefix_sums(
            F.zip_with(
                gaps,
                matched_strings,
                lambda gap, match: F.length(gap) + F.length(match),
            )
        )
        match_structs = F.zip_with(
            matched_strings,
            ends,
            lambda match, end: F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matched_strings) > 0, match_structs).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would take quadratic time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, add_shifted
        ),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, validator = PATTERNS[kind]
    all_matches = matches(text, pattern)
    valid_matches = (
        F.filter(all_matches, lambda match: validator(match["match"]))
        if validator
        else all_matches
    )
    return F.transform(valid_matches, lambda match: _make_span(kind, match))


def _extract_candidates(text: Column, min_length: int) -> Column:
    """Return the offsets, class, digest and p-value of each long string with a recognised encoding.

    The class combines the encoding with a log-scale length bucket (two buckets per doubling).
    """
    tokens = matches(
        text, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{max(min_length, 2):d},}}+"
    )
    tokens_with_encoding = F.transform(
        tokens,
        lambda token: token.withField("encoding", randomness.encoding(token["match"])),
    )
    return F.transform(
        F.filter(tokens_with_encoding, lambda token: token["encoding"].isNotNull()),
        lambda token: F.struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            F.concat_ws(
                ":", token["encoding"], F.floor(2 * F.log2(F.length(token["match"])))
            ).alias("class"),
            F.xxhash64(token["match"]).alias("digest"),
            randomness.combine_p_values(
                randomness.p_values(token["match"], token["encoding"])
            ).alias("p"),
        ),
    )


def _make_span(kind: str, match: Column) -> Column:
    """Build a span struct whose field order makes spans sort by end offset, then by kind."""
    kind_index = F.lit([*PATTERNS, "random"].index(kind))
    return F.struct(
        match["end"].alias("end"),
        kind_index.alias("order"),
        match["start"].alias("start"),
    )


def _deduplicate_and_sort_spans(spans: Column) -> Column:
    """Drop ``random`` spans that end where a pattern match does, then sort the rest and add their kind names."""

    def drop_duplicates(spans_by_end: Column) -> Column:
        return F.filter(
            spans_by_end,
            lambda span, i: (span["order"] < len(PATTERNS))
            | ~span["end"].eqNullSafe(F.get(spans_by_end, i - 1)["end"]),
        )

    sort_fields = ("start", "order", "end")
    kinds = F.lit([*PATTERNS, "random"])
    spans_keyed_by_start = F.transform(
        bind_once(F.sort_array(spans), drop_duplicates),
        lambda span: F.struct(*(span[name].alias(name) for name in sort_fields)),
    )
    return F.transform(
        F.sort_array(spans_keyed_by_start),
        lambda span: F.struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )

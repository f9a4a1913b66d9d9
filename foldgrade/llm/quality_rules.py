"""Quality filtering: fixed thresholds on document statistics, then boosted trees over the same statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldgrade.functions.arrow import list_column_to_matrix
from foldgrade.llm.arrays import (
    WordBatch,
    is_any_of,
    is_digit,
    lists,
    segment_sums,
    strings_to_bytes,
)
from foldgrade.llm.boosted_trees import BoostingParams, TreeEnsemble
from foldgrade.llm.frames import (
    sample_labelled_documents,
    make_text_udf,
    with_struct_fields,
)

MAX_EXAMPLES = 20_000

SYMBOLS = b"#*$%&|<>"

# Model features and their effect on the score: -1 is non-increasing, 1 is non-decreasing, 0 is unconstrained.
MONOTONE_CONSTRAINTS = {
    "n_words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "stops_per_word": 0,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble | None:
    """Fit boosted trees on at most ``max_examples`` documents with a ``label`` (1 is good) in ``labels``.

    Features are computed on the executors, so no text is collected to the driver. Returns None unless the
    sample contains both classes.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _matrix(compute_text_statistics(texts))
        return lists(
            np.arange(len(texts) + 1) * len(MONOTONE_CONSTRAINTS), matrix.ravel()
        )

    features_col = make_text_udf(extract_features, "ARRAY<DOUBLE>")("text").alias(
        "features"
    )
    training_df = sample_labelled_documents(docs, labels, max_examples).select(
        "draw", "label", features_col
    )
    table = training_df.toArrow().sort_by("draw")
    if len(table["label"].unique()) < 2:
        return None
    return TreeEnsemble.fit(
        list_column_to_matrix(table["features"]),
        table["label"].to_numpy(),
        [*MONOTONE_CONSTRAINTS.values()],
        boosting_params,
    )


def apply_rules(
    docs: DataFrame,
    model: TreeEnsemble | None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add full-text counts and the ``base_failed``, ``score`` and ``kept`` columns, without a shuffle.

    The counts are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words in any trigram that occurs more than once). A text fails the base rules if it has too few words
    or too many repeated words. All thresholds, including ``min_score``, are inclusive. Null text is
    treated as empty and fails. If ``model`` is None, every score is 1. Empty input returns no rows.
    A very long text needs tens of times its size in worker memory.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        n_words = stats["n_words"]
        base_failed = (n_words < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * n_words
        )
        score = model.probability(_matrix(stats)) if model else np.ones(len(texts))
        columns = [
            *(stats[name] for name in _COUNT_COLUMNS),
            base_failed,
            ~base_failed & (score >= min_score),
            score,
        ]
        return pa.StructArray.from_arrays(
            columns, [*_COUNT_COLUMNS, "base_failed", "kept", "score"]
        )

    counts_schema = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    quality_udf = make_text_udf(
        evaluate_batch,
        f"{counts_schema}, base_failed BOOLEAN, kept BOOLEAN, score DOUBLE",
    )
    return with_struct_fields(docs, quality_udf("text"))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts and model features for a batch of texts."""
    data, byte_offsets = strings_to_bytes(texts)
    words = WordBatch.of(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    n_words = np.diff(words.offsets)
    n_symbols = count_per_text(is_any_of(data, SYMBOLS))
    word_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
    )
    n_lines, n_dup_lines = _count_lines(texts)
    doc_word_ids = _factorize_pairs(words.rows, words.ids)
    n_repeat_words = segment_sums(
        _in_repeated_window(doc_word_ids, words), words.offsets
    )
    word_denom, char_denom, line_denom = np.maximum([n_words, word_chars, n_lines], 1)
    return {
        **dict(
            zip(
                _COUNT_COLUMNS,
                (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
            )
        ),
        "word_length": word_chars / word_denom,
        "words_per_line": n_words / line_denom,
        "symbols_per_word": n_symbols / word_denom,
        "duplicate_line_share": n_dup_lines / line_denom,
        "repeated_word_share": n_repeat_words / word_denom,
        "distinct_word_share": segment_sums(
            _is_first_occurrence(doc_word_ids), words.offsets
        )
        / word_denom,
        "capital_share": count_per_text((data >= ord("A")) & (data <= ord("Z")))
        / char_denom,
        "exclamations_per_word": count_per_text(data == ord("!")) / word_denom,
        "digit_share": count_per_text(is_digit(data)) / char_denom,
        "stops_per_word": count_per_text(is_any_of(data, b".,")) / word_denom,
    }


def _matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([stats[name] for name in MONOTONE_CONSTRAINTS])


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = WordBatch.of(texts, lambda data: data != ord("\n"))
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )[lines.ids]
    is_duplicate = is_non_blank & ~_is_first_occurrence(
        _factorize_pairs(lines.rows, lines.ids)
    )
    return segment_sums(is_non_blank, lines.offsets), segment_sums(
        is_duplicate, lines.offsets
    )


def _in_repeated_window(doc_word_ids: np.ndarray, words: WordBatch) -> np.ndarray:
    """Return a mask of the words in a repeated trigram.

    A trigram that spans two texts never repeats, because texts share no ``doc_word_ids``.
    """
    trigram_ids = _factorize_pairs(
        _factorize_pairs(doc_word_ids[:-2], doc_word_ids[1:-1]), doc_word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(words.ids), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0

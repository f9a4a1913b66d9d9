"""Test the quality rules and the compression classifier."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
import zstandard

from foldgrade.llm import queries
from foldgrade.llm.boosted_trees import BoostingParams, TreeEnsemble
from foldgrade.llm.compression_classifier import (
    CompressionClassifier,
    classify,
    drop_rejected,
)
from foldgrade.llm.frames import sample_labelled_documents
from foldgrade.llm.quality_rules import apply_rules
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, junk, prose, read_texts, write_tables
from tests.support import assert_rows_equal, data_dir, collect_rows, read_table_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_rules(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def read_held_out_labels(folder):
    return {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(folder, "labels")
        if is_held_out(row["doc_id"])
    }


def test_rules_query(spark, corpus):
    rows = collect_rows(queries.quality_rules(spark, corpus))
    assert_rows_equal(
        [row[:7] for row in rows],
        [(doc_id, *base_rules(text)) for doc_id, text in read_texts(corpus)],
    )
    assert all(
        kept == (not failed and score >= 0.5) for *_, failed, kept, score in rows
    )


def test_base_rules_at_thresholds_and_document_boundaries(spark):
    unique_words = [f"w{i}" for i in range(80)]
    texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:26]),
        "a b",
        "c a b c",
        "a a a a",
        "x\nx\n \n \nx\r\n<x>",
    ]
    result_df = apply_rules(
        documents(spark, enumerate(texts), "n_words", "kept", "result").coalesce(1),
        None,
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "result",
    ]
    assert collect_rows(result_df.select(columns)) == [
        (*row, not row[-1], "result") for row in map(base_rules, texts)
    ]
    assert [base_rules(text)[-1] for text in texts[:4]] == [True, False, False, True]


def test_tree_ensemble_is_accurate_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = read_held_out_labels(folder)
    rows = queries.quality_rules(spark, folder).filter("NOT base_failed").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        >= 0.97
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0.5
    ).astype(int)
    model = TreeEnsemble.fit(features, labels, [1, -1, 0], BoostingParams(trees=20))

    def score_deltas(feature):
        sweep = [
            np.where(np.arange(3) == feature, value, features[:100])
            for value in np.linspace(-1, 2, 90)
        ]
        return np.diff([model.probability(rows) for rows in sweep], axis=0)

    assert score_deltas(0).min() >= -1e-12 and score_deltas(0).max() > 0.01
    assert score_deltas(1).max() <= 1e-12 and score_deltas(1).min() < -0.01
    assert score_deltas(2).min() < -0.01 and score_deltas(2).max() > 0.01


def test_vectorised_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).integers(0, 9, (200, 3)).astype(float)
    labels = (features[:, 0] > features[:, 1]).astype(int)
    model = TreeEnsemble.fit(features, labels, [1, -1, 0], BoostingParams(trees=5))

    def get_leaf_value(row: np.ndarray, node: int) -> float:
        if model.left[node] == node:
            return model.value[node]
        return get_leaf_value(
            row, model.left[node] + (row[model.feature[node]] > model.threshold[node])
        )

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(row, root) for root in model.roots)
            for row in features
        ]
    )
    assert np.allclose(model.probability(features), 1 / (1 + np.exp(-margins)))


def test_min_score_threshold_is_inclusive(spark):
    constant_model = TreeEnsemble.fit(
        np.zeros((2, 1)), np.array([0, 1]), [0], BoostingParams(trees=1)
    )
    result_df = apply_rules(
        documents(spark, [(1, prose(Random(0), 80))]), constant_model
    )
    assert_rows_equal(result_df.select("score", "kept"), [(0.5, True)])


def test_classifier_query(spark, corpus):
    rows = collect_rows(queries.quality_scores(spark, corpus))
    expected = [
        (doc_id, None if doc_id is None else is_held_out(doc_id))
        for doc_id, _ in read_texts(corpus)
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = read_held_out_labels(folder)
    rows = queries.quality_scores(spark, folder).collect()
    y_true, score, predicted = np.array(
        [(labels[row.doc_id], *row[2:]) for row in rows if row.doc_id in labels]
    ).T
    assert (
        predicted[y_true == 1].mean() >= 0.99 and predicted[y_true == 0].mean() <= 0.1
    )
    assert (
        np.mean((score - y_true) ** 2) < 0.02
        and abs(score.mean() - y_true.mean()) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rng = Random(1)
    docs = [(doc_id, (prose if doc_id % 3 else junk)(rng, 80)) for doc_id in range(90)]
    scores = []
    for held_out_label in (0, 1):
        labels = [
            (doc_id, held_out_label if is_held_out(doc_id) else min(doc_id % 3, 1))
            for doc_id in range(90)
        ]
        scores.append(
            collect_rows(
                queries.quality_scores(
                    spark, write_tables(tmp_path_factory.mktemp("labels"), docs, labels)
                )
            )
        )
    assert_rows_equal(*scores)
    assert all(predicted == min(doc_id % 3, 1) for doc_id, _, _, predicted in scores[0])


def test_sample_includes_texts_within_byte_budget_and_scores_match_formula(spark):
    rng = Random(2)
    rows = [(doc_id, (prose if doc_id % 2 else junk)(rng, 400)) for doc_id in range(6)]
    docs_df = documents(spark, [*rows, (7, prose(rng, 9_000))])
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(8)], "doc_id BIGINT, label INT"
    )
    byte_budget = sum(len(text.encode()) for _, text in rows)
    model = CompressionClassifier.fit(docs_df, labels_df, max_sample_bytes=byte_budget)
    assert model.good and model == CompressionClassifier.fit(
        documents(spark, rows), labels_df
    )

    def compressed_size(text: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return len(compressor.compress(text))

    for text, score in collect_rows(
        classify(docs_df, model).selectExpr("binary(text)", "score")
    ):
        bad_ratio = compressed_size(text, model.bad) / len(text)
        good_ratio = compressed_size(text, model.good) / len(text)
        margin = np.dot(
            model.weights,
            [
                1,
                np.arcsinh((bad_ratio - good_ratio) / 0.02),
                min(max(bad_ratio, good_ratio), 1),
            ],
        )
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_without_labels_only_empty_texts_are_rejected(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, "text"), (3, "text")], "score", "label"
    )
    classifier = CompressionClassifier.fit(
        docs_df, create_small_df(spark, [], "doc_id BIGINT, label INT")
    )
    scored_df = classify(docs_df, classifier, min_score=0.5).select(
        "doc_id", "score", "predicted"
    )
    assert_rows_equal(scored_df, [(1, 0.0, 0), (2, 0.0, 0), (3, 0.5, 1), (3, 0.5, 1)])
    assert_rows_equal(
        drop_rejected(docs_df, classifier), [(3, "text", "score", "label")] * 2
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(
    spark, partitions
):
    docs_df = documents(
        spark, [(i % 10, f"text {i:02}") for i in range(30)]
    ).repartition(partitions)
    labels_df = create_small_df(
        spark,
        [(0, 0), (0, 1), (1, None), (2, 7), (3, 1), (3, 1), (4, 0)],
        "doc_id BIGINT, label INT",
    )
    assert_rows_equal(
        sample_labelled_documents(docs_df, labels_df, 5).select("text", "label"),
        [("text 03", 1), ("text 04", 0)],
    )
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1

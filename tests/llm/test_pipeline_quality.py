"""Test the pipeline's quality stage, which trains on all labelled documents. Texts built here are synthetic."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from foldgrade.llm import compression_classifier, inputs
from foldgrade.llm.compression_classifier import (
    MAX_EXAMPLES,
    CompressionClassifier,
    classify,
)
from foldgrade.session import create_small_df
from tests.llm.corpus import documents, junk, prose, write_tables
from tests.support import data_dir, collect_rows


def make_parity_labels(spark, count):
    return create_small_df(
        spark, [(n, n % 2) for n in range(count)], "doc_id BIGINT, label INT"
    )


def test_quality_stage_trains_on_documents_beyond_sample_limit(
    spark, tmp_path, monkeypatch
):
    rng, count = Random(0), MAX_EXAMPLES * 3 // 2
    texts = {n: (prose if n % 2 else junk)(rng, 8) for n in range(count)}
    folder = write_tables(tmp_path, [], [(n, n % 2) for n in texts])
    labels_df = inputs.read_training_labels(spark, folder)
    assert labels_df.count() > MAX_EXAMPLES
    last_id = labels_df.selectExpr("max_by(doc_id, xxhash64(doc_id))").first()[0]
    monkeypatch.setattr(
        corpus_pipeline, "drop_rejected", lambda _, classifier: classifier
    )
    baseline_model, perturbed_model = (
        corpus_pipeline.filter_quality(
            spark, documents(spark, texts_by_id.items()), folder
        )
        for texts_by_id in (
            texts,
            texts | {last_id: (junk if last_id % 2 else prose)(rng, 80)},
        )
    )
    assert perturbed_model.weights != pytest.approx(baseline_model.weights)


def test_every_text_contributes_to_its_dictionary_with_multilevel_sharding(spark):
    # Each text repeats a unique phrase, so no other text can supply that phrase.
    phrases = [Random(n).randbytes(8).hex() for n in range(64)]
    docs_df = documents(
        spark, [(n, phrase * 4_096) for n, phrase in enumerate(phrases)]
    )
    model = CompressionClassifier.fit_all(
        docs_df, make_parity_labels(spark, 64), 256 << 10, 64 << 10
    )
    membership = [
        (phrase.encode() in model.bad, phrase.encode() in model.good)
        for phrase in phrases
    ]
    assert membership == [(True, False), (False, True)] * 32


def test_fit_is_unaffected_by_duplicates_ambiguous_labels_and_partitioning(spark):
    rng = Random(1)
    labels_df = make_parity_labels(spark, 203)
    rows = [(n, (prose if n % 2 else junk)(rng, 80)) for n in range(200)]
    dirty_rows = [
        *rows[::-1],
        *rows[:50],
        (200, None),
        (201, ""),
        (202, "both"),
        (300, "none"),
        (None, "text"),
    ]
    dirty_labels_df = labels_df.union(
        create_small_df(
            spark, [(1, 1), (202, 1), (None, 1)], "doc_id BIGINT, label INT"
        )
    )
    expected = CompressionClassifier.fit_all(
        documents(spark, rows), labels_df, 8 << 10, 2 << 10
    )
    actual = CompressionClassifier.fit_all(
        documents(spark, dirty_rows).coalesce(1), dirty_labels_df, 8 << 10, 2 << 10
    )
    assert expected.good and (actual.bad, actual.good) == (expected.bad, expected.good)
    assert actual.weights == pytest.approx(expected.weights)


@pytest.mark.parametrize("count", [3, 4])
def test_fit_requires_two_examples_per_label(spark, count):
    docs_df = documents(
        spark, [(n, (prose if n % 2 else junk)(Random(n), 80)) for n in range(count)]
    )
    model = CompressionClassifier.fit_all(docs_df, make_parity_labels(spark, 10))
    assert (model == CompressionClassifier(b"", b"")) == (count < 4)


def test_distributed_calibration_matches_in_memory_calibration(spark):
    rng = np.random.default_rng(0)
    class_features = [
        rng.normal([1, label, 0.5], [0, 0.6, 0.1], (50 + 100 * label, 3))
        for label in (0, 1)
    ]
    rows = [
        (label, row)
        for label, features in enumerate(class_features)
        for row in features.tolist()
    ]
    df = create_small_df(spark, rows, "label INT, inputs ARRAY<DOUBLE>")
    expected = compression_classifier._fit_platt_scaling(*class_features)
    assert compression_classifier._fit_platt_scaling_distributed(df) == pytest.approx(
        expected
    )


def test_sharded_fit_is_accurate_and_calibrated_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    docs_df, labels_df = (
        inputs.read(spark, folder, name) for name in ("documents", "labels")
    )
    model = CompressionClassifier.fit_all(
        docs_df, inputs.read_training_labels(spark, folder), shard_bytes=4 << 20
    )
    scored_df = classify(
        docs_df.join(labels_df, "doc_id").filter(inputs.is_held_out()), model
    )
    y_true, score, predicted = np.array(
        collect_rows(scored_df.select("quality", "score", "predicted"))
    ).T
    assert (
        predicted[y_true == 1].mean() >= 0.99 and predicted[y_true == 0].mean() <= 0.1
    )
    assert (
        np.mean((score - y_true) ** 2) < 0.02
        and abs(score.mean() - y_true.mean()) < 0.02
    )

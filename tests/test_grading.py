"""Tests for grading with the saved classifier and maintaining the predictions table."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from foldgrade.errors import NoTrainingDataError
from foldgrade.jobs import end_to_end, train
from foldgrade.operators import metrics
from foldgrade.operators.featurizers import GridFeaturizer
from foldgrade.plans import grading as plans
from foldgrade.plans import loading
from foldgrade.session import create_small_df
from foldgrade.sources.inputs import LoadSources
from foldgrade.sources.tables import Table
from tests import brute_force
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    data_dir,
    collect_rows,
    read_table_rows,
)


def reference_grades(folder: str, *splits: str) -> list[tuple[dict, int, float]]:
    return [
        (row, *brute_force.grade(folder, row["features"]))
        for row in brute_force.read_labelled_images(folder, *splits)
    ]


def test_predicts_all_labelled_images(spark, data):
    rows = reference_grades(data)
    assert_rows_equal(
        plans.predict(spark, data),
        [(r["path"], r["split"], r["label"], k, p) for r, k, p in rows],
    )
    assert_rows_equal(
        plans.prediction_rows(spark, data),
        [(r["id"], r["label"], k) for r, k, _ in rows],
    )


def test_score_test_images(spark, data):
    assert_rows_equal(
        plans.score_test_images(spark, data),
        [(r["id"], r["label"], k) for r, k, _ in reference_grades(data, "test")],
    )


def test_holdout_accuracy(spark, data):
    rows = reference_grades(data, "test")
    correct_count = sum(row["label"] == prediction for row, prediction, _ in rows)
    majority_count = max(Counter(row["label"] for row, _, _ in rows).values())
    assert_rows_equal(
        plans.holdout_accuracy(spark, data),
        [
            (
                len(rows),
                correct_count,
                correct_count / len(rows),
                majority_count / len(rows),
            )
        ],
    )


def test_classifier_calibration(spark, data):
    bins = defaultdict(list)
    for row, prediction, confidence in reference_grades(data):
        bins[row["split"], min(int(confidence * 10), 9)].append(
            (confidence, prediction == row["label"])
        )
    expected = [
        (*key, len(samples), *np.mean(samples, axis=0)) for key, samples in bins.items()
    ]
    assert_rows_equal(plans.classifier_calibration(spark, data), expected)


def test_grade_stored_candidates(spark, data):
    expected = [
        (
            row["candidate_id"],
            *brute_force.grade(
                data,
                brute_force.network_features(
                    data, brute_force.matrix_to_pixels(row["matrix"])
                ),
            ),
        )
        for row in brute_force.sound_rows(data)
    ]
    assert_rows_equal(plans.grade_stored_candidates(spark, data), expected)


def test_shortlist_new_candidates(spark, data):
    contact_maps = dict(collect_rows(loading.pack_contact_maps(spark, data)))
    scores_by_target = defaultdict(list)
    for key in {
        row.object_key for row in loading.candidate_keys(spark, data).collect()
    } & contact_maps.keys():
        features = brute_force.network_features(
            data,
            brute_force.matrix_to_pixels(brute_force.decode_matrix(contact_maps[key])),
        )
        scores_by_target[key.split("/")[3]].append(
            (
                key,
                brute_force.predict_probabilities(data, features)
                @ [87.5, 62.5, 37.5, 12.5],
            )
        )
    expected = [
        (target, rank, *entry)
        for target, entries in scores_by_target.items()
        for rank, entry in enumerate(
            sorted(entries, key=lambda e: (-round(e[1], 6), e[0]))[:5], 1
        )
    ]
    assert_rows_equal(plans.shortlist_new_candidates(spark, data), expected)


def test_upsert_predictions(spark, data):
    existing = defaultdict(list)
    for row in read_table_rows(data, "stored_predictions"):
        existing[row["candidate_id"]] += (
            [] if row["prediction"] is None else [row["prediction"]]
        )
    sorted_grades = sorted(
        reference_grades(data, "test"),
        key=lambda entry: (entry[0]["modified_at"], entry[0]["path"]),
    )
    updates = {row["id"]: prediction for row, prediction, _ in sorted_grades}
    expected = []
    for candidate_id in existing.keys() | updates.keys():
        previous = max(existing.get(candidate_id, []), default=None)
        action = (
            "kept"
            if candidate_id not in updates
            else "updated" if candidate_id in existing else "inserted"
        )
        expected.append(
            (candidate_id, updates.get(candidate_id, previous), previous, action)
        )
    assert_rows_equal(plans.upsert_predictions(spark, data), expected)


def test_metrics_for_known_confusion_matrix(spark):
    pairs = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 1),
        (3, 3),
        (3, 3),
        (3, 2),
        (4, 3),
        (4, 3),
    ]
    confusion_df = metrics.compute_confusion_matrix(
        create_small_df(spark, pairs, "label INT, prediction INT")
    )
    assert_rows_equal(
        metrics.by_label(confusion_df),
        [
            (1, 3, 2 / 3, 2 / 3, 2 / 3, 1 / 7, 2 / 3),
            (2, 2, 1 / 3, 0.5, 0.5, 0.25, 0.4),
            (3, 3, 0.5, 2 / 3, 2 / 3, 2 / 7, 4 / 7),
            (4, 2, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        metrics.compute_weighted_metrics(confusion_df),
        [(10, 0.5, 0.416667, 0.5, 0.5, 0.178571, 0.451429)],
        1e-6,
    )


def test_pipeline_beats_majority_class_baseline(spark):
    _, labels, predictions = zip(
        *collect_rows(plans.grade_candidates_end_to_end(spark, data_dir("sf0.1")))
    )
    assert len(labels) >= 100
    assert (
        np.equal(labels, predictions).mean()
        >= max(Counter(labels).values()) / len(labels) + 0.1
    )


def test_pipeline_resumes_from_first_incomplete_job(
    spark, odd_data, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    args = spark, LoadSources.of_tables(odd_data), GridFeaturizer(2), str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_classifier", raise_interrupted)
        end_to_end.run_all(*args)
    monkeypatch.setattr(end_to_end, "load_from_extractor", raise_interrupted)
    monkeypatch.setattr(end_to_end, "export_images", raise_interrupted)
    assert_rows_equal(end_to_end.run_all(*args), [("T0950TS001_1", 1, 1)])


def test_pipeline_raises_on_test_data_without_training_data(spark, tmp_path):
    key = "raw/native/casp13/T0950"
    input_dir = append_rows(
        tmp_path,
        candidate_manifest=[],
        score_reports=[],
        native_manifest=[(key,)],
        extractor_runs=[(1, key, "0", 0, at(0))],
        network_filters=[(0, 0.0, [1.0] * 9)],
    )
    with pytest.raises(NoTrainingDataError):
        plans.grade_candidates_end_to_end(spark, input_dir)

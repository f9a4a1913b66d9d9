"""Tests for attributing a prediction's margin over the runner-up label to individual residues."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from foldgrade.functions import pixels
from foldgrade.operators.classifier import QualityModel
from foldgrade.operators.explanations import explain
from foldgrade.operators.featurizers import FilterBankFeaturizer, GridFeaturizer
from foldgrade.plans.grading import explain_predictions
from foldgrade.session import create_small_df
from tests import brute_force
from tests.png_files import write_png
from tests.support import (
    assert_rows_equal,
    capture_physical_plans,
    collect_rows,
    get_shuffled_columns,
    read_table_rows,
)

BRIGHTNESS_FILTER = {"kernels": [[0.0] * 4 + [1.0] + [0.0] * 4], "biases": [0.0]}


def test_contributions_sum_to_margin_gap(spark, data):
    weights_by_label = {
        row["label"]: row for row in read_table_rows(data, "saved_classifier")
    }
    expected = []
    for image in brute_force.readable(data):
        margins = {
            k: row["intercept"] + image["features"] @ row["coefficients"]
            for k, row in weights_by_label.items()
        }
        predicted, runner_up = sorted(sorted(margins), key=margins.get, reverse=True)[
            :2
        ]
        coefficient_diff = np.subtract(
            weights_by_label[predicted]["coefficients"],
            weights_by_label[runner_up]["coefficients"],
        )
        contributions = coefficient_diff @ brute_force.features_by_row(
            data, image["pixels"]
        )
        expected.append(
            (
                image["path"],
                predicted,
                runner_up,
                margins[predicted] - margins[runner_up],
                contributions,
            )
        )
    actual = collect_rows(explain_predictions(spark, data))
    assert_rows_equal(actual, expected, tolerance=1e-8)
    for _, predicted, runner_up, gap, contributions in actual:
        assert sum(contributions) + weights_by_label[predicted][
            "intercept"
        ] - weights_by_label[runner_up]["intercept"] == pytest.approx(gap)


def test_ties_resolve_to_lower_label_and_negligible_contributions_are_zeroed(spark):
    model = QualityModel(
        labels=[1, 2, 3], intercepts=[0.0] * 3, coefficients=[[0.0], [1.0], [1 + 1e-9]]
    )
    classifier = PipelineModel([FilterBankFeaturizer(**BRIGHTNESS_FILTER), model])
    black, white = (write_png(np.full((2, 1), level, np.uint8)) for level in (0, 255))
    files_df = create_small_df(
        spark, [("a", black), ("b", white), ("c", None)], "path STRING, content BINARY"
    )
    expected = [
        ("a", 1, 2, 0.0, [0, 0]),
        ("b", 3, 2, 1e-9, [0, 0]),
        ("c", None, None, None, None),
    ]
    assert_rows_equal(explain(classifier, files_df), expected, tolerance=1e-12)


@pytest.mark.parametrize("shape", [(1, 1), (150, 90), (3, 5_000)])
def test_row_responses_sum_to_filter_responses(shape):
    rng = np.random.default_rng(0)
    args = (
        rng.integers(0, 256, shape, np.uint8),
        rng.normal(size=(4, 9)),
        rng.normal(size=4),
    )
    row_responses = pixels.row_responses(*args)
    assert row_responses.shape == (4, shape[0]) and np.allclose(
        row_responses.sum(axis=1), pixels.filter_responses(*args)
    )


def test_explain_rejects_unsupported_classifiers(spark):
    model = QualityModel(labels=[1], intercepts=[0.0], coefficients=[[0.0]])
    for featurizer, error_pattern in (GridFeaturizer(), "filter bank"), (
        FilterBankFeaturizer(),
        "one label",
    ):
        with pytest.raises(ValueError, match=error_pattern):
            explain(
                PipelineModel([featurizer, model]),
                create_small_df(spark, [], "content BINARY"),
            )


def test_explain_does_not_shuffle(spark, odd_data):
    assert not get_shuffled_columns(
        capture_physical_plans(
            spark, lambda: explain_predictions(spark, odd_data).collect()
        )
    )

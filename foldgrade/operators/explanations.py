"""Per-residue attribution of predicted grades.

Filter bank features are sums over an image's rows, and the classifier is linear in them. The margin gap
between two labels therefore decomposes exactly into per-row contributions, and each row is one residue.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from foldgrade.operators.featurizers import FilterBankFeaturizer
from foldgrade.operators.images import inspect_images

# Contributions up to this magnitude are floating-point noise and are set to 0.
RESOLUTION = 1e-8

_EXPLANATION_SCHEMA = (
    "prediction INT, runner_up INT, margin_gap DOUBLE, contributions ARRAY<DOUBLE>"
)


def explain(classifier: PipelineModel, files: DataFrame) -> DataFrame:
    """Replace the PNG in ``content`` with its predicted grade and attributions, or nulls if it is unreadable.

    ``prediction`` and ``runner_up`` are the labels with the two largest margins (lower label first on ties), and
    ``margin_gap`` is their difference. ``contributions`` holds each pixel row's part of the gap, top to bottom, and
    is positive where the residue supports the prediction. The rest of the gap is the difference of the intercepts.
    """
    featurizer, model = classifier.stages
    if not isinstance(featurizer, FilterBankFeaturizer):
        raise ValueError(
            "only the features of a filter bank can be traced back to residues"
        )
    labels, intercepts, coefficients = map(np.array, zip(*model.by_label()))
    if len(labels) < 2:
        raise ValueError("a classifier with one label has no choice to explain")
    row_kernel = featurizer.row_kernel()

    def kernel(image: np.ndarray) -> tuple:
        row_features = row_kernel(image)
        margins = intercepts + (coefficients * row_features.sum(axis=1)).sum(axis=1)
        best_idx, runner_up_idx = np.argsort(-margins, kind="stable")[:2]
        contributions = (
            coefficients[best_idx] - coefficients[runner_up_idx]
        ) @ row_features
        contributions[np.abs(contributions) <= RESOLUTION] = 0
        return (
            int(labels[best_idx]),
            int(labels[runner_up_idx]),
            margins[best_idx] - margins[runner_up_idx],
            contributions,
        )

    return inspect_images(files, kernel, _EXPLANATION_SCHEMA)

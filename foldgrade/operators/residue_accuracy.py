"""Prediction of a candidate's per-residue accuracy from its alpha carbons alone.

Poorly modelled segments show distorted chain geometry and unusual packing. Ridge regression maps these
features to each residue's local distance score, computed from native structures for the training editions.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from foldgrade.functions import geometry
from foldgrade.functions.arrow import apply_kernel
from foldgrade.operators import regression
from foldgrade.operators.atoms import decode_residue_codes

# Distance between consecutive alpha carbons, and the radii for neighbour counts, in angstroms.
STEP_LENGTH = 3.8
_RADII = (4.0, 6.0, 8.0, geometry.LOCAL_RADIUS)
_STEP_RESOLUTION = 0.05

# Sequence separations whose distances describe the local shape, and the widths of the moving averages.
_SPANS = (1, 2, 3, 4)
_SMOOTHING_WIDTHS = (2, 6)

# Fallback prediction for when there is no training data.
_DEFAULT_SCORE = "0.5D"


def extract_residue_features(points: np.ndarray) -> np.ndarray:
    """Return one feature row per alpha carbon, invariant to translation and rotation.

    Each distortion, shape and packing feature is given per residue, averaged over a short and a long
    window, and averaged over the whole structure. The last features encode the position in the chain.
    """
    n_residues = len(points)
    distortion = np.abs(_span_lengths(points, 1) - STEP_LENGTH)
    first, second = geometry.find_close_pairs(points, max(_RADII), inclusive=False)
    endpoints = np.concatenate([first, second])
    distances = np.tile(geometry.distances(points, first, second), 2)
    raw_features = [
        _align_spans_to_residues(np.log(_STEP_RESOLUTION + distortion), n_residues),
        _align_spans_to_residues(np.log1p(distortion), n_residues),
        *(
            _align_spans_to_residues(np.log1p(_span_lengths(points, span)), n_residues)
            for span in _SPANS
        ),
        *(
            np.log1p(np.bincount(endpoints[distances < radius], minlength=n_residues))
            for radius in _RADII
        ),
        np.log1p(np.linalg.norm(points - points.mean(axis=0), axis=1)),
    ]
    residue_features = np.nan_to_num(raw_features, posinf=0)
    terminus_offset = np.minimum(np.arange(n_residues), np.arange(n_residues)[::-1])
    smoothed_features = [
        _moving_averages(residue_features, width) for width in _SMOOTHING_WIDTHS
    ]
    global_features = residue_features.mean(axis=1, keepdims=True).repeat(
        n_residues, axis=1
    )
    position_features = [
        1 / (1 + terminus_offset),
        terminus_offset / n_residues,
        np.full(n_residues, np.log(n_residues)),
    ]
    return np.vstack(
        [residue_features, *smoothed_features, global_features, *position_features]
    ).T


def _span_lengths(points: np.ndarray, span: int) -> np.ndarray:
    return np.linalg.norm(points[span:] - points[:-span], axis=1)


def _align_spans_to_residues(values: np.ndarray, n_residues: int) -> np.ndarray:
    """Assign each residue the value of the span centred nearest to it, averaging the two on a tie."""
    if not len(values):
        return np.zeros(n_residues)
    return np.interp(
        np.arange(n_residues),
        np.arange(len(values)) + (n_residues - len(values)) / 2,
        values,
    )


def _moving_averages(rows: np.ndarray, width: int) -> np.ndarray:
    radius = 3 * width
    gaussian = np.exp(-0.5 * (np.arange(-radius, radius + 1) / width) ** 2)
    *sums, weights = (
        np.convolve(row, gaussian)[radius:-radius]
        for row in (*rows, np.ones(rows.shape[1]))
    )
    return np.array(sums) / weights


def build_residue_examples(traces: DataFrame) -> DataFrame:
    """Explode each ``trace`` into one row per alpha carbon, with its residue id, ``features`` and ``score``.

    The features are ten times the size of the traces, so they are computed on demand and never persisted.
    """

    def kernel(trace: np.ndarray) -> tuple:
        return (
            *decode_residue_codes(trace["residue"]),
            extract_residue_features(geometry.coordinates(trace)).ravel(),
        )

    n_features = extract_residue_features(np.zeros((1, 3))).size
    output_schema = "chain ARRAY<STRING>, residue ARRAY<INT>, insertion ARRAY<STRING>, measured ARRAY<DOUBLE>"
    residues_expr = f"""inline(transform(residue, (number, n) -> struct(
        chain[n] AS chain, number AS residue, insertion[n] AS insertion,
        slice(measured, n * {n_features} + 1, {n_features}) AS features, scores[n] AS score)))"""
    features_df = apply_kernel(
        traces.filter("size(trace) > 0"), kernel, ["trace"], output_schema
    )
    return features_df.selectExpr(
        "* EXCEPT (chain, residue, insertion, measured, scores)", residues_expr
    )


def fit(traces: DataFrame) -> Transformer:
    """Fit a model on the scored residues of traces that aren't ``held_out``; with none, it predicts 0.5."""
    train_df = traces.filter("NOT held_out AND array_max(scores) IS NOT NULL")
    return regression.fit(build_residue_examples(train_df), untrained=_DEFAULT_SCORE)


def predict(model: Transformer, traces: DataFrame) -> DataFrame:
    """Return each residue's ``predicted_score``, clipped to [0, 1], and its ``local_score`` if known."""
    return model.transform(
        regression.with_feature_vectors(build_residue_examples(traces))
    ).selectExpr(
        "object_key",
        "chain",
        "residue",
        "insertion",
        "score AS local_score",
        "least(greatest(prediction, 0), 1) AS predicted_score",
    )


def held_out_error(predictions: DataFrame, traces: DataFrame) -> DataFrame:
    """Return one row with the RMSE of ``predictions`` and the baseline RMSE of predicting the training mean."""
    train_df = traces.filter("NOT held_out").selectExpr("explode(scores) AS score")
    return regression.compute_rmse_with_baseline(
        predictions.withColumnRenamed("local_score", "score"), train_df
    )

"""Regression of GDT_TS on contact map features, with one CASP edition held out for evaluation.

Ridge regression on a few dozen features takes a single pass over the training rows.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import matrices
from foldgrade.functions.grades import HAS_VALID_SCORE
from foldgrade.functions.text import literal
from foldgrade.operators.consensus import with_peer_consensus
from foldgrade.operators.maps import measure_valid_maps
from foldgrade.operators.skew import with_running_total
from foldgrade.session import materialize

log = logging.getLogger(__name__)

HELD_OUT_SOURCE = "casp13"

# Fallback predictions, as SQL expressions, for when there is no training data.
DEFAULT_SCORE = "50D"
CONSENSUS_SCORE_EXPR = "100 * coalesce(consensus, 0)"

# Lower edges of the sequence separation bins over which weights are aggregated.
_SEPARATION_BIN_EDGES = np.array([1, 2, 3, 4, 5, 6, 12, 24])

_RIDGE_PENALTY = 0.01


def extract_map_features(matrix: np.ndarray) -> np.ndarray:
    """Return the feature vector of a contact map.

    For each separation bin, the features are the count of positive weights and two moments of the
    log weights, divided by the number of residues. The log transform keeps an outlier map from
    dominating a least-squares fit. The vector also includes the square roots of these values, which
    let a linear model capture nonlinearity, and the log of the map size.
    """
    side = len(matrix)
    positions = np.flatnonzero(matrix > 0)
    bins = _SEPARATION_BIN_EDGES.searchsorted(
        matrices.diagonal_offsets(positions, side), "right"
    )
    log_weights = np.log1p(matrix.take(positions))
    sums = [
        np.bincount(bins, log_weights**power, len(_SEPARATION_BIN_EDGES) + 1)[1:]
        for power in range(3)
    ]
    means = np.concatenate(sums) / side
    return np.concatenate([means, np.sqrt(means), [np.log(side)]])


def build_score_examples(
    candidates: DataFrame, held_out_source: str = HELD_OUT_SOURCE
) -> DataFrame:
    """Return a checkpoint of each valid candidate's map ``features``, valid ``score`` and ``held_out`` flag."""
    split_df = _split_by_source(candidates, held_out_source)
    features_df = measure_valid_maps(
        split_df,
        lambda matrix: (extract_map_features(matrix),),
        "features ARRAY<DOUBLE>",
    )
    return materialize(features_df)


def build_ranking_examples(
    candidates: DataFrame, held_out_source: str = HELD_OUT_SOURCE
) -> DataFrame:
    """Like :func:`build_score_examples`, adding consensus with the target's other maps to the features."""
    features_df = measure_valid_maps(
        _split_by_source(candidates, held_out_source),
        lambda matrix: (extract_map_features(matrix), matrices.contacts(matrix)),
        "features ARRAY<DOUBLE>, contacts ARRAY<INT>",
    )
    features_expr = (
        "concat(features, array(coalesce(consensus, 0), double(consensus IS NULL)))"
    )
    examples = with_peer_consensus(materialize(features_df)).withColumn(
        "features", F.expr(features_expr)
    )
    return materialize(examples)


def fit(examples: DataFrame, untrained: str = DEFAULT_SCORE) -> Transformer:
    """Fit a ridge regression on the scored rows that aren't held out.

    If there are none, log a warning and return a model that predicts the SQL expression ``untrained``.
    """
    train_df = with_feature_vectors(
        examples.filter("NOT held_out AND score IS NOT NULL")
    )
    if train_df.isEmpty():
        log.warning(
            "no scored candidates outside the held-out source; predicting %s", untrained
        )
        return SQLTransformer(
            statement=f"SELECT *, {untrained} AS prediction FROM __THIS__"
        )
    ridge = LinearRegression(
        featuresCol="vector", labelCol="score", solver="normal", regParam=_RIDGE_PENALTY
    )
    return ridge.fit(train_df)


def predict_held_out(model: Transformer, examples: DataFrame) -> DataFrame:
    """Return the held-out rows with the raw ``prediction`` and a ``predicted_score`` clipped to [0, 100]."""
    predictions = model.transform(with_feature_vectors(examples.filter("held_out")))
    return predictions.selectExpr(
        "protein_id",
        "candidate_id",
        "score",
        "prediction",
        "least(greatest(prediction, 0), 100) AS predicted_score",
    )


def compute_held_out_error(model: Transformer, examples: DataFrame) -> DataFrame:
    """Return one row with the held-out RMSE and the baseline RMSE of predicting the training mean."""
    return compute_rmse_with_baseline(
        predict_held_out(model, examples), examples.filter("NOT held_out")
    )


def compute_rmse_with_baseline(
    predictions: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return one row with the RMSE of ``predicted_score`` and of a baseline, the mean score of ``train_df``."""
    train_mean = train_df.selectExpr("avg(score)").first()[0]
    return predictions.selectExpr(
        "count(score) AS n_scored",
        "sqrt(avg(pow(predicted_score - score, 2))) AS rmse",
        f"sqrt(avg(pow(try_cast('{train_mean}' AS DOUBLE) - score, 2))) AS baseline_rmse",
    )


def rank_held_out(model: Transformer, examples: DataFrame) -> DataFrame:
    """Rank the held-out candidates within each target; ``position`` 1 has the highest prediction."""
    best_predictions = (
        predict_held_out(model, examples)
        .groupBy("protein_id", "candidate_id")
        .agg(F.expr("-max(prediction) AS shortfall"))
    )
    ranked_df = with_running_total(
        best_predictions, ["protein_id"], ["shortfall", "candidate_id"]
    )
    return ranked_df.selectExpr(
        "protein_id", "candidate_id", "int(below + 1) AS position"
    )


def _split_by_source(candidates: DataFrame, held_out_source: str) -> DataFrame:
    return candidates.filter("protein_id IS NOT NULL").selectExpr(
        "candidate_id",
        "protein_id",
        f"candidate_source <=> {literal(held_out_source)} AS held_out",
        f"IF({HAS_VALID_SCORE}, score, NULL) AS score",
        "contact_map",
    )


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    """Add ``vector``, the ``features`` array as the ML vector that a model from :func:`fit` expects."""
    return examples.withColumn("vector", array_to_vector("features"))

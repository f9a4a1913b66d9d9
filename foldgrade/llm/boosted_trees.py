"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; ``min_leaf`` is the minimum examples per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees. Node i routes a row to ``left[i]``, or to ``left[i] + 1`` if above the threshold.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic_constraints: Sequence[int],
        params: BoostingParams = BoostingParams(),
    ) -> TreeEnsemble:
        """Minimise logistic loss with histogram-based Newton boosting (Chen and Guestrin 2016).

        A constraint of 1 makes the probability non-decreasing in that feature, -1 makes it
        non-increasing, and 0 leaves it unconstrained. Ties in gain go to the first split.
        """
        thresholds = np.stack([_quantile_thresholds(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), bias)
        nodes = []
        roots = []
        for _ in range(params.trees):
            roots.append(len(nodes))
            probs = sigmoid(margins)
            grad_stats = np.stack(
                [labels - probs, probs * (1 - probs), np.ones(len(labels))]
            )
            # Grow breadth-first. Each entry holds a node's rows, its depth and the monotonicity bounds on its value.
            queue = [(np.arange(len(labels)), 0, -np.inf, np.inf)]
            for rows, depth, low, high in queue:
                node_stats = grad_stats[:, rows]
                split = depth < params.depth and _find_best_split(
                    bins[rows], node_stats, monotonic_constraints, low, high, params
                )
                if not split:
                    step = (
                        params.learning_rate
                        * _leaf_value_and_gain(
                            node_stats.sum(axis=1), low, high, params
                        )[0]
                    )
                    margins[rows] += step
                    nodes.append((0, np.inf, len(nodes), step))
                    continue
                feature, split_bin, midpoint = split
                nodes.append(
                    (
                        feature,
                        thresholds[feature, split_bin],
                        roots[-1] + len(queue),
                        0.0,
                    )
                )
                left_mask = bins[rows, feature] <= split_bin
                direction = monotonic_constraints[feature]
                bounds = (
                    [(low, midpoint), (midpoint, high)][::direction]
                    if direction
                    else [(low, high)] * 2
                )
                queue += [
                    (rows[left_mask], depth + 1, *bounds[0]),
                    (rows[~left_mask], depth + 1, *bounds[1]),
                ]
        return cls(*map(np.array, zip(*nodes)), np.array(roots), params.depth, bias)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _quantile_thresholds(values: np.ndarray) -> np.ndarray:
    """Return bin thresholds midway between each evenly spaced quantile and the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _leaf_value_and_gain(
    sums: np.ndarray, low: float, high: float, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value in ``[low, high]`` and its gain, given negative gradient and Hessian sums."""
    hessian = sums[1] + params.ridge
    value = np.clip(sums[0] / hessian, low, high)
    return value, value * (sums[0] - hessian * value / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    monotonic_constraints: Sequence[int],
    low: float,
    high: float,
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Return the feature, last left bin and mean child value of the best split within the constraints, if any."""
    sums = np.array(
        [
            [np.bincount(column, stat, _NUM_BINS) for column in bins.T]
            for stat in grad_stats
        ]
    ).cumsum(axis=2)
    left, total = sums[:, :, :-1], sums[:, :, -1:]
    left_value, left_gain = _leaf_value_and_gain(left, low, high, params)
    right_value, right_gain = _leaf_value_and_gain(total - left, low, high, params)
    is_valid = np.minimum(left[2], total[2] - left[2]) >= params.min_leaf
    is_valid &= (
        np.reshape(monotonic_constraints, (-1, 1)) * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid,
        left_gain + right_gain - _leaf_value_and_gain(total, low, high, params)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-9
        else None
    )

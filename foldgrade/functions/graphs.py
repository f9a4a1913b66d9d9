"""In-memory algorithms for graphs that fit in one task: a single contact map or a bounded block of models."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Sets in coordinate (COO) format: parallel arrays of set indices and members.
Sets = tuple[np.ndarray, np.ndarray]

_MEMBERS_AT_ONCE = 4_096


def component_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the smallest node index in the connected component of each of the ``size`` nodes."""
    roots = np.arange(size)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        first, second = roots[first], roots[second]
        unmerged = first != second
        first, second = first[unmerged], second[unmerged]
    return roots


def find_similar_sets(
    left: Sets, right: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the set pairs with Jaccard similarity of at least ``threshold``."""
    left_sizes = np.bincount(left[0])
    right_sizes = np.bincount(right[0])
    common_members = np.intersect1d(left[1], right[1])
    overlaps = np.zeros((len(left_sizes), len(right_sizes)), np.float32)
    for start in range(0, len(common_members), _MEMBERS_AT_ONCE):
        members = common_members[start : start + _MEMBERS_AT_ONCE]
        overlaps += (
            _incidence_matrix(left, len(left_sizes), members)
            @ _incidence_matrix(right, len(right_sizes), members).T
        )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = np.maximum(left_sizes * numerator // denominator, 1).astype(
        np.float32
    )
    left_ids, right_ids = np.nonzero(overlaps >= min_overlap[:, None])
    overlap = overlaps[left_ids, right_ids].astype(np.int64)
    is_similar = overlap * denominator >= numerator * (
        left_sizes[left_ids] + right_sizes[right_ids] - overlap
    )
    return left_ids[is_similar], right_ids[is_similar]


def _incidence_matrix(sets: Sets, count: int, members: np.ndarray) -> np.ndarray:
    mask = np.isin(sets[1], members)
    matrix = np.zeros((count, len(members)), np.float32)
    matrix[sets[0][mask], members.searchsorted(sets[1][mask])] = 1
    return matrix


def page_rank(weights: np.ndarray, damping: float, iterations: int) -> np.ndarray:
    """Compute weighted PageRank, ignoring self-loops and negative weights. Dangling nodes link to every node."""
    n_nodes = len(weights)
    transition = np.maximum(weights, 0)
    np.fill_diagonal(transition, 0)
    transition[~transition.any(axis=1)] = 1
    # Scale by each row's largest weight first so the row sums don't overflow.
    transition /= transition.max(axis=1, keepdims=True)
    transition *= damping / transition.sum(axis=1, keepdims=True)
    # The ranks sum to 1, so the teleport probability can be added directly to the transition matrix.
    transition += (1 - damping) / n_nodes
    ranks = np.full(n_nodes, 1 / n_nodes)
    for _ in range(iterations):
        ranks = ranks.dot(transition)
    return ranks

"""Intra-structure distances and pairwise structure comparison. Points are n x 3 arrays in Ångström."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Distance cutoffs of GDT_TS (Zemla 2003) and parameters of the superposition search.
GDT_CUTOFFS = (1.0, 2.0, 4.0, 8.0)
GDT_SEED_LENGTH = 7
_GDT_STEPS = 10
_GDT_SMALLEST_SET = 4

# Inclusion radius and tolerances of the local distance difference test (Mariani et al. 2013).
LOCAL_RADIUS = 15.0
LOCAL_TOLERANCES = (0.5, 1.0, 2.0, 4.0)

# Squared distances within this tolerance of the squared cutoff are compared in exact arithmetic.
_DOUBT = 1e-6
_PRODUCT_ERROR = 1e-14

POINTS_AT_ONCE = 256
_SEEDS_AT_ONCE = 64


def coordinates(atoms: np.ndarray) -> np.ndarray:
    """Convert a record array with fields x, y and z to an n x 3 array of points."""
    return np.array([atoms["x"], atoms["y"], atoms["z"]]).T


def compare_distances(
    first: np.ndarray, second: np.ndarray, cutoff: float
) -> np.ndarray:
    """Return -1, 0 or 1 for each pair of points whose distance is below, equal to or above ``cutoff``.

    Files store decimal coordinates, which floats only approximate; the result is exact for the decimals.
    """
    deltas = ((first - second) ** 2).sum(axis=1) - cutoff**2
    signs = np.sign(deltas)
    for i in np.flatnonzero(np.abs(deltas) <= _DOUBT):
        sq_dist = sum(
            (_to_decimal_fraction(a) - _to_decimal_fraction(b)) ** 2
            for a, b in zip(first[i], second[i])
        )
        sq_cutoff = _to_decimal_fraction(cutoff) ** 2
        signs[i] = (sq_dist > sq_cutoff) - (sq_dist < sq_cutoff)
    return signs


def _to_decimal_fraction(value: float) -> Fraction:
    return Fraction(repr(float(value)))


def find_close_pairs(
    points: np.ndarray, cutoff: float, *, inclusive: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the unordered pairs within ``cutoff``, exact as in :func:`compare_distances`.

    Sweeps along the x axis, so each point of a large structure is compared only with those nearby in x.
    """
    order = np.argsort(points[:, 0])
    points = points[order]
    sq_norms = np.einsum("ij,ij->i", points, points)
    tolerance = _DOUBT + _PRODUCT_ERROR * sq_norms.max(initial=0)
    # The dot product of a left row and a right row is the squared distance minus the squared cutoff.
    left = np.column_stack([points, sq_norms - cutoff**2, np.ones(len(points))])
    right = np.column_stack([-2 * points, np.ones(len(points)), sq_norms])
    first_indices = [order[:0]]
    second_indices = [order[:0]]
    for start in range(0, len(points), POINTS_AT_ONCE):
        end = min(start + POINTS_AT_ONCE, len(points))
        window_end = points[:, 0].searchsorted(
            points[end - 1, 0] + cutoff + _DOUBT, "right"
        )
        deltas = (left[start:end] @ right[start:window_end].T).ravel()
        candidate_pairs = np.flatnonzero(~(deltas > tolerance))
        i = candidate_pairs // (window_end - start)
        j = candidate_pairs - i * (window_end - start)
        is_close = i < j
        borderline = np.flatnonzero(is_close & ~(deltas[candidate_pairs] < -tolerance))
        if len(borderline):
            signs = compare_distances(
                points[start + i[borderline]], points[start + j[borderline]], cutoff
            )
            is_close[borderline] = signs <= 0 if inclusive else signs < 0
        first_indices.append(order[start:][i[is_close]])
        second_indices.append(order[start:][j[is_close]])
    return np.concatenate(first_indices), np.concatenate(second_indices)


def distances(points: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance for each pair of point indices."""
    return np.sqrt(((points[first] - points[second]) ** 2).sum(axis=1))


def superposed_squared_distances(
    moving: np.ndarray, fixed: np.ndarray, subsets: np.ndarray
) -> np.ndarray:
    """Return squared distances between corresponding points after superposing on each subset (Kabsch 1976).

    ``subsets`` is a k x n mask, and the result has the same shape. Reflections are excluded.
    """
    weights = subsets / subsets.sum(axis=1, keepdims=True)
    moving = moving - (weights @ moving)[:, None]
    fixed = fixed - (weights @ fixed)[:, None]
    covariance = (moving * weights[:, :, None]).transpose(0, 2, 1) @ fixed
    u, _, vt = np.linalg.svd(np.where(np.isfinite(covariance), covariance, 0))
    u[:, :, 2] *= np.sign(np.linalg.det(u @ vt))[:, None]
    residuals = moving @ (u @ vt) - fixed
    return np.einsum("kni,kni->kn", residuals, residuals)


def gdt_counts(moving: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Return the largest number of points within each GDT cutoff found by iterative superposition.

    The search is seeded with all points and with each full block of seven, and refits on the inliers
    (the points within the cutoff) until they converge.
    """
    n_points = len(moving)
    block_masks = (
        np.arange(n_points) // GDT_SEED_LENGTH
        == np.arange(n_points // GDT_SEED_LENGTH)[:, None]
    )
    seeds = np.vstack([np.ones(n_points, bool), block_masks])
    sq_cutoffs = np.square(GDT_CUTOFFS)
    best_counts = np.zeros(len(sq_cutoffs), np.int64)
    for start in range(0, len(seeds), _SEEDS_AT_ONCE):
        subsets = seeds[start : start + _SEEDS_AT_ONCE].repeat(len(sq_cutoffs), axis=0)
        cutoff_indices = np.arange(len(subsets)) % len(sq_cutoffs)
        for _ in range(_GDT_STEPS):
            inliers = (
                superposed_squared_distances(moving, fixed, subsets)
                <= sq_cutoffs[cutoff_indices, None]
            )
            counts = inliers.sum(axis=1)
            np.maximum.at(best_counts, cutoff_indices, counts)
            changed = (inliers != subsets).any(axis=1)
            active = (
                changed
                & (counts >= _GDT_SMALLEST_SET)
                & (best_counts[cutoff_indices] < n_points)
            )
            if not active.any():
                break
            subsets = inliers[active]
            cutoff_indices = cutoff_indices[active]
    return best_counts

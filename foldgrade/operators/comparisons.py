"""Coordinate-based scores of candidate structures against their native structures.

The native of ``raw/structures/SOURCE/PROTEIN/ID`` is the file ``raw/native/SOURCE/PROTEIN``.
Residues are matched by chain, number and insertion code, and only alpha carbons are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import geometry
from foldgrade.functions.arrow import apply_kernel
from foldgrade.operators.atoms import alpha_carbons
from foldgrade.operators.skew import salted_join
from foldgrade.session import materialize

CANDIDATE_FOLDER = "raw/structures/"
NATIVE_FOLDER = "raw/native/"

_NATIVE_KEY = (
    f"concat('{NATIVE_FOLDER}', array_join(slice(split(object_key, '/'), 3, 2), '/'))"
)
_MIN_POINTS_FOR_RMSD = 3
_RMSD_RESOLUTION = 1e-4


def native_rmsd(files: DataFrame) -> DataFrame:
    """Compute the RMSD after optimal rigid superposition, for candidates with at least three shared residues."""

    def kernel(trace: np.ndarray, native: np.ndarray) -> tuple | None:
        trace_coords, native_coords = _matching_coordinates(trace, native)
        if len(trace_coords) < _MIN_POINTS_FOR_RMSD:
            return None
        rmsd = float(
            np.sqrt(_distances_after_superposition(trace_coords, native_coords).mean())
        )
        return len(trace_coords), 0.0 if rmsd < _RMSD_RESOLUTION else rmsd

    return _compare_with_natives(files, kernel, "n_shared INT, rmsd DOUBLE")


def gdt_ts(files: DataFrame) -> DataFrame:
    """Estimate GDT_TS (0 to 100) by iterative superposition, for candidates with at least seven shared residues.

    GDT_TS is the mean percentage of native residues that superpose within 1, 2, 4 and 8 angstroms.
    """

    def kernel(trace: np.ndarray, native: np.ndarray) -> tuple | None:
        trace_coords, native_coords = _matching_coordinates(trace, native)
        if len(trace_coords) < geometry.GDT_SEED_LENGTH:
            return None
        return len(trace_coords), float(
            100 * geometry.gdt_counts(trace_coords, native_coords).mean() / len(native)
        )

    return _compare_with_natives(files, kernel, "n_shared INT, gdt_ts DOUBLE")


def compute_local_distance_score(files: DataFrame) -> DataFrame:
    """Compute the fraction (0 to 1) of native distances under 15 angstroms that each candidate preserves.

    The score is superposition-free, and missing residues count against the candidate.
    """

    def kernel(trace: np.ndarray, native: np.ndarray) -> tuple | None:
        pair_scores = _score_local_pairs(trace, native)[2]
        return (
            (len(pair_scores), float(pair_scores.mean())) if len(pair_scores) else None
        )

    return _compare_with_natives(files, kernel, "n_pairs BIGINT, local_score DOUBLE")


def score_traces(files: DataFrame) -> DataFrame:
    """Return each candidate's alpha carbons as ``trace`` and their local distance scores as ``scores``.

    A residue's score is the mean over the native's local pairs that include it, or null if there are none.
    ``scores`` is null for a candidate without a native.
    """

    def kernel(trace: np.ndarray, native: np.ndarray | None) -> tuple | None:
        if native is None:
            return None
        first_idx, second_idx, pair_scores = _score_local_pairs(trace, native)
        endpoints = np.concatenate([first_idx, second_idx])
        trace_idx, native_idx = _matching_indices(trace, native)
        sums, counts = np.zeros((2, len(trace)))
        sums[trace_idx] = np.bincount(endpoints, np.tile(pair_scores, 2), len(native))[
            native_idx
        ]
        counts[trace_idx] = np.bincount(endpoints, minlength=len(native))[native_idx]
        return (
            [
                total / count if count else None
                for total, count in zip(sums.tolist(), counts.tolist())
            ],
        )

    pairs = _join_natives(files, "left").selectExpr("*", "trace AS compared")
    return apply_kernel(pairs, kernel, ["compared", "native"], "scores ARRAY<DOUBLE>")


def _score_local_pairs(
    trace: np.ndarray, native: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both residue indices of each local native pair and the fraction of tolerances it meets."""
    native_coords = geometry.coordinates(native)
    first_idx, second_idx = geometry.find_close_pairs(
        native_coords, geometry.LOCAL_RADIUS, inclusive=False
    )
    trace_idx, native_idx = _matching_indices(trace, native)
    trace_coords = np.full_like(native_coords, np.nan)
    trace_coords[native_idx] = geometry.coordinates(trace[trace_idx])
    errors = np.abs(
        geometry.distances(trace_coords, first_idx, second_idx)
        - geometry.distances(native_coords, first_idx, second_idx)
    )
    return (
        first_idx,
        second_idx,
        np.greater.outer(geometry.LOCAL_TOLERANCES, errors).mean(axis=0),
    )


def compute_residue_errors(files: DataFrame) -> DataFrame:
    """Aggregate each native residue's deviation after superposition over the candidates that contain it.

    This shows which regions of a target are hard to predict. ``position`` is the zero-based native residue index.
    """

    def kernel(trace: np.ndarray, native: np.ndarray) -> tuple | None:
        positions = _matching_indices(trace, native)[1]
        if len(positions) < _MIN_POINTS_FOR_RMSD:
            return None
        return positions, np.sqrt(
            _distances_after_superposition(*_matching_coordinates(trace, native))
        )

    return (
        _compare_with_natives(
            files, kernel, "position ARRAY<BIGINT>, deviation ARRAY<DOUBLE>"
        )
        .selectExpr(
            f"{_NATIVE_KEY} AS native_key", "inline(arrays_zip(position, deviation))"
        )
        .groupBy("native_key", "position")
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("avg(deviation) AS mean_deviation"),
            F.expr("min(deviation) AS least_deviation"),
        )
    )


def _compare_with_natives(
    files: DataFrame, kernel: Callable, output_schema: str
) -> DataFrame:
    """Apply ``kernel`` to each candidate-native pair and drop the rows with a null result."""
    scored = apply_kernel(
        _join_natives(files), kernel, ["trace", "native"], output_schema
    )
    return scored.filter(f"{scored.columns[1]} IS NOT NULL")


def _join_natives(files: DataFrame, how: str = "inner") -> DataFrame:
    """Join each candidate's ``trace`` to its ``native`` trace. Only the alpha carbons are shuffled."""
    is_native = f"startswith(object_key, '{NATIVE_FOLDER}')"
    is_candidate = f"startswith(object_key, '{CANDIDATE_FOLDER}') AND size(split(object_key, '/')) = 5"
    structure_files = files.filter(f"{is_native} OR {is_candidate}")
    traces = materialize(
        structure_files.selectExpr(
            "object_key", f"coalesce({alpha_carbons()}, array()) AS trace"
        )
    )
    candidates = traces.filter(is_candidate).selectExpr(
        "*", f"{_NATIVE_KEY} AS native_key"
    )
    natives = traces.filter(is_native).selectExpr(
        "object_key AS native_key", "trace AS native"
    )
    return salted_join(candidates, natives, ["native_key"], how).drop("native_key")


def _distances_after_superposition(
    trace_coords: np.ndarray, native_coords: np.ndarray
) -> np.ndarray:
    return geometry.superposed_squared_distances(
        trace_coords, native_coords, np.ones((1, len(trace_coords)), bool)
    )[0]


def _matching_indices(
    trace: np.ndarray, native: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.intersect1d(
        trace["residue"], native["residue"], True, return_indices=True
    )[1:]


def _matching_coordinates(
    trace: np.ndarray, native: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    trace_idx, native_idx = _matching_indices(trace, native)
    return geometry.coordinates(trace[trace_idx]), geometry.coordinates(
        native[native_idx]
    )

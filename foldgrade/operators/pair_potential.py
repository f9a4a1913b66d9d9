"""A statistical residue pair potential that scores a candidate without its native structure or a report.

Each pair of residue types has a characteristic distance distribution in solved structures. The energy of a pair
type and distance is the log ratio of its frequency in candidates to natives (after Sippl 1990), so lower is better.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import geometry
from foldgrade.functions.arrow import apply_kernel
from foldgrade.operators import atoms
from foldgrade.operators.comparisons import CANDIDATE_FOLDER, NATIVE_FOLDER
from foldgrade.operators.keys import broadcast_if_small, checkpoint_with_size

# Distances are floored to whole angstroms; this bin also holds all larger distances.
LAST_BIN = 15

# Pairs closer than this in sequence are excluded because the backbone constrains their distance.
MIN_SEPARATION = 3

# Rounding error can only put a distance in the wrong bin if it is this close to a bin edge.
_BIN_EDGE_TOLERANCE = 1e-5

_N_BINS = LAST_BIN + 1
_PAIR_TYPE_COLUMNS = ["first_name", "second_name"]
_IS_NATIVE = (
    f"startswith(object_key, '{NATIVE_FOLDER}') AND size(split(object_key, '/')) = 4"
)
_IS_CANDIDATE = (
    f"startswith(object_key, '{CANDIDATE_FOLDER}') AND size(split(object_key, '/')) = 5"
)


def count_residue_pairs(files: DataFrame) -> DataFrame:
    """Count each file's alpha carbon pairs as ``n``, by residue names (in sorted order) and distance ``bin``."""
    traces = files.selectExpr(
        "object_key", f"{atoms.alpha_carbons(name=atoms.RESIDUE_NAME)} AS trace"
    )
    output_schema = "names ARRAY<STRING>, cell ARRAY<BIGINT>, n ARRAY<BIGINT>"
    sparse_counts = apply_kernel(traces, _count_trace_pairs, ["trace"], output_schema)
    return sparse_counts.selectExpr(
        "object_key", "names", "inline(arrays_zip(cell, n))"
    ).selectExpr(
        "object_key",
        f"names[cell DIV {_N_BINS} DIV size(names)] AS first_name",
        f"names[cell DIV {_N_BINS} % size(names)] AS second_name",
        f"int(cell % {_N_BINS}) AS bin",
        "n",
    )


def fit_energies(files: DataFrame) -> DataFrame:
    """Fit the ``energy`` of every ``bin`` for each pair type observed in any native or candidate.

    Add-one smoothing keeps the energy finite for bins that are empty in either group.
    """
    counts = (
        count_residue_pairs(files.filter(f"{_IS_NATIVE} OR {_IS_CANDIDATE}"))
        .groupBy(
            *_PAIR_TYPE_COLUMNS,
            "bin",
            F.col("object_key").startswith(NATIVE_FOLDER).alias("is_native"),
        )
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", f"explode(sequence(0, {LAST_BIN})) AS every")
        .groupBy(*_PAIR_TYPE_COLUMNS, F.col("every").alias("bin"))
        .agg(
            F.expr("1 + sum(IF(bin = every AND is_native, n, 0)) AS natives"),
            F.expr("1 + sum(IF(bin = every AND NOT is_native, n, 0)) AS candidates"),
        )
    )
    candidate_freq, native_freq = (
        f"{count_col} / sum({count_col}) OVER (PARTITION BY {', '.join(_PAIR_TYPE_COLUMNS)})"
        for count_col in ("candidates", "natives")
    )
    return counts.selectExpr(
        *_PAIR_TYPE_COLUMNS,
        "bin",
        f"ln(({candidate_freq}) / ({native_freq})) AS energy",
    )


def compute_mean_energies(files: DataFrame, energies: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and mean ``energy`` for each candidate with any pairs. Unknown pair types contribute 0."""
    energy_lookup = broadcast_if_small(*checkpoint_with_size(energies))
    pair_energies = count_residue_pairs(files.filter(_IS_CANDIDATE)).join(
        energy_lookup, [*_PAIR_TYPE_COLUMNS, "bin"], "left"
    )
    means = pair_energies.groupBy("object_key").agg(
        F.expr("sum(n) AS n_pairs"),
        F.expr("sum(n * coalesce(energy, 0)) / sum(n) AS energy"),
    )
    return means.withColumn("energy", F.expr("IF(abs(energy) <= 1e-8, 0, energy)"))


def _count_trace_pairs(trace: np.ndarray | None) -> tuple | None:
    """Count a trace's residue pairs by pair type and distance bin.

    Only close pairs are enumerated. The last bin is derived by subtracting them from each type's total.
    """
    if trace is None or len(trace) <= MIN_SEPARATION:
        return None
    names, type_ids, type_counts = np.unique(
        trace["name"], return_inverse=True, return_counts=True
    )
    points = geometry.coordinates(trace)
    first, second = geometry.find_close_pairs(points, LAST_BIN, inclusive=False)
    is_separated = np.abs(first - second) >= MIN_SEPARATION
    first = first[is_separated]
    second = second[is_separated]

    def sort_pair(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(a, b), np.maximum(a, b)

    counts = np.zeros((len(names), len(names), _N_BINS), np.int64)
    np.add.at(
        counts,
        (
            *sort_pair(type_ids[first], type_ids[second]),
            _compute_distance_bins(points, first, second),
        ),
        1,
    )
    totals = np.triu(np.outer(type_counts, type_counts), 1) + np.diag(
        type_counts * (type_counts - 1) // 2
    )
    for separation in range(1, MIN_SEPARATION):
        np.subtract.at(
            totals, sort_pair(type_ids[separation:], type_ids[:-separation]), 1
        )
    counts[:, :, LAST_BIN] = totals - counts.sum(axis=2)
    return names.tolist(), np.flatnonzero(counts), counts[counts > 0]


def _compute_distance_bins(
    points: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the floored distance of each index pair, exact for the file's decimal coordinates."""
    distances = np.sqrt(sum((axis[first] - axis[second]) ** 2 for axis in points.T))
    bins = distances.astype(np.int64)
    nearest_edges = np.rint(distances).astype(np.int64)
    borderline_idx = np.flatnonzero(
        np.abs(distances - nearest_edges) <= _BIN_EDGE_TOLERANCE
    )
    for edge in set(nearest_edges[borderline_idx].tolist()):
        pair_idx = borderline_idx[nearest_edges[borderline_idx] == edge]
        bins[pair_idx] = edge - (
            geometry.compare_distances(
                points[first[pair_idx]], points[second[pair_idx]], edge
            )
            < 0
        )
    return bins

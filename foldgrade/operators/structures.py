"""Contact maps and geometry checks for individual structure files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from foldgrade.functions import geometry, matrices
from foldgrade.functions.arrow import apply_kernel
from foldgrade.functions.text import once
from foldgrade.operators import atoms
from foldgrade.operators.atoms import CHAIN_SHIFT
from foldgrade.operators.skew import repartition_by_cost

# Distance thresholds in angstroms for atom contacts, chain breaks and alpha carbon clashes.
CONTACT_CUTOFF = 4.5
BREAK_DISTANCE = 4.5
CLASH_DISTANCE = 3.6

# About one minute of work on a single core.
PAIRS_PER_TASK = 2e10

# Each atom is an 80-character line, and parsing it costs as much as comparing this many pairs.
_BYTES_PER_ATOM = 81
_PAIRS_PER_LINE = 2_000


def estimated_pairs(body_col: str = "body") -> str:
    """Return SQL that estimates the cost of a file's contact map, in atom pairs, from its length alone.

    The sweep compares each atom with a block of others and with a slab, a cross-section of the structure.
    """
    n_atoms = f"octet_length({body_col}) / {_BYTES_PER_ATOM}"
    pairs_per_atom = (
        f"least({n_atoms}, {geometry.POINTS_AT_ONCE} + 2 * pow({n_atoms}, 2 / 3))"
    )
    return f"coalesce({n_atoms} * ({_PAIRS_PER_LINE} + {pairs_per_atom}), 0)"


def repartition_by_atom_pairs(
    files: DataFrame, pairs_per_task: float = PAIRS_PER_TASK
) -> DataFrame:
    """Repartition structure files by :func:`estimated_pairs` to balance tasks before parsing."""
    return repartition_by_cost(files, estimated_pairs(), pairs_per_task)


def contact_weights(files: DataFrame, cutoff: float = CONTACT_CUTOFF) -> DataFrame:
    """Replace ``body`` with its contact map's ``side`` and row-major ``weights``; null if it has no atoms.

    The weight of a residue pair is its number of non-hydrogen atom pairs at most ``cutoff``
    apart. These weights are on a different scale from the external extractor's.
    """

    def kernel(heavy_atoms: np.ndarray | None) -> tuple | None:
        matrix = _count_atom_pairs(heavy_atoms, cutoff)
        return None if matrix is None else (len(matrix), matrix.ravel())

    return apply_kernel(
        _with_heavy_atoms(files), kernel, ["heavy"], "side INT, weights ARRAY<DOUBLE>"
    )


def compute_packed_contact_maps(
    files: DataFrame, cutoff: float = CONTACT_CUTOFF
) -> DataFrame:
    """Like :func:`contact_weights`, but return the serialized map and its sum, or a ``reject_reason``."""

    def kernel(heavy_atoms: np.ndarray | None) -> tuple:
        matrix = _count_atom_pairs(heavy_atoms, cutoff)
        if matrix is None:
            return None, None, None, "no_atoms"
        return len(matrix), int(matrix.sum()), matrices.serialize_matrix(matrix), None

    output_schema = (
        "side INT, weight_sum BIGINT, contact_map BINARY, reject_reason STRING"
    )
    return apply_kernel(_with_heavy_atoms(files), kernel, ["heavy"], output_schema)


def _with_heavy_atoms(files: DataFrame) -> DataFrame:
    return files.selectExpr("* EXCEPT (body)", f"{atoms.heavy_atoms()} AS heavy")


def _count_atom_pairs(
    heavy_atoms: np.ndarray | None, cutoff: float
) -> np.ndarray | None:
    if heavy_atoms is None or not len(heavy_atoms):
        return None
    residue_index = np.zeros(len(heavy_atoms), np.int64)
    np.cumsum(
        heavy_atoms["residue"][1:] != heavy_atoms["residue"][:-1], out=residue_index[1:]
    )
    side = int(residue_index[-1]) + 1
    first, second = geometry.find_close_pairs(
        geometry.coordinates(heavy_atoms), cutoff, inclusive=True
    )
    counts = np.bincount(
        residue_index[first] * side + residue_index[second], minlength=side * side
    )
    counts = counts.reshape(side, side).astype(np.float64)
    np.fill_diagonal(counts, 0)
    return counts + counts.T


def check_geometry(files: DataFrame) -> DataFrame:
    """Count each file's malformed lines, atoms, residues, chain breaks and clashes.

    Also return its radius of gyration. Breaks, clashes and the radius are computed from the alpha carbons.
    """
    trace = atoms.points("filter(atoms, a -> a.atom = 'CA')")
    counts_df = (
        files.selectExpr(
            "object_key", once(atoms.parse_atom_lines("coalesce(body, '')"), "lines")
        )
        .selectExpr("object_key", "lines", once(atoms.atoms("lines"), "atoms"))
        .selectExpr(
            "object_key",
            f"bigint(size({atoms.filter_malformed_lines('lines')})) AS n_bad_lines",
            "bigint(size(atoms)) AS n_atoms",
            "bigint(size(array_distinct(atoms.residue))) AS n_residues",
            f"{trace} AS trace",
        )
    )
    output_schema = "n_breaks BIGINT, n_clashes BIGINT, gyration_radius DOUBLE"
    return apply_kernel(counts_df, _measure_trace, ["trace"], output_schema)


def _measure_trace(trace: np.ndarray) -> tuple:
    if not len(trace):
        return 0, 0, None
    points = geometry.coordinates(trace)
    is_gap = geometry.compare_distances(points[:-1], points[1:], BREAK_DISTANCE) > 0
    is_break = is_gap & (np.diff(trace["residue"] >> CHAIN_SHIFT) == 0)
    clashes, _ = geometry.find_close_pairs(points, CLASH_DISTANCE, inclusive=False)
    return int(is_break.sum()), len(clashes), float(np.sqrt(points.var(axis=0).sum()))

"""Per-row operations on stored contact maps: deserialization, audits, descriptors and graph metrics.

A map is *valid* if it has 8 * n^2 bytes for some n >= 1 (its *side*) and all its weights are finite.
Each map is processed in the same stage as the scan and reduced to a much smaller result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import graphs, matrices
from foldgrade.functions.arrow import Rows, apply_kernel, arrow_schema
from foldgrade.operators.common import approximate_quantiles

# Minimum sequence separation of medium-range and long-range contacts.
MEDIUM_RANGE, LONG_RANGE = 12, 24

WEIGHT_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def inspect_maps(
    df: DataFrame,
    measure_fn: Callable[[np.ndarray], tuple],
    output_schema: str,
    postprocess: Callable[[Rows], Rows] = iter,
) -> DataFrame:
    """Replace ``contact_map`` with its ``side`` and the result of ``measure_fn`` on its matrix.

    For an invalid map these columns are null and ``reject_reason`` is set. ``contact_map`` may hold
    either the serialized matrix or the text output of a successful extractor run.
    """
    n_outputs = len(arrow_schema(output_schema))

    def kernel(raw_map: bytes | str | None) -> tuple:
        matrix, reason = matrices.deserialize_matrix(
            matrices.serialize_matrix_text(raw_map)
            if isinstance(raw_map, str)
            else raw_map
        )
        if matrix is None:
            return None, *[None] * n_outputs, reason
        return len(matrix), *measure_fn(matrix), None

    return apply_kernel(
        df,
        kernel,
        ["contact_map"],
        f"side INT, {output_schema}, reject_reason STRING",
        postprocess,
    )


def measure_valid_maps(
    df: DataFrame, measure_fn: Callable[[np.ndarray], tuple], output_schema: str
) -> DataFrame:
    """Like :func:`inspect_maps`, but drop rows with an invalid map."""
    return (
        inspect_maps(df, measure_fn, output_schema)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )


def unpack_maps(df: DataFrame) -> DataFrame:
    """Replace ``contact_map`` with ``side`` and row-major ``weights``, or a ``reject_reason``."""
    return inspect_maps(df, lambda matrix: (matrix.ravel(),), "weights ARRAY<DOUBLE>")


def extract_contact_lists(df: DataFrame) -> DataFrame:
    """Replace each valid map with ``side`` and ``contacts``, encoded as flat indices ``i * side + j``."""
    return measure_valid_maps(
        df, lambda matrix: (matrices.contacts(matrix),), "contacts ARRAY<INT>"
    )


def audit(candidates: DataFrame) -> DataFrame:
    """Count, per source, the invalid maps and the valid maps that fail each data quality check."""
    check_names = ("asymmetric", "diagonal", "negative", "blank", "saturated")

    def run_checks(matrix: np.ndarray) -> tuple:
        min_weight = float(matrix.min())
        max_weight = float(matrix.max())
        return (
            bool((matrix != matrix.T).any()),
            bool(matrix.diagonal().any()),
            min_weight < 0,
            min_weight == max_weight == 0,
            max_weight >= matrices.WHITE / matrices.GREY_PER_WEIGHT,
        )

    output_schema = ", ".join(f"{check} BOOLEAN" for check in check_names)
    return (
        inspect_maps(
            candidates.select("candidate_source", "contact_map"),
            run_checks,
            output_schema,
        )
        .groupBy("candidate_source")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(reject_reason) AS n_unsound"),
            *[F.expr(f"count_if({check}) AS n_{check}") for check in check_names],
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Replace each valid map with its contact counts per range, total contact weight and contact order."""

    def compute_descriptors(matrix: np.ndarray) -> tuple:
        contacts = matrices.contacts(matrix)
        separations = matrices.diagonal_offsets(contacts, len(matrix))
        range_bins = np.searchsorted((MEDIUM_RANGE, LONG_RANGE), separations, "right")
        contact_order = (
            int(separations.sum()) / len(contacts) / len(matrix)
            if len(contacts)
            else None
        )
        return (
            *np.bincount(range_bins, minlength=3).tolist(),
            float(matrix.take(contacts).sum()),
            contact_order,
        )

    count_fields = "n_short BIGINT, n_medium BIGINT, n_long BIGINT"
    return measure_valid_maps(
        df,
        compute_descriptors,
        f"{count_fields}, contact_weight DOUBLE, contact_order DOUBLE",
    )


def count_graph_components(
    df: DataFrame, min_separation: int = 3, min_weight: float = 1.0
) -> DataFrame:
    """Replace each valid map with connected component statistics for its residue contact graph.

    Multiple components suggest separate domains, and many isolated residues suggest an unfolded model.
    """

    def compute_component_stats(matrix: np.ndarray) -> tuple:
        i, j = np.divmod(np.flatnonzero(matrix >= min_weight), len(matrix))
        is_edge = j - i >= min_separation
        sizes = np.bincount(graphs.component_roots(len(matrix), i[is_edge], j[is_edge]))
        return (
            np.count_nonzero(sizes > 1),
            np.count_nonzero(sizes == 1),
            int(sizes.max()),
        )

    return measure_valid_maps(
        df, compute_component_stats, "n_components INT, n_isolated INT, largest INT"
    )


def residue_centrality(
    df: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Replace each valid map with the weighted PageRank of its residues, in residue order."""

    def compute_page_rank(matrix: np.ndarray) -> tuple:
        return (graphs.page_rank(matrix, damping, iterations),)

    return measure_valid_maps(df, compute_page_rank, "centrality ARRAY<DOUBLE>")


def compute_weight_quantiles(
    candidates: DataFrame, percentiles: Sequence[int] = WEIGHT_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles and the exact count of the positive weights across all valid maps."""
    positive_weights = measure_valid_maps(
        candidates.select("contact_map"),
        lambda matrix: (matrix[matrix > 0],),
        "weights ARRAY<DOUBLE>",
    )
    weights = positive_weights.selectExpr("explode(weights) AS weight")
    return approximate_quantiles(weights, [], "weight", percentiles)


def estimate_contact_diversity(candidates: DataFrame) -> DataFrame:
    """Compute total and approximate distinct counts of maps and contacts per source.

    The distinct counts come from theta sketches. They are exact up to 16,384, have a standard error
    under 1% beyond that, and are unaffected by duplicates or row order.
    """
    maps_df = candidates.filter("protein_id IS NOT NULL").select(
        "candidate_source", "protein_id", "candidate_id", "contact_map"
    )
    # Count each map on its first exploded row, which exists even if the map has no contacts.
    exploded = (
        extract_contact_lists(maps_df)
        .selectExpr(
            "* EXCEPT (contacts)", "posexplode_outer(contacts) AS (nth, contact)"
        )
        .selectExpr(
            "candidate_source",
            "IF(nth > 0, NULL, xxhash64(candidate_id)) AS candidate",
            "IF(nth IS NULL, NULL, xxhash64(protein_id, contact DIV side, contact % side)) AS contact",
        )
    )
    return exploded.groupBy("candidate_source").agg(
        F.expr("count(candidate) AS n_maps"),
        F.expr("count(contact) AS n_contacts"),
        F.expr(
            "theta_sketch_estimate(theta_sketch_agg(candidate, 14)) AS distinct_candidates"
        ),
        F.expr(
            "theta_sketch_estimate(theta_sketch_agg(contact, 14)) AS distinct_contacts"
        ),
    )

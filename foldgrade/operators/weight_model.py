"""A model that approximates the external extractor's contact maps, trained on its logged output.

The extractor's formula isn't published, so it can't be reproduced exactly. Its logged matrices are
modelled as a function of alpha carbon distance times a factor for the pair of residue types.
Check :meth:`WeightModel.errors` on your own runs before mixing predicted maps with stored ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.errors import NoTrainingDataError
from foldgrade.functions import geometry
from foldgrade.functions.arrow import (
    apply_kernel,
    batch_by_size,
    iter_kernel_inputs,
    row_bytes,
)
from foldgrade.operators import atoms
from foldgrade.operators.runs import WEIGHTS, get_latest_valid_output
from foldgrade.session import materialize_table, use_small_batches

# The standard amino acids. All other residue names map to one extra type, index 0.
RESIDUE_TYPES = (
    "ALA",
    "ARG",
    "ASN",
    "ASP",
    "CYS",
    "GLN",
    "GLU",
    "GLY",
    "HIS",
    "ILE",
    "LEU",
    "LYS",
    "MET",
    "PHE",
    "PRO",
    "SER",
    "THR",
    "TRP",
    "TYR",
    "VAL",
)

# Relative width of the curve's distance bins. The curve covers all distances in the logged runs.
BIN_WIDTH = 0.005

_N_TYPES = len(RESIDUE_TYPES) + 1
_FITTING_STEPS = 20
_PAIR_BYTES_PER_BATCH = 8 << 20

# Aggregations over the residue pairs in each (distance bin, type pair) cell.
_CELL_AGGREGATIONS = {"n": "sum", "least": "min", "distance": "sum", "weight": "sum"}

# A map with this relative error gets a sample weight of 0.5.
_TYPICAL_ERROR = 0.005

_RESIDUE_TYPE_EXPR = (
    f"array_position(split('{' '.join(RESIDUE_TYPES)}', ' '), {atoms.RESIDUE_NAME})"
)
_TRACE_EXPR = (
    f"coalesce({atoms.alpha_carbons(type=_RESIDUE_TYPE_EXPR)}, array()) AS trace"
)


def with_traces(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``trace``, its alpha carbons. This module accepts the result in place of files."""
    return (
        files.selectExpr("* EXCEPT (body)", _TRACE_EXPR)
        if "body" in files.columns
        else files
    )


def join_traces_with_maps(structure_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each file's alpha carbon trace with the matrix from its latest valid run."""
    traces = with_traces(structure_files).select("object_key", "trace")
    joined_df = traces.join(get_latest_valid_output(runs).hint("merge"), "object_key")
    return joined_df.selectExpr("object_key", "trace", f"{WEIGHTS} AS weights")


@dataclass(frozen=True)
class WeightModel:
    """Predicts a contact weight as the distance curve's value times a factor for the residue type pair.

    The extractor outputs no values between 0 and ``least_weight``, so predictions below half of
    that in magnitude are set to 0.
    """

    distances: np.ndarray
    levels: np.ndarray
    factors: np.ndarray
    least_weight: float

    @classmethod
    def fit(cls, logged_maps: DataFrame) -> WeightModel:
        """Fit the curve and factors to the output of :func:`join_traces_with_maps` by alternating least squares.

        Spark aggregates all residue pairs to one row per distance bin and type pair, about 100,000 rows
        per order of magnitude in distance, and the fit needs only those. A matrix without one row per
        alpha carbon can't be aligned with its file and is skipped; :meth:`errors` reports it.

        A few runs come from a different version of their file, so a second fit downweights each map by
        its error under the first. ``logged_maps`` is materialized once for both fits.
        """
        use_small_batches(logged_maps.sparkSession)
        maps = materialize_table(logged_maps.select("trace", "weights"))
        return cls._weighted_fit(maps, cls._weighted_fit(maps, None))

    @classmethod
    def _weighted_fit(
        cls, maps: DataFrame, initial_model: WeightModel | None
    ) -> WeightModel:
        def extract_samples(trace: np.ndarray, weights: np.ndarray) -> tuple:
            first, second, distance, types = _residue_pairs(trace)
            error = (initial_model and initial_model._error(trace, weights)[0]) or 0
            sample_weight = 1 / (1 + (error / _TYPICAL_ERROR) ** 2)
            return (
                np.full(len(types), sample_weight),
                distance,
                types,
                weights[first * len(trace) + second],
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            samples = (
                extract_samples(trace, weights)
                for trace, weights in iter_kernel_inputs(batches)
                if trace is not None
                and weights is not None
                and len(weights) == len(trace) ** 2
            )
            acc = []
            for pairs in batch_by_size(samples, row_bytes, _PAIR_BYTES_PER_BATCH):
                acc = [
                    _aggregate_cells(
                        [*acc, _bin_residue_pairs(*map(np.concatenate, zip(*pairs)))]
                    )
                ]
            for totals in acc:
                yield from totals.to_batches()

        schema = f"bin BIGINT, types BIGINT, {', '.join(f'{name} DOUBLE' for name in _CELL_AGGREGATIONS)}"
        cells = (
            maps.mapInArrow(aggregate_partition, schema)
            .groupBy("bin", "types")
            .agg(
                *(
                    F.expr(f"{agg_func}({name}) AS {name}")
                    for name, agg_func in _CELL_AGGREGATIONS.items()
                )
            )
            .toArrow()
        )
        if not len(cells):
            raise NoTrainingDataError("no good run matches a structure file")
        bins, types, n, min_weight, distance_sum, weight_sum = (
            column.to_numpy() for column in cells.columns
        )
        bins = np.unique(bins, return_inverse=True)[1]
        factors = np.ones(_N_TYPES**2)
        for _ in range(_FITTING_STEPS):
            cell_factors = factors[types]
            levels = np.bincount(bins, cell_factors * weight_sum) / np.bincount(
                bins, cell_factors**2 * n
            )
            cell_levels = levels[bins]
            # Adding 1 to the numerator and denominator keeps the factor of an unseen type pair at 1.
            factors = np.bincount(types, cell_levels * weight_sum, len(factors)) + 1
            factors /= np.bincount(types, cell_levels**2 * n, len(factors)) + 1
        return cls(
            np.bincount(bins, distance_sum) / np.bincount(bins, n),
            levels,
            factors,
            min_weight.min(),
        )

    def contact_weights(self, files: DataFrame) -> DataFrame:
        """Replace ``body`` with ``side`` and predicted row-major ``weights``; null if it has no alpha carbons."""

        def kernel(trace: np.ndarray) -> tuple | None:
            return (len(trace), self._matrix(trace).ravel()) if len(trace) else None

        return apply_kernel(
            with_traces(files), kernel, ["trace"], "side INT, weights ARRAY<DOUBLE>"
        )

    def errors(self, logged_maps: DataFrame) -> DataFrame:
        """Compute the relative L1 error for each map from :func:`join_traces_with_maps`.

        A map gets a ``reject_reason`` instead if its size differs from the predicted map's
        (``wrong_side``) or its logged weights are all zero (``no_weights``).
        """
        output_schema = "relative_error DOUBLE, reject_reason STRING"
        return apply_kernel(
            logged_maps, self._error, ["trace", "weights"], output_schema
        )

    def _error(
        self, trace: np.ndarray, weights: np.ndarray
    ) -> tuple[float | None, str | None]:
        if len(weights) != len(trace) ** 2:
            return None, "wrong_side"
        if not weights.any():
            return None, "no_weights"
        return (
            np.abs(self._matrix(trace).ravel() - weights).sum() / np.abs(weights).sum(),
            None,
        )

    def _matrix(self, trace: np.ndarray) -> np.ndarray:
        first, second, distance, types = _residue_pairs(trace)
        weights = np.interp(distance, self.distances, self.levels) * self.factors[types]
        matrix = np.zeros((len(trace), len(trace)))
        matrix[first, second] = np.where(
            2 * np.abs(weights) < self.least_weight, 0, weights
        )
        return matrix + matrix.T


def _bin_residue_pairs(
    sample_weight: np.ndarray,
    distance: np.ndarray,
    types: np.ndarray,
    weight: np.ndarray,
) -> pa.Table:
    """Return each residue pair's bin, types and inputs to :data:`_CELL_AGGREGATIONS`.

    Infinite distances go to an overflow bin.
    """
    bins = np.fmin(np.log1p(distance) / BIN_WIDTH, 1 << 30).astype(np.int64)
    min_weight = np.where(weight == 0, np.inf, np.abs(weight))
    return pa.table(
        [
            bins,
            types,
            sample_weight,
            min_weight,
            sample_weight * distance,
            sample_weight * weight,
        ],
        ["bin", "types", *_CELL_AGGREGATIONS],
    )


def _aggregate_cells(cells: list[pa.Table]) -> pa.Table:
    """Apply :data:`_CELL_AGGREGATIONS` to ``cells``, returning one row per bin and type pair."""
    groups = pa.concat_tables(cells).group_by(["bin", "types"], use_threads=False)
    renames = {
        f"{name}_{agg_func}": name for name, agg_func in _CELL_AGGREGATIONS.items()
    }
    return (
        groups.aggregate(list(_CELL_AGGREGATIONS.items()))
        .rename_columns(renames)
        .select(cells[0].column_names)
    )


def _residue_pairs(trace: np.ndarray) -> tuple[np.ndarray, ...]:
    first, second = np.triu_indices(len(trace), 1)
    first_type = trace["type"][first]
    second_type = trace["type"][second]
    types = np.minimum(first_type, second_type) * _N_TYPES + np.maximum(
        first_type, second_type
    )
    return (
        first,
        second,
        geometry.distances(geometry.coordinates(trace), first, second),
        types,
    )

"""Exact k-nearest-neighbour join on feature vectors, without a cross join.

A bounded sample of pivots partitions the space into Voronoi cells (Lu, Shen, Chen and Ooi 2012).
Each query searches its home cell first. The neighbours found there bound the search radius, and
a second pass searches only the cells whose boundary is within that radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldgrade.functions.arrow import list_column_to_matrix
from foldgrade.operators.skew import top_n_per_key, cogroup_in_tiles
from foldgrade.session import materialize, run_concurrently

CELL_SIZE = 2_000

# Limits the broadcast pivots to 16 MB.
MAX_PIVOT_VALUES = 2 << 20

_MAX_DISTANCES_PER_BATCH = 4 << 20

# Relative tolerance for floating-point error in distances computed by matrix multiplication.
_DISTANCE_TOLERANCE = 1e-12

_NEIGHBOUR_SCHEMA = (
    "path STRING, neighbour_path STRING, neighbour_label INT, distance DOUBLE"
)


def find_nearest_neighbours(
    queries: DataFrame, examples: DataFrame, k: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``k`` examples with the nearest ``features`` for each query ``path``.

    ``position`` is the 1-based rank by Euclidean distance, with ties broken by the example's path.
    """
    spark = queries.sparkSession
    # Among examples with identical features, only the first k by path can be selected.
    examples = top_n_per_key(examples, ["features"], "path", k).select(
        "path", "label", "features"
    )
    examples, queries = materialize(examples), queries.select("path", "features")
    n_examples, n_features = examples.selectExpr(
        "count(*)", "coalesce(max(size(features)), 1)"
    ).first()
    n_cells = min(
        n_examples // cell_size, 4 * isqrt(n_examples), MAX_PIVOT_VALUES // n_features
    )

    def search_cells(queries_df: DataFrame, examples_df: DataFrame) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(left, right, k)

        return cogroup_in_tiles(
            queries_df, examples_df, ["cell"], cell_size
        ).applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)

    if n_cells <= 1:
        matches = search_cells(
            *(df.selectExpr("*", "0 AS cell") for df in (queries, examples))
        )
    else:
        sample = examples.orderBy(F.xxhash64("path")).limit(n_cells).toArrow()
        pivots = spark.sparkContext.broadcast(
            np.unique(list_column_to_matrix(sample["features"]), axis=0)
        )
        assigned_queries, assigned_examples = run_concurrently(
            spark,
            lambda: materialize(_assign_to_cells(queries, pivots)),
            lambda: materialize(_assign_to_cells(examples, pivots)),
        )
        home_matches = materialize(
            top_n_per_key(
                search_cells(assigned_queries, assigned_examples),
                ["path"],
                "distance, neighbour_path",
                k,
            )
        )
        radii = home_matches.filter(f"position = {k}").selectExpr(
            "path", "distance AS radius"
        )
        replicated_queries = materialize(
            _assign_to_cells(
                assigned_queries.join(radii, "path", "left"), pivots, beyond_home=True
            )
        )
        matches = home_matches.drop("position").unionByName(
            search_cells(replicated_queries, assigned_examples)
        )
    nearest = top_n_per_key(matches, ["path"], "distance, neighbour_path", k)
    return nearest.select(
        "path", "position", "neighbour_path", "neighbour_label", "distance"
    )


def _assign_to_cells(
    df: DataFrame, pivots: Broadcast, beyond_home: bool = False
) -> DataFrame:
    """Assign each row to the ``cell`` of its nearest pivot.

    With ``beyond_home``, replicate each row to the other cells within its ``radius`` instead.
    """
    fields = [
        field for field in df.schema.fields if field.name not in ("cell", "radius")
    ]
    passthrough_cols = [field.name for field in fields]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.value
        chunk_size = max(_MAX_DISTANCES_PER_BATCH // len(centres), 1)
        for chunk in (
            b.slice(start, chunk_size)
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            sq_distances, error_bound = _squared_distances(
                list_column_to_matrix(chunk["features"]), centres
            )
            row_idx = np.arange(len(chunk))
            if beyond_home:
                home_idx = chunk["cell"].to_numpy()
                radius = chunk["radius"].fill_null(np.inf).to_numpy()[:, None]
                pivot_sq_distances, pivot_error_bound = _squared_distances(
                    centres[home_idx], centres
                )
                # The distance to a cell's boundary is (d^2 - d_home^2) / (2 * distance between the pivots).
                threshold = (
                    2 * radius * np.sqrt(pivot_sq_distances + pivot_error_bound)
                    + 2 * error_bound
                )
                within_radius = (
                    sq_distances - sq_distances[row_idx, home_idx][:, None] <= threshold
                )
                within_radius[row_idx, home_idx] = False
                row_idx, cell_idx = np.nonzero(within_radius)
            else:
                cell_idx = sq_distances.argmin(axis=1)
            yield chunk.select(passthrough_cols).take(row_idx).append_column(
                "cell", pa.array(cell_idx, pa.int32())
            )

    return df.mapInArrow(assign_batches, StructType(fields).add("cell", "integer"))


def _find_nearest_in_tile(queries: pa.Table, examples: pa.Table, k: int) -> pa.Table:
    query_idx = example_idx = np.zeros(0, np.int64)
    distances = np.zeros(0)
    if len(queries) and len(examples):
        query_vectors = list_column_to_matrix(queries["features"])
        example_vectors = list_column_to_matrix(examples["features"])
        sq_distances, error_bound = _squared_distances(query_vectors, example_vectors)
        kth = min(k, len(example_vectors)) - 1
        query_idx, example_idx = np.nonzero(
            sq_distances
            <= np.partition(sq_distances, kth)[:, kth, None] + 2 * error_bound
        )
        distances = np.sqrt(
            ((query_vectors[query_idx] - example_vectors[example_idx]) ** 2).sum(axis=1)
        )
    return pa.table(
        {
            "path": queries["path"].take(query_idx),
            "neighbour_path": examples["path"].take(example_idx),
            "neighbour_label": examples["label"].take(example_idx),
            "distance": distances,
        }
    )


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a positive error bound per row."""
    left_norms = (left**2).sum(axis=1)[:, None]
    right_norms = (right**2).sum(axis=1)
    sq_distances = np.maximum(left_norms + right_norms - 2 * left @ right.T, 0)
    return (
        sq_distances,
        _DISTANCE_TOLERANCE * (left_norms + right_norms.max()) + np.finfo(float).tiny,
    )

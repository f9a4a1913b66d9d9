"""Helpers for applying NumPy kernels to DataFrames through Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A small PNG or coordinate file can expand 1000x, so output batches are split by byte size.
OUTPUT_BATCH_BYTES = 4 << 20

T = TypeVar("T")
Rows = Iterator[Sequence]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_kernel(
    df: DataFrame,
    kernel: Callable[..., Sequence | None],
    input_cols: Sequence[str],
    output_ddl: str,
    postprocess: Callable[[Rows], Rows] = iter,
    prepare: Callable[[Iterable], Iterable] = iter,
) -> DataFrame:
    """Apply ``kernel`` to each row, replacing ``input_cols`` with the columns declared in ``output_ddl``.

    The kernel receives one row's inputs, with arrays as NumPy views, and returns one value per output
    column or ``None`` for all nulls. Other columns pass through unchanged, so filter and select first:
    Spark cannot push predicates or projections down through this step. For work that is cheaper in
    batches, ``prepare`` can transform the values of the first input column and ``postprocess`` the
    results. Both must yield exactly one item per input item, in order.
    """
    passthrough_fields = [
        field for field in df.schema.fields if field.name not in input_cols
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_schema = StructType.fromDDL(output_ddl)
    column_names = passthrough_cols + output_schema.names
    output_types = to_arrow_schema(output_schema).types
    null_row = (None,) * len(output_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_input, *other_inputs = (
                _iter_row_values(batch.column(name)) for name in input_cols
            )
            results = postprocess(
                row or null_row
                for row in map(kernel, prepare(first_input), *other_inputs)
            )
            offset = 0
            for rows in batch_by_size(results, row_bytes, OUTPUT_BATCH_BYTES):
                passthrough_arrays = [
                    batch.column(name).slice(offset, len(rows))
                    for name in passthrough_cols
                ]
                output_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*rows), output_types)
                ]
                yield pa.record_batch(
                    passthrough_arrays + output_arrays, names=column_names
                )
                offset += len(rows)

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )


def iter_kernel_inputs(batches: Iterable[pa.RecordBatch]) -> Rows:
    """Yield each row's values as :func:`apply_kernel` passes them, for per-partition aggregation."""
    for batch in batches:
        yield from zip(*map(_iter_row_values, batch.columns))


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of parent row indices and elements."""
    return pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy()


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length lists as a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _iter_row_values(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return (value.as_py() for value in column)
    values = column.values
    if pa.types.is_struct(values.type):
        field_arrays = [
            child.to_numpy(zero_copy_only=False) for child in values.flatten()
        ]
        flat_values = np.asarray(
            np.rec.fromarrays(field_arrays, names=values.type.names)
        )
    else:
        flat_values = values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    validity = column.is_valid().to_pylist()
    return (
        flat_values[start:end] if valid else None
        for start, end, valid in zip(offsets, offsets[1:], validity)
    )


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group ``items`` into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def row_bytes(row: Sequence) -> int:
    """Estimate the in-memory size of a row's values, in bytes."""
    return sum(
        len(value) if isinstance(value, bytes | str) else getattr(value, "nbytes", 8)
        for value in row
    )

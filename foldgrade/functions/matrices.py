"""Serialization, contact extraction and greyscale conversion for a single contact map."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps are serialized as row-major little-endian 64-bit floats without a header.
STORAGE_DTYPE = np.dtype("<f8")

# Grey levels per unit of weight, and the level at which they saturate.
GREY_PER_WEIGHT = 10
WHITE = 255

# Residues with a smaller sequence separation are close in any fold, so they don't count as contacts.
MIN_SEPARATION = 6


def serialize_matrix(weights: np.ndarray) -> bytes:
    """Serialize a matrix to the binary storage format."""
    return weights.astype(STORAGE_DTYPE, copy=False).tobytes()


def serialize_matrix_text(text: str) -> bytes:
    """Parse a matrix of whitespace-separated numbers and serialize it to the binary storage format.

    Arrow parses ASCII decimals without creating a Python object per value. Other text falls back to Python.
    """
    tokens = pc.ascii_split_whitespace(pa.scalar(text.strip(), pa.string())).values
    try:
        return serialize_matrix(tokens.cast(pa.float64()).to_numpy())
    except pa.ArrowInvalid:
        return serialize_matrix(np.array(text.split(), np.float64))


def deserialize_matrix(data: bytes | None) -> tuple[np.ndarray | None, str | None]:
    """Return ``(matrix, None)`` for a valid square matrix, or ``(None, reason)`` if validation fails."""
    if data is None:
        return None, "missing"
    size = isqrt(len(data) // STORAGE_DTYPE.itemsize)
    if size == 0 or size * size * STORAGE_DTYPE.itemsize != len(data):
        return None, "bad_length"
    matrix = np.frombuffer(data, STORAGE_DTYPE).reshape(size, size)
    return (matrix, None) if np.isfinite(matrix).all() else (None, "not_finite")


def contacts(matrix: np.ndarray) -> np.ndarray:
    """Return the sorted row-major indices of positive weights at least ``MIN_SEPARATION`` above the diagonal."""
    flat_indices = np.flatnonzero(matrix > 0).astype(np.int32)
    return flat_indices[diagonal_offsets(flat_indices, len(matrix)) >= MIN_SEPARATION]


def diagonal_offsets(flat_indices: np.ndarray, size: int) -> np.ndarray:
    """Return the diagonal offset (column minus row) of each row-major index."""
    rows, columns = np.divmod(flat_indices, size)
    return columns - rows


def to_grey_levels(matrix: np.ndarray) -> np.ndarray:
    """Convert weights to 8-bit grey levels: scale, cast to float32, clamp and floor."""
    with np.errstate(over="ignore"):
        scaled = (matrix * GREY_PER_WEIGHT).astype(np.float32)
    return scaled.clip(0, WHITE).astype(np.uint8)

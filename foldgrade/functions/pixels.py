"""Fixed-length feature extraction for greyscale images."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from foldgrade.functions.matrices import WHITE

# A batch of responses fits in the CPU cache. It consists of chunks of patches, each from a single image.
_PATCH_BATCH_SIZE = 1024
_PATCHES_PER_CHUNK = 32
_MAX_STACK_PIXELS = 1 << 18


def filter_responses(
    pixels: np.ndarray, kernels: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return each 3 x 3 filter's ReLU responses, summed over the image and divided by its height."""
    return all_filter_responses([pixels], kernels, biases)[0]


def all_filter_responses(
    images: Sequence[np.ndarray], kernels: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return one row of :func:`filter_responses` per image, convolving same-shaped images as a stack.

    The summation order within an image is fixed, so its result doesn't depend on the other images.
    """
    indices_by_shape = defaultdict(list)
    for index, image in enumerate(images):
        indices_by_shape[image.shape].append(index)
    features = np.empty((len(images), len(biases)))
    for (height, width), indices in indices_by_shape.items():
        stack_size = _MAX_STACK_PIXELS // (height * width) + 1
        for batch in (
            indices[start : start + stack_size]
            for start in range(0, len(indices), stack_size)
        ):
            features[batch] = (
                _sum_stack_responses(
                    np.array([images[i] for i in batch]), kernels, biases
                )
                / height
            )
    return features


def _sum_stack_responses(
    stack: np.ndarray, kernels: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Sum the filter responses of each image in a stack of same-shaped images.

    Contact maps are sparse, and an all-zero patch's response depends only on the bias, so only nonzero
    patches are multiplied. Each image's patches are padded to whole chunks with zero-response patches.
    """
    patches = _extract_patches(stack).reshape(9, -1)
    is_nonzero = np.bitwise_or.reduce(patches) > 0
    nonzero_counts = np.count_nonzero(is_nonzero.reshape(len(stack), -1), axis=1)
    chunk_counts = nonzero_counts // _PATCHES_PER_CHUNK + 1
    chunk_starts = np.cumsum(chunk_counts) - chunk_counts
    padded_size = (
        -(-chunk_counts.sum() * _PATCHES_PER_CHUNK // _PATCH_BATCH_SIZE)
        * _PATCH_BATCH_SIZE
    )
    offsets = chunk_starts * _PATCHES_PER_CHUNK - (
        np.cumsum(nonzero_counts) - nonzero_counts
    )
    patch_indices = np.full(padded_size, -1)
    patch_indices[
        np.repeat(offsets, nonzero_counts) + np.arange(nonzero_counts.sum())
    ] = np.flatnonzero(is_nonzero)
    # The tenth row is the constant input for the bias term.
    packed = np.vstack(
        [patches.take(patch_indices, axis=1), np.ones(padded_size, np.uint8)]
    ) * (patch_indices >= 0)

    weights = np.vstack([kernels.T / WHITE, biases])
    responses, zeros = np.zeros((2, _PATCH_BATCH_SIZE, len(biases)))
    responses_by_chunk = responses.reshape(_PATCHES_PER_CHUNK, -1, len(biases))
    batches = packed.reshape(
        10, -1, responses_by_chunk.shape[1], _PATCHES_PER_CHUNK
    ).transpose(1, 0, 3, 2)
    chunk_sums = np.empty((len(batches), *responses_by_chunk.shape[1:]))
    for batch, batch_sums in zip(batches, chunk_sums):
        np.matmul(
            batch.astype(np.float64, order="C").reshape(10, -1).T,
            weights,
            out=responses,
        )
        np.maximum(responses, zeros, out=responses)
        responses_by_chunk.sum(axis=0, out=batch_sums)
    zero_patch_sums = np.outer(stack[0].size - nonzero_counts, np.maximum(biases, 0))
    return zero_patch_sums + np.add.reduceat(
        chunk_sums.reshape(-1, len(biases))[: chunk_counts.sum()], chunk_starts
    )


def row_responses(
    pixels: np.ndarray, kernels: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return each pixel row's contribution to :func:`filter_responses`, with shape (filters, height)."""
    (height, width), patches = pixels.shape, _extract_patches(pixels)
    rows_per_batch = _PATCH_BATCH_SIZE // width + 1
    batches = (
        patches[:, top : top + rows_per_batch].reshape(9, -1)
        for top in range(0, height, rows_per_batch)
    )
    responses = (
        _relu_responses(batch, kernels, biases).reshape(len(biases), -1, width)
        for batch in batches
    )
    return np.hstack([batch.sum(axis=2) for batch in responses]) / height


def _extract_patches(pixels: np.ndarray) -> np.ndarray:
    """Return each pixel's zero-padded 3 x 3 neighbourhood as nine shifted copies of the image or stack."""
    *batch_dims, height, width = pixels.shape
    padded = np.zeros((*batch_dims, height + 2, width + 2), np.uint8)
    padded[..., 1:-1, 1:-1] = pixels
    return np.array(
        [
            padded[..., dy : dy + height, dx : dx + width]
            for dy in range(3)
            for dx in range(3)
        ]
    )


def _relu_responses(
    patches: np.ndarray, kernels: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    responses = kernels @ (patches / WHITE)
    responses += biases[:, None]
    return np.maximum(responses, 0, out=responses)


def grid_means(pixels: np.ndarray, cells: int) -> np.ndarray:
    """Return the mean brightness (0 to 1) of each cell in a ``cells`` x ``cells`` grid, in row-major order.

    A pixel that straddles a cell boundary counts towards both cells, so no cell is empty.
    """
    rows, columns = (_cell_membership_matrix(length, cells) for length in pixels.shape)
    cell_sizes = np.outer(rows.sum(axis=1), columns.sum(axis=1))
    return (rows @ pixels @ columns.T / cell_sizes / WHITE).ravel()


def _cell_membership_matrix(length: int, cells: int) -> np.ndarray:
    offsets = np.arange(length) * cells - np.arange(cells)[:, None] * length
    return ((-cells < offsets) & (offsets < length)).astype(np.float64)


def resized(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize to a float32 image with bilinear resampling. Every source pixel contributes when downsampling."""
    rows = _triangle_filter_weights(pixels.shape[0], height)
    columns = _triangle_filter_weights(pixels.shape[1], width)
    return rows @ pixels.astype(np.float32) @ columns.T


def _triangle_filter_weights(source_size: int, target_size: int) -> np.ndarray:
    scale = source_size / target_size
    centres = (np.arange(target_size)[:, None] + 0.5) * scale - 0.5
    weights = np.maximum(
        1 - np.abs(np.arange(source_size) - centres) / max(scale, 1), 0
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)

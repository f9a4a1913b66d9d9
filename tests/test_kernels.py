"""Unit tests for the array kernels, run without Spark."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from foldgrade.functions import arrow, geometry, graphs, matrices, pixels, png
from tests import brute_force
from tests.png_files import assemble_png, encode_chunk, read_png, write_png
from tests.support import random_walk

settings.register_profile("kernels", deadline=None, database=None)
settings.load_profile("kernels")

pixel_arrays = arrays(np.uint8, array_shapes(min_dims=2, max_dims=2, max_side=19))
finite_maps = st.integers(1, 6).flatmap(
    lambda size: arrays(
        np.float64,
        (size, size),
        elements=st.floats(allow_nan=False, allow_infinity=False),
    )
)


def test_flatten_list_column_indexes_rows_across_chunks():
    row_indices, elements = arrow.flatten_list_column(
        pa.chunked_array([[[1, 2, 3], [4]], [[], [5, 6]]])
    )
    assert row_indices.tolist() == [0, 0, 0, 1, 3, 3] and elements.tolist() == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_matrices_serialize_as_little_endian_doubles():
    expected_hex = "0000000000000000 000000000000f43f 000000000000f43f 0000000000003e40"
    assert matrices.serialize_matrix(
        np.array([[0, 1.25], [1.25, 30]])
    ) == bytes.fromhex(expected_hex)


@given(finite_maps)
def test_matrix_serialization_round_trip(matrix):
    deserialized, reject_reason = matrices.deserialize_matrix(
        matrices.serialize_matrix(matrix)
    )
    assert reject_reason is None and deserialized.tobytes() == matrix.tobytes()


def test_grey_levels_are_downcast_before_flooring():
    weights = np.array([-1, 0, 0.19, 0.7, 1.25, 25.49, 25.5, 30, 0.29999999999, 1e308])
    assert matrices.to_grey_levels(weights).tolist() == [
        0,
        0,
        1,
        7,
        12,
        254,
        255,
        255,
        3,
        255,
    ]


@given(pixel_arrays)
def test_reference_decoder_reads_encoded_png(image):
    assert np.array_equal(read_png(png.encode(image)), image)


@given(pixel_arrays, st.lists(st.integers(0, 4), min_size=1, max_size=6), st.booleans())
def test_decodes_png_from_reference_encoder(image, filters, interlace):
    assert np.array_equal(png.decode(write_png(image, filters, interlace)), image)


@given(
    st.lists(
        st.tuples(pixel_arrays, st.lists(st.integers(0, 4), min_size=1), st.booleans()),
        max_size=5,
    )
)
def test_batch_decode_handles_files_independently(png_specs):
    contents = [
        content for spec in png_specs for content in (write_png(*spec), b"no image")
    ]
    decoded = list(png.decode_all(contents))
    assert decoded[1::2] == [None] * len(png_specs)
    assert all(
        np.array_equal(actual, image)
        for actual, (image, *_) in zip(decoded[::2], png_specs, strict=True)
    )


def test_image_features_are_independent_of_batch():
    rng = np.random.default_rng(0)
    kernels = rng.normal(size=(5, 9))
    biases = rng.normal(size=5)
    shapes = [(1, 1), (7, 3), *[(40, 40)] * 200, (600, 600), (7, 3)]
    images = [
        rng.integers(0, 256, shape, np.uint8) * (rng.random(shape) < 0.2)
        for shape in shapes
    ]
    images.append(np.zeros((40, 40), np.uint8))
    for image, features in zip(
        images, pixels.all_filter_responses(images, kernels, biases), strict=True
    ):
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(image / 255, 1), (3, 3)
        ).reshape(-1, 9)
        assert np.allclose(
            features,
            np.maximum(windows @ kernels.T + biases, 0).sum(axis=0) / len(image),
        )
        assert np.array_equal(features, pixels.filter_responses(image, kernels, biases))


def test_decode_rejects_truncated_or_bit_flipped_png():
    content = write_png([[0, 12], [128, 255]])
    for offset in range(len(content)):
        assert png.decode(content[:offset]) is None
        assert (
            png.decode(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
            is None
        )


# Synthetic files that have correct checksums but are deliberately invalid.
INVALID_FILES = {
    "colour": assemble_png(1, 1, bytes(4), colour=2),
    "16 bits": assemble_png(1, 1, bytes(3), depth=16),
    "no width": assemble_png(0, 1, bytes(1)),
    "too little data": assemble_png(2, 2, bytes(5)),
    "too much data": assemble_png(2, 2, bytes(7)),
    "unknown filter": assemble_png(1, 1, b"\x05\x00"),
    "unknown interlacing": assemble_png(1, 1, bytes(2), interlace=2),
    "enormous claim": assemble_png(2**32 - 1, 2**32 - 1, bytes(2)),
    "unknown critical chunk": assemble_png(1, 1, bytes(2))[:-12]
    + encode_chunk(b"WHAT")
    + encode_chunk(b"IEND"),
}


@pytest.mark.parametrize("flaw", INVALID_FILES)
def test_decode_rejects_invalid_png(flaw):
    assert png.decode(INVALID_FILES[flaw]) is None


@given(pixel_arrays, st.integers(1, 9))
def test_grid_means(image, grid_size):
    assert np.allclose(
        pixels.grid_means(image, grid_size), brute_force.grid_features(image, grid_size)
    )


def test_uniform_image_has_equal_grid_means():
    assert len(set(pixels.grid_means(np.full((13, 5), 77, np.uint8), 8))) == 1


def test_resizing_interpolates_and_averages():
    ramp = np.array([[0, 100]], np.uint8)
    assert np.allclose(pixels.resized(ramp, 2, 4), [[0, 25, 75, 100]] * 2)
    assert np.allclose(pixels.resized(ramp, 1, 1), 50)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_close_pairs_are_exact_at_cutoff_distance(count, inclusive):
    coords_tenths = (
        np.random.default_rng(count).integers(0, 12, (count, 3)) * 9 + 9_000_001
    )
    squared_distances = {
        (a, b): ((coords_tenths[a] - coords_tenths[b]) ** 2).sum()
        for a, b in combinations(range(count), 2)
    }
    expected = [
        pair for pair, value in squared_distances.items() if value < 45**2 + inclusive
    ]
    left_indices, right_indices = geometry.find_close_pairs(
        coords_tenths / 10, 4.5, inclusive=inclusive
    )
    assert (
        sorted(tuple(sorted(pair)) for pair in zip(left_indices, right_indices))
        == expected
    )


def test_gdt_counts_match_brute_force_on_long_chain():
    rng = np.random.default_rng(1)
    fixed = random_walk(rng, 470)
    moving = fixed + rng.normal(0, 0.4, fixed.shape).cumsum(axis=0)
    assert geometry.gdt_counts(moving, fixed).sum() == brute_force.gdt_total(
        moving, fixed
    )


@given(st.sets(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_component_roots(edges):
    roots = graphs.component_roots(25, *np.array(list(edges), int).reshape(-1, 2).T)
    for component in brute_force.components(
        range(25), lambda a, b: (a, b) in edges or (b, a) in edges
    ):
        assert {roots[node] for node in component} == {min(component)}

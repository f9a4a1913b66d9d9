"""Tests for counting residue pairs per distance bin. All structures are synthetic."""

from collections import Counter
from itertools import combinations
from math import isqrt

import numpy as np
import pytest

from foldgrade.functions import geometry
from foldgrade.operators.pair_potential import (
    LAST_BIN,
    MIN_SEPARATION,
    _count_trace_pairs,
    count_residue_pairs,
)
from tests.support import assert_rows_equal, at, create_input_df, make_ca_trace_text


def count_pairs_per_bin(points) -> dict[int, int]:
    trace = np.rec.fromarrays(
        [*np.array(points, float).T, ["ALA"] * len(points)], names="x,y,z,name"
    )
    _, bins, counts = _count_trace_pairs(trace)
    return dict(zip(bins.tolist(), counts.tolist()))


def test_only_distances_at_bin_edges_are_recomputed(monkeypatch):
    compared_edges = []
    original_compare = geometry.compare_distances

    def spy_compare(first, second, edge):
        compared_edges.extend([edge] * len(first))
        return original_compare(first, second, edge)

    monkeypatch.setattr(geometry, "compare_distances", spy_compare)
    assert count_pairs_per_bin([(x, 0, 0) for x in (1.1, 2.3, 0, 4.1, 9.6)]) == {
        3: 1,
        7: 1,
        8: 1,
    }
    assert compared_edges == [3]


@pytest.mark.parametrize("offset", [0, 100, 9_000_300])
def test_distances_on_and_near_bin_edges_match_integer_arithmetic(offset):
    rng = np.random.default_rng(0)
    scaled_coords = (
        offset + 1_000 * rng.integers(0, 13, (120, 3)) + (rng.random((120, 3)) < 0.2)
    )
    expected = Counter(
        min(
            isqrt(int(((scaled_coords[i] - scaled_coords[j]) ** 2).sum())) // 1_000,
            LAST_BIN,
        )
        for i, j in combinations(range(120), 2)
        if j - i >= MIN_SEPARATION
    )
    assert count_pairs_per_bin(scaled_coords / 1_000) == expected


def test_handles_null_empty_short_and_duplicate_files(spark):
    body = make_ca_trace_text([(0, 0, 0)] * 3 + [(3, 4, 0)])
    files = [
        ("null", None),
        ("empty", ""),
        ("short", make_ca_trace_text([(0, 0, 0)] * 3)),
        (None, body),
    ]
    files += [
        ("twice", body),
        ("twice", body),
        ("far", make_ca_trace_text([(20 * n, 0, 0) for n in range(4)])),
    ]
    result_df = count_residue_pairs(
        create_input_df(spark, "structure_files", [(*file, at(0)) for file in files])
    )
    expected = [(None, 5, 1), ("twice", 5, 1), ("twice", 5, 1), ("far", LAST_BIN, 1)]
    assert_rows_equal(result_df.select("object_key", "bin", "n"), expected)

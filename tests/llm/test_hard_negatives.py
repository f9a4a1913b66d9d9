"""Test hard-negative mining against a brute-force search. All vectors are synthetic."""

from fractions import Fraction
from itertools import zip_longest
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldgrade.llm import queries
from foldgrade.llm.anchor_tree import AnchorTree, TreeSearch, VectorBatch
from foldgrade.llm.hard_negatives import MiningConfig, mine_hard_negatives
from foldgrade.session import create_small_df
from tests.support import assert_rows_equal, data_dir, read_table_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_triples(
    rows: list[tuple], anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(floor(config.scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(isfinite(x) and x < 1e20 for x in vector)
    }
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            {
                (
                    -sum(
                        a * b
                        for a, b in zip_longest(anchor_vector, vector, fillvalue=0)
                    ),
                    vec_id,
                    label == anchor_label,
                )
                for vec_id, vector, label in valid_rows
                if vec_id != anchor_id
            }
        )
        for positive_distance, positive_id, _ in [row for row in ranked if row[2]][
            : config.positives
        ]:
            low, high = (
                config.highest * positive_distance,
                config.lowest * positive_distance,
            )
            in_window = [row for row in ranked if not row[2] and low <= row[0] <= high]
            for rank, (negative_distance, negative_id, _) in enumerate(
                in_window[: config.negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        -positive_distance,
                        -negative_distance,
                    )
                )
    return triples


def run_mining(spark, rows: list[tuple], anchor_stride: int, *args):
    return mine_hard_negatives(
        create_small_df(spark, rows, SCHEMA),
        F.col("vec_id") % anchor_stride == 0,
        *args,
    )


def make_clustered_embeddings(
    rng: np.random.Generator, count: int, noise_std: float
) -> np.ndarray:
    return rng.normal(size=(8, 16))[rng.integers(0, 8, count)] + rng.normal(
        0, noise_std, (count, 16)
    )


@pytest.mark.parametrize("values_per_block", [1 << 20, 2_000])
def test_matches_brute_force_with_skewed_labels_and_vectors(spark, values_per_block):
    rng = np.random.default_rng(0)
    vectors = make_clustered_embeddings(rng, 600, 0.05)
    labels = rng.choice([0, 0, 0, 1, 2, 3], 600)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-100, 500), vectors.tolist(), labels.tolist()))
    expected = brute_force_triples(rows, 10)
    assert len(expected) > 1_000
    assert_rows_equal(
        run_mining(spark, rows, 10, MiningConfig(), values_per_block), expected
    )


def test_window_bounds_are_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {0: 1, 1: 100, 2: 91, 3: 90, 4: 90, 5: 30, 6: 29}
    rows = [
        (vec_id, [float(score)], int(vec_id > 1)) for vec_id, score in scores.items()
    ]
    expected = [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 90), (0, 1, 3, 5, 100, 30)]
    assert_rows_equal(run_mining(spark, rows, 100, MiningConfig(scale=1)), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, rng.integers(-2, 3, n % 5).astype(float).tolist(), n % 3) for n in range(60)
    ]
    rows += [
        *rows[:9],
        (4, [9.0], 2),
        (None, [1.0], 0),
        (62, None, 0),
        (64, [1.0], None),
    ]
    rows += [
        (66 + 2 * n, [1.0, invalid], 0)
        for n, invalid in enumerate([None, nan, inf, -inf, 1e30])
    ]
    # These rows produce scores too large for a float to represent exactly.
    rows += [(100 + n, [2e9 - n * 1e8 + 1, 1.0], n % 2) for n in range(9)]
    config = MiningConfig(3, 4, Fraction(0), Fraction(1), scale=1)
    df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "vec_id % 2 AS id", "'x' AS vector", "1 AS rank"
    )
    assert_rows_equal(
        mine_hard_negatives(df, F.col("id") == 0, config),
        brute_force_triples(rows, 2, config),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0)],
        [(0, [], 0)],
        [(0, [1.0], 0), (1, [-1.0], 0), (3, [-0.5], 1)],
    ],
)
def test_no_triples_for_empty_input_no_anchor_no_positive_or_negative_score(
    spark, rows
):
    assert_rows_equal(run_mining(spark, rows, 2), [])


def test_tree_prunes_most_dot_products_for_clustered_anchors():
    rng = np.random.default_rng(2)
    matrix = np.floor(256 * make_clustered_embeddings(rng, 4_000, 0.003)).astype(int)
    labels = rng.integers(0, 4, 4_000)
    ids, anchors = np.arange(4_000), slice(0, 400)
    tree = AnchorTree.span(VectorBatch(ids[anchors], labels[anchors], matrix[anchors]))
    windows = [
        [MiningConfig().window(int(vector @ vector))] for vector in matrix[anchors]
    ]
    search = TreeSearch(tree, windows, 10, same_label=False)
    for batch in np.split(ids, 8):
        search.add(VectorBatch(batch, labels[batch], matrix[batch]))
    assert search.n_scored < 0.15 * 400 * 4_000
    for anchor, [(low, high)] in enumerate(windows):
        scores = matrix @ matrix[anchor]
        in_window = ids[(labels != labels[anchor]) & (low <= scores) & (scores <= high)]
        assert (
            search.shortlists[anchor].ids.tolist()
            == sorted(in_window, key=lambda row: -scores[row])[:10]
        )


def test_hard_negatives_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(row.values()) for row in read_table_rows(folder, "embeddings")]
    assert_rows_equal(
        queries.hard_negatives(spark, folder), brute_force_triples(rows, 100)
    )

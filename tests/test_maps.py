"""Tests for contact map queries that can't be expressed in SQL, checked against brute-force references."""

import tracemalloc
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from foldgrade.functions import graphs
from foldgrade.operators import consensus, families, keys, maps
from foldgrade.plans import maps as plans
from foldgrade.plans import maps_sql, scores
from foldgrade.session import create_small_df
from foldgrade.sources.inputs import read_table
from tests import brute_force
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    create_input_df,
    make_contact_map,
    packed,
    collect_rows,
    read_table_rows,
)


def test_unpack_and_repack_round_trips_stored_bytes(spark, data):
    unpacked_df = plans.unpack_contact_maps(spark, data).filter("reject_reason IS NULL")
    repacked = [
        (candidate_id, packed(weights))
        for candidate_id, weights in collect_rows(
            unpacked_df.select("candidate_id", "weights")
        )
    ]
    expected = [
        (row["candidate_id"], row["contact_map"])
        for row in brute_force.sound_rows(data)
    ]
    assert_rows_equal(repacked, expected)


def test_contact_graph_components(spark, data):
    expected = []
    for row in brute_force.sound_rows(data):
        adjacency = np.triu(row["matrix"] >= 1, 3)
        adjacency = (adjacency | adjacency.T).tolist()
        sizes = [
            len(component)
            for component in brute_force.components(
                range(row["side"]), lambda a, b: adjacency[a][b]
            )
        ]
        expected.append(
            (
                row["candidate_id"],
                row["side"],
                len(sizes) - sizes.count(1),
                sizes.count(1),
                max(sizes),
            )
        )
    assert_rows_equal(plans.contact_graph_components(spark, data), expected)


def test_residue_centrality(spark, data):
    expected = []
    for row in brute_force.sound_rows(data):
        n = row["side"]
        weights = row["matrix"].clip(0) * (1 - np.eye(n))
        transitions = np.array(
            [
                edges / edges.sum() if edges.any() else np.full(n, 1 / n)
                for edges in weights
            ]
        )
        pagerank = np.full(n, 1 / n)
        for _ in range(20):
            pagerank = 0.15 / n + 0.85 * (pagerank[:, None] * transitions).sum(axis=0)
        expected.append((row["candidate_id"], n, pagerank))
    assert_rows_equal(plans.residue_centrality(spark, data), expected)


def assert_quantile(
    values: np.ndarray, percentile: int, count: int, actual: float, slack: float
):
    assert count == len(values) and actual in values
    assert (values <= actual).mean() >= percentile / 100 - slack
    assert (values < actual).mean() <= percentile / 100 + slack


def test_weight_quantiles(spark, data):
    weights = np.concatenate(
        [row["matrix"][row["matrix"] > 0] for row in brute_force.sound_rows(data)]
    )
    rows = collect_rows(plans.approx_weight_quantiles(spark, data))
    assert sorted(row[0] for row in rows) == [1, 10, 25, 50, 75, 90, 99]
    for row in rows:
        assert_quantile(weights, *row, slack=0.002)


def test_score_quantiles(spark, data):
    scores_by_source = defaultdict(list)
    for row in read_table_rows(data, "stored_candidates"):
        if (
            row["protein_id"] is not None
            and row["score"] is not None
            and 0 <= row["score"] <= 100
        ):
            scores_by_source[row["candidate_source"]].append(row["score"])
    rows = collect_rows(scores.approx_score_quantiles(spark, data))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(source, p) for source in scores_by_source for p in (5, 25, 50, 75, 95)],
    )
    for source, *quantile in rows:
        assert_quantile(np.array(scores_by_source[source]), *quantile, slack=0.005)


def test_contact_diversity(spark, data):
    ids = defaultdict(list)
    contacts = defaultdict(list)
    for (protein_id, _), rows in brute_force.group_candidates(data).items():
        for row in rows:
            ids[row["candidate_source"]].append(row["candidate_id"])
            contacts[row["candidate_source"]] += [
                (protein_id, pair) for pair in row["contacts"]
            ]
    rows = collect_rows(plans.approx_contact_diversity(spark, data))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(source, len(ids[source]), len(contacts[source])) for source in ids],
    )
    for source, _, _, distinct_ids, distinct_contacts in rows:
        assert distinct_ids == pytest.approx(len(set(ids[source])), rel=0.05)
        assert distinct_contacts == pytest.approx(len(set(contacts[source])), rel=0.05)


def test_duplicates_do_not_change_high_cardinality_diversity_estimate(spark):
    rows = [(f"c{n}", f"T{n}", packed(np.ones((60, 60))), None, 1.0) for n in range(60)]
    without_duplicates, with_duplicates = (
        maps.estimate_contact_diversity(
            create_input_df(spark, "stored_candidates", input_rows)
        )
        .first()
        .distinct_contacts
        for input_rows in (rows, rows[::-1] + rows[:25])
    )
    assert (
        without_duplicates
        == with_duplicates
        == pytest.approx(60 * 54 * 55 / 2, rel=0.05)
    )


def test_reweighted_consensus_score(spark, data):
    assert_rows_equal(
        plans.reweighted_consensus_score(spark, data),
        brute_force.compute_reweighted_rows(data),
    )


def test_structure_clusters(spark, data):
    assert_rows_equal(
        plans.structure_clusters(spark, data), brute_force.compute_families(data)
    )


@pytest.fixture(scope="module")
def popular(spark, tmp_path_factory):
    """Build a dataset skewed by target, with noisy folds, a long similarity chain, duplicates and empty maps."""
    rng = np.random.default_rng(11)
    pairs = [(i, j) for i in range(20) for j in range(i + 6, 20)]
    folds = [rng.permutation(len(pairs))[:12] for _ in range(3)]

    def make_noisy_map(fold) -> bytes:
        pair_indices = [
            *fold[rng.random(12) < rng.uniform(0.3, 1)],
            *rng.integers(0, len(pairs), 2),
        ]
        return make_contact_map(20, [pairs[k] for k in pair_indices])

    models = [
        *[(f"m{n}", "hot", make_noisy_map(folds[n % 3])) for n in range(240)],
        *[(f"m{n}", "warm", make_noisy_map(folds[0])) for n in range(50)],
        *[
            (f"chain{n}", "hot", make_contact_map(20, pairs[n : n + 4]))
            for n in range(60)
        ],
        *[
            (f"copy{n // 2}", "hot", make_contact_map(20, pairs[70:75]))
            for n in range(80)
        ],
        *[(f"blank{n}", "hot", make_contact_map(20, [])) for n in range(5)],
        *[
            ("m0", "hot", make_noisy_map(folds[1])),
            ("m0", "hot", make_contact_map(7, [(0, 6)])),
            ("m1", "hot", None),
        ],
        *[(f"m{n}", "cold", make_noisy_map(folds[0])) for n in range(4)],
    ]
    return append_rows(
        tmp_path_factory.mktemp("popular"),
        stored_candidates=[(*m, "casp8", 1.0) for m in models],
    )


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(Fraction(3, 5), 8), (Fraction(3, 5), 200), (Fraction(2, 5), 16)],
)
def test_families_are_exact_when_target_is_split_into_blocks(
    spark, popular, similarity, block
):
    result_df = families.cluster_fold_families(
        read_table(spark, popular, "stored_candidates"), similarity, block
    )
    assert_rows_equal(
        result_df, brute_force.compute_families(popular, *similarity.as_integer_ratio())
    )


def test_families_are_exact_when_hot_keys_exceed_broadcast_limit(
    spark, popular, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(families, "_SETS_AT_ONCE", 7)
    monkeypatch.setattr(graphs, "_MEMBERS_AT_ONCE", 5)
    result_df = families.cluster_fold_families(
        read_table(spark, popular, "stored_candidates"), block=8
    )
    assert_rows_equal(result_df, brute_force.compute_families(popular))


def test_reweighting_across_tasks_matches_brute_force(spark, popular):
    result_df = consensus.compute_reweighted_agreement(
        read_table(spark, popular, "stored_candidates"), maps_per_task=40
    )
    assert_rows_equal(result_df, brute_force.compute_reweighted_rows(popular))


def test_consensus_matches_sql_when_target_is_split_into_slices(spark, popular):
    contacts_df = consensus.extract_candidate_contacts(
        read_table(spark, popular, "stored_candidates")
    )
    result_df = consensus.with_peer_consensus(contacts_df, rows_per_slice=20)
    assert_matches_sql(result_df, maps_sql.CONSENSUS_QUALITY_SCORE, popular)


def test_prefix_bucket_fanout_is_far_below_prefix_length(spark):
    rng = np.random.default_rng(0)
    rows = [
        ("T1", 99, sorted(rng.choice(700, 600, replace=False).tolist()), n)
        for n in range(60)
    ]
    contact_sets_df = create_small_df(
        spark, rows, "protein_id STRING, side INT, contacts ARRAY<INT>, family BIGINT"
    )
    assert families._explode_prefix_buckets(
        contact_sets_df, families.SIMILARITY
    ).count() < 10 * len(rows)


@pytest.mark.parametrize("is_one_table", [True, False])
def test_spanning_forest_memory_is_bounded_for_full_block_of_similar_models(
    is_one_table,
):
    block_size = families.MODELS_PER_BLOCK
    contacts = [
        [*range(n % 2 * 20, n % 2 * 20 + 20), 100 + n] for n in range(block_size)
    ]
    models = pa.table({"family": np.arange(block_size), "contacts": contacts})
    tracemalloc.start()
    try:
        forest = families._spanning_forest(
            models, models if is_one_table else models[:], families.SIMILARITY
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert forest.to_pylist() == [{"a": n, "b": n % 2} for n in range(2, block_size)]
    assert peak_bytes < 64 << 20

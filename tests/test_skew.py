"""Tests that skew handling distributes hot keys without changing results."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foldgrade.operators import keys
from foldgrade.operators.candidates import join_candidates_with_scores
from foldgrade.operators.components import connected_components
from foldgrade.operators.reports import parse_reports
from foldgrade.operators.skew import SaltingPlan, cogroup_in_tiles, with_running_total
from foldgrade.session import create_small_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_input_df,
    capture_physical_plans,
    make_report_text,
    collect_rows,
)


@pytest.fixture
def rows(spark):
    skewed_keys = (
        ["hot"] * 900 + ["warm"] * 150 + [None] * 200 + [f"cold{n}" for n in range(50)]
    )
    return create_small_df(
        spark, [(key, 1) for key in skewed_keys], "key STRING, value INT"
    )


def test_duplicate_rows_are_salted_evenly(rows):
    bucket_sizes = Counter(
        collect_rows(
            SaltingPlan.measure(rows, ["key"], 100)
            .deal(rows)
            .filter("key = 'hot'")
            .select("slice")
        )
    )
    assert len(bucket_sizes) == 9 and max(bucket_sizes.values()) < 140


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_salted_join_matches_unsalted_join(
    spark, rows, how, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_rows_equal(
        SaltingPlan.measure(rows, ["key"], 100).hot, [("hot", 9), ("warm", 2)]
    )
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("warm", "c"),
        ("cold3", "d"),
        (None, "e"),
        ("unused", "f"),
    ]
    lookup_df = create_small_df(spark, lookup_rows, "key STRING, note STRING")
    joined_df = SaltingPlan.for_join(rows, ["key"], 100).join(rows, lookup_df, how=how)
    assert_rows_equal(joined_df, collect_rows(rows.join(lookup_df, "key", how)))


def test_tiled_cogroup_emits_each_pair_once_with_bounded_tile_size(spark):
    left_df = spark.range(200).selectExpr("IF(id < 150, 0, id) AS key", "id")
    right_df = spark.range(200).selectExpr("IF(id < 90, 0, id) AS key", "id")

    def cross_join(a: pa.Table, b: pa.Table) -> pa.Table:
        assert max(len(a), len(b)) < 60
        pairs = [(x, y) for x in a["id"].to_pylist() for y in b["id"].to_pylist()]
        return pa.table(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    pairs_df = cogroup_in_tiles(left_df, right_df, ["key"], 30).applyInArrow(
        cross_join, "a BIGINT, b BIGINT"
    )
    assert_rows_equal(
        pairs_df,
        [(a, b) for a in range(150) for b in range(90)]
        + [(n, n) for n in range(150, 200)],
    )


def test_running_totals_span_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(2000).selectExpr(
        "IF(id % 3 = 0, id % 7, 0) AS key", "hash(id) AS place", "id % 5 AS n"
    )
    expected_df = df.selectExpr(
        "key",
        "place",
        "sum(n) OVER (PARTITION BY key ORDER BY place) - n",
        "sum(n) OVER (PARTITION BY key)",
    )
    actual_df = with_running_total(df, ["key"], ["place"], "n")
    assert_rows_equal(
        actual_df.select("key", "place", "below", "total"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components(spark, edges_per_task):
    rng = np.random.default_rng(5)
    edges = {
        *[(n, n + 1) for n in range(120)],
        *[(200, leaf) for leaf in range(200, 260)],
        *map(tuple, rng.integers(300, 400, (50, 2)).tolist()),
    }
    actual = defaultdict(set)
    components_df = connected_components(
        create_small_df(spark, edges, "a BIGINT, b BIGINT"), edges_per_task
    )
    for node, component_id in collect_rows(components_df.select("node", "component")):
        actual[component_id].add(node)
    expected = brute_force.components(
        sum(edges, ()), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in members for component_id, members in actual.items())


def test_hot_key_detection_uses_row_weights(rows):
    salting_plan = SaltingPlan.measure(
        rows, ["key"], 500, weight="IF(key = 'cold7', 1200, 1)"
    )
    assert_rows_equal(salting_plan.hot, [("hot", 2), ("cold7", 3)])


def test_candidate_score_join_uses_aqe_skew_join(spark, settings):
    for name in (
        "adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ):
        settings(f"spark.sql.{name}", "1k")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "concat(id, '/structures/casp8/T1/', IF(id < 30, id, 0)) AS object_key"
    manifest_df = spark.range(20_000).selectExpr(
        key_expr, "'casp8' AS edition", "timestamp(NULL) AS listed_at"
    )
    reports = [
        (f"scores/casp8/T1/{n}.lga", "casp8", make_report_text(50), None)
        for n in range(30)
    ]
    scored_df = join_candidates_with_scores(
        manifest_df, parse_reports(create_input_df(spark, "score_reports", reports))
    )
    assert "skew=true" in capture_physical_plans(spark, scored_df.collect)[0]

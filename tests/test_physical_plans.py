"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from foldgrade.cli import get_builtin_queries
from foldgrade.jobs import extract
from foldgrade.operators import images, keys
from foldgrade.sources import inputs
from foldgrade.sources.listing import update_index
from foldgrade.sources.tables import KeyedTable
from foldgrade.streaming.candidates import lookup_stored_facts, track_candidates
from foldgrade.streaming.feeds import Feed
from tests.support import (
    assert_rows_equal,
    capture_physical_plans,
    get_shuffled_columns,
)


@pytest.fixture
def plan(spark, odd_data, settings, capsys):
    """Return a function that explains a query, with auto-broadcast disabled to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name: str, **options) -> str:
        get_builtin_queries()[name](spark, odd_data, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "contact_maps",
        "structure_geometry_check",
        "unpack_contact_maps",
        "contact_map_descriptors",
        "residue_centrality",
        "labelled_images",
        "grid_features",
        "predict",
    ],
)
def test_row_wise_queries_use_one_python_pass_and_no_shuffle(plan, name):
    plan_text = (
        plan(name, pairs_per_task=None) if name == "contact_maps" else plan(name)
    )
    assert (
        count("MapInArrow", plan_text) == 1
        and "Exchange" not in plan_text
        and "EvalPython" not in plan_text
    )


@pytest.mark.parametrize("pairs_per_task", [1e4, 1e15])
def test_files_are_repartitioned_by_workload_once_before_parsing(plan, pairs_per_task):
    plan_text = plan("contact_maps", pairs_per_task=pairs_per_task)
    assert count("MapInArrow", plan_text) == count("Sort", plan_text) == 1
    assert get_shuffled_columns([plan_text]) == ["object_key", "body", "_task"]


def test_shortlist_parses_and_predicts_in_one_python_pass(plan):
    assert count("MapInArrow", plan("shortlist_new_candidates")) == 1


@pytest.mark.parametrize(
    "name",
    [
        "load_reconciliation",
        "match_candidates_and_reports",
        "answer_lookup_requests",
        "metrics_weighted",
        "predictor_group_standings",
        "native_rmsd",
        "consensus_quality_score",
        "structure_clusters",
        "nearest_training_images",
    ],
)
def test_large_tables_are_not_cross_joined_or_broadcast(plan, name):
    assert not re.search("Cartesian|Broadcast", plan(name))


@pytest.mark.parametrize(
    "name",
    ["split_and_band_counts", "top_candidates_per_target", "confusion_by_edition"],
)
def test_score_statistics_prune_contact_map_column(plan, name):
    plan_text = plan(name)
    assert "ReadSchema" in plan_text and "contact_map" not in plan_text


@pytest.mark.parametrize("indexed", [False, True])
def test_raw_file_source_is_not_auto_broadcast(spark, tmp_path, capsys, indexed):
    (tmp_path / "scores/casp8").mkdir(parents=True)
    if indexed:
        update_index(spark, f"{tmp_path}/scores")
    paths_df = spark.range(1 << 30).selectExpr("string(id) AS path")
    paths_df.join(
        inputs.read_score_reports(spark, f"{tmp_path}/scores"), "path"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(prediction,4)" in plan("lookup_predictions")
    assert "StringStartsWith(candidate_id,T095)" in plan("split_by_prefix")
    assert "StringStartsWith(path,images/test/)" in plan("holdout_accuracy")


def test_text_parsing_runs_once_and_in_the_jvm(plan):
    assert plan("drop_unscored").count("regexp_extract_all") == 1
    assert "Arrow" not in plan("matrices_from_text")


@pytest.mark.parametrize("name", ["top_candidates_per_target", "pack_contact_maps"])
def test_top_n_per_key_limit_is_applied_before_shuffle(plan, name):
    assert count("WindowGroupLimit", plan(name)) == 2


def test_unneeded_file_bodies_are_filtered_before_shuffle(
    spark, odd_data, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = inputs.LoadSources.of_tables(odd_data)
    assert "body" not in get_shuffled_columns(
        capture_physical_plans(
            spark, lambda: extract.load_atoms(spark, sources, f"{tmp_path}/a")
        )
    )
    extract_plans = capture_physical_plans(
        spark,
        lambda: extract.extract_maps(spark, sources, f"{tmp_path}/runs", ["true"]),
    )
    assert re.search(
        r"Exchange .*\n.*Project .*\n.*BroadcastHashJoin LeftSemi",
        "".join(extract_plans),
    )
    assert get_shuffled_columns(extract_plans).count("body") == 1


@pytest.mark.parametrize(
    ("n_wanted", "join"),
    [(3, "Broadcast.*Semi"), (97, "Broadcast.*Anti"), (50, "SortMerge")],
)
def test_filter_by_keys_broadcasts_key_set_or_complement_when_small(
    spark, monkeypatch, capsys, n_wanted, join
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 1_000)
    input_df = spark.range(101).selectExpr("nullif(id, 100) AS id")
    filtered_df = keys.filter_by_keys(input_df, spark.range(n_wanted), "id")
    filtered_df.explain()
    assert re.search(join, capsys.readouterr().out)
    assert_rows_equal(filtered_df, [(n,) for n in range(n_wanted)])


def test_fact_lookup_reads_only_buckets_of_batch_targets(
    spark, odd_data, tmp_path, capsys
):
    track_candidates(Feed(spark, odd_data), str(tmp_path)).awaitTermination()
    facts_table = KeyedTable(spark, f"{tmp_path}/facts", ["kind"])
    result_df = lookup_stored_facts(
        facts_table, spark.sql("SELECT 'T0950TS001_1' AS candidate_id")
    )
    result_df.explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(bucket,") == 1
    assert_rows_equal(
        result_df.select("kind").distinct(), [("listing",), ("run",), ("report",)]
    )

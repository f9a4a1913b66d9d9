"""Tests that jobs avoid redundant work without changing their results. All test data is synthetic."""

import pytest

from foldgrade.operators import families, images, keys
from foldgrade.session import meanwhile, create_small_df
from foldgrade.sources.files import FileStore
from foldgrade.sources.inputs import read_table
from tests.support import collect_rows


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_export_scans_maps_once(
    spark, odd_data, tmp_path, monkeypatch, broadcast_bytes
):
    candidates_df = read_table(spark, odd_data, "stored_candidates")
    store = FileStore.at(spark, str(tmp_path))
    rendered_df = images.drop_rejected_images(images.render_selected(candidates_df))
    expected = {
        path: bytes(content)
        for path, content in rendered_df.filter(store.can_hold("path")).collect()
    }

    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    export_results_df = images.export_selected(candidates_df, store)
    plan = export_results_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and plan.count("MapInArrow") == 2
    written_paths = [
        path for path, reason in collect_rows(export_results_df) if not reason
    ]
    assert sorted(written_paths) == sorted(expected)
    assert {path: (tmp_path / path).read_bytes() for path in written_paths} == expected


def test_prefix_filter_skips_models_sharing_only_common_contacts(spark):
    # Each pair shares 14 of 20 contacts, which is below the similarity threshold.
    # The appended model shares 15 with the first, just enough to meet it.
    contact_sets = [[*range(14), *range(100 * i, 100 * i + 6)] for i in range(1, 60)]
    contact_sets.append([*range(14), 100, *range(20, 25)])
    rows = [
        ("T1", 90, contacts, family) for family, contacts in enumerate(contact_sets)
    ]
    models_df = create_small_df(
        spark, rows, "protein_id STRING, side INT, contacts ARRAY<INT>, family BIGINT"
    )
    buckets_df = families._explode_prefix_buckets(models_df, families.SIMILARITY)
    assert sorted(collect_rows(buckets_df.select("leader", "family"))) == [
        (0, 0),
        (0, 59),
    ]


def test_background_action_returns_result_or_propagates_exception(spark):
    with meanwhile(spark, spark.range(7).count) as get_count:
        assert get_count() == 7
    with pytest.raises(ZeroDivisionError), meanwhile(
        spark, lambda: 1 / 0
    ) as get_result:
        get_result()

"""Tests for versioned tables, raw files, the database and the shared directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from foldgrade.functions import arrow
from foldgrade.session import (
    BATCH_SIZE_CONFIG,
    materialize,
    new_folder,
    get_shared_dir,
    create_small_df,
)
from foldgrade.sources import inputs, storage
from foldgrade.sources.database import Database
from foldgrade.sources.files import FileStore, fetch_files, write_files
from foldgrade.sources.listing import list_files, update_index
from foldgrade.sources.tables import KeyedTable, Table
from tests.support import assert_rows_equal, collect_rows


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key STRING, value INT")


def refuse(_):
    raise InterruptedError


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    table.replace(pairs(spark, ("a", 1)))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert_rows_equal(table.read(), [("a", 2)])
    assert table.unused_folders() == [str(min(tmp_path.iterdir()))]


def test_failed_validation_rolls_back_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not the table's")
    table.replace(pairs(spark, ("a", 1)))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(InterruptedError):
        table.replace(pairs(spark, ("b", 2)), check=refuse)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_rows_equal(table.read(), [("a", 1)])


def test_uncommitted_files_are_never_read(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace_part("first", pairs(spark, ("a", 1)))
    pairs(spark, ("half", 0)).write.parquet(f"{tmp_path}/v00000002-killed")
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace_part("second", pairs(spark, ("b", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert table.unused_folders() == [f"{tmp_path}/v00000002-killed"]


def test_partitions_are_overwritten_independently(spark, tmp_path):
    table = Table(spark, str(tmp_path), part_by="key")
    special_char_key = "a/b=c %20*[ü]{}"
    table.replace(pairs(spark, ("a", 1), (special_char_key, 2), ("c", 3)))
    assert_rows_equal(table.read(special_char_key), [(special_char_key, 2)])
    table.replace_part(special_char_key, pairs(spark, (special_char_key, 4)))
    table.replace_part("c", pairs(spark))
    assert_rows_equal(table.read(), [("a", 1), (special_char_key, 4)])
    with pytest.raises(ValueError, match="another way"):
        Table(spark, str(tmp_path)).replace_part("a", pairs(spark))


def test_keyed_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for step in range(7):
        changes = {
            "always": step,
            None: step,
            f"once{step}": step,
            f"once{step - 3}": None,
        }
        table.upsert(pairs(spark, *changes.items()), removed="value IS NULL")
        expected.update(changes)
        assert_rows_equal(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
        assert len(table.log.parts()) <= 3


def test_raw_files_round_trip_with_any_name_and_content(spark, tmp_path):
    names = ["plain", "a/_hidden", "a/.dotted", "a/b/c/ü (2)+%20:*", "a/not really.gz"]
    files = [*[(name, name.encode()) for name in names], ("a/empty", b"")]
    root = f"{tmp_path}/a folder 100%"
    write_files(create_small_df(spark, files, "path STRING, content BINARY"), root)
    for fan_out in (0, 2):
        assert_rows_equal(
            fetch_files(list_files(spark, root, fan_out=fan_out), root).drop(
                "modified_at"
            ),
            files,
        )


@pytest.mark.parametrize(
    "path", ["../outside", "a/../../outside", "/absolute", "a//b", "", "a\0", "ü" * 128]
)
def test_write_files_rejects_path_traversal_and_invalid_names(spark, tmp_path, path):
    with pytest.raises(Exception, match="not a usable file name"):
        write_files(
            create_small_df(spark, [(path, b"x")], "path STRING, content BINARY"),
            f"{tmp_path}/root",
        )
    assert not [entry for entry in tmp_path.rglob("*") if entry.is_file()]


def test_inputs_are_read_from_raw_files(spark, tmp_path):
    files = {
        "manifests/edition=08/keys.txt": b" a/b \r\n\nlast",
        "natives.txt": b"n\n",
        "scores/casp8/T1/a.lga": b"two\nlines \xc5",
        "scores/casp8/T1/deeper/b.lga": b"",
        "scores/casp8/README": b"",
        "store/raw/structures/casp8/T1/a": b"ATOM",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    sources = inputs.LoadSources(
        candidate_manifest=f"{tmp_path}/manifests",
        native_manifest=[f"{tmp_path}/natives.txt"] * 2,
        score_reports=f"{tmp_path}/scores",
        structure_files=f"{tmp_path}/store",
    )
    candidates_df, natives_df = sources.manifests(spark)
    assert_rows_equal(
        candidates_df, [(" a/b \r", "08", None), ("", "08", None), ("last", "08", None)]
    )
    assert_rows_equal(natives_df, [("n",), ("n",)])
    expected_report = (
        "scores/casp8/T1/a.lga",
        "casp8",
        "two\nlines \N{REPLACEMENT CHARACTER}",
    )
    assert_rows_equal(sources.reports(spark).drop("modified_at"), [expected_report])
    assert_rows_equal(
        sources.structures(spark).drop("modified_at"),
        [("raw/structures/casp8/T1/a", "ATOM")],
    )
    with pytest.raises(Exception, match="edition=NAME"):
        inputs.read_candidate_manifests(spark, f"{tmp_path}/natives.txt").collect()
    with pytest.raises(FileNotFoundError):
        inputs.read_score_reports(spark, f"{tmp_path}/misspelt")


def test_jdbc_write_is_idempotent_under_task_retry(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, name, mode, properties)
        original_jdbc(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = Database.embedded(spark)
    database.replace_table(
        "ids", create_small_df(spark, [("a",), ("a",)], "id STRING"), "id VARCHAR(1)"
    )
    assert_rows_equal(database.read_table(spark, "ids"), [("a",), ("a",)])


def test_temp_files_and_checkpoints_use_session_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    materialize(spark.range(1))
    assert new_folder(spark, "a").startswith(shared_dir) and new_folder(
        spark, "a"
    ) != new_folder(spark, "a")
    assert Path(shared_dir).name in spark.sparkContext.getCheckpointDir()


def test_read_table_sets_only_missing_batch_size_configs(spark, odd_data, settings):
    overridden_key, unset_key = BATCH_SIZE_CONFIG
    settings(overridden_key, "7")
    spark.conf.unset(unset_key)
    inputs.read_table(spark, odd_data, "stored_candidates")
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
        "7",
        BATCH_SIZE_CONFIG[unset_key],
    )


def test_cluster_session_does_not_fall_back_to_local_defaults():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    with pytest.raises(ValueError, match="spark.foldgrade.jdbc.url"):
        Database.of_session(cluster_session, or_embedded=True)


def test_rows_stay_aligned_when_kernel_output_is_split_into_batches(spark, monkeypatch):
    monkeypatch.setattr(arrow, "OUTPUT_BATCH_BYTES", 100)
    df = spark.range(0, 50, 1, 2).selectExpr(
        "id", "IF(id % 7 = 0, NULL, sequence(1, id)) AS numbers"
    )
    doubled_df = arrow.apply_kernel(
        df, lambda v: None if v is None else (2 * v,), ["numbers"], "v ARRAY<BIGINT>"
    )
    assert_rows_equal(
        doubled_df,
        [(n, list(range(2, 2 * n + 1, 2)) if n % 7 else None) for n in range(50)],
    )


def test_path_segment_length_limit_applies_only_to_local_filesystem(spark):
    paths_df = create_small_df(
        spark, [("a/" + "x" * 300,), ("x" * 1_100,), ("../x",)], "path STRING"
    )
    predicates = [
        FileStore(uri).can_hold("path")
        for uri in ("file:/images", "s3a://bucket/images")
    ]
    assert collect_rows(paths_df.selectExpr(*predicates)) == [
        (False, True),
        (False, False),
        (False, False),
    ]


def test_reports_and_structures_are_read_through_file_index(spark, tmp_path):
    root = str(tmp_path / "files")
    target_dir = tmp_path / "files/casp8/T1"
    target_dir.mkdir(parents=True)
    for number in (1, 2):
        (target_dir / f"{number}.lga").write_text("indexed")
        update_index(spark, root)
    (target_dir / "3.lga").write_text("not yet")
    for reader in (inputs.read_score_reports, inputs.read_structure_files):
        assert_rows_equal(
            reader(spark, root).select("body"),
            [("indexed",), ("indexed",), ("not yet",)],
        )


def test_upsert_request_count_stays_low_after_thousands_of_versions(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    requests = []
    original_exists = storage.exists
    monkeypatch.setattr(
        storage, "exists", lambda *args: requests.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(storage, "subfolders")

    def count_upsert_requests(value):
        requests.clear()
        table.upsert(pairs(spark, ("a", value)))
        return len(requests)

    baseline = max(map(count_upsert_requests, range(3)))
    for version in range(4, 2_001):
        shutil.copy(
            tmp_path / "versions/00000003.json",
            tmp_path / f"versions/{version:08}.json",
        )
    assert (
        count_upsert_requests(3) <= baseline + 25
        and count_upsert_requests(4) <= baseline
    )
    assert_rows_equal(table.read(), [("a", 4)])


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    base_files = set(table.read().inputFiles())
    for step in range(5):
        table.upsert(
            pairs(spark, (str(step), None), ("new", step)), removed="value IS NULL"
        )
    assert base_files < set(table.read().inputFiles()) and len(table.log.parts()) <= 3
    assert table.read().count() == 20_000 - 5 + 1

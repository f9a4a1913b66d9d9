"""Tests for batched extraction and for joining the selected runs' output. All keys and programs are synthetic."""

import hashlib
from collections import Counter
from functools import partial

import pytest

from foldgrade import cli
from foldgrade.jobs import extract, run_log
from foldgrade.jobs.run_log import Waves
from foldgrade.operators import candidates, keys, runs
from foldgrade.session import create_small_df
from foldgrade.sources.files import FileStore
from foldgrade.sources.inputs import LoadSources
from foldgrade.sources.journal import RunJournal, RunResult
from foldgrade.sources.tables import read_current_snapshot
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    create_input_df,
    packed,
    capture_physical_plans,
    get_shuffled_columns,
)

KEYS = [f"raw/native/casp8/T{number}" for number in range(12)]
PREVIOUS_RUNS = [
    (5, KEYS[0], "1", 0, at(0)),
    (5, KEYS[0], "1", 0, at(0)),
    (9, KEYS[0], "", 1, at(1)),
    (7, KEYS[1], "nan", 0, at(0)),
    (40, "unlisted", "2", 0, at(0)),
]


def stop(*_):
    raise InterruptedError


@pytest.fixture
def folder(spark, tmp_path):
    lines = [(line,) for line in [*KEYS, f" {KEYS[2]}", "malformed"]]
    return append_rows(
        tmp_path,
        candidate_manifest=[],
        native_manifest=lines,
        structure_files=[],
        extractor_runs=PREVIOUS_RUNS,
    )


@pytest.fixture
def program(tmp_path):
    """Return a stub extractor command that logs each invocation and fails for keys ending in 1."""
    return [
        "sh",
        "-c",
        f'echo "$0" >> {tmp_path}/started; case "$0" in *1) exit 3;; *) echo 7;; esac',
    ]


def starts(tmp_path) -> Counter:
    return Counter((tmp_path / "started").read_text().split())


def test_resumed_job_skips_logged_keys(spark, folder, program, tmp_path):
    job = partial(
        extract.extract_maps,
        spark,
        LoadSources.of_tables(folder),
        f"{tmp_path}/runs",
        program,
    )
    for _ in range(2):
        with pytest.raises(InterruptedError):
            job(waves=Waves(4, stop))
        assert (
            0
            < read_current_snapshot(spark, f"{tmp_path}/runs").count()
            == len(starts(tmp_path))
            < len(KEYS)
        )
    assert_rows_equal(job().select("object_key"), [(key,) for key in KEYS])
    assert starts(tmp_path) == Counter(KEYS)

    first_ids = [
        row.run_id for row in read_current_snapshot(spark, f"{tmp_path}/runs").collect()
    ]
    rerun_ids = [row.run_id for row in job().collect()]
    assert (
        len({*first_ids, *rerun_ids}) == 2 * len(KEYS)
        and max(first_ids) < min(rerun_ids)
        and max(rerun_ids) < 100
    )


def test_commit_batch_size_scales_with_job_size(
    spark, folder, program, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_log, "KEYS_PER_CORE", 1)
    commits = []
    batching = Waves(on_commit=lambda *progress: commits.append(progress))
    extract.extract_maps(
        spark,
        LoadSources.of_tables(folder),
        f"{tmp_path}/runs",
        program,
        waves=batching,
    )
    assert commits == [(1, 2), (2, 2)] and starts(tmp_path) == Counter(KEYS)
    assert [Waves().count(n_keys, 3) for n_keys in (1, 3, 4, 30_000)] == [1, 1, 2, 100]
    assert Waves(7).count(30_000, 3) == 4_286


def test_worker_crash_mid_batch_loses_only_in_flight_run(
    spark, folder, settings, tmp_path
):
    # With all of the batch's files in one task, the sixth invocation kills its worker after five completed runs.
    settings("spark.sql.files.minPartitionNum", "1")
    log_path = f"{tmp_path}/started"
    program = [
        "sh",
        "-c",
        f'echo "$0" >> {log_path}; [ $(wc -l < {log_path}) = 6 ] && kill -9 $PPID; echo 7',
    ]
    job = partial(
        extract.extract_maps,
        spark,
        LoadSources.of_tables(folder),
        f"{tmp_path}/runs",
        program,
    )
    with pytest.raises(Exception, match="Python worker exited|TASK_WRITE_FAILED"):
        job()
    assert read_current_snapshot(spark, f"{tmp_path}/runs").isEmpty()
    interrupted_key = list(starts(tmp_path))[5]

    assert_rows_equal(job().select("object_key"), [(key,) for key in KEYS])
    assert starts(tmp_path) == Counter([*KEYS, interrupted_key])
    runs_df = read_current_snapshot(spark, f"{tmp_path}/runs").select(
        "object_key", "stdout", "exit_code"
    )
    assert_rows_equal(runs_df, [(key, "7\n", 0) for key in KEYS])


@pytest.mark.parametrize("key", ["", "../up", "ü" * 500])
def test_journal_persists_any_result_and_ignores_truncated_entry(tmp_path, key):
    journal = RunJournal(FileStore(tmp_path.as_uri()))
    timed_out = RunResult(None, "1 \0 \ufffd", at(0))
    crashed = RunResult(-9, "", at(1))
    assert journal.once(key, lambda: timed_out) == journal.once(key, stop) == timed_out
    assert journal.find(f"{key} ") is None

    [entry] = (path for path in tmp_path.rglob("*") if path.is_file())
    entry.write_bytes(entry.read_bytes()[:-1])
    assert journal.once(key, lambda: crashed) == journal.find(key) == crashed


def test_backfill_attempts_each_key_without_a_map_once(
    spark, folder, program, tmp_path
):
    job = partial(
        extract.extract_missing,
        spark,
        LoadSources.of_tables(folder),
        f"{tmp_path}/runs",
        program,
    )
    for batching in (Waves(4, stop), Waves(100, stop)):
        with pytest.raises(InterruptedError):
            job(waves=batching)
    existing_hash, extracted_hash = (
        hashlib.sha256(packed([weight])).hexdigest() for weight in (1, 7)
    )
    expected = [
        (KEYS[0], 2, "kept", existing_hash),
        (KEYS[1], 2, "failed", None),
        (KEYS[11], 1, "failed", None),
    ]
    assert_rows_equal(
        job(), expected + [(key, 1, "extracted", extracted_hash) for key in KEYS[2:11]]
    )
    assert starts(tmp_path) == Counter(KEYS[1:])
    runs_df = read_current_snapshot(spark, f"{tmp_path}/runs")
    assert (
        runs_df.filter("run_id <= 40").count()
        == len(PREVIOUS_RUNS)
        == runs_df.count() - 11
    )

    cli.main(
        [
            "extract",
            "--missing",
            "--data",
            folder,
            "--output",
            f"{tmp_path}/runs",
            "--",
            *program,
        ]
    )
    assert starts(tmp_path) == Counter([*KEYS[1:], KEYS[1], KEYS[11]])


# Broadcast limits that fit everything, only the selected-run bitmap and the hot key, or only the hot key.
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500, 100])
@pytest.mark.parametrize("rows_per_slice", [1_000, 5])
def test_latest_successful_stdout_is_shuffled_once(
    spark, monkeypatch, broadcast_bytes, rows_per_slice
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(candidates, "ROWS_PER_SLICE", rows_per_slice)
    runs_df = create_input_df(
        spark,
        "extractor_runs",
        [*PREVIOUS_RUNS, (-1, "b", "3", 0, at(0)), (-65, "b", "4", 0, at(0))],
    )
    lookup_keys = [*[KEYS[0]] * 20, KEYS[1], "b", "new"]
    keys_df = create_small_df(
        spark, list(zip(lookup_keys, range(23))), "object_key STRING, n INT"
    )
    actual = []
    plans = capture_physical_plans(
        spark,
        lambda: actual.extend(
            candidates.with_extractor_output(keys_df, runs_df).collect()
        ),
    )
    valid_rows = [
        *[(KEYS[0], n, 5, "1", None) for n in range(20)],
        ("b", 21, -1, "3", None),
    ]
    rejected_rows = [
        (KEYS[1], 20, 7, None, "bad_number"),
        ("new", 22, None, None, "never_run"),
    ]
    assert_rows_equal(list(map(tuple, actual)), valid_rows + rejected_rows)
    assert get_shuffled_columns(plans).count("stdout") == 1


def test_unselected_runs_are_filtered_before_stdout_is_shuffled(spark, monkeypatch):
    filtered_dfs = []
    original_filter = runs.without_other_runs
    monkeypatch.setattr(
        runs,
        "without_other_runs",
        lambda *args: filtered_dfs.append(original_filter(*args)) or filtered_dfs[0],
    )
    runs_df = create_input_df(
        spark,
        "extractor_runs",
        [*PREVIOUS_RUNS, (4, KEYS[0], "8", 0, at(0)), (69, "b", "9", 0, at(0))],
    )
    candidates.with_extractor_output(
        create_small_df(spark, zip(KEYS, KEYS), "object_key STRING, id STRING"), runs_df
    )
    assert "stdout" not in get_shuffled_columns(
        capture_physical_plans(spark, filtered_dfs[0].collect)
    )
    assert_rows_equal(filtered_dfs[0].select("run_id"), [(5,), (5,)])

"""Tests for the combined extract-and-load job, which reads raw files in place. All files are synthetic."""

import pytest

from foldgrade import cli, sample_extractor
from foldgrade.jobs import extract
from foldgrade.sources.inputs import read_native_manifests
from foldgrade.sources.tables import read_current_snapshot
from tests.support import assert_rows_equal, make_report_text, make_ca_trace_text

NEAR = make_ca_trace_text([(0, 0, 0), (8, 0, 0)])
FAR = make_ca_trace_text([(0, 0, 0), (9, 0, 0)])
FILES = {
    "old/list [1].txt": "r/s/x/T1/a\nr/s/x/T1/gone\nr/s/x/T1/unscored\nshort/key\n",
    "newer": "r/s/y/T2/a\r\nr/s/y/T2/a\r\n",
    "solved.lst": "r/n/x/T1\n",
    "here/T1/a.lga": make_report_text(10),
    "here/T1/gone.lga": make_report_text(20),
    "here/T1/unscored.lga": make_report_text(-1),
    "over/there/T2/a.lga": make_report_text(30),
    "store/r/s/x/T1/a": NEAR,
    "store/r/s/y/T2/a": FAR,
    "store/r/n/x/T1": NEAR,
}


@pytest.fixture
def root(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_cli_uses_sample_extractor_by_default(spark, root):
    input_args = f"--edition 9 {root}/newer {root}/over/there --native-manifest {root}/solved.lst"
    cli.main(
        f"extract-and-load {input_args} --store {root}/store --output {root}/out".split()
    )
    assert_rows_equal(
        read_current_snapshot(spark, f"{root}/out/candidates").select("score"),
        [(30.0,), (30.0,), (100.0,)],
    )


def test_fetch_rejects_path_traversal_and_invalid_keys(root):
    assert sample_extractor.fetch(f"{root}/store", "r/n/x/T1") == NEAR.encode()
    for key in ("../newer", "r//n/x/T1", "r/n/x", "r/n/x/T1/below", "x" * 300):
        assert sample_extractor.fetch(f"{root}/store", key) is None


@pytest.mark.parametrize("bytes_per_task", [4, 1_000])
def test_reads_manifests_that_spark_treats_as_hidden(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr("foldgrade.sources.files.LINE_BYTES_PER_TASK", bytes_per_task)
    (tmp_path / "_lists").mkdir()
    for name in ("plain", "_natives.txt", ".natives", "_lists/natives"):
        (tmp_path / name).write_bytes("\ufeffr/n/x/T1\r\n\nab\nü\nlast".encode())
    for name in ("plain", "_natives.txt", ".natives", "_lists"):
        lines_df = read_native_manifests(spark, f"{tmp_path}/{name}")
        assert_rows_equal(
            lines_df, [("r/n/x/T1\r",), ("",), ("ab",), ("ü",), ("last",)]
        )

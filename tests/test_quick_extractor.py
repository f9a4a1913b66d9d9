"""Tests for the sample extractor's Perl fast path against the Python version. Files are synthetic, some corrupted."""

import hashlib
import shutil
import subprocess
import sys

import numpy as np
import pytest

from foldgrade import sample_extractor
from foldgrade.jobs import extract
from foldgrade.jobs.extract import sample_command
from foldgrade.plans.structures import external_features
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    make_atom_line,
    random_walk,
    make_ca_trace_text,
)

TYPICAL_STRUCTURES = [
    "",
    make_ca_trace_text(random_walk(np.random.default_rng(0), 80), first=-20),
    make_ca_trace_text(
        [
            (0.1, 0, 0),
            (4.9, 6.4, 0),
            (4.9, 6.4, 0.001),
            (-7.9, 0, 0),
            (9999.999, -999.999, 0),
        ]
    ),
    "\r\n".join(
        make_atom_line(1, 5.0 * n, chain="B A"[n % 3], insertion="A "[n % 2])
        for n in range(8)
    ),
    f"REMARK Å\n{make_atom_line(2, 0.0)}\n{make_atom_line(1, 9.0, name='CAB')}\nENDMDL\n{make_atom_line(3, 1.0)}",
    "\n".join(
        [
            make_atom_line(1, 0.0)[:53],
            make_atom_line(2, 0.0)[:54],
            make_atom_line(3, "nan"),
            make_atom_line(4, "*" * 8),
        ]
    ),
]
EDGE_CASE_STRUCTURES = [
    f"{make_atom_line(1, 0.0)}\n{line}"
    for line in [
        *(
            make_atom_line(2, x)
            for x in ("8e0", "8.000001", "+8.000", "8", "1e999", "1.0.000", "1,000", "")
        ),
        make_atom_line(2, "8", "1e-300"),
        make_atom_line("+2", 3.0),
        make_atom_line(2, 3.0, chain="Å"),
        make_atom_line(2, 3.0, chain="\t", insertion="\0"),
        make_atom_line(2, 3.0)[:53] + "\r",
    ]
]


def outcome(command, body=""):
    result = subprocess.run(
        command, input=body.encode(), stdout=subprocess.PIPE, timeout=60
    )
    return result.returncode, result.stdout


def test_fast_path_matches_python_extractor(spark, tmp_path):
    fast_command = sample_command(spark)
    python_command = [sys.executable, "-I", sample_extractor.__file__]
    store_dir = tmp_path / "store"
    (store_dir / "by-digest").mkdir(parents=True)
    for path in (
        tmp_path / "outside",
        store_dir / "by-digest" / hashlib.sha256(b"a/").hexdigest(),
    ):
        path.write_text(TYPICAL_STRUCTURES[2])
    cases = [
        (["--store", str(store_dir), key], "")
        for key in ("a/", "../outside", "none", "by-digest", "")
    ]
    for index, body in enumerate(TYPICAL_STRUCTURES + EDGE_CASE_STRUCTURES):
        (store_dir / str(index)).write_bytes(body.encode())
        cases += [
            (["--", "present"], body),
            (["--store", str(store_dir), str(index)], ""),
        ]
    for args, body in [*cases, (["key", "missing"], "")]:
        assert outcome([*fast_command, *args], body) == outcome(
            [*python_command, *args], body
        ), (args, body)


def test_typical_files_skip_python_when_perl_is_available(spark):
    python_exec = spark.sparkContext.pythonExec
    command = ["echo" if arg == python_exec else arg for arg in sample_command(spark)]
    for body in TYPICAL_STRUCTURES:
        python_started = b"import sys" in outcome([*command, "key", "present"], body)[1]
        assert python_started == (shutil.which("perl") is None)


def test_external_features_skip_python_for_typical_file_when_perl_is_available(
    spark, tmp_path, monkeypatch
):
    command = [
        "false" if arg == spark.sparkContext.pythonExec else arg
        for arg in sample_command(spark)
    ]
    monkeypatch.setattr(extract, "sample_command", lambda _: command)
    key = "raw/native/casp8/T1"
    files = [(key, make_ca_trace_text([(0, 0, 0), (8, 0, 0)]), at(0))]
    input_dir = append_rows(
        tmp_path, candidate_manifest=[], native_manifest=[(key,)], structure_files=files
    )
    expected = (
        (2, [0, 1, 1, 0], None) if shutil.which("perl") else (None, None, "failed")
    )
    assert_rows_equal(external_features(spark, input_dir), [(key, *expected)])

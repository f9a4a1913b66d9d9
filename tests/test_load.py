"""Tests for the jobs that load and maintain the candidates table."""

from itertools import count

import pytest
from foldgrade.operators import candidates, keys
from foldgrade.plans import loading, loading_sql
from foldgrade.sources.inputs import LoadSources, read_table
from foldgrade.sources.tables import Table
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    packed,
    make_report_text,
    make_ca_trace_text,
)

A, B, C, D = (f"raw/structures/casp8/T1/{name}" for name in "abcd")
LATER = "raw/structures/casp9/T2/a"
NATIVE = "raw/native/casp8/T1"


@pytest.fixture
def sources(spark, tmp_path):
    """Synthetic inputs covering an id shared by two editions, a native structure, and every way a row is dropped."""
    reports = [
        ("casp8", "a.lga", 10),
        ("casp8", "rerun.a.lga", -2),
        ("casp9", "a.lga", 30),
        ("casp8", "b.lga", 40),
        ("casp8", "c.lga", 50),
        ("casp8", "d.lga", -1),
        ("casp9", "d.lga", 60),
    ]
    runs = [
        (A, "1", 0),
        (A, "0 2\n2 0", 0),
        (A, "3", 1),
        (B, "1 2", 0),
        (D, "4", 0),
        (LATER, "5", 0),
        (NATIVE, "6", 0),
    ]
    structure_texts = {
        A: make_ca_trace_text([[0, 0, 0], [4.5, 0, 0]]),
        B: "",
        LATER: make_ca_trace_text([[0, 0, 0]]),
        NATIVE: make_ca_trace_text([[1, 1, 1]]),
    }
    return LoadSources.of_tables(
        append_rows(
            tmp_path / "input",
            candidate_manifest=[
                *[(key, "casp8", None) for key in (f" {A}", B, C, D, "a/b")],
                (LATER, "casp9", None),
            ],
            native_manifest=[(NATIVE,), ("",)],
            score_reports=[
                (f"scores/{edition}/T/{name}", edition, make_report_text(score), at(0))
                for edition, name, score in reports
            ],
            extractor_runs=[(run_id, *run, at(0)) for run_id, run in enumerate(runs)],
            structure_files=[
                (key, text, at(0)) for key, text in structure_texts.items()
            ],
        )
    )


EXPECTED_CANDIDATES = [
    ("a", "T1", packed([0, 2, 2, 0]), "casp8", 10.0),
    ("a", "T1", packed([0, 2, 2, 0]), "casp8", -2.0),
    ("a", "T2", packed([5]), "casp9", 30.0),
    ("T1", None, packed([6]), "casp8", 100.0),
]
EXPECTED_REJECTS = [
    ("manifest_line", "casp8", "a/b", "wrong_segment_count"),
    ("manifest_line", None, "", "blank_line"),
    ("score_report", "casp8", "scores/casp8/T/d.lga", "unscored"),
]


def test_upsert_when_duplicate_ids_exceed_broadcast_threshold(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        loading.upsert_candidates(spark, odd_data),
        loading_sql.UPSERT_CANDIDATES,
        odd_data,
    )


def test_skewed_key_joins_contact_map_to_every_row(spark, sources, monkeypatch):
    monkeypatch.setattr(candidates, "ROWS_PER_SLICE", 10)
    skewed_df = spark.range(95).selectExpr(
        "id", f"IF(id < 90, '{LATER}', '{C}') AS object_key"
    )
    result_df = candidates.with_computed_maps(
        skewed_df, lambda keys_df: sources.structures(spark, keys_df)
    )
    expected = [
        (LATER, n, packed([0]), None) if n < 90 else (C, n, None, "missing_file")
        for n in range(95)
    ]
    assert_rows_equal(result_df, expected)

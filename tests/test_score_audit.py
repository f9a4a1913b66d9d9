"""Tests for auditing reported scores against the coordinates, and for pair potential scoring."""

from collections import defaultdict
from math import log

import numpy as np
import pytest

from foldgrade import cli
from foldgrade.jobs.audit import audit_reports
from foldgrade.operators.pair_potential import count_residue_pairs
from foldgrade.operators.score_audit import flag_score_outliers
from foldgrade.plans import loading, structures
from foldgrade.session import create_small_df
from foldgrade.sources.inputs import LoadSources, table_path
from foldgrade.sources.tables import Table, read_current_snapshot
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    create_input_df,
    make_ca_trace_text,
)


def reference_audit(rows: list[tuple], tolerance: float) -> list[tuple]:
    """Append the expected score and verdict to rows that end in a score and an estimate.

    Expected scores are computed with the max-min formula for isotonic regression.
    """
    scores_by_estimate = defaultdict(list)
    for *_, score, estimate in rows:
        if estimate is not None and 0 <= score <= 100:
            scores_by_estimate[estimate].append(score)
    levels = sorted(scores_by_estimate)
    sums, counts = (
        np.cumsum([0, *(agg(scores_by_estimate[level]) for level in levels)])
        for agg in (sum, len)
    )
    fitted_scores = {
        level: max(
            ((sums[n:] - sums[start]) / (counts[n:] - counts[start])).min()
            for start in range(n)
        )
        for n, level in enumerate(levels, 1)
    }

    def classify_score(score: float, estimate: float | None) -> tuple:
        if not 0 <= score <= 100 or estimate is None:
            return None, "unchecked" if 0 <= score <= 100 else "out_of_range"
        expected = float(fitted_scores[estimate])
        return expected, (
            "doubtful" if round(abs(score - expected), 6) > tolerance else "plausible"
        )

    return [(*row, *classify_score(*row[-2:])) for row in rows]


def test_audit_classifies_usable_scores_and_writes_flagged_rows_separately(
    spark, data, tmp_path
):
    estimates = {
        row.object_key: row.gdt_ts
        for row in structures.estimate_gdt_ts(spark, data).collect()
    }
    reports = loading.drop_unscored(spark, data).collect()
    joined_rows = {
        (key.object_key, report.path, report.score, estimates.get(key.object_key))
        for key in loading.candidate_keys(spark, data).collect()
        for report in reports
        if (key.edition, key.candidate_id) == (report.edition, report.candidate_id)
    }
    expected = reference_audit(list(joined_rows), 10)
    assert_rows_equal(
        audit_reports(spark, LoadSources.of_tables(data), str(tmp_path), allowed=10),
        expected,
    )
    flagged = [row for row in expected if row[-1] in ("doubtful", "out_of_range")]
    assert_rows_equal(Table(spark, str(tmp_path)).read("flagged"), flagged)


@pytest.mark.parametrize("partitions", [1, 5])
def test_outlier_detection_corrects_bias_and_tolerance_is_inclusive(
    spark, settings, partitions
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", str(partitions))
    rng = np.random.default_rng(0)
    rows = [
        (float(level / 3 + rng.normal(20, 9)), float(level))
        for level in rng.integers(0, 60, 300)
    ]
    rows += [(50.0, 99.0), (100.0, 99.0), (100.5, 99.0), (-2.0, None), (3.0, None)]
    actual_df = flag_score_outliers(
        create_small_df(spark, rows, "score DOUBLE, estimate DOUBLE")
    )
    assert_rows_equal(actual_df, reference_audit(rows, 25))
    assert_rows_equal(
        actual_df.filter("expected_score = 75").select("verdict"), [("plausible",)] * 2
    )


def test_distance_binning_is_robust_to_floating_point_error(spark):
    # In floating point, the first two distances evaluate to just under 3 and 15.
    endpoints = {
        "on": (1.1, 4.1),
        "last": (1.4, 16.4),
        "under": (0, 14.999),
        "same": (2, 2),
    }
    rows = [
        (key, make_ca_trace_text([(a, 0, 0)] * 3 + [(b, 0, 0)]), at(0))
        for key, (a, b) in endpoints.items()
    ]
    actual_df = count_residue_pairs(
        create_input_df(spark, "structure_files", [*rows, ("null", None, at(0))])
    )
    expected_bins = {"on": 3, "last": 15, "under": 14, "same": 0}
    assert_rows_equal(
        actual_df,
        [(key, "ALA", "ALA", bin_index, 1) for key, bin_index in expected_bins.items()],
    )


def test_saved_potential_scores_new_candidates(spark, tmp_path):
    def write_table(name: str, **bodies: str) -> str:
        rows = [(key.replace("_", "/"), body, at(0)) for key, body in bodies.items()]
        return table_path(
            append_rows(tmp_path / name, structure_files=rows), "structure_files"
        )

    near, far = (make_ca_trace_text([(0, 0, 0)] * 3 + [(x, 0, 0)]) for x in (5, 20))
    train_path = write_table("known", raw_native_s_T=near, raw_structures_s_T_a=far)
    test_path = write_table(
        "later",
        raw_structures_s_T_b=near,
        raw_structures_s_T_c=near.replace("ALA", "GLY"),
    )
    cli.main(
        f"fit-potential --structures {train_path} --model {tmp_path}/model".split()
    )
    cli.main(
        f"energy --structures {test_path} --model {tmp_path}/model --output {tmp_path}/out".split()
    )
    expected = [
        ("raw/structures/s/T/b", 1, log(1 / 2)),
        ("raw/structures/s/T/c", 1, 0.0),
    ]
    assert_rows_equal(read_current_snapshot(spark, f"{tmp_path}/out"), expected)

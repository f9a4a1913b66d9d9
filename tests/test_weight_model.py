"""Tests for the query plan cost of learning the extractor's weights. All files and runs are synthetic."""

from foldgrade.plans import structures as plans
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    capture_physical_plans,
    collect_rows,
    make_ca_trace_text,
)


def test_inputs_are_parsed_once_and_residue_pairs_are_not_exploded(spark, tmp_path):
    keys = [f"raw/structures/casp9/T1/{name}" for name in "abc"]
    input_dir = append_rows(
        tmp_path,
        structure_files=[
            (key, make_ca_trace_text([(0, 0, 0), (4, 0, 0)]), at(0)) for key in keys
        ],
        extractor_runs=[
            (1, keys[0], "0 2\n2 0", 0, at(0)),
            (2, keys[1], "7", 0, at(0)),
        ],
    )
    actual = []
    physical_plans = capture_physical_plans(
        spark,
        lambda: actual.extend(
            collect_rows(plans.original_contact_weights(spark, input_dir))
        ),
    )
    assert_rows_equal(actual, [(key, 2, [0, 2, 2, 0]) for key in keys])
    assert [
        sum(fragment in plan for plan in physical_plans)
        for fragment in ("body#", "stdout#", "arrays_zip")
    ] == [1, 1, 0]

"""Tests for atom parsing, contact maps, comparison with native structures, and the external extractor."""

import re
import sys
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pytest

from foldgrade.jobs import extract
from foldgrade.operators import structures
from foldgrade.operators.atoms import build_atom_table
from foldgrade.operators.extractor import run_extractor
from foldgrade.operators.weight_model import WeightModel, join_traces_with_maps
from foldgrade.plans import structures as plans
from foldgrade.plans.loading import pack_contact_maps
from foldgrade.session import create_small_df
from foldgrade.sources.inputs import LoadSources, read_table
from foldgrade.sources.tables import Table
from tests import brute_force
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    make_atom_line,
    data_dir,
    create_input_df,
    random_walk,
    collect_rows,
    read_table_rows,
    make_ca_trace_text,
)


def files(spark, **bodies):
    return create_small_df(spark, bodies.items(), "object_key STRING, body STRING")


def test_contact_weights_count_atom_pairs_within_cutoff(spark):
    atoms = [
        (1, 0.0, "N"),
        (1, 1.0, "CA"),
        (2, 4.0, "N"),
        (2, 5.5, "CA"),
        (2, 2.0, "H"),
        (3, 20.0, "CA"),
    ]
    structure_df = files(
        spark,
        key="\n".join(
            make_atom_line(residue, x, name=name) for residue, x, name in atoms
        ),
    )
    assert_rows_equal(
        structures.contact_weights(structure_df),
        [("key", 3, [0, 3, 0, 3, 0, 0, 0, 0, 0])],
    )
    assert_rows_equal(
        structures.contact_weights(structure_df, cutoff=16),
        [("key", 3, [0, 4, 0, 4, 0, 2, 0, 2, 0])],
    )


def test_contacts_exactly_at_cutoff_are_translation_invariant(spark):
    pair = np.array([[0, 0, 0], [2.7, 3.6, 0]])
    translated_df = files(
        spark,
        **{f"k{step}": make_ca_trace_text(pair + step * 7.013) for step in range(60)},
    )
    assert {
        tuple(row.weights)
        for row in structures.contact_weights(translated_df).collect()
    } == {(0, 1, 1, 0)}


def test_malformed_atom_lines_are_quarantined_with_their_key(spark, tmp_path):
    # The overflowed coordinate is synthetic.
    bad_line = make_atom_line(2, "********")
    key = "raw/native/casp8/T1"
    input_dir = append_rows(
        tmp_path,
        candidate_manifest=[],
        native_manifest=[(key,), (key,)],
        structure_files=[
            (key, f"{make_atom_line(1, 1.5)}\n{bad_line}\n", at(0)),
            ("unlisted", bad_line, at(0)),
        ],
    )
    atoms_df = extract.load_atoms(
        spark, LoadSources.of_tables(input_dir), f"{tmp_path}/atoms"
    )
    assert_rows_equal(atoms_df, [(key, "A", 1, "", "CA", "ALA", "C", 1.5, 0.0, 0.0)])
    assert_rows_equal(
        Table(spark, f"{tmp_path}/atoms")
        .read("quarantine")
        .select("object_key", "bad_line"),
        [(key, bad_line)],
    )


class StructurePair(NamedTuple):
    key: str
    native_key: str
    moving: np.ndarray
    fixed: np.ndarray
    positions: list[int]
    native_length: int

    def deviations(self) -> np.ndarray:
        return brute_force.superposed_distances(self.moving, self.fixed, slice(None))


@pytest.fixture(scope="module")
def pairs(spark, data) -> list[StructurePair]:
    """Return the candidate-native pairs that share at least three residues."""
    traces = defaultdict(dict)
    atoms_df = build_atom_table(read_table(spark, data, "structure_files"))
    for atom in atoms_df.filter("atom = 'CA' AND bad_line IS NULL").collect():
        traces[atom.object_key][atom.chain, atom.residue, atom.insertion] = (
            atom.x,
            atom.y,
            atom.z,
        )
    matched_pairs = []
    for key, trace in traces.items():
        native_key = re.sub(
            "^raw/structures/([^/]*/[^/]*)/[^/]*$", r"raw/native/\1", key
        )
        native = traces.get(native_key, {})
        shared = sorted(trace.keys() & native.keys())
        if native_key != key and len(shared) >= 3:
            points = (
                np.array([coords[residue] for residue in shared])
                for coords in (trace, native)
            )
            matched_pairs.append(
                StructurePair(
                    key,
                    native_key,
                    *points,
                    list(map(sorted(native).index, shared)),
                    len(native),
                )
            )
    assert matched_pairs
    return matched_pairs


def test_native_rmsd(spark, data, pairs):
    pair_rmsds = [(pair, np.sqrt((pair.deviations() ** 2).mean())) for pair in pairs]
    expected = [
        (pair.key, len(pair.moving), rmsd if rmsd >= 1e-4 else 0.0)
        for pair, rmsd in pair_rmsds
    ]
    assert_rows_equal(plans.native_rmsd(spark, data), expected)


def test_residue_error_profile(spark, data, pairs):
    by_residue = defaultdict(list)
    for pair in pairs:
        for position, deviation in zip(pair.positions, pair.deviations()):
            by_residue[pair.native_key, position].append(deviation)
    expected = [
        (*residue, len(errors), np.mean(errors), min(errors))
        for residue, errors in by_residue.items()
    ]
    assert_rows_equal(plans.residue_error_profile(spark, data), expected)


def test_estimate_gdt_ts(spark, data, pairs):
    expected = [
        (
            pair.key,
            len(pair.moving),
            25 * brute_force.gdt_total(pair.moving, pair.fixed) / pair.native_length,
        )
        for pair in pairs
        if len(pair.moving) >= 7
    ]
    assert_rows_equal(plans.estimate_gdt_ts(spark, data), expected)


def test_extreme_coordinates_do_not_fail_jobs(spark, tmp_path):
    body = "\n".join(
        make_atom_line(n, f"{n}e300", "-1e308", f"{n}e-300") for n in range(1, 9)
    )
    keys = ["raw/native/s/p", "raw/structures/s/p/c"]
    input_dir = append_rows(
        tmp_path, structure_files=[(key, body, at(0)) for key in keys]
    )
    assert_rows_equal(
        plans.contact_maps(spark, input_dir), [(key, 8, [0] * 64) for key in keys]
    )
    for query in (plans.native_rmsd, plans.estimate_gdt_ts):
        assert_rows_equal(query(spark, input_dir).select("n_shared"), [(8,)])


@pytest.mark.parametrize("reach", [9, 20])
def test_weight_model_recovers_ground_truth_formula(spark, reach):
    rng = np.random.default_rng(3)
    residue_sizes = {"GLY": 0.8, "ALA": 1.0, "TRP": 1.3}
    bodies, runs = {}, []
    for n in range(60):
        points, residue_types = random_walk(rng, 30).round(3), rng.choice(
            list(residue_sizes), 30
        )
        scale = np.array(
            [residue_sizes[residue_type] for residue_type in residue_types]
        )
        distances = np.linalg.norm(points[:, None] - points, axis=2)
        matrix = np.maximum(reach - distances, 0) ** 2 * np.outer(scale, scale)
        np.fill_diagonal(matrix, 0)
        bodies[f"k{n:02}"] = "\n".join(
            make_atom_line(r, *points[r], kind=residue_types[r]) for r in range(30)
        )
        runs.append(
            (
                n,
                f"k{n:02}",
                "\n".join(" ".join(f"{w:.3f}" for w in row) for row in matrix),
                0,
                at(0),
            )
        )
    runs.append((99, "k00", "0 1\n1 0", 0, at(0)))
    labeled_df = join_traces_with_maps(
        files(spark, **bodies, empty=None),
        create_input_df(spark, "extractor_runs", runs),
    )
    model = WeightModel.fit(labeled_df.filter("object_key < 'k50'"))
    errors = [
        row.relative_error
        for row in model.errors(labeled_df.filter("object_key >= 'k50'")).collect()
    ]
    assert len(errors) == 10 and max(errors) < 0.01
    assert_rows_equal(
        model.errors(labeled_df.filter("object_key = 'k00'")),
        [("k00", None, "wrong_side")],
    )
    assert_rows_equal(
        model.contact_weights(files(spark, a=None, b=make_atom_line(1, 0.0))),
        [("a", None, None), ("b", 1, [0])],
    )


def test_learned_weights_match_held_out_edition_maps(spark):
    input_dir = data_dir("sf0.01")
    file_keys = {
        row["object_key"] for row in read_table_rows(input_dir, "structure_files")
    }
    logged_maps = {
        key: np.frombuffer(blob)
        for key, blob in collect_rows(pack_contact_maps(spark, input_dir))
        if key in file_keys
    }
    errors = plans.contact_weight_errors(spark, input_dir).collect()
    assert sorted(row.object_key for row in errors) == sorted(logged_maps)
    assert (
        np.median([row.relative_error or np.inf for row in errors if row.held_out])
        < 0.01
    )
    within_tolerance = []
    for key, size, weights in collect_rows(
        plans.original_contact_weights(spark, input_dir)
    ):
        matrix = np.reshape(weights, (size, size))
        expected = logged_maps.get(key, [])
        assert np.array_equal(matrix, matrix.T) and not matrix.diagonal().any()
        if len(expected) == len(weights):
            is_as_sparse = np.count_nonzero(weights) <= 1.1 * np.count_nonzero(expected)
            within_tolerance.append(
                is_as_sparse
                and np.abs(expected - weights).sum() < 0.01 * expected.sum()
            )
    assert (
        len(within_tolerance)
        == sum(row.reject_reason != "wrong_side" for row in errors)
        and np.mean(within_tolerance) >= 0.9
    )


def test_held_out_error_is_near_zero_with_a_thousand_training_maps(spark):
    input_dir = data_dir("sf0.1")
    logged_maps = {
        key: np.frombuffer(blob)
        for key, blob in collect_rows(pack_contact_maps(spark, input_dir))
    }
    held_out_df = plans.original_contact_weights(spark, input_dir).filter(
        "split(object_key, '/')[2] = 'casp13'"
    )
    errors = [
        np.linalg.norm(logged_maps[key] - weights) / np.linalg.norm(logged_maps[key])
        for key, _, weights in collect_rows(held_out_df)
        if len(logged_maps.get(key, [])) == len(weights) and logged_maps[key].any()
    ]
    assert (
        len(errors) >= 100
        and np.median(errors) <= 0.001
        and np.mean(np.array(errors) > 0.01) <= 0.15
    )


def test_held_out_runs_do_not_leak_into_training(spark, tmp_path):
    # Only the third path segment identifies the source, so the first key is in the training set.
    keys = "raw/structures/casp9/casp13/a", "raw/structures/casp13/T1/a"
    input_dir = append_rows(
        tmp_path,
        structure_files=[
            (key, make_ca_trace_text([(0, 0, 0), (4, 0, 0)]), at(0)) for key in keys
        ],
        extractor_runs=[
            (1, keys[0], "0 2\n2 0", 0, at(0)),
            (2, keys[1], "0 90\n90 0", 0, at(0)),
        ],
    )
    assert_rows_equal(
        plans.original_contact_weights(spark, input_dir),
        [(key, 2, [0, 2, 2, 0]) for key in keys],
    )


def test_extractor_crash_or_timeout_is_isolated_to_its_row(spark):
    script = """case "$0" in
        crash) kill -9 $$;;
        hang) printf so; sleep 60;;
        fail) exit 3;;
        *) echo "$0 $1"; cat;;
    esac"""
    keys = ["crash", "hang", "fail", "a; b", "none", "nul\0"]
    keys_df = create_input_df(spark, "native_manifest", [(key,) for key in keys])
    runs_df = run_extractor(
        keys_df, files(spark, **{"a; b": "Å\r\n"}), ["sh", "-c", script], time_limit=3
    )
    assert_rows_equal(
        runs_df.drop("finished_at"),
        [
            ("crash", -9, ""),
            ("hang", None, "so"),
            ("fail", 3, ""),
            ("a; b", 0, "a; b present\nÅ\r\n"),
            ("none", 0, "none missing\n"),
            ("nul\0", 127, ""),
        ],
    )


def test_key_only_mode_passes_only_the_key_to_the_extractor(spark, tmp_path):
    input_dir = append_rows(
        tmp_path, candidate_manifest=[], native_manifest=[("raw/native/casp8/T1",)]
    )
    command = ["sh", "-c", 'echo "$0 $*"; cat', "bucket"]
    runs_df = extract.extract_maps(
        spark,
        LoadSources.of_tables(input_dir),
        f"{tmp_path}/runs",
        command,
        key_only=True,
    )
    assert_rows_equal(runs_df.select("stdout"), [("bucket raw/native/casp8/T1\n",)])


def test_external_features_match_parsed_extractor_output(spark, odd_data):
    expected = [
        (
            (key, stdout.count("\n"), [float(token) for token in stdout.split()], None)
            if exit_code == 0
            else (key, None, None, "failed")
        )
        for key, exit_code, stdout in collect_rows(
            plans.run_external_extractor(spark, odd_data)
        )
    ]
    assert_rows_equal(plans.external_features(spark, odd_data), expected)

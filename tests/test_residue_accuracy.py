"""Tests for the model that predicts per-residue local distance scores (lDDT)."""

import math
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel

from foldgrade.jobs import train
from foldgrade.operators import comparisons, residue_accuracy
from foldgrade.plans.common_sql import ATOMS
from foldgrade.plans.structures import predict_residue_accuracy
from foldgrade.sources.inputs import read_table, table_path
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    make_atom_line,
    data_dir,
    random_walk,
    collect_rows,
    make_ca_trace_text,
)


def reference_local_scores(input_dir: str, source: str) -> list[tuple]:
    """Return every residue of the source's candidates with its local score, computed by brute force."""
    traces = defaultdict(dict)
    with duckdb.connect() as connection:
        connection.register(
            "structure_files", pq.read_table(table_path(input_dir, "structure_files"))
        )
        columns = "object_key, chain, residue, insertion, [x, y, z]"
        ca_atoms = connection.sql(
            f"WITH {ATOMS} SELECT {columns} FROM first_atoms WHERE atom = 'CA'"
        ).fetchall()
    for key, *residue, point in ca_atoms:
        traces[key][tuple(residue)] = point
    rows = []
    for key, candidate in traces.items():
        if key.startswith(f"raw/structures/{source}/") and key.count("/") == 4:
            native = traces.get(f"raw/native/{source}/{key.split('/')[3]}", {})
            rows += [
                (key, *residue, local_score(residue, candidate, native))
                for residue in candidate
            ]
    return rows


def local_score(residue: tuple, candidate: dict, native: dict) -> float | None:
    other_residues = native.keys() - {residue} if residue in native else ()
    native_distances = {
        other: math.dist(native[residue], native[other]) for other in other_residues
    }
    is_preserved = [
        other in candidate
        and abs(math.dist(candidate[residue], candidate[other]) - distance) < tolerance
        for other, distance in native_distances.items()
        if distance < 15
        for tolerance in (0.5, 1, 2, 4)
    ]
    return sum(is_preserved) / len(is_preserved) if is_preserved else None


def test_every_holdout_residue_has_score_and_prediction(spark, data, tmp_path):
    files_path = table_path(data, "structure_files")
    rows = collect_rows(
        train.train_residue_model(spark, files_path, str(tmp_path), held_out="casp9")
    )
    assert_rows_equal([row[:-1] for row in rows], reference_local_scores(data, "casp9"))
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_saved_model_beats_mean_baseline_and_correlates_within_files(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    output_dir = str(tmp_path)
    result_df = train.train_residue_model(
        spark, table_path(input_dir, "structure_files"), output_dir
    )
    scored_pdf = result_df.toPandas().dropna()
    score_cols = ["local_score", "predicted_score"]
    metrics = train.read_report(spark, output_dir, "error").first()
    assert (
        metrics.n_scored == len(scored_pdf)
        and metrics.rmse < 0.6 * metrics.baseline_rmse
    )
    assert metrics.rmse == pytest.approx(
        np.sqrt(np.mean((scored_pdf.local_score - scored_pdf.predicted_score) ** 2))
    )
    demeaned_pdf = scored_pdf[score_cols] - scored_pdf.groupby("object_key")[
        score_cols
    ].transform("mean")
    assert demeaned_pdf.corr().iloc[0, 1] > 0.45
    model = LinearRegressionModel.load(
        train.get_artifact_path(spark, output_dir, "model")
    )
    files_df = read_table(spark, input_dir, "structure_files").where(
        "split(object_key, '/')[2] = 'casp13'"
    )
    assert_rows_equal(
        residue_accuracy.predict(model, comparisons.score_traces(files_df)),
        collect_rows(result_df),
    )


def test_holdout_natives_do_not_leak_into_predictions(spark, tmp_path):
    rng = np.random.default_rng(3)
    native = random_walk(rng, 20)
    bodies = {"raw/native/casp9/T1": make_ca_trace_text(native)}
    for n, source in enumerate(["casp9"] * 9 + ["casp13"]):
        bodies[f"raw/structures/{source}/T1/{n}"] = make_ca_trace_text(
            native + rng.normal(0, n / 5, native.shape)
        )
    bodies["raw/structures/casp13/T1/far"] = (
        f"{make_atom_line(1, '1e300')}\n{make_atom_line(2, '-1e300')}"
    )
    input_dir = append_rows(
        tmp_path, structure_files=[(key, body, at(0)) for key, body in bodies.items()]
    )
    without_native_df = predict_residue_accuracy(spark, input_dir)
    append_rows(
        tmp_path,
        structure_files=[("raw/native/casp13/T1", make_ca_trace_text(native), at(0))],
    )
    with_native_df = predict_residue_accuracy(spark, input_dir)
    assert (without_native_df.dropna().count(), with_native_df.dropna().count()) == (
        0,
        22,
    )
    assert_rows_equal(
        with_native_df.drop("local_score"),
        collect_rows(without_native_df.drop("local_score")),
    )


@pytest.mark.parametrize("size", [1, 2, 5, 300])
def test_features_are_invariant_to_rotation_and_translation(size):
    points = random_walk(np.random.default_rng(size), size)
    features = residue_accuracy.extract_residue_features(points)
    assert len(features) == size and np.isfinite(features).all()
    assert np.allclose(
        features, residue_accuracy.extract_residue_features(points[:, [1, 2, 0]] + 50)
    )

"""Tests for feature extraction, model training and evaluation reports."""

from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.regression import LinearRegressionModel

from foldgrade.errors import NoTrainingDataError
from foldgrade.jobs import train
from foldgrade.operators import exploration, regression
from foldgrade.operators.classifier import QualityClassifier, QualityModel
from foldgrade.operators.featurizers import (
    FilterBankFeaturizer,
    GridFeaturizer,
    OnnxFeaturizer,
)
from foldgrade.operators.images import label_files
from foldgrade.operators.neighbours import find_nearest_neighbours
from foldgrade.plans import models as plans
from foldgrade.session import create_small_df
from foldgrade.sources.inputs import read_table, table_path
from foldgrade.sources.tables import Table
from tests import brute_force
from tests.onnx_graph import build_conv_network
from tests.png_files import write_png
from tests.support import (
    append_rows,
    assert_rows_equal,
    at,
    data_dir,
    make_contact_map,
    collect_rows,
    read_table_rows,
)

EXAMPLE_SCHEMA = "path STRING, label INT, features ARRAY<DOUBLE>"


def to_training_arrays(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row["features"] for row in rows]), np.array(
        [row["label"] - 1 for row in rows]
    )


def accuracy_gain_over_baseline(labels, predictions) -> float:
    return np.equal(labels, predictions).mean() - max(Counter(labels).values()) / len(
        labels
    )


def test_network_features(spark, data):
    assert_rows_equal(
        plans.network_features(spark, data),
        [(r["path"], r["features"]) for r in brute_force.readable(data)],
    )
    expected = [
        (r["path"], r["split"], r["label"], r["id"], r["features"])
        for r in brute_force.read_labelled_images(data)
    ]
    assert_rows_equal(plans.image_features(spark, data), expected)


@pytest.mark.parametrize("cells", [8, 3])
def test_grid_features(spark, data, cells):
    expected = [
        (row["path"], brute_force.grid_features(row["pixels"], cells))
        for row in brute_force.readable(data)
    ]
    assert_rows_equal(plans.grid_features(spark, data, cells), expected)


@pytest.mark.parametrize(
    ("channels_first", "batch"), [(True, "any"), (False, 1), (True, 3)]
)
def test_onnx_features(spark, tmp_path, channels_first, batch):
    rng = np.random.default_rng(0)
    kernels = rng.normal(size=(5, 3, 1, 1))
    biases = rng.normal(size=5)
    image = rng.integers(0, 256, (8, 8))
    network_path = tmp_path / "network.onnx"
    network_path.write_bytes(
        build_conv_network(
            kernels,
            biases,
            size=8,
            stride=1,
            cells=2,
            channels_first=channels_first,
            batch=batch,
        )
    )
    files = [
        ("fits", write_png(image), at(0)),
        ("resized", write_png([[51] * 3]), at(0)),
        ("null", None, at(0)),
    ]

    def compute_pooled_features(pixels: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            kernels.sum(axis=1) * (pixels / 127.5 - 1) + biases[:, None, None], 0
        )
        return activations.reshape(5, 2, 4, 2, 4).mean(axis=(2, 4)).ravel()

    extract_features = partial(
        plans.pretrained_deep_features,
        spark,
        append_rows(tmp_path, image_files=files * 7),
    )
    expected = [
        ("fits", compute_pooled_features(image)),
        ("resized", compute_pooled_features(np.full((8, 8), 51))),
    ]
    assert_rows_equal(extract_features(str(network_path), width=20), expected * 7, 1e-5)
    assert (
        len(extract_features(str(network_path), "responses", 320).first().features)
        == 320
    )
    with pytest.raises(Exception, match="20 values per image, not 2048"):
        extract_features(str(network_path)).collect()


def test_featurizer_is_saved_with_classifier(spark, odd_data, tmp_path):
    network_path = tmp_path / "network.onnx"
    network_path.write_bytes(
        build_conv_network(
            np.ones((1, 3, 1, 1)), np.full(1, 3), size=8, stride=1, cells=2
        )
    )
    files_df = label_files(read_table(spark, odd_data, "image_files"))
    for featurizer in (GridFeaturizer(3), OnnxFeaturizer(str(network_path), width=4)):
        fitted = Pipeline(stages=[featurizer, QualityClassifier()]).fit(files_df)
        train.save_classifier(spark, fitted, f"{tmp_path}/model")
        loaded = train.load_classifier(spark, f"{tmp_path}/model")
        assert type(loaded.stages[0]) is type(featurizer)
        assert sorted(collect_rows(loaded.transform(files_df))) == sorted(
            collect_rows(fitted.transform(files_df))
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_objective_is_near_optimal_within_twenty_iterations(spark, scale):
    input_dir = data_dir(scale)
    features, classes = to_training_arrays(
        brute_force.read_labelled_images(input_dir, "train")
    )
    optimal_loss = brute_force.objective(
        features, classes, *brute_force.fit_to_convergence(features, classes)
    )
    coef_table = np.array(
        sorted(collect_rows(plans.model_coefficients(spark, input_dir)))
    ).reshape(4, 32, 4)
    final_loss = brute_force.objective(
        features, classes, coef_table[:, :, 2], coef_table[:, 0, 3]
    )
    iterations, history = zip(
        *sorted(collect_rows(plans.objective_history(spark, input_dir)))
    )
    assert optimal_loss - 1e-6 <= final_loss <= 1.02 * optimal_loss
    assert history[-1] == pytest.approx(final_loss, rel=1e-3)
    assert iterations == tuple(range(len(history))) and len(history) <= 21
    assert history[0] <= np.log(4) and list(history) == sorted(history, reverse=True)


def test_training_saves_model_and_reports(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_dir = str(tmp_path)
    featurizer = FilterBankFeaturizer.from_table(
        read_table(spark, input_dir, "network_filters")
    )
    predictions_df = train.train_classifier(
        spark, table_path(input_dir, "image_files"), featurizer, output_dir
    )
    _, labels, predictions, _ = zip(*collect_rows(predictions_df))
    assert accuracy_gain_over_baseline(labels, predictions) >= 0.1

    coef_table = np.array(
        sorted(collect_rows(train.read_report(spark, output_dir, "coefficients")))
    ).reshape(4, 32, 4)
    expected = []
    for row in brute_force.read_labelled_images(input_dir, "train"):
        exp_logits = np.exp(coef_table[:, :, 2] @ row["features"] + coef_table[:, 0, 3])
        expected.append(
            (
                row["path"],
                row["label"],
                exp_logits.argmax() + 1,
                exp_logits.max() / exp_logits.sum(),
            )
        )
    assert_rows_equal(predictions_df, expected)

    eval_df = predictions_df.selectExpr(
        "double(label) AS label", "double(prediction) AS prediction"
    )
    metric_names = [
        "accuracy",
        "weightedPrecision",
        "weightedRecall",
        "weightedTruePositiveRate",
        "weightedFalsePositiveRate",
        "f1",
    ]
    mllib_metrics = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(eval_df)
        for name in metric_names
    ]
    assert_rows_equal(
        train.read_report(spark, output_dir, "metrics_weighted"),
        [(len(labels), *mllib_metrics)],
    )
    assert_rows_equal(
        train.read_report(spark, output_dir, "metrics_by_label").select(
            "label", "support"
        ),
        Counter(labels).items(),
    )
    unreadable = [
        (r["path"],)
        for r in brute_force.images(input_dir)
        if r["split"] == "train" and r["pixels"] is None
    ]
    assert_rows_equal(train.read_report(spark, output_dir, "unreadable"), unreadable)
    history_df = (
        train.load_classifier(spark, output_dir).stages[1].objective_table(spark)
    )
    assert_rows_equal(
        train.read_report(spark, output_dir, "objective"), collect_rows(history_df)
    )


def test_reloaded_model_gives_same_holdout_predictions(spark):
    paths, labels, original, reloaded = zip(
        *collect_rows(plans.model_roundtrip(spark, data_dir("sf0.1")))
    )
    assert sorted(paths) == sorted(
        row["path"]
        for row in brute_force.read_labelled_images(data_dir("sf0.1"), "test")
    )
    assert original == reloaded and accuracy_gain_over_baseline(labels, original) >= 0.1


@pytest.mark.parametrize("labels", [(3,), (2, 4)])
def test_only_labels_seen_in_training_are_predicted(spark, labels):
    rows = [
        (f"p{n}", label, [label + n / 100, 7.0]) for label in labels for n in range(10)
    ]
    examples_df = create_small_df(
        spark, [*rows, ("unreadable", 1, None)], EXAMPLE_SCHEMA
    )
    model = QualityClassifier().fit(examples_df)
    assert_rows_equal(
        model.transform(examples_df).select("label", "prediction"),
        [(row[1], row[1]) for row in rows] + [(1, None)],
    )
    constant_feature_df = (
        model.coefficient_table(spark)
        .filter("feature = 1")
        .select("label", "coefficient")
    )
    assert_rows_equal(constant_feature_df, [(label, 0.0) for label in labels])


def test_ties_resolve_to_lowest_label_and_large_margins_do_not_overflow(spark):
    model = QualityModel(
        labels=[1, 2, 3], intercepts=[0.0] * 3, coefficients=[[0.0], [1.0], [1.0]]
    )
    predictions_df = model.transform(
        create_small_df(spark, [("p", 1, [5000.0])], EXAMPLE_SCHEMA)
    )
    assert_rows_equal(predictions_df.select("prediction", "probability"), [(2, 0.5)])
    with pytest.raises(Exception, match="needs 1 features"):
        model.transform(
            create_small_df(spark, [("p", 1, [1.0, 2.0])], EXAMPLE_SCHEMA)
        ).collect()


def test_cross_validation_matches_converged_fits(spark):
    rows = brute_force.read_labelled_images(data_dir("sf0.1"), "train")
    features, classes = to_training_arrays(rows)
    folds = np.array(
        [int(row["id"][4]) % 3 if row["id"][4:5].isdigit() else 0 for row in rows]
    )
    trials = collect_rows(plans.tune_classifier(spark, data_dir("sf0.1")))
    correct_counts = Counter()
    assert len(trials) == 9
    for reg_param, fold, n_train, n_val, accuracy, _ in trials:
        val_mask = folds == fold
        weights, intercepts = brute_force.fit_to_convergence(
            features[~val_mask], classes[~val_mask], reg_param
        )
        is_correct = (features[val_mask] @ weights.T + intercepts).argmax(
            axis=1
        ) == classes[val_mask]
        assert (n_train, n_val) == ((~val_mask).sum(), val_mask.sum())
        assert accuracy == pytest.approx(is_correct.mean(), abs=0.03)
        correct_counts[reg_param] += round(accuracy * n_val)
    best_reg_param = max(
        correct_counts, key=lambda reg_param: (correct_counts[reg_param], reg_param)
    )
    assert all(trial[-1] == (trial[0] == best_reg_param) for trial in trials)


def find_nearest_neighbors(queries: list[tuple], examples: list[tuple]) -> list[tuple]:
    neighbours = []
    for path, _, features in queries:
        ranked = sorted(
            (np.linalg.norm(np.subtract(features, other)), name, label)
            for name, label, other in examples
        )
        neighbours += [
            (path, rank, name, label, distance)
            for rank, (distance, name, label) in enumerate(ranked[:5], 1)
        ]
    return neighbours


def test_nearest_training_images(spark, data):
    test_rows, train_rows = (
        [
            (r["path"], r["label"], r["features"])
            for r in brute_force.read_labelled_images(data, split)
        ]
        for split in ("test", "train")
    )
    assert_rows_equal(
        plans.nearest_training_images(spark, data),
        find_nearest_neighbors(test_rows, train_rows),
    )


@pytest.mark.parametrize(
    ("n_examples", "cell_size"), [(0, 10), (3, 1), (300, 4), (600, 40)]
)
def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(
    spark, n_examples, cell_size
):
    rng = np.random.default_rng(4)

    def make_points(prefix: str, count: int) -> list[tuple]:
        lattice = (
            rng.integers(0, 9, (count, 3)) * (np.arange(count) % 3 > 0)[:, None]
            + 1000.0
        )
        return [
            (f"{prefix}{n}", n % 4 + 1, point)
            for n, point in enumerate(lattice.tolist())
        ]

    queries = [*make_points("q", 90), ("far", 1, [0.0, 0.0, 0.0])]
    examples = make_points("e", n_examples)
    result_df = find_nearest_neighbours(
        *(create_small_df(spark, rows, EXAMPLE_SCHEMA) for rows in (queries, examples)),
        cell_size=cell_size,
    )
    assert_rows_equal(result_df, find_nearest_neighbors(queries, examples))


def test_principal_components(spark, data, tmp_path):
    grids = {
        row["path"]: brute_force.grid_features(row["pixels"])
        for row in brute_force.read_labelled_images(data)
    }
    train_features = np.array(
        [grid for path, grid in grids.items() if path.startswith("images/train/")]
    )
    covariance = np.cov(train_features.T)
    components_df = train.fit_pca(spark, table_path(data, "image_files"), str(tmp_path))
    component_ids, variances, variance_ratios, loadings = map(
        np.array, zip(*sorted(collect_rows(components_df)))
    )
    assert component_ids.tolist() == [1, 2, 3, 4, 5]
    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[:-6:-1])
    assert np.allclose(variance_ratios, variances / covariance.trace())
    assert np.allclose(loadings @ covariance, variances[:, None] * loadings)
    assert np.allclose(loadings @ loadings.T, np.eye(5))
    coordinates = [
        (path, loadings @ (grid - train_features.mean(axis=0)))
        for path, grid in grids.items()
    ]
    assert_rows_equal(
        Table(spark, str(tmp_path)).read().select("path", "coordinates"), coordinates
    )


@pytest.mark.parametrize(("copies", "n_components"), [(0, 0), (1, 0), (7, 5)])
def test_pca_and_clustering_handle_identical_rows(spark, copies, n_components):
    examples_df = create_small_df(spark, [("p", 1, [0.1] * 6)] * copies, EXAMPLE_SCHEMA)
    components_df = exploration.PrincipalComponents.fit(examples_df).table(spark)
    assert_rows_equal(
        components_df.select("variance", "variance_share"), [(0.0, None)] * n_components
    )
    assert_rows_equal(exploration.cluster(examples_df)[0], [("p", 1, 0, 0.0)] * copies)


def test_image_clusters_are_compact_and_converged(spark):
    input_dir = data_dir("sf0.1")
    grids = {
        row["path"]: brute_force.grid_features(row["pixels"])
        for row in brute_force.readable(input_dir)
    }
    paths, clusters, distances = map(
        np.array, zip(*collect_rows(plans.cluster_images(spark, input_dir)))
    )
    assert sorted(paths) == sorted(grids) and set(clusters) <= set(range(16))
    points = np.array([grids[path] for path in paths])
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroid_distances = np.array(
        [
            ((points - points[clusters == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in cluster_ids
        ]
    )
    assert np.allclose(
        distances, centroid_distances[assignments, np.arange(len(assignments))]
    )
    assert distances.sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (centroid_distances.argmin(axis=0) == assignments).mean() >= 0.95


def editions(input_dir: str) -> tuple[list[dict], list[dict]]:
    """Split candidates into training (earlier editions) and holdout (CASP13) rows, with invalid scores as ``None``."""
    rows = [
        {
            **row,
            "score": (
                row["score"]
                if row["score"] is not None and 0 <= row["score"] <= 100
                else None
            ),
        }
        for group in brute_force.group_candidates(input_dir).values()
        for row in group
    ]
    holdout_rows = [row for row in rows if row["candidate_source"] == "casp13"]
    return [row for row in rows if row["candidate_source"] != "casp13"], holdout_rows


def test_score_model_beats_mean_baseline(spark, tmp_path):
    train_rows, holdout_rows = editions(data_dir("sf0.1"))
    rows = collect_rows(
        train.train_score_model(
            spark, table_path(data_dir("sf0.1"), "stored_candidates"), str(tmp_path)
        )
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row["candidate_id"], row["score"]) for row in holdout_rows],
    )
    assert all(0 <= row[2] <= 100 for row in rows)
    scores, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    train_mean = np.mean(
        [row["score"] for row in train_rows if row["score"] is not None]
    )
    rmse, baseline_rmse = (
        np.sqrt(((estimate - scores) ** 2).mean())
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.75 * baseline_rmse
    assert_rows_equal(
        train.read_report(spark, str(tmp_path), "error"),
        [(len(scores), rmse, baseline_rmse)],
    )
    assert (
        LinearRegressionModel.load(
            train.get_artifact_path(spark, str(tmp_path), "model")
        ).numFeatures
        > 0
    )


def test_ranker_pairwise_accuracy_on_holdout(spark):
    best_scores = defaultdict(float)
    for row in editions(data_dir("sf0.1"))[1]:
        key = row["protein_id"], row["candidate_id"]
        best_scores[key] = np.fmax(
            best_scores.get(key, np.nan),
            np.nan if row["score"] is None else row["score"],
        )
    ranked = defaultdict(dict)
    for protein_id, candidate_id, rank in collect_rows(
        plans.rank_candidates_learned(spark, data_dir("sf0.1"))
    ):
        ranked[protein_id][rank] = best_scores.pop((protein_id, candidate_id))
    assert not best_scores
    pairwise_accuracies = []
    for scores in ranked.values():
        ordered_scores = [scores[rank + 1] for rank in range(len(scores))]
        is_concordant = [
            first > second
            for first, second in combinations(ordered_scores, 2)
            if first > second or first < second
        ]
        pairwise_accuracies += [np.mean(is_concordant)] if is_concordant else []
    assert np.mean(pairwise_accuracies) >= 0.7


def test_natives_and_holdout_scores_do_not_leak_into_predictions(
    spark, odd_data, tmp_path
):
    rows = [
        tuple(
            {
                **row,
                "score": 1.0 if row["candidate_source"] == "casp13" else row["score"],
            }.values()
        )
        for row in read_table_rows(odd_data, "stored_candidates")
        if row["protein_id"] is not None
    ]
    modified_dir = append_rows(tmp_path, stored_candidates=rows)
    for query in (plans.predict_score_from_map, plans.rank_candidates_learned):
        assert_rows_equal(
            query(spark, modified_dir).drop("score"),
            collect_rows(query(spark, odd_data).drop("score")),
            1e-6,
        )


def test_saved_ranker_reproduces_ranking(spark, odd_data, tmp_path):
    ranked_df = train.train_ranker(
        spark, table_path(odd_data, "stored_candidates"), str(tmp_path)
    )
    saved_model = LinearRegressionModel.load(
        train.get_artifact_path(spark, str(tmp_path), "model")
    )
    examples_df = regression.build_ranking_examples(
        read_table(spark, odd_data, "stored_candidates")
    )
    assert_rows_equal(
        regression.rank_held_out(saved_model, examples_df), collect_rows(ranked_df)
    )


def test_saved_centroids_equal_cluster_means(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    points_by_cluster = defaultdict(list)
    grids = {
        row["path"]: brute_force.grid_features(row["pixels"])
        for row in brute_force.readable(input_dir)
    }
    for path, cluster, _ in collect_rows(
        train.cluster_images(spark, table_path(input_dir, "image_files"), str(tmp_path))
    ):
        points_by_cluster[cluster].append(grids[path])
    expected = [
        (cluster, len(points), np.mean(points, axis=0))
        for cluster, points in points_by_cluster.items()
    ]
    assert_rows_equal(Table(spark, str(tmp_path)).read(), expected)


def test_map_features_do_not_clip_weights():
    small, large = (
        regression.extract_map_features(np.full((3, 3), weight))
        for weight in (60.0, 70.0)
    )
    assert (large >= small).all() and (large > small).any()


def test_holdout_rows_get_fallback_predictions_without_training_data(spark, tmp_path):
    contacts = {
        "odd": [(0, 9)],
        "plain": [(0, 6), (1, 7)],
        "typical": [(0, 6), (1, 7), (0, 9)],
    }
    rows = [
        (name, "T1", make_contact_map(10, pairs), "casp13", 20.0)
        for name, pairs in contacts.items()
    ]
    input_dir = append_rows(tmp_path, stored_candidates=rows)
    assert_rows_equal(
        plans.predict_score_from_map(spark, input_dir),
        [(name, 20.0, 50.0) for name in contacts],
    )
    expected = [("T1", "typical", 1), ("T1", "plain", 2), ("T1", "odd", 3)]
    assert_rows_equal(plans.rank_candidates_learned(spark, input_dir), expected)


def test_model_roundtrip_raises_without_training_images(spark, tmp_path):
    images = [("images/test/good/T0950", write_png([[1]]), at(0))]
    input_dir = append_rows(
        tmp_path, image_files=images, network_filters=[(0, 0.0, [1.0] * 9)]
    )
    with pytest.raises(NoTrainingDataError):
        plans.model_roundtrip(spark, input_dir)

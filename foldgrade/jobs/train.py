"""Jobs that fit, save and load models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.grades import Bands
from foldgrade.operators import (
    comparisons,
    exploration,
    metrics,
    regression,
    residue_accuracy,
)
from foldgrade.operators.classifier import (
    TUNING_ITERATIONS,
    TUNING_REG_PARAMS,
    QualityClassifier,
    QualityModel,
    cross_validate,
)
from foldgrade.operators.featurizers import (
    FilterBankFeaturizer,
    GridFeaturizer,
    ImageFeaturizer,
    featurize_readable_files,
)
from foldgrade.operators.images import diff_images, label_files
from foldgrade.operators.manifests import has_source
from foldgrade.operators.pair_potential import fit_energies
from foldgrade.session import materialize, materialize_table, run_concurrently
from foldgrade.sources import storage
from foldgrade.sources.inputs import (
    Locations,
    read_image_files,
    read_location,
    read_structure_files,
    read_table,
    read_score_bands,
    table_path,
)
from foldgrade.sources.tables import Table
from foldgrade.sources.versions import get_current_version, new_version, require_version


def publish(
    spark: SparkSession,
    location: str,
    metadata: Mapping | None = None,
    **artifacts: MLWritable | DataFrame,
) -> None:
    """Atomically publish the named models and reports as the current version at ``location``."""

    def save_artifact(artifact: MLWritable | DataFrame, path: str) -> None:
        if isinstance(artifact, DataFrame):
            artifact.write.parquet(path)
        else:
            artifact.write().session(spark).save(path)

    with new_version(spark, location) as version:
        tasks = [
            partial(save_artifact, artifact, f"{version.folder}/{name}")
            for name, artifact in artifacts.items()
        ]
        run_concurrently(spark, *tasks)
        version.record.update(metadata or {})


def get_artifact_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of the model or report ``name`` in the current version at ``location``."""
    return f"{require_version(spark, location).folder}/{name}"


def read_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a report that was saved with the current model."""
    return spark.read.parquet(get_artifact_path(spark, location, name))


def save_classifier(
    spark: SparkSession,
    pipeline: PipelineModel,
    location: str,
    bands: Bands = Bands(),
    **reports: DataFrame,
) -> None:
    """Save a featurizer, its classifier and the ``bands`` that define the labels, replacing earlier ones."""
    featurizer, classifier = pipeline.stages
    publish(
        spark,
        location,
        bands.note(),
        featurizer=featurizer,
        classifier=classifier,
        **reports,
    )


def load_classifier(spark: SparkSession, location: str) -> PipelineModel:
    """Load a featurizer and its classifier as a pipeline model.

    ``location`` is either the output of :func:`save_classifier`, or a directory with the
    ``network_filters`` and ``saved_classifier`` tables of an externally trained model.
    """
    if storage.exists(spark, table_path(location, "saved_classifier")):
        stages = run_concurrently(
            spark,
            lambda: FilterBankFeaturizer.from_table(
                read_table(spark, location, "network_filters")
            ),
            lambda: QualityModel.from_table(
                read_table(spark, location, "saved_classifier")
            ),
        )
    else:
        version_dir = require_version(spark, location).folder
        stages = run_concurrently(
            spark,
            lambda: ImageFeaturizer.read()
            .session(spark)
            .load(f"{version_dir}/featurizer"),
            lambda: QualityModel.read()
            .session(spark)
            .load(f"{version_dir}/classifier"),
        )
    return PipelineModel(stages)


def write_features(
    spark: SparkSession,
    images: Locations,
    featurizer: ImageFeaturizer,
    output_path: str,
) -> DataFrame:
    """Write the ``path`` and ``features`` of every image, and return the rows for readable images.

    Training, tuning and scoring accept this table in place of the images, which avoids rerunning the network.
    """
    files = read_image_files(spark, images, deferred=True).select("path", "content")
    table = Table(spark, output_path, **read_score_bands(spark, images).note())
    return table.replace(featurizer.transform(files)).filter("features IS NOT NULL")


def build_training_examples(
    spark: SparkSession, images: Locations, featurizer: ImageFeaturizer
) -> DataFrame:
    """Checkpoint the labelled features of the four training directories; unreadable files get null features."""
    files = label_files(read_image_files(spark, images, "train", deferred=True))
    return materialize(featurizer.transform(files.drop("split", "modified_at")))


def train_classifier(
    spark: SparkSession,
    images: Locations,
    featurizer: ImageFeaturizer,
    location: str,
    classifier: QualityClassifier | None = None,
) -> DataFrame:
    """Fit the classifier on the training directories, save it, and return its training set predictions.

    The reports saved with it are ``coefficients``, ``objective``, ``metrics_by_label``,
    ``metrics_weighted`` and ``unreadable``, which lists the skipped files.
    """
    examples = build_training_examples(spark, images, featurizer)
    bands = read_score_bands(spark, images)
    predictions = _fit_and_save(examples, featurizer, classifier, bands, location)
    return predictions.select("path", "label", "prediction", "probability")


def retrain_classifier(
    spark: SparkSession,
    images: Locations,
    featurizer: ImageFeaturizer,
    location: str,
    classifier: QualityClassifier | None = None,
) -> DataFrame:
    """Train like :func:`train_classifier`, tracking data lineage for directories that other programs modify.

    Each image gets a ``pixel_sum``, and two extra reports are saved. ``training_set`` lists the images this
    model was trained on. ``changes`` lists those ``added``, ``changed`` or ``gone`` since the last retraining.
    """
    files = label_files(read_image_files(spark, images, "train", deferred=True))
    examples = materialize(
        featurizer.transform_with_sums(files.select("path", "label", "content"))
    )
    training_set = examples.filter("features IS NOT NULL").select("path", "pixel_sum")
    previous_version = get_current_version(spark, location)
    was_tracked = previous_version and storage.exists(
        spark, f"{previous_version.folder}/training_set"
    )
    previous_set = (
        read_report(spark, location, "training_set")
        if was_tracked
        else training_set.filter("false")
    )
    reports = {
        "training_set": training_set.hint("rebalance"),
        "changes": diff_images(previous_set, training_set),
    }
    bands = read_score_bands(spark, images)
    predictions = _fit_and_save(
        examples, featurizer, classifier, bands, location, **reports
    )
    return predictions.select("path", "label", "pixel_sum", "prediction", "probability")


def _fit_and_save(
    examples: DataFrame,
    featurizer: ImageFeaturizer,
    classifier: QualityClassifier | None,
    bands: Bands,
    location: str,
    **reports: DataFrame,
) -> DataFrame:
    """Fit the model, save it with the standard and extra ``reports``, and predict on the readable ``examples``."""
    spark = examples.sparkSession
    model = (classifier or QualityClassifier()).fit(examples)
    predictions = model.transform(examples.filter("features IS NOT NULL"))
    confusion_matrix = materialize(metrics.compute_confusion_matrix(predictions))
    save_classifier(
        spark,
        PipelineModel([featurizer, model]),
        location,
        bands,
        coefficients=model.coefficient_table(spark).coalesce(1),
        objective=model.objective_table(spark).coalesce(1),
        metrics_by_label=metrics.by_label(confusion_matrix),
        metrics_weighted=metrics.compute_weighted_metrics(confusion_matrix),
        unreadable=examples.filter("features IS NULL").select("path").hint("rebalance"),
        **reports,
    )
    return predictions


def tune_classifier(
    spark: SparkSession,
    images: Locations,
    featurizer: ImageFeaturizer,
    location: str,
    reg_params: Sequence[float] = TUNING_REG_PARAMS,
) -> DataFrame:
    """Select the regularization strength by cross-validation, refit and save; return the ``trials`` report."""
    examples = build_training_examples(spark, images, featurizer)
    best_reg_param, trials = cross_validate(examples, reg_params)
    model = QualityClassifier(maxIter=TUNING_ITERATIONS, regParam=best_reg_param).fit(
        examples
    )
    pipeline = PipelineModel([featurizer, model])
    bands = read_score_bands(spark, images)
    save_classifier(spark, pipeline, location, bands, trials=trials.coalesce(1))
    return trials


def train_score_model(
    spark: SparkSession,
    candidates_path: str,
    location: str,
    held_out: str = regression.HELD_OUT_SOURCE,
) -> DataFrame:
    """Regress the score on the contact map, save the model with its held-out ``error``, and return predictions."""
    candidates = read_location(spark, candidates_path, "stored_candidates")
    examples = regression.build_score_examples(candidates, held_out)
    model = regression.fit(examples)
    publish(
        spark,
        location,
        model=model,
        error=regression.compute_held_out_error(model, examples),
    )
    return regression.predict_held_out(model, examples).select(
        "candidate_id", "score", "predicted_score"
    )


def train_ranker(
    spark: SparkSession,
    candidates_path: str,
    location: str,
    held_out: str = regression.HELD_OUT_SOURCE,
) -> DataFrame:
    """Train a ranker on contact map and consensus features, save it, and rank the held-out candidates."""
    candidates = read_location(spark, candidates_path, "stored_candidates")
    examples = regression.build_ranking_examples(candidates, held_out)
    model = regression.fit(examples, untrained=regression.CONSENSUS_SCORE_EXPR)
    return run_concurrently(
        spark,
        lambda: regression.rank_held_out(model, examples),
        lambda: publish(spark, location, model=model),
    )[0]


def train_residue_model(
    spark: SparkSession,
    structures: Locations,
    location: str,
    held_out: str = regression.HELD_OUT_SOURCE,
) -> DataFrame:
    """Train a per-residue local distance score model on the structure files of all sources except ``held_out``.

    The ``model`` is saved with its held-out ``error``. Returns per-residue predictions for the held-out candidates.
    """
    scored_traces = comparisons.score_traces(read_structure_files(spark, structures))
    traces = materialize_table(
        scored_traces.selectExpr("*", f"{has_source(held_out)} AS held_out")
    )
    model = residue_accuracy.fit(traces)
    predictions = materialize_table(
        residue_accuracy.predict(model, traces.filter("held_out"))
    )
    publish(
        spark,
        location,
        model=model,
        error=residue_accuracy.held_out_error(predictions, traces),
    )
    return predictions


def train_pair_potential(
    spark: SparkSession,
    structures: Locations,
    location: str,
    held_out: str | None = None,
) -> None:
    """Fit and save residue pair ``energies``, using the files of all sources except ``held_out``."""
    files = read_structure_files(spark, structures)
    training_files = (
        files if held_out is None else files.filter(f"NOT {has_source(held_out)}")
    )
    publish(spark, location, energies=fit_energies(training_files))


def fit_pca(
    spark: SparkSession, images: Locations, output_path: str, n_components: int = 5
) -> DataFrame:
    """Fit PCA on the training images' grid features, write all images' projections, and return the components."""
    files = label_files(
        read_image_files(spark, images, deferred=True).select("path", "content")
    )
    features = materialize(
        featurize_readable_files(GridFeaturizer(), files.drop("candidate_id"))
    )
    components = exploration.PrincipalComponents.fit(
        features.filter("split = 'train'"), n_components
    )
    Table(spark, output_path).replace(components.project(features))
    return components.table(spark)


def cluster_images(
    spark: SparkSession, images: Locations, output_path: str, k: int = 16
) -> DataFrame:
    """Cluster all readable images by their grid features, write the centroids, and return the assignments."""
    files = read_image_files(spark, images, deferred=True).select("path", "content")
    assignments, centroids = exploration.cluster(
        materialize(featurize_readable_files(GridFeaturizer(), files)), k
    )
    Table(spark, output_path).replace(centroids.coalesce(1))
    return assignments

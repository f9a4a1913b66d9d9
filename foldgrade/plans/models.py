"""Queries that extract features from images or contact maps and train models on them."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldgrade.jobs import train
from foldgrade.operators.classifier import QualityClassifier, QualityModel
from foldgrade.operators.featurizers import (
    INCEPTION_WIDTH,
    FilterBankFeaturizer,
    GridFeaturizer,
    OnnxFeaturizer,
    featurize_readable_files,
)
from foldgrade.operators.images import label_files
from foldgrade.operators.neighbours import find_nearest_neighbours
from foldgrade.plans.fitting import empty_without_training_data
from foldgrade.plans.images import union_labelled_images
from foldgrade.session import materialize, new_folder
from foldgrade.sources.inputs import read_image_files, read_table, table_path


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write filter-bank features for every readable image and return the written table."""
    output_dir = new_folder(spark, "features")
    return train.write_features(
        spark,
        _image_table_path(data_dir),
        _load_filter_bank(spark, data_dir),
        output_dir,
    )


def grid_features(spark: SparkSession, data_dir: str, cells: int = 8) -> DataFrame:
    """Compute the mean brightness per cell of a ``cells`` x ``cells`` grid for every readable image."""
    files_df = read_image_files(spark, _image_table_path(data_dir)).select(
        "path", "content"
    )
    return featurize_readable_files(GridFeaturizer(cells), files_df)


def pretrained_deep_features(
    spark: SparkSession,
    data_dir: str,
    network: str,
    output: str = "",
    width: int = INCEPTION_WIDTH,
) -> DataFrame:
    """Extract pooled features from every readable image with the ONNX file ``network``, such as InceptionV3."""
    files_df = read_image_files(spark, _image_table_path(data_dir)).select(
        "path", "content"
    )
    return featurize_readable_files(OnnxFeaturizer(network, output, width), files_df)


def image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, label and filter-bank features of every labelled image, for use as classifier input."""
    files_df = label_files(
        read_image_files(spark, _image_table_path(data_dir)).select("path", "content")
    )
    return featurize_readable_files(_load_filter_bank(spark, data_dir), files_df)


@empty_without_training_data(
    "path STRING, label INT, prediction INT, probability DOUBLE"
)
def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the quality classifier; return its prediction for each training image."""
    model_dir = new_folder(spark, "classifier")
    return train.train_classifier(
        spark,
        _image_table_path(data_dir),
        _load_filter_bank(spark, data_dir),
        model_dir,
    )


@empty_without_training_data(
    "label INT, feature INT, coefficient DOUBLE, intercept DOUBLE"
)
def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier and return its coefficients and intercepts by label."""
    return _fit_quality_model(spark, data_dir)[1].coefficient_table(spark)


@empty_without_training_data("iteration INT, objective DOUBLE")
def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier and return its objective value at each iteration."""
    return _fit_quality_model(spark, data_dir)[1].objective_table(spark)


@empty_without_training_data(
    "path STRING, label INT, prediction INT, reloaded_prediction INT",
    due=partial(union_labelled_images, split="test"),
)
def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and return its test-image predictions before and after a save/load round trip."""
    model = PipelineModel(list(_fit_quality_model(spark, data_dir)))
    model_dir = new_folder(spark, "classifier")
    train.save_classifier(spark, model, model_dir)
    files_df = label_files(read_image_files(spark, _image_table_path(data_dir), "test"))
    predictions_df = model.transform(
        files_df.selectExpr("path", "label", "content", "content AS file")
    )
    reloaded_predictions_df = train.load_classifier(spark, model_dir).transform(
        predictions_df.filter("prediction IS NOT NULL").selectExpr(
            "path", "label", "prediction AS first_prediction", "file AS content"
        )
    )
    return reloaded_predictions_df.selectExpr(
        "path",
        "label",
        "first_prediction AS prediction",
        "prediction AS reloaded_prediction",
    )


@empty_without_training_data(
    "strength DOUBLE, fold INT, n_train BIGINT, n_held BIGINT, accuracy DOUBLE, chosen BOOLEAN"
)
def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularization strength with folds grouped by target; refit and save the best model."""
    model_dir = new_folder(spark, "classifier")
    return train.tune_classifier(
        spark,
        _image_table_path(data_dir),
        _load_filter_bank(spark, data_dir),
        model_dir,
    )


def nearest_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest training images to each test image, to help explain or check its prediction."""
    features_df = materialize(image_features(spark, data_dir))
    return find_nearest_neighbours(
        features_df.filter("split = 'test'"), features_df.filter("split = 'train'")
    )


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components of the training images' grid features."""
    return train.fit_pca(
        spark, _image_table_path(data_dir), new_folder(spark, "coordinates")
    )


def cluster_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all readable images into at most 16 clusters, without using their labels."""
    return train.cluster_images(
        spark, _image_table_path(data_dir), new_folder(spark, "centres")
    )


@empty_without_training_data(
    "candidate_id STRING, score DOUBLE, predicted_score DOUBLE"
)
def predict_score_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest edition's scores from contact maps, using a model trained on earlier editions."""
    candidates_path = table_path(data_dir, "stored_candidates")
    return train.train_score_model(
        spark, candidates_path, new_folder(spark, "score-model")
    )


@empty_without_training_data("protein_id STRING, candidate_id STRING, position INT")
def rank_candidates_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest edition's candidates within each target, using a model trained on earlier editions."""
    candidates_path = table_path(data_dir, "stored_candidates")
    return train.train_ranker(spark, candidates_path, new_folder(spark, "ranker"))


def _image_table_path(data_dir: str) -> str:
    return table_path(data_dir, "image_files")


def _load_filter_bank(spark: SparkSession, data_dir: str) -> FilterBankFeaturizer:
    return FilterBankFeaturizer.from_table(
        read_table(spark, data_dir, "network_filters")
    )


def _fit_quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[FilterBankFeaturizer, QualityModel]:
    featurizer = _load_filter_bank(spark, data_dir)
    training_df = train.build_training_examples(
        spark, _image_table_path(data_dir), featurizer
    )
    return featurizer, QualityClassifier().fit(training_df)

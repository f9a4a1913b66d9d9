"""Queries that grade candidates with the saved classifier, and that look up or evaluate predictions."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.grades import Bands, Splits
from foldgrade.jobs import end_to_end, grade
from foldgrade.operators import metrics, predictions
from foldgrade.operators.common import with_shares
from foldgrade.operators.featurizers import FilterBankFeaturizer
from foldgrade.operators.runs import get_latest_valid_output
from foldgrade.plans.fitting import empty_without_training_data
from foldgrade.plans.loading import union_editions_natives
from foldgrade.session import new_folder
from foldgrade.sources.inputs import LoadSources, read_table, table_path
from foldgrade.sources.tables import Table


def _load_test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df = union_editions_natives(spark, data_dir)
    test_df = candidates_df.filter(
        f"{Splits().split()} = 'test' AND {Bands().label()} IS NOT NULL"
    )
    return test_df.join(
        get_latest_valid_output(read_table(spark, data_dir, "extractor_runs")),
        "object_key",
        "semi",
    )


@empty_without_training_data(
    "candidate_id STRING, label INT, prediction INT", due=_load_test_candidates
)
def grade_candidates_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, export, train and score jobs in order and return the test set predictions."""
    featurizer = FilterBankFeaturizer.from_table(
        read_table(spark, data_dir, "network_filters")
    )
    return end_to_end.run_all(
        spark, LoadSources.of_tables(data_dir), featurizer, new_folder(spark, "run")
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's predicted grade and probability for each labelled image."""
    return _grade_images(spark, data_dir).select(
        "path", "split", "label", "prediction", "probability"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each readable image's margin between its top two predicted grades to residues."""
    return grade.explain_images(spark, table_path(data_dir, "image_files"), data_dir)


def prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction table row for each labelled image: ID, directory label and prediction."""
    return _grade_images(spark, data_dir).select("candidate_id", "label", "prediction")


def score_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the test images, write the prediction table and read it back."""
    images_path = table_path(data_dir, "image_files")
    return grade.score_test_images(
        spark, images_path, data_dir, new_folder(spark, "scoring")
    )


def sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored predictions to a versioned table that supports merges, and read it back."""
    return Table(spark, _write_predictions_copy(spark, data_dir)).read()


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the test image predictions into a copy of the prediction table, keeping one row per ID."""
    images_path = table_path(data_dir, "image_files")
    return grade.upsert_predictions(
        spark, images_path, data_dir, _write_predictions_copy(spark, data_dir)
    )


def grade_stored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each valid stored contact map with the saved classifier, without intermediate image files."""
    candidates_path = table_path(data_dir, "stored_candidates")
    return grade.grade_candidates(
        spark, candidates_path, data_dir, new_folder(spark, "grades")
    )


def shortlist_new_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five newly listed candidates per target, ranked by expected score."""
    return grade.shortlist(spark, LoadSources.of_tables(data_dir), data_dir)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's test accuracy and the majority-class baseline."""
    return metrics.accuracy(_grade_images(spark, data_dir, "test"))


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved classifier's confidence with its observed accuracy for each split."""
    return metrics.compute_calibration(_grade_images(spark, data_dir))


def lookup_predictions(
    spark: SparkSession, data_dir: str, target: str = "T0950", wanted_class: int = 4
) -> DataFrame:
    """Return the candidates for ``target`` whose predicted class is ``wanted_class``."""
    return predictions.lookup(_read_predictions(spark, data_dir), target, wanted_class)


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the first and last matching IDs for each logged lookup request."""
    requests_df = read_table(spark, data_dir, "lookup_requests")
    return predictions.answer_requests(requests_df, _read_predictions(spark, data_dir))


def metrics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, TPR and FPR of the stored predictions for each true label."""
    return metrics.by_label(_compute_confusion_matrix(spark, data_dir))


def metrics_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted averages of the per-label metrics for stored predictions."""
    return metrics.compute_weighted_metrics(_compute_confusion_matrix(spark, data_dir))


def confusion_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix per candidate source for error analysis."""
    confusion_df = _compute_confusion_matrix(spark, data_dir, "candidate_source")
    return with_shares(confusion_df, "n_pairs", "candidate_source", "label")


def prediction_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the stored predictions rank each target's candidates."""
    candidates_df = read_table(spark, data_dir, "stored_candidates")
    return metrics.evaluate_ranking(_read_predictions(spark, data_dir), candidates_df)


def _grade_images(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    predictions_df = grade.grade_images(
        spark, table_path(data_dir, "image_files"), data_dir, split
    )
    return predictions_df.filter("prediction IS NOT NULL")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _compute_confusion_matrix(
    spark: SparkSession, data_dir: str, *by: str
) -> DataFrame:
    candidates_df = read_table(spark, data_dir, "stored_candidates")
    return metrics.compute_stored_confusion_matrix(
        _read_predictions(spark, data_dir), candidates_df, *by
    )


def _write_predictions_copy(spark: SparkSession, data_dir: str) -> str:
    output_path = new_folder(spark, "predictions")
    Table(spark, output_path).replace(_read_predictions(spark, data_dir))
    return output_path

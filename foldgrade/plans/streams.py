"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.jobs.train import load_classifier
from foldgrade.session import new_folder
from foldgrade.sources.tables import Table
from foldgrade.streaming import candidates, extraction, grading, reports
from foldgrade.streaming.feeds import Feed

_MAP_DIGEST = "sha2(contact_map, 256) AS map_sha256"


def stream_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score, its source report and the report count for each candidate."""
    output_dir = new_folder(spark, "scores")
    reports.track_scores(Feed(spark, data_dir), output_dir).awaitTermination()
    return reports.score_table(spark, output_dir).read()


def stream_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports by edition and rounded score."""
    output_dir = new_folder(spark, "histogram")
    reports.track_histogram(Feed(spark, data_dir), output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/counts").read()


def stream_overdue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates whose score report did not arrive within three days of their listing."""
    output_dir = new_folder(spark, "overdue")
    reports.track_overdue(Feed(spark, data_dir), output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/flags").read()


def stream_contact_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side length, total weight and SHA-256 digest of each structure file's stored contact map."""
    output_dir = new_folder(spark, "maps")
    extraction.track_contact_maps(Feed(spark, data_dir), output_dir).awaitTermination()
    maps_df = extraction.read_contact_maps(spark, output_dir)
    return maps_df.selectExpr("object_key", "side", "weight_sum", _MAP_DIGEST)


def stream_extractor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the external extractor's successful and failed runs per day."""
    output_dir = new_folder(spark, "health")
    extraction.track_extractor_health(
        Feed(spark, data_dir), output_dir
    ).awaitTermination()
    return Table(spark, f"{output_dir}/counts").read()


def stream_build_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates whose manifest entry, contact map and score have all arrived."""
    output_dir = new_folder(spark, "candidates")
    candidates.track_candidates(Feed(spark, data_dir), output_dir).awaitTermination()
    candidates_df = candidates.candidate_table(spark, output_dir).read()
    return candidates_df.selectExpr(
        "edition", "object_key", "candidate_id", "protein_id", "score", _MAP_DIGEST
    )


def stream_image_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's prediction for each candidate's latest readable image."""
    output_dir = new_folder(spark, "predictions")
    classifier = load_classifier(spark, data_dir)
    grading.track_predictions(
        Feed(spark, data_dir), classifier, output_dir
    ).awaitTermination()
    return grading.prediction_table(spark, output_dir).read()

"""Queries on the stored candidates' scores."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.grades import Bands, Splits
from foldgrade.jobs import export
from foldgrade.operators import scores
from foldgrade.session import new_folder
from foldgrade.sources.inputs import read_table, table_path


def score_histogram(
    spark: SparkSession, data_dir: str, source: str = "casp8"
) -> DataFrame:
    """Count a source's structures by rounded score, to help choose the score bands."""
    candidates_path = table_path(data_dir, "stored_candidates")
    return export.write_histogram(
        spark, candidates_path, new_folder(spark, "histogram"), source
    )


def score_bands(
    spark: SparkSession, data_dir: str, bands: Bands = Bands()
) -> DataFrame:
    """Label each structure by score band, dropping those that fall in no band."""
    labelled_df = _read_candidates(spark, data_dir).selectExpr(
        "candidate_id", "score", f"{bands.label()} AS label"
    )
    return labelled_df.filter("label IS NOT NULL")


def split_by_prefix(
    spark: SparkSession, data_dir: str, splits: Splits = Splits()
) -> DataFrame:
    """Assign structures to the train or test split by ID prefix, dropping those that match neither."""
    selected_df = _read_candidates(spark, data_dir).filter(splits.selects())
    return selected_df.selectExpr("candidate_id", f"{splits.split()} AS split")


def split_and_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the structures an export would write for each split and label, and those it would skip."""
    return scores.split_and_band_counts(_read_candidates(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quantiles per source, to help choose band boundaries that give balanced classes."""
    return scores.compute_score_quantiles(_read_candidates(spark, data_dir))


def target_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of candidate scores per target, as a measure of its difficulty."""
    return scores.summarise_targets(_read_candidates(spark, data_dir))


def top_candidates_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring candidates for each target."""
    return scores.get_top_candidates(_read_candidates(spark, data_dir))


def predictor_group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings of the predictor groups within each edition."""
    return scores.compute_group_standings(_read_candidates(spark, data_dir))


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_candidates")

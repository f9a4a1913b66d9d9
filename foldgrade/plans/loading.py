"""Queries for loading manifests, score reports and extractor runs into the candidates table."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.jobs import export, extract, load
from foldgrade.operators import candidates, keys, manifests, reports, runs
from foldgrade.session import new_folder
from foldgrade.sources.database import Database
from foldgrade.sources.inputs import LoadSources, read_table, table_path


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed candidate manifest lines into source, target and candidate ID."""
    return manifests.parse_candidate_keys(
        read_table(spark, data_dir, "candidate_manifest")
    ).drop("listed_at")


def native_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed native manifest lines into source and ID, with a fixed score of 100."""
    return manifests.parse_native_keys(read_table(spark, data_dir, "native_manifest"))


def reject_malformed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed manifest lines that the load job drops, with their reject reasons."""
    return manifests.find_malformed_lines(
        *LoadSources.of_tables(data_dir).manifests(spark)
    )


def report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the candidate ID from each report's file name without reading the report body."""
    reports_df = read_table(spark, data_dir, "score_reports")
    return reports_df.selectExpr(
        "path", "edition", f"{reports.extract_report_id()} AS candidate_id"
    )


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid score reports with their candidate IDs and scores."""
    return reports.usable(_read_parsed_reports(spark, data_dir)).drop("modified_at")


def join_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join manifest candidates to their report scores on edition and candidate ID."""
    manifest_df = read_table(spark, data_dir, "candidate_manifest")
    return candidates.join_candidates_with_scores(
        manifest_df, _read_parsed_reports(spark, data_dir)
    )


def union_editions_natives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all editions' scored candidates with the natives; the load job needs a contact map for each."""
    manifest_dfs = LoadSources.of_tables(data_dir).manifests(spark)
    return candidates.union_candidates_and_natives(
        *manifest_dfs, _read_parsed_reports(spark, data_dir)
    )


def match_candidates_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join manifest entries and reports, adding a match status to each row."""
    manifest_df = read_table(spark, data_dir, "candidate_manifest")
    return candidates.match_with_status(
        manifest_df, _read_parsed_reports(spark, data_dir)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manifest lines and reports dropped at each stage of the load, per edition."""
    return candidates.reconcile(
        read_table(spark, data_dir, "candidate_manifest"),
        _read_parsed_reports(spark, data_dir),
        read_table(spark, data_dir, "extractor_runs"),
    )


def matrices_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extractor run's output into a numeric matrix, with a reject reason for invalid runs."""
    return runs.parse_matrices(read_table(spark, data_dir, "extractor_runs"))


def pack_contact_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each object key's latest valid matrix to the candidates table's binary format."""
    latest_outputs_df = runs.get_latest_valid_output(
        read_table(spark, data_dir, "extractor_runs")
    )
    return runs.pack_output(latest_outputs_df)


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the listed structures with no contact map yet, and return them with reasons."""
    return extract.write_backlog(
        spark, LoadSources.of_tables(data_dir), new_folder(spark, "backlog")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candidate IDs in the stored candidates and stored predictions tables."""
    candidate_violations_df, prediction_violations_df = (
        keys.find_key_violations(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("stored_candidates", "stored_predictions")
    )
    return candidate_violations_df.unionByName(prediction_violations_df)


def sink_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored candidates to a versioned table partitioned by edition, and read it back."""
    return load.candidates_table(spark, _write_candidates_copy(spark, data_dir)).read()


def upsert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manifest candidates into a copy of the stored table; return one row per ID with its action."""
    merged_df = load.upsert_candidates(
        spark, LoadSources.of_tables(data_dir), _write_candidates_copy(spark, data_dir)
    )
    return merged_df.selectExpr(
        "* EXCEPT (contact_map, action)",
        "sha2(contact_map, 256) AS map_sha256",
        "action",
    )


def reload_edition(
    spark: SparkSession, data_dir: str, edition: str = "casp9"
) -> DataFrame:
    """Reload one edition in a copy of the stored table, and summarise the result per source."""
    candidates_path = _write_candidates_copy(spark, data_dir)
    return candidates.summarise_table(
        load.reload_edition(
            spark, LoadSources.of_tables(data_dir), candidates_path, edition
        )
    )


def candidates_database_roundtrip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the stored candidates to ``database`` and read the training and test rows back.

    Defaults to the database configured on the session, falling back to an in-process embedded database.
    """
    database = database or Database.of_session(spark, or_embedded=True)
    export.publish_candidates(
        spark, table_path(data_dir, "stored_candidates"), database
    )
    splits_df = export.read_splits(spark, database)
    return splits_df.selectExpr(
        "* EXCEPT (contact_map)", "sha2(contact_map, 256) AS map_sha256"
    )


def _read_parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_reports(read_table(spark, data_dir, "score_reports"))


def _write_candidates_copy(spark: SparkSession, data_dir: str) -> str:
    output_path = new_folder(spark, "candidates")
    load.import_candidates(
        spark, table_path(data_dir, "stored_candidates"), output_path
    )
    return output_path

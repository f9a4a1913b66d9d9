"""Queries on coordinate files: atoms, contact maps, geometry and comparisons with native structures."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.jobs import audit, extract, grade, train
from foldgrade.operators import comparisons, runs, structures
from foldgrade.operators.manifests import has_source
from foldgrade.operators.regression import HELD_OUT_SOURCE
from foldgrade.operators.weight_model import (
    WeightModel,
    join_traces_with_maps,
    with_traces,
)
from foldgrade.plans.fitting import empty_without_training_data
from foldgrade.session import materialize, materialize_table, new_folder
from foldgrade.sources.inputs import LoadSources, read_table, table_path


def structure_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every structure file listed in a manifest into typed atom records."""
    return extract.load_atoms(
        spark, LoadSources.of_tables(data_dir), new_folder(spark, "atoms")
    )


def contact_maps(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = structures.CONTACT_CUTOFF,
    pairs_per_task: float | None = structures.PAIRS_PER_TASK,
) -> DataFrame:
    """Count the atom pairs within ``cutoff`` for each residue pair, in every file that contains atoms.

    Files are repartitioned by estimated atom pair count. If ``pairs_per_task`` is None, the scan's
    partitioning is kept.
    """
    files_df = _read_structure_files(spark, data_dir)
    if pairs_per_task is not None:
        files_df = structures.repartition_by_atom_pairs(files_df, pairs_per_task)
    return structures.contact_weights(files_df, cutoff).filter("side IS NOT NULL")


def _read_logged_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_traces_with_maps(
        _read_structure_files(spark, data_dir),
        read_table(spark, data_dir, "extractor_runs"),
    )


@empty_without_training_data(
    "object_key STRING, side INT, weights ARRAY<DOUBLE>", due=contact_maps
)
def original_contact_weights(
    spark: SparkSession, data_dir: str, held_out: str = HELD_OUT_SOURCE
) -> DataFrame:
    """Approximate the extractor's contact weights for every file, using a model trained on its logged runs.

    Runs from the ``held_out`` source are excluded from training, so its maps show how well the model
    generalises to new files.
    """
    traces_df = materialize_table(with_traces(_read_structure_files(spark, data_dir)))
    train_filter = f"NOT {has_source(held_out)}"
    runs_df = read_table(spark, data_dir, "extractor_runs")
    model = WeightModel.fit(
        join_traces_with_maps(
            traces_df.filter(train_filter), runs_df.filter(train_filter)
        )
    )
    return model.contact_weights(traces_df).filter("side IS NOT NULL")


@empty_without_training_data(
    "object_key STRING, held_out BOOLEAN, relative_error DOUBLE, reject_reason STRING",
    due=_read_logged_maps,
)
def contact_weight_errors(
    spark: SparkSession, data_dir: str, held_out: str = HELD_OUT_SOURCE
) -> DataFrame:
    """Compute the error of the predicted weights for each logged map, with one source held out of training."""
    logged_maps_df = materialize(
        _read_logged_maps(spark, data_dir).selectExpr(
            "*", f"{has_source(held_out)} AS held_out"
        )
    )
    return WeightModel.fit(logged_maps_df.filter("NOT held_out")).errors(logged_maps_df)


def run_external_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample extractor on every manifest key and return each run's exit code and stdout."""
    return _run_sample_extractor(spark, data_dir).select(
        "object_key", "exit_code", "stdout"
    )


def external_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample extractor on every manifest key and parse its output into matrices."""
    return runs.parse_matrices(_run_sample_extractor(spark, data_dir)).drop("run_id")


def structure_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, chain breaks, clashes and radius of gyration for every file."""
    return structures.check_geometry(_read_structure_files(spark, data_dir))


def native_rmsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's RMSD from its native structure after optimal rigid superposition."""
    return comparisons.native_rmsd(_read_structure_files(spark, data_dir))


def local_distance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the native structure's local distances that each candidate preserves."""
    return comparisons.compute_local_distance_score(
        _read_structure_files(spark, data_dir)
    )


def estimate_gdt_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's GDT_TS from coordinates, without requiring a score report."""
    return comparisons.gdt_ts(_read_structure_files(spark, data_dir))


def residue_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidates' per-residue deviation from the native structure, to find hard-to-model regions."""
    return comparisons.compute_residue_errors(_read_structure_files(spark, data_dir))


def predict_residue_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-residue accuracy for the latest edition's candidates, training on earlier editions."""
    files_path = table_path(data_dir, "structure_files")
    return train.train_residue_model(
        spark, files_path, new_folder(spark, "residue-model")
    )


def audit_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every reported score that a load would use against the score expected from the coordinates."""
    return audit.audit_reports(
        spark, LoadSources.of_tables(data_dir), new_folder(spark, "audit")
    )


def pair_potential_energy(
    spark: SparkSession, data_dir: str, held_out: str = HELD_OUT_SOURCE
) -> DataFrame:
    """Compute each candidate's energy under a statistical pair potential fitted on all sources but ``held_out``."""
    files_path = table_path(data_dir, "structure_files")
    model_dir = new_folder(spark, "potential")
    train.train_pair_potential(spark, files_path, model_dir, held_out)
    return grade.pair_energies(spark, files_path, model_dir)


def _read_structure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "structure_files").select("object_key", "body")


def _run_sample_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = LoadSources.of_tables(data_dir)
    command = extract.sample_command(spark)
    return extract.extract_maps(spark, sources, new_folder(spark, "runs"), command)

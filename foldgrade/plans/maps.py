"""Queries on the stored contact maps."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.operators import consensus, families, maps, metrics
from foldgrade.sources.inputs import read_table


def unpack_contact_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialise each stored contact map into weights, with a reject reason for invalid maps."""
    return maps.unpack_maps(_read_maps(spark, data_dir))


def contact_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt and anomalous contact maps per source."""
    return maps.audit(_read_candidates(spark, data_dir))


def contact_map_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's short, medium and long-range contact counts, contact weight and contact order."""
    return maps.describe(_read_maps(spark, data_dir))


def contact_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components in each map's residue contact graph."""
    return maps.count_graph_components(_read_maps(spark, data_dir))


def residue_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each residue's centrality in its structure's weighted contact graph."""
    return maps.residue_centrality(_read_maps(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all positive weights to validate the greyscale scaling."""
    return maps.compute_weight_quantiles(_read_candidates(spark, data_dir))


def approx_contact_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of candidates and residue contacts per source."""
    return maps.estimate_contact_diversity(_read_candidates(spark, data_dir))


def native_contact_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each candidate's contacts against its native structure."""
    return consensus.compute_native_recovery(_read_candidates(spark, data_dir))


def consensus_contact_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts present in at least half of each target's candidates."""
    return consensus.build_consensus_map(_read_candidates(spark, data_dir))


def consensus_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's quality from its contact overlap with the target's other candidates."""
    scored_df = consensus.with_peer_consensus(
        consensus.extract_candidate_contacts(_read_candidates(spark, data_dir))
    )
    return scored_df.select(
        "candidate_id", "protein_id", "side", "n_peers", "consensus"
    )


def consensus_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate consensus scores against the true scores per target, as a baseline for models."""
    contacts_df = consensus.extract_candidate_contacts(
        _read_candidates(spark, data_dir), "score"
    )
    return metrics.evaluate_quality_estimate(
        consensus.with_peer_consensus(contacts_df), "consensus"
    )


def reweighted_consensus_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consensus scores after ten iterations of upweighting candidates with high agreement."""
    return consensus.compute_reweighted_agreement(_read_candidates(spark, data_dir))


def structure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each target's candidates by fold so that one representative per cluster can be inspected."""
    return families.cluster_fold_families(_read_candidates(spark, data_dir))


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_candidates")


def _read_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_candidates(spark, data_dir).select("candidate_id", "contact_map")

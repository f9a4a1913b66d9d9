"""Job that audits the labels before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldgrade.operators.reports import parse_reports
from foldgrade.operators.score_audit import (
    ALLOWED_DIFFERENCE,
    flag_score_outliers,
    join_scores_with_estimates,
)
from foldgrade.session import materialize
from foldgrade.sources.inputs import LoadSources, read_candidate_manifests
from foldgrade.sources.tables import Table


def audit_reports(
    spark: SparkSession,
    sources: LoadSources,
    output_path: str,
    allowed: float = ALLOWED_DIFFERENCE,
) -> DataFrame:
    """Assign a verdict to every score that a load would use, and return the written table.

    The table at ``output_path`` stores doubtful and out-of-range reports in the ``flagged`` partition, and
    all others in ``passed``.
    """
    manifest = read_candidate_manifests(spark, sources.candidate_manifest)
    scores = join_scores_with_estimates(
        manifest, parse_reports(sources.reports(spark)), sources.structures(spark)
    )
    table = Table(
        spark,
        output_path,
        part_by="IF(verdict IN ('doubtful', 'out_of_range'), 'flagged', 'passed')",
    )
    return table.replace(flag_score_outliers(materialize(scores), allowed))

"""Validation of reported scores, which become training labels, against estimates from coordinates.

The two use different searches for the best superposition, so one is systematically higher. Isotonic
regression of score on estimate removes this bias, and reports are flagged on the residual only.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.grades import HAS_VALID_SCORE
from foldgrade.operators.candidates import MATCH_KEY
from foldgrade.operators.comparisons import gdt_ts
from foldgrade.operators.manifests import parse_candidate_keys
from foldgrade.operators.reports import usable

# The width of one score band.
ALLOWED_DIFFERENCE = 25.0

_IS_AUDITABLE = f"estimate IS NOT NULL AND {HAS_VALID_SCORE}"


def join_scores_with_estimates(
    manifest: DataFrame, parsed_reports: DataFrame, files: DataFrame
) -> DataFrame:
    """Join manifest keys to reported scores as a load would, adding the file's ``estimate`` if available."""
    keys = parse_candidate_keys(manifest).select(*MATCH_KEY, "object_key").distinct()
    matched_df = keys.join(usable(parsed_reports), MATCH_KEY).withColumnRenamed(
        "path", "report_path"
    )
    estimates = gdt_ts(files).selectExpr("object_key", "gdt_ts AS estimate")
    return matched_df.select("object_key", "report_path", "score").join(
        estimates, "object_key", "left"
    )


def flag_score_outliers(
    df: DataFrame, tolerance: float = ALLOWED_DIFFERENCE
) -> DataFrame:
    """Add ``expected_score``, the isotonic regression of ``score`` on ``estimate``, and a ``verdict``.

    The verdict is ``out_of_range`` for a score outside [0, 100], or else ``unchecked`` if there is no
    estimate; both are excluded from the fit. Other rows are ``doubtful`` if the absolute residual exceeds
    ``tolerance`` and ``plausible`` otherwise. The fit uses one row per distinct estimate. Estimates are
    fractions of a native structure's length, so their cardinality doesn't grow with the number of reports.
    ``df`` is read twice.
    """
    train_df = (
        df.filter(_IS_AUDITABLE)
        .groupBy("estimate")
        .agg(F.avg("score").alias("label"), F.count("*").alias("weight"))
    )
    fitted_df = df.withColumn("features", F.coalesce("estimate", F.lit(0.0)))
    if train_df.isEmpty():
        fitted_df = fitted_df.withColumn("prediction", F.lit(0.0))
    else:
        model = IsotonicRegression(weightCol="weight").fit(
            train_df.withColumnRenamed("estimate", "features")
        )
        fitted_df = model.transform(fitted_df)
    verdict_expr = f"""
        CASE WHEN NOT {HAS_VALID_SCORE} THEN 'out_of_range'
             WHEN estimate IS NULL THEN 'unchecked'
             WHEN round(abs(score - prediction), 6) > {float(tolerance)!r}D THEN 'doubtful'
             ELSE 'plausible' END"""
    return fitted_df.selectExpr(
        *df.columns,
        f"IF({_IS_AUDITABLE}, prediction, NULL) AS expected_score",
        f"{verdict_expr} AS verdict",
    )

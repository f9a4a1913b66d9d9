"""Statistics of the candidates' GDT_TS scores. None of them reads the contact maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.grades import HAS_VALID_SCORE, Bands, Splits, round_score
from foldgrade.functions.text import is_finite, literal
from foldgrade.operators.common import approximate_quantiles
from foldgrade.operators.skew import salted_join, top_n_per_key, with_running_total
from foldgrade.session import materialize

SCORE_PERCENTS = (5, 25, 50, 75, 95)

_IS_SCORED_CANDIDATE = f"protein_id IS NOT NULL AND {HAS_VALID_SCORE}"


def histogram(candidates: DataFrame, source: str | None = None) -> DataFrame:
    """Count one source's structures per rounded ``score``. Empty bins are omitted.

    If ``source`` is None, all sources are counted and only the ``score`` column is required.
    """
    filtered_df = candidates.filter(is_finite("score"))
    if source is not None:
        filtered_df = filtered_df.filter(f"candidate_source = {literal(source)}")
    return filtered_df.groupBy(F.expr(f"{round_score()} AS score")).count()


def split_and_band_counts(
    candidates: DataFrame, splits: Splits = Splits(), bands: Bands = Bands()
) -> DataFrame:
    """Count rows and targets per source, split and label; ``neither`` and 0 mark rows an export skips."""
    return candidates.groupBy(
        "candidate_source",
        F.expr(f"coalesce({splits.split()}, 'neither') AS split"),
        F.expr(f"coalesce({bands.label()}, 0) AS label"),
    ).agg(
        F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT protein_id) AS n_targets")
    )


def summarise_targets(candidates: DataFrame) -> DataFrame:
    """Return each target's row count and the mean, exact median and maximum of its scores in [0, 100]."""
    score_counts = (
        candidates.filter("protein_id IS NOT NULL")
        .selectExpr("protein_id", f"IF({HAS_VALID_SCORE}, score, NULL) AS score")
        .groupBy("protein_id", "score")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(score) AS n"))
    )
    is_median = "below <= total / 2 AND total / 2 <= below + n"
    return (
        with_running_total(score_counts, ["protein_id"], ["score"], "n")
        .groupBy("protein_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n) AS n_scored"),
            F.expr("try_divide(sum(score * n), sum(n)) AS mean_score"),
            F.expr(f"avg(score) FILTER (WHERE {is_median}) AS median_score"),
            F.expr("max(score) AS best_score"),
            F.expr("try_divide(sum(IF(score > 50, n, 0)), sum(n)) AS share_above_50"),
        )
    )


def get_top_candidates(candidates: DataFrame, n: int = 5) -> DataFrame:
    """Return each target's top ``n`` candidates, using the best score of a candidate with several rows."""
    best_scores = (
        candidates.filter(_IS_SCORED_CANDIDATE)
        .groupBy("protein_id", "candidate_id")
        .agg(F.expr("max(score) AS score"))
    )
    top_df = top_n_per_key(best_scores, ["protein_id"], "score DESC, candidate_id", n)
    return top_df.select("protein_id", "position", "candidate_id", "score")


def compute_group_standings(candidates: DataFrame) -> DataFrame:
    """Compare each source's submitting groups by their best model for each target.

    ``z_sum`` is the sum of a group's per-target z-scores relative to all groups. Negative z-scores
    count as 0, so a group isn't penalised for attempting a hard target.
    """
    target_keys = ["candidate_source", "protein_id"]
    group_code_expr = "regexp_extract(substring(candidate_id, length(protein_id) + 1), '^TS([0-9]+)_', 1)"
    best_scores = materialize(
        candidates.filter(f"{HAS_VALID_SCORE} AND candidate_source IS NOT NULL")
        .filter("startswith(candidate_id, protein_id)")
        .groupBy(*target_keys, F.expr(f"{group_code_expr} AS group_code"))
        .agg(F.expr("max(score) AS score"))
        .filter("group_code != ''")
    )
    target_stats = best_scores.groupBy(*target_keys).agg(
        F.expr("avg(score) AS mean"),
        F.expr("IF(min(score) < max(score), stddev_pop(score), NULL) AS spread"),
        F.expr("max(score) AS top"),
    )
    return (
        salted_join(best_scores, target_stats, target_keys)
        .selectExpr("*", "try_divide(score - mean, spread) AS z")
        .groupBy("candidate_source", "group_code")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("count_if(score = top) AS n_wins"),
            F.expr("avg(score) AS mean_best_score"),
            F.expr("sum(IF(z >= 1e-9, z, 0)) AS z_sum"),
        )
    )


def compute_score_quantiles(
    candidates: DataFrame, percents: Sequence[int] = SCORE_PERCENTS
) -> DataFrame:
    """Return approximate score quantiles per source, for choosing equal-frequency bands."""
    scored_df = candidates.filter(_IS_SCORED_CANDIDATE)
    return approximate_quantiles(scored_df, ["candidate_source"], "score", percents)

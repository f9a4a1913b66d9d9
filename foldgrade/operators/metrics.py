"""Evaluation metrics for predictions, computed from pre-aggregated row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.grades import HAS_VALID_SCORE, LABELS, Bands
from foldgrade.operators.skew import with_running_total

# Maps each per-label metric to the column name of its support-weighted mean.
_WEIGHTED_METRIC_NAMES = {
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "true_positive_rate": "weighted_tpr",
    "false_positive_rate": "weighted_fpr",
    "f1": "weighted_f1",
}


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count the rows for each ``label`` and ``prediction`` as ``n_pairs``."""
    return predictions.groupBy("label", "prediction").agg(F.expr("count(*) AS n_pairs"))


def compute_stored_confusion_matrix(
    predictions: DataFrame,
    candidates: DataFrame,
    *group_cols: str,
    bands: Bands = Bands(),
) -> DataFrame:
    """Compute a confusion matrix per ``group_cols`` for stored predictions, with labels from candidate scores."""
    labelled = candidates.selectExpr(
        "candidate_id", *group_cols, f"{bands.label()} AS label"
    )
    pairs = _join_with_pair_counts(predictions, labelled.filter("label IS NOT NULL"))
    return pairs.groupBy(*group_cols, "label", "prediction").agg(
        F.expr("sum(n) AS n_pairs")
    )


def by_label(confusion_counts: DataFrame) -> DataFrame:
    """Compute support, precision, recall, true and false positive rate and F1 for each observed label.

    A metric is 0 when its denominator is 0.
    """
    count_structs = ", ".join(
        f"""named_struct(
            'label', {label},
            'support', sum(IF(label = {label}, n_pairs, 0)),
            'predicted', sum(IF(prediction = {label}, n_pairs, 0)),
            'hits', sum(IF(label = {label} AND prediction = {label}, n_pairs, 0)))"""
        for label in LABELS
    )
    return (
        confusion_counts.agg(
            F.expr("sum(n_pairs) AS total"),
            F.expr(f"array({count_structs}) AS tallies"),
        )
        .selectExpr("total", "inline(tallies)")
        .filter("support > 0")
        .selectExpr(
            "label",
            "support",
            "coalesce(try_divide(hits, predicted), 0) AS precision",
            "hits / support AS recall",
            "hits / support AS true_positive_rate",
            "coalesce(try_divide(predicted - hits, total - support), 0) AS false_positive_rate",
            "2 * hits / (support + predicted) AS f1",
        )
    )


def compute_weighted_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Return one row with the accuracy and the support-weighted means of the :func:`by_label` metrics."""
    metric_aliases = [("recall", "accuracy"), *_WEIGHTED_METRIC_NAMES.items()]
    return by_label(confusion_counts).agg(
        F.expr("coalesce(sum(support), 0) AS n_pairs"),
        *[
            F.expr(f"sum({metric} * support) / sum(support) AS {alias}")
            for metric, alias in metric_aliases
        ],
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the classification accuracy and the majority-class baseline."""
    per_label = predictions.groupBy("label").agg(
        F.expr("count(*) AS n"), F.expr("count_if(prediction = label) AS hits")
    )
    return per_label.agg(
        F.expr("coalesce(sum(n), 0) AS n_images"),
        F.expr("coalesce(sum(hits), 0) AS n_correct"),
        F.expr("sum(hits) / sum(n) AS accuracy"),
        F.expr("max(n) / sum(n) AS majority_share"),
    )


def compute_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy per split and confidence bin; they match if well calibrated."""
    bin_expr = f"int(least(floor(probability * {bins:d}), {bins - 1})) AS bin"
    return predictions.groupBy("split", F.expr(bin_expr)).agg(
        F.expr("count(*) AS n_images"),
        F.expr("avg(probability) AS mean_confidence"),
        F.expr("avg(double(prediction = label)) AS accuracy"),
    )


def evaluate_ranking(
    predictions: DataFrame, candidates: DataFrame, bands: Bands = Bands()
) -> DataFrame:
    """Compute ``picked_score`` and the Spearman correlation of score and predicted band, per target.

    ``picked_score`` is the mean score of the candidates in the best predicted band. Ties get
    their average rank, which for the four bands can be derived from counts alone.
    """
    labels_worst_first = list(bands.ranges())
    scored = candidates.filter(f"protein_id IS NOT NULL AND {HAS_VALID_SCORE}")
    pairs = _join_with_pair_counts(
        predictions.filter(f"prediction IN {LABELS}"),
        scored.select("candidate_id", "protein_id", "score"),
    )
    score_counts = pairs.groupBy("protein_id", "score").agg(
        F.expr("sum(n) AS n"),
        *[F.expr(f"sum(IF(prediction = {k}, n, 0)) AS n_{k}") for k in LABELS],
    )
    target_stats = (
        with_running_total(score_counts, ["protein_id"], ["score"], "n")
        .selectExpr("*", "below + (n - total) / 2 AS centred_rank")
        .groupBy("protein_id")
        .agg(
            F.expr("sum(n) AS n_pairs"),
            F.expr("max(score) AS best_score"),
            F.expr("sum(n * centred_rank * centred_rank) AS score_spread"),
            *[F.expr(f"sum(n_{k}) AS n_{k}") for k in LABELS],
            *[F.expr(f"sum(n_{k} * centred_rank) AS ranks_{k}") for k in LABELS],
            *[
                F.expr(f"try_divide(sum(n_{k} * score), sum(n_{k})) AS mean_{k}")
                for k in LABELS
            ],
        )
    )
    return target_stats.selectExpr(
        "*", f"{_rank_correlation(labels_worst_first)} AS rho"
    ).selectExpr(
        "protein_id",
        "n_pairs",
        "IF(abs(rho) <= 1e-9, 0, rho) AS rank_correlation",
        "best_score",
        f"coalesce({', '.join(f'mean_{k}' for k in reversed(labels_worst_first))}) AS picked_score",
    )


def _rank_correlation(labels_worst_first: list[int]) -> str:
    """Build SQL for the Pearson correlation of centred ranks, from the per-band sums in :func:`evaluate_ranking`."""
    covariance_terms = []
    variance_terms = []
    cumulative_count = "0"
    for k in labels_worst_first:
        centred_rank = f"({cumulative_count} + (n_{k} - n_pairs) / 2)"
        covariance_terms.append(f"ranks_{k} * {centred_rank}")
        variance_terms.append(f"n_{k} * pow({centred_rank}, 2)")
        cumulative_count += f" + n_{k}"
    return f"try_divide({' + '.join(covariance_terms)}, sqrt(score_spread * ({' + '.join(variance_terms)})))"


def evaluate_quality_estimate(df: DataFrame, estimate_col: str) -> DataFrame:
    """Evaluate a numeric quality estimate against the actual score of scored candidates, per target.

    ``correlation`` is the Pearson correlation, null if either column is constant. ``loss`` is the best
    score minus the score of the candidate with the highest estimate, using the lowest score on ties.
    """
    has_variance = (
        f"min(score) < max(score) AND min({estimate_col}) < max({estimate_col})"
    )
    pearson_expr = f"covar_pop(score, {estimate_col}) / stddev_pop(score) / stddev_pop({estimate_col})"
    return (
        df.filter(f"{HAS_VALID_SCORE} AND {estimate_col} IS NOT NULL")
        .groupBy("protein_id")
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr(f"IF({has_variance}, {pearson_expr}, NULL) AS correlation"),
            F.expr(
                f"max(score) - max_by(score, struct({estimate_col}, -score)) AS loss"
            ),
        )
    )


def _join_with_pair_counts(predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on ``candidate_id``, pre-aggregating duplicates to avoid fan-out. ``n`` is each row's pair count."""
    prediction_counts = (
        predictions.filter("prediction IS NOT NULL")
        .groupBy("candidate_id", "prediction")
        .agg(F.expr("count(*) AS n_predicted"))
    )
    candidate_counts = candidates.groupBy(*candidates.columns).agg(
        F.expr("count(*) AS n_stored")
    )
    return candidate_counts.join(prediction_counts, "candidate_id").selectExpr(
        "*", "n_stored * n_predicted AS n"
    )

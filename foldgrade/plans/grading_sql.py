"""DuckDB reference SQL for the queries in :mod:`foldgrade.plans.grading` that use stored predictions."""

from foldgrade.plans.common_sql import LABEL

_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_PAIRS = f"""
pairs AS (
    SELECT candidate_source, {LABEL} AS label, prediction
    FROM stored_predictions JOIN stored_candidates USING (candidate_id)
    WHERE label IS NOT NULL AND prediction IS NOT NULL)"""

_METRICS = f"""{_PAIRS},
tallies AS (
    SELECT label, count(*) AS support, count(*) FILTER (prediction = label) AS tp,
        (SELECT count(*) FROM pairs o WHERE o.prediction = p.label AND o.label != p.label) AS fp,
        (SELECT count(*) FROM pairs) AS n
    FROM pairs p GROUP BY label),
rates AS (
    SELECT label, support, IF(tp + fp = 0, 0, tp / (tp + fp)) AS precision, tp / support AS recall,
        tp / support AS true_positive_rate, IF(n = support, 0, fp / (n - support)) AS false_positive_rate
    FROM tallies),
metrics AS (
    SELECT *, IF(precision + recall = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
    FROM rates)"""

SINK_PREDICTIONS = "SELECT * FROM stored_predictions"

LOOKUP_PREDICTIONS = """
SELECT * FROM stored_predictions WHERE candidate_id[:5] IN ('T0950', 't0950') AND prediction = 4"""

ANSWER_LOOKUP_REQUESTS = f"""
SELECT request_id, target_text IS NOT NULL AND wanted_class IS NOT NULL AS complete,
    count(candidate_id) AS n_matches, min(candidate_id) AS first_id, max(candidate_id) AS last_id
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN stored_predictions
    ON prediction = wanted_class
    AND starts_with(translate(candidate_id, {_CASES}), translate(target_text, {_CASES}))
GROUP BY ALL"""

METRICS_BY_LABEL = f"WITH {_METRICS} SELECT * FROM metrics"

METRICS_WEIGHTED = f"""
WITH {_METRICS}
SELECT (SELECT count(*) FROM pairs) AS n_pairs,
    (SELECT avg((label = prediction)::INT) FROM pairs) AS accuracy,
    sum(precision * support) / sum(support) AS weighted_precision,
    sum(recall * support) / sum(support) AS weighted_recall,
    sum(true_positive_rate * support) / sum(support) AS weighted_tpr,
    sum(false_positive_rate * support) / sum(support) AS weighted_fpr,
    sum(f1 * support) / sum(support) AS weighted_f1
FROM metrics"""

CONFUSION_BY_EDITION = f"""
WITH {_PAIRS}
SELECT candidate_source, label, prediction, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY candidate_source, label) AS share
FROM pairs GROUP BY candidate_source, label, prediction"""

PREDICTION_RANKING_QUALITY = """
WITH ranked AS (
    SELECT protein_id, score, prediction = min(prediction) OVER (PARTITION BY protein_id) AS picked,
        rank() OVER (PARTITION BY protein_id ORDER BY score)
            + (count(*) OVER (PARTITION BY protein_id, score) - 1) / 2 AS by_score,
        rank() OVER (PARTITION BY protein_id ORDER BY 5 - prediction)
            + (count(*) OVER (PARTITION BY protein_id, prediction) - 1) / 2 AS by_prediction
    FROM stored_predictions JOIN stored_candidates USING (candidate_id)
    WHERE protein_id IS NOT NULL AND score BETWEEN 0 AND 100 AND prediction BETWEEN 1 AND 4)
SELECT protein_id, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT by_score) = 1 OR count(DISTINCT by_prediction) = 1 THEN NULL
        WHEN abs(corr(by_score, by_prediction)) <= 1e-9 THEN 0
        ELSE corr(by_score, by_prediction) END AS rank_correlation,
    max(score) AS best_score, avg(score) FILTER (picked) AS picked_score
FROM ranked GROUP BY protein_id"""

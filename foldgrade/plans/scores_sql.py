"""DuckDB SQL equivalents of the queries in :mod:`foldgrade.plans.scores`."""

from foldgrade.plans.common_sql import LABEL, SPLIT

SCORE_HISTOGRAM = """
SELECT round_even(score, 0) + 0::DOUBLE AS score, count(*) AS count
FROM stored_candidates WHERE candidate_source = 'casp8' AND isfinite(score) GROUP BY 1 ORDER BY 1"""

SCORE_BANDS = f"SELECT candidate_id, score, {LABEL} AS label FROM stored_candidates WHERE label IS NOT NULL"

SPLIT_BY_PREFIX = f"SELECT candidate_id, {SPLIT} AS split FROM stored_candidates WHERE split IS NOT NULL"

SPLIT_AND_BAND_COUNTS = f"""
SELECT candidate_source, coalesce({SPLIT}, 'neither') AS split, coalesce({LABEL}, 0) AS label,
    count(*) AS n_rows, count(DISTINCT protein_id) AS n_targets
FROM stored_candidates GROUP BY ALL"""

TARGET_SCORE_SUMMARY = """
SELECT protein_id, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_score,
    median(score) AS median_score, max(score) AS best_score, avg((score > 50)::INT) AS share_above_50
FROM (SELECT protein_id, IF(score BETWEEN 0 AND 100, score, NULL) AS score FROM stored_candidates)
WHERE protein_id IS NOT NULL GROUP BY protein_id"""

TOP_CANDIDATES_PER_TARGET = """
WITH best AS (
    SELECT protein_id, candidate_id, max(score) AS score FROM stored_candidates
    WHERE protein_id IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY ALL)
SELECT protein_id,
    row_number() OVER (PARTITION BY protein_id ORDER BY score DESC, candidate_id)::INT AS position,
    candidate_id, score
FROM best QUALIFY position <= 5"""

PREDICTOR_GROUP_STANDINGS = """
WITH best AS (
    SELECT candidate_source, protein_id,
        regexp_extract(candidate_id[length(protein_id) + 1:], '^TS([0-9]+)_', 1) AS group_code,
        max(score) AS score
    FROM stored_candidates
    WHERE score BETWEEN 0 AND 100 AND candidate_source IS NOT NULL
        AND starts_with(candidate_id, protein_id) AND group_code != ''
    GROUP BY ALL),
compared AS (
    SELECT *, score = max(score) OVER field AS wins,
        IF(min(score) OVER field = max(score) OVER field, 0,
            (score - avg(score) OVER field) / stddev_pop(score) OVER field) AS z
    FROM best WINDOW field AS (PARTITION BY candidate_source, protein_id))
SELECT candidate_source, group_code, count(*) AS n_targets, count(*) FILTER (wins) AS n_wins,
    avg(score) AS mean_best_score, sum(IF(z >= 1e-9, z, 0)) AS z_sum
FROM compared GROUP BY ALL"""

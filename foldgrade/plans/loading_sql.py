"""DuckDB reference SQL for the queries in :mod:`foldgrade.plans.loading`."""

from foldgrade.plans.common_sql import KEYS, LOAD, REPORTS, RUNS, SPLIT, WHITE_SPACE

CANDIDATE_KEYS = f"WITH {KEYS} SELECT * EXCLUDE (listed_at) FROM listings"

NATIVE_KEYS = f"WITH {KEYS} SELECT * FROM natives"

REJECT_MALFORMED_KEYS = f"""
WITH lines AS (
    SELECT 'candidate' AS kind, edition, object_key, 5 AS expected FROM candidate_manifest
    UNION ALL SELECT 'native', NULL, object_key, 4 FROM native_manifest)
SELECT kind, edition, object_key, len(split(object_key, '/'))::INT AS n_segments,
    IF(trim(object_key, {WHITE_SPACE}) = '', 'blank_line', 'wrong_segment_count') AS reject_reason
FROM lines WHERE n_segments != expected"""

REPORT_IDS = f"WITH {REPORTS} SELECT path, edition, candidate_id FROM reports"

DROP_UNSCORED = f"WITH {REPORTS} SELECT path, edition, candidate_id, score FROM usable"

JOIN_CANDIDATE_SCORES = f"""
WITH {KEYS}, {REPORTS}
SELECT edition, candidate_id, object_key, candidate_source, protein_id, score
FROM listings JOIN usable USING (edition, candidate_id)"""

UNION_EDITIONS_NATIVES = (
    f"{JOIN_CANDIDATE_SCORES} UNION ALL BY NAME SELECT * FROM natives"
)

MATCH_CANDIDATES_AND_REPORTS = f"""
WITH {KEYS}, {REPORTS}
SELECT edition, candidate_id, protein_id, candidate_source, score, path AS report_path,
    CASE WHEN path IS NULL THEN 'no_score' WHEN object_key IS NULL THEN 'no_candidate'
        ELSE 'matched' END AS status
FROM listings FULL JOIN usable USING (edition, candidate_id)"""

LOAD_RECONCILIATION = f"""
WITH {KEYS}, {REPORTS}, {RUNS},
lines AS (
    SELECT edition,
        (SELECT count(*) FROM usable u WHERE u.edition = l.edition AND u.candidate_id = l.part[5]) AS pairs,
        CASE WHEN len(part) != 5 THEN 'malformed'
            WHEN key NOT IN (SELECT object_key FROM runs WHERE reject_reason IS NULL) THEN 'unextracted'
            END AS loss
    FROM candidate_lines l),
items AS (
    SELECT edition, 'line' AS kind, coalesce(loss, IF(pairs = 0, 'unscored', 'loaded')) AS fate, pairs
    FROM lines
    UNION ALL
    SELECT edition, 'report', CASE WHEN reject_reason IS NOT NULL THEN 'unusable'
        WHEN NOT EXISTS (FROM listings l WHERE l.edition = r.edition AND l.candidate_id = r.candidate_id)
        THEN 'orphan' END, 0
    FROM reports r)
SELECT edition,
    count(*) FILTER (kind = 'line') AS n_lines,
    count(*) FILTER (fate = 'malformed') AS n_malformed,
    count(*) FILTER (fate = 'unextracted') AS n_unextracted,
    count(*) FILTER (fate = 'unscored') AS n_unscored,
    count(*) FILTER (fate = 'loaded') AS n_loaded,
    count(*) FILTER (kind = 'report') AS n_reports,
    count(*) FILTER (fate = 'unusable') AS n_unusable,
    count(*) FILTER (fate = 'orphan') AS n_orphans,
    coalesce(sum(pairs) FILTER (fate = 'loaded'), 0)::BIGINT AS n_output_rows
FROM items GROUP BY edition"""

MATRICES_FROM_TEXT = (
    f"WITH {RUNS} SELECT run_id, object_key, side, weights, reject_reason FROM runs"
)

PACK_CONTACT_MAPS = f"WITH {RUNS} SELECT * FROM extracted"

EXTRACTION_BACKLOG = f"""
WITH {KEYS}, {RUNS}
SELECT object_key, count(run_id) AS attempts,
    coalesce(arg_max(
        CASE WHEN exit_code IS NULL THEN 'timed_out' WHEN exit_code = 0 THEN 'bad_output' ELSE 'failed' END,
        run_id), 'never_run') AS reason,
    object_key IN (SELECT object_key FROM structure_files) AS has_file
FROM listed LEFT JOIN runs USING (object_key)
GROUP BY object_key HAVING count(side) = 0"""

KEY_VIOLATIONS = """
SELECT 'stored_candidates' AS table_name, candidate_id, count(*) AS n_rows,
    count(DISTINCT (protein_id, contact_map, candidate_source, score)) AS n_versions
FROM stored_candidates GROUP BY candidate_id HAVING count(*) > 1
UNION ALL
SELECT 'stored_predictions', candidate_id, count(*), count(DISTINCT (candidate_id, prediction))
FROM stored_predictions GROUP BY candidate_id HAVING count(*) > 1"""

SINK_CANDIDATES = "SELECT * FROM stored_candidates"

UPSERT_CANDIDATES = f"""
WITH {LOAD},
versions AS (
    SELECT * EXCLUDE (edition), true AS incoming FROM fresh
    UNION ALL BY NAME SELECT *, false AS incoming FROM stored_candidates)
SELECT candidate_id, protein_id, candidate_source, score, sha256(contact_map) AS map_sha256,
    CASE WHEN NOT incoming THEN 'kept'
        WHEN candidate_id IN (SELECT candidate_id FROM stored_candidates) THEN 'updated'
        ELSE 'inserted' END AS action
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY candidate_id
    ORDER BY incoming DESC, isnan(score) NULLS LAST, score DESC, contact_map DESC NULLS LAST,
        candidate_source DESC NULLS LAST, protein_id DESC NULLS LAST)"""

RELOAD_EDITION = f"""
WITH {LOAD},
reloaded AS (
    SELECT * FROM stored_candidates WHERE protein_id IS NULL OR candidate_source IS DISTINCT FROM 'casp9'
    UNION ALL BY NAME SELECT * FROM fresh WHERE edition = 'casp9' AND candidate_source = 'casp9')
SELECT candidate_source, count(*) AS n_rows, count(*) FILTER (protein_id IS NULL) AS n_natives,
    count(DISTINCT candidate_id) AS n_ids,
    coalesce(sum(octet_length(contact_map)), 0)::BIGINT AS map_bytes
FROM reloaded GROUP BY candidate_source"""

CANDIDATES_DATABASE_ROUNDTRIP = f"""
SELECT candidate_id, protein_id, candidate_source, IF(isfinite(score), score, NULL) AS score,
    {SPLIT} AS split, sha256(contact_map) AS map_sha256
FROM stored_candidates WHERE split IS NOT NULL"""

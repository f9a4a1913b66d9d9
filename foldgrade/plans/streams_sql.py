"""DuckDB SQL that reproduces the final output tables of the jobs in :mod:`foldgrade.plans.streams`."""

from foldgrade.plans.common_sql import KEYS, REPORTS, RUNS
from foldgrade.plans.structures_sql import CONTACT_MAPS

_LATEST = f"""{REPORTS},
latest AS (
    SELECT edition, candidate_id, score, path AS report_path,
        count(*) OVER (PARTITION BY edition, candidate_id) AS n_reports
    FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY edition, candidate_id ORDER BY modified_at DESC, path DESC))"""

STREAM_REPORT_SCORES = f"WITH {_LATEST} SELECT * FROM latest"

STREAM_SCORE_HISTOGRAM = f"""
WITH {REPORTS}
SELECT edition, round_even(score, 0) + 0::DOUBLE AS score, count(*) AS count FROM usable GROUP BY 1, 2"""

STREAM_OVERDUE_REPORTS = f"""
WITH {KEYS}, {REPORTS},
first_listings AS (SELECT edition, candidate_id, min(listed_at) AS listed_at FROM listings GROUP BY ALL),
first_reports AS (SELECT edition, candidate_id, min(modified_at) AS first_report_at FROM usable GROUP BY ALL),
timed AS (
    SELECT edition, candidate_id, epoch_us(listed_at) AS listed, epoch_us(first_report_at) AS reported,
        listed + 72 * 3600000000 AS deadline
    FROM first_listings LEFT JOIN first_reports USING (edition, candidate_id))
SELECT edition, candidate_id, make_timestamp(listed) AS listed_at, make_timestamp(reported) AS first_report_at
FROM timed
WHERE deadline < (SELECT epoch_us(max(modified_at)) FROM score_reports)
    AND (reported IS NULL OR reported > deadline)"""

STREAM_CONTACT_MAPS = f"""
SELECT object_key, side, list_sum(weights)::BIGINT AS weight_sum,
    sha256(unhex(array_to_string([
        array_to_string(list_reverse(regexp_extract_all(hex(w::BIT::BLOB), '..')), '')
        FOR w IN weights], ''))) AS map_sha256
FROM ({CONTACT_MAPS})"""

STREAM_EXTRACTOR_HEALTH = f"""
WITH {RUNS}
SELECT make_timestamp(epoch_us(finished_at))::DATE AS day, count(*) AS n_runs,
    count(*) FILTER (reject_reason IS NULL) AS n_good,
    count(*) FILTER (reject_reason != 'failed') AS n_bad_output,
    count(*) FILTER (exit_code != 0) AS n_failed,
    count(*) FILTER (exit_code IS NULL) AS n_timed_out, max(side) AS max_side
FROM runs GROUP BY ALL"""

STREAM_BUILD_CANDIDATES = f"""
WITH {KEYS}, {_LATEST}, {RUNS}
SELECT DISTINCT edition, object_key, candidate_id, protein_id, score, sha256(contact_map) AS map_sha256
FROM listings JOIN latest USING (edition, candidate_id) JOIN extracted USING (object_key)"""

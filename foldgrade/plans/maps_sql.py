"""DuckDB reference SQL for the queries in :mod:`foldgrade.plans.maps`."""

from foldgrade.plans.common_sql import MAPS

UNPACK_CONTACT_MAPS = f"""
WITH {MAPS},
unpacked AS (
    SELECT w.map_no, list(coalesce(weight, 0) ORDER BY place) AS weights
    FROM words w SEMI JOIN sound USING (map_no)
        LEFT JOIN cells c ON c.map_no = w.map_no AND i = place // side AND j = place % side
    GROUP BY ALL)
SELECT candidate_id, IF(weights IS NULL, NULL, side) AS side, weights,
    CASE WHEN contact_map IS NULL THEN 'missing'
        WHEN map_no NOT IN (SELECT map_no FROM square) THEN 'bad_length'
        WHEN weights IS NULL THEN 'not_finite' END AS reject_reason
FROM numbered LEFT JOIN unpacked USING (map_no)"""

CONTACT_MAP_AUDIT = f"""
WITH {MAPS},
flaws AS (
    SELECT s.map_no,
        bool_or(a.weight != coalesce(b.weight, 0)) AS lopsided,
        bool_or(a.i = a.j AND a.weight != 0) AS diagonal,
        coalesce(min(a.weight), 0) AS low, coalesce(max(a.weight), 0) AS high
    FROM sound s LEFT JOIN cells a ON a.map_no = s.map_no
        LEFT JOIN cells b ON b.map_no = a.map_no AND b.i = a.j AND b.j = a.i
    GROUP BY ALL)
SELECT candidate_source, count(*) AS n_rows, count(*) FILTER (low IS NULL) AS n_unsound,
    count(*) FILTER (lopsided) AS n_asymmetric, count(*) FILTER (diagonal) AS n_diagonal,
    count(*) FILTER (low < 0) AS n_negative, count(*) FILTER (low = 0 AND high = 0) AS n_blank,
    count(*) FILTER (high >= 25.5) AS n_saturated
FROM numbered LEFT JOIN flaws USING (map_no) GROUP BY candidate_source"""

CONTACT_MAP_DESCRIPTORS = f"""
WITH {MAPS}
SELECT s.candidate_id, s.side, count(*) FILTER (j - i <= 11) AS n_short,
    count(*) FILTER (j - i BETWEEN 12 AND 23) AS n_medium, count(*) FILTER (j - i >= 24) AS n_long,
    coalesce(sum(weight), 0) AS contact_weight, avg(j - i) / s.side AS contact_order
FROM sound s LEFT JOIN contacts USING (map_no) GROUP BY map_no, s.candidate_id, s.side"""

NATIVE_CONTACT_RECOVERY = f"""
WITH {MAPS},
wanted AS (
    SELECT DISTINCT candidate_id AS protein_id, side, i, j FROM contacts WHERE contacts.protein_id IS NULL),
counts AS (
    SELECT candidate_id, protein_id,
        (SELECT count(*) FROM contacts c WHERE c.map_no = s.map_no) AS n_contacts,
        (SELECT count(*) FROM wanted w WHERE w.protein_id = s.protein_id AND w.side = s.side) AS n_native,
        (SELECT count(*) FROM contacts c JOIN wanted USING (protein_id, side, i, j)
            WHERE c.map_no = s.map_no) AS n_shared
    FROM sound s
    WHERE EXISTS (
        FROM sound n WHERE n.protein_id IS NULL AND n.candidate_id = s.protein_id AND n.side = s.side))
SELECT *, n_shared / nullif(n_contacts, 0) AS precision, n_shared / nullif(n_native, 0) AS recall
FROM counts"""

CONSENSUS_CONTACT_MAP = f"""
WITH {MAPS},
sizes AS (SELECT protein_id, side, count(*) AS size FROM sound GROUP BY ALL HAVING size > 1)
SELECT protein_id, side, i, j, count(*) AS n_maps, count(*) / size AS frequency, avg(weight) AS mean_weight
FROM contacts JOIN sizes USING (protein_id, side)
GROUP BY protein_id, side, i, j, size HAVING 2 * count(*) >= size"""

_COMPARED = f"""{MAPS},
sets AS (
    SELECT map_no, s.candidate_id, s.protein_id, s.side, s.score,
        coalesce(list(i * s.side + j) FILTER (i IS NOT NULL), []) AS pairs
    FROM sound s LEFT JOIN contacts USING (map_no) WHERE s.protein_id IS NOT NULL
    GROUP BY map_no, s.candidate_id, s.protein_id, s.side, s.score),
compared AS (
    SELECT a.candidate_id, a.protein_id, a.side, a.score, count(b.map_no) AS n_peers,
        2 * sum(len(list_intersect(a.pairs, b.pairs)))
            / nullif(sum(len(a.pairs) + len(b.pairs)), 0) AS consensus
    FROM sets a LEFT JOIN sets b ON a.protein_id = b.protein_id AND a.side = b.side AND a.map_no != b.map_no
    GROUP BY a.map_no, a.candidate_id, a.protein_id, a.side, a.score)"""

CONSENSUS_QUALITY_SCORE = f"WITH {_COMPARED} SELECT * EXCLUDE (score) FROM compared"

CONSENSUS_ACCURACY = f"""
WITH {_COMPARED}
SELECT protein_id, count(*) AS n_candidates,
    IF(count(DISTINCT score) > 1 AND count(DISTINCT consensus) > 1, corr(score, consensus), NULL)
        AS correlation,
    max(score) - first(score ORDER BY consensus DESC, score) AS loss
FROM compared WHERE score BETWEEN 0 AND 100 AND consensus IS NOT NULL GROUP BY protein_id"""

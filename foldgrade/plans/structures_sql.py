"""DuckDB SQL equivalents of the queries in :mod:`foldgrade.plans.structures`."""

from foldgrade.plans.common_sql import ATOMS, KEYS, SQUARED_DISTANCE

_ORDINAL = (
    "dense_rank() OVER (PARTITION BY object_key ORDER BY chain, residue, insertion) - 1"
)
_TRACES = (
    f"{ATOMS}, traces AS (SELECT *, {_ORDINAL} AS n FROM first_atoms WHERE atom = 'CA')"
)

STRUCTURE_ATOMS = f"WITH {KEYS}, {ATOMS} SELECT * FROM first_atoms SEMI JOIN listed USING (object_key)"

CONTACT_MAPS = f"""
WITH {ATOMS},
heavy AS (SELECT *, {_ORDINAL} AS n FROM first_atoms WHERE element != 'H'),
cells AS (
    SELECT object_key, a.n AS i, b.n AS j,
        count(*) FILTER (a.n != b.n AND {SQUARED_DISTANCE} <= 20.25) AS weight
    FROM heavy a JOIN heavy b USING (object_key) GROUP BY ALL)
SELECT object_key, (max(i) + 1)::INT AS side, list(weight::DOUBLE ORDER BY i, j) AS weights
FROM cells GROUP BY object_key"""

RUN_EXTERNAL_EXTRACTOR = f"""
WITH {KEYS}, {_TRACES},
printed AS (
    SELECT object_key, a.n,
        string_agg(IF(a.n != b.n AND {SQUARED_DISTANCE} <= 64, '1', '0'), ' ' ORDER BY b.n) AS line
    FROM traces a JOIN traces b USING (object_key) GROUP BY ALL)
SELECT object_key,
    CASE WHEN object_key NOT IN (SELECT object_key FROM structure_files) THEN 2
        WHEN count(line) = 0 THEN 1 ELSE 0 END AS exit_code,
    coalesce(string_agg(line || chr(10), '' ORDER BY n), '') AS stdout
FROM listed LEFT JOIN printed USING (object_key) GROUP BY object_key"""

STRUCTURE_GEOMETRY_CHECK = f"""
WITH {_TRACES},
bad AS (SELECT object_key, count(*) AS n FROM checked WHERE NOT is_good GROUP BY ALL),
sizes AS (
    SELECT object_key, count(*) AS atoms, count(DISTINCT (chain, residue, insertion)) AS residues
    FROM first_atoms GROUP BY ALL),
flaws AS (
    SELECT object_key,
        count(*) FILTER (b.n = a.n + 1 AND a.chain = b.chain AND {SQUARED_DISTANCE} > 20.25) AS breaks,
        count(*) FILTER (a.n < b.n AND {SQUARED_DISTANCE} < 12.96) AS clashes
    FROM traces a JOIN traces b USING (object_key) GROUP BY ALL),
radii AS (SELECT object_key, sqrt(var_pop(x) + var_pop(y) + var_pop(z)) AS radius FROM traces GROUP BY ALL)
SELECT object_key, coalesce(n, 0) AS n_bad_lines, coalesce(atoms, 0) AS n_atoms,
    coalesce(residues, 0) AS n_residues, coalesce(breaks, 0) AS n_breaks,
    coalesce(clashes, 0) AS n_clashes, radius AS gyration_radius
FROM structure_files LEFT JOIN bad USING (object_key) LEFT JOIN sizes USING (object_key)
    LEFT JOIN flaws USING (object_key) LEFT JOIN radii USING (object_key)"""

LOCAL_DISTANCE_SCORE = f"""
WITH {_TRACES},
gaps AS (
    SELECT object_key, [(a.chain, a.residue, a.insertion), (b.chain, b.residue, b.insertion)] AS pair,
        {SQUARED_DISTANCE} < 225 AS is_local,
        sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS gap
    FROM traces a JOIN traces b USING (object_key) WHERE a.n < b.n),
models AS (
    SELECT object_key, split(object_key, '/') AS part, 'raw/native/' || part[3] || '/' || part[4] AS native
    FROM structure_files WHERE starts_with(object_key, 'raw/structures/') AND len(part) = 5),
errors AS (
    SELECT m.object_key, coalesce(abs(own.gap - wanted.gap), 'inf'::DOUBLE) AS error
    FROM models m JOIN gaps wanted ON wanted.object_key = m.native AND wanted.is_local
        LEFT JOIN gaps own ON own.object_key = m.object_key AND own.pair = wanted.pair)
SELECT object_key, count(*) AS n_pairs,
    avg((error < 0.5)::INT + (error < 1)::INT + (error < 2)::INT + (error < 4)::INT) / 4 AS local_score
FROM errors GROUP BY object_key"""

PAIR_POTENTIAL_ENERGY = f"""
WITH {_TRACES},
pairs AS (
    SELECT object_key, list_sort([a.residue_name, b.residue_name]) AS names, {SQUARED_DISTANCE} AS squared,
        len([edge FOR edge IN range(1, 16) IF edge * edge <= squared]) AS bin,
        regexp_full_match(object_key, 'raw/native/[^/]*/[^/]*') AS is_native,
        regexp_full_match(object_key, 'raw/structures/[^/]*/[^/]*/[^/]*') AS is_candidate,
        split(object_key, '/')[3] != 'casp13' AS is_counted
    FROM traces a JOIN traces b USING (object_key) WHERE b.n - a.n >= 3),
shares AS (
    SELECT object_key, is_candidate,
        (count_if(is_counted AND is_candidate) OVER cell + 1)
            / (count_if(is_counted AND is_candidate) OVER kind + 16) AS candidates,
        (count_if(is_counted AND is_native) OVER cell + 1)
            / (count_if(is_counted AND is_native) OVER kind + 16) AS natives
    FROM pairs WINDOW cell AS (PARTITION BY names, bin), kind AS (PARTITION BY names))
SELECT object_key, count(*) AS n_pairs,
    IF(abs(avg(ln(candidates / natives))) <= 1e-8, 0, avg(ln(candidates / natives))) AS energy
FROM shares WHERE is_candidate GROUP BY object_key"""

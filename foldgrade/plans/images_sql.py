"""DuckDB reference SQL for the queries in :mod:`foldgrade.plans.images` that need no PNG decoding."""

from foldgrade.plans.common_sql import LABEL, MAPS, SPLIT

_FOLDERS = "['bad', 'not_good', 'good', 'excellent']"

_DRAWN = f"""{MAPS},
drawn AS (
    SELECT w.map_no, unhex(string_agg(
        printf('%02x', floor(least(greatest(coalesce(weight, 0) * 10, 0), 255)::FLOAT)::INT),
        '' ORDER BY place)) AS pixels
    FROM words w SEMI JOIN sound USING (map_no)
        LEFT JOIN cells c ON c.map_no = w.map_no AND i = place // side AND j = place % side
    GROUP BY ALL)"""

GREYSCALE_PIXELS = f"WITH {_DRAWN} SELECT candidate_id, side, pixels FROM sound JOIN drawn USING (map_no)"

EXPORT_IMAGES = f"""
WITH {_DRAWN},
filed AS (SELECT *, {SPLIT} AS split, {LABEL} AS label FROM numbered JOIN drawn USING (map_no))
SELECT concat_ws('/', 'images', split, {_FOLDERS}[label], candidate_id) AS path,
    split, label, candidate_id, side, pixels
FROM filed WHERE split IS NOT NULL AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY split, label, candidate_id ORDER BY contact_map DESC) = 1"""

SINK_IMAGES_BY_CLASS = EXPORT_IMAGES

LABEL_IMAGES = f"""
SELECT path, part[2] AS split, list_position({_FOLDERS}, part[3]) AS label, part[4] AS candidate_id
FROM (SELECT path, split(path, '/') AS part FROM image_files)
WHERE len(part) = 4 AND part[1] = 'images' AND split IN ('train', 'test') AND label IS NOT NULL"""

"""Common table expressions for the DuckDB statements that the tests compare queries with.

Those statements say what a query returns in the plainest way, without regard for scale.
They expect every input table as a view of its name.
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
NUMBER = r"'[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'"

LABEL = """CASE WHEN score > -0.1::DOUBLE AND score <= 25 THEN 4
    WHEN score > 25 AND score <= 50 THEN 3
    WHEN score > 50 AND score <= 75 THEN 2
    WHEN score > 75 AND score <= 100 THEN 1 END"""

SPLIT = """CASE WHEN regexp_matches(candidate_id, '^T0(38$|39|4[0-46-9]|5[015-8])') THEN 'train'
    WHEN starts_with(candidate_id, 'T095') THEN 'test' END"""

KEYS = f"""
candidate_lines AS (
    SELECT edition, listed_at, trim(object_key, {WHITE_SPACE}) AS key, split(key, '/') AS part
    FROM candidate_manifest),
native_lines AS (
    SELECT trim(object_key, {WHITE_SPACE}) AS key, split(key, '/') AS part FROM native_manifest),
listings AS (
    SELECT edition, listed_at, key AS object_key,
        part[3] AS candidate_source, part[4] AS protein_id, part[5] AS candidate_id
    FROM candidate_lines WHERE len(part) = 5),
natives AS (
    SELECT key AS object_key, part[3] AS candidate_source, part[4] AS candidate_id,
        100::DOUBLE AS score
    FROM native_lines WHERE len(part) = 4),
listed AS (SELECT object_key FROM listings UNION SELECT object_key FROM natives)"""

REPORTS = rf"""
report_fields AS (
    SELECT path, edition, modified_at,
        split(split(path, '/')[-1], '.')[-2] AS candidate_id,
        coalesce(strpos(body, 'SUMMARY(GDT)'), 0) AS marker,
        regexp_extract_all(substr(body, marker, 75), '[^ \t\n\v\f\r]+')[-3] AS token,
        CASE WHEN regexp_full_match(token, {NUMBER}) THEN try_cast(token AS DOUBLE) END AS found
    FROM score_reports),
reports AS (
    SELECT path, edition, modified_at, candidate_id,
        CASE WHEN candidate_id IS NULL THEN 'no_id'
            WHEN marker = 0 THEN 'no_summary'
            WHEN isfinite(found) IS NOT TRUE THEN 'bad_score'
            WHEN found = -1 THEN 'unscored' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN found END AS score
    FROM report_fields),
usable AS (SELECT * EXCLUDE (reject_reason) FROM reports WHERE reject_reason IS NULL)"""

RUNS = rf"""
run_tokens AS (
    SELECT run_id, object_key, exit_code, finished_at, rtrim(stdout, {WHITE_SPACE}) AS printed,
        [regexp_extract_all(line, '[^ \t\n\v\f\r]+') FOR line IN split(printed, chr(10))] AS lines
    FROM (SELECT DISTINCT * FROM extractor_runs)),
runs AS (
    SELECT run_id, object_key, exit_code, finished_at,
        CASE WHEN exit_code IS DISTINCT FROM 0 THEN 'failed'
            WHEN coalesce(printed, '') = '' THEN 'empty'
            WHEN NOT list_bool_and([
                (regexp_full_match(t, {NUMBER}) AND isfinite(try_cast(t AS DOUBLE))) IS TRUE
                FOR t IN flatten(lines)]) THEN 'bad_number'
            WHEN list_distinct([len(line) FOR line IN lines]) != [len(lines)] THEN 'not_square'
            END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN len(lines)::INT END AS side,
        CASE WHEN reject_reason IS NULL THEN try_cast(flatten(lines) AS DOUBLE[]) END AS weights
    FROM run_tokens),
extracted AS (
    SELECT object_key, unhex(array_to_string([
        array_to_string(list_reverse(regexp_extract_all(hex(w::BIT::BLOB), '..')), '')
        FOR w IN weights], '')) AS contact_map
    FROM runs WHERE reject_reason IS NULL QUALIFY run_id = max(run_id) OVER (PARTITION BY object_key))"""

LOAD = f"""{KEYS}, {REPORTS}, {RUNS},
fresh AS (
    SELECT edition, candidate_id, protein_id, contact_map, candidate_source, score
    FROM listings JOIN usable USING (edition, candidate_id) JOIN extracted USING (object_key))"""

# Only weights with a set bit get a row in ``cells``.
MAPS = """
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS map_no, sqrt(octet_length(contact_map) / 8)::INT AS side
    FROM stored_candidates),
square AS (SELECT * FROM numbered WHERE side > 0 AND 8 * side * side = octet_length(contact_map)),
words AS (
    SELECT map_no, side, unnest(regexp_extract_all(hex(contact_map), '.{16}')) AS word,
        unnest(range(side * side)) AS place
    FROM square),
cells AS MATERIALIZED (
    SELECT map_no, (place // side)::INT AS i, (place % side)::INT AS j,
        unhex(array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))::BIT::DOUBLE AS weight
    FROM words WHERE word != repeat('0', 16)),
sound AS (
    SELECT * EXCLUDE (contact_map) FROM square
    WHERE map_no NOT IN (SELECT map_no FROM cells WHERE NOT isfinite(weight))),
contacts AS (SELECT * FROM sound JOIN cells USING (map_no) WHERE j - i >= 6 AND weight > 0)"""

ATOMS = rf"""
file_lines AS (
    SELECT object_key, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM (SELECT object_key, regexp_split_to_array(body, '\r?\n') AS lines FROM structure_files)),
atom_lines AS (
    SELECT object_key, line_no,
        trim(line[22:22], {WHITE_SPACE}) AS chain,
        trim(line[23:26], {WHITE_SPACE}) AS number,
        trim(line[27:27], {WHITE_SPACE}) AS insertion,
        trim(line[13:16], {WHITE_SPACE}) AS atom,
        trim(line[18:20], {WHITE_SPACE}) AS residue_name,
        coalesce(nullif(trim(line[77:78], {WHITE_SPACE}), ''), regexp_extract(atom, '[A-Za-z]')) AS element,
        [trim(c, {WHITE_SPACE}) FOR c IN [line[31:38], line[39:46], line[47:54]]] AS place,
        length(line) >= 54 AND regexp_full_match(number, '[-+]?[0-9]+') AS is_whole
    FROM file_lines
    QUALIFY starts_with(line, 'ATOM')
        AND NOT bool_or(starts_with(line, 'ENDMDL')) OVER (PARTITION BY object_key ORDER BY line_no)),
checked AS (
    SELECT *, is_whole AND list_bool_and([
        (regexp_full_match(c, {NUMBER}) AND isfinite(try_cast(c AS DOUBLE))) IS TRUE FOR c IN place
    ]) AS is_good
    FROM atom_lines),
first_atoms AS (
    SELECT object_key, chain, try_cast(number AS INT) AS residue, insertion, atom, residue_name, element,
        try_cast(place[1] AS DOUBLE) AS x,
        try_cast(place[2] AS DOUBLE) AS y,
        try_cast(place[3] AS DOUBLE) AS z
    FROM checked WHERE is_good
    QUALIFY line_no = min(line_no) OVER (PARTITION BY object_key, chain, residue, insertion, atom))"""

# Between atoms ``a`` and ``b``, exact for up to seven decimals.
SQUARED_DISTANCE = " + ".join(
    f"{gap} * {gap}"
    for gap in (
        f"(a.{axis}::DECIMAL(18, 7) - b.{axis}::DECIMAL(18, 7))::DECIMAL(19, 7)"
        for axis in "xyz"
    )
)

"""Parse manifests, which list the structure files to load, one object key per line.

Candidate keys have the form ``*/*/SOURCE/PROTEIN/ID`` and native keys ``*/*/SOURCE/ID``. Empty segments
are counted, and ids keep their case and any file extension.
"""

from pyspark.sql import DataFrame

from foldgrade.functions.grades import NATIVE_SCORE
from foldgrade.functions.text import literal, trim_whitespace

CANDIDATE_SEGMENTS = 5
NATIVE_SEGMENTS = 4

_KEY = trim_whitespace("object_key")
_SEGMENTS = f"split({_KEY}, '/')"
_N_SEGMENTS = f"array_size({_SEGMENTS})"


def has_source(source: str) -> str:
    """Build a null-safe SQL predicate that the third segment of ``object_key`` equals ``source``."""
    return f"(get(split(object_key, '/'), 2) <=> {literal(source)})"


def parse_candidate_keys(manifest: DataFrame) -> DataFrame:
    """Trim well-formed candidate keys and extract their source, protein and id. Duplicates are kept."""
    return manifest.filter(f"{_N_SEGMENTS} = {CANDIDATE_SEGMENTS}").selectExpr(
        "edition",
        f"{_KEY} AS object_key",
        f"get({_SEGMENTS}, 2) AS candidate_source",
        f"get({_SEGMENTS}, 3) AS protein_id",
        f"get({_SEGMENTS}, 4) AS candidate_id",
        "listed_at",
    )


def parse_native_keys(manifest: DataFrame) -> DataFrame:
    """Trim well-formed native keys, extract their source and id, and assign the perfect score."""
    return manifest.filter(f"{_N_SEGMENTS} = {NATIVE_SEGMENTS}").selectExpr(
        f"{_KEY} AS object_key",
        f"get({_SEGMENTS}, 2) AS candidate_source",
        f"get({_SEGMENTS}, 3) AS candidate_id",
        f"{NATIVE_SCORE}D AS score",
    )


def get_distinct_keys(
    candidate_manifest: DataFrame, native_manifest: DataFrame
) -> DataFrame:
    """Return the distinct well-formed keys of both manifests."""
    lines = parse_manifests(candidate_manifest, native_manifest)
    return lines.filter("accepted").selectExpr(f"{_KEY} AS object_key").distinct()


def parse_manifests(
    candidate_manifest: DataFrame, native_manifest: DataFrame
) -> DataFrame:
    """Return every raw line of both manifests with an ``accepted`` flag and, if accepted, its parsed ids."""
    candidates = candidate_manifest.selectExpr(
        "'candidate' AS kind", "edition", "object_key"
    )
    natives = native_manifest.selectExpr(
        "'native' AS kind", "string(NULL) AS edition", "object_key"
    )
    expected_segments = f"IF(kind = 'native', {NATIVE_SEGMENTS}, {CANDIDATE_SEGMENTS})"
    lines = candidates.unionByName(natives).selectExpr(
        "*",
        f"{_N_SEGMENTS} AS n_segments",
        f"{_N_SEGMENTS} <=> {expected_segments} AS accepted",
    )
    return lines.selectExpr(
        "*",
        f"IF(accepted, get({_SEGMENTS}, 2), NULL) AS candidate_source",
        f"IF(accepted AND kind = 'candidate', get({_SEGMENTS}, 3), NULL) AS protein_id",
        f"IF(accepted, get({_SEGMENTS}, n_segments - 1), NULL) AS candidate_id",
    )


def find_malformed_lines(
    candidate_manifest: DataFrame, native_manifest: DataFrame
) -> DataFrame:
    """Return the raw lines that a load rejects, each with a ``reject_reason``."""
    rejected_lines = parse_manifests(candidate_manifest, native_manifest).filter(
        "NOT accepted"
    )
    reason_expr = f"IF({_KEY} = '', 'blank_line', 'wrong_segment_count')"
    return rejected_lines.selectExpr(
        "kind", "edition", "object_key", "n_segments", f"{reason_expr} AS reject_reason"
    )

"""Build the candidates table from manifest listings, scores and contact maps.

Listings and reports are joined on edition and candidate id. Duplicate manifest lines and multiple
reports for an id fan out rows, as in any join; the key checks report these duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.operators import runs as extractor_runs
from foldgrade.operators.common import union_all_by_name
from foldgrade.operators.keys import (
    REPEATED,
    can_broadcast,
    checkpoint_with_size,
    split_duplicates,
)
from foldgrade.operators.manifests import parse_candidate_keys, parse_native_keys
from foldgrade.operators.reports import usable
from foldgrade.operators.skew import ROWS_PER_SLICE, SaltingPlan, top_n_per_key
from foldgrade.operators.structures import CONTACT_CUTOFF, compute_packed_contact_maps
from foldgrade.schemas import CANDIDATE_COLUMNS
from foldgrade.session import materialize

MATCH_KEY = ["edition", "candidate_id"]


def join_candidates_with_scores(
    candidate_manifest: DataFrame, parsed_reports: DataFrame
) -> DataFrame:
    """Return the object key, ids and score for each listed candidate and matching usable report.

    Both sides are narrow and read directly from their shuffles, so Spark splits skewed ids automatically.
    """
    keys = parse_candidate_keys(candidate_manifest).drop("listed_at")
    return keys.join(usable(parsed_reports).select(*MATCH_KEY, "score"), MATCH_KEY)


def union_candidates_and_natives(
    candidate_manifest: DataFrame, native_manifest: DataFrame, parsed_reports: DataFrame
) -> DataFrame:
    """Union the scored candidates of all editions with the natives, which have no edition or protein id."""
    return union_all_by_name(
        join_candidates_with_scores(candidate_manifest, parsed_reports),
        parse_native_keys(native_manifest),
    )


def get_best_runs_for_keys(keys: DataFrame, size: int, runs: DataFrame) -> DataFrame:
    """Return the best run for each ``object_key`` in ``keys``. ``size`` comes from :func:`checkpoint_with_size`.

    If ``keys`` is too large to broadcast, runs for other keys are validated too, to avoid shuffling their text.
    """
    broadcast_keys = F.broadcast(keys.select("object_key"))
    return extractor_runs.select_best_runs(
        runs.join(broadcast_keys, "object_key", "semi") if can_broadcast(size) else runs
    )


def with_extractor_output(
    df: DataFrame,
    runs: DataFrame,
    await_best_runs: Callable[[], DataFrame] | None = None,
    run_statuses: DataFrame | None = None,
) -> DataFrame:
    """Add the ``run_id`` and ``stdout`` of the latest valid run for each row's key, or a ``reject_reason``.

    ``stdout`` is materialized late. The first scan of the log validates the requested keys' runs in place;
    the best runs are then selected and joined to the rows using ids only. The second scan fetches their text,
    which is shuffled once regardless of duplicate keys or redelivered runs. If the first scan has already
    started, ``await_best_runs`` waits for its :func:`get_best_runs_for_keys` result, which must cover the
    keys in ``df``. If ``run_statuses`` is given for all runs, the best runs are selected from it instead.
    """
    df, size = checkpoint_with_size(df)
    salting, groups = _group_by_object_key(df)
    best_runs = (
        await_best_runs()
        if await_best_runs
        else get_best_runs_for_keys(
            df, size, runs if run_statuses is None else run_statuses
        )
    )
    reason = F.expr("IF(run_id IS NULL, 'never_run', reject_reason)")
    joined = materialize(
        salting.join(groups, best_runs, "left").withColumn("reject_reason", reason)
    )

    valid_df = joined.filter("reject_reason IS NULL")
    join_keys = ["run_id", "slice"] if salting else ["run_id"]
    selected_runs = salting.replicate(
        extractor_runs.without_other_runs(runs, valid_df, size)
    )
    outputs = top_n_per_key(
        selected_runs.select(*join_keys, "stdout"), join_keys, "run_id"
    )
    result = union_all_by_name(
        valid_df.join(outputs.hint("merge"), join_keys),
        joined.filter("reject_reason IS NOT NULL"),
    )
    return result.selectExpr(
        "object_key", "inline(listings)", "run_id", "stdout", "reject_reason"
    )


def with_computed_maps(
    df: DataFrame,
    structure_files: Callable[[DataFrame], DataFrame],
    cutoff: float = CONTACT_CUTOFF,
) -> DataFrame:
    """Add the ``contact_map`` of the structure file for each row's key, or a ``reject_reason``.

    ``structure_files`` loads the files for a DataFrame of keys. Rows are joined to their file as one group
    per key, or a few salted groups for a hot key. The map is computed once per group, after the last shuffle.
    """
    df = materialize(df)
    salting, groups = _group_by_object_key(df)
    files = structure_files(df).selectExpr("object_key", "body", "true AS has_file")
    maps = compute_packed_contact_maps(salting.join(groups, files, "left"), cutoff)
    reason = "IF(has_file, reject_reason, 'missing_file') AS reject_reason"
    return maps.selectExpr("object_key", "inline(listings)", "contact_map", reason)


def _group_by_object_key(df: DataFrame) -> tuple[SaltingPlan, DataFrame]:
    """Collect each key's rows into ``listings``. Hot keys are salted into one group per ``slice``."""
    salting = SaltingPlan.measure(df, ["object_key"], ROWS_PER_SLICE)
    listings = F.collect_list(
        F.struct(*(name for name in df.columns if name != "object_key"))
    )
    return salting, salting.deal(df).groupBy("object_key", "slice").agg(
        listings.alias("listings")
    )


def build_candidate_rows(
    candidate_manifest: DataFrame, parsed_reports: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build candidates table rows for the listed candidates that have a score and a valid run."""
    df = with_extractor_output(
        join_candidates_with_scores(candidate_manifest, parsed_reports), runs
    )
    return extractor_runs.pack_output(df.filter("reject_reason IS NULL")).select(
        *CANDIDATE_COLUMNS
    )


def match_with_status(
    candidate_manifest: DataFrame, parsed_reports: DataFrame
) -> DataFrame:
    """Outer join candidates and scores, labelling each row ``matched``, ``no_score`` or ``no_candidate``.

    This is the load's join plus the rows it drops. It is written as three joins because Spark
    can't split a skewed key in a full outer join.
    """
    keys = parse_candidate_keys(candidate_manifest).select(
        *MATCH_KEY, "protein_id", "candidate_source"
    )
    scores = materialize(
        usable(parsed_reports).selectExpr(*MATCH_KEY, "score", "path AS report_path")
    )
    matched_keys = materialize(
        keys.select(MATCH_KEY).distinct().intersect(scores.select(MATCH_KEY).distinct())
    )
    return union_all_by_name(
        keys.join(scores, MATCH_KEY).selectExpr("*", "'matched' AS status"),
        keys.join(matched_keys, MATCH_KEY, "anti").selectExpr(
            "*", "'no_score' AS status"
        ),
        scores.join(matched_keys, MATCH_KEY, "anti").selectExpr(
            "*", "'no_candidate' AS status"
        ),
    )


def reconcile(
    candidate_manifest: DataFrame, parsed_reports: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count each edition's manifest lines and reports by outcome, along with the output rows they produce.

    Both sides are counted per id and the counts multiplied, so the joined rows are never materialized.
    """
    valid_runs = extractor_runs.validate_runs(runs).filter("reject_reason IS NULL")
    extracted = valid_runs.selectExpr("object_key", "true AS extracted").distinct()
    listings = (
        parse_candidate_keys(candidate_manifest)
        .groupBy(*MATCH_KEY, "object_key")
        .count()
        .join(extracted, "object_key", "left")
    )
    counts_per_id = (
        union_all_by_name(
            candidate_manifest.selectExpr("edition", "1 AS lines"),
            listings.selectExpr(
                *MATCH_KEY, "count AS keyed", "IF(extracted, count, 0) AS mapped"
            ),
            parsed_reports.selectExpr(
                *MATCH_KEY, "1 AS reports", "int(score IS NOT NULL) AS usable"
            ),
        )
        .groupBy(*MATCH_KEY)
        .agg(
            *_sum_columns(
                {
                    name: name
                    for name in ("lines", "keyed", "mapped", "reports", "usable")
                }
            )
        )
    )
    return counts_per_id.groupBy("edition").agg(
        *_sum_columns(
            {
                "n_lines": "lines",
                "n_malformed": "lines - keyed",
                "n_unextracted": "keyed - mapped",
                "n_unscored": "IF(usable = 0, mapped, 0)",
                "n_loaded": "IF(usable > 0, mapped, 0)",
                "n_reports": "reports",
                "n_unusable": "reports - usable",
                "n_orphans": "IF(keyed = 0, usable, 0)",
                "n_output_rows": "mapped * usable",
            }
        )
    )


def merge_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by candidate id, returning one row per id with its ``action``: ``inserted``, ``updated`` or ``kept``.

    Incoming rows take precedence over existing ones. Ties go to the greatest score, map, source and protein
    id, with null lowest and NaN next, so the result is independent of row order. Most ids have a single row,
    whose map doesn't need to be shuffled. Both inputs are scanned several times; one scan is saved if both
    come from :func:`flag_duplicate_keys`.
    """
    flag_cols = [REPEATED] if REPEATED in existing.columns else []
    unique_df, duplicates_df = split_duplicates(
        union_all_by_name(
            existing.selectExpr(*CANDIDATE_COLUMNS, *flag_cols, "false AS incoming"),
            incoming.selectExpr(*CANDIDATE_COLUMNS, *flag_cols, "true AS incoming"),
        )
    )
    precedence = """struct(
        incoming, score IS NOT NULL AND NOT isnan(score) AS numeric, score,
        contact_map, candidate_source, protein_id)"""
    merged = unique_df.selectExpr("*", "incoming AS is_new")
    if duplicates_df is not None:
        deduplicated = duplicates_df.groupBy("candidate_id").agg(
            F.expr(f"max({precedence}) AS winner"),
            F.expr("bool_and(incoming) AS is_new"),
        )
        merged = union_all_by_name(
            merged, deduplicated.select("candidate_id", "winner.*", "is_new")
        )
    action = (
        "CASE WHEN is_new THEN 'inserted' WHEN incoming THEN 'updated' ELSE 'kept' END"
    )
    return merged.selectExpr(*CANDIDATE_COLUMNS, f"{action} AS action")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per candidate id, using the precedence rules of :func:`merge_candidates`."""
    return merge_candidates(df.filter("false"), df).drop("action")


def summarise_table(candidates: DataFrame) -> DataFrame:
    """Count rows, natives, distinct ids and contact map bytes per source, to validate a table after a reload."""
    return candidates.groupBy("candidate_source").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(protein_id IS NULL) AS n_natives"),
        F.expr("count(DISTINCT candidate_id) AS n_ids"),
        *_sum_columns({"map_bytes": "octet_length(contact_map)"}),
    )


def summarise_batches(candidates: DataFrame) -> DataFrame:
    """Compute a load's control totals per batch: one for each manifest ``edition``, plus ``native``."""
    return candidates.groupBy(F.expr("coalesce(edition, 'native') AS batch")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT candidate_id) AS n_ids"),
        *_sum_columns({"score_sum": "score", "map_bytes": "octet_length(contact_map)"}),
    )


def _sum_columns(exprs: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in exprs.items()
    ]

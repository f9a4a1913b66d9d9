"""Incrementally build the candidates table from manifest listings, extractor runs and score reports.

A stream-stream join would pair every run of a candidate with each of its reports, and would hold all
matrices in the state store. Instead, the streams are deduplicated into *facts*: one per listing, one for
each key's best run, and one for each ID's latest report. Facts are stored in a keyed table, which buffers
incomplete candidates, and only the IDs in a micro-batch are rejoined. Its files are sorted by a hash
bucket of the target, so a batch that touches a few targets skips the matrices of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldgrade.functions.text import last_path_segment
from foldgrade.operators.candidates import MATCH_KEY
from foldgrade.operators.common import union_all_by_name
from foldgrade.operators.manifests import parse_candidate_keys
from foldgrade.operators.reports import parse_reports, usable
from foldgrade.operators.runs import validate_runs, pack_output
from foldgrade.session import materialize, run_concurrently
from foldgrade.sources.tables import KeyedTable
from foldgrade.streaming.feeds import Feed

_FACT_KEY = ["kind", "candidate_id", "edition", "object_key"]
_BUCKET_EXPR = "int(pmod(xxhash64(left(candidate_id, 5)), 128))"


def candidate_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of complete candidates, keyed by edition and object key."""
    return KeyedTable(spark, f"{output}/candidates", ["edition", "object_key"])


def track_candidates(feed: Feed, output: str) -> StreamingQuery:
    """Start a query that updates :func:`candidate_table`. The three inputs may arrive in any order."""
    facts_table = KeyedTable(
        feed.spark, f"{output}/facts", _FACT_KEY, cluster_by=["bucket"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        facts_df = materialize(
            _deduplicate_facts(batch_df.selectExpr("*", "true AS is_new"))
        )
        if facts_table.exists():
            facts_df = materialize(
                _deduplicate_facts(
                    union_all_by_name(
                        facts_df,
                        lookup_stored_facts(
                            facts_table, facts_df.select("candidate_id")
                        ),
                    )
                )
            )
        run_concurrently(
            feed.spark,
            lambda: facts_table.upsert(
                facts_df.filter("is_new").selectExpr(
                    "* EXCEPT (is_new)", f"{_BUCKET_EXPR} AS bucket"
                )
            ),
            lambda: candidate_table(feed.spark, output).upsert(
                _build_complete_candidates(facts_df)
            ),
        )

    return feed.start(_read_incoming_facts(feed), "append", process_batch, output)


def lookup_stored_facts(facts_table: KeyedTable, ids_df: DataFrame) -> DataFrame:
    """Return the stored facts for the candidate IDs in ``ids_df``.

    Buckets are filtered with equality predicates because Parquet can't skip pages on a long ``IN`` list.
    """
    buckets = ids_df.selectExpr(_BUCKET_EXPR).distinct().collect()
    bucket_filter = (
        " OR ".join(f"bucket = {bucket}" for (bucket,) in buckets) or "false"
    )
    return facts_table.read(
        lambda df: df.filter(bucket_filter).join(ids_df, "candidate_id", "semi")
    )


def _read_incoming_facts(feed: Feed) -> DataFrame:
    listings_df = parse_candidate_keys(feed.read("candidate_manifest")).drop(
        "listed_at"
    )
    runs_df = validate_runs(feed.read("extractor_runs")).filter("reject_reason IS NULL")
    runs_df = runs_df.selectExpr(
        "object_key",
        "run_id",
        "stdout",
        f"{last_path_segment('object_key')} AS candidate_id",
    )
    return union_all_by_name(
        listings_df.selectExpr("*", "'listing' AS kind"),
        runs_df.selectExpr("*", "'run' AS kind"),
        usable(parse_reports(feed.read("score_reports"))).selectExpr(
            "*", "'report' AS kind"
        ),
    )


def _deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the highest run ID and the latest report for each key. Idempotent and order-independent."""
    precedence = "struct(run_id, modified_at, path, is_new, stdout, score, protein_id, candidate_source)"
    return (
        facts_df.groupBy(*_FACT_KEY)
        .agg(F.expr(f"max({precedence}) AS best"))
        .select(*_FACT_KEY, "best.*")
    )


def _build_complete_candidates(facts_df: DataFrame) -> DataFrame:
    listings_df = facts_df.filter("kind = 'listing'").select(
        *MATCH_KEY, "object_key", "protein_id", "candidate_source"
    )
    scores_df = facts_df.filter("kind = 'report'").select(*MATCH_KEY, "score")
    run_outputs_df = facts_df.filter("kind = 'run'").select("object_key", "stdout")
    return pack_output(
        listings_df.join(scores_df, MATCH_KEY).join(
            run_outputs_df.hint("merge"), "object_key"
        )
    )

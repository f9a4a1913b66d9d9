"""Streaming jobs for score reports: latest scores, the score histogram, and overdue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldgrade.functions.grades import round_score
from foldgrade.operators.candidates import MATCH_KEY
from foldgrade.operators.manifests import parse_candidate_keys
from foldgrade.operators.reports import parse_reports, usable
from foldgrade.session import materialize, run_concurrently
from foldgrade.sources.tables import KeyedTable, Table
from foldgrade.streaming.feeds import Feed, quarantine_table

DEADLINE_HOURS = 72


def score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of latest scores, keyed by edition and candidate ID."""
    return KeyedTable(spark, f"{output}/scores", MATCH_KEY)


def track_scores(feed: Feed, output: str) -> StreamingQuery:
    """Start a query that upserts each candidate's latest score into :func:`score_table`.

    The latest report is chosen by modification time, regardless of arrival order. Invalid reports go to
    the quarantine table.
    """
    updates_df = (
        parse_reports(feed.read("score_reports"))
        .selectExpr("*", "IF(reject_reason IS NULL, NULL, path) AS rejected_path")
        .groupBy(*MATCH_KEY, "rejected_path", "reject_reason")
        .agg(
            F.expr("max(struct(modified_at, path, score)) AS latest"),
            F.expr("count(*) AS n_reports"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        scores_df = usable(batch_df).selectExpr(
            *MATCH_KEY, "latest.score", "latest.path AS report_path", "n_reports"
        )
        rejected_df = batch_df.filter("reject_reason IS NOT NULL").select(
            "latest.path", "edition", "reject_reason"
        )
        run_concurrently(
            feed.spark,
            lambda: score_table(feed.spark, output).upsert(scores_df),
            lambda: quarantine_table(feed.spark, output).upsert(rejected_df),
        )

    return feed.start(updates_df, "update", process_batch, output)


def track_histogram(feed: Feed, output: str) -> StreamingQuery:
    """Start a query that counts valid reports per edition and rounded score in the ``output/counts`` table."""
    scores_df = usable(parse_reports(feed.read("score_reports")))
    counts_df = scores_df.groupBy(
        "edition", F.expr(f"{round_score()} AS score")
    ).count()
    return feed.start(
        counts_df, "complete", Table(feed.spark, f"{output}/counts").replace, output
    )


def track_overdue(
    feed: Feed, output: str, hours: int = DEADLINE_HOURS
) -> StreamingQuery:
    """Start a query that flags candidates with no valid report within ``hours`` of being listed.

    Flags are written to the ``output/flags`` table. Deadlines use event time only: the current time is
    the latest report timestamp, and an on-time report that arrives late clears its candidate's flag.

    The state store holds every candidate's earliest listing and report times. The ``output/watched``
    table holds only candidates without an on-time report, so the work per micro-batch doesn't grow with
    the number of resolved candidates.
    """
    listings_df = parse_candidate_keys(feed.read("candidate_manifest")).filter(
        "listed_at IS NOT NULL"
    )
    reports_df = parse_reports(feed.read("score_reports")).selectExpr(
        *MATCH_KEY,
        "IF(reject_reason IS NULL, modified_at, NULL) AS usable_at",
        "modified_at",
    )
    updates_df = (
        listings_df.select(*MATCH_KEY, "listed_at")
        .unionByName(reports_df, allowMissingColumns=True)
        .groupBy(*MATCH_KEY)
        .agg(
            F.expr("min(listed_at) AS listed_at"),
            F.expr("min(usable_at) AS first_report_at"),
            F.expr("max(unix_micros(modified_at)) AS now"),
        )
    )
    deadline_expr = f"unix_micros(listed_at) + {hours * 3_600_000_000}"
    is_late_or_missing = f"listed_at IS NOT NULL AND (unix_micros(first_report_at) > {deadline_expr}) IS NOT FALSE"
    watched_table = Table(feed.spark, f"{output}/watched")
    flags_table = Table(feed.spark, f"{output}/flags")

    def process_batch(batch_df: DataFrame) -> None:
        merged_df = batch_df = materialize(batch_df)
        if watched_table.exists():
            merged_df = batch_df.unionByName(
                watched_table.read().join(batch_df, MATCH_KEY, "anti")
            )
        # A sentinel row with no candidate persists the maximum event time across batches.
        sentinel_df = merged_df.selectExpr("max(now) AS now")
        watched_df = watched_table.replace(
            merged_df.filter(is_late_or_missing).unionByName(
                sentinel_df, allowMissingColumns=True
            )
        )
        max_event_time = watched_df.selectExpr("max(now)").scalar()
        flags_table.replace(
            watched_df.filter(F.expr(deadline_expr) < max_event_time).drop("now")
        )

    return feed.start(updates_df, "update", process_batch, output)

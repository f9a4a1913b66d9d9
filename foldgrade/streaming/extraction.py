"""Streaming extraction jobs: contact maps for incoming structures, and extractor health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldgrade.operators.runs import validate_runs
from foldgrade.operators.structures import CONTACT_CUTOFF, compute_packed_contact_maps
from foldgrade.sources.tables import Table
from foldgrade.streaming.feeds import Feed

_CONTACT_MAP_SCHEMA = (
    "object_key STRING, side INT, weight_sum BIGINT, contact_map BINARY, "
    "reject_reason STRING, outcome STRING"
)


def track_contact_maps(
    feed: Feed, output: str, cutoff: float = CONTACT_CUTOFF
) -> StreamingQuery:
    """Append each incoming structure file's packed contact map to ``output/maps``, exactly once.

    Files that produce no map are written to the ``outcome=quarantined`` partition with a reject reason.
    """
    files_df = feed.read("structure_files").select("object_key", "body")
    contact_maps_df = compute_packed_contact_maps(files_df, cutoff).selectExpr(
        "*", "IF(reject_reason IS NULL, 'mapped', 'quarantined') AS outcome"
    )
    return (
        feed.writer(contact_maps_df, output)
        .partitionBy("outcome")
        .start(f"{output}/maps", "parquet")
    )


def read_contact_maps(
    spark: SparkSession, output: str, outcome: str = "mapped"
) -> DataFrame:
    """Read the ``mapped`` or ``quarantined`` rows committed by :func:`track_contact_maps`."""
    return (
        spark.read.schema(_CONTACT_MAP_SCHEMA)
        .parquet(f"{output}/maps")
        .filter(F.col("outcome") == outcome)
    )


def track_extractor_health(feed: Feed, output: str) -> StreamingQuery:
    """Start a query that counts extractor outcomes per UTC day in the ``output/counts`` table.

    Redelivered runs are deduplicated by run ID. The state store holds the ID but not the run's output.
    """
    day_expr = (
        "date_from_unix_date(int(floor(unix_seconds(finished_at) / 86400))) AS day"
    )
    counts_df = (
        validate_runs(feed.read("extractor_runs"))
        .selectExpr("run_id", day_expr, "exit_code", "side")
        .dropDuplicates(["run_id"])
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count(side) AS n_good"),
            F.expr("count_if(exit_code = 0 AND side IS NULL) AS n_bad_output"),
            F.expr("count_if(exit_code != 0) AS n_failed"),
            F.expr("count_if(exit_code IS NULL) AS n_timed_out"),
            F.expr("max(side) AS max_side"),
        )
    )
    return feed.start(
        counts_df, "complete", Table(feed.spark, f"{output}/counts").replace, output
    )

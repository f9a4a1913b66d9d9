"""Streaming inference that grades incoming images."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldgrade.functions.text import last_path_segment
from foldgrade.session import materialize, run_concurrently
from foldgrade.sources.tables import KeyedTable
from foldgrade.streaming.feeds import Feed, quarantine_table


def prediction_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of latest predictions, keyed by candidate ID."""
    return KeyedTable(spark, f"{output}/predictions", ["candidate_id"])


def track_predictions(
    feed: Feed, classifier: PipelineModel, output: str
) -> StreamingQuery:
    """Start a query that upserts the prediction for each candidate's latest image into :func:`prediction_table`.

    The latest image is chosen by modification time, regardless of arrival order. Images from all
    directories are included. Unreadable files go to the quarantine table.
    """
    updates_df = (
        classifier.transform(feed.read("image_files"))
        .selectExpr(
            "*",
            f"{last_path_segment('path')} AS candidate_id",
            "IF(prediction IS NULL, path, NULL) AS rejected_path",
        )
        .groupBy("candidate_id", "rejected_path")
        .agg(
            F.expr("max(struct(modified_at, path, prediction, probability)) AS latest")
        )
        .select(
            "candidate_id", "latest.path", "latest.prediction", "latest.probability"
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        rejected_df = batch_df.filter("prediction IS NULL").selectExpr(
            "path", "'unreadable' AS reject_reason"
        )
        run_concurrently(
            feed.spark,
            lambda: prediction_table(feed.spark, output).upsert(
                batch_df.filter("prediction IS NOT NULL")
            ),
            lambda: quarantine_table(feed.spark, output).upsert(rejected_df),
        )

    return feed.start(updates_df, "update", process_batch, output)

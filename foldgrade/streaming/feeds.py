"""Streaming Parquet file sources and shared helpers for starting streaming queries.

Inputs can arrive weeks late and no row may be dropped, so no job uses a watermark. Instead, each keeps a
small amount of state per key and writes idempotently, so micro-batches can be replayed safely.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldgrade.schemas import SCHEMAS
from foldgrade.session import use_small_batches
from foldgrade.sources.inputs import table_path
from foldgrade.sources.tables import KeyedTable


@dataclass(frozen=True)
class Feed:
    """A streaming source over a directory of Parquet tables that receive new files.

    Without a trigger ``interval`` such as ``"5 minutes"``, a query processes the available data and stops.
    ``max_files`` limits the files per micro-batch, not the total.
    """

    spark: SparkSession
    data_dir: str
    interval: str | None = None
    max_files: int = 10_000

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame, using its declared schema."""
        use_small_batches(self.spark)
        location = table_path(self.data_dir, table_name)
        # Use a glob so the path matches whether the table is a directory or a single file.
        glob_pattern = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location[:-1]) + f"[{location[-1]}]"
        )
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        return reader.options(
            maxFilesPerTrigger=self.max_files, maxFileAge="36500d"
        ).parquet(glob_pattern)

    def writer(self, df: DataFrame, output: str) -> DataStreamWriter:
        """Return a stream writer that checkpoints its progress and state to ``output/_checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{output}/_checkpoint"
        ).trigger(**trigger)

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame], object],
        output: str,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``process_batch`` must fully consume each batch exactly once."""
        writer = self.writer(df, output).outputMode(output_mode)
        return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of files rejected by a streaming job, with their ``path`` and ``reject_reason``."""
    return KeyedTable(spark, f"{output}/quarantine", ["path"])

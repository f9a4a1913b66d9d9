"""Spark session setup, the shared working directory, and helpers for running actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldgrade.functions.arrow import arrow_schema

T = TypeVar("T")

# A contact map can be several megabytes. Spark's default batch size of 4,096 rows would need
# gigabytes per task and can exceed the capacity of a column vector.
BATCH_SIZE_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DEFAULT_CONFIG = {
    **BATCH_SIZE_CONFIG,
    # Maps and coordinates compress well but are expensive to process, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let a task write valid and quarantined rows concurrently, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# These can't be changed after the session has started.
_STARTUP_CONFIG = {
    "spark.app.name": "foldgrade",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``config``, applying :data:`DEFAULT_CONFIG` to any unset keys."""
    spark = SparkSession.builder.config(
        map={**_STARTUP_CONFIG, **(config or {})}
    ).getOrCreate()
    _set_config_defaults(spark, DEFAULT_CONFIG)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Apply :data:`BATCH_SIZE_CONFIG` to an externally created session, without overriding existing values."""
    _set_config_defaults(spark, BATCH_SIZE_CONFIG)


def _set_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="foldgrade-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_sum(df: DataFrame, value_expr: str = "1") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also sum the SQL expression ``value_expr`` in the same pass."""
    observation = Observation()
    df = materialize(df.observe(observation, F.expr(f"sum({value_expr}) AS total")))
    return df, observation.get["total"] or 0


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table. Use this for wide rows and iterative state.

    Parquet supports column pruning and gives Spark accurate size statistics. A checkpoint inherits a
    size estimate that every join multiplies, so long loops eventually stall on huge estimates.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], T]
) -> Iterator[Callable[[], T]]:
    """Run a Spark action in a background thread and yield a function that waits for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action)).result


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result.

    Any objects captured by ``factory`` must be bounded in size.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows, such as model coefficients."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))

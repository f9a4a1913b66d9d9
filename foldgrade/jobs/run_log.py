"""Run log of the external extractor, and the resumable jobs that append to it.

An extraction may take days, so keys are processed in batches (*waves*), each committed to the log. A job owns
all runs from its first run id onwards. That id is persisted before any program starts, and the job stays marked
as open until it completes, so a restart can derive the remaining work from the log wherever it was interrupted.
Runs that finished in the uncommitted batch are recovered from the job's :class:`RunJournal` instead of rerun.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators.extractor import (
    TIMEOUT_SECONDS,
    prepare_program_inputs,
    run_programs,
)
from foldgrade.schemas import SCHEMAS
from foldgrade.session import materialize_and_sum, new_folder, create_small_df
from foldgrade.sources import storage
from foldgrade.sources.files import FileStore
from foldgrade.sources.journal import RunJournal
from foldgrade.sources.tables import Table
from foldgrade.sources.versions import get_current_version, new_version

log = logging.getLogger(__name__)

KEYS_PER_CORE = 200


def log_progress(finished: int, planned: int) -> None:
    """Log how many of the planned batches have been committed."""
    log.info("%d of %d waves are logged", finished, planned)


@dataclass(frozen=True)
class Waves:
    """Batching settings. ``keys`` is the approximate number of keys per commit; see :meth:`count` for the default.

    A batch's runs become visible to readers once it commits. Each batch waits for its slowest task, so larger
    batches improve cluster utilization. ``on_commit`` is called with the committed and planned batch counts.
    """

    keys: int | None = None
    on_commit: Callable[[int, int], None] = log_progress

    def count(self, n_keys: int, n_cores: int) -> int:
        """Return the number of batches for ``n_keys`` keys.

        By default, a job with n batches runs n times :data:`KEYS_PER_CORE` keys per core in each. A commit idles
        the cluster and records all earlier batches, so a fixed batch size would take quadratic time.
        """
        if self.keys:
            return -(-n_keys // self.keys)
        return math.ceil(math.sqrt(n_keys / (KEYS_PER_CORE * n_cores)))


@dataclass(frozen=True)
class ExtractionContext:
    """State of a running extraction job: its log table, first run id, command and run journal."""

    table: Table
    first_id: int
    command: Sequence[str]
    journal: RunJournal

    def all_runs(self) -> DataFrame:
        """Read the current snapshot of the whole run log."""
        return self.table.read()

    def own_runs(self) -> DataFrame:
        """Return the runs logged by this job, including those from before a restart."""
        return self.all_runs().filter(F.col("run_id") >= self.first_id)

    def run(
        self,
        keys: DataFrame,
        structure_files: Callable[[DataFrame], DataFrame] | None,
        time_limit: float = TIMEOUT_SECONDS,
        waves: Waves = Waves(),
    ) -> None:
        """Log one run, successful or not, for each of the distinct ``keys`` this job has not logged yet.

        ``structure_files`` returns the files for a DataFrame of keys, or is ``None`` if the program fetches its
        own. The files are read once and staged in the shared directory, one file per batch and task.
        """
        spark = self.table.spark
        pending_keys, n_pending = materialize_and_sum(
            keys.join(self.own_runs(), "object_key", "anti")
        )
        if not n_pending:
            return
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = waves.count(n_pending, n_cores)
        inputs = prepare_program_inputs(
            pending_keys,
            structure_files and structure_files(pending_keys),
            n_waves * n_cores,
        )
        staging_dir = new_folder(spark, "waves")
        # The inputs are partitioned by the same hash, so each partition belongs to exactly one batch.
        batched_inputs = inputs.selectExpr(
            "*", f"pmod(hash(object_key), {n_waves:d}) AS wave"
        )
        batched_inputs.write.partitionBy("wave").parquet(staging_dir)
        wave_dirs = storage.subfolders(spark, staging_dir, "wave=*")
        next_id = _next_run_id(self.table)
        for wave_number, wave_dir in enumerate(wave_dirs, 1):
            wave = spark.read.schema(inputs.schema).parquet(f"{staging_dir}/{wave_dir}")
            next_id = self._commit(wave, next_id, time_limit)
            waves.on_commit(wave_number, len(wave_dirs))

    def _commit(self, wave: DataFrame, start: int, time_limit: float) -> int:
        """Run one batch, commit it with nearly contiguous ids from ``start``, and return the next free id."""
        n_partitions = wave.rdd.getNumPartitions()
        observation = Observation()
        row_in_partition = F.monotonically_increasing_id() % (1 << 33)
        run_id = (
            start + row_in_partition * n_partitions + F.spark_partition_id()
        ).alias("run_id")
        runs = run_programs(wave, self.command, time_limit, self.journal)
        runs = runs.select(run_id, "object_key", "stdout", "exit_code", "finished_at")
        self.table.replace_part(
            f"from-{start}", runs.observe(observation, F.max("run_id").alias("last"))
        )
        return observation.get["last"] + 1


@contextmanager
def extraction(
    spark: SparkSession,
    location: str,
    purpose: str,
    command: Sequence[str],
    earlier_runs: Callable[[], DataFrame] | None = None,
) -> Iterator[ExtractionContext]:
    """Open a job on the run log at ``location``, and mark it complete if the block exits without raising.

    If the log's last job is incomplete and had the same ``purpose`` and ``command``, that job is
    resumed. A new log is seeded with ``earlier_runs`` if given, and otherwise starts empty.
    """
    table = Table(spark, location)
    jobs_path = f"{location.rstrip('/')}/jobs"
    if not table.exists():
        initial_runs = (
            earlier_runs()
            if earlier_runs
            else create_small_df(spark, [], SCHEMAS["extractor_runs"])
        )
        table.replace_part("earlier", initial_runs)
    fingerprint = hashlib.sha256(json.dumps([purpose, *command]).encode()).hexdigest()
    job_version = get_current_version(spark, jobs_path)
    new_journal_dir = new_folder(spark, "journal")
    if job_version and job_version.record.get("open") == fingerprint:
        log.info("taking up the stopped extraction in %s", location)
    else:
        with new_version(spark, jobs_path) as job_version:
            job_version.record.update(
                open=fingerprint, first_id=_next_run_id(table), journal=new_journal_dir
            )
    journal = RunJournal(
        FileStore.at(spark, job_version.record.get("journal", new_journal_dir))
    )
    yield ExtractionContext(table, job_version.record["first_id"], command, journal)
    with new_version(spark, jobs_path) as completed_version:
        completed_version.record.update(open=None)


def _next_run_id(table: Table) -> int:
    return table.read().selectExpr("coalesce(max(run_id), 0) + 1").first()[0]

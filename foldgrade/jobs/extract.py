"""Structure file jobs: load atoms, run the external extractor and track its backlog."""

from __future__ import annotations

import inspect
import shutil
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade import quick_extractor, sample_extractor
from foldgrade.jobs.run_log import Waves, extraction
from foldgrade.operators import atoms, runs
from foldgrade.operators.candidates import with_extractor_output
from foldgrade.operators.extractor import TIMEOUT_SECONDS
from foldgrade.operators.manifests import get_distinct_keys
from foldgrade.session import materialize
from foldgrade.sources.inputs import LoadSources
from foldgrade.sources.tables import Table
from foldgrade.sources.versions import new_version, require_version


def load_atoms(spark: SparkSession, sources: LoadSources, output: str) -> DataFrame:
    """Write the atoms of all structure files in the manifests, and return the written atoms.

    Atoms go to the ``atoms`` partition of the table at ``output``. Malformed lines go to the
    ``quarantine`` partition, each with its file's key.
    """
    manifest_keys = get_distinct_keys(*sources.manifests(spark))
    files = sources.structures(spark, manifest_keys)
    table = Table(spark, output, part_by="IF(bad_line IS NULL, 'atoms', 'quarantine')")
    table.replace(atoms.build_atom_table(files))
    return table.read("atoms").drop("bad_line")


def sample_command(spark: SparkSession, key_only: bool = False) -> list[str]:
    """Build the command that runs :mod:`foldgrade.sample_extractor` with the executors' Python interpreter.

    With ``key_only`` it expects a store and a key, instead of a key and its file. If the executors have
    Perl, the command is wrapped in :mod:`foldgrade.quick_extractor`, a fast path with identical results.
    """
    command = [
        spark.sparkContext.pythonExec,
        "-I",
        "-S",
        "-B",
        "-c",
        inspect.getsource(sample_extractor),
    ]
    if (
        spark.range(0, 1, 1, 1)
        .select(F.udf(lambda _: shutil.which("perl"))("id"))
        .first()[0]
    ):
        command = ["perl", "-e", quick_extractor.PERL_SCRIPT, "--", *command, "--"]
    return [*command, "--store"] if key_only else command


def extract_maps(
    spark: SparkSession,
    sources: LoadSources,
    output: str,
    command: Sequence[str],
    time_limit: float = TIMEOUT_SECONDS,
    backlog: str | None = None,
    key_only: bool = False,
    waves: Waves = Waves(),
) -> DataFrame:
    """Run ``command`` on every well-formed key, or on the keys in ``backlog``, and log the runs.

    Runs are appended to the table at ``output`` in batches configured by ``waves``, with higher ids than all
    earlier runs. A load can use that table as its ``extractor_runs``. Rerunning an interrupted call processes
    only the keys that aren't logged yet. Returns this job's runs from the log. Set ``key_only`` for a program
    that fetches its own file: it receives only the key, and no structure files are read.
    """
    keys = (
        read_backlog(spark, backlog)
        if backlog
        else get_distinct_keys(*sources.manifests(spark))
    )
    with extraction(
        spark, output, f"keys of {backlog or 'the manifests'}", command
    ) as job:
        job.run(
            keys,
            None if key_only else partial(sources.structures, spark),
            time_limit,
            waves,
        )
    return job.own_runs()


def extract_missing(
    spark: SparkSession,
    sources: LoadSources,
    output: str,
    command: Sequence[str],
    time_limit: float = TIMEOUT_SECONDS,
    key_only: bool = False,
    waves: Waves = Waves(),
) -> DataFrame:
    """Backfill the manifest keys that have no valid run in the log at ``output``; see :func:`extract_maps`.

    A new log is seeded with the runs in ``sources``, if configured. Each key is attempted once per job, even
    across restarts; calling again after the job completes retries the failed keys. Returns every manifest key
    with its ``attempts``, its ``status`` (``kept``, ``extracted`` or ``failed``) and the ``map_sha256`` of its
    latest valid matrix.
    """
    manifest_keys = materialize(get_distinct_keys(*sources.manifests(spark)))
    read_earlier_runs = partial(sources.runs, spark) if sources.extractor_runs else None
    with extraction(
        spark, output, "keys without a map", command, read_earlier_runs
    ) as job:
        extracted_keys = (
            runs.validate_runs(job.all_runs())
            .filter("reject_reason IS NULL")
            .select("object_key")
        )
        missing_keys = manifest_keys.join(
            extracted_keys.distinct(), "object_key", "anti"
        )
        job.run(
            missing_keys,
            None if key_only else partial(sources.structures, spark),
            time_limit,
            waves,
        )
        return materialize(
            _build_run_outcomes(manifest_keys, job.all_runs(), job.first_id)
        )


def _build_run_outcomes(
    keys: DataFrame, logged_runs: DataFrame, first_new_id: int
) -> DataFrame:
    attempts = logged_runs.groupBy("object_key").agg(
        F.expr("count(DISTINCT run_id) AS attempts")
    )
    return runs.pack_output(
        with_extractor_output(keys.join(attempts, "object_key"), logged_runs)
    ).selectExpr(
        "object_key",
        "attempts",
        f"""CASE WHEN reject_reason IS NOT NULL THEN 'failed'
                 WHEN run_id < {first_new_id:d} THEN 'kept'
                 ELSE 'extracted' END AS status""",
        "sha2(contact_map, 256) AS map_sha256",
    )


def write_backlog(spark: SparkSession, sources: LoadSources, output: str) -> DataFrame:
    """Find the manifest keys without a valid run, and write them as a text manifest at ``output``."""
    manifest_keys = get_distinct_keys(*sources.manifests(spark))
    backlog = materialize(
        runs.backlog(manifest_keys, sources.runs(spark), sources.structures(spark))
    )
    with new_version(spark, output) as version:
        backlog.select("object_key").write.text(version.folder)
    return backlog


def read_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Read the keys most recently written by :func:`write_backlog`."""
    return spark.read.schema("object_key STRING").text(
        require_version(spark, location).folder, lineSep="\n"
    )

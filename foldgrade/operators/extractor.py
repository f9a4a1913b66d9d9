"""Run an external contact map extractor on the executors, once per structure."""

from __future__ import annotations

import os
import select
import signal
import subprocess
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from foldgrade.functions.arrow import apply_kernel
from foldgrade.sources.journal import RunJournal, RunResult

TIMEOUT_SECONDS = 300.0

# The exit code shells use for a program that could not be started.
NOT_STARTED_EXIT_CODE = 127


def run_extractor(
    keys: DataFrame,
    structure_files: DataFrame | None,
    command: Sequence[str],
    time_limit: float = TIMEOUT_SECONDS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``command`` for each of the distinct ``keys`` and capture its exit code and stdout.

    The program receives two extra arguments, the key and ``present`` or ``missing``, and the file on stdin.
    Filter ``structure_files`` to ``keys`` first, since the files are shuffled. If it is None, the program
    receives only the key. The program inherits the executor's environment and runs without a shell. A crash
    is reported as a negative signal number and a timeout as a null exit code; neither affects other rows.
    A task retry reruns its programs, so they must have no side effects.
    """
    num_partitions = num_partitions or int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return run_programs(
        prepare_program_inputs(keys, structure_files, num_partitions),
        command,
        time_limit,
    )


def prepare_program_inputs(
    keys: DataFrame, structure_files: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Build the input row for each program run of :func:`run_extractor`, hash-partitioned by key."""
    # Repartition explicitly: Spark sizes partitions by bytes, ignoring the cost of spawning a process per row.
    inputs = keys.select("object_key").repartition(num_partitions, "object_key")
    if structure_files is None:
        return inputs
    files = structure_files.selectExpr(
        "object_key", "binary(body) AS body", "'present' AS presence"
    )
    inputs = inputs.join(
        files.repartition(num_partitions, "object_key").hint("merge"),
        "object_key",
        "left",
    )
    return inputs.fillna({"presence": "missing"})


def run_programs(
    inputs: DataFrame,
    command: Sequence[str],
    time_limit: float,
    journal: RunJournal | None = None,
) -> DataFrame:
    """Run ``command`` on each row from :func:`prepare_program_inputs`, without repartitioning.

    With a ``journal``, a key whose program has finished is never rerun, even if its task is retried.
    """
    command = list(command)

    def kernel(key: str, body: bytes | None = None, *presence: str) -> tuple:
        def run() -> RunResult:
            return RunResult(
                *_run([*command, key, *presence], body or b"", time_limit),
                datetime.now(UTC),
            )

        return key, *(journal.once(key, run) if journal else run())

    output_schema = (
        "object_key STRING, exit_code INT, stdout STRING, finished_at TIMESTAMP"
    )
    return apply_kernel(inputs, kernel, inputs.columns, output_schema)


class _TimedProcess(subprocess.Popen):
    """A ``Popen`` that detects process exit immediately, even when waiting with a timeout.

    ``Popen`` polls for exit, and its sleeps of a millisecond or more are significant overhead for a short run.
    This class falls back to that polling on systems without Linux's pidfd support.
    """

    def wait(self, timeout: float | None = None) -> int:
        if timeout is not None and self.poll() is None and hasattr(os, "pidfd_open"):
            with suppress(OSError), open(
                os.pidfd_open(self.pid), "rb", buffering=0
            ) as pidfd:
                poller = select.poll()
                poller.register(pidfd, select.POLLIN)
                timeout = None if poller.poll(max(timeout, 0) * 1000) else 0
        return super().wait(timeout)


def _run(args: list[str], stdin: bytes, time_limit: float) -> tuple[int | None, str]:
    try:
        process = _TimedProcess(
            args, stdin=subprocess.PIPE, stdout=subprocess.PIPE, start_new_session=True
        )
    except (OSError, ValueError):
        return NOT_STARTED_EXIT_CODE, ""
    with process:
        try:
            stdout, exit_code = (
                process.communicate(stdin, time_limit)[0],
                process.returncode,
            )
        except subprocess.TimeoutExpired as exc:
            stdout, exit_code = exc.stdout or b"", None
            with suppress(ProcessLookupError):
                os.killpg(process.pid, signal.SIGKILL)
    return exit_code, stdout.decode(errors="replace")

"""A journal that persists each external program run as soon as it finishes, before any table is committed.

Spark keeps a task's output only if both the task and the entire write succeed. A run can take minutes, so its
result is also saved to its own small file, where a retried task or restarted job can look it up by key.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from foldgrade.sources.files import FileStore


class RunResult(NamedTuple):
    """The result of a program run. ``exit_code`` is ``None`` on timeout."""

    exit_code: int | None
    stdout: str
    finished_at: datetime


@dataclass(frozen=True)
class RunJournal:
    """The run results of one job, stored in a directory shared by all executors. It is never listed."""

    folder: FileStore

    def once(self, key: str, run: Callable[[], RunResult]) -> RunResult:
        """Return the cached result for ``key``, or call ``run`` and persist its result before returning it."""
        if cached := self.find(key):
            return cached
        result = run()
        entry = json.dumps(
            [result.exit_code, result.stdout, result.finished_at.isoformat()]
        )
        self.folder.write(_entry_path(key), zlib.compress(entry.encode(), 1))
        return result

    def find(self, key: str) -> RunResult | None:
        """Return the result for ``key``, or ``None`` if its entry is missing or was corrupted by a node failure."""
        try:
            exit_code, stdout, finished_at = json.loads(
                zlib.decompress(self.folder.read(_entry_path(key)))
            )
        except (FileNotFoundError, zlib.error):
            return None
        return RunResult(exit_code, stdout, datetime.fromisoformat(finished_at))


def _entry_path(key: str) -> str:
    """Hash ``key`` to a valid path, sharding entries evenly over 4,096 directories even for a hot target."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    return f"{digest[:3]}/{digest[3:]}"

"""Atomic commits for versioned outputs.

Overwriting a directory in place corrupts the output if a job fails partway through. Instead, every
write goes to a new numbered directory and is committed by writing a metadata file,
``versions/NUMBER.json``, last. Version numbers are consecutive, so the latest is found without listing
any directory. Earlier versions are immutable. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from foldgrade.sources import storage

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS + "-*"

# Latest version seen for each output with multiple versions. Only a hint for where to start the search.
_latest_version_cache: dict[str, int] = {}


@dataclass
class Version:
    """One version of the output at ``root``, with its commit metadata in ``record``."""

    root: str
    name: str
    record: dict = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The directory that contains this version's files."""
        return f"{self.root}/{self.name}"

    @property
    def number(self) -> int:
        """The sequential version number, starting at 1."""
        return int(self.name[1 : 1 + _VERSION_DIGITS])


def list_version_names(spark: SparkSession, root: str) -> list[str]:
    """List an output's version directories, oldest first, including uncommitted ones."""
    return storage.subfolders(spark, root, _VERSION_GLOB)


def get_current_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    if not (number := _find_latest_version_number(spark, root)):
        return None
    return Version(
        root,
        **json.loads(storage.read_text(spark, _version_metadata_path(root, number))),
    )


def require_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = get_current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return version


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the next version to write, and commit it only if the block exits without an error."""
    number = _find_latest_version_number(spark, root) + 1
    with storage.draft_folder(spark, root, f"v{number:0{_VERSION_DIGITS}d}") as name:
        version = Version(root, name)
        yield version
    metadata_json = json.dumps({"name": name, "record": version.record})
    storage.create_text_file(spark, _version_metadata_path(root, number), metadata_json)


def _version_metadata_path(root: str, number: int) -> str:
    return f"{root}/versions/{number:0{_VERSION_DIGITS}d}.json"


def _find_latest_version_number(spark: SparkSession, root: str) -> int:
    """Find the latest committed version number by exponential search. Return 0 if there is none."""

    def is_committed(number: int) -> bool:
        return storage.exists(spark, _version_metadata_path(root, number))

    cached_number = _latest_version_cache.get(root)
    number, step = (
        cached_number if cached_number and is_committed(cached_number) else 0
    ), 1
    while is_committed(number + step):
        number, step = number + step, 2 * step
    while step := step // 2:
        if is_committed(number + step):
            number += step
    if number > 1:
        _latest_version_cache[root] = number
    return number

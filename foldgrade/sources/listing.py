"""Distributed file listing for directory trees.

Only names are listed, and they are streamed: task memory doesn't grow with directory size, and per-file
requests are left to the many tasks that fetch the files. On stores that can start a listing at any key,
large directories are split into key ranges that are listed in parallel.

A tree may have an *index*, a table of its file names at ``FOLDER.index`` with each directory's
modification time (``stamp``). Readers compare modification times and re-list the changed directories, so
an index saves work but never hides a file. Object stores have no directory modification times, and are
always listed in full.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from itertools import islice, pairwise
from typing import Any, NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.functions.arrow import apply_kernel, arrow_schema
from foldgrade.functions.text import literal
from foldgrade.operators.common import union_all_by_name
from foldgrade.operators.keys import broadcast_if_small, checkpoint_with_size
from foldgrade.session import materialize, materialize_and_sum, create_small_df
from foldgrade.sources import storage
from foldgrade.sources.files import STAGING_DIR, FileStore, repartition_requests
from foldgrade.sources.tables import Table
from foldgrade.sources.versions import new_version

# On stores with range listing, a task splits off the rest of a directory after this many names.
NAMES_PER_RANGE = 50_000

_NAMES_PER_BATCH = 10_000
_CUTS_PER_CHARACTER = 9
_FIRST_SURROGATE = 0xD800

# Timestamp resolution in nanoseconds: changes within one tick may leave a directory's mtime unchanged.
_SECOND = 1_000_000_000
_FINE_TICK = _SECOND // 50
_COARSE_TICK = 2 * _SECOND

_ENTRY = "folder STRING, name STRING, stamp BIGINT, after STRING, upto STRING"
_IS_OPEN = "after IS NOT NULL"


class ListingEntry(NamedTuple):
    """A file (``name``), a listed directory's mtime (``stamp``), or a pending key range to list.

    ``folder`` is relative to the root, and ends in a slash unless it is the root itself.
    """

    folder: str
    name: str | None = None
    stamp: int | None = None
    after: str | None = None
    upto: str | None = None


@dataclass
class FileSystemLister:
    """Lister for any PyArrow file system. Loads each directory's full listing into memory."""

    top: FileStore
    has_ranges = False

    def names(self, folder: str, after: str) -> Iterator[str]:
        """Return the names in ``folder`` (none if it is missing). Subdirectory names end in a slash."""
        filesystem, base_path = self.top.connection
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        )
        return (entry.base_name + "/" * (not entry.is_file) for entry in file_infos)

    def stamp(self, folder: str) -> int | None:
        """Return the mtime of ``folder`` in nanoseconds: 0 if unknown, ``None`` if it is missing."""
        filesystem, base_path = self.top.connection
        file_info = filesystem.get_file_info(f"{base_path}/{folder}")
        return (
            file_info.mtime_ns or 0 if file_info.type == fs.FileType.Directory else None
        )

    def settled_stamp(self, folder: str) -> int | None:
        """Return :meth:`stamp` after waiting for its clock tick to end, so any later change is detectable."""
        if mtime := self.stamp(folder):
            resolution = _FINE_TICK if mtime % _SECOND else _COARSE_TICK
            time.sleep(
                min(max(mtime + resolution - time.time_ns(), 0), resolution) / _SECOND
            )
        return mtime

    def walk(
        self, start: ListingEntry, recursive: bool, stamped: bool
    ) -> Iterator[ListingEntry]:
        """List a pending range, optionally recursively. Anything left unlisted is yielded as pending ranges."""
        folder, first_name = start.folder, None
        if not start.after:
            yield ListingEntry(
                folder, stamp=self.settled_stamp(folder) if stamped else None
            )
        for count, name in enumerate(self.names(folder, start.after), 1):
            if start.upto is not None and name > start.upto:
                return
            if not name.endswith("/"):
                yield ListingEntry(folder, name)
            elif folder + name != f"{STAGING_DIR}/":
                subfolder = ListingEntry(folder + name, after="")
                yield from (
                    self.walk(subfolder, recursive, stamped)
                    if recursive
                    else [subfolder]
                )
            first_name = first_name or name
            if self.has_ranges and count == NAMES_PER_RANGE:
                yield from (
                    ListingEntry(folder, after=lo, upto=hi)
                    for lo, hi in _split_key_range(first_name, name, start.upto)
                )
                return


class DiskLister(FileSystemLister):
    """Streaming lister for local or mounted file systems."""

    def names(self, folder: str, after: str) -> Iterator[str]:
        try:
            dir_entries = os.scandir(f"{self.top.connection[1]}/{folder}")
        except (FileNotFoundError, NotADirectoryError):
            return
        with dir_entries:
            yield from (entry.name + "/" * entry.is_dir() for entry in dir_entries)


@dataclass
class S3Lister(FileSystemLister):
    """Paginated S3 lister that lists in key order from any start key. ``connect`` returns a boto3 client."""

    connect: Callable[[], Any]
    has_ranges = True

    @cached_property
    def _pages(self) -> Any:
        return self.connect().get_paginator("list_objects_v2")

    def names(self, folder: str, after: str) -> Iterator[str]:
        parsed_uri = urlparse(self.top.uri)
        prefix = f"{unquote(parsed_uri.path).rstrip('/')}/{folder}".removeprefix("/")
        request = {
            "Bucket": parsed_uri.netloc,
            "Prefix": prefix,
            "Delimiter": "/",
            "StartAfter": prefix + after,
        }
        for page in self._pages.paginate(**request):
            keys = [file["Key"] for file in page.get("Contents", [])]
            keys += [
                subfolder["Prefix"] for subfolder in page.get("CommonPrefixes", [])
            ]
            yield from (
                key.removeprefix(prefix) for key in sorted(keys) if key > prefix + after
            )


def lister_for(spark: SparkSession, root: str) -> FileSystemLister:
    """Return the most efficient lister for the directory ``root``, which must exist."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    store = FileStore.at(spark, root)
    if store.uri.startswith("s3") and find_spec("boto3"):
        return S3Lister(store, lambda: import_module("boto3").client("s3"))
    return (
        DiskLister(store) if store.uri.startswith("file:") else FileSystemLister(store)
    )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",), fan_out: int = 0
) -> DataFrame:
    """Return the ``path``, relative to ``root``, of every file currently under ``folders``.

    The first ``fan_out`` levels are listed one level at a time to spread the rest across many tasks.
    Directories that haven't changed since they were indexed are read from the index instead.
    """
    entries_df = _get_current_entries(spark, root, folders, fan_out, stamped=False)
    return entries_df.filter("name IS NOT NULL").selectExpr(
        "concat(folder, name) AS path"
    )


def update_index(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",), fan_out: int = 2
) -> None:
    """Overwrite the index of ``root`` with the current contents of ``folders``. No-op on object stores."""
    if not FileStore.at(spark, root).is_object_store:
        entries_df = _get_current_entries(spark, root, folders, fan_out, stamped=True)
        existing_df = entries_df.filter("name IS NOT NULL OR stamp IS NOT NULL").select(
            "folder", "name", "stamp"
        )
        _get_index_table(spark, root, stamped=True).replace(existing_df)


def read_folder_metadata(spark: SparkSession, root: str) -> dict:
    """Return the metadata stored with the index of ``root``."""
    return _get_index_table(spark, root).record()


def update_folder_metadata(spark: SparkSession, root: str, notes: dict) -> None:
    """Merge ``notes`` into the metadata of ``root``. They are preserved across index updates."""
    with new_version(spark, _get_index_table(spark, root).path) as version:
        version.record.update(read_folder_metadata(spark, root) | notes)


def _get_index_table(spark: SparkSession, root: str, **notes) -> Table:
    return Table(spark, f"{root.rstrip('/')}.index", **notes)


def _get_current_entries(
    spark: SparkSession, root: str, folders: Sequence[str], fan_out: int, stamped: bool
) -> DataFrame:
    lister = lister_for(spark, root)
    prefixes = [folder and f"{folder}/" for folder in folders]
    requested_df = create_small_df(
        spark, [ListingEntry(prefix, after="") for prefix in prefixes], _ENTRY
    )
    if not read_folder_metadata(spark, root).get("stamped"):
        return _list_recursively(requested_df, lister, fan_out, stamped)
    prefix_filter = (
        " OR ".join(f"startswith(folder, {literal(prefix)})" for prefix in prefixes)
        or "false"
    )
    indexed_df = _get_index_table(spark, root).read().filter(prefix_filter)
    known_folders_df = union_all_by_name(
        indexed_df.filter("name IS NULL"), requested_df
    ).select("folder", "stamp")
    changed_df, changed_count = materialize_and_sum(
        _find_changed_folders(known_folders_df, lister)
    )
    if not changed_count:
        return indexed_df
    children_df = materialize(_open(changed_df, lister, False, stamped))
    new_folders_df = children_df.filter(_IS_OPEN).join(
        known_folders_df.select("folder"), "folder", "anti"
    )
    descendants_df = _list_recursively(
        repartition_requests(new_folders_df), lister, max(fan_out - 1, 0), stamped
    )
    refreshed_df = union_all_by_name(
        children_df.filter(f"NOT {_IS_OPEN}"), materialize(descendants_df)
    )
    stale_folders_df = broadcast_if_small(
        *checkpoint_with_size(refreshed_df.filter("name IS NULL").select("folder"))
    )
    return union_all_by_name(
        indexed_df.join(stale_folders_df, "folder", "anti"), refreshed_df
    )


def _find_changed_folders(
    known_folders_df: DataFrame, lister: FileSystemLister
) -> DataFrame:
    """Return a pending range for each directory that was created, deleted or modified, or has no known mtime."""
    mtimes_df = (
        known_folders_df.groupBy("folder")
        .agg(F.max("stamp").alias("stamp"))
        .selectExpr("*", "folder AS place")
    )
    comparison_df = apply_kernel(
        repartition_requests(mtimes_df),
        lambda folder: (lister.stamp(folder),),
        ["place"],
        "now BIGINT",
    )
    return comparison_df.filter("NOT stamp <=> now OR now = 0").selectExpr(
        "folder", "'' AS after"
    )


def _list_recursively(
    ranges_df: DataFrame, lister: FileSystemLister, fan_out: int, stamped: bool
) -> DataFrame:
    """List all entries in the pending ranges and their subdirectories."""
    for _ in range(fan_out):
        ranges_df = repartition_requests(_open(ranges_df, lister, False, stamped))
    entries_df = _open(ranges_df, lister, True, stamped)
    completed_dfs = []
    while lister.has_ranges:
        entries_df, pending_count = materialize_and_sum(entries_df, f"int({_IS_OPEN})")
        if not pending_count:
            break
        completed_dfs.append(entries_df.filter(f"NOT {_IS_OPEN}"))
        entries_df = _open(
            repartition_requests(entries_df.filter(_IS_OPEN)), lister, True, stamped
        )
    return union_all_by_name(*completed_dfs, entries_df)


def _open(
    entries_df: DataFrame, lister: FileSystemLister, recursive: bool, stamped: bool
) -> DataFrame:
    """Expand each pending range with :meth:`FileSystemLister.walk`, passing other entries through."""
    schema = arrow_schema(_ENTRY)

    def expand_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_entries = (
            ListingEntry(**row) for batch in batches for row in batch.to_pylist()
        )
        listings = (
            [entry] if entry.after is None else lister.walk(entry, recursive, stamped)
            for entry in input_entries
        )
        output_entries = (entry for listing in listings for entry in listing)
        while rows := list(islice(output_entries, _NAMES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return entries_df.mapInArrow(expand_ranges, _ENTRY)


def _split_key_range(
    first: str, last: str, upto: str | None
) -> Iterator[tuple[str, str | None]]:
    """Split the key range ``(last, upto]`` into subranges without listing its keys.

    Keys such as IDs tend to be sequential. Split points increment each character of ``last``, up to the
    first that differs from ``first``, so the nearest subranges are about as large as the range between
    those two keys.
    """
    split_points = {
        last[:position] + chr(code_point)
        for position, char in enumerate(
            last[: len(os.path.commonprefix([first, last])) + 1]
        )
        for code_point in range(
            ord(char) + 1, min(ord(char) + 1 + _CUTS_PER_CHARACTER, _FIRST_SURROGATE)
        )
    }
    return pairwise(
        [
            last,
            *sorted(point for point in split_points if upto is None or point < upto),
            upto,
        ]
    )

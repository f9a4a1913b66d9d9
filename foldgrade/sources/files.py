"""Read and write individual files on the executors. See :mod:`foldgrade.sources.listing` for file discovery.

Spark's built-in file sources hold the entire listing on the driver, and skip empty files and names
that start with a dot or an underscore. Loads must account for those files, and exports need control
over their output file names.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import groupby
from urllib.parse import unquote_to_bytes, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.arrow import apply_kernel
from foldgrade.functions.text import literal
from foldgrade.session import materialize_and_sum
from foldgrade.sources import storage

# Files are staged here and then moved into place, unless the store's uploads are atomic.
STAGING_DIR = "_unfinished"

# These stores have atomic uploads and limit only the total key length.
_OBJECT_STORE_SCHEMES = ("s3:", "s3a:", "s3n:", "gs:")
_MAX_KEY_BYTES = 1_024

# Other file systems limit the length of each path component.
_MAX_FILENAME_BYTES = 255

FILES_PER_TASK = 2_000
MAX_CONCURRENT_REQUESTS = 16
LINE_BYTES_PER_TASK = 8 << 20


class FileStore:
    """A directory whose files are read and written directly by tasks. Each task connects once."""

    def __init__(self, uri: str):
        self.uri = uri
        self.is_object_store = uri.startswith(_OBJECT_STORE_SCHEMES)
        self._made = set()

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> FileStore:
        """Create a store for ``location``, resolved the same way Spark resolves paths."""
        return cls(storage.uri(spark, location))

    @cached_property
    def connection(self) -> tuple[fs.FileSystem, str]:
        """The file system and the store's base path within it."""
        filesystem, base_path = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", self.uri)
        )
        return filesystem, base_path.rstrip("/")

    def can_hold(self, path_expr: str) -> str:
        """Build a SQL predicate that checks a path stays under this directory and within its length limits."""
        is_object_store = self.is_object_store
        segment = rf"(?!\.\.?(?:/|\z))[^/\x00]{{1,{_MAX_KEY_BYTES if is_object_store else _MAX_FILENAME_BYTES}}}"
        predicate = rf"decode(binary({path_expr}), 'ISO-8859-1') RLIKE r'\A{segment}(?:/{segment})*+\z'"
        max_path_bytes = _MAX_KEY_BYTES - len(unquote_to_bytes(urlparse(self.uri).path))
        return (
            f"{predicate} AND octet_length({path_expr}) <= {max_path_bytes}"
            if is_object_store
            else predicate
        )

    def overlapped(self, func: Callable, items: Iterable) -> Iterator:
        """Yield ``func(item)`` for each item, in order. Calls run concurrently on object stores."""
        if not self.is_object_store:
            yield from map(func, items)
            return
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            pending = deque()
            for item in items:
                pending.append(pool.submit(func, item))
                if len(pending) == MAX_CONCURRENT_REQUESTS:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, base_path = self.connection
        return filesystem.open_input_file(f"{base_path}/{path}")

    def read(self, path: str) -> bytes:
        """Read the entire contents of a file."""
        with self.open(path) as file:
            return file.read()

    def modified_micros(self, path: str) -> int:
        """Return a file's modification time in microseconds since the Unix epoch."""
        filesystem, base_path = self.connection
        return filesystem.get_file_info(f"{base_path}/{path}").mtime_ns // 1000

    def write(self, path: str, content: bytes) -> None:
        """Write ``content`` to a file atomically; see :meth:`create`."""
        with self.create(path) as file:
            file.write(content)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write, overwriting any existing file at ``path``."""
        filesystem, base_path = self.connection
        target_path = write_path = f"{base_path}/{path}"
        if not self.is_object_store:
            write_path = f"{base_path}/{STAGING_DIR}/{uuid.uuid4().hex}"
            for parent in {
                posixpath.dirname(write_path),
                posixpath.dirname(target_path),
            } - self._made:
                filesystem.create_dir(parent)
                self._made.add(parent)
        with filesystem.open_output_stream(write_path, None) as file:
            yield file
        if write_path != target_path:
            filesystem.move(write_path, target_path)


def fetch_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` and ``modified_at`` columns for the file at each row's ``path`` under ``root``."""
    store = FileStore.at(paths_df.sparkSession, root)

    def fetch_file(path: str) -> tuple:
        return store.read(path), store.modified_micros(path)

    requests_df = _partition_paths(paths_df).selectExpr("*", "path AS wanted")
    output_schema = "content BINARY, modified_at TIMESTAMP"
    return apply_kernel(
        requests_df,
        tuple,
        ["wanted"],
        output_schema,
        prepare=partial(store.overlapped, fetch_file),
    )


def add_file_references(paths_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column of file references for a kernel to load with :func:`resolve_contents`.

    The bytes go directly to the Python worker that needs them, so each task starts only one worker.
    """
    root_literal = literal(FileStore.at(paths_df.sparkSession, root).uri)
    return _partition_paths(paths_df).selectExpr(
        "*", f"struct({root_literal} AS folder, path) AS content"
    )


def resolve_contents(contents: Iterable[bytes | dict | None]) -> Iterator[bytes | None]:
    """Yield the bytes of each ``content``, whether inline or a reference from :func:`add_file_references`."""
    stores = {}
    for uri, group in groupby(
        contents, lambda content: isinstance(content, dict) and content["folder"]
    ):
        if uri:
            store = stores.setdefault(uri, FileStore(uri))
            yield from store.overlapped(
                store.read, (content["path"] for content in group)
            )
        else:
            yield from group


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a UTF-8 file of any name into a ``line`` column. Each task reads the lines starting in its split."""
    parent, _, filename = location.rpartition("/")
    store = FileStore.at(spark, parent or ".")
    size = storage.size_in_bytes(spark, location)

    def read_split(start: int) -> tuple:
        with io.BufferedReader(store.open(filename), 1 << 20) as file:
            file.seek(max(start - 1, 0))
            if start:
                file.readline()
            elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            lines, offset = [], file.tell()
            while offset < start + LINE_BYTES_PER_TASK and (line := file.readline()):
                lines.append(line.removesuffix(b"\n").decode(errors="replace"))
                offset += len(line)
        return (lines,)

    offsets_df = _drop_size_estimate(
        spark.range(0, size, LINE_BYTES_PER_TASK, size // LINE_BYTES_PER_TASK + 1)
    )
    return apply_kernel(
        offsets_df, read_split, ["id"], "lines ARRAY<STRING>"
    ).selectExpr("explode(lines) AS line")


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``root``, overwriting existing files.

    Each file is written atomically, so task retries and reruns are idempotent.
    """
    store = FileStore.at(files_df.sparkSession, root)
    storage.create_folder(files_df.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                store.write(path, content or b"")
            yield batch.select(["path"])

    error_expr = "raise_error(concat('not a usable file name: ', path))"
    validated_df = files_df.selectExpr(
        f"IF({store.can_hold('path')}, path, {error_expr}) AS path", "content"
    )
    validated_df.mapInArrow(write_batches, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def repartition_requests(requests_df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition rows that each trigger a storage request. They are so small that Spark would use one task."""
    parallelism = requests_df.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(
        max(min_partitions, parallelism), *requests_df.columns
    )


def _partition_paths(paths_df: DataFrame) -> DataFrame:
    """Checkpoint, count and repartition the paths to at most about :data:`FILES_PER_TASK` files per task."""
    paths_df, count = materialize_and_sum(paths_df)
    return repartition_requests(
        _drop_size_estimate(paths_df), count // FILES_PER_TASK + 1
    )


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the plan's size estimate. A small one would carry over to the file contents and trigger a broadcast."""
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))

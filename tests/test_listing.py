"""Tests for file listing and listing indexes. All directories are synthetic and the S3 bucket is stubbed."""

import os
import shutil
import tracemalloc
from collections import Counter
from operator import length_hint
from threading import Barrier
from types import SimpleNamespace

import pytest

from foldgrade.sources import listing
from foldgrade.sources.files import MAX_CONCURRENT_REQUESTS, FileStore, fetch_files
from foldgrade.sources.listing import (
    S3Lister,
    DiskLister,
    ListingEntry,
    FileSystemLister,
    list_files,
    update_index,
)
from tests.support import assert_rows_equal, at, capture_physical_plans

FILE_PATHS = ["top", "a/1", "a/2", "a/deep/er/3", "b/ü %20+", "c/_4", "c/.5"]


def write(root, *paths: str) -> None:
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)


def list_files_on_disk(root, subdir: str = "") -> list[tuple]:
    return [
        (str(path.relative_to(root)),)
        for path in (root / subdir).rglob("*")
        if path.is_file()
    ]


@pytest.fixture
def root(spark, tmp_path):
    write(tmp_path / "files", *FILE_PATHS)
    update_index(spark, f"{tmp_path}/files")
    return tmp_path / "files"


def bucket(keys: list[str], page_size: int = 7) -> S3Lister:
    """Create an ``S3Lister`` backed by a stub S3 client that serves ``keys``."""

    def paginate(Bucket: str, Prefix: str, Delimiter: str, StartAfter: str):
        suffixes = [
            key.removeprefix(Prefix)
            for key in keys
            if key.startswith(Prefix) and key > StartAfter
        ]
        matches = sorted(
            {Prefix + "".join(suffix.partition(Delimiter)[:2]) for suffix in suffixes}
        )
        for page in (
            matches[start : start + page_size]
            for start in range(0, len(matches), page_size)
        ):
            yield {
                "Contents": [{"Key": key} for key in page if not key.endswith("/")],
                "CommonPrefixes": [
                    {"Prefix": key} for key in page if key.endswith("/")
                ],
            }

    client = SimpleNamespace(get_paginator=lambda _: SimpleNamespace(paginate=paginate))
    return S3Lister(FileStore("s3a://bucket/my%20files"), lambda: client)


def test_unchanged_directories_are_served_from_index(spark, root, monkeypatch):
    monkeypatch.delattr(listing, "_open")
    assert_rows_equal(list_files(spark, str(root)), list_files_on_disk(root))
    assert_rows_equal(
        list_files(spark, str(root), ["a"]), list_files_on_disk(root, "a")
    )


def test_listing_detects_changes_when_index_is_stale(spark, root):
    write(root, "a/added", "a/deep/new/folder/6", "d/7")
    (root / "c/_4").unlink()
    shutil.rmtree(root / "b")
    write(root, "b")
    assert_rows_equal(list_files(spark, str(root), fan_out=2), list_files_on_disk(root))
    assert_rows_equal(list_files(spark, str(root), ["d", "absent"]), [("d/7",)])
    update_index(spark, str(root))
    assert (
        len(
            capture_physical_plans(
                spark,
                lambda: assert_rows_equal(
                    list_files(spark, str(root)), list_files_on_disk(root)
                ),
            )
        )
        == 2
    )


def test_overwritten_file_returns_new_content_and_mtime(spark, root):
    (root / "a/1").write_text("newer")
    os.utime(root / "a/1", (at(5).timestamp(),) * 2)
    fetched_df = fetch_files(
        list_files(spark, str(root)).filter("path = 'a/1'"), str(root)
    )
    assert_rows_equal(fetched_df, [("a/1", b"newer", at(5).replace(tzinfo=None))])


def test_partial_index_supports_full_listing(spark, root):
    update_index(spark, str(root), ["a/deep", "absent"], fan_out=0)
    assert_rows_equal(list_files(spark, str(root)), list_files_on_disk(root))


def test_every_write_invalidates_settled_stamp(tmp_path):
    lister = DiskLister(FileStore(tmp_path.as_uri()))
    for i in range(20):
        stamp = lister.settled_stamp("")
        write(tmp_path, str(i))
        assert lister.stamp("") != stamp


def test_listing_memory_is_bounded_for_large_directory(tmp_path):
    for i in range(20_000):
        (tmp_path / f"T0417TS{i:05}.lga").touch()
    store = FileStore(tmp_path.as_uri())
    expected = sum(
        1 for _ in FileSystemLister(store).walk(ListingEntry("", after=""), True, False)
    )
    tracemalloc.start()
    count = sum(
        1 for _ in DiskLister(store).walk(ListingEntry("", after=""), True, False)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == expected == 20_001 and peak_bytes < 50_000


def test_large_s3_prefix_is_split_into_key_ranges(spark, tmp_path, monkeypatch):
    edge_case_suffixes = [
        "",
        ".",
        "/inner",
        "0",
        "1/inner",
        "~",
        "\ud7ff",
        "\U0010ffff",
    ]
    paths = [
        *FILE_PATHS,
        *(
            f"hot/T0417TS{n:03}_{suffix}"
            for n in range(0, 300, 7)
            for suffix in edge_case_suffixes
        ),
        "hot/ü",
        "hot/!",
    ]
    lister = bucket(
        [*(f"my files/{path}" for path in paths), "my files/empty/", "my files2/other"]
    )
    monkeypatch.setattr(listing, "NAMES_PER_RANGE", 25)
    monkeypatch.setattr(listing, "lister_for", lambda *_: lister)
    assert_rows_equal(
        list_files(spark, str(tmp_path), fan_out=1), [(path,) for path in paths]
    )

    range_sizes = Counter()
    key_ranges = [ListingEntry("hot/", after="")]
    for key_range in key_ranges:
        entries = list(lister.walk(key_range, False, False))
        range_sizes[key_range] = sum(entry.name is not None for entry in entries)
        key_ranges += [entry for entry in entries if entry.after is not None]
    assert (
        range_sizes.total() == len(paths) - len(FILE_PATHS)
        and max(range_sizes.values()) <= 25
    )


def test_s3_requests_run_concurrently_and_preserve_order():
    barrier = Barrier(MAX_CONCURRENT_REQUESTS, timeout=20)
    request_ids = iter(range(3 * MAX_CONCURRENT_REQUESTS))

    def send_request(request_id: int) -> int:
        barrier.wait()
        return request_id

    responses = FileStore("s3a://bucket/files").overlapped(send_request, request_ids)
    assert (
        next(responses) == 0 and length_hint(request_ids) == 2 * MAX_CONCURRENT_REQUESTS
    )
    assert list(responses) == list(range(1, 3 * MAX_CONCURRENT_REQUESTS))

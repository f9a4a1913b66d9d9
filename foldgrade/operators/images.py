"""Render and inspect contact maps as greyscale images stored at ``images/SPLIT/CLASS/ID``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import matrices, png
from foldgrade.functions.arrow import Rows, apply_kernel
from foldgrade.functions.grades import (
    CLASS_FOLDERS,
    Bands,
    Splits,
    label_to_folder,
    folder_to_label,
)
from foldgrade.operators.common import with_shares
from foldgrade.operators.keys import detect_and_flag_duplicates, split_duplicates
from foldgrade.operators.maps import inspect_maps, measure_valid_maps
from foldgrade.session import materialize
from foldgrade.sources.files import FileStore, resolve_contents

_SPLIT, _FOLDER, _ID = (f"get(split(path, '/'), {index})" for index in (1, 2, 3))
_IS_IN_CLASS_FOLDER = rf"path RLIKE r'\Aimages/(?:train|test)/(?:{'|'.join(CLASS_FOLDERS.values())})/[^/]*\z'"


def with_greyscale_pixels(df: DataFrame) -> DataFrame:
    """Replace each valid map with its ``side`` and ``pixels``, one byte per weight."""
    return measure_valid_maps(
        df, lambda matrix: (matrices.to_grey_levels(matrix).tobytes(),), "pixels BINARY"
    )


def render(df: DataFrame) -> DataFrame:
    """Like :func:`with_greyscale_pixels`, but also add the encoded image as a ``png`` column."""

    def render_matrix(matrix: np.ndarray) -> tuple:
        pixels = matrices.to_grey_levels(matrix)
        return pixels.tobytes(), png.encode(pixels)

    return measure_valid_maps(df, render_matrix, "pixels BINARY, png BINARY")


def render_selected(
    candidates: DataFrame, splits: Splits = Splits(), bands: Bands = Bands()
) -> DataFrame:
    """Return the ``path`` and PNG ``content`` of each file to export, and each invalid row's ``reject_reason``.

    Rows without a split or a label are skipped. Rows that share a path are deduplicated by keeping the
    bytewise greatest valid map. Duplicate paths are detected from ids and scores, so images with a
    unique path are never shuffled.
    """
    unique_df, resolved_df = _select_for_export(candidates, splits, bands)
    rendered = inspect_maps(
        unique_df, lambda matrix: (_encode_png(matrix),), "content BINARY"
    ).drop("side")
    return rendered if resolved_df is None else rendered.unionByName(resolved_df)


def export_selected(
    candidates: DataFrame,
    store: FileStore,
    splits: Splits = Splits(),
    bands: Bands = Bands(),
) -> DataFrame:
    """Like :func:`render_selected`, but each task writes its images to ``store`` as it renders them.

    Returns the write status of each row as ``path`` and ``reject_reason``. Files are only written when
    the result is evaluated. Each write is atomic, so task retries are idempotent. The maps are read once:
    images with a duplicate path are shuffled with their status rows and written after deduplication.
    """

    def render_row(
        target: str | None, serialized: bytes | None, is_duplicate: bool
    ) -> _RenderResult:
        matrix, reason = matrices.deserialize_matrix(serialized)
        if reason:
            return _RenderResult(target, None, reason)
        rank = (_byte_order_sort_key(matrix), len(matrix)) if is_duplicate else None
        return _RenderResult(target, _encode_png(matrix), None, rank)

    def write_image(result: _RenderResult) -> tuple:
        if result.target and result.content:
            store.write(result.target, result.content)
        return (result.reason or (None if result.target else "bad_file_name"),)

    def write_or_defer(result: _RenderResult) -> tuple:
        return (
            (None, result.content, *result.rank)
            if result.rank
            else (*write_image(result), None, None, None)
        )

    def write_images(
        df: DataFrame, kernel: Callable, input_cols: list[str], defer: bool = False
    ) -> DataFrame:
        with_target = df.selectExpr(
            "*", f"IF({store.can_hold('path')}, path, NULL) AS target"
        )
        postprocess = partial(
            store.overlapped, write_or_defer if defer else write_image
        )
        deferred_fields = (
            ", content BINARY, byte_order BINARY, side INT" if defer else ""
        )
        return apply_kernel(
            with_target,
            kernel,
            ["target", *input_cols],
            f"reject_reason STRING{deferred_fields}",
            postprocess,
        )

    flagged, has_duplicates = detect_and_flag_duplicates(
        _with_image_paths(candidates, splits, bands), "path", "is_contested"
    )
    first_pass = write_images(
        flagged, render_row, ["contact_map", "is_contested"], defer=has_duplicates
    )
    return (
        write_images(
            _resolve_path_conflicts(first_pass),
            _RenderResult,
            ["content", "reject_reason"],
        )
        if has_duplicates
        else first_pass
    )


class _RenderResult(NamedTuple):
    """An image to write to ``target``, or its reject ``reason``. ``rank`` is the sort key for duplicate paths."""

    target: str | None
    content: bytes | None
    reason: str | None
    rank: tuple[bytes, int] | None = None


def _with_image_paths(candidates: DataFrame, splits: Splits, bands: Bands) -> DataFrame:
    """Return the image ``path`` and ``contact_map`` of each candidate that has a split and a label."""
    return (
        candidates.filter(splits.selects())
        .selectExpr("*", f"{splits.split()} AS split", f"{bands.label()} AS label")
        .filter("label IS NOT NULL")
        .selectExpr(
            f"concat_ws('/', 'images', split, {label_to_folder('label')}, candidate_id) AS path",
            "contact_map",
        )
    )


def _select_for_export(
    candidates: DataFrame, splits: Splits, bands: Bands
) -> tuple[DataFrame, DataFrame | None]:
    """Return the maps with a unique ``path``, and the rendered, deduplicated remainder if there is any."""
    unique_df, duplicates_df = split_duplicates(
        _with_image_paths(candidates, splits, bands), "path"
    )
    if duplicates_df is None:
        return unique_df, None

    def render_with_sort_key(matrix: np.ndarray) -> tuple:
        return _encode_png(matrix), _byte_order_sort_key(matrix)

    return unique_df, _resolve_path_conflicts(
        inspect_maps(
            duplicates_df, render_with_sort_key, "content BINARY, byte_order BINARY"
        )
    )


def _resolve_path_conflicts(rendered: DataFrame) -> DataFrame:
    """Keep each path's greatest image by ``byte_order`` and ``side``, and every row with a ``reject_reason``."""
    return (
        rendered.groupBy("path", "reject_reason")
        .agg(
            F.expr("max_by(content, struct(byte_order, side)) AS content"),
            F.expr("count(*) AS n"),
        )
        .selectExpr("*", "explode(sequence(1, IF(reject_reason IS NULL, 1, n)))")
        .select("path", "content", "reject_reason")
    )


def _encode_png(matrix: np.ndarray) -> bytes:
    return png.encode(matrices.to_grey_levels(matrix))


def drop_rejected_images(rendered: DataFrame) -> DataFrame:
    """Drop rejected rows from the output of :func:`render_selected` and return ``path`` and ``content``."""
    return rendered.filter("reject_reason IS NULL").select("path", "content")


def _byte_order_sort_key(matrix: np.ndarray) -> bytes:
    """Build a compact key that, with the side as a tiebreaker, sorts like the serialized map.

    Maps are sparse, so encoding only the non-zero weights greatly reduces the shuffle size.
    Positions are inverted so that earlier ones compare greater.
    """
    words = matrix.reshape(-1).view("<u8")
    positions = np.flatnonzero(words != 0)
    entries = np.empty(len(positions), [("earliness", ">u4"), ("word", "<u8")])
    entries["earliness"], entries["word"] = 0xFFFFFFFF - positions, words[positions]
    return entries.tobytes()


def locate(files: DataFrame) -> DataFrame:
    """Parse ``split``, ``label`` and ``candidate_id`` from each path; null outside class folders."""
    return files.selectExpr(
        "path",
        f"IF({_IS_IN_CLASS_FOLDER}, {_SPLIT}, NULL) AS split",
        f"IF({_IS_IN_CLASS_FOLDER}, {folder_to_label(_FOLDER)}, NULL) AS label",
        f"IF({_IS_IN_CLASS_FOLDER}, {_ID}, NULL) AS candidate_id",
        "* EXCEPT (path)",
    )


def label_files(files: DataFrame) -> DataFrame:
    """Keep the files in class folders and label them with :func:`locate`."""
    return locate(files.filter(_IS_IN_CLASS_FOLDER))


def inspect_images(
    files: DataFrame,
    measure_fn: Callable[[np.ndarray], tuple],
    output_schema: str,
    postprocess: Callable[[Rows], Rows] = iter,
) -> DataFrame:
    """Replace ``content`` with the result of ``measure_fn`` on its pixels, or nulls if it is unreadable.

    ``content`` holds either PNG bytes or a reference to a PNG file. Files are decoded in batches.
    """
    return apply_kernel(
        files,
        lambda pixels: None if pixels is None else measure_fn(pixels),
        ["content"],
        output_schema,
        postprocess,
        prepare=lambda contents: png.decode_all(resolve_contents(contents)),
    )


def decode(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``height``, ``width`` and row-major ``pixels``; null if unreadable."""
    output_schema = "height INT, width INT, pixels BINARY"
    return inspect_images(
        files, lambda pixels: (*pixels.shape, pixels.tobytes()), output_schema
    )


def as_spark_images(files: DataFrame) -> DataFrame:
    """Replace each readable file's ``content`` with an ``image`` struct in Spark ML's image schema."""
    image_expr = """named_struct(
        'origin', path, 'height', height, 'width', width, 'nChannels', 1, 'mode', 0, 'data', pixels)"""
    readable = decode(files).filter("pixels IS NOT NULL")
    return readable.selectExpr(
        "* EXCEPT (height, width, pixels)", f"{image_expr} AS image"
    )


def decode_labelled(files: DataFrame) -> DataFrame:
    """Label and decode every file, setting ``reject_reason`` to ``stray`` or ``unreadable`` on failure."""
    labelled = locate(
        files.selectExpr("path", f"IF({_IS_IN_CLASS_FOLDER}, content, NULL) AS content")
    )
    reason_expr = (
        "CASE WHEN label IS NULL THEN 'stray' WHEN pixels IS NULL THEN 'unreadable' END"
    )
    return decode(labelled).selectExpr("*", f"{reason_expr} AS reject_reason")


def compute_pixel_checksums(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``pixel_sum``, a checksum that doesn't depend on the encoding."""
    return inspect_images(
        files, lambda pixels: (int(pixels.sum()),), "pixel_sum BIGINT"
    )


def diff_images(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``change`` for each path that differs between two outputs of :func:`compute_pixel_checksums`."""
    joined = before.selectExpr("path", "pixel_sum AS earlier").join(
        after, "path", "full"
    )
    change_expr = "CASE WHEN earlier IS NULL THEN 'added' WHEN pixel_sum IS NULL THEN 'gone' ELSE 'changed' END"
    return joined.filter("NOT earlier <=> pixel_sum").selectExpr(
        "path", f"{change_expr} AS change"
    )


def compute_grey_histogram(files: DataFrame) -> DataFrame:
    """Compute the count and share of pixels at each grey level, per split and label."""
    labelled = label_files(files).select("split", "label", "content")
    counts = (
        inspect_images(
            labelled,
            lambda pixels: (np.bincount(pixels.ravel()),),
            "counts ARRAY<BIGINT>",
        )
        .selectExpr("split", "label", "posexplode(counts) AS (grey, n)")
        .filter("n > 0")
        .groupBy("split", "label", "grey")
        .agg(F.expr("sum(n) AS n_pixels"))
    )
    return with_shares(counts, "n_pixels", "split", "label")


def plan_refresh(existing_files: DataFrame, exported: DataFrame) -> DataFrame:
    """Plan an export's upsert into a store, marking each path ``added``, ``replaced``, ``removed`` or ``kept``.

    An existing file is removed when its split and id were exported to another folder. ``content`` is
    set only for new or changed files. ``exported`` is read twice.
    """
    path_without_folder = f"concat_ws('/', substring_index(path, '/', 2), '*', {_ID})"
    join_key_expr = f"IF(size(split(path, '/')) = 4, {path_without_folder}, path)"
    old_df = existing_files.selectExpr(
        "path", "sha2(content, 256) AS old_digest", "true AS is_old"
    )
    new_df = exported.selectExpr("path", "content", "true AS is_new")
    exported_keys = materialize(
        exported.selectExpr(
            f"{join_key_expr} AS subject", "true AS is_redone"
        ).distinct()
    )
    return (
        old_df.join(new_df, "path", "full")
        .selectExpr("*", f"{join_key_expr} AS subject")
        .join(exported_keys, "subject", "left")
        .selectExpr(
            "path",
            """CASE WHEN is_old IS NULL THEN 'added'
                    WHEN is_new THEN 'replaced'
                    WHEN is_redone THEN 'removed'
                    ELSE 'kept' END AS action""",
            "IF(sha2(content, 256) <=> old_digest, NULL, content) AS content",
        )
    )

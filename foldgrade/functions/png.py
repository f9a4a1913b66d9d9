"""Codec for 8-bit greyscale PNG, the only image format in the store (W3C PNG specification)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from foldgrade.functions.arrow import batch_by_size

_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Bit depth, colour type, compression method and filter method of an 8-bit greyscale image.
_GREY_8 = (8, 0, 0, 0)
_HEADER = ">II5B"

# First row, first column, row step and column step of each pass, keyed by interlace method.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}

# Scanline filter types. Type 0 is None, and type 3 is Average (of the left and upper neighbours).
_SUB, _UP, _PAETH = 1, 2, 4

_PIXELS_PER_BATCH = 4 << 20

# The filter type of each scanline in an interlace pass, and a view of the pass's pixels.
_Pass = tuple[np.ndarray, np.ndarray]


def encode(pixels: np.ndarray) -> bytes:
    """Encode a 2-D byte array as a PNG file."""
    height, width = pixels.shape
    scanlines = np.zeros((height, width + 1), np.uint8)
    scanlines[:, 1:] = pixels
    chunks = (
        b"IHDR" + struct.pack(_HEADER, width, height, *_GREY_8, 0),
        b"IDAT" + zlib.compress(scanlines),
        b"IEND",
    )
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode a complete, valid 8-bit greyscale PNG to pixels; return ``None`` for any other input."""
    return next(decode_all([content]))


def decode_all(contents: Iterable[bytes | None]) -> Iterator[np.ndarray | None]:
    """Decode each file like :func:`decode`, unfiltering scanlines in batches of a few million pixels."""
    inflated = map(_inflate, contents)
    for batch in batch_by_size(
        inflated, lambda image: np.size(image[0]), _PIXELS_PER_BATCH
    ):
        if filtered_passes := [
            image_pass for _, passes in batch for image_pass in passes
        ]:
            _unfilter(filtered_passes)
        yield from (pixels for pixels, _ in batch)


def _inflate(content: bytes | None) -> tuple[np.ndarray | None, list[_Pass]]:
    """Decompress a file and return its raw pixels and the passes that still need unfiltering."""
    if not content or not content.startswith(_SIGNATURE):
        return None, []
    try:
        return _read_raw_pixels(*_parse_chunks(content))
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None, []


def _parse_chunks(content: bytes) -> tuple[bytes, bytes]:
    offset = len(_SIGNATURE)
    chunk_type = None
    header = None
    data_chunks = []
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("wrong checksum")
        if (chunk_type == b"IHDR") != (header is None):
            raise ValueError("the header must come first, once")
        if chunk_type == b"IHDR":
            header = content[offset + 8 : end]
        elif chunk_type == b"IDAT":
            data_chunks.append(content[offset + 8 : end])
        elif chunk_type != b"IEND" and not chunk_type[:1].islower():
            raise ValueError("unknown critical chunk")
        offset = end + 4
    return header, b"".join(data_chunks)


def _read_raw_pixels(
    header: bytes, compressed: bytes
) -> tuple[np.ndarray, list[_Pass]]:
    width, height, *pixel_format, interlace = struct.unpack(_HEADER, header)
    if (
        tuple(pixel_format) != _GREY_8
        or interlace not in _INTERLACE_PASSES
        or not width
        or not height
    ):
        raise ValueError("not an 8-bit greyscale image")
    passes = [
        (
            np.s_[top::row_step, left::col_step],
            len(range(top, height, row_step)),
            len(range(left, width, col_step)),
        )
        for top, left, row_step, col_step in _INTERLACE_PASSES[interlace]
        if top < height and left < width
    ]
    expected_size = sum(n_rows * (n_cols + 1) for _, n_rows, n_cols in passes)
    decompressor = zlib.decompressobj()
    raw = np.frombuffer(
        decompressor.decompress(compressed, expected_size + 1), np.uint8
    )
    if len(raw) != expected_size or not decompressor.eof:
        raise ValueError("the data doesn't fit the image's size")
    pixels = np.empty((height, width), np.uint8)
    filtered_passes = []
    for pass_slice, n_rows, n_cols in passes:
        scanlines = raw[: n_rows * (n_cols + 1)].reshape(n_rows, n_cols + 1)
        pixels[pass_slice], max_filter_type, raw = (
            scanlines[:, 1:],
            scanlines[:, 0].max(),
            raw[scanlines.size :],
        )
        if max_filter_type > _PAETH:
            raise ValueError("unknown row filter")
        if max_filter_type:
            filtered_passes.append((scanlines[:, 0], pixels[pass_slice]))
    return pixels, filtered_passes


def _unfilter(passes: list[_Pass]) -> None:
    """Reverse the scanline filters of a batch of images in place.

    A pixel depends on its left, upper and upper-left neighbours, so rows are processed as a wavefront: each
    can lag one pixel behind the row above, and each step reconstructs a whole diagonal of every image. The
    images are concatenated in a flat buffer, each zero-padded with one row on top and one column on the left.
    """
    heights, widths = np.array([pixels.shape for _, pixels in passes]).T
    ends = np.cumsum((heights + 1) * (widths + 1))
    buffer = np.zeros(ends[-1], np.int16)
    views = [
        padded.reshape(-1, width + 1)[1:, 1:]
        for padded, width in zip(np.split(buffer, ends[:-1]), widths)
    ]
    for view, (_, pixels) in zip(views, passes):
        view[:] = pixels

    filter_types = np.concatenate(
        [part for types, _ in passes for part in (np.zeros(1, np.uint8), types)]
    )
    strides = np.repeat(widths + 1, heights + 1)
    row_indices = np.arange(len(filter_types))
    lags = row_indices - np.maximum.accumulate(
        np.where(filter_types > _SUB, 0, row_indices)
    )
    base_offsets = np.cumsum(strides) - strides + 1 - lags
    stop_steps = lags + strides - 1
    pending_rows = np.flatnonzero(filter_types)
    for step in range(stop_steps[pending_rows].max()):
        pending_rows = pending_rows[stop_steps[pending_rows] > step]
        active_rows = pending_rows[lags[pending_rows] <= step]
        current = base_offsets[active_rows] + step
        above = current - strides[active_rows]
        predicted = _predict_pixels(
            filter_types[active_rows],
            buffer[current - 1],
            buffer[above],
            buffer[above - 1],
        )
        buffer[current] = (buffer[current] + predicted) & 0xFF

    for view, (_, pixels) in zip(views, passes):
        pixels[:] = view


def _predict_pixels(
    filter_types: np.ndarray, left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    d_left = np.abs(up - up_left)
    d_up = np.abs(left - up_left)
    d_up_left = np.abs(left + up - 2 * up_left)
    paeth = np.where(
        d_left <= np.minimum(d_up, d_up_left),
        left,
        np.where(d_up <= d_up_left, up, up_left),
    )
    non_paeth = np.where(
        filter_types == _SUB, left, np.where(filter_types == _UP, up, (left + up) >> 1)
    )
    return np.where(filter_types == _PAETH, paeth, non_paeth)

"""PNG test helpers: an encoder that mimics third-party output, and a slow reference decoder."""

from __future__ import annotations

import struct
import zlib
from itertools import cycle

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Adam7 interlace pass number for each pixel in an 8 x 8 block.
ADAM7 = (
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
)


def encode_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def assemble_png(
    width: int, height: int, raw: bytes, *, depth=8, colour=0, interlace=0
) -> bytes:
    """Build a PNG with a tEXt chunk and the image data split across two IDAT chunks."""
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    compressed = zlib.compress(raw)
    body_chunks = (
        encode_chunk(b"tEXt", b"Title\0map")
        + encode_chunk(b"IDAT", compressed[:5])
        + encode_chunk(b"IDAT", compressed[5:])
    )
    return (
        SIGNATURE + encode_chunk(b"IHDR", header) + body_chunks + encode_chunk(b"IEND")
    )


def write_png(pixels, filters=(0,), interlace: bool = False) -> bytes:
    rows = np.asarray(pixels).tolist()
    passes = [rows]
    if interlace:
        passes = [
            [
                [v for c, v in enumerate(row) if ADAM7[r % 8][c % 8] == pass_number]
                for r, row in enumerate(rows)
            ]
            for pass_number in "1234567"
        ]
    raw, filter_types = bytearray(), cycle(filters)
    for scanlines in passes:
        scanlines = [scanline for scanline in scanlines if scanline]
        for r, scanline in enumerate(scanlines):
            filter_type = next(filter_types)
            raw += bytes(
                [
                    filter_type,
                    *(
                        (v - _predict_pixel(filter_type, scanlines, r, c)) % 256
                        for c, v in enumerate(scanline)
                    ),
                ]
            )
    return assemble_png(len(rows[0]), len(rows), bytes(raw), interlace=int(interlace))


def read_png(content: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit greyscale PNG, which is assumed to be non-interlaced.

    Return ``None`` if the content is missing, truncated or not an 8-bit greyscale PNG.
    """
    if (
        not content
        or not content.startswith(SIGNATURE)
        or not content.endswith(encode_chunk(b"IEND"))
    ):
        return None
    width, height, depth, colour = struct.unpack(">IIBB", content[16:26])
    if (depth, colour) != (8, 0):
        return None
    offset, compressed = 8, b""
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    raw, scanlines = zlib.decompress(compressed), []
    for r in range(height):
        filter_type, *scanline = raw[r * (width + 1) : (r + 1) * (width + 1)]
        scanlines.append(scanline)
        for c in range(width if filter_type else 0):
            scanline[c] = (
                scanline[c] + _predict_pixel(filter_type, scanlines, r, c)
            ) % 256
    return np.array(scanlines, np.uint8)


def _predict_pixel(filter_type: int, scanlines: list[list[int]], r: int, c: int) -> int:
    left = scanlines[r][c - 1] if c else 0
    up = scanlines[r - 1][c] if r else 0
    upper_left = scanlines[r - 1][c - 1] if r and c else 0
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]

"""NumPy views of Arrow string and list columns, and vectorised operations on contiguous segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

BytePredicate = Callable[[np.ndarray], np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets that run from 0 to the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def iter_segment_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of whole segments, ending each slice once it reaches ``target_size`` elements."""
    start, num_segments = 0, len(offsets) - 1
    while start < num_segments:
        end = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)), num_segments
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into its values and row offsets. Null lists are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def concatenate_rows(
    parts: pa.ListArray, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the rows of ``parts`` selected by each segment of ``row_indices``."""
    values, part_offsets = flat(parts)
    starts = part_offsets[row_indices]
    lengths = part_offsets[1:][row_indices] - starts
    return lists(lengths_to_offsets(lengths)[offsets], values[ranges(starts, lengths)])


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and row offsets; the inverse of :func:`strings_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def packed_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``ids`` into a binary value of unsigned little-endian 32-bit integers."""
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string. Hashes are stable across processes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 32) - np.uint8(ord("a")) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return data - np.uint8(ord("0")) < 10


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that occur in ``characters``, which should be a small set."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts, with words dictionary-encoded against a per-batch vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: BytePredicate = not_white_space,
        begins: BytePredicate | None = None,
    ) -> WordBatch:
        """Tokenise into runs of bytes matching ``is_word_byte``, also splitting before bytes matching ``begins``."""
        data, text_offsets = strings_to_bytes(texts)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        if begins:
            continues_word[:-1] &= ~begins(data)
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        encoded = bytes_to_strings(
            data[word_mask], lengths_to_offsets(lengths)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
        )

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return segment_ids(self.offsets)

"""Vectorised SentencePiece BPE encoding and decoding. Neither requires a shuffle."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import (
    concatenate_rows,
    flat,
    lists,
    lengths_to_offsets,
    segment_ids,
    bytes_to_strings,
    strings_to_bytes,
)
from foldgrade.llm.frames import make_text_udf, with_struct_fields
from foldgrade.llm.piece_model import NO_MERGE, PieceModel
from foldgrade.session import cache_per_worker

# Each round applies one merge per word, so words longer than this are encoded in overlapping windows.
WINDOW = 128


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column of token IDs matching the sentencepiece library, without BOS or EOS tokens.

    A null or empty text yields an empty array. Ties between merges are broken leftmost first. Running time
    is linear in text length, even for text without spaces, and a worker needs memory of tens of times the
    text's size. Empty input yields no rows.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(model))
    encode_udf = make_text_udf(lambda texts: get_encoder().encode(texts), "ARRAY<INT>")
    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for downstream expressions on ids.
    return docs.withColumn("ids", encode_udf.asNondeterministic()("text"))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text for ``ids``, matching the sentencepiece library.

    A null or empty array decodes to an empty string, and each invalid UTF-8 byte becomes U+FFFD. A row
    containing a null or out-of-vocabulary ID decodes to null.
    """
    get_decoder = cache_per_worker(df.sparkSession, lambda: Decoder(model))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "STRING")("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``ids`` and ``decoded`` columns of :func:`encode` and :func:`decode` in a single UDF pass."""
    get_codec = cache_per_worker(
        docs.sparkSession, lambda: (Encoder(model), Decoder(model))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs, make_text_udf(encode_and_decode, "ids ARRAY<INT>, decoded STRING")("text")
    )


class Encoder:
    """Applies BPE merges to all distinct words in a batch at once.

    A symbol is a piece ID or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    """

    def __init__(self, model: PieceModel):
        self.model, self.size = model, len(model.surfaces)
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, piece_id in model.ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
        ids, ranks = model.ids, model.ranks
        merge_table = sorted(
            (ids[a] << 32 | ids[b], ranks[a + b], ids[a + b]) for a, b in model.merges()
        )
        self.pairs, self.ranks, self.merged = np.array(
            [*merge_table, (1 << 62, NO_MERGE, 0)]
        ).T.copy()
        self.widths = {piece_id: len(piece) for piece, piece_id in ids.items()}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, text_offsets = strings_to_bytes(self.model.normalise(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_strings(data, word_offsets).dictionary_encode()
        is_long = pc.utf8_length(words.dictionary).to_numpy() > WINDOW
        short_symbols = self._merge(words.dictionary.filter(~is_long))
        symbols = pa.concat_arrays(
            [
                short_symbols,
                self._merge_long(words.dictionary.filter(is_long).to_pylist()),
            ]
        )
        entry_to_row = (
            np.where(
                is_long, len(short_symbols) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        word_rows = entry_to_row[words.indices.to_numpy()]
        return concatenate_rows(
            self._spell_bytes(symbols),
            word_rows,
            np.searchsorted(word_offsets, text_offsets),
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Run merge rounds on non-empty words until no mergeable pairs remain."""
        code_points = np.frombuffer(
            strings_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        word_offsets = lengths_to_offsets(lengths)
        symbols = self.symbol_of[code_points]
        positions = np.arange(len(code_points), dtype=np.int32)
        # rules[i] is the merge table row for symbols i and i + 1; -1 selects the no-merge sentinel row.
        rules = self._rules(symbols, np.roll(symbols, -1))
        rules[word_offsets[1:] - 1] = -1
        result = np.full(len(code_points), -1, np.int32)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self.ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
            )
            active = best >> 32 < NO_MERGE
            keep = np.repeat(active, lengths)
            finished = np.flatnonzero(~keep)
            result[positions[finished]] = symbols[finished]

            left = best[active] & 0xFFFFFFFF
            symbols[left] = self.merged[rules[left]]
            rules[left] = -1
            with_next = left[left + 2 < offsets[1:][active]]
            rules[with_next] = self._rules(symbols[with_next], symbols[with_next + 2])
            with_prev = left[left > offsets[:-1][active]]
            rules[with_prev - 1] = self._rules(
                symbols[with_prev - 1], symbols[with_prev]
            )

            keep[left + 1] = False
            symbols = symbols[keep]
            positions = positions[keep]
            rules = rules[keep]
            lengths = lengths[active] - 1
        return lists(lengths_to_offsets(result >= 0)[word_offsets], result[result >= 0])

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        rows = np.searchsorted(self.pairs, pairs).astype(np.int32)
        return np.where(self.pairs[rows] == pairs, rows, -1)

    def _merge_long(self, words: list[str]) -> pa.ListArray:
        """Encode the half-overlapping windows of all ``words`` in one batch, then splice them per word."""
        windows = list(
            {
                word[start : start + WINDOW]
                for word in words
                for start in _window_starts(word)
            }
        )
        window_cache = dict(
            zip(windows, self._merge(pa.array(windows, pa.string())).to_pylist())
        )
        return pa.array(
            [self._splice(word, window_cache) for word in words], pa.list_(pa.int32())
        )

    def _splice(self, word: str, window_cache: dict[str, list[int]]) -> list[int]:
        """Splice consecutive windows where both have the same symbol at the same position.

        The result is exact because a sequence is a word's encoding if and only if every adjacent pair of
        symbols encodes to itself. A window with no shared symbol is re-encoded from progressively earlier
        symbols until one is found.
        """
        symbols, starts = [], []
        for start in _window_starts(word):
            end, lookback = start + WINDOW, 1
            while True:
                window = word[start:end]
                if window not in window_cache:
                    window_cache[window] = self._merge(pa.array([window]))[0].as_py()
                window_symbols = window_cache[window]
                positions = list(
                    accumulate(
                        (self.widths.get(symbol, 1) for symbol in window_symbols[:-1]),
                        initial=start,
                    )
                )
                tail = max(bisect_right(starts, start) - 1, 0)
                tail_indices = {
                    pair: i
                    for i, pair in enumerate(zip(starts[tail:], symbols[tail:]), tail)
                }
                matches = [
                    (tail_indices[pair], i)
                    for i, pair in enumerate(zip(positions, window_symbols))
                    if pair in tail_indices
                ]
                if matches or start == 0:
                    break
                start = starts[max(tail - lookback, 0)]
                lookback = 2 * lookback
            splice_index, window_index = matches[0] if matches else (0, 0)
            symbols[splice_index:], starts[splice_index:] = (
                window_symbols[window_index:],
                positions[window_index:],
            )
        return symbols

    def _spell_bytes(self, words: pa.ListArray) -> pa.ListArray:
        """Apply byte fallback: replace each out-of-vocabulary character with the IDs of its UTF-8 bytes."""
        symbols, offsets = flat(words)
        code_points = symbols - self.size
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        fallback_bytes = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, widths)
        ids[ids >= self.size] = np.take(
            self.model.byte_ids, np.frombuffer(fallback_bytes, np.uint8)
        )
        return lists(lengths_to_offsets(widths)[offsets], ids)


def _window_starts(word: str) -> range:
    return range(0, len(word) - WINDOW // 2, WINDOW // 2)


class Decoder:
    """Decodes a batch of token IDs by gathering their bytes from a single lookup table."""

    def __init__(self, model: PieceModel):
        self.size = len(model.surfaces)
        # The second half of the table holds each piece's surface form at the start of a text.
        initial_surfaces = list(model.surfaces)
        for piece_id in model.ids.values() if model.leading_space else ():
            initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(b" ")
        self.surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self.is_control = np.array([not surface for surface in model.surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token IDs."""
        raw_ids, offsets = flat(id_lists)
        is_valid = (raw_ids >= 0) & (raw_ids < self.size)
        ids = np.where(is_valid, raw_ids, 0).astype(np.int32)
        if is_valid.all() and not self.is_control[ids].any():
            ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
            data, byte_offsets = strings_to_bytes(self.surfaces.take(ids))
            try:
                return (
                    bytes_to_strings(data, byte_offsets[offsets])
                    .cast(pa.binary())
                    .cast(pa.string())
                )
            except pa.ArrowInvalid:
                ids %= self.size
        invalid_rows = set(segment_ids(offsets)[~is_valid].tolist())
        indexed_rows = enumerate(np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                None if row in invalid_rows else self._decode_odd(row_ids)
                for row, row_ids in indexed_rows
            ],
            pa.string(),
        )

    def _decode_odd(self, ids: np.ndarray) -> str:
        """Decode one row on the slow path, which handles control tokens and invalid UTF-8."""
        ids[np.flatnonzero(~self.is_control[ids])[:1]] += self.size
        runs = groupby(self.surfaces.take(ids).to_pylist(), bool)
        text = "".join(
            b"".join(run).decode(errors="surrogateescape") for _, run in runs
        )
        return re.sub(r"[\udc80-\udcff]", "�", text)

"""Count BPE tokens exactly with a deterministic transducer, without materializing the tokens.

A sequence of pieces is a text's encoding if and only if every adjacent pair encodes to itself
(Berglund, Martens and van der Merwe 2024). Valid encodings are therefore the paths of a finite automaton
that reads pieces in sequence and tracks which pieces may follow. The subset construction makes it
deterministic over bytes, and each transition emits the number of tokens it finalizes.
Texts are split into chunks that are processed in parallel; a prefix scan composes the chunks' state maps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import lengths_to_offsets, strings_to_bytes
from foldgrade.llm.frames import make_text_udf
from foldgrade.llm.piece_model import NO_MERGE, PieceModel
from foldgrade.session import cache_per_worker

CHUNK_BYTES = 128

# Each state takes about 1 KB. A worker that exceeds this limit clears its cache before the next batch.
MAX_CACHED_STATES = 100_000

# This byte never occurs in UTF-8, so it is used to terminate a text and pad its last chunk.
_END_BYTE = 0xFF
_START_STATE = 0
_LOOKBACK_BYTES = 16


def count_tokens(
    docs: DataFrame, model: PieceModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, matching the sentencepiece library's counts.

    BOS and EOS tokens are excluded, and both columns are 0 for null or empty text. Ties between merges go to
    the leftmost one. Runtime is linear in text length, and no shuffle is needed.
    Empty input returns no rows. A very long text needs tens of times its size in worker memory.
    """
    automaton = PieceAutomaton(model)
    get_transducer = cache_per_worker(
        docs.sparkSession, lambda: Transducer(model, automaton)
    )
    count_udf = make_text_udf(
        lambda texts: pa.array(get_transducer().count(texts, chunk_bytes)), "BIGINT"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})


class Path(NamedTuple):
    """An NFA state: the prefix ``spelled`` can extend to piece ``first + i`` for each set bit i of ``mask``."""

    spelled: bytes
    first: int
    mask: int


class PieceAutomaton:
    """Nondeterministic finite automaton (NFA) of all valid encodings. Piece IDs are assigned in byte order."""

    def __init__(self, model: PieceModel):
        histories = {
            piece: _compute_merge_history(piece, model.ranks) for piece in model.ranks
        }
        pieces = sorted(
            (piece for piece in histories if histories[piece]), key=str.encode
        )
        piece_ids = {piece: index for index, piece in enumerate(pieces)}
        self.pieces = [piece.encode() for piece in pieces]
        self.stages = lengths_to_offsets([len(histories[piece]) for piece in pieces])
        stages = [
            (piece_ids[piece], piece_ids[first], piece_ids[last], *ranks)
            for piece in pieces
            for first, last, *ranks in histories[piece]
        ]
        columns = np.array(stages, np.int32).T.copy()
        self.piece, self.first, self.last, self.rank, self.since, self.until = columns
        merges_by_left = defaultdict(list)
        for left, right in model.merges():
            if left in piece_ids and right in piece_ids:
                merges_by_left[piece_ids[left]].append(
                    (piece_ids[right], model.ranks[left + right])
                )
        self.partners = dict(merges_by_left)

    def after(self, piece_id: int | None) -> Path:
        """Return the state after ``piece_id``. None means start of text or an out-of-vocabulary character.

        Another piece cannot follow if, at any overlapping merge stage of the two, the symbols on either
        side of their boundary would merge before the next merge within either piece.
        """
        allowed = np.ones(len(self.pieces), bool)
        for stage in (
            ()
            if piece_id is None
            else range(self.stages[piece_id], self.stages[piece_id + 1])
        ):
            earlier_merges = [
                pair
                for pair in self.partners.get(self.last[stage], ())
                if pair[1] < self.rank[stage]
            ]
            if earlier_merges:
                boundary_ranks = np.full(len(self.pieces), NO_MERGE + 1, np.int32)
                np.put(boundary_ranks, *zip(*earlier_merges))
                candidates = np.flatnonzero(
                    boundary_ranks.take(self.first) <= self.rank
                )
                overlaps = (self.since[stage] <= self.until[candidates]) & (
                    self.since[candidates] < self.until[stage]
                )
                allowed[self.piece[candidates[overlaps]]] = False
        return Path(
            b"",
            0,
            int.from_bytes(np.packbits(allowed, bitorder="little").tobytes(), "little"),
        )

    def advance(self, path: Path, byte: int) -> tuple[Path | None, int | None]:
        """Consume one byte. Return the extended path, if still viable, and the completed piece ID, if any."""
        prefix = path.spelled + bytes([byte])
        start = bisect_left(self.pieces, prefix, path.first)
        end = bisect_left(self.pieces, prefix + bytes([_END_BYTE]), start)
        mask = (path.mask >> (start - path.first)) & ((1 << (end - start)) - 1)
        is_complete = mask & 1 and self.pieces[start] == prefix
        mask -= is_complete
        return Path(prefix, start, mask) if mask else None, (
            start if is_complete else None
        )


def _compute_merge_history(
    piece: str, ranks: dict[str, int]
) -> list[tuple[str, str, int, int, int]]:
    """Return the merge stages that build ``piece`` from its characters, or an empty list if BPE doesn't reach it.

    Each stage holds the first and last symbol, the rank of the next merge, and the maximum rank so far
    before and after that merge. The stages of two pieces interleave in order of those maximum ranks.
    """
    symbols, stages, max_rank = list(piece), [], -1
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, NO_MERGE)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (rank := min(pair_ranks)) == NO_MERGE:
            return []
        stages.append(
            (symbols[0], symbols[-1], rank, max_rank, max_rank := max(max_rank, rank))
        )
        index = pair_ranks.index(rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*stages, (piece, piece, NO_MERGE, max_rank, NO_MERGE)]


class Transducer:
    """Deterministic token-counting transducer. Transitions are compiled lazily on first use.

    A state lists the active paths, newest last, each with its count of tokens not yet emitted.
    Each transition table entry holds ``next state << 8 | tokens emitted``, or -1 until it is compiled.
    """

    def __init__(
        self,
        model: PieceModel,
        automaton: PieceAutomaton,
        cached_states: int = MAX_CACHED_STATES,
    ):
        self.model = model
        self.automaton = automaton
        self.cached_states = cached_states
        self.openings = {}
        self._reset()

    def count(self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        """Return the token count of each text."""
        if len(self.states.values) > self.cached_states:
            self._reset()
        chunks, offsets = _split_into_chunks(self.model.normalise(texts), chunk_bytes)
        successors, token_counts = self._state_maps(chunks, offsets)
        return _compose_transitions(successors, token_counts)[offsets[:-1]]

    def _state_maps(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's state map for every exit state of the previous chunk's map.

        An entry is a (chunk, entry state) pair. Entry i is chunk i with a speculative state, computed as if the
        text began a few bytes earlier. The transducer resynchronizes quickly, so few other entries are needed.
        Returns each entry's successor in the next chunk (-1 at the end of a text) and its emitted token count.
        """
        is_last = np.zeros(len(chunks), bool)
        is_last[offsets[1:] - 1] = True
        predicted_states, _ = self._run(
            chunks[:, -_LOOKBACK_BYTES:], np.full(len(chunks), _START_STATE)
        )
        pending = np.arange(len(chunks)) << 32 | np.roll(predicted_states, 1)
        entries = successors = token_counts = np.empty(0, np.int64)
        lookahead = 1
        while len(pending):
            chunk_ids = pending >> 32
            exit_states, emitted = self._run(chunks[chunk_ids], pending & 0xFFFFFFFF)
            next_entries = np.where(
                is_last[chunk_ids], -1, (chunk_ids + 1) << 32 | exit_states
            )
            entries = np.append(entries, pending)
            successors = np.append(successors, next_entries)
            token_counts = np.append(token_counts, emitted)
            missing = np.setdiff1d(next_entries[next_entries >= 0], entries)
            # Periodic text never resynchronizes, so try each missed state on later chunks, doubling the lookahead.
            candidates = missing[:, None] + (
                np.arange(min(lookahead, len(chunks) // (len(missing) + 1) + 1)) << 32
            )
            pending = np.setdiff1d(candidates[candidates >> 32 < len(chunks)], entries)
            lookahead = 2 * lookahead
        order = np.argsort(entries)
        return (
            np.where(
                successors < 0, -1, order[np.searchsorted(entries[order], successors)]
            ),
            token_counts,
        )

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state, and return the exit states and emitted token counts."""
        row_offsets = states.astype(np.int32) << 8
        token_counts = np.zeros(len(chunks), np.int32)
        for column in np.ascontiguousarray(chunks.T):
            indices = row_offsets | column
            transitions = self.table.take(indices)
            if transitions.min() < 0:
                for index in set(indices[transitions < 0].tolist()):
                    self._compile(index >> 8, index & 255)
                transitions = self.table.take(indices)
            token_counts += transitions & 255
            row_offsets = transitions & ~255
        return row_offsets >> 8, token_counts

    def _compile(self, state: int, byte: int) -> None:
        paths = self.states.values[state]
        if byte == _END_BYTE:
            self.table[state << 8 | byte] = _START_STATE << 8 | paths[-1][1]
            return
        # Byte fallback: the byte counts as one token unless a path completes a piece here.
        active_paths = []
        last_piece_id = None
        token_count = paths[-1][1] + 1
        for path_id, pending in paths:
            next_path, piece_id = self.automaton.advance(
                self.paths.values[path_id], byte
            )
            if next_path:
                active_paths.append((self.paths[next_path], pending))
            if piece_id is not None:
                last_piece_id, token_count = piece_id, pending + 1
        active_paths.append((self._after(last_piece_id), token_count))
        emitted = min(pending for _, pending in active_paths)
        next_state = self.states[
            tuple((path_id, pending - emitted) for path_id, pending in active_paths)
        ]
        if next_state << 8 == len(self.table):
            self.table = np.pad(self.table, (0, 1 << 21), constant_values=-1)
        self.table[state << 8 | byte] = next_state << 8 | emitted

    def _after(self, piece_id: int | None) -> int:
        if piece_id not in self.openings:
            self.openings[piece_id] = self.automaton.after(piece_id)
        return self.paths[self.openings[piece_id]]

    def _reset(self) -> None:
        self.paths = _IdMapping()
        self.states = _IdMapping(((self._after(None), 0),))
        self.table = np.full(256, -1, np.int32)


class _IdMapping:
    """Assign sequential IDs to values in order of first lookup."""

    def __init__(self, *values):
        self.values = list(values)
        self.numbers = {value: value_id for value_id, value in enumerate(values)}

    def __getitem__(self, value) -> int:
        value_id = self.numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and each text's row offsets. Every text is padded with at least one end byte."""
    data, byte_offsets = strings_to_bytes(texts)
    full_chunks, remainder = np.divmod(np.diff(byte_offsets), chunk_bytes)
    offsets = lengths_to_offsets(full_chunks + 1)
    data_mask = np.ones((offsets[-1], chunk_bytes), bool)
    data_mask[offsets[1:] - 1] = np.arange(chunk_bytes) < remainder[:, None]
    chunks = np.full(data_mask.shape, _END_BYTE, np.uint8)
    chunks[data_mask] = data
    return chunks, offsets


def _compose_transitions(
    successors: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Sum counts with a Hillis-Steele scan. After step k, each entry covers 2^k chunks or the rest of its text."""
    while len(active := np.flatnonzero(successors >= 0)):
        next_entries = successors[active]
        token_counts[active] += token_counts[next_entries]
        successors[active] = successors[next_entries]
    return token_counts

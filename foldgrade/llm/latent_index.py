"""Latent semantic passage retrieval using TF-IDF weights, randomised SVD and cosine similarity search.

Only query terms can contribute to a dot product with a query, so only those are columns of the
matrix. All other terms still count towards a passage's norm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.arrow import iter_kernel_inputs
from foldgrade.llm.arrays import (
    WordBatch,
    hash_strings,
    is_digit,
    is_letter,
    lists,
    lengths_to_offsets,
    segment_ids,
)
from foldgrade.llm.frames import iter_text_blocks
from foldgrade.session import cache_per_worker

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

# Terms are hashed into this many buckets to bound the size of the IDF table.
_NUM_HASH_BUCKETS = 1 << 17
_OVERSAMPLING = 16
_ITERATIONS = 3
_TASKS_PER_CORE = 3
_TERMS_PER_PART = 16
_ROWS_PER_BATCH = 512

# Half-open Unicode ranges: general, CJK and full-width punctuation.
_PUNCTUATION_RANGES = [
    (0x2000, 0x2040),
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
]

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0x20000, 0x40000),
]


def in_term(data: np.ndarray) -> np.ndarray:
    """Return a mask of term bytes: all except ASCII non-alphanumerics, Latin-1 symbols and other punctuation."""
    mask = is_letter(data) | is_digit(data) | (data >= 0x80)
    mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    mask[_find_chars_in_ranges(data, _PUNCTUATION_RANGES)[:, None] + np.arange(3)] = (
        False
    )
    return mask


def begins_term(data: np.ndarray) -> np.ndarray:
    """Mark a term boundary before and after each character of an unspaced script, making it its own term."""
    starts = _find_chars_in_ranges(data, _UNSPACED_SCRIPT_RANGES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = is_boundary[starts + 3 + (data[starts] >= 0xF0)] = True
    return is_boundary[:-1]


def _find_chars_in_ranges(
    data: np.ndarray, ranges: list[tuple[int, int]]
) -> np.ndarray:
    """Return the byte offsets of the 3- and 4-byte UTF-8 characters that fall in one of the sorted ``ranges``."""
    lead_offsets = np.flatnonzero(data >= 0xE0)
    b0, b1, b2, b3 = (
        data.take(lead_offsets + i, mode="clip").astype(np.int32) & 0x3F
        for i in range(4)
    )
    code_points = (b0 & 0xF) << 12 | b1 << 6 | b2
    code_points = np.where(
        data[lead_offsets] >= 0xF0, code_points << 6 | b3, code_points
    )
    return lead_offsets[
        np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1
    ]


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages with 50% overlap that cover a batch of texts.

    ``words`` holds indices into ``terms``, the sorted hashes of the lowercased words. Passage i starts
    at word ``starts[i]`` of text ``rows[i]``; ``members[i]`` holds its distinct terms, padded with -1.
    """

    terms: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        tokens = WordBatch.of(pc.ascii_lower(texts), in_term, begins_term)
        terms, vocab_to_term = np.unique(
            hash_strings(pc.utf8_lower(tokens.vocabulary)), return_inverse=True
        )
        words = vocab_to_term.astype(np.int32).take(tokens.ids)
        lengths = np.diff(tokens.offsets)
        passage_offsets = lengths_to_offsets(
            np.maximum((lengths - 1) // STRIDE, lengths > 0)
        )
        rows = segment_ids(passage_offsets)
        starts = (np.arange(len(rows)) - passage_offsets[rows]) * STRIDE
        word_positions = (tokens.offsets[rows] + starts)[:, None] + np.arange(
            PASSAGE_WORDS
        )
        members = np.sort(
            words.take(np.minimum(word_positions, tokens.offsets[rows + 1, None] - 1)),
            axis=1,
        )
        members[:, 1:][members[:, 1:] == members[:, :-1]] = -1
        return cls(terms, words, tokens.offsets, rows, starts, members)

    def text_terms(self, row: int) -> np.ndarray:
        """Return the word hashes of one text, in order."""
        return self.terms[self.words[self.offsets[row] : self.offsets[row + 1]]]


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of nonzeros."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]):
            matching_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                matching_rows,
                min(len(matching_rows), len(matching_rows) * length // 1024 + 1),
            ):
                entries = self.offsets[rows, None] + np.arange(length)
                gathered = dense.take(self.columns[entries], axis=0)
                product[rows] = (self.values[entries][:, None] @ gathered)[:, 0]
        return product

    def transposed(self, num_columns: int) -> CsrMatrix:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(num_columns)), kind="stable"
        )
        return CsrMatrix(
            lengths_to_offsets(np.bincount(self.columns, minlength=num_columns)),
            segment_ids(self.offsets)[order],
            self.values[order],
        )

    def gram_product(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where A is this matrix and ``dense`` is tall and skinny."""
        return self.transposed(len(dense)) @ (self @ dense)

    def mass(self) -> float:
        """Return the squared Frobenius norm (the sum of squared entries)."""
        return float(np.square(self.values).sum())


@dataclass(frozen=True)
class TermSpace:
    """The sorted term hashes that form the matrix columns, and the :func:`compute_idf` weights of all terms."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, passages: Passages) -> CsrMatrix:
        """Return the passages' L2-normalised TF-IDF vectors, counting each term once per passage."""
        term_to_column = np.minimum(
            np.searchsorted(self.terms, passages.terms), len(self.terms) - 1
        )
        term_to_column = np.append(
            np.where(self.terms[term_to_column] == passages.terms, term_to_column, -1),
            -1,
        ).astype(np.int32)
        weights = np.append(
            self.idf[passages.terms % _NUM_HASH_BUCKETS], np.float32(0)
        ).take(passages.members)
        columns = term_to_column.take(passages.members)
        entries = np.flatnonzero(columns >= 0)
        rows = entries // PASSAGE_WORDS
        values = (
            weights.take(entries)
            / np.sqrt(np.einsum("ij,ij->i", weights, weights))[rows]
        )
        return CsrMatrix(
            lengths_to_offsets(np.bincount(rows, minlength=len(columns))),
            columns.take(entries),
            values,
        )


@dataclass(frozen=True)
class LatentIndex:
    """Query passages projected onto ``basis``, the leading right singular vectors."""

    space: TermSpace
    basis: np.ndarray
    queries: np.ndarray

    @classmethod
    def fit(
        cls, query_blocks: list[Passages], docs: DataFrame, idf: np.ndarray, rank: int
    ) -> list[LatentIndex]:
        """Fit one index per block of queries in a single pass over all passages of ``docs``.

        The passage matrix A stays on the executors. Only ``A.T @ A @ probe`` is collected, where ``probe`` is a
        tall, skinny matrix spanning the queries' leading directions. The queries are also included as rows of A,
        with the same squared Frobenius norm as all other rows combined.
        """
        spaces = [TermSpace(queries.terms, idf) for queries in query_blocks]
        probes = []
        query_matrices = [
            space.vectors(queries) for space, queries in zip(spaces, query_blocks)
        ]
        for space, query_matrix in zip(spaces, query_matrices):
            shape = len(space.terms), min(rank + _OVERSAMPLING, len(space.terms))
            initial_guess = np.random.default_rng(0).standard_normal(shape, np.float32)
            probes.append(_top_eigenvectors(query_matrix.gram_product, initial_guess))
        sketches = _compute_gram_products(docs, spaces, probes)
        return [
            cls._of_sketch(*args, rank)
            for args in zip(spaces, query_matrices, probes, sketches)
        ]

    @classmethod
    def _of_sketch(
        cls,
        space: TermSpace,
        query_matrix: CsrMatrix,
        probe: np.ndarray,
        sketch: np.ndarray,
        rank: int,
    ) -> LatentIndex:
        """Build an index from a sketch of the corpus's Gram matrix ``A.T @ A``.

        The Gram matrix is replaced by its Nystrom approximation, ``factor @ factor.T`` (Tropp et al. 2017).
        """
        eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
        is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
        factor = sketch @ (
            eigenvectors[:, is_significant]
            * np.sqrt(query_matrix.mass() / eigenvalues[is_significant])
        )
        basis = _top_eigenvectors(
            lambda x: query_matrix.gram_product(x) + factor @ (factor.T @ x), probe
        )
        basis = np.ascontiguousarray(basis[:, :rank])
        latent = query_matrix @ basis
        return cls(
            space,
            basis,
            latent / np.maximum(np.square(latent).sum(axis=1, keepdims=True), 1e-12),
        )

    def search(
        self, passages: Passages, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (passage, query) index pairs with an estimated cosine similarity of at least ``min_cosine``.

        The latent-space estimate is scaled so that a query scores 1 against itself despite the rank truncation.
        """
        latent = self.space.vectors(passages) @ self.basis
        matches = [np.empty(0, np.int64)]
        for start in range(0, len(latent), _ROWS_PER_BATCH):
            cosines = latent[start : start + _ROWS_PER_BATCH] @ self.queries.T
            matches.append(
                np.flatnonzero(cosines >= min_cosine) + start * len(self.queries)
            )
        return np.divmod(np.concatenate(matches), len(self.queries))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the IDF of each hash bucket as log(1 + total passages / passages containing the term)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra bucket at the end holds the total passage count.
        counts = np.zeros(_NUM_HASH_BUCKETS + 1, np.int64)
        for passages in _iter_passages(batches):
            np.add.at(
                counts,
                passages.terms % _NUM_HASH_BUCKETS,
                np.bincount(passages.members.ravel() + 1)[1:],
            )
            counts[_NUM_HASH_BUCKETS] += len(passages.rows)
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "slot BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_NUM_HASH_BUCKETS + 1)
    counts[totals["slot"].to_numpy()] += totals["n"].to_numpy()
    return np.log1p(counts[_NUM_HASH_BUCKETS] / counts[:_NUM_HASH_BUCKETS]).astype(
        np.float32
    )


def _iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
    return (Passages.of(texts) for _, texts in iter_text_blocks(batches))


def _top_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], initial_guess: np.ndarray
) -> np.ndarray:
    """Find a symmetric matrix's leading eigenvectors by subspace iteration (Halko, Martinsson and Tropp 2011)."""
    product = initial_guess
    for _ in range(_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = matmul(basis)
    return basis @ np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1].copy()


def _compute_gram_products(
    docs: DataFrame, spaces: list[TermSpace], probes: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute ``A.T @ A @ probe`` divided by A's squared norm for each space, where A has one row per passage."""
    get_space_probes = cache_per_worker(
        docs.sparkSession, lambda: list(zip(spaces, probes))
    )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = [np.zeros_like(probe) for _, probe in get_space_probes()]
        squared_norms = np.zeros(len(products))
        for passages in _iter_passages(batches):
            for block, (space, probe) in enumerate(get_space_probes()):
                matrix = space.vectors(passages)
                products[block] += matrix.gram_product(probe)
                squared_norms[block] += matrix.mass()
        for block in np.flatnonzero(squared_norms):
            flat = products[block].ravel()
            starts = np.arange(0, len(flat), _TERMS_PER_PART * products[block].shape[1])
            block_ids, squared_norm = (
                np.full(len(starts), value) for value in (block, squared_norms[block])
            )
            yield pa.record_batch(
                [
                    block_ids,
                    starts,
                    lists(np.append(starts, len(flat)), flat),
                    squared_norm,
                ],
                column_names,
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block, start, product, squared_norm in iter_kernel_inputs(batches):
            totals[block, start] = totals.get((block, start), 0) + np.append(
                product, squared_norm
            )
        for (block, start), total in totals.items():
            product = lists([0, len(total) - 1], total[:-1].astype(np.float32))
            yield pa.record_batch([[block], [start], product, total[-1:]], column_names)

    # A task's output size doesn't depend on how much it reads, so use only a few tasks per core.
    num_tasks = _TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    fields = {
        "block": "BIGINT",
        "start": "BIGINT",
        "product": "ARRAY<FLOAT>",
        "mass": "DOUBLE",
    }
    column_names = list(fields)
    schema = ", ".join(map(" ".join, fields.items()))
    partials = (
        docs.select("text").coalesce(num_tasks).mapInArrow(compute_partials, schema)
    )
    summed = (
        partials.repartition("block", "start")
        .mapInArrow(sum_partials, schema)
        .toArrow()
    )
    sketches = [np.zeros_like(probe) for probe in probes]
    for block, start, product, squared_norm in iter_kernel_inputs(summed.to_batches()):
        sketches[block].flat[start : start + len(product)] = product / squared_norm
    return sketches

"""Find documents that contain a benchmark item, verbatim or paraphrased.

Every passage of every document is searched against the benchmark in a :class:`LatentIndex`. A short
excerpt may carry too little weight in its passage, so every word n-gram is also looked up exactly. Around
each hit, the item is aligned with the document by word-level longest common subsequence (LCS), and the
document is checked for the item's answer. Matching ignores case and punctuation, and in scripts
without spaces each character counts as a word. Document text is never shuffled during the search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.arrays import ranges
from foldgrade.llm.frames import (
    join_document_results,
    document_key,
    make_text_udf,
    unused_column_name,
)
from foldgrade.llm.latent_index import PASSAGE_WORDS, LatentIndex, Passages, compute_idf
from foldgrade.operators.skew import with_running_total
from foldgrade.session import materialize_table, cache_per_worker

_MATCH_SCHEMA = "STRUCT<item_id: BIGINT, overlap: DOUBLE, has_answer: BOOLEAN>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate retrieval.

    Term weights, the SVD and the search all cover every document. The benchmark is split into blocks of about
    ``block_bytes``, each with its own SVD; blocks with many more than ``2 * rank`` items produce many false
    positive candidates. Each pass over the corpus tokenises every text once and fits or searches
    ``blocks_per_pass`` blocks, which limits the broadcast size to about 8 MB per block.
    """

    rank: int = 192
    min_cosine: float = 0.3
    block_bytes: int = 96 << 10
    blocks_per_pass: int = 16


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching an item against a document window about 1.5 times its length.

    A window matches if the LCS covers ``min_overlap`` of the item's words, if it contains the answer
    verbatim and ``min_overlap_with_answer`` of the question, or if it contains ``min_run`` consecutive words
    of the item. If an item has no answer, its last ``answer_words`` words are used as the answer. For items
    with fewer than ``min_words_to_vary`` words, partial matches are indistinguishable from chance, so they
    must match exactly and in full. There is no minimum item length.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    answer_words: int = 4
    min_words_to_vary: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Search the full text of each row of ``docs`` and return its ``doc_id``, ``version`` and ``matches``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Each match holds the ``item_id``, the
    fraction of the item's words in the LCS (``overlap``) and ``has_answer``; matches are sorted by item. Null
    and empty texts on either side never match, and an empty benchmark gives no matches. Duplicate items count
    once. Thresholds are inclusive. Other columns are ignored, and empty input gives empty output.
    Texts are never truncated, and searching one needs tens of times its size in worker memory.
    """
    keys_df = docs.select(F.struct(*document_key()).alias("key"))
    joined_df = keys_df.join(
        _match_documents(docs, benchmark, config, criteria), "key", "left"
    )
    return joined_df.selectExpr("key.*", "coalesce(matches, array()) AS matches")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_leaks` finds no match, keeping all columns."""
    leaked_df = _match_documents(docs, benchmark, config, criteria).select("key.*")
    keep_col = unused_column_name(docs)
    return (
        join_document_results(
            docs, leaked_df, F.struct(F.isnull("version").alias(keep_col))
        )
        .filter(F.col(keep_col))
        .drop(keep_col)
    )


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, criteria: MatchCriteria
) -> DataFrame:
    """Return ``key`` and ``matches``, merged across benchmark blocks, for each document with a match."""
    spark = docs.sparkSession
    key = F.struct(*document_key()).alias("key")
    idf = compute_idf(docs)
    matches_df = docs.select(
        key, F.lit(None).cast(_MATCH_SCHEMA).alias("match")
    ).filter("false")
    blocks = (
        _read_items(block, criteria)
        for block in _iter_benchmark_blocks(benchmark, config.block_bytes)
    )
    non_empty_blocks = (block for block in blocks if len(block[0].rows))
    while block_batch := list(islice(non_empty_blocks, config.blocks_per_pass)):
        indexes = LatentIndex.fit(
            [queries for queries, _ in block_batch], docs, idf, config.rank
        )
        matchers = [
            BenchmarkMatcher(index, *block, config, criteria)
            for index, block in zip(indexes, block_batch)
        ]
        match_col = F.explode(_build_matches_column(spark, matchers)).alias("match")
        matches_df = matches_df.unionByName(
            materialize_table(docs.select(key, match_col))
        )
    return materialize_table(
        matches_df.groupBy("key").agg(
            F.expr("sort_array(collect_set(match)) AS matches")
        )
    )


def _build_matches_column(
    spark: SparkSession, matchers: list[BenchmarkMatcher]
) -> Column:
    """Build an array column of all matches that ``matchers`` find in the ``text`` column."""
    get_matchers = cache_per_worker(spark, lambda: matchers)
    arrow_type = pa.list_(
        pa.struct(
            {"item_id": pa.int64(), "overlap": pa.float64(), "has_answer": pa.bool_()}
        )
    )

    def match_batch(texts: pa.Array) -> pa.Array:
        passages = Passages.of(texts)
        matches_by_row = [[] for _ in range(len(texts))]
        for matcher in get_matchers():
            for row, match in matcher.matches(passages):
                matches_by_row[row].append(match)
        return pa.array(matches_by_row, arrow_type)

    return make_text_udf(match_batch, f"ARRAY<{_MATCH_SCHEMA}>")("text")


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item as word hashes: the question followed by the answer."""

    item_id: int | None
    words: tuple[int, ...]
    question_length: int

    @cached_property
    def places(self) -> dict[int, int]:
        """A mapping from each word to a bitmask of its positions in the item."""
        position_masks = defaultdict(int)
        for position, word in enumerate(self.words):
            position_masks[word] |= 1 << position
        return dict(position_masks)

    def common_words(self, window: Iterable[int]) -> tuple[int, int]:
        """Return the LCS lengths of ``window`` with the item and with its question (bit-parallel, Hyyrö 2004)."""
        row = full_mask = (1 << len(self.words)) - 1
        for mask in filter(None, map(self.places.get, window)):
            row = ((row + (row & mask)) | (row & ~mask)) & full_mask
        return (full_mask & ~row).bit_count(), (
            (1 << self.question_length) - 1 & ~row
        ).bit_count()

    def match(
        self, window: Sequence[int], criteria: MatchCriteria
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if ``window`` matches this item, otherwise None."""
        if len(self.words) < criteria.min_words_to_vary:
            return (
                (1.0, True)
                if self.words in _iter_ngrams(window, len(self.words))
                else None
            )
        item_lcs, question_lcs = self.common_words(window)
        overlap = item_lcs / len(self.words)
        has_question = (
            question_lcs >= criteria.min_overlap_with_answer * self.question_length
        )
        is_copy = overlap >= criteria.min_overlap or (
            item_lcs >= criteria.min_run
            and not set(_iter_ngrams(self.words, criteria.min_run)).isdisjoint(
                _iter_ngrams(window, criteria.min_run)
            )
        )
        if not (is_copy or has_question):
            return None
        answer = self.words[self.question_length :]
        has_answer = answer in _iter_ngrams(window, len(answer))
        return (overlap, has_answer) if is_copy or has_answer else None


@dataclass(frozen=True)
class NgramIndex:
    """Sorted ``hashes`` of the items' ``length``-word n-grams, each with its item index and start position."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, queries: Passages, length: int, item_mask: np.ndarray) -> NgramIndex:
        """Index the items selected by ``item_mask``."""
        hashes, items, starts = _hash_ngrams(queries, length)
        # Deduplicate on (hash, item). One start is enough, since the windows around a hit are longer than the item.
        _, first_indices = np.unique(
            np.rec.fromarrays([hashes, items]), return_index=True
        )
        first_indices = first_indices[item_mask[items[first_indices]]]
        return cls(
            length, hashes[first_indices], items[first_indices], starts[first_indices]
        )

    def search(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Return the text row, item index and estimated item start for every n-gram a text shares with an item."""
        hashes, rows, starts = _hash_ngrams(passages, self.length)
        matched = np.flatnonzero(pc.is_in(hashes, pa.array(self.hashes)))
        left, right = (
            self.hashes.searchsorted(hashes[matched], side)
            for side in ("left", "right")
        )
        hits = np.repeat(matched, right - left)
        entries = ranges(left, right - left)
        estimated_starts = starts[hits] - self.starts[entries]
        return zip(
            rows[hits].tolist(), self.items[entries].tolist(), estimated_starts.tolist()
        )


@dataclass(frozen=True)
class BenchmarkMatcher:
    """Searches texts for the items in one benchmark block and verifies the candidates."""

    index: LatentIndex
    queries: Passages
    items: list[BenchmarkItem]
    search: SearchConfig
    evidence: MatchCriteria

    @cached_property
    def runs(self) -> list[NgramIndex]:
        """Indexes of the n-grams that suffice for a match: ``min_run`` words, or the whole item if shorter."""
        lengths = np.minimum(np.diff(self.queries.offsets), self.evidence.min_run)
        return [
            NgramIndex.of(self.queries, length, lengths == length)
            for length in np.unique(lengths[lengths > 0])
        ]

    def matches(self, passages: Passages) -> Iterator[tuple[int, tuple]]:
        """Yield ``(row, match)`` for each verified match, where ``row`` is the index of the text."""
        passage_ids, query_ids = self.index.search(passages, self.search.min_cosine)
        # The item start position implied by each hit, grouped by text row and then by item.
        candidate_starts = defaultdict(lambda: defaultdict(set))
        estimated_starts = passages.starts[passage_ids] - self.queries.starts[query_ids]
        for row, item_index, start in zip(
            passages.rows[passage_ids].tolist(),
            self.queries.rows[query_ids].tolist(),
            estimated_starts.tolist(),
        ):
            candidate_starts[row][item_index].add(start)
        for row, item_index, start in (
            hit for index in self.runs for hit in index.search(passages)
        ):
            candidate_starts[row][item_index].add(start)
        for row, starts_by_item in candidate_starts.items():
            words = passages.text_terms(row).tolist()
            for item_index in sorted(starts_by_item):
                if best_match := self._verify(
                    self.items[item_index], words, starts_by_item[item_index]
                ):
                    yield row, (self.items[item_index].item_id, *best_match)

    def _verify(
        self, item: BenchmarkItem, words: list[int], starts: set[int]
    ) -> tuple[float, bool] | None:
        """Return the best match among the sliding windows around ``starts``, or None."""
        length = len(item.words)
        stride = max(length // 4, 1)
        window_indices = {
            i
            for start in starts
            for i in range(
                max(start - PASSAGE_WORDS - length // 2, 0) // stride,
                max(start + PASSAGE_WORDS, 0) // stride + 1,
            )
        }
        windows = (
            words[i * stride : (i + 1) * stride + 3 * length // 2]
            for i in window_indices
        )
        return max(
            filter(None, (item.match(window, self.evidence) for window in windows)),
            default=None,
        )


def _iter_ngrams(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(length)))


def _hash_ngrams(
    passages: Passages, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text row and start of every ``length``-word n-gram. The hash ignores word order."""
    counts = np.maximum(np.diff(passages.offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    positions = ranges(passages.offsets[:-1], counts)
    prefix_sums = np.append(np.uint64(0), np.cumsum(passages.terms[passages.words]))
    return (
        prefix_sums[positions + length] - prefix_sums[positions],
        rows,
        positions - passages.offsets[rows],
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in sorted order, in blocks that exceed ``block_bytes`` by at most one item."""
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "NULL"
    items_df = benchmark.filter("text IS NOT NULL").selectExpr(
        "bigint(item_id) AS item_id",
        f"concat_ws(' ', text, {answer_expr}) AS text",
        f"coalesce({answer_expr}, '') AS answer",
    )
    deduplicated_df = items_df.distinct().withColumn("benchmark", F.lit(0))
    offsets_df = with_running_total(
        deduplicated_df, ["benchmark"], items_df.columns, "octet_length(text)"
    )
    items_df = materialize_table(
        offsets_df.selectExpr(*items_df.columns, f"below DIV {block_bytes:d} AS block")
    )
    for block_id in range((items_df.agg(F.max("block")).first()[0] or 0) + 1):
        yield items_df.filter(F.col("block") == block_id).toArrow().sort_by("item_id")


def _read_items(
    block: pa.Table, criteria: MatchCriteria
) -> tuple[Passages, list[BenchmarkItem]]:
    queries, answers = (
        Passages.of(block[name].combine_chunks()) for name in ("text", "answer")
    )
    items = []
    for row, item_id in enumerate(block["item_id"].to_pylist()):
        words = tuple(queries.text_terms(row).tolist())
        items.append(
            BenchmarkItem(
                item_id,
                words,
                max(
                    len(words)
                    - (len(answers.text_terms(row)) or criteria.answer_words),
                    0,
                ),
            )
        )
    return queries, items

"""Convert documents to sets of word shingles, and compress those sets into globally ordered elements.

Shingles that occur in exactly the same sets are interchangeable, so they are merged into one *element*
weighted by the number of merged shingles. A near-duplicate then needs a few elements instead of thousands
of shingles, and all overlaps remain exact. Shingles, sets and elements are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import (
    WordBatch,
    flat,
    hash_strings,
    lists,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
)
from foldgrade.llm.frames import BLOCK_ROWS, iter_text_blocks

# A posting is a (shingle, set) pair. It takes 8 bytes in the shuffle and about ten times that in task memory.
POSTINGS_PER_BUCKET = 2_000_000

# Maximum number of buckets a task processes, one at a time (about 1 GB of shuffle data).
_BUCKETS_PER_TASK = 64

# A posting packs the shingle's low 48 bits with its set index. The shingle's high bits select the bucket.
_SET_BITS = (BLOCK_ROWS - 1).bit_length()
_SET_MASK = np.uint64(2**_SET_BITS - 1)
_BLOCK_BYTES = 8 << 20

# A shingle is a hot-key candidate if it occurs in at least this many sets of one block. A hot shingle must
# also account for over a millionth of all postings, which keeps the number of hot shingles under a million.
_HOT_SHINGLE_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a block of texts. ``node`` is the sum of a set's hashes, so duplicates share a node ID."""

    shingles: np.ndarray
    offsets: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> ShingleSets:
        """Lowercase ASCII letters and hash all word n-grams. A text under ``ngram_size`` words is one shingle."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.ids]
        ngram_hashes = [word_hashes]
        for shift in range(1, ngram_size):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            length = max(min(ngram_size, end - start), 1)
            sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
        shingles = mix64(np.concatenate(sets))
        offsets = lengths_to_offsets([len(hashes) for hashes in sets])
        return cls(
            shingles,
            offsets,
            np.diff(lengths_to_offsets(shingles.view(np.int64))[offsets]),
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the sets and return their shingles, with the row index of each shingle's set."""
        is_first = np.zeros(len(self.nodes), bool)
        is_first[np.unique(self.nodes, return_index=True)[1]] = True
        rows = segment_ids(self.offsets)
        keep_mask = is_first[rows]
        return self.shingles[keep_mask], rows[keep_mask]


def summarise_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Replace ``text`` in each row of ``docs`` with the ``node`` and ``size`` of its shingle set.

    On the first row of each block, ``crowded`` lists the block's hot-shingle candidates and their counts.
    """
    passthrough_schema = docs.drop("text").schema

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, sets in _iter_shingle_blocks(batches, ngram_size):
            shingles, counts = np.unique(
                sets.postings()[0].view(np.int64), return_counts=True
            )
            is_frequent = counts >= _HOT_SHINGLE_THRESHOLD
            candidates = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "n"]
            )
            candidate_lists = lists(
                np.minimum(np.arange(len(block) + 1), 1) * len(candidates), candidates
            )
            columns = [
                *block.select(passthrough_schema.names).columns,
                sets.nodes,
                np.diff(sets.offsets),
                candidate_lists,
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_schema.names, "node", "size", "crowded"]
            )

    summary_ddl = (
        "node BIGINT, size BIGINT, crowded ARRAY<STRUCT<shingle: BIGINT, n: BIGINT>>"
    )
    return docs.mapInArrow(
        summarise_batches, f"{passthrough_schema.toNullable().toDDL()}, {summary_ddl}"
    )


def find_shared_elements(
    docs: DataFrame,
    summary: DataFrame,
    ngram_size: int,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return ``node``, ``frequency``, ``element`` and ``weight`` for shingles that occur in multiple sets.

    The weight of a (set, element) pair may be split across rows. Postings are shuffled into buckets of bounded
    size. To avoid skew, each hot shingle is salted across all buckets and remains a separate element.
    """
    total_postings = summary.agg(F.sum("size")).first()[0] or 0
    num_buckets = total_postings // postings_per_bucket + 1
    counts = (
        summary.select(F.inline("crowded"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    hot_table = counts.filter(
        F.col("n") > max(postings_per_bucket // 8, total_postings // _MAX_HOT_SHINGLES)
    ).toArrow()
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_table)

    def lookup_hot_indices(shingles: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(shingles.view(np.int64), hot_broadcast.value["shingle"])
            .fill_null(-1)
            .to_numpy()
        )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_blocks(batches, ngram_size):
            shingles, rows = sets.postings()
            bucket_ids = ((shingles >> 32) * np.uint64(num_buckets) >> 32).astype(
                np.int64
            )
            if len(hot_broadcast.value):
                # Salt hot postings by set into a second bucket range, replacing each hash with its hot table index.
                is_hot = (hot_indices := lookup_hot_indices(shingles)) >= 0
                bucket_ids[is_hot] = (
                    num_buckets
                    + sets.nodes[rows[is_hot]] * (hot_indices[is_hot] | 1) % num_buckets
                )
                shingles[is_hot] = hot_indices[is_hot]
            yield _pack_postings_by_bucket(bucket_ids, shingles, rows, sets.nodes)

    def build_elements(key: tuple, bucket_table: pa.Table) -> pa.Table:
        shingles, node_indices, nodes = _distinct_postings(bucket_table)
        if key[0].as_py() < num_buckets:
            return _merge_equivalent_shingles(shingles, node_indices, nodes)
        hot_rows = hot_broadcast.value.take(shingles)
        return _make_elements_table(
            nodes[node_indices],
            hot_rows["n"],
            hot_rows["shingle"],
            np.ones(len(hot_rows), np.int64),
        )

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_buckets, shuffle_partitions), num_buckets // _BUCKETS_PER_TASK + 1
    )
    bucket_schema = "bucket BIGINT, postings ARRAY<BIGINT>, nodes ARRAY<BIGINT>"
    return (
        docs.select("text")
        .mapInArrow(bucket_postings, bucket_schema)
        .withColumn("bucket", F.col("bucket").cast("int"))
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            build_elements,
            "node BIGINT, frequency BIGINT, element BIGINT, weight BIGINT",
        )
    )


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], ngram_size: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    return (
        (block, ShingleSets.of(texts, ngram_size))
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES)
    )


def _pack_postings_by_bucket(
    bucket_ids: np.ndarray, shingles: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its packed postings and the node IDs that their set indices refer to."""
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    bucket_ids = order >> 32
    order = order & 0xFFFFFFFF
    bucket_offsets = run_offsets(bucket_ids)
    set_offsets = run_offsets(bucket_ids << 32 | rows[order])
    node_offsets = np.searchsorted(set_offsets, bucket_offsets)
    set_indices = segment_ids(set_offsets) - np.repeat(
        node_offsets[:-1], np.diff(bucket_offsets)
    )
    postings = shingles[order].view(np.int64) << _SET_BITS | set_indices
    columns = [
        bucket_ids[bucket_offsets[:-1]],
        lists(bucket_offsets, postings),
        lists(node_offsets, nodes[rows[order[set_offsets[:-1]]]]),
    ]
    return pa.record_batch(columns, names=["bucket", "postings", "nodes"])


def _distinct_postings(
    bucket_table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate a bucket's postings. Return the sorted shingles, their node indices and the node IDs."""
    postings, offsets = flat(bucket_table["postings"])
    all_nodes, node_offsets = flat(bucket_table["nodes"])
    nodes, inverse = np.unique(all_nodes, return_inverse=True)
    postings = postings.view(np.uint64)
    node_indices = inverse[
        np.repeat(node_offsets[:-1], np.diff(offsets))
        + (postings & _SET_MASK).view(np.int64)
    ]
    order = np.argsort(postings)
    shingles = postings[order] >> _SET_BITS
    pairs = np.sort(segment_ids(run_offsets(shingles)) << 32 | node_indices[order])
    distinct_indices = run_offsets(pairs)[:-1]
    return shingles[distinct_indices], pairs[distinct_indices] & 0xFFFFFFFF, nodes


def _merge_equivalent_shingles(
    shingles: np.ndarray, node_indices: np.ndarray, nodes: np.ndarray
) -> pa.Table:
    """Key each shared shingle by a hash of the sets that contain it, and count shingles per set and key."""
    offsets = run_offsets(shingles)
    frequency = np.diff(offsets)
    signatures = np.diff(
        lengths_to_offsets(mix64(nodes.view(np.uint64)).view(np.int64)[node_indices])[
            offsets
        ]
    )
    is_shared = frequency > 1
    elements, first_idx, element_idx = np.unique(
        signatures[is_shared], return_index=True, return_inverse=True
    )
    pairs = node_indices[np.repeat(is_shared, frequency)] << 32 | np.repeat(
        element_idx, frequency[is_shared]
    )
    pairs, weights = np.unique(pairs, return_counts=True)
    element_idx = pairs & 0xFFFFFFFF
    return _make_elements_table(
        nodes[pairs >> 32],
        frequency[is_shared][first_idx][element_idx],
        elements[element_idx],
        weights,
    )


def _make_elements_table(*columns) -> pa.Table:
    return pa.table(list(columns), names=["node", "frequency", "element", "weight"])

"""Assign node ids in a trie over any number of distinct words, without hashing.

The words are range-partitioned at a few sampled strings, the *boundaries*. Any prefix shared by two ranges
is also a prefix of a boundary between them. The small *boundary trie* is therefore assigned ids once, and
every other node belongs to exactly one range, which assigns its ids independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import (
    lists,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
    strings_to_bytes,
)
from foldgrade.session import cache_per_worker

# Each character needs about 100 bytes of memory in the task that assigns its node id.
LETTERS_PER_RANGE = 2_000_000

# These limits cap the sample at 64 MB of Latin text. Past the maximum range count, ranges grow instead.
_MAX_RANGES = 30_000
_SAMPLES_PER_RANGE = 32
_MAX_BOUNDARY_LENGTH = 64

# A node id stores its 1-based range index above this many bits. Boundary trie nodes use 0 there; the root id is 0.
_RANGE_SHIFT = 40


@dataclass(frozen=True)
class TriePaths:
    """A trie over sorted words. Character i of the concatenated words maps to node ``nodes[i]``.

    A node's id is the index of the first character that maps to it. ``offsets`` delimits the words.
    """

    nodes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> TriePaths:
        """Build the trie. Each word reuses the previous word's nodes for their common prefix and adds the rest."""
        chars = np.frombuffer(
            strings_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(chars))
        word_indices = segment_ids(offsets)
        prev_word_pos = positions - np.append(0, lengths[:-1])[word_indices]
        mismatches = lengths_to_offsets(
            (prev_word_pos >= offsets[word_indices]) | (chars[prev_word_pos] != chars)
        )
        nodes = np.where(
            mismatches[1:] == mismatches[offsets[word_indices]],
            prev_word_pos,
            positions,
        )
        while not np.array_equal(next_nodes := nodes[nodes], nodes):
            nodes = next_nodes
        return cls(nodes, offsets)

    def of_word(self, word_index: int) -> np.ndarray:
        """Return the node ids on a word's path, excluding the root."""
        return self.nodes[self.offsets[word_index] : self.offsets[word_index + 1]]


def with_shared_paths(
    words: DataFrame,
    text_expr: str,
    path_col: str,
    letters_per_range: int = LETTERS_PER_RANGE,
) -> DataFrame:
    """Add trie paths for the distinct strings produced by the SQL expression ``text_expr``.

    ``path_col`` holds each word's node ids from the root, covering at least the longest prefix it shares with
    another word. ``{path_col}_order`` is an integer with the same sort order as the string. ``words`` is
    scanned three times.
    """
    boundaries = _sample_range_boundaries(
        words.selectExpr(f"{text_expr} AS spelling"), letters_per_range
    )
    get_index = cache_per_worker(
        words.sparkSession,
        lambda: (boundaries, TriePaths.of(pa.array(boundaries, pa.string()))),
    )

    def find_range_ids(texts: pa.Array) -> pa.Array:
        next_boundary = get_index()[0].searchsorted(
            texts.to_numpy(zero_copy_only=False), "right"
        )
        return pa.array(next_boundary - 1, pa.int32())

    def assign_node_ids(key: tuple, table: pa.Table) -> pa.Table:
        range_id = key[0].as_py()
        table = table.sort_by("spelling")
        first_id = (range_id + 1) << _RANGE_SHIFT
        paths = _assign_range_node_ids(
            table["spelling"].combine_chunks(), first_id, range_id, *get_index()
        )
        table = table.drop_columns(["spelling", "stretch"]).append_column(
            path_col, paths
        )
        return table.append_column(
            f"{path_col}_order", pa.array(first_id + np.arange(len(table)))
        )

    with_text = words.selectExpr("*", f"{text_expr} AS spelling")
    with_range = with_text.withColumn(
        "stretch", F.arrow_udf(find_range_ids, "INT")("spelling")
    )
    schema = f"{words.schema.toNullable().toDDL()}, {path_col} ARRAY<BIGINT>, {path_col}_order BIGINT"
    return (
        with_range.repartitionById(len(boundaries), "stretch")
        .groupBy("stretch")
        .applyInArrow(assign_node_ids, schema)
    )


def _sample_range_boundaries(words: DataFrame, letters_per_range: int) -> np.ndarray:
    """Sample each range's lower bound, starting with the empty string. The bounds only control partitioning."""
    n_words, n_chars = words.selectExpr(
        "count(*)", "coalesce(sum(length(spelling)), 0)"
    ).first()
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(n_chars // letters_per_range + 1, parallelism), _MAX_RANGES)
    sampled_df = words.filter(
        f"pmod(xxhash64(spelling), {n_words // (n_ranges * _SAMPLES_PER_RANGE) + 1}) = 0"
    )
    sample = sorted(
        sampled_df.selectExpr(f"left(spelling, {_MAX_BOUNDARY_LENGTH})")
        .toArrow()[0]
        .to_pylist()
    )
    step = len(sample) // n_ranges + 1
    return np.array(sorted({"", *sample[step::step]}), object)


def _assign_range_node_ids(
    words: pa.Array,
    first_id: int,
    range_id: int,
    boundaries: np.ndarray,
    boundary_trie: TriePaths,
) -> pa.Array:
    """Return the shared-prefix paths of one range's sorted ``words``. Range-local node ids start at ``first_id``."""
    lower, upper = (
        pa.array(boundaries[i : i + 1], words.type) for i in (range_id, range_id + 1)
    )
    paths = TriePaths.of(pa.concat_arrays([lower, words, upper]))
    node_ids = first_id + np.arange(len(paths.nodes))
    node_ids[paths.of_word(0)] = 1 + boundary_trie.of_word(range_id)
    if len(upper):
        node_ids[paths.of_word(len(words) + 1)] = 1 + boundary_trie.of_word(
            range_id + 1
        )
    word_slice = slice(1, len(words) + 1)
    depths = segment_sums(np.bincount(paths.nodes)[paths.nodes] > 1, paths.offsets)[
        word_slice
    ]
    nodes = node_ids[paths.nodes[ranges(paths.offsets[word_slice], depths)]]
    return lists(
        lengths_to_offsets(depths + 1),
        np.insert(nodes, lengths_to_offsets(depths)[:-1], 0),
    )

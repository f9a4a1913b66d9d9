"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

:func:`chunk_documents` tokenizes and chunks, :func:`pack` assigns each chunk a sequence and offset, and
:func:`assemble_sequences` builds the sequences. A single global :class:`PackingPlan` covers all chunks, so
packing efficiency is independent of the partition count. Only the length histogram is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import lengths_to_offsets, segment_ids, packed_ids
from foldgrade.llm.frames import (
    iter_text_blocks,
    unused_column_name,
    with_struct_fields,
)
from foldgrade.llm.packing_plan import PackingPlan
from foldgrade.llm.token_encoder import TokenEncoder
from foldgrade.operators.keys import broadcast_if_small, checkpoint_with_size
from foldgrade.session import materialize_table, cache_per_worker, create_small_df

CAPACITY = 2_048

# Target number of rows per window partition (slice) when ranking items of the same length.
ITEMS_PER_SLICE = 20_000


def chunk_documents(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split the result into chunks of ``capacity`` tokens.

    Only a document's last chunk may be shorter. Output columns are ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length``, and ``ids`` (little-endian uint32 values).
    A null or empty text yields one chunk containing only the EOS token. Duplicate rows and rows with a null
    ``doc_id`` are chunked like any other, extra columns are ignored, and empty input yields no rows. Each
    text is encoded in full regardless of length, which needs worker memory of tens of times its size.
    """
    get_encoder = cache_per_worker(docs.sparkSession, encoder.on_worker)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            ids, token_offsets = get_encoder().encode(texts)
            doc_chunk_offsets = lengths_to_offsets(
                -(-np.diff(token_offsets) // capacity)
            )
            doc_indices = segment_ids(doc_chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            chunk_bounds = np.append(
                token_offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            packed = packed_ids(chunk_bounds, ids)
            columns = [
                block["doc_id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * capacity,
                np.diff(chunk_bounds),
            ]
            yield pa.record_batch(
                [*columns, packed], names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack(
    items: DataFrame, capacity: int = CAPACITY, items_per_slice: int = ITEMS_PER_SLICE
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Sequence IDs are consecutive from 0, and each sequence is filled contiguously from offset 0. Rows whose
    length is null or outside 1 to ``capacity`` get nulls. Duplicate rows are all packed, and empty input
    yields no rows. Rows of equal length are ordered by hash, so assignments are independent of partitioning
    unless duplicates overflow a slice. Other columns pass through and are shuffled once; existing
    ``sequence_id`` or ``offset`` columns are overwritten.
    """
    is_valid_length = F.col("length").between(1, capacity)
    sized_df = materialize_table(
        items.select(
            F.struct("*").alias("item"),
            F.when(is_valid_length, F.col("length"))
            .otherwise(0)
            .cast("int")
            .alias("size"),
            F.xxhash64("*").alias("draw"),
        )
    )
    # Safe to collect: there is at most one row per length.
    size_counts = dict(sized_df.groupBy("size").count().collect())
    get_plan = cache_per_worker(
        items.sparkSession, lambda: PackingPlan(size_counts | {0: 0}, capacity)
    )

    def locate(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes = sizes.to_numpy()
        positions = np.zeros((2, len(ranks)), np.int64)
        positions[:, sizes > 0] = get_plan().locate(
            sizes[sizes > 0], ranks.to_numpy()[sizes > 0]
        )
        return pa.StructArray.from_arrays(
            list(positions), ["sequence_id", "offset"], mask=pa.array(sizes == 0)
        )

    position = F.arrow_udf(locate, "sequence_id BIGINT, offset BIGINT")("size", "rank")
    temp_col = unused_column_name(items)
    packed_df = _rank_within_size(sized_df, size_counts, items_per_slice).select(
        "item.*", position.alias(temp_col)
    )
    return with_struct_fields(packed_df, F.col(temp_col)).drop(temp_col)


def _rank_within_size(
    df: DataFrame, size_counts: dict[int, int], items_per_slice: int
) -> DataFrame:
    """Add each row's zero-based ``rank`` among rows of the same ``size``.

    Sizes can be heavily skewed towards full chunks, so each size is salted into slices that are ranked
    separately and offset by a running total of slice counts. Duplicate rows share a hash (``draw``), so
    slices that they overflow are salted again by each row's physical position in the table.
    """
    slices_per_size = [
        (size, count // items_per_slice + 1) for size, count in size_counts.items()
    ]
    with_slices_df = df.selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
    ).join(
        F.broadcast(
            create_small_df(df.sparkSession, slices_per_size, "size INT, slices BIGINT")
        ),
        "size",
    )
    salted_df = with_slices_df.withColumn("slice", F.expr("pmod(draw, slices)"))
    skewed_df = (
        salted_df.groupBy("size", "slice")
        .count()
        .filter(F.col("count") > 2 * items_per_slice)
    )
    skewed_df, skewed_size = checkpoint_with_size(skewed_df)
    if skewed_size:
        flagged_df = salted_df.join(
            broadcast_if_small(skewed_df, skewed_size), ["size", "slice"], "left"
        )
        salted_df = flagged_df.withColumn(
            "slice", F.expr("IF(count IS NULL, slice, pmod(place, slices))")
        )
    slice_offsets_df = (
        salted_df.groupBy("size", "slice")
        .count()
        .selectExpr(
            "size",
            "slice",
            "sum(count) OVER (PARTITION BY size ORDER BY slice) - count AS before",
        )
    )
    rank_in_slice = (
        "row_number() OVER (PARTITION BY size, slice ORDER BY draw, place) - 1"
    )
    joined_df = salted_df.join(slice_offsets_df.hint("merge"), ["size", "slice"])
    return joined_df.selectExpr("item", "size", f"before + {rank_in_slice} AS rank")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``n_tokens`` and unpadded ``ids``.

    ``segments`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``piece`` for attention masking.
    """
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS own"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(own.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "transform(own, one -> struct(one.offset, one.length, one.doc_id, one.piece)) AS segments",
        )
    )

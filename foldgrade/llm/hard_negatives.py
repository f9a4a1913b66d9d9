"""Mine hard negatives for contrastive training: rows with another label that score high, but below a positive.

A negative that scores about as high as the positive is probably mislabelled, and one far below gives no
training signal, so each positive's score defines a score window. The search is exact. Anchors are processed
in bounded blocks, each indexed as an :class:`AnchorTree`. The searched rows are not shuffled and each task
emits only its top-k candidates, so skewed labels and duplicate vectors are safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.arrow import batch_by_size
from foldgrade.llm.anchor_tree import AnchorTree, TreeSearch, VectorBatch
from foldgrade.operators.skew import with_running_total
from foldgrade.session import new_folder, cache_per_worker, create_small_df
from foldgrade.sources import storage

# About 8,000 anchors with 64 dimensions.
VALUES_PER_BLOCK = 1 << 20

# Memory overhead of an anchor's windows and top-k candidates, measured in vector components.
_VALUES_PER_ANCHOR = 64
_BYTES_PER_BATCH = 2 << 20

# Limiting squared norms to this value also bounds the magnitude of every score by it.
_MAX_SCORE = 1 << 62

_WINDOW_SCHEMA = "anchor BIGINT, anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT, low BIGINT, high BIGINT"
_TRIPLE_SCHEMA = (
    "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, "
    "positive_score BIGINT, negative_score BIGINT"
)


@dataclass(frozen=True)
class MiningConfig:
    """Numbers of positives and negatives to mine, and the window bounds as fractions of the positive's score.

    Each component x is quantised to floor(``scale`` * x), so scores are exact integers on any hardware.
    """

    positives: int = 5
    negatives: int = 10
    lowest: Fraction = Fraction(3, 10)
    highest: Fraction = Fraction(9, 10)
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not -1 <= self.lowest <= self.highest <= 1
        ):
            raise ValueError(
                "counts must be at least 1, and the window's shares rise within -1 to 1"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return a negative's min and max score. If ``positive_score`` < 0, the bounds cross and match nothing."""
        return ceil(self.lowest * positive_score), floor(self.highest * positive_score)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with both scores and a 1-based ``rank``.

    ``df`` must have ``vec_id``, ``embedding`` and an integer ``label``; other columns are only used by
    ``is_anchor``. A score is the inner product with the anchor. An anchor's positives are the top-scoring
    other rows with the same label. For each positive, the negatives are the top-scoring rows with a different
    label inside the window (inclusive). Ties are broken by ascending id.

    A row is skipped if its id, label, vector or any component is null, if a component isn't finite, or if
    its norm is so large that scores could overflow 64 bits. Shorter or empty vectors are zero-padded. Rows
    with the same id and score are deduplicated, and an id is never its own positive or negative. Distinct
    anchors that share an id are mined separately. Empty input yields no triples.
    ``values_per_block`` limits the broadcast size and does not affect the result.
    """
    spark = df.sparkSession
    vectors = _quantise_embeddings(df, is_anchor, config.scale)
    output_dir = new_folder(spark, "triples")
    block_paths = []
    for block_index, block in enumerate(
        _iter_anchor_blocks(vectors.filter("is_anchor"), values_per_block)
    ):
        block_paths.append(f"{output_dir}/{block_index}")
        _mine_block(
            vectors.drop("is_anchor"), AnchorTree.span(block), config
        ).write.parquet(block_paths[-1])
    return spark.read.schema(_TRIPLE_SCHEMA).parquet(*block_paths)


def _quantise_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    vector_expr = f"transform(embedding, x -> floor({scale:d} * double(x)))"
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale:d} * double(x)) + 1, 2))"
    flagged_df = df.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
    valid_df = flagged_df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {_MAX_SCORE}"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS id",
        "bigint(label) AS label",
        f"{vector_expr} AS vector",
        "is_anchor",
    )


def _iter_anchor_blocks(
    anchors: DataFrame, values_per_block: int
) -> Iterator[VectorBatch]:
    """Yield the distinct anchors in blocks that exceed ``values_per_block`` by at most one anchor.

    Anchors are sorted by label and the signs of their first components to keep each block's tree edges short.
    """
    spark = anchors.sparkSession
    signs_expr = "transform(slice(vector, 1, 32), x -> x < 0) AS signs"
    distinct_anchors = anchors.distinct().selectExpr(
        "id", "label", "vector", signs_expr, "0 AS everything"
    )
    weight_expr = f"(size(vector) + {_VALUES_PER_ANCHOR})"
    staging_dir = new_folder(spark, "anchors")
    with_offsets = with_running_total(
        distinct_anchors,
        ["everything"],
        ["label", "signs", "id", "vector"],
        weight_expr,
    )
    blocks_df = with_offsets.selectExpr(
        "id", "label", "vector", f"below DIV {values_per_block:d} AS block"
    )
    blocks_df.repartition("block").write.partitionBy("block").parquet(staging_dir)
    reader = spark.read.schema(blocks_df.drop("block").schema)
    for partition_dir in storage.subfolders(spark, staging_dir, "block=*"):
        yield VectorBatch.of(reader.parquet(f"{staging_dir}/{partition_dir}").toArrow())


def _mine_block(
    vectors: DataFrame, tree: AnchorTree, config: MiningConfig
) -> DataFrame:
    ids = tree.anchors.ids.tolist()
    labels = tree.anchors.labels.tolist()
    in_label_range = vectors.filter(F.col("label").between(min(labels), max(labels)))
    unbounded_windows = [[(-_MAX_SCORE, _MAX_SCORE)]] * len(ids)
    candidates = _search_top_k(
        in_label_range, tree, unbounded_windows, config.positives, same_label=True
    )
    # Safe to collect: at most a few rows per anchor in the block.
    positives = _best(candidates, ["anchor"], config.positives).collect()

    windows, pairs = [[] for _ in ids], []
    for row in positives:
        windows[row.anchor].append(config.window(row.score))
        pairs.append(
            (row.anchor, ids[row.anchor], row.id, row.score, *windows[row.anchor][-1])
        )
    candidates = _search_top_k(
        vectors, tree, windows, config.negatives, same_label=False
    ).repartition("anchor")
    joined = candidates.join(
        F.broadcast(create_small_df(vectors.sparkSession, pairs, _WINDOW_SCHEMA)),
        "anchor",
    )
    in_window = joined.filter("score BETWEEN low AND high")
    return _best(
        in_window, ["anchor", "positive_id", "positive_score"], config.negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _search_top_k(
    vectors: DataFrame,
    tree: AnchorTree,
    windows: list[list[tuple[int, int]]],
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return each partition's top-k candidates for the anchors in the block."""
    get_search_inputs = cache_per_worker(vectors.sparkSession, lambda: (tree, windows))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TreeSearch(*get_search_inputs(), k, same_label)
        for group in batch_by_size(
            filter(len, batches), lambda batch: batch.nbytes, _BYTES_PER_BATCH
        ):
            search.add(
                VectorBatch.of(
                    pa.Table.from_batches(group), search.tree.anchors.matrix.shape[1]
                )
            )
        yield search.found()

    return vectors.mapInArrow(
        search_partition, "anchor BIGINT, id BIGINT, score BIGINT"
    )


def _best(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per key by score, with their ``rank``."""
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY score DESC, id) AS rank"
    return candidates.selectExpr("*", rank_expr).filter(f"rank <= {k:d}").distinct()

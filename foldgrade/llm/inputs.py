"""Loaders for the corpus tables in a data directory and for tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.piece_model import PieceModel
from foldgrade.session import use_small_batches
from foldgrade.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING, answer STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema. Missing columns are read as null."""
    use_small_batches(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the quality ``label`` of the labelled documents outside the holdout set."""
    return (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model with a 32,000-token vocabulary."""
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))

"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds the ``labels``
and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``, regardless of their
names. Texts are never truncated, nulls in other columns pass through, and empty input produces empty
output. Duplicate rows are treated identically until the third stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm import inputs, piece_codec
from foldgrade.llm.compression_classifier import CompressionClassifier, drop_rejected
from foldgrade.llm.decontamination import drop_leaks
from foldgrade.llm.jaccard_join import drop_near_duplicates
from foldgrade.llm.line_dedup import dedup_lines
from foldgrade.session import materialize_table, use_small_batches


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.3. Null and empty texts are dropped.

    The classifier is trained on all labelled documents outside the holdout set.
    """
    return drop_rejected(
        docs,
        CompressionClassifier.fit_all(docs, inputs.read_training_labels(spark, sf_dir)),
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of consecutive lines and recompute ``n_chars``.

    Each span is kept in the document with the lowest id. Rows whose remaining text is null, empty or
    only whitespace are dropped.
    """
    deduped_df = dedup_lines(docs, report=False).filter(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all rows without words."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, inputs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and their count, ``n_tokens``.

    Null text produces no tokens. Existing ``ids`` and ``n_tokens`` columns are overwritten.
    """
    use_small_batches(spark)
    encoded_df = piece_codec.encode(docs, inputs.load_sentencepiece_model())
    return encoded_df.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = inputs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs

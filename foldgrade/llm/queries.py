"""Predefined queries that each apply one operator to a data directory's ``documents`` or ``embeddings``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm import inputs, piece_codec, pii_patterns, secret_scan
from foldgrade.llm.compression_classifier import CompressionClassifier, classify
from foldgrade.llm.decontamination import find_leaks
from foldgrade.llm.hard_negatives import mine_hard_negatives
from foldgrade.llm.jaccard_join import find_near_duplicate_groups
from foldgrade.llm.line_dedup import dedup_lines
from foldgrade.llm.packing import CAPACITY, chunk_documents, pack
from foldgrade.llm.pii import Tagger, find_pii
from foldgrade.llm.pii_examples import generate_synthetic_examples
from foldgrade.llm.quality_rules import apply_rules, fit_rules
from foldgrade.llm.spelling_variants import group_variants, extract_word_occurrences
from foldgrade.llm.token_counts import count_tokens
from foldgrade.llm.token_encoder import TokenEncoder
from foldgrade.llm.token_store import TokenStore
from foldgrade.session import new_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the boosted-tree filter."""
    docs = _read_texts(spark, data_dir)
    return apply_rules(
        docs, fit_rules(docs, inputs.read_training_labels(spark, data_dir))
    ).drop("text")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over the context length ``limit``."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), inputs.load_sentencepiece_model(tokenizer_dir)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and their maximum overlap."""
    return find_leaks(
        _read_texts(spark, data_dir), inputs.read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.overlap), 0) AS overlap",
        "array_contains(matches.has_answer, true) AS has_answer",
        "matches.item_id AS item_ids",
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a token store, read each document back via the index, and return its checksum."""
    encoder = TokenEncoder.load(
        inputs.get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        by_word=True,
    )
    store = TokenStore.write(
        _read_texts(spark, data_dir), new_folder(spark, "tokens"), encoder
    )
    return store.lookup(store.keys(spark), packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the compression classifier, and flag the held-out documents."""
    docs = _read_texts(spark, data_dir)
    scored_df = classify(
        docs,
        CompressionClassifier.fit(docs, inputs.read_training_labels(spark, data_dir)),
    )
    return scored_df.select(
        "doc_id", inputs.is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, plus all spans."""
    docs = _read_texts(spark, data_dir)
    return _build_span_report(
        find_pii(docs, Tagger.fit(generate_synthetic_examples(docs))),
        pii_patterns.KINDS,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report their positions."""
    return dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_deleted", "runs", "text"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the pattern matches, plus all spans."""
    return _build_span_report(
        secret_scan.scan_secrets(_read_texts(spark, data_dir)), [*secret_scan.PATTERNS]
    )


def sentencepiece_roundtrip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and decoded text."""
    return piece_codec.round_trip(
        _read_texts(spark, data_dir), inputs.load_sentencepiece_model(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).drop("version")


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets, using ids divisible by ``anchor_every`` as anchors."""
    embeddings_df = inputs.read(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings_df, F.col("vec_id") % anchor_every == 0)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk with the checksum of its token ids and its position in a packed sequence."""
    path = inputs.get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks_df = chunk_documents(
        _read_texts(spark, data_dir),
        TokenEncoder.load(path, end_id=0, by_word=True),
        capacity,
    )
    return pack(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), capacity
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to the more frequent spelling it is a variant of, if any, and to the root of its group."""
    return group_variants(extract_word_occurrences(_read_texts(spark, data_dir)))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )

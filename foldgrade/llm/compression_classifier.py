"""A text quality classifier based on two Zstandard dictionaries.

Good text compresses better with a dictionary trained on good text than with one trained on bad text.
Platt scaling converts the size difference per input byte to a probability. Highly repetitive text
barely uses either dictionary, so the calibration also takes the compression ratio as a feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.boosted_trees import sigmoid
from foldgrade.llm.frames import (
    get_unambiguous_labels,
    document_key,
    sample_labelled_documents,
    materialize_keys,
    make_text_udf,
)
from foldgrade.operators.skew import with_running_total
from foldgrade.session import materialize_table, cache_per_worker, create_small_df

MAX_EXAMPLES = 20_000
MAX_SAMPLE_BYTES = 48 << 20
SHARD_BYTES = 16 << 20
DICTIONARY_BYTES = 1 << 20
MIN_SCORE = 0.3

_COMPRESSION_LEVEL = 3

# Scores are calibrated on examples held out from dictionary training. Folds are added one at a
# time until each label has enough examples.
_NUM_FOLDS = 4
_MIN_CALIBRATION_EXAMPLES = 100

# Savings above this are log-scaled so that duplicates of training examples don't dominate the calibration.
_SIGNIFICANT_SAVING = 0.02

# Zstandard's trainer needs many short samples, so long texts are split into chunks.
_CHUNK_BYTES = 4 << 10


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the calibration weights for intercept, size difference and compression ratio."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_sample_bytes: int = MAX_SAMPLE_BYTES,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> CompressionClassifier:
        """Fit on a sample of at most ``max_examples`` whole documents with a ``label`` (1 is good).

        Documents are sampled in hash order, skipping any that would take the total over
        ``max_sample_bytes``. If either label has fewer than two non-empty examples, every non-empty text
        scores 0.5. Training runs in a single task that reads only the sampled texts and returns only the
        model to the driver.
        """

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts_by_label = [[], []]
            for batch in batches:
                for label, text in zip(
                    batch["label"].to_pylist(), batch["text"].to_pylist()
                ):
                    texts_by_label[label].append(text)
            yield pa.RecordBatch.from_pylist(
                [asdict(cls._of_examples(texts_by_label, dictionary_bytes))]
            )

        sample_df = _limit_to_byte_budget(
            sample_labelled_documents(docs, labels, max_examples), max_sample_bytes
        )
        fitted = sample_df.mapInArrow(
            train, "bad BINARY, good BINARY, weights ARRAY<DOUBLE>"
        ).first()
        return (
            cls(bytes(fitted.bad), bytes(fitted.good), tuple(fitted.weights))
            if fitted
            else cls(b"", b"")
        )

    @classmethod
    def fit_all(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> CompressionClassifier:
        """Like :meth:`fit`, but train the dictionaries and calibrate the scores on all labelled documents.

        A worker holds about ``shard_bytes`` of text at a time. Calibration uses out-of-fold features: each
        text is compressed with dictionaries trained on the other folds. Duplicate rows count once.
        """
        if shard_bytes < _NUM_FOLDS * dictionary_bytes:
            raise ValueError(f"a shard must have room for {_NUM_FOLDS} dictionaries")
        texts_df = docs.select("doc_id", "text").filter("text != ''")
        folds_df = _assign_folds(texts_df, labels)
        totals = folds_df.groupBy("label", "fold").sum("size").collect()
        fold_sizes = {(label, fold): size for label, fold, size in totals}
        # Each label needs at least two examples, which is exactly when it has a second fold.
        if (0, 1) not in fold_sizes or (1, 1) not in fold_sizes:
            return cls(b"", b"")
        # Fold assignments grow with the corpus, so avoid a broadcast join. Both passes below reuse this join.
        joined_df = texts_df.join(folds_df.hint("merge"), "doc_id")
        examples_df = materialize_table(
            joined_df.selectExpr(
                "label",
                "fold",
                "xxhash64(doc_id, text) AS draw",
                "binary(text) AS text",
            )
        )
        minority_bytes = min(
            sum(fold_sizes.get((label, fold), 0) for fold in range(_NUM_FOLDS))
            for label in (0, 1)
        )
        dict_size = min(dictionary_bytes, max(minority_bytes * 2 // 5, 1))
        # Fold number _NUM_FOLDS is empty, so the model that holds it out is trained on all texts.
        training_df = _reduce_shards(
            examples_df, fold_sizes, shard_bytes, dictionary_bytes
        ).selectExpr(
            "label",
            f"explode(array_remove(sequence(0, {_NUM_FOLDS}), fold)) AS without",
            "draw",
            "text",
        )
        rows = _train_group_dictionaries(
            training_df, ["label", "without"], 2 * (_NUM_FOLDS + 1), dict_size
        ).collect()
        dictionaries = {
            (label, held_out_fold): bytes(dictionary)
            for label, held_out_fold, dictionary in rows
        }
        *fold_models, full_model = (
            cls(dictionaries[0, fold], dictionaries[1, fold])
            for fold in range(_NUM_FOLDS + 1)
        )
        return replace(
            full_model,
            weights=_fit_platt_scaling_distributed(
                _out_of_fold_features(examples_df, fold_models)
            ),
        )

    @classmethod
    def _of_examples(
        cls, texts_by_label: list[list[bytes]], dictionary_bytes: int
    ) -> CompressionClassifier:
        if min(map(len, texts_by_label)) < 2:
            return cls(b"", b"")
        # Size both dictionaries by the minority class, since a larger one would compress any text better.
        dict_size = min(
            dictionary_bytes,
            *(sum(map(len, texts)) * 2 // 5 for texts in texts_by_label),
        )
        bad_features = good_features = np.empty((0, 3))
        for fold in range(_NUM_FOLDS):
            train_sets = (
                [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
                for texts in texts_by_label
            )
            model = cls(*(_train_dictionary(texts, dict_size) for texts in train_sets))
            bad_features = np.vstack(
                [bad_features, model.measure(texts_by_label[0][fold::_NUM_FOLDS])]
            )
            good_features = np.vstack(
                [good_features, model.measure(texts_by_label[1][fold::_NUM_FOLDS])]
            )
            if min(len(bad_features), len(good_features)) >= _MIN_CALIBRATION_EXAMPLES:
                break
        return replace(model, weights=_fit_platt_scaling(bad_features, good_features))

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's features: 1, the good dictionary's scaled saving per byte, and the compression ratio."""
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in (self.bad, self.good)
        )
        raw_sizes = np.array([len(text) or 1 for text in texts])
        saving = np.arcsinh((bad_sizes - good_sizes) / raw_sizes / _SIGNIFICANT_SAVING)
        # Text contained in one dictionary compresses well only with that one; repetitive text does with both.
        ratio = np.minimum(np.maximum(bad_sizes, good_sizes) / raw_sizes, 1)
        return np.column_stack([np.ones(len(texts)), saving, ratio])

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good. Scores are deterministic; null or empty text scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_texts = texts.cast(pa.large_binary()).to_pylist()
            return pa.array(
                sigmoid(self.measure(raw_texts) @ self.weights)
                * [bool(text) for text in raw_texts]
            )

        return make_text_udf(score_batch, "DOUBLE")(text)


def classify(
    docs: DataFrame, classifier: CompressionClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if ``score >= min_score``, else 0.

    Texts are never truncated. No shuffle is needed, and empty input gives empty output.
    """
    scored_df = docs.withColumn("score", classifier.score())
    return scored_df.withColumn(
        "predicted", (scored_df["score"] >= min_score).cast("int")
    )


def drop_rejected(
    docs: DataFrame, classifier: CompressionClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows for which :func:`classify` predicts 1, unchanged."""
    return docs.filter(classifier.score() >= min_score)


def _limit_to_byte_budget(examples_df: DataFrame, budget: int) -> DataFrame:
    """Return ``label`` and ``text`` for the examples that fit in ``budget`` bytes, in a single partition."""
    sized_df = materialize_table(
        examples_df.selectExpr("*", "octet_length(text) AS size")
    )
    sample_keys = []
    for sample_key, size in sorted(sized_df.select("draw", "size").collect()):
        if 0 < size <= budget:
            sample_keys.append((sample_key,))
            budget -= size
    sample_df = sized_df.join(
        F.broadcast(
            create_small_df(examples_df.sparkSession, sample_keys, "draw BIGINT")
        ),
        "draw",
    )
    sorted_df = sample_df.repartition(1).sortWithinPartitions("draw")
    return sorted_df.selectExpr("int(label) AS label", "binary(text) AS text")


def _assign_folds(texts_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign folds round-robin within each label. Returns ``doc_id``, ``label``, ``fold`` and ``size`` in bytes."""
    sized_df = texts_df.select(
        *document_key(), F.octet_length("text").alias("size")
    ).distinct()
    ids_df = (
        sized_df.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(get_unambiguous_labels(labels), "doc_id")
    )
    ranked_df = with_running_total(ids_df, ["label"], ["draw", "doc_id"])
    fold_expr = f"int(below % {_NUM_FOLDS}) AS fold"
    return materialize_keys(
        ranked_df.selectExpr("doc_id", "int(label) AS label", fold_expr, "size")
    )


def _reduce_shards(
    examples_df: DataFrame,
    fold_sizes: dict[tuple[int, int], int],
    shard_bytes: int,
    dictionary_bytes: int,
) -> DataFrame:
    """Repeatedly replace each shard with a dictionary trained on it, until each label fits in one shard.

    ``fold_sizes`` maps ``(label, fold)`` to its size in bytes. Shards never mix labels or folds.
    """
    while _NUM_FOLDS * max(fold_sizes.values()) > shard_bytes:
        shard_counts = {
            key: -(-size // shard_bytes) for key, size in fold_sizes.items()
        }
        counts_col = F.lit(
            [
                [shard_counts.get((label, fold), 1) for fold in range(_NUM_FOLDS)]
                for label in (0, 1)
            ]
        )
        sharded_df = examples_df.withColumn(
            "shard", F.pmod("draw", counts_col[F.col("label")][F.col("fold")])
        )
        dictionaries_df = _train_group_dictionaries(
            sharded_df,
            ["label", "fold", "shard"],
            sum(shard_counts.values()),
            dictionary_bytes,
        )
        examples_df = dictionaries_df.selectExpr(
            "label", "fold", "shiftleft(bigint(fold), 32) + shard AS draw", "text"
        )
        fold_sizes = {
            key: count * dictionary_bytes for key, count in shard_counts.items()
        }
    return examples_df


def _train_group_dictionaries(
    examples_df: DataFrame, keys: list[str], num_groups: int, dict_size: int
) -> DataFrame:
    """Train one dictionary per group, deduplicating on ``draw``. Returns ``keys`` and the dictionary as ``text``."""

    def train(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"].to_pylist()
        # Interleave the texts' chunks, because the trainer terminates early in a long repetitive span.
        chunk_order = sorted(
            (pos, i)
            for i, text in enumerate(texts)
            for pos in range(0, len(text), _CHUNK_BYTES)
        )
        chunks = [texts[i][pos : pos + _CHUNK_BYTES] for pos, i in chunk_order]
        # By default the trainer would hold out the last quarter of the chunks.
        dictionary = _train_dictionary(chunks, dict_size, split_point=1.0)
        return (
            group.select(keys).slice(0, 1).append_column("text", pa.array([dictionary]))
        )

    deduplicated_df = examples_df.repartition(num_groups, *keys).dropDuplicates(
        [*keys, "draw"]
    )
    return deduplicated_df.groupBy(*keys).applyInArrow(
        train, examples_df.select(*keys, "text").schema
    )


def _out_of_fold_features(
    examples_df: DataFrame, fold_models: list[CompressionClassifier]
) -> DataFrame:
    """Return ``label`` and features (``inputs``) for each distinct example, using the model that held out its fold."""
    get_models = cache_per_worker(examples_df.sparkSession, lambda: fold_models)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                features = get_models()[fold].measure(fold_batch["text"].to_pylist())
                yield fold_batch.select(["label", "draw"]).append_column(
                    "inputs", pa.array(features.tolist())
                )

    features_df = examples_df.mapInArrow(
        compute_features, "label INT, draw BIGINT, inputs ARRAY<DOUBLE>"
    )
    return materialize_keys(features_df.distinct().drop("draw"))


def _train_dictionary(texts: list[bytes], dict_size: int, **options: float) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            dict_size, texts, k=200, d=8, level=_COMPRESSION_LEVEL, dict_id=1, **options
        )
        return dictionary.as_bytes()
    except zstandard.ZstdError:
        # Too few samples to select segments from. Fall back to a raw-content dictionary.
        return b"\n".join(texts)[-dict_size:]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(text)) for text in texts])


def _fit_platt_scaling(
    negatives: np.ndarray, positives: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with Newton's method, using the smoothed targets of Platt (1999)."""
    features = np.vstack([negatives, positives])
    targets = np.repeat(
        [1 / (len(negatives) + 2), 1 - 1 / (len(positives) + 2)],
        [len(negatives), len(positives)],
    )
    weights, ridge = np.zeros(3), 1e-6
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(3)
        weights += np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
    return tuple(weights.tolist())


def _fit_platt_scaling_distributed(
    features_df: DataFrame,
) -> tuple[float, float, float]:
    """Distributed :func:`_fit_platt_scaling` over ``label`` and ``inputs``. Only aggregates reach the driver."""
    label_counts = dict(features_df.groupBy("label").count().collect())
    target = F.when(F.col("label") == 0, 1 / (label_counts[0] + 2)).otherwise(
        1 - 1 / (label_counts[1] + 2)
    )
    features = [F.col("inputs")[i] for i in range(3)]
    prob = F.col("chance")
    grad_agg = F.array(*(F.sum(x * (target - prob)) for x in features))
    hess_agg = F.array(
        *(F.sum(x * y * prob * (1 - prob)) for x in features for y in features)
    )
    weights, ridge = np.zeros(3), 1e-6
    for _ in range(50):
        margin = sum(x * weight for x, weight in zip(features, weights.tolist()))
        grad, hess = (
            features_df.withColumn("chance", (1 + F.tanh(margin / 2)) / 2)
            .agg(grad_agg, hess_agg)
            .first()
        )
        step = np.linalg.solve(
            np.reshape(hess, (3, 3)) + ridge * np.eye(3), grad - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())

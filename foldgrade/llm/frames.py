"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import iter_segment_slices, strings_to_bytes
from foldgrade.session import materialize_table

# A kernel's working memory is tens of times the size of its input text.
KERNEL_BYTES = 2 << 20
BLOCK_ROWS = 1 << 16


def slice_texts(texts: pa.Array, target_bytes: int = KERNEL_BYTES) -> list[pa.Array]:
    """Split an array into slices of about ``target_bytes``, keeping texts whole. Nulls become empty strings."""
    texts = texts.fill_null("")
    return [
        texts[row_slice]
        for row_slice in iter_segment_slices(strings_to_bytes(texts)[1], target_bytes)
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = KERNEL_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield blocks of at most :data:`BLOCK_ROWS` rows, each with its ``text`` slice from :func:`slice_texts`."""
    for batch in batches:
        start = 0
        while start < len(batch):
            for texts in slice_texts(
                batch["text"].slice(start, BLOCK_ROWS), target_bytes
            ):
                yield batch.slice(start, len(texts)), texts
                start += len(texts)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that maps each :func:`slice_texts` slice to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in slice_texts(texts)])

    return F.arrow_udf(apply, return_type)


def materialize_keys(df: DataFrame) -> DataFrame:
    """Write a narrow table of ids and counts to shared storage and read it back.

    Shuffle partitions are sized for text, so writing one file per partition would produce tiny files.
    Coalesce up to eight partitions into each task, as long as that leaves a few tasks per core.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize_table(
        df.coalesce(max(num_partitions // 8, 4 * spark.sparkContext.defaultParallelism))
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that is longer than any in ``dfs`` and so cannot collide."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing columns with the same names."""
    temp_name = unused_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def document_key() -> list[Column]:
    """Return the composite key that identifies a document even if ids repeat: ``doc_id`` and a text hash."""
    return [F.col("doc_id"), F.xxhash64("text").alias("version")]


def join_document_results(
    docs: DataFrame, results_df: DataFrame, output_struct: Column
) -> DataFrame:
    """Left-join ``results_df`` (one row per :func:`document_key`) and add the fields of ``output_struct``.

    ``output_struct`` may reference ``text`` and the columns of ``results_df``, even if other columns of
    ``docs`` have the same names.
    """
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    prefix = unused_column_name(docs, results_df)
    left_df = docs.withColumnsRenamed(
        {name: prefix + name for name in passthrough_cols}
    )
    right_df = results_df.withColumnRenamed("doc_id", "found_id")
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.xxhash64("text") == F.col("version")
    )
    joined = (
        left_df.join(right_df, join_condition, "left")
        .withColumn(prefix, output_struct)
        .drop(*right_df.columns)
    )
    return with_struct_fields(joined.toDF(*docs.columns, prefix), F.col(prefix)).drop(
        prefix
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sample_by_lowest_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest values of ``draw``, a 64-bit hash.

    A plain limit would make every task send ``sample_size`` rows to a single task. To avoid that, count
    the rows first and prefilter to the hashes that are low enough to be likely candidates.
    """
    fraction = min((2 * sample_size + 100) / max(df.count(), 1), 1)
    return (
        df.filter(F.col("draw") <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy("draw")
        .limit(sample_size)
    )


def sample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return ``draw`` and the full ``text`` of up to ``sample_size`` documents, independent of partitioning."""
    return sample_by_lowest_hash(
        docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text"), sample_size
    )


def get_unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and the id hash ``draw`` for each id labelled 0 or 1, but not both."""
    return (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``max_examples`` labelled documents.

    ``labels`` must have ``doc_id`` and ``label``. Ids with no 0/1 label or with conflicting labels are
    excluded, and duplicate ids resolve to the minimum text. The ids with the lowest hashes (``draw``)
    are selected, so the sample doesn't depend on partitioning or row order.
    """
    sampled_labels = sample_by_lowest_hash(get_unambiguous_labels(labels), max_examples)
    examples = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return examples.groupBy("draw", "label").agg(F.min("text").alias("text"))

"""Duplicate detection and filtering on key columns, to avoid shuffling wide rows.

``candidate_id`` is the intended primary key of the candidates and prediction tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.errors import DuplicateKeyError
from foldgrade.session import materialize_and_sum

MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 64

REPEATED = "_repeated"


def find_duplicate_ids(df: DataFrame, key: str = "candidate_id") -> DataFrame:
    """Return the null or duplicate ids with their ``n_rows``. Only the key column is read."""
    counts = df.groupBy(key).agg(F.expr("count(*) AS n_rows"))
    return counts.filter(f"n_rows > 1 OR {key} IS NULL")


def checkpoint_with_size(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table of keys and estimate its broadcast size in bytes in the same pass."""
    concat_expr = f"concat_ws('', {', '.join(keys_df.columns)})"
    return materialize_and_sum(
        keys_df, f"octet_length({concat_expr}) + {_BYTES_PER_ENTRY}"
    )


def broadcast_if_small(keys_df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size``, from :func:`checkpoint_with_size`, allows it, else a sort-merge join."""
    return keys_df.hint("broadcast" if can_broadcast(size) else "merge")


def can_broadcast(size: int) -> bool:
    """Return whether ``size``, from :func:`checkpoint_with_size`, is within the broadcast threshold."""
    return size <= MAX_BROADCAST_BYTES


def split_duplicates(
    df: DataFrame, key: str = "candidate_id"
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with a unique ``key`` and potential duplicates, without shuffling them.

    The second result is None if there are no duplicate keys, and holds every row if there are too many
    to broadcast. Output of :func:`flag_duplicate_keys` is split on its flag, without recounting the keys.
    """
    if REPEATED in df.columns:
        return df.filter(f"NOT {REPEATED}").drop(REPEATED), df.filter(REPEATED).drop(
            REPEATED
        )
    duplicate_keys, size = checkpoint_with_size(find_duplicate_ids(df, key).select(key))
    if not size:
        return df, None
    if size > MAX_BROADCAST_BYTES:
        return df.filter("false"), df
    duplicate_keys = F.broadcast(duplicate_keys)
    return df.join(duplicate_keys, key, "anti"), df.join(duplicate_keys, key, "semi")


def detect_and_flag_duplicates(
    df: DataFrame, key: str, flag_col: str
) -> tuple[DataFrame, bool]:
    """Flag the potential duplicates, as defined by :func:`split_duplicates`, and return whether any exist.

    All rows stay in one DataFrame, so a job that handles duplicates separately scans the wide columns once.
    """
    duplicate_keys, size = checkpoint_with_size(find_duplicate_ids(df, key).select(key))
    return flag_duplicate_keys(df, duplicate_keys, size, flag_col), size > 0


def flag_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, size: int, flag_col: str = REPEATED
) -> DataFrame:
    """Flag the rows matching ``duplicate_keys``, or every row if the keys are too large to broadcast.

    ``duplicate_keys`` and ``size`` come from :func:`checkpoint_with_size`.
    """
    if not size or not can_broadcast(size):
        return df.withColumn(flag_col, F.lit(size > 0))
    [key] = duplicate_keys.columns
    joined = df.join(
        F.broadcast(duplicate_keys.toDF(flag_col)),
        F.col(key) == F.col(flag_col),
        "left",
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``.

    Avoids shuffling the wide rows if either the included or the excluded keys are small enough to broadcast.
    """
    included_keys, size = checkpoint_with_size(keys_df.select(key).distinct())
    if size > MAX_BROADCAST_BYTES:
        excluded_keys, excluded_size = checkpoint_with_size(
            df.select(key).distinct().join(included_keys, key, "anti")
        )
        if excluded_size <= MAX_BROADCAST_BYTES:
            return df.filter(f"{key} IS NOT NULL").join(
                F.broadcast(excluded_keys), key, "anti"
            )
    return df.join(broadcast_if_small(included_keys, size), key, "semi")


def require_unique_ids(df: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` if any id is null or duplicated."""
    violation = find_duplicate_ids(df).first()
    if violation:
        raise DuplicateKeyError(
            f"{violation.n_rows} rows have the id {violation.candidate_id!r}"
        )


def find_key_violations(df: DataFrame) -> DataFrame:
    """Like :func:`find_duplicate_ids`, but add ``n_versions``: 1 for exact duplicates, more for conflicts.

    Binary columns are compared by SHA-256 hash to avoid shuffling contact maps.
    """
    comparison_exprs = [
        f"sha2({name}, 256) AS {name}" if dtype == "binary" else name
        for name, dtype in df.dtypes
    ]
    versions = df.selectExpr(*comparison_exprs).groupBy(*df.columns).count()
    return (
        versions.groupBy("candidate_id")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_versions"))
        .filter("n_rows > 1 OR candidate_id IS NULL")
    )

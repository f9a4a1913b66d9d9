"""General-purpose DataFrame helpers with no protein-specific logic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.text import double_array_literal


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_shares(counts: DataFrame, count_col: str, *partition_cols: str) -> DataFrame:
    """Add ``share``: each row's fraction of the ``count_col`` total within its ``partition_cols`` group.

    This uses a window function, so it is intended for pre-aggregated counts.
    """
    total = f"sum({count_col}) OVER (PARTITION BY {', '.join(partition_cols)})"
    return counts.selectExpr("*", f"{count_col} / {total} AS share")


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per key and percentile, with the exact count and ``value_col`` within 0.01% rank error."""
    fractions = double_array_literal(percentile / 100 for percentile in percentiles)
    return (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"percentile_approx({value_col}, {fractions}, 10000) AS found"),
        )
        .selectExpr(*keys, "n", f"posexplode(found) AS (nth, {value_col})")
        .selectExpr(
            *keys,
            f"int({double_array_literal(percentiles)}[nth]) AS percent",
            f"n AS n_{value_col}s",
            value_col,
        )
    )

"""Skew-resistant joins, cogroups and running totals.

A popular target can have a third of all candidates. Adaptive query execution splits a skewed key only
in a join of two plain shuffles; these helpers cover joins with per-key summaries, grouped kernels
and windows. They affect only how rows are partitioned, never which rows are processed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from foldgrade.functions.text import double_array_literal
from foldgrade.operators.keys import broadcast_if_small, checkpoint_with_size
from foldgrade.session import materialize, run_concurrently

ROWS_PER_SLICE = 1_000


@dataclass(frozen=True)
class SaltingPlan:
    """The number of slices (salt buckets) for each hot key. The plan is falsy when no key is hot.

    ``hot`` lists every hot key, and is broadcast only if its measured size is small enough.
    """

    keys: list[str]
    hot: DataFrame | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_slice: int,
        enough_slices: float = math.inf,
        weight: str = "1",
    ) -> SaltingPlan:
        """Count the rows per key and plan to salt the keys with more than ``rows_per_slice``.

        The slice size is increased if the total number of slices would exceed ``enough_slices``.
        ``weight`` is a SQL expression that lets a large row count as several.
        """
        key_counts = df.groupBy(*keys).agg(F.expr(f"sum({weight}) AS count"))
        hot_counts, size_bytes = checkpoint_with_size(
            key_counts.where(f"count > {rows_per_slice}").dropna()
        )
        if not size_bytes:
            return cls(list(keys), None)
        slice_size = max(
            rows_per_slice, hot_counts.agg(F.sum("count")).first()[0] / enough_slices
        )
        hot_keys = hot_counts.select(
            *keys, F.ceil(F.col("count") / slice_size).cast("int").alias("n_slices")
        )
        return cls(
            list(keys), broadcast_if_small(hot_keys.where("n_slices > 1"), size_bytes)
        )

    @classmethod
    def for_join(
        cls, df: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
    ) -> SaltingPlan:
        """Like :meth:`measure`. A join streams its rows, so a few slices per partition are enough."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls.measure(df, keys, rows_per_slice, enough_slices=8 * n_partitions)

    def __bool__(self) -> bool:
        return self.hot is not None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return df.join(self.hot, self.keys, "semi") if self else df.where("false")

    def cold_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return df.join(self.hot, self.keys, "anti") if self else df

    def deal(self, df: DataFrame, salt_col: str = "slice") -> DataFrame:
        """Salt each row with one of its key's slices, distributing even duplicate rows uniformly.

        The result is checkpointed, so a row's salt can't change when an executor is lost.
        """
        if not self:
            return df.selectExpr("*", f"0 AS {salt_col}")
        salt_expr = (
            "int(pmod(xxhash64(monotonically_increasing_id()), coalesce(n_slices, 1)))"
        )
        return materialize(self._with(df, salt_col, salt_expr))

    def replicate(self, df: DataFrame, salt_col: str = "slice") -> DataFrame:
        """Replicate each row to all slices of its key."""
        if not self:
            return df.selectExpr("*", f"0 AS {salt_col}")
        return self._with(
            df, salt_col, "explode(sequence(0, coalesce(n_slices, 1) - 1))"
        )

    def join(
        self, df: DataFrame, summaries: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` with ``summaries``, which has few rows per key.

        Summaries grow with the data and hold arrays whose size Spark underestimates, so this is
        always a sort-merge join. Rows that are already salted keep their slices.
        """
        if not self:
            return df.join(summaries.hint("merge"), self.keys, how)
        if "slice" not in df.columns:
            return self.join(self.deal(df), summaries, how).drop("slice")
        return df.join(
            self.replicate(summaries).hint("merge"), [*self.keys, "slice"], how
        )

    def _with(self, df: DataFrame, salt_col: str, salt_expr: str) -> DataFrame:
        joined_df = df.join(self.hot, self.keys, "left")
        return joined_df.withColumn(salt_col, F.expr(salt_expr)).drop("n_slices")


def salted_join(
    df: DataFrame, summaries: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with per-key ``summaries``, salting hot keys.

    ``df`` is read twice, so it should be a narrow scan or a checkpoint.
    """
    return SaltingPlan.for_join(df, on).join(df, summaries, how=how)


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int,
    weight: str = "1",
) -> PandasCogroupedOps:
    """Cogroup on ``keys`` in tiles of bounded size; each matching left-right pair is in exactly one tile."""
    left_plan, right_plan = run_concurrently(
        left.sparkSession,
        lambda: SaltingPlan.measure(left, keys, rows_per_slice, weight=weight),
        lambda: SaltingPlan.measure(right, keys, rows_per_slice, weight=weight),
    )
    tile_keys = [*keys, "left_slice", "right_slice"]
    left = right_plan.replicate(left_plan.deal(left, "left_slice"), "right_slice")
    right = left_plan.replicate(right_plan.deal(right, "right_slice"), "left_slice")
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides share a lineage.
    return left.groupBy(*tile_keys).cogroup(
        right.toDF(*right.columns).groupBy(*tile_keys)
    )


def repartition_by_cost(
    df: DataFrame, cost_expr: str, cost_per_task: float
) -> DataFrame:
    """Split each partition into tasks according to ``cost_expr``, a SQL estimate of each row's cost.

    Spark sizes tasks by stored bytes, a poor proxy when cost is superlinear in row size or rows compress
    unevenly. Here each task gets about ``cost_per_task``, or less if cores would otherwise be idle. A
    partition's rows are assigned round-robin in descending cost order, so its tasks differ by at most one
    row's cost. Each task reads from only one partition, which keeps shuffle blocks few and large.

    ``df`` is read twice, first to sum the cost per partition, so it should be a scan.
    """
    costs = dict(
        df.groupBy(F.spark_partition_id())
        .agg(F.expr(f"coalesce(sum({cost_expr}), 0)"))
        .collect()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_cost = min(cost_per_task, sum(costs.values()) / n_cores) or 1
    task_counts = [
        max(round(costs.get(index, 0) / target_cost), 1)
        for index in range(max(costs, default=0) + 1)
    ]
    partition_expr = f"spark_partition_id() % {len(task_counts)}"
    first_task, n_tasks = (
        f"int({double_array_literal(values)}[{partition_expr}])"
        for values in (accumulate(task_counts, initial=0), task_counts)
    )
    # A total ordering keeps the task assignment deterministic if a partition is recomputed.
    sorted_df = df.sortWithinPartitions(F.expr(cost_expr).desc(), *df.columns)
    assigned_df = sorted_df.selectExpr(
        "*", f"int({first_task} + monotonically_increasing_id() % {n_tasks}) AS _task"
    )
    return assigned_df.repartitionById(sum(task_counts), "_task").drop("_task")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``below``, the sum of ``weight`` over the key's preceding rows, and the key's ``total``.

    A plain window would sort a whole key in one task. Here rows are range-partitioned, each partition
    is summed independently, and only the partition totals are combined.
    ``order_by`` is ascending and must be unique within a key; keys must not be null.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS stretch")
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets = (
        partitioned_df.groupBy(*keys, "stretch")
        .agg(F.expr(f"sum({weight}) AS size"))
        .selectExpr(
            *keys,
            "stretch",
            f"sum(size) OVER ({partition_clause} ORDER BY stretch) - size AS start",
            f"sum(size) OVER ({partition_clause}) AS total",
        )
    )
    running_sum_expr = f"sum({weight}) OVER ({partition_clause}, stretch ORDER BY {', '.join(order_by)})"
    return (
        partitioned_df.join(offsets.hint("merge"), [*keys, "stretch"])
        .selectExpr("*", f"start + {running_sum_expr} - {weight} AS below")
        .drop("stretch", "start")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    n: int = 1,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key stays small.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {n:d}"
    )

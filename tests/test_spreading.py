"""Tests that results and task sizes are independent of input partitioning."""

import numpy as np
import pytest

from foldgrade.operators import exploration
from foldgrade.operators.skew import repartition_by_cost
from foldgrade.plans.structures import contact_maps
from foldgrade.session import materialize, create_small_df
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("partitions", [1, 4])
def test_repartition_by_cost_balances_cost_regardless_of_byte_size(spark, partitions):
    df = spark.range(0, 2_000, 1, partitions).selectExpr(
        "id", "IF(id < 100, 500, 10) AS work"
    )
    repartitioned_df = repartition_by_cost(df, "work", 5_000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    ids, costs, partition_ids = np.array(collect_rows(repartitioned_df)).T
    partition_costs = np.bincount(partition_ids, costs)
    assert sorted(ids) == list(range(2_000))
    assert (
        len(partition_costs) == 14
        and partition_costs.max() - partition_costs.min() <= 500
    )


def test_repartition_by_cost_handles_null_costs_and_empty_input(spark):
    df = spark.range(3).selectExpr("id", "int(NULL) AS work")
    assert_rows_equal(repartition_by_cost(df, "work", 1), collect_rows(df))
    assert_rows_equal(repartition_by_cost(df.filter("id > 5"), "work", 1), [])


def test_contact_maps_are_independent_of_task_size(spark, odd_data):
    expected = collect_rows(contact_maps(spark, odd_data, pairs_per_task=None))
    assert_rows_equal(contact_maps(spark, odd_data, pairs_per_task=50_000), expected)


def test_clusters_are_independent_of_partitioning(spark):
    points = enumerate(np.random.default_rng(0).random((300, 4)).tolist())
    df = create_small_df(spark, points, "id INT, features ARRAY<DOUBLE>")
    single_partition_df, multi_partition_df = (
        exploration.cluster(materialize(df.repartition(n)), 5)[0] for n in (1, 7)
    )
    assert_rows_equal(multi_partition_df, collect_rows(single_partition_df))

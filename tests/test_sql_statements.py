"""Tests that every query with a DuckDB reference statement returns the same rows as that statement."""

import pytest

from foldgrade.plans import (
    grading,
    grading_sql,
    images,
    images_sql,
    loading,
    loading_sql,
    maps,
    maps_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    structures,
    structures_sql,
)
from tests.support import assert_matches_sql

SQL_MODULES = {
    loading: loading_sql,
    structures: structures_sql,
    maps: maps_sql,
    scores: scores_sql,
    images: images_sql,
    grading: grading_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if callable(query)
    and name.islower()
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data), sql, data)


def test_score_histogram_is_sorted_ascending(spark, data):
    actual = [row.score for row in scores.score_histogram(spark, data).collect()]
    assert len(actual) > 1 and actual == sorted(actual)

"""Tests that every built-in query handles empty input tables."""

import pytest

from foldgrade.cli import get_builtin_queries
from foldgrade.errors import NoTrainingDataError
from foldgrade.jobs import train
from foldgrade.operators.featurizers import GridFeaturizer
from foldgrade.sources.inputs import table_path
from tests.support import assert_rows_equal

EXPECTED_SUMMARIES = {
    "holdout_accuracy": [(0, 0, None, None)],
    "metrics_weighted": [(0, *[None] * 6)],
}


@pytest.mark.parametrize("name", get_builtin_queries())
def test_query_on_empty_tables(spark, empty, name):
    assert_rows_equal(
        get_builtin_queries()[name](spark, empty), EXPECTED_SUMMARIES.get(name, [])
    )


def test_training_without_images_raises_and_saves_no_model(spark, empty, tmp_path):
    with pytest.raises(NoTrainingDataError):
        train.train_classifier(
            spark, table_path(empty, "image_files"), GridFeaturizer(), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

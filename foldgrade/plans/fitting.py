"""What the queries that fit a model have in common."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from foldgrade.errors import NoTrainingDataError
from foldgrade.session import create_small_df

log = logging.getLogger(__name__)

Query = Callable[..., DataFrame]


def empty_without_training_data(
    schema: str, due: Query | None = None
) -> Callable[[Query], Query]:
    """Let a query warn and return no rows of ``schema`` when there is nothing to fit or to report on.

    ``due`` gives the rows of a folder that the query owes a result for, if those aren't the training
    rows themselves. While there are any, missing training data stays an error.
    """

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str, *arguments, **options) -> DataFrame:
            try:
                return query(spark, data_dir, *arguments, **options)
            except NoTrainingDataError as error:
                if due and not due(spark, data_dir).isEmpty():
                    raise
                log.warning("%s has no result: %s", query.__name__, error)
                return create_small_df(spark, [], schema)

        return run

    return decorate

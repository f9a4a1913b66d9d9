"""The quality classifier: multinomial logistic regression from image features to labels 1 to 4."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasElasticNetParam, HasMaxIter, HasRegParam
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.errors import NoTrainingDataError
from foldgrade.functions.grades import LABELS, Bands
from foldgrade.functions.text import linear_combination, once
from foldgrade.operators.featurizers import param
from foldgrade.session import run_concurrently, create_small_df

# Default hyperparameters: maximum iterations, elastic-net regularization strength and L1 ratio.
MAX_ITERATIONS = 20
REG_PARAM = 0.05
ELASTIC_NET_PARAM = 0.3

TUNING_REG_PARAMS = (0.01, 0.05, 0.25)
TUNING_ITERATIONS = 50

_VALUES_PER_TASK = 100_000


class QualityModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A linear classifier evaluated with SQL expressions.

    Adds the ``prediction`` (the lowest label on ties), its ``probability`` and a ``probabilities``
    map over all labels. All three are null when ``features`` is null.
    """

    labels = param("labels", "the labels, ascending", TypeConverters.toListInt)
    intercepts = param("intercepts", "one per label", TypeConverters.toListFloat)
    coefficients = param(
        "coefficients", "per label and feature", TypeConverters.toListListFloat
    )
    objectives = param(
        "objectives", "the objective at each iteration", TypeConverters.toListFloat
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(objectives=[])
        self._set(**params)

    @classmethod
    def from_table(cls, classifier: DataFrame) -> QualityModel:
        """Load the model from rows of ``label``, ``intercept`` and ``coefficients``."""
        rows = sorted(
            classifier.select("label", "intercept", "coefficients").take(
                len(LABELS) + 1
            )
        )
        if not 0 < len(rows) <= len(LABELS):
            raise ValueError(f"a classifier must have 1 to {len(LABELS)} labels")
        labels, intercepts, coefficients = map(list, zip(*rows))
        return cls(labels=labels, intercepts=intercepts, coefficients=coefficients)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per label and feature. Coefficients apply to the unscaled features."""
        rows = [
            (label, feature, coefficient, intercept)
            for label, intercept, coefficients in self.by_label()
            for feature, coefficient in enumerate(coefficients)
        ]
        return create_small_df(
            spark, rows, "label INT, feature INT, coefficient DOUBLE, intercept DOUBLE"
        )

    def objective_table(self, spark: SparkSession) -> DataFrame:
        """Return the training objective per iteration, starting at 0. The history is persisted with the model."""
        rows = enumerate(self.getOrDefault(self.objectives))
        return create_small_df(spark, rows, "iteration INT, objective DOUBLE")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = f"array({', '.join(map(str, self.getOrDefault(self.labels)))})"
        prediction = (
            f"get({labels}, int(array_position(margins, array_max(margins))) - 1)"
        )
        odds = "transform(margins, margin -> exp(margin - array_max(margins)))"
        return (
            dataset.selectExpr("*", once(self._margins(), "margins"))
            .selectExpr("*", f"{prediction} AS prediction", once(odds, "odds"))
            .selectExpr(
                "*",
                once("1 / aggregate(odds, 0D, (total, x) -> total + x)", "probability"),
            )
            .selectExpr(
                "* EXCEPT (margins, odds)",
                f"map_from_arrays({labels}, transform(odds, x -> x * probability)) AS probabilities",
            )
        )

    def _margins(self) -> str:
        n_features = len(self.getOrDefault(self.coefficients)[0])
        margins = ", ".join(
            linear_combination("features", coefficients, intercept)
            for _, intercept, coefficients in self.by_label()
        )
        return f"""CASE WHEN array_size(features) = {n_features} THEN array({margins})
            WHEN features IS NOT NULL THEN raise_error('the classifier needs {n_features} features') END"""

    def by_label(self) -> Iterator[tuple[int, float, list[float]]]:
        """Iterate over ``(label, intercept, coefficients)`` in ascending label order."""
        return zip(
            *map(self.getOrDefault, (self.labels, self.intercepts, self.coefficients))
        )


class QualityClassifier(
    Estimator,
    HasMaxIter,
    HasRegParam,
    HasElasticNetParam,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a :class:`QualityModel` to ``features`` and ``label``, skipping rows with null features.

    The input is scanned twice, so checkpoint features that are expensive to compute.
    """

    def __init__(
        self,
        maxIter: int = MAX_ITERATIONS,
        regParam: float = REG_PARAM,
        elasticNetParam: float = ELASTIC_NET_PARAM,
    ) -> None:
        super().__init__()
        self._set(maxIter=maxIter, regParam=regParam, elasticNetParam=elasticNetParam)

    def _fit(self, dataset: DataFrame) -> QualityModel:
        examples = dataset.filter("features IS NOT NULL")
        stats = examples.selectExpr(
            "sort_array(collect_set(label)) AS labels",
            "count(*) AS n",
            "max(size(features)) AS width",
        ).first()
        if not stats.labels:
            raise NoTrainingDataError("there are no readable training images")
        if len(stats.labels) == 1:
            return QualityModel(
                labels=stats.labels,
                intercepts=[0.0],
                coefficients=[[0.0] * stats.width],
                objectives=[0.0],
            )
        # MLlib treats labels as 0-based class indices and would fit an empty class for each gap.
        class_index = f"array_position(array({', '.join(map(str, stats.labels))}), label) - 1 AS label"
        vectors = examples.select(
            F.expr(class_index), array_to_vector("features").alias("features")
        )
        lr_model = LogisticRegression(
            family="multinomial",
            maxIter=self.getMaxIter(),
            regParam=self.getRegParam(),
            elasticNetParam=self.getElasticNetParam(),
        ).fit(coalesce_for_training(vectors, stats.n * stats.width))
        return QualityModel(
            labels=stats.labels,
            intercepts=lr_model.interceptVector.toArray().tolist(),
            coefficients=lr_model.coefficientMatrix.toArray().tolist(),
            objectives=lr_model.summary.objectiveHistory,
        )


def coalesce_for_training(vectors: DataFrame, n_values: int) -> DataFrame:
    """Coalesce small partitions to reduce the task overhead of each training iteration."""
    return vectors.coalesce(_num_partitions(n_values))


def repartition_by_feature_hash(df: DataFrame, n_values: int) -> DataFrame:
    """Repartition and sort by a hash of ``features``, so seeded sampling is independent of the input partitioning."""
    return df.repartition(_num_partitions(n_values), "features").sortWithinPartitions(
        F.xxhash64("features")
    )


def _num_partitions(n_values: int) -> int:
    return max(ceil(n_values / _VALUES_PER_TASK), 1)


def expected_score(bands: Bands = Bands()) -> str:
    """Return SQL for the sum of the band midpoints weighted by a graded row's ``probabilities``."""
    return " + ".join(
        f"{midpoint}D * coalesce(probabilities[{label}], 0)"
        for label, midpoint in sorted(bands.midpoints().items())
    )


def cross_validate(
    examples: DataFrame,
    reg_params: Sequence[float] = TUNING_REG_PARAMS,
    n_folds: int = 3,
) -> tuple[float, DataFrame]:
    """Return the best regularization strength, and the held-out accuracy for each strength and fold.

    Candidates for the same target are similar, so folds are grouped by target: an image's fold is the
    last digit of its target number modulo ``n_folds``. The strength with the most correct predictions
    is selected, with ties going to the largest. ``examples`` should be checkpointed.
    """
    spark = examples.sparkSession
    target_digit = (
        "nullif(regexp_extract(substring(candidate_id, 5, 1), '[0-9]', 0), '')"
    )
    with_folds = examples.filter("features IS NOT NULL").selectExpr(
        "label", "features", f"coalesce(int({target_digit}) % {n_folds:d}, 0) AS fold"
    )
    fold_sizes = dict(with_folds.groupBy("fold").count().collect())
    total = sum(fold_sizes.values())
    trials = [
        (reg_param, fold)
        for reg_param in reg_params
        for fold in fold_sizes
        if fold_sizes[fold] < total
    ]

    def count_correct(reg_param: float, fold: int) -> int:
        classifier = QualityClassifier(maxIter=TUNING_ITERATIONS, regParam=reg_param)
        model = classifier.fit(with_folds.filter(f"fold != {fold}"))
        return (
            model.transform(with_folds.filter(f"fold = {fold}"))
            .filter("prediction = label")
            .count()
        )

    correct_counts = dict(
        zip(
            trials,
            run_concurrently(
                spark, *[partial(count_correct, *trial) for trial in trials]
            ),
        )
    )
    best_reg_param = max(
        reg_params,
        key=lambda r: (sum(correct_counts.get((r, fold), 0) for fold in fold_sizes), r),
    )
    rows = [
        (
            reg_param,
            fold,
            total - fold_sizes[fold],
            fold_sizes[fold],
            n_correct / fold_sizes[fold],
            reg_param == best_reg_param,
        )
        for (reg_param, fold), n_correct in correct_counts.items()
    ]
    schema = "strength DOUBLE, fold INT, n_train BIGINT, n_held BIGINT, accuracy DOUBLE, chosen BOOLEAN"
    return best_reg_param, create_small_df(spark, rows, schema)

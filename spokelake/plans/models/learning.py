"""Linear models over features that are given as column expressions.

Features are quantised to a grid, and rows with equal values are aggregated into one weighted
example. The table is therefore scanned once, and the solver's cost per iteration depends on the
number of grid cells rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.workspace import materialize_with_metrics

_STEPS_PER_UNIT = 20
_RIDGE = 1e-4
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-4


def fit_linear_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a least-squares model and return its prediction column, or ``default`` without data."""
    imputed_features = [_known(feature) for feature in features]
    examples, label_stats = _prepare_training_data(
        training_df, imputed_features, label.cast("double"), by_label=False
    )
    if not label_stats["varies"]:
        return F.lit(default if label_stats["mean"] is None else label_stats["mean"])
    model = LinearRegression(weightCol="weight", regParam=_RIDGE, solver="normal").fit(
        examples
    )
    return _score(model, imputed_features)


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return a column with the probability that ``label`` is true."""
    imputed_features = [_known(feature) for feature in features]
    examples, label_stats = _prepare_training_data(
        training_df, imputed_features, label.cast("double"), by_label=True
    )
    if not label_stats["varies"]:
        return F.lit(0.5 if label_stats["mean"] is None else label_stats["mean"])
    estimator = LogisticRegression(
        weightCol="weight", regParam=_RIDGE, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    return 1 / (1 + F.exp(-_score(estimator.fit(examples), imputed_features)))


def _known(feature: Column) -> Column:
    """Cast a feature to double and impute nulls with 0."""
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _prepare_training_data(
    training_df: DataFrame, features: Sequence[Column], label: Column, by_label: bool
) -> tuple[DataFrame, dict]:
    feature_names = [f"feature_{i}" for i in range(len(features))]
    quantised_features = [
        F.expr(f"rint({name} * {_STEPS_PER_UNIT}) / {_STEPS_PER_UNIT} AS {name}")
        for name in feature_names
    ]
    weighted_df = (
        training_df.select(label, *features)
        .toDF("outcome", *feature_names)
        .groupBy(*quantised_features, *(["outcome"] if by_label else []))
        .agg(
            F.avg("outcome").alias("label"), F.count("*").cast("double").alias("weight")
        )
    )
    examples, label_stats = materialize_with_metrics(
        weighted_df,
        mean=F.expr("try_divide(sum(label * weight), sum(weight))"),
        varies=F.expr("min(label) < max(label)"),
    )
    return (
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        ),
        label_stats,
    )


def _score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = [feature * weight for feature, weight in zip(features, weights)]
    return sum(terms, F.lit(model.intercept))

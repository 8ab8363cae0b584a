"""Fit a linear model with MLlib and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

_SIGNIFICANT_DIGITS = 5


def fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit ``estimator`` to ``label`` and return the intercept plus the weighted ``features``.

    The least significant digits of the weights depend on task completion order. They are rounded
    off so that the same training data always produces the same scores.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df).select("features", "label"))
    terms = (
        col(name) * _round_weight(weight)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(_round_weight(model.intercept)))


def _round_weight(weight: float) -> float:
    return float(f"{weight:.{_SIGNIFICANT_DIGITS}g}")

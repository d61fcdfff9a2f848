"""Logistic regression helpers over column expressions, shared by the binary classifiers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from stockgap.functions.numbers import clamp, zero_if_null

REGULARISATION = 1e-4


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Expand ``value`` into a piecewise linear basis that is constant beyond the outer ``knots``."""
    return [clamp(value, low, high) - low for low, high in pairwise(knots)]


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return array(*[zero_if_null(feature.cast("double")) for feature in features])


def fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit ``label`` (0 or 1) on the ``features`` array and return the positive-class probability.

    The result is a column expression over ``features``. Rows with a null label are ignored. If
    either class is missing, the Laplace-smoothed positive rate is returned as a constant.
    """
    labelled_df = train_df.where(col("label").isNotNull())
    row_count, positive_count = labelled_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    # With few features, the IRLS (Newton) solver needs far fewer passes than gradient methods.
    model = GeneralizedLinearRegression(family="binomial", regParam=REGULARISATION).fit(
        labelled_df.select("label", array_to_vector(col("features")).alias("features"))
    )
    terms = [
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Logistic regression over named columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, lit


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit a model with an L2 `penalty` on the cluster, and return it as an expression over the feature columns.

    If the rows do not hold both outcomes there is nothing to learn, and the probability is their plain rate.
    """
    outcome = col(label).cast("double")
    rate = training.agg(avg(outcome)).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return lit(rate)
    inputs = [col(name).cast("double") for name in features]
    vector = array_to_vector(array(*inputs))
    model = LogisticRegression(regParam=penalty).fit(
        training.select(vector.alias("features"), outcome.alias("label"))
    )
    terms = (
        value * float(weight)
        for value, weight in zip(inputs, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Logistic regression shared by the churn and completion models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from listenlake.sources.scratch import materialized


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit an L2-regularized logistic regression and return its probability as a column expression.

    The expression can score any rows that `features` can be computed on. If the training set is
    empty or has only one class, it is a constant: the Laplace-smoothed positive rate.
    """
    training_data = examples.select(
        array(*(feature.cast("double") for feature in features)).alias("features"),
        label.cast("double").alias("label"),
    )
    with materialized(training_data) as stored:
        num_rows, num_positives = stored.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_rows):
            return lit((num_positives + 1) / (num_rows + 2))
        vectors = stored.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(vectors)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))

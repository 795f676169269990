"""Churn prediction for active listeners."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from listenlake.learning.classifier import fit_logistic_regression
from listenlake.sources.scratch import materialize

FEATURES = (
    "idle_days",
    "days_in_7",
    "days_in_14",
    "days",
    "days_before",
    "events",
    "tenure",
)


def churn_scores(events: DataFrame, cutoff: date, period_days: int = 30) -> DataFrame:
    """Predict churn for the listeners who were active in the `period_days` before `cutoff`.

    The model is trained on the previous period, whose labels were known by the cutoff. Later
    events only populate the `churned` label, so that the scores can be evaluated.
    """
    daily_counts = events.groupBy(
        "user_id", col("event_ts").cast("date").alias("day")
    ).count()
    # Age is 1 on the day before a period's cutoff, and 0 or less on or after the cutoff.
    age = datediff(lit(cutoff), "day") - col("periods_back") * period_days
    activity = daily_counts.withColumn("periods_back", explode(lit([0, 1]))).withColumn(
        "age", age
    )
    listeners = materialize(_build_listener_features(activity, period_days))
    probability = fit_logistic_regression(
        listeners.filter("periods_back = 1"),
        [log1p(name) for name in FEATURES],
        col("churned"),
    )
    return listeners.filter("periods_back = 0").select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_listener_features(activity: DataFrame, period_days: int) -> DataFrame:
    age = col("age")

    def count_active_days(min_age: int, max_age: int) -> Column:
        return count_if(age.between(min_age, max_age))

    return (
        activity.groupBy("user_id", "periods_back")
        .agg(
            F.min(when(age > 0, age)).alias("idle_days"),
            count_active_days(1, 7).alias("days_in_7"),
            count_active_days(1, 14).alias("days_in_14"),
            count_active_days(1, period_days).alias("days"),
            count_active_days(period_days + 1, 2 * period_days).alias("days_before"),
            F.sum(when(age.between(1, period_days), col("count"))).alias("events"),
            F.max(when(age.between(1, 2 * period_days), age)).alias("tenure"),
            (count_active_days(1 - period_days, 0) == 0).alias("churned"),
        )
        .filter(col("days") > 0)
    )

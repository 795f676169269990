"""Listener segmentation by k-means clustering of listening behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from listenlake.models.sessions import SESSION_GAP
from listenlake.operators.sessionize import (
    assign_session_numbers,
    aggregate_slot_spans,
    with_slot,
)
from listenlake.session import run_concurrently
from listenlake.sources.scratch import materialize

FEATURES = ("log_sessions", "log_events_per_session", "complete_share", "seek_share")


def listening_habits(events: DataFrame) -> DataFrame:
    """Compute log sessions, log events per session, and complete and seek shares per listener."""
    spans = aggregate_slot_spans(
        with_slot(events, SESSION_GAP),
        count("*").alias("events"),
        count_if(col("event_type") == "complete").alias("completes"),
        count_if(col("event_type") == "seek").alias("seeks"),
    )
    session_count = count_if("opens_session")
    event_count = F.sum("events")
    return (
        assign_session_numbers(spans, SESSION_GAP)
        .groupBy("user_id")
        .agg(
            log(session_count).alias("log_sessions"),
            log(event_count / session_count).alias("log_events_per_session"),
            (F.sum("completes") / event_count).alias("complete_share"),
            (F.sum("seeks") / event_count).alias("seek_share"),
        )
    )


def listener_segments(
    events: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a 0-based `segment` to the output of `listening_habits`.

    Runs k-means on the standardised features. K-means can converge to a poor local optimum, so the
    lowest-cost model from `num_runs` seeded runs is used.
    """
    features = materialize(listening_habits(events))
    standardised_cols = _standardise_features(features)
    if not standardised_cols:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        events.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return a z-score expression for each feature, skipping those with zero variance."""
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev is not None and stddev > 1e-12
    ]

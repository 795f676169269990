"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    spark_partition_id,
    xxhash64,
)

from listenlake.functions.times import start_of_day
from listenlake.models.dimensions import deduplicate_dimension
from listenlake.models.sessions import SESSION_GAP
from listenlake.operators.joins import lookup, lookup_as_of
from listenlake.operators.sessionize import activity_spans
from listenlake.registry import QUERIES
from tests.support import make_payload, make_raw_events

# The JVM does not JIT-compile larger methods, and a stage that has one runs several times slower.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def session(spark):
    """Return an isolated Spark session whose configuration a test can safely change."""
    return spark.newSession()


@pytest.mark.parametrize(
    "name",
    [
        "stg_user_events",
        "int_user_sessions",
        "star_join",
        "duplicate_event_audit",
        "podcast_engagement",
        "country_weekly_charts",
        "active_listeners",
        "signup_activation_funnel",
        "events_with_dimensions_as_of",
    ],
)
def test_plan_parses_payloads_once_and_avoids_bottlenecks(
    session, sample_dir, plan, name
):
    session.conf.set("spark.sql.adaptive.enabled", False)
    result = QUERIES[name](session, sample_dir)
    plan_text = plan(result)
    assert plan_text.count("from_json(") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name", ["load_reconciliation", "session_events", "late_arrival_profile"]
)
def test_multi_branch_queries_read_materialized_parsed_events(
    spark, sample_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "from_json|SinglePartition|Cartesian|NestedLoop|Python", plan_text
    )


def test_scans_prune_unused_columns(spark, sample_dir, plan):
    assert "ReadSchema: struct<data:string>" in plan(
        QUERIES["stg_user_events"](spark, sample_dir)
    )
    assert "data:string" not in plan(
        QUERIES["daily_volume_anomalies"](spark, sample_dir)
    )


def test_small_files_are_parsed_in_parallel_without_a_shuffle(spark, tmp_path, plan):
    raw = make_raw_events(
        spark, [make_payload(user=str(n)) for n in range(3_200)]
    ).repartition(16)
    raw.write.parquet(str(tmp_path / "raw_event_files.parquet"))
    events = QUERIES["stg_user_events"](spark, str(tmp_path))
    assert "Exchange" not in plan(events)
    partition_sizes = [
        count for _, count in events.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * 3_200 / min(
        spark.sparkContext.defaultParallelism, 16
    )


@pytest.mark.parametrize("as_of", [False, True])
def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    session, plan, as_of
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    timestamp = start_of_day(lit("2025-01-01"))
    events = session.range(0, 60_000, 1, 8).withColumns(
        {
            "key": expr("if(id % 3 = 0, 0, id)"),
            "noise": xxhash64("id"),
            "time": timestamp,
        }
    )
    validity = {"valid_from": timestamp, "valid_to": start_of_day(lit("2025-02-01"))}
    versions = session.range(60_000).toDF("key").withColumns(validity)
    dimension = deduplicate_dimension(versions.repartition(4), "key")
    if as_of:
        joined = lookup_as_of(events, dimension, "key", "time")
    else:
        joined = lookup(events, dimension, "key")
    aggregated = joined.groupBy("key", "noise").agg(F.max("valid_from"))
    assert len(aggregated.collect()) == 60_000
    assert "skew=true" in plan(aggregated)


def test_high_volume_user_has_one_span_per_time_bucket(spark):
    offset = make_dt_interval(secs=col("id"))
    day_of_events = spark.range(86_400).select(
        lit("guest").alias("user_id"),
        (start_of_day(lit("2025-01-01")) + offset).alias("event_ts"),
        lit(1).alias("duration"),
    )
    assert activity_spans(day_of_events, SESSION_GAP).count() == 48

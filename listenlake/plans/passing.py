"""Publish only rows that pass the data quality checks, and store rejected rows separately."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from listenlake.functions.times import timestamp_ntz_literal
from listenlake.incremental.history import EPISODES, USERS, DimensionSpec
from listenlake.models.staging import parse_events
from listenlake.operators.joins import fits_broadcast, lookup, union_by_name
from listenlake.operators.ranking import first_per_key
from listenlake.plans.build import build_and_test
from listenlake.plans.observability import record_build
from listenlake.plans.warehouse import Warehouse
from listenlake.quality.suite import EARLIEST_EVENT_TIME
from listenlake.session import run_concurrently
from listenlake.sources.exports import EXPORT_SCHEMAS, read_export
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.location import Location
from listenlake.sources.scratch import MaterializationScope
from listenlake.sources.tables import publish

KEPT = "kept"
# Episode columns covered by the not-null checks, in addition to the key.
_REQUIRED_EPISODE_COLUMNS = ["podcast_id", "duration_seconds"]


def publish_passing_rows(
    source: Warehouse, target: Warehouse, exports: Location
) -> DataFrame:
    """Build `target` from the raw rows of `source` that pass all checks, and export its marts.

    Rejected rows are written with their `outcome` to the target's `set_aside/`; the source is not
    modified. Returns the `row_count` per `name` and `outcome` for the input tables, built models,
    passed checks and exports.
    """
    if source.data_dir is None and source.root.qualified == target.root.qualified:
        raise ValueError("The passing rows need a warehouse of their own")
    spark = target.spark
    is_valid = col("outcome") == KEPT
    with MaterializationScope() as scope:
        users, episodes = run_concurrently(
            spark,
            [
                partial(
                    _classify_dimension_rows, source.raw("raw_users"), USERS, [], scope
                ),
                partial(
                    _classify_dimension_rows,
                    source.raw("raw_episodes"),
                    EPISODES,
                    _REQUIRED_EPISODE_COLUMNS,
                    scope,
                ),
            ],
        )
        raw_events = source.raw("raw_event_files")
        events = _classify_event_rows(
            raw_events, users.filter(is_valid), episodes.filter(is_valid), scope
        )
        classified_tables = {
            "raw_users": users,
            "raw_episodes": episodes,
            "raw_event_files": events,
        }

        def write_and_count(name: str) -> DataFrame:
            target.store_raw(
                name, classified_tables[name].filter(is_valid).drop("outcome")
            )
            rejected_df = publish(
                classified_tables[name].filter(~is_valid),
                target.root / "set_aside",
                name,
            )
            valid_counts = _count_by_outcome(name, lit(KEPT), target.raw(name))
            return valid_counts.union(
                _count_by_outcome(name, col("outcome"), rejected_df)
            )

        input_counts = run_concurrently(
            spark, [partial(write_and_count, name) for name in classified_tables]
        )

    build = build_and_test(target)
    record_build(target, build)
    build.checks.raise_if_failed()
    target.export(exports)
    model_counts = [
        (run.model, "built", run.row_count) for run in build.runs if run.row_count
    ]
    return union_by_name(
        [
            create_dataframe(
                spark, model_counts, "name string, outcome string, row_count bigint"
            ),
            *input_counts,
            _count_by_outcome("check_report", col("status"), build.checks.report),
            *(
                _count_by_outcome(name, lit("exported"), read_export(exports, name))
                for name in EXPORT_SCHEMAS
            ),
        ]
    )


def _classify_dimension_rows(
    raw: DataFrame,
    dimension: DimensionSpec,
    required: list[str],
    copies: MaterializationScope,
) -> DataFrame:
    """Add an `outcome` to each raw dimension row: `KEPT` or the check it fails.

    Among rows that pass the not-null checks, the first per key in attribute order is kept.
    """
    indexed_df = copies.keep(raw.withColumn("row", monotonically_increasing_id()))
    staged_df = dimension.stage(indexed_df.withColumn("written", struct(*raw.columns)))
    is_complete = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in [dimension.key, *required])
    )
    deduplicated_df = first_per_key(
        staged_df.filter(is_complete), [dimension.key], dimension.attributes
    )
    flagged_df = staged_df.join(
        deduplicated_df.select("row", lit(KEPT).alias("chosen")), "row", "left"
    )
    outcome = coalesce("chosen", when(is_complete, "unique").otherwise("not_null"))
    return copies.keep(flagged_df.select("written.*", outcome.alias("outcome")))


def _classify_event_rows(
    raw: DataFrame, users: DataFrame, episodes: DataFrame, copies: MaterializationScope
) -> DataFrame:
    """Add an `outcome` to each raw event row: `KEPT` or the reason it is rejected.

    Events are joined to the keys missing from the dimensions. These orphan keys can still be
    broadcast when the dimensions are too large, which avoids shuffling the payloads twice.
    """
    is_too_early = col("event_ts") < timestamp_ntz_literal(EARLIEST_EVENT_TIME)
    reject_reason = (
        when(isnotnull("issue_type"), "invalid")
        .when(is_too_early, "accepted_range")
        .alias("flaw")
    )
    flagged_df = parsed_df = copies.keep(
        parse_events(raw).select(*raw.columns, "user_id", "episode_id", reject_reason)
    )
    for dimension_df, key in ((users, "user_id"), (episodes, "episode_id")):
        referenced_keys = parsed_df.filter(isnull("flaw")).select(key).distinct()
        orphan_keys = copies.keep(referenced_keys.join(dimension_df, key, "left_anti"))
        orphan_flags = orphan_keys.withColumn(f"unknown_{key}", lit("relationships"))
        flagged_df = lookup(
            flagged_df,
            broadcast(orphan_flags) if fits_broadcast(orphan_keys) else orphan_flags,
            key,
        )
    outcome = coalesce("flaw", "unknown_user_id", "unknown_episode_id", lit(KEPT))
    return flagged_df.select(*raw.columns, outcome.alias("outcome"))


def _count_by_outcome(name: str, outcome: Column, df: DataFrame) -> DataFrame:
    grouped = df.groupBy(lit(name).alias("name"), outcome.alias("outcome"))
    return grouped.agg(count("*").alias("row_count"))

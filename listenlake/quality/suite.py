"""The warehouse's 24 data quality checks, with helpers to run them and inspect failing rows."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from listenlake.models.marts import with_staging_names
from listenlake.models.staging import EVENT_TYPES, ISSUE_TYPES
from listenlake.operators.joins import union_by_name
from listenlake.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Relationships,
    Unique,
    check_report,
)
from listenlake.sources.inputs import create_dataframe

logger = logging.getLogger(__name__)

# Events dated before this come from devices with an incorrect clock.
EARLIEST_EVENT_TIME = datetime(2024, 1, 1)

UNIQUE_EVENTS = Unique("fact_user_events", "Event ID", screened=True)
WAREHOUSE_CHECKS: tuple[Check, ...] = (
    NotNull("stg_user_events", "event_id"),
    NotNull("stg_user_events", "user_id"),
    NotNull("stg_user_events", "episode_id"),
    NotNull("stg_user_events", "event_ts"),
    AcceptedValues("stg_user_events", "event_type", EVENT_TYPES),
    AcceptedValues("stg_user_events_invalid", "issue_type", ISSUE_TYPES),
    NotNull("stg_users", "user_id"),
    NotNull("stg_episodes", "episode_id"),
    NotNull("stg_episodes", "podcast_id"),
    Unique("dim_episodes", "Episode ID"),
    NotNull("dim_episodes", "Episode ID"),
    NotNull("dim_episodes", "Podcast ID"),
    NotNull("dim_episodes", "Duration (seconds)"),
    Unique("dim_users", "User ID"),
    NotNull("dim_users", "User ID"),
    UNIQUE_EVENTS,
    NotNull("fact_user_events", "Event ID"),
    NotNull("fact_user_events", "Event Timestamp"),
    AcceptedRange("fact_user_events", "Event Timestamp", minimum=EARLIEST_EVENT_TIME),
    NotNull("fact_user_events", "User ID"),
    Relationships("fact_user_events", "User ID", "dim_users", "User ID"),
    NotNull("fact_user_events", "Episode ID"),
    Relationships("fact_user_events", "Episode ID", "dim_episodes", "Episode ID"),
    AcceptedValues("fact_user_events", "Event Type", EVENT_TYPES),
)


class ChecksFailedError(RuntimeError):
    """Raised when failing checks must stop a job."""


@dataclass(frozen=True)
class Outcome:
    """The result of a check run: a report with one row per check, and its failed rows."""

    report: DataFrame
    failed: tuple[Row, ...]

    @classmethod
    def of(cls, report: DataFrame) -> "Outcome":
        """Collect a report that has a `status` column, and log a warning if any check failed."""
        rows = sorted(report.collect())
        outcome = cls(
            create_dataframe(report.sparkSession, rows, report.schema.toDDL()),
            tuple(row for row in rows if row.status == "fail"),
        )
        if outcome.failed:
            logger.warning("%d of %d checks failed", len(outcome.failed), len(rows))
        return outcome

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_if_failed(self) -> None:
        if self.failed:
            lines = (" ".join(map(str, row)) for row in self.failed)
            raise ChecksFailedError(
                "\n".join([f"{len(self.failed)} checks failed:", *lines])
            )


def run_checks(
    models: Models,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    grouped: Collection[Unique] = (),
) -> Outcome:
    """Run all checks without stopping on failures. For `grouped`, see `check_report`."""
    return Outcome.of(check_report(models, checks, grouped))


def not_null_failures(models: Models) -> DataFrame:
    """Return the failing rows of the given models, once per failed not-null check."""
    return union_by_name(
        with_staging_names(_labelled_failures(check, models))
        for check in _checks_for_models(models, NotNull)
    )


def unique_failures(models: Models) -> DataFrame:
    """Return each duplicate key in the given models with its row count."""
    return union_by_name(
        _labelled_failures(check, models)
        for check in _checks_for_models(models, Unique)
    )


def orphan_events(models: Models) -> DataFrame:
    """Return orphaned fact events, with one row per unmatched foreign key."""
    return union_by_name(
        check.failing_rows(models).select(
            col("Event ID").alias("event_id"),
            lit(check.column).alias("column_name"),
            check.value.alias("missing_id"),
            col("Event Timestamp").alias("event_ts"),
        )
        for check in _checks_for_models(models, Relationships)
    )


def _checks_for_models(models: Models, check_type: type[Check]) -> list[Check]:
    matching_checks = [
        check for check in WAREHOUSE_CHECKS if isinstance(check, check_type)
    ]
    return [
        check for model in models for check in matching_checks if check.model == model
    ]


def _labelled_failures(check: Check, models: Models) -> DataFrame:
    return check.failing_rows(models).select(
        lit(check.model).alias("model"), lit(check.column).alias("column_name"), "*"
    )

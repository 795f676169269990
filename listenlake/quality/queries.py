"""Data quality check, audit and monitoring queries over a directory of raw tables."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listenlake.models import marts, staging
from listenlake.models.catalog import define_models
from listenlake.models.dataset import Dataset
from listenlake.quality import audits, monitoring, suite
from listenlake.session import run_concurrently
from listenlake.sources.inputs import filter_by_load_time
from listenlake.sources.scratch import materialize, materialized, resolve_output_folder

MONTHLY_RUNS = (date(2025, 5, 1), date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1))


def check_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return failure counts for all 24 checks. Log any failures, and raise if `strict`."""
    data = Dataset(spark, data_dir)
    with materialized(_select_check_columns(data)) as parsed:
        outcome = _run_checks(data, parsed)
    if strict:
        outcome.raise_if_failed()
    return outcome.report


def check_history(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = MONTHLY_RUNS,
    out: str | None = None,
) -> DataFrame:
    """Run the warehouse checks as of each date, record the reports and return the history."""
    data = Dataset(spark, data_dir)
    history = monitoring.CheckHistory(
        resolve_output_folder(spark, out) / "check_history"
    )

    def run_and_record(parsed: DataFrame, run_date: date) -> None:
        history.record(
            run_date,
            _run_checks(data, filter_by_load_time(parsed, before=run_date)).report,
        )

    with materialized(_select_check_columns(data)) as parsed:
        run_concurrently(
            spark,
            [partial(run_and_record, parsed, run_date) for run_date in set(run_dates)],
        )
    return history.read()


def check_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows that fail a not-null check, so they can be fixed at the source."""
    return suite.not_null_failures(_dimensions(Dataset(spark, data_dir)))


def check_unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the dimension and fact tables."""
    data = Dataset(spark, data_dir)
    fact = marts.fact_user_events(data.events)
    return suite.unique_failures({**_dimensions(data), "fact_user_events": fact})


def check_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact events whose user or episode is missing from its dimension table."""
    data = Dataset(spark, data_dir)
    fact = materialize(
        marts.fact_user_events(data.events).drop("Event Type", "Duration")
    )
    return suite.orphan_events({**_dimensions(data), "fact_user_events": fact})


def check_accepted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types that apps send but the warehouse rejects."""
    return audits.unaccepted_event_types(Dataset(spark, data_dir).parsed_events)


def check_event_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dated before the accepted range, with their source files."""
    return audits.events_before_range(_events_with_provenance(spark, data_dir))


def check_duration_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with an unexpected, missing, negative or longer-than-episode duration."""
    data = Dataset(spark, data_dir)
    return audits.duration_violations(data.fact, data.episodes)


def invalid_row_gate(
    spark: SparkSession, data_dir: str, max_share: float = 0.01, strict: bool = False
) -> DataFrame:
    """Return each issue type's share of the raw rows.

    If any share exceeds `max_share`, log a warning, and raise if `strict`.
    """
    outcome = audits.check_invalid_row_share(
        Dataset(spark, data_dir).parsed_events, max_share
    )
    if strict:
        outcome.raise_if_failed()
    return outcome.report


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid, duplicate and new row counts for each file."""
    return audits.load_reconciliation(Dataset(spark, data_dir).parsed_events)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events loaded more than once, flagging those with conflicting duplicates."""
    return audits.duplicate_events(_events_with_provenance(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload fields and types with their first and last load dates."""
    raw = Dataset(spark, data_dir).raw_events
    return monitoring.payload_field_drift(raw, staging.PAYLOAD_FIELDS)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event arrival delay statistics per load date."""
    return monitoring.late_arrival_profile(_events_with_provenance(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per load date, flagging anomalies and outages."""
    return monitoring.daily_volume_anomalies(
        Dataset(spark, data_dir).table("raw_event_files")
    )


def extract_completeness(
    spark: SparkSession, data_dir: str, max_loss: float = 0.1
) -> DataFrame:
    """Return the size of each nightly extract, flagging those that appear truncated."""
    data = Dataset(spark, data_dir)
    keys = {"user_extracts": "user_id", "episode_extracts": "episode_id"}
    ids = {
        name: data.table(name).select("extract_date", key) for name, key in keys.items()
    }
    return monitoring.extract_completeness(ids, max_loss)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 8, 2)
) -> DataFrame:
    """Return the latest load times of the events and both nightly extracts."""
    data = Dataset(spark, data_dir)
    load_times = {
        "raw_event_files": data.table("raw_event_files").select(
            "source_file_loaded_at"
        ),
        "user_extracts": monitoring.extract_load_times(data.table("user_extracts")),
        "episode_extracts": monitoring.extract_load_times(
            data.table("episode_extracts")
        ),
    }
    return monitoring.source_freshness(load_times, as_of)


def _select_check_columns(data: Dataset) -> DataFrame:
    """Return parsed events without the payload and file name columns, which no check reads."""
    return data.parsed_events.drop("data", "source_file_name")


def _run_checks(data: Dataset, parsed: DataFrame) -> suite.Outcome:
    parsed = parsed.withColumn("data", lit(None).cast("string"))
    models = define_models(parsed, data.table("raw_users"), data.table("raw_episodes"))
    return suite.run_checks(models, grouped=[suite.UNIQUE_EVENTS])


def _dimensions(data: Dataset) -> dict[str, DataFrame]:
    return {
        "dim_users": marts.dim_users(data.staged_users),
        "dim_episodes": marts.dim_episodes(data.staged_episodes),
    }


def _events_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_user_events(
        Dataset(spark, data_dir).raw_events, audits.PROVENANCE
    )

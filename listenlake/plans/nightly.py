"""The nightly job: ingest new files, update the warehouse, run checks and export the marts."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listenlake.functions.times import timestamp_literal
from listenlake.plans.warehouse import Warehouse
from listenlake.quality.monitoring import CheckHistory
from listenlake.quality.suite import Outcome, run_checks
from listenlake.session import run_concurrently
from listenlake.sources.exports import export_marts
from listenlake.sources.landing import EVENT_FILE_PATTERN, EVENT_FOLDER, list_files
from listenlake.sources.location import Location


class IncompleteLoadError(RuntimeError):
    """Raised when files that arrived before the cutoff are missing from the raw table."""


def get_check_history(warehouse: Warehouse) -> CheckHistory:
    """Return the history table where the nightly job records its check results."""
    return CheckHistory(warehouse.monitoring / "check_history")


def nightly_run(
    warehouse: Warehouse, landing: Location, cutoff: datetime, exports: Location
) -> Outcome:
    """Ingest the event files that arrived before `cutoff` and publish the updated marts.

    A naive cutoff is treated as UTC. Failed checks are recorded under the cutoff date and returned,
    but do not abort the run. The run is idempotent: retrying never loads or counts a row twice.
    """
    cutoff = cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff
    _ingest_due_files(warehouse, landing, cutoff)
    warehouse.catch_up()
    models = warehouse.models()
    check_results, _ = run_concurrently(
        warehouse.spark,
        [partial(run_checks, models), partial(export_marts, models, exports)],
    )
    get_check_history(warehouse).record(cutoff.date(), check_results.report)
    return check_results


def _ingest_due_files(
    warehouse: Warehouse, landing: Location, cutoff: datetime
) -> None:
    landing.require()
    events_dir = landing / EVENT_FOLDER
    if not events_dir.exists():
        return

    def list_due_files() -> DataFrame:
        return list_files(events_dir, EVENT_FILE_PATTERN).filter(
            col("arrived_at") < timestamp_literal(cutoff)
        )

    warehouse.raw_events.load_once(list_due_files())
    # List the files again to detect any that were still in transit during the load.
    if missing_count := warehouse.raw_events.not_loaded(list_due_files()).count():
        raise IncompleteLoadError(
            f"{missing_count} files due by {cutoff} are not loaded; run again"
        )

"""The full refresh: load event and CSV files, build and check the marts, and export them as CSV."""

import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from listenlake.plans.build import Build, build_and_test
from listenlake.plans.observability import record_build
from listenlake.plans.warehouse import RAW_TABLES, Warehouse
from listenlake.quality.suite import ChecksFailedError
from listenlake.sources.event_files import FILES_PER_LOAD, LoadReport
from listenlake.sources.exports import EXPORT_SCHEMAS
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.landing import list_files
from listenlake.sources.location import Location

logger = logging.getLogger(__name__)

TASKS = (
    "truncate",
    "load_csv",
    "load_events",
    "build_and_test",
    "record_checks",
    "export",
)


@dataclass(frozen=True)
class Refresh:
    """A resumable run of the six `TASKS`.

    Tasks share state only through storage, so a scheduler can run each in a separate process.
    Completion markers are stored in the warehouse under `run_id`; reusing the ID resumes the run.
    """

    warehouse: Warehouse
    events: Location
    users_csv: Location
    episodes_csv: Location
    exports: Location
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    files_per_load: int = FILES_PER_LOAD
    on_load: Callable[[LoadReport], None] = lambda report: None

    def run(self) -> None:
        """Run the pending tasks in order. Failed checks abort the run with `ChecksFailedError`."""
        for task in TASKS:
            self.run_task(task)

    def run_task(self, task: str) -> None:
        """Run one task, skipping it if it has already completed in this run."""
        if self.finished(task):
            return
        logger.info("Run %s: starting %s", self.run_id, task)
        warehouse = self.warehouse
        match task:
            case "truncate":
                # Validate the source paths before truncating, so a typo cannot cause data loss.
                for source in (self.events, self.users_csv, self.episodes_csv):
                    source.require()
                warehouse.truncate_raw()
            case "load_csv":
                warehouse.load_reference_files(self.users_csv, self.episodes_csv)
            case "load_events":
                files = list_files(self.events)
                warehouse.raw_events.load_once(files, self.files_per_load, self.on_load)
            case "build_and_test":
                build_and_test(warehouse).checks.raise_if_failed()
            case "record_checks":
                record_build(warehouse, Build.last(warehouse))
            case "export":
                warehouse.export(self.exports)
            case _:
                raise ValueError(f"The tasks are {TASKS}, not {task!r}")
        self._marker(task).touch()

    def finished(self, task: str) -> bool:
        return self._marker(task).exists()

    def summary(self) -> DataFrame:
        """Summarize the load, build, test and export stages. The checks must have run first."""
        build = Build.last(self.warehouse)
        model_counts = {run.model: run.row_count for run in build.runs}
        failure_count = len(build.checks.failed)
        rows = [
            ("load", name, self.warehouse.raw(name).count(), "ok")
            for name in RAW_TABLES
        ]
        rows += [("build", name, count, "ok") for name, count in model_counts.items()]
        rows += [
            ("test", "check_report", failure_count, "failed" if failure_count else "ok")
        ]
        if self.finished("export"):
            rows += [
                ("export", name, model_counts[name], "ok") for name in EXPORT_SCHEMAS
            ]
        else:
            rows += [("export", name, None, "blocked") for name in EXPORT_SCHEMAS]
        schema = "stage string, name string, row_count bigint, status string"
        return create_dataframe(self.warehouse.spark, rows, schema)

    def _marker(self, task: str) -> Location:
        return self.warehouse.root / "refreshes" / self.run_id / f"{task}.done"


def full_refresh(
    warehouse: Warehouse,
    events: Location,
    users_csv: Location,
    episodes_csv: Location,
    exports: Location,
) -> DataFrame:
    """Run a full refresh and return its summary.

    The marts are overwritten even if checks fail afterwards. The monitoring tables and exports
    are written only if all checks pass.
    """
    refresh = Refresh(warehouse, events, users_csv, episodes_csv, exports)
    with suppress(ChecksFailedError):
        refresh.run()
    return refresh.summary()

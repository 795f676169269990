"""Build all models from the raw tables, publish them and run data quality checks."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from listenlake.models.catalog import MODELS
from listenlake.operators.joins import union_by_name
from listenlake.plans.warehouse import Warehouse
from listenlake.quality.checks import CHECK_REPORT_SCHEMA
from listenlake.quality.suite import Outcome, run_checks
from listenlake.session import run_concurrently
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.location import Location

MODEL_RUNS_SCHEMA = (
    "model string, layer string, materialized string, row_count bigint, seconds double"
)


class ModelRun(NamedTuple):
    """Build statistics for one model. Views have no build time of their own."""

    model: str
    layer: str
    materialized: str
    row_count: int
    seconds: float


@dataclass(frozen=True)
class Build:
    """The result of one build. `checks.passed` indicates whether its marts passed validation."""

    started_at: datetime
    runs: tuple[ModelRun, ...]
    checks: Outcome

    @classmethod
    def last(cls, warehouse: Warehouse) -> "Build":
        """Load the warehouse's latest build, which may have been saved by another process."""
        payload = json.loads(_last_build_location(warehouse).read_text())
        return cls(
            datetime.fromisoformat(payload["started_at"]),
            tuple(ModelRun(*run) for run in payload["runs"]),
            Outcome.of(
                create_dataframe(
                    warehouse.spark, payload["checks"], CHECK_REPORT_SCHEMA
                )
            ),
        )

    def save(self, warehouse: Warehouse) -> None:
        payload = {
            "started_at": self.started_at.isoformat(),
            "runs": self.runs,
            "checks": self.checks.report.collect(),
        }
        _last_build_location(warehouse).write_text(json.dumps(payload))

    def model_runs(self) -> DataFrame:
        return create_dataframe(
            self.checks.report.sparkSession, self.runs, MODEL_RUNS_SCHEMA
        )

    def summary(self) -> DataFrame:
        """Return each model's layer, materialization, row count, and total and failed checks."""
        return with_check_counts(self.model_runs().drop("seconds"), self.checks.report)


def with_check_counts(model_runs: DataFrame, report: DataFrame) -> DataFrame:
    """Add the `checks` and `failed_checks` counts for each model."""
    counts_df = report.groupBy("model").agg(
        count("*").alias("checks"),
        count_if(col("status") == "fail").alias("failed_checks"),
    )
    return model_runs.join(counts_df, "model", "left").fillna(
        0, ["checks", "failed_checks"]
    )


def build_and_test(warehouse: Warehouse) -> Build:
    """Rebuild the five marts, register all models as SQL views, and run the checks on them.

    Payloads are parsed once for all models. Failed checks neither abort nor roll back the build,
    and a mart whose write fails keeps its previous rows.
    """
    started_at = datetime.now(UTC)
    durations = (
        dict.fromkeys((model.name for model in MODELS), 0.0) | warehouse.rebuild()
    )
    views = warehouse.register_views()
    models = {model.name: views[model.name] for model in MODELS}
    jobs = [partial(count_rows, models), partial(run_checks, models)]
    row_counts, check_results = run_concurrently(warehouse.spark, jobs)
    runs = (
        ModelRun(
            model.name,
            model.layer,
            model.materialized,
            row_counts[model.name],
            durations[model.name],
        )
        for model in MODELS
    )
    build = Build(started_at, tuple(runs), check_results)
    build.save(warehouse)
    return build


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single Spark action."""
    tagged_df = union_by_name(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())


def _last_build_location(warehouse: Warehouse) -> Location:
    return warehouse.root / "last_build.json"

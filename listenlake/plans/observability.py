"""Monitoring tables for each build: model runs, check results, source freshness and lineage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from listenlake.functions.times import epoch_micros, timestamp_literal
from listenlake.models.catalog import MODELS
from listenlake.plans.build import MODEL_RUNS_SCHEMA, Build, with_check_counts
from listenlake.plans.warehouse import CSV_TABLES, Warehouse
from listenlake.quality.checks import CHECK_REPORT_SCHEMA
from listenlake.quality.monitoring import source_freshness
from listenlake.session import run_concurrently
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.tables import LogTable

MONITORING_TABLES = {
    "model_runs": MODEL_RUNS_SCHEMA,
    "test_results": CHECK_REPORT_SCHEMA,
    "source_freshness": "source string, last_loaded_at timestamp, age_seconds double",
    "lineage": "model string, upstream string, distance int",
}


def get_monitoring_table(warehouse: Warehouse, name: str) -> LogTable:
    """Return one of the `MONITORING_TABLES`, which holds the rows of every recorded build."""
    return LogTable(
        warehouse.monitoring / name, f"built_at timestamp, {MONITORING_TABLES[name]}"
    )


def record_build(warehouse: Warehouse, build: Build) -> None:
    """Append a build to the four monitoring tables. Recording the same build again is a no-op."""
    dfs_by_table = {
        "model_runs": build.model_runs(),
        "test_results": build.checks.report,
        "source_freshness": source_freshness(_load_times(warehouse), build.started_at),
        "lineage": create_dataframe(
            warehouse.spark, _lineage(), MONITORING_TABLES["lineage"]
        ),
    }

    def append_to_table(name: str) -> None:
        df = dfs_by_table[name].withColumn(
            "built_at", timestamp_literal(build.started_at)
        )
        get_monitoring_table(warehouse, name).append(
            df.hint("rebalance"), _idempotency_token(build)
        )

    run_concurrently(
        warehouse.spark, [partial(append_to_table, name) for name in dfs_by_table]
    )


def build_overview(warehouse: Warehouse, build: Build) -> DataFrame:
    """Summarize the health of each model in a recorded build from the monitoring tables.

    Each row includes the model's own check counts, the number of failed checks in all upstream
    models, and the time its source was last loaded.
    """
    runs_df, results_df, freshness_df, lineage_df = (
        get_monitoring_table(warehouse, name)
        .read_commits([_idempotency_token(build)])
        .drop("built_at")
        for name in MONITORING_TABLES
    )
    failures_df = results_df.filter("status = 'fail'").select(
        col("model").alias("upstream"), "status"
    )
    upstream_df = (
        lineage_df.join(failures_df, "upstream", "left")
        .join(freshness_df, col("upstream") == col("source"), "left")
        .groupBy("model")
        .agg(
            count("status").alias("failed_checks_upstream"),
            min_by("upstream", "distance").alias("reads"),
            F.max("source").alias("source"),
            F.max("last_loaded_at").alias("source_loaded_at"),
        )
    )
    return with_check_counts(runs_df.drop("seconds"), results_df).join(
        upstream_df, "model"
    )


def _load_times(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the load timestamps of each raw table.

    Events store their load time. The other tables are fully overwritten on each load, so their
    file modification times are used instead.
    """
    load_times = {
        "raw_event_files": warehouse.raw("raw_event_files").select(
            "source_file_loaded_at"
        )
    }
    for name in CSV_TABLES:
        df = warehouse.raw(name)
        loaded_at_expr = (
            "_metadata.file_modification_time" if df.inputFiles() else "timestamp(NULL)"
        )
        load_times[name] = df.selectExpr(loaded_at_expr)
    return load_times


def _lineage() -> list[tuple[str, str, int]]:
    """Return `(model, upstream, distance)` for every direct and transitive dependency."""
    upstream_by_model = {model.name: model.reads for model in MODELS}
    edges = []
    for model in upstream_by_model:
        upstream, distance = model, 0
        while upstream in upstream_by_model:
            upstream = upstream_by_model[upstream]
            distance = distance + 1
            edges.append((model, upstream, distance))
    return edges


def _idempotency_token(build: Build) -> str:
    return f"build-{epoch_micros(build.started_at)}"

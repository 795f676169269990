"""Build, maintenance, monitoring and export jobs exposed as queries over a raw data directory.

Tables and files are written to `out`, or to a scratch directory by default.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from listenlake.functions.common import total
from listenlake.incremental.history import get_extract_dates
from listenlake.models import marts
from listenlake.models.catalog import define_models
from listenlake.models.dataset import Dataset
from listenlake.models.sessions import int_user_sessions
from listenlake.models.staging import EVENT_COLUMNS, select_valid_events
from listenlake.operators.comparison import compute_group_fingerprints, row_digest
from listenlake.operators.joins import fits_broadcast, lookup, union_by_name
from listenlake.plans import maintenance, passing
from listenlake.plans.build import build_and_test
from listenlake.plans.observability import build_overview, record_build
from listenlake.plans.warehouse import RAW_TABLES, Warehouse
from listenlake.session import run_concurrently
from listenlake.sources.exports import EXPORT_SCHEMAS, export_marts, read_export, unload
from listenlake.sources.inputs import create_dataframe, read_input
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialize, materialized, resolve_output_folder
from listenlake.sources.tables import publish

# Tables whose size grows with event volume.
_EVENT_TABLES = (
    "raw_event_files",
    "stg_user_events",
    "int_user_sessions",
    "fact_user_events",
)
_DIGEST_BUCKETS = 64


def build_and_test_models(
    spark: SparkSession, data_dir: str, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build, publish and check all models. Failed checks are logged, or raised if `strict`."""
    build = build_and_test(Warehouse(resolve_output_folder(spark, out), data_dir))
    if strict:
        build.checks.raise_if_failed()
    return build.summary()


def observability_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the warehouse, write its monitoring tables, and return a health summary per model."""
    warehouse = Warehouse(resolve_output_folder(spark, out), data_dir)
    build = build_and_test(warehouse)
    record_build(warehouse, build)
    return build_overview(warehouse, build)


def export_marts_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export both KPI marts as CSV and return the rows read back from the files."""
    output_dir = resolve_output_folder(spark, out)
    with materialized(Dataset(spark, data_dir).events.drop("event_id")) as events:
        kpi_marts = {
            "mart_top_episodes": marts.mart_top_episodes(events),
            "mart_user_session_metrics": marts.mart_user_session_metrics(
                int_user_sessions(events)
            ),
        }
        publish_jobs = [
            partial(publish, df, output_dir / "marts", name)
            for name, df in kpi_marts.items()
        ]
        published_marts = dict(
            zip(kpi_marts, run_concurrently(spark, publish_jobs), strict=True)
        )
    exports = output_dir / "exports"
    export_marts(published_marts, exports)
    return union_by_name(_labelled_export(exports, name) for name in EXPORT_SCHEMAS)


def unload_mart_slice(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 7, 1),
    last: date = date(2025, 7, 31),
    out: str | None = None,
) -> DataFrame:
    """Unload metrics for listeners whose last session is in a date range, partitioned by date."""
    mart_df = marts.mart_user_session_metrics(Dataset(spark, data_dir).sessions)
    in_range = col("last_session_date").between(first, last)
    return unload(
        mart_df,
        in_range,
        resolve_output_folder(spark, out) / "unload",
        by="last_session_date",
    )


def publish_passing_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and export a warehouse from rows that pass the checks; return row counts by outcome."""
    output_dir = resolve_output_folder(spark, out)
    source = Warehouse(output_dir, data_dir)
    target = Warehouse(output_dir / "passing")
    return passing.publish_passing_rows(source, target, output_dir / "exports")


def replay_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recover events with a malformed type or timestamp, and report the fact table changes."""
    warehouse = _build_warehouse_copy(
        resolve_output_folder(spark, out), data_dir, ["raw_event_files"]
    )
    fact_table = warehouse.events.fact
    event_values = struct(*EVENT_COLUMNS[1:])
    recoverable_df = select_valid_events(
        warehouse.events.recoverable(maintenance.FORMAT_REPAIRS)
    )
    with materialized(recoverable_df.select("event_id", "event_ts")) as event_keys:
        before_df = materialize(
            fact_table.copies_of(event_keys).select(
                "event_id", event_values.alias("before")
            )
        )
    recovered_df = maintenance.replay_quarantine(warehouse)
    after_df = fact_table.copies_of(recovered_df).join(
        recovered_df.groupBy("event_id").count(), "event_id"
    )
    comparison_df = after_df.join(before_df, "event_id", "left")
    change_type = when(isnull("before"), "insert").when(
        col("before") == event_values, "same"
    )
    return comparison_df.select(
        *EVENT_COLUMNS,
        col("count").alias("recovered_rows"),
        change_type.otherwise("update").alias("change_type"),
    )


def erase_listeners(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Erase users dropped from the latest extract, and report the row changes per table."""
    warehouse = _build_warehouse_copy(
        resolve_output_folder(spark, out), data_dir, RAW_TABLES
    )
    extracts = read_input(spark, data_dir, "user_extracts")
    warehouse.histories["users"].apply(extracts)
    is_latest = col("extract_date") == lit(
        max(get_extract_dates(extracts), default=None)
    )
    users = extracts.groupBy("user_id").agg(bool_or(is_latest).alias("listed"))
    ids_to_erase = materialize(users.filter("NOT listed").select("user_id"))

    bucket_keys, tables = ["name", "bucket"], _read_tables(warehouse)
    erasure_flags = ids_to_erase.withColumn("erased", lit(True))
    erasure_flags = (
        broadcast(erasure_flags) if fits_broadcast(erasure_flags) else erasure_flags
    )
    flagged_digests = lookup(_row_digests(tables), erasure_flags, "user_id")
    before_df = materialize(
        compute_group_fingerprints(flagged_digests, [*bucket_keys, "erased"])
    )
    baseline_digests = _baseline_digests(tables, Dataset(spark, data_dir))
    maintenance.erase_listeners(warehouse, ids_to_erase)
    tables = _read_tables(warehouse)
    after_df = materialize(
        compute_group_fingerprints(_row_digests(tables), bucket_keys)
    )
    count_dfs = [
        create_dataframe(
            spark, [(name, 0) for name in tables], "name string, changed bigint"
        ),
        before_df.select("name", col("rows").alias("old")),
        after_df.select("name", col("rows").alias("new")),
    ]

    # Compare individual rows only in buckets whose fingerprint differs from the pre-erasure
    # fingerprint of the retained rows.
    mismatched_df = after_df.join(
        before_df.filter(isnull("erased")), [*bucket_keys, "fingerprint"], "left_anti"
    )
    if changed_buckets := mismatched_df.select(*bucket_keys).collect():
        changed_tables = sorted({name for name, _ in changed_buckets})
        buckets_df = broadcast(
            create_dataframe(spark, changed_buckets, "name string, bucket bigint")
        )
        new_digests = _row_digests(
            {name: tables[name] for name in changed_tables}
        ).join(buckets_df, bucket_keys)
        old_digests = union_by_name(
            baseline_digests[name] for name in changed_tables
        ).join(buckets_df, bucket_keys)
        changed_df = new_digests.join(
            old_digests, [*bucket_keys, "digest"], "left_anti"
        )
        count_dfs.append(changed_df.select("name", lit(1).alias("changed")))
    return (
        union_by_name(count_dfs)
        .groupBy("name")
        .agg(
            total("old").alias("rows_before"),
            total("new").alias("rows_after"),
            total("changed").alias("rows_changed"),
        )
    )


def _build_warehouse_copy(
    root: Location, data_dir: str, tables: Sequence[str]
) -> Warehouse:
    """Build a warehouse from copies of the given raw tables, so it can be modified safely."""
    warehouse = Warehouse(root)
    dataset = Dataset(root.spark, data_dir)
    copy_jobs = [
        partial(warehouse.store_raw, name, dataset.table(name)) for name in tables
    ]
    run_concurrently(root.spark, copy_jobs)
    warehouse.catch_up()
    return warehouse


def _read_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = {name: warehouse.raw(name) for name in RAW_TABLES} | warehouse.models()
    return tables | {"users_history_snapshot": warehouse.histories["users"].read()}


def _baseline_digests(
    tables: dict[str, DataFrame], data: Dataset
) -> dict[str, DataFrame]:
    """Return `_row_digests` for each table built from `data`, still readable after it changes.

    Digests of the large tables are recomputed lazily from `data` instead of being materialized.
    """
    raw_tables = {name: data.table(name) for name in RAW_TABLES}
    baseline_tables = raw_tables | define_models(
        data.parsed_events, raw_tables["raw_users"], raw_tables["raw_episodes"]
    )
    small_tables = {
        name: df for name, df in tables.items() if name not in _EVENT_TABLES
    }
    materialized_digests = materialize(_row_digests(small_tables))
    lazy_digests = {
        name: _row_digests({name: baseline_tables[name]}) for name in _EVENT_TABLES
    }
    return lazy_digests | {
        name: materialized_digests.filter(col("name") == name) for name in small_tables
    }


def _row_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each row's table `name`, `digest`, hash `bucket` and, if present, `user_id`."""

    def compute_digests(name: str, df: DataFrame) -> DataFrame:
        df = marts.with_staging_names(df)
        digest = row_digest(df.columns)
        if name == "raw_event_files":
            df = maintenance.with_user_id(df)
        return df.select(
            lit(name).alias("name"), digest, *{"user_id"} & set(df.columns)
        )

    digests_df = union_by_name(compute_digests(name, df) for name, df in tables.items())
    return digests_df.withColumn("bucket", pmod("digest.low", lit(_DIGEST_BUCKETS)))


def _labelled_export(exports: Location, name: str) -> DataFrame:
    df = read_export(exports, name)
    key_column, *value_columns = df.columns
    return df.select(
        lit(name).alias("mart"), col(key_column).alias("id"), *value_columns
    )

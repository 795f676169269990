"""One subcommand per job. The exit status is 1 if data checks fail, and 2 for invalid input."""

import argparse
import inspect
import logging
import sys
import uuid
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from listenlake.incremental.fact import TARGET_FILE_BYTES
from listenlake.incremental.history import DIMENSIONS, OutdatedExtractError
from listenlake.models.catalog import MART_NAMES
from listenlake.models.dimensions import deduplicate_dimension
from listenlake.models.staging import parse_events, stg_users
from listenlake.plans import maintenance
from listenlake.plans.build import build_and_test
from listenlake.plans.history_mart import publish_history_mart
from listenlake.plans.nightly import nightly_run
from listenlake.plans.passing import publish_passing_rows
from listenlake.plans.refresh import TASKS, Refresh
from listenlake.plans.warehouse import Warehouse
from listenlake.quality.audits import check_invalid_row_share
from listenlake.quality.suite import ChecksFailedError, run_checks
from listenlake.registry import QUERIES
from listenlake.session import build_session
from listenlake.sources.csv_files import MissingColumnsError, read_text_csv
from listenlake.sources.event_files import MalformedLineError
from listenlake.sources.exports import unload
from listenlake.sources.inputs import PRODUCER_RECORDS_SCHEMA
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialized
from listenlake.streaming import feeds, figures
from listenlake.streaming.flow import RecordsToDashboard, RecordsToWarehouse
from listenlake.streaming.ingest import FileIngestion, RecordLanding
from listenlake.streaming.job import DEFAULT_INTERVAL, StreamJob, read_table_stream

Command = Callable[[SparkSession, Namespace], None]

INPUT_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MalformedLineError,
    MissingColumnsError,
    OutdatedExtractError,
)
FEEDS = {
    "fact": feeds.FactFeed,
    "sessions": feeds.SessionFeed,
    "top-episodes": feeds.TopEpisodesFeed,
    "dashboard": figures.DailyDashboard,
    "hourly-activity": figures.HourlyCountryActivity,
    "play-matches": figures.PlayMatches,
    "invalid-monitor": figures.InvalidMonitor,
}
OPTIONS = {
    "warehouse": {"help": "the warehouse's folder"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "the folder that holds the raw tables as <name>.parquet"},
    "statement": {"help": "a SQL statement over the raw tables and models"},
    "mart": {"choices": MART_NAMES},
    "dimension": {"choices": DIMENSIONS},
    "feed": {"choices": FEEDS},
    "--events": {"required": True, "help": "a JSON Lines file, or a folder of them"},
    "--users": {"required": True, "help": "the users CSV file or folder"},
    "--episodes": {"required": True, "help": "the episodes CSV file or folder"},
    "--extract": {"required": True, "help": "one night's full CSV copy"},
    "--landing": {"required": True, "help": "the folder that holds raw_events/"},
    "--records": {
        "required": True,
        "help": "a growing folder of producer records in Parquet",
    },
    "--exports": {"required": True, "help": "the folder for the CSV exports"},
    "--target": {
        "required": True,
        "help": "the folder to write; its contents are replaced",
    },
    "--where": {"required": True, "help": "a SQL condition on the mart's rows"},
    "--by": {"required": True, "help": "the column whose values become subfolders"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the extract's date",
    },
    "--first": {"required": True, "type": date.fromisoformat, "help": "the first day"},
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last day, included",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "UTC unless it has a zone; default: now",
    },
    "--strict": {"action": "store_true", "help": "fail on a line that is not JSON"},
    "--ids": {"required": True, "help": "a CSV file or folder with the column user_id"},
    "--into": {"required": True, "help": "the folder of the warehouse to build"},
    "--feed": {"choices": FEEDS, "help": "compact this stopped feed's fact instead"},
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "--max-share": {
        "type": float,
        "default": 0.01,
        "help": "the limit for each reason",
    },
    "--run-id": {"help": "resume the run with this id, or start it"},
    "--task": {"choices": TASKS, "help": "do only this task"},
    "--interval": {"default": DEFAULT_INTERVAL, "help": "the time between batches"},
    "--catch-up": {
        "action": "store_true",
        "help": "stop once all arrived input is processed",
    },
    "--max-bytes": {"type": int, "help": "the most input to take per batch"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet instead of showing it",
    },
}
STREAM_OPTIONS = ("--interval", "--catch-up", "--max-bytes")
COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listenlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listenlake").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except ChecksFailedError as failure:
        print(failure, file=sys.stderr)
        return 1
    except INPUT_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 2
    return 0


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the given `OPTIONS`."""

    def register(job: Command) -> Command:
        COMMANDS[job] = options
        return job

    return register


@command("warehouse", "--events", "--strict")
def load_events(spark: SparkSession, args: Namespace) -> None:
    """Append JSON Lines files to the raw event table."""
    report = _get_warehouse(spark, args).raw_events.load(
        Location(spark, args.events), args.strict
    )
    print(
        f"{report.loaded} rows loaded, {report.blank} blank, {report.rejected} set aside"
    )


@command("warehouse", "--users", "--episodes")
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw user and episode tables from CSV."""
    sources = Location(spark, args.users), Location(spark, args.episodes)
    _get_warehouse(spark, args).load_reference_files(*sources)


@command("warehouse")
def truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate the three raw tables."""
    _get_warehouse(spark, args).truncate_raw()


@command("warehouse")
def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all models and run the data quality checks."""
    result = build_and_test(_get_warehouse(spark, args))
    _write_or_show(result.summary())
    result.checks.raise_if_failed()


@command("warehouse")
def check(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks without rebuilding the models."""
    result = run_checks(_get_warehouse(spark, args).models())
    _write_or_show(result.report)
    result.raise_if_failed()


@command("warehouse", "--max-share")
def gate(spark: SparkSession, args: Namespace) -> None:
    """Check the share of quarantined rows for each issue type against a threshold."""
    parsed_df = parse_events(_get_warehouse(spark, args).raw("raw_event_files"))
    result = check_invalid_row_share(parsed_df, args.max_share)
    _write_or_show(result.report)
    result.raise_if_failed()


@command("warehouse", "--exports")
def export(spark: SparkSession, args: Namespace) -> None:
    """Write both KPI marts as CSV."""
    _get_warehouse(spark, args).export(Location(spark, args.exports))


@command("warehouse", "mart", "--where", "--by", "--target")
def unload_slice(spark: SparkSession, args: Namespace) -> None:
    """Export a filtered mart to a folder, partitioned by a column."""
    mart_df = _get_warehouse(spark, args).mart(args.mart)
    unload(mart_df, args.where, Location(spark, args.target), args.by)


@command(
    "warehouse", "--events", "--users", "--episodes", "--exports", "--run-id", "--task"
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh: reload, build, check and export."""
    paths = args.events, args.users, args.episodes, args.exports
    locations = (Location(spark, path) for path in paths)
    job = Refresh(
        _get_warehouse(spark, args), *locations, run_id=args.run_id or uuid.uuid4().hex
    )
    if args.task:
        job.run_task(args.task)
    else:
        job.run()
        _write_or_show(job.summary())


@command("warehouse", "--landing", "--exports", "--cutoff")
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files and update the models. Failed checks are recorded but do not fail the run."""
    warehouse = _get_warehouse(spark, args)
    landing = Location(spark, args.landing)
    exports = Location(spark, args.exports)
    _write_or_show(
        nightly_run(
            warehouse, landing, args.cutoff or datetime.now(UTC), exports
        ).report
    )


@command("warehouse", "--first", "--last")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range of the fact table from the raw table."""
    warehouse = _get_warehouse(spark, args)
    warehouse.events.fact.backfill(warehouse.raw_events.read(), args.first, args.last)


@command("warehouse", "dimension", "--extract", "--date")
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Merge a nightly extract into a dimension's SCD Type 2 history."""
    history = _get_warehouse(spark, args).histories[args.dimension]
    extract_df = history.dimension.read_extract(
        Location(spark, args.extract), args.date
    )
    with materialized(extract_df) as materialized_df:
        history.apply(materialized_df)


@command("warehouse")
def history_mart(spark: SparkSession, args: Namespace) -> None:
    """Publish engagement per show and country using point-in-time dimension values."""
    warehouse = _get_warehouse(spark, args)
    _write_or_show(
        publish_history_mart(warehouse, warehouse.models()["stg_user_events"])
    )


@command("warehouse", "--into", "--exports")
def publish_passing(spark: SparkSession, args: Namespace) -> None:
    """Build and export a second warehouse from the rows that pass every check."""
    target = Warehouse(Location(spark, args.into))
    exports = Location(spark, args.exports)
    _write_or_show(publish_passing_rows(_get_warehouse(spark, args), target, exports))


@command("warehouse")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined events whose event type or timestamp can be repaired."""
    print(
        f"{maintenance.replay_quarantine(_get_warehouse(spark, args)).count()} rows recovered"
    )


@command("warehouse", "--ids")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given users from the raw tables, the models and the user history."""
    user_ids_df = read_text_csv(Location(spark, args.ids), "user_id string")
    maintenance.erase_listeners(_get_warehouse(spark, args), user_ids_df)


@command("warehouse", "--records", "--landing", *STREAM_OPTIONS)
def stream_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Stream producer records through the landing folder into the raw table and all models."""
    job = RecordsToWarehouse(_get_warehouse(spark, args), Location(spark, args.landing))
    _run_stream(job, _read_record_stream(spark, args), args)


@command("warehouse", "--records", "--landing", *STREAM_OPTIONS)
def stream_land(spark: SparkSession, args: Namespace) -> None:
    """Write producer records as JSON Lines files partitioned by day."""
    job = RecordLanding(
        _get_stream_location(spark, args, "land"), Location(spark, args.landing)
    )
    _run_stream(job, _read_record_stream(spark, args), args)


@command("warehouse", "--landing", "--interval", "--catch-up")
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load new landing files into the raw event table as they arrive, and update the models."""
    warehouse = _get_warehouse(spark, args)
    location = _get_stream_location(spark, args, "ingest")
    landing = Location(spark, args.landing)
    job = FileIngestion(
        location, landing, warehouse.raw_events, then=warehouse.catch_up
    )
    _run_stream(job, job.triggers(), args)


@command("warehouse", "feed", *STREAM_OPTIONS)
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a model or a live metric from the raw event table."""
    warehouse = _get_warehouse(spark, args)
    location = _get_stream_location(spark, args, args.feed)
    if args.feed == "hourly-activity":
        users_df = deduplicate_dimension(
            stg_users(warehouse.raw("raw_users")), "user_id"
        )
        job = figures.HourlyCountryActivity(location, users_df)
    else:
        job = FEEDS[args.feed](location)
    raw = warehouse.raw_events
    _run_stream(
        job, read_table_stream(raw.location, raw.schema, max_bytes=args.max_bytes), args
    )
    _write_or_show(job.read())


@command("warehouse", "--records", *STREAM_OPTIONS)
def stream_flow(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end streaming pipeline from producer records to the dashboard."""
    pipeline = RecordsToDashboard(Location(spark, args.warehouse))
    _run_stream(pipeline, _read_record_stream(spark, args), args)
    _write_or_show(pipeline.read())


@command("warehouse", "--file-bytes", "--feed")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table's daily partitions that have many small files."""
    if args.feed:
        fact = feeds.FactFeed(_get_stream_location(spark, args, args.feed)).fact
    else:
        fact = _get_warehouse(spark, args).events.fact
    print(f"{len(fact.compact(args.file_bytes))} days rewritten")


@command("warehouse", "statement", "--save")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a built warehouse."""
    _get_warehouse(spark, args).register_views(with_raw=True)
    _write_or_show(spark.sql(args.statement), args.save)


@command("query", "data", "--set", "--save")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a folder of raw tables."""
    query = QUERIES[args.query]
    declared = dict(list(inspect.signature(query).parameters.items())[2:])
    provided = dict(setting.partition("=")[::2] for setting in args.set)
    if unknown := provided.keys() - declared.keys():
        sys.exit(
            f"{args.query} has the parameters {list(declared)}, not {sorted(unknown)}"
        )
    parameters = {
        name: _parse_query_param(text, declared[name].annotation)
        for name, text in provided.items()
    }
    _write_or_show(query(spark, args.data, **parameters), args.save)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(Location(spark, args.warehouse))


def _get_stream_location(spark: SparkSession, args: Namespace, name: str) -> Location:
    return Location(spark, args.warehouse) / "streams" / name


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table_stream(
        Location(spark, args.records), PRODUCER_RECORDS_SCHEMA, max_bytes=args.max_bytes
    )


def _run_stream(
    job: StreamJob | RecordsToDashboard, stream_df: DataFrame, args: Namespace
) -> None:
    if args.catch_up:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, args.interval)
        stream_df.sparkSession.streams.awaitAnyTermination()


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(30, truncate=60)


def _parse_query_param(text: str, annotation: object) -> object:
    """Parse a query parameter as its annotated type. Lists are comma-separated."""
    if get_origin(annotation) is Sequence:
        return [
            _parse_query_param(part, *get_args(annotation)) for part in text.split(",")
        ]
    if annotation in (date, datetime):
        return annotation.fromisoformat(text)
    if annotation is bool:
        return text.lower() in ("true", "yes", "1")
    return annotation(text) if annotation in (int, float) else text

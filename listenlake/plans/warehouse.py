"""Manage the warehouse tables stored under a single root directory."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from listenlake.analytics import point_in_time
from listenlake.incremental.event_models import EventModels
from listenlake.incremental.history import DIMENSIONS, DimensionHistory
from listenlake.models import marts, staging
from listenlake.models.catalog import MART_NAMES
from listenlake.models.sessions import SESSION_COLUMNS
from listenlake.session import run_timed, run_concurrently
from listenlake.sources.csv_files import read_text_csv
from listenlake.sources.event_files import RawEventTable
from listenlake.sources.exports import EXPORT_SCHEMAS, export_marts
from listenlake.sources.inputs import SCHEMAS, read_input
from listenlake.sources.location import Location
from listenlake.sources.tables import Table, publish, published_location, truncate

CSV_TABLES = ("raw_users", "raw_episodes")
RAW_TABLES = (*CSV_TABLES, "raw_event_files")
_DIMENSION_SOURCES = {"dim_users": "raw_users", "dim_episodes": "raw_episodes"}


class Warehouse:
    """Raw tables under `raw/`, marts under `marts/`, and dimension histories under `history/`.

    There is one fact table and one set of marts: `rebuild` overwrites them and `catch_up` updates
    them incrementally. Tables are resolved by path, so independent jobs need only the root
    directory. If the raw tables are stored externally, `data_dir` is the directory to build from.
    """

    def __init__(self, root: Location, data_dir: str | None = None):
        self.spark = root.spark
        self.root = root
        self.data_dir = data_dir
        self.raw_events = RawEventTable(root / "raw" / "raw_event_files")
        self.events = EventModels(root)
        self.histories = {
            name: DimensionHistory(root / "history" / name, dimension)
            for name, dimension in DIMENSIONS.items()
        }
        self.marts = root / "marts"
        self.monitoring = root / "monitoring"
        self._has_views = False

    def raw(self, name: str) -> DataFrame:
        """Read one of the `RAW_TABLES`."""
        if self.data_dir is not None:
            return read_input(self.spark, self.data_dir, name)
        if name == "raw_event_files":
            return self.raw_events.read()
        return Table(published_location(self.root / "raw", name), SCHEMAS[name]).read()

    def mart(self, name: str) -> DataFrame:
        """Read a mart as of the latest build or incremental update."""
        match name:
            case "fact_user_events":
                return marts.with_display_names(
                    self.events.fact.read().select(*marts.FACT_COLUMNS)
                )
            case "mart_top_episodes":
                return self.events.episodes.read()
            case "mart_user_session_metrics":
                return self.events.listeners.read()
        return Table(
            published_location(self.marts, name), self._dimension(name).schema.toDDL()
        ).read()

    def models(self) -> dict[str, DataFrame]:
        """Return all ten published models: five views and the materialized marts."""
        parsed_df = self.events.parsed_events()
        return {
            "stg_user_events": staging.select_valid_events(parsed_df),
            "stg_user_events_invalid": staging.select_invalid_events(parsed_df),
            "stg_users": staging.stg_users(self.raw("raw_users")),
            "stg_episodes": staging.stg_episodes(self.raw("raw_episodes")),
            "int_user_sessions": self.events.sessions.read().select(*SESSION_COLUMNS),
            **{name: self.mart(name) for name in MART_NAMES},
        }

    def history_views(self) -> dict[str, DataFrame]:
        """Return the SCD Type 2 histories, their current rows, and the point-in-time reports."""
        users, episodes = (
            self.histories[name].read() for name in ("users", "episodes")
        )
        fact_df = self.events.fact.read()
        enriched_df = point_in_time.events_with_dimensions(fact_df, users, episodes)
        return {
            "users_history": users,
            "episodes_history": episodes,
            **{
                f"current_{name}": history.current()
                for name, history in self.histories.items()
            },
            "events_with_dimensions_as_of": enriched_df,
            "country_listening_as_of": point_in_time.country_listening(fact_df, users),
        }

    def register_views(self, with_raw: bool = False) -> dict[str, DataFrame]:
        """Register temp views for the models, any histories and, if `with_raw`, the raw tables."""
        views = {
            name: self.raw(name) for name in RAW_TABLES if with_raw
        } | self.models()
        if (self.root / "history").exists():
            views |= self.history_views()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        self._has_views = True
        return views

    def refresh_views(self) -> None:
        """Recreate any registered views, since a view's file listing is fixed at creation."""
        if self._has_views:
            self.register_views(with_raw=True)

    def rebuild(self) -> dict[str, float]:
        """Rebuild all marts from the raw tables and return each one's build time in seconds."""
        latest_token = next(self.raw_events.tokens(), None)
        dimension_jobs = {
            name: partial(self._publish_dimension, name) for name in _DIMENSION_SOURCES
        }
        jobs = [
            partial(run_timed, self.spark, dimension_jobs),
            partial(self.events.rebuild, self.raw("raw_event_files"), latest_token),
        ]
        dimension_timings, event_timings = run_concurrently(self.spark, jobs)
        return dimension_timings | event_timings

    def catch_up(self) -> None:
        """Incrementally update the marts with newly loaded data and refresh registered views.

        The first call builds the marts. An interrupted update is completed by the next call.
        """
        if self.data_dir is not None:
            raise ValueError(
                "Raw tables that are kept elsewhere have no loads to follow; rebuild"
            )
        stale_dimensions = [
            name for name in _DIMENSION_SOURCES if not self._source_mark(name).exists()
        ]
        dimension_jobs = [
            partial(self._publish_dimension, name) for name in stale_dimensions
        ]
        update_events = partial(self.events.catch_up, self.raw_events)
        events_changed, *_ = run_concurrently(
            self.spark, [update_events, *dimension_jobs]
        )
        if events_changed or stale_dimensions:
            self.refresh_views()

    def store_raw(self, name: str, df: DataFrame) -> None:
        """Create or replace one of the `RAW_TABLES`. A failed write leaves its rows intact."""
        if name == "raw_event_files":
            self.events.invalidate()
            self.raw_events.replace(df, f"copy-{uuid.uuid4().hex}")
        else:
            publish(df, self.root / "raw", name)

    def load_reference_files(self, users_csv: Location, episodes_csv: Location) -> None:
        """Overwrite the raw users and episodes. Neither changes if a CSV header lacks a column."""
        load_jobs = [
            partial(self.store_raw, name, read_text_csv(source, SCHEMAS[name]))
            for name, source in zip(CSV_TABLES, (users_csv, episodes_csv), strict=True)
        ]
        run_concurrently(self.spark, load_jobs)

    def export(self, output_dir: Location) -> None:
        """Write both KPI marts as CSV."""
        export_marts({name: self.mart(name) for name in EXPORT_SCHEMAS}, output_dir)

    def truncate_raw(self) -> None:
        """Truncate the three raw tables, skipping any that do not exist."""
        self.events.invalidate()
        self.raw_events.truncate()
        for name in CSV_TABLES:
            truncate(published_location(self.root / "raw", name))

    def _dimension(self, name: str) -> DataFrame:
        raw_df = self.raw(_DIMENSION_SOURCES[name])
        if name == "dim_users":
            return marts.dim_users(staging.stg_users(raw_df))
        return marts.dim_episodes(staging.stg_episodes(raw_df))

    def _publish_dimension(self, name: str) -> None:
        publish(self._dimension(name), self.marts, name)
        self._source_mark(name).touch()

    def _source_mark(self, name: str) -> Location:
        """Return the path of the marker showing that a dimension is up to date with its raw table.

        The marker is named after one of the raw table's part files, whose names change on each load.
        """
        part_file = next(
            published_location(self.root / "raw", _DIMENSION_SOURCES[name]).glob(
                "part-*"
            ),
            None,
        )
        return (
            published_location(self.marts, name)
            / f"_{part_file.name if part_file else 'nothing'}.source"
        )

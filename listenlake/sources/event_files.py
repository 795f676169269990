"""Ingest JSON Lines event files into the append-only raw table."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, substring_index, when

from listenlake.functions.json_text import is_blank, is_json
from listenlake.sources.inputs import RAW_EVENTS_SCHEMA, create_dataframe
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.landing import list_files, read_lines
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialized
from listenlake.sources.tables import COMPRESSION, LogTable, Table, truncate

logger = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that is not valid JSON."""


@dataclass(frozen=True)
class LoadReport:
    """Line counts by status for a single load."""

    loaded: int = 0
    blank: int = 0
    rejected: int = 0


class RawEventTable(LogTable):
    """Raw event table that stores each JSON line as received, with its file name and load time.

    Payloads are not validated here, so rules can change later without a reload. There are two
    companion tables: `rejected` stores lines that are not valid JSON, and `files` tracks each
    file's latest load.
    """

    def __init__(self, location: Location):
        super().__init__(location, RAW_EVENTS_SCHEMA)
        base_path = location.path.rstrip("/")
        self.rejected = LogTable(
            Location(self.spark, f"{base_path}_rejected"),
            f"{RAW_EVENTS_SCHEMA}, rejected_from string",
        )
        self.files = KeyedTable(
            Location(self.spark, f"{base_path}_loads"),
            "path string, load string",
            ["path"],
            buckets=4,
        )

    def load(self, source: Location, strict: bool = False) -> LoadReport:
        """Append a file, or all files in a directory, including previously loaded files.

        If `strict`, invalid JSON raises `MalformedLineError` before anything is written.
        """
        reports = []
        with materialized(list_files(source)) as files:
            for paths in _batch_paths(files, FILES_PER_LOAD) if strict else ():
                lines = read_lines(self.spark, paths)
                if malformed_row := lines.filter(_line_status() == "rejected").first():
                    raise MalformedLineError(
                        f"{malformed_row.path} has a line that is not JSON"
                    )
            self._finish_stopped_load()
            for paths in _batch_paths(files, FILES_PER_LOAD):
                reports.append(astuple(self._load_files(paths)))
        return LoadReport(*map(sum, zip(*reports, strict=True)))

    def load_once(
        self,
        files: DataFrame,
        files_per_load: int = FILES_PER_LOAD,
        on_load: Callable[[LoadReport], None] = lambda report: None,
    ) -> None:
        """Append the listed files in batches, skipping those already loaded.

        Each load records its file list first. If it is interrupted, the next call completes it
        with the same files before starting a new load.
        """
        if report := self._finish_stopped_load():
            on_load(report)
        with materialized(self.not_loaded(files)) as pending:
            for paths in _batch_paths(pending, files_per_load):
                on_load(self._load_files(paths))

    def not_loaded(self, files: DataFrame) -> DataFrame:
        """Return the listed files that are not part of a completed load."""
        is_completed = ~col("load").eqNullSafe(lit(self._stopped_load()))
        return files.join(self.files.read().filter(is_completed), "path", "left_anti")

    def truncate(self) -> None:
        """Truncate the raw table and its `files` and `rejected` tables."""
        for table in (self.files, self.rejected, self):
            truncate(table.location)

    def _load_files(self, paths: Sequence[str]) -> LoadReport:
        token = f"files-{uuid.uuid4().hex}"
        manifest = create_dataframe(
            self.spark, [(path,) for path in paths], "path string"
        )
        self.files.merge(manifest.withColumn("load", lit(token)), token)
        return self._store(paths, token)

    def _stopped_load(self) -> str | None:
        """Return the token of the interrupted load, if any.

        Loads run sequentially, so only the latest can be incomplete.
        """
        token = self.files.latest_token()
        return None if token is None or self.has(token) else token

    def _finish_stopped_load(self) -> LoadReport | None:
        self.files.recover()
        if token := self._stopped_load():
            return self._store(
                _collect_paths(self.files.read().filter(col("load") == token)), token
            )
        return None

    def _store(self, paths: Sequence[str], token: str) -> LoadReport:
        """Write all lines once, partitioned by status, and move the partitions to their tables."""
        classified_lines = read_lines(self.spark, paths).withColumn(
            "fate", _line_status()
        )
        with_metadata = classified_lines.select(
            col("line").alias("data"),
            current_timestamp().alias("source_file_loaded_at"),
            substring_index("path", "/", -1).alias("source_file_name"),
            when(col("fate") == "rejected", col("path")).alias("rejected_from"),
            "fate",
        )
        writer = with_metadata.write.partitionBy("fate").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._incoming.path, compression=COMPRESSION)
        status_counts = (
            Table(self._incoming, "data string, fate string")
            .read()
            .groupBy("fate")
            .count()
        )
        report = LoadReport(**dict(status_counts.collect()))
        if report.rejected:
            self.rejected.adopt(self._incoming / "fate=rejected", token)
        (self._incoming / "fate=loaded").make_folder()
        self.adopt(self._incoming / "fate=loaded", token)
        logger.info("%s into %s", report, self.location.path)
        return report


def load_event_files(
    spark: SparkSession, path: str, table: str, strict: bool = False
) -> LoadReport:
    """Append the file or directory at `path` to the raw table at `table`, creating it if needed."""
    return RawEventTable(Location(spark, table)).load(Location(spark, path), strict)


def _line_status() -> Column:
    line = col("line")
    return (
        when(is_json(line), "loaded")
        .when(is_blank(line), "blank")
        .otherwise("rejected")
    )


def _batch_paths(files: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield sorted paths from a materialized file listing in batches of up to `batch_size`.

    Paths are collected to the driver because Spark plans a scan from a list of paths.
    """
    last_path = ""
    while paths := _collect_paths(
        files.filter(col("path") > last_path).orderBy("path").limit(batch_size)
    ):
        yield paths
        if len(paths) < batch_size:
            return
        last_path = paths[-1]


def _collect_paths(files: DataFrame) -> list[str]:
    return [row.path for row in files.select("path").collect()]

"""Land app records as daily JSON Lines files and ingest those files into the raw table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, substring_index, when

from listenlake.functions.json_text import is_blank, is_json
from listenlake.functions.times import utc_date
from listenlake.operators.joins import not_stored_yet
from listenlake.session import run_concurrently
from listenlake.sources.event_files import FILES_PER_LOAD, RawEventTable
from listenlake.sources.landing import (
    EVENT_FILE_PATTERN,
    EVENT_FOLDER,
    list_files,
    with_path,
)
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialized
from listenlake.sources.tables import LogTable, PartitionedTable
from listenlake.streaming.job import StreamJob


class RecordLanding(StreamJob):
    """Writes each producer record once: valid JSON to daily folders, the rest to `dead_letters`.

    A redelivered record keeps its ID and receipt time, so it can be deduplicated against the IDs
    seen for that day, no matter how late it arrives.
    """

    def __init__(
        self, folder: Location, landing: Location, lines_per_file: int = 1_000_000
    ):
        super().__init__(folder)
        self.landing = landing
        self.lines_per_file = lines_per_file
        self.dead_letters = LogTable(
            folder / "dead_letters",
            "record_id bigint, received_at timestamp, payload string, reason string",
        )
        self._seen = PartitionedTable(
            folder / "seen",
            "record_id bigint, batch string, day date",
            "day",
            ["record_id"],
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        payload = col("payload")
        classified_df = batch_df.distinct().withColumns(
            {
                "day": utc_date(col("received_at")),
                "reason": when(is_blank(payload), "blank").when(
                    ~is_json(payload), "bad_json"
                ),
                "batch": lit(token),
            }
        )
        with materialized(classified_df) as records_df:
            days = self._seen.partitions_of(records_df)
            get_new_records = partial(not_stored_yet, records_df, keys=["record_id"])
            new_df = get_new_records(
                self._seen.read_partitions(days).filter(col("batch") != token)
            )
            invalid_df = new_df.filter("reason IS NOT NULL").hint("rebalance")
            writes = [
                partial(self._deliver, new_df.filter("reason IS NULL"), token),
                partial(self.dead_letters.append, invalid_df, token),
                partial(self._seen.insert, days, get_new_records),
            ]
            run_concurrently(self.spark, writes)

    def landed_lines(self) -> DataFrame:
        """Return every `line` in the daily folders, with its `folder` relative to the landing root."""
        events_dir = self.landing / EVENT_FOLDER
        events_dir.make_folder()
        text_df = self.spark.read.text(events_dir.literal, recursiveFileLookup=True)
        folder_col = substring_index(substring_index("path", "/", -3), "/", 2).alias(
            "folder"
        )
        return with_path(text_df).select(folder_col, "line")

    def _deliver(self, records_df: DataFrame, token: str) -> None:
        """Stage the batch's files, then move them into place so readers never see a partial file.

        If staging already finished, a retried batch skips the write and moves the remaining files.
        """
        staging_dir = self.landing / "outbox"
        success_marker = staging_dir / f"_{token}"
        if not success_marker.exists():
            lines_df = records_df.select(
                "day", regexp_replace("payload", "[\r\n]", " ")
            )
            writer = (
                lines_df.hint("rebalance", "day")
                .write.partitionBy("day")
                .mode("overwrite")
            )
            writer.options(
                maxRecordsPerFile=self.lines_per_file, partitionOverwriteMode="static"
            )
            writer.text(staging_dir.path)
            success_marker.touch()
        for partition_dir in staging_dir.glob("day=*"):
            target_dir = (
                self.landing
                / EVENT_FOLDER
                / partition_dir.name.removeprefix("day=").replace("-", "")
            )
            for part_file in partition_dir.glob("part-*"):
                part_file.move_to(
                    target_dir / f"{part_file.name.removesuffix('.txt')}.jsonl"
                )


class FileIngestion(StreamJob):
    """Loads each new event file from a landing folder into a raw table exactly once.

    Spark's built-in file source ignores names like `_late.jsonl` and tracks all other file names in
    memory. Instead, each trigger lists the folder on the executors and compares the result with the
    raw table's list of loaded files, which is shared with the nightly job. The `then` callback runs
    after each trigger's loads.
    """

    def __init__(
        self,
        folder: Location,
        landing: Location,
        raw: RawEventTable,
        files_per_load: int = FILES_PER_LOAD,
        then: Callable[[], object] = lambda: None,
    ):
        super().__init__(folder)
        self.raw = raw
        self.files_per_load = files_per_load
        self._events = landing / EVENT_FOLDER
        self._then = then

    def triggers(self) -> DataFrame:
        """Return the rate stream that drives this job's polling, with one row per trigger."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return rate_reader.load(rowsPerBatch=1, numPartitions=1)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        self.load_new_files()

    def load_new_files(self) -> None:
        if self._events.exists():
            self.raw.load_once(
                list_files(self._events, EVENT_FILE_PATTERN), self.files_per_load
            )
        self._then()

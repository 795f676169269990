"""Shared infrastructure for streaming jobs: sources, triggers and exactly-once micro-batches."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.sources.location import Location

DEFAULT_INTERVAL = "5 minutes"


def read_table_stream(
    folder: Location,
    schema: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read an append-only Parquet table as a stream, in the order its files were written.

    Set either `max_files` or `max_bytes` to limit the micro-batch size. Spark tracks file names for
    one week, so a new file's modification time must not be more than a week older than that of any
    file already read.
    """
    folder.make_folder()
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    limit_options = {name: limit for name, limit in limits.items() if limit is not None}
    reader = folder.spark.readStream.options(recursiveFileLookup=True, **limit_options)
    return reader.schema(schema).parquet(folder.literal)


class StreamJob(ABC):
    """Base class for a stream consumer that stores its checkpoint and tables in one folder.

    On restart, Spark replays the unfinished micro-batch. `apply` then receives the same rows with
    the same batch token, so it must be idempotent.
    """

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._checkpoint = folder / "checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Process one micro-batch and write its results."""

    def start(
        self, stream_df: DataFrame, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Resume from the checkpoint in the background, processing one micro-batch per interval."""
        return self._start(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, blocking until done."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def _start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(self._apply_batch).trigger(
            **trigger_options
        )
        return writer.option("checkpointLocation", self._checkpoint.path).start()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the token includes the checkpoint's query ID.
        query_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        self.apply(batch_df, f"stream-{query_id}-{batch_id}")

"""Load-time watermarks for updating a model with the raw rows loaded since its last run."""

from collections.abc import Callable
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from listenlake.functions.times import from_epoch_micros
from listenlake.incremental.fact import stored_events
from listenlake.models.staging import (
    parse_events,
    select_valid_events_with_raw_timestamp,
)
from listenlake.sources.inputs import filter_by_load_time
from listenlake.sources.location import Location

UpdateFn = Callable[[DataFrame, str], object]


class LoadWatermark:
    """Tracks the load time up to which a model has processed the raw rows.

    A run writes a marker for its cutoff before it starts and another when it finishes. An
    interrupted run is therefore retried with the same rows and token, even if the next run has a
    later cutoff.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def advance(
        self, raw: DataFrame, update: UpdateFn, before: date | datetime | None = None
    ) -> None:
        """Call `update(events, token)` for the rows loaded since the last run and before `before`.

        Without `before`, all new rows are processed. The events are staged, materialized and
        include `loaded_at`. The watermark only advances to the latest load time seen, so a cutoff
        in the future does not skip any rows.
        """
        cutoffs = self._noted("started")
        watermark = max(cutoffs, default=None)
        max_load_micros = unix_micros(F.max("source_file_loaded_at"))
        cutoff = (
            filter_by_load_time(raw, _cutoff_to_datetime(watermark), before)
            .agg(max_load_micros + 1)
            .first()[0]
        )
        if cutoff is not None:
            self._note("started", cutoff)
            cutoffs.append(cutoff)

        completed_cutoffs = self._noted("done")
        loaded_at = col("source_file_loaded_at").alias("loaded_at")
        for start, end in pairwise([None, *cutoffs]):
            if end not in completed_cutoffs:
                batch = filter_by_load_time(
                    raw, _cutoff_to_datetime(start), _cutoff_to_datetime(end)
                )
                with stored_events(
                    select_valid_events_with_raw_timestamp(
                        parse_events(batch), [loaded_at]
                    )
                ) as events:
                    update(events, f"before-{end}")
                self._note("done", end)

    def _note(self, state: str, cutoff: int) -> None:
        (self._folder / state / str(cutoff)).touch()

    def _noted(self, state: str) -> list[int]:
        return sorted(int(marker.name) for marker in (self._folder / state).glob("*"))


def _cutoff_to_datetime(cutoff: int | None) -> datetime | None:
    return None if cutoff is None else from_epoch_micros(cutoff)

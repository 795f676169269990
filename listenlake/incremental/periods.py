"""Time ranges covered by a batch of events, expressed as filters for Parquet data skipping."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from listenlake.functions.times import time_bucket

MINUTE = timedelta(minutes=1)
_MINUTES_PER_DAY = 24 * 60


def event_minute(timestamp_col: str = "event_ts") -> Column:
    """Return the whole minutes from 0001-01-01 to a wall-clock timestamp."""
    return time_bucket(col(timestamp_col), MINUTE)


class EventRange(NamedTuple):
    first: int
    last: int
    events: int


@dataclass(frozen=True)
class HourlyEventRanges:
    """The first minute, last minute and event count of each hour with events, in time order."""

    spans: tuple[EventRange, ...]

    @classmethod
    def of(cls, events: DataFrame) -> Self:
        minutes = events.select(event_minute().alias("minute"))
        by_hour = minutes.groupBy(expr("minute div 60"))
        hourly_stats = by_hour.agg(
            F.min("minute"), F.max("minute"), F.count("*")
        ).collect()
        return cls(tuple(sorted(EventRange(*span) for _, *span in hourly_stats)))

    def widened(self, margin: timedelta) -> Self:
        padding = -(-margin // MINUTE)
        padded = (
            EventRange(first - padding, last + padding, count)
            for first, last, count in self.spans
        )
        return type(self)(tuple(padded))

    def days(self) -> list[date]:
        ordinals = {
            day + 1
            for first, last, _ in self.spans
            for day in range(first // _MINUTES_PER_DAY, last // _MINUTES_PER_DAY + 1)
        }
        return [
            date.fromordinal(n)
            for n in sorted(ordinals)
            if 1 <= n <= date.max.toordinal()
        ]

    def touch(
        self, start_col: str, end_col: str | None = None, max_ranges: int = 32
    ) -> Column:
        """Build a predicate for rows whose minutes from `start_col` to `end_col` overlap a span.

        To keep the predicate short, the spans are merged into at most `max_ranges` ranges, split at
        the widest gaps. It may therefore match false positives.
        """
        if not self.spans:
            return lit(False)
        gaps = [(prev.last, curr.first) for prev, curr in pairwise(self.spans)]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
        breaks = sorted((end, start) for end, start in widest_gaps if start > end + 1)
        starts = [self.spans[0].first, *(start for _, start in breaks)]
        ends = [*(end for end, _ in breaks), self.spans[-1].last]
        ranges = zip(starts, ends, strict=True)
        return expr(
            " OR ".join(
                f"{end_col or start_col} >= {lo} AND {start_col} <= {hi}"
                for lo, hi in ranges
            )
        )

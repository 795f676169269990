"""Load monitoring: freshness, volume, late arrivals, payload schema drift and check history."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    floor,
    lag,
    lit,
    max_by,
    posexplode,
    sequence,
    stddev_samp,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from listenlake.functions.common import decimal_literal
from listenlake.functions.json_text import extract_field_types, shape
from listenlake.functions.times import (
    epoch_micros,
    seconds_between,
    utc_clock_time,
    utc_date,
)
from listenlake.operators.joins import union_by_name
from listenlake.operators.ranking import exact_percentiles
from listenlake.quality.checks import CHECK_KEY_COLUMNS, CHECK_REPORT_SCHEMA
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialize
from listenlake.sources.tables import Table, replace_folder

SECONDS_PER_DAY = 86_400


def extract_load_times(extracts: DataFrame) -> DataFrame:
    """Return load times for nightly extracts, defined as 00:00 UTC on the extract date."""
    epoch_seconds = unix_date("extract_date").cast("bigint") * SECONDS_PER_DAY
    return extracts.select(timestamp_seconds(epoch_seconds))


def source_freshness(
    load_times: Mapping[str, DataFrame], as_of: date | datetime
) -> DataFrame:
    """Return each source's latest load time and its age in seconds at `as_of`.

    Each source is a DataFrame with a single timestamp column.
    """
    latest_loads = union_by_name(
        df.toDF("loaded_at").select(
            lit(source).alias("source"), F.max("loaded_at").alias("last_loaded_at")
        )
        for source, df in load_times.items()
    )
    age_seconds = (epoch_micros(as_of) - unix_micros("last_loaded_at")) / 1e6
    return latest_loads.withColumn("age_seconds", age_seconds)


def extract_completeness(
    extract_ids: Mapping[str, DataFrame], max_loss: float = 0.1
) -> DataFrame:
    """Flag nightly extracts whose distinct id count dropped by more than the fraction `max_loss`.

    Each extract is compared with the previous one. A flagged extract was probably truncated, and
    a change feed would treat the missing ids as deletes. Each source is a DataFrame with two
    columns: the extract date and the id.
    """
    extract_counts = union_by_name(
        ids.toDF("extract_date", "id")
        .groupBy(lit(source).alias("source"), "extract_date")
        .agg(F.count("*").alias("raw_rows"), count_distinct("id").alias("ids"))
        for source, ids in extract_ids.items()
    )
    previous_count = lag("ids").over(
        Window.partitionBy("source").orderBy("extract_date")
    )
    is_truncated = previous_count - col("ids") > previous_count * decimal_literal(
        max_loss
    )
    return extract_counts.withColumns(
        {
            "previous_ids": previous_count,
            "cut_short": coalesce(is_truncated, lit(False)),
        }
    )


def daily_volume_anomalies(
    raw: DataFrame, baseline_days: int = 14, sigmas: float = 3
) -> DataFrame:
    """Compare each UTC day's row count with a trailing baseline. Days without loads count as 0.

    A day is an anomaly if it is more than `sigmas` standard deviations from the baseline mean.
    """
    load_counts = raw.groupBy("source_file_loaded_at").count()
    daily = load_counts.groupBy(
        utc_date(col("source_file_loaded_at")).alias("day")
    ).agg(F.sum("count").alias("rows"))
    date_range = daily.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = (
        date_range.select(explode("days").alias("day"))
        .join(daily, "day", "left")
        .fillna(0)
    )
    # Explode each day into a row for itself (age 0) and one per later day whose baseline includes it.
    exploded = calendar.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
    current, baseline = (
        when(cond, col("rows")) for cond in (col("age") == 0, col("age") > 0)
    )
    has_full_baseline = F.count(baseline) == baseline_days
    is_anomaly = F.abs(col("raw_rows") - col("baseline_mean")) > sigmas * col(
        "baseline_stddev"
    )
    return (
        exploded.groupBy(date_add("day", "age").alias("load_date"))
        .agg(
            F.max(current).alias("raw_rows"),
            when(has_full_baseline, avg(baseline)).alias("baseline_mean"),
            when(has_full_baseline, stddev_samp(baseline)).alias("baseline_stddev"),
        )
        .filter(col("raw_rows").isNotNull())
        .withColumn("is_anomaly", coalesce(is_anomaly, lit(False)))
    )


def late_arrival_profile(
    events: DataFrame, late_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Summarize arrival delays in seconds and count distinct event dates per UTC load date.

    This shows the lookback window an incremental run needs. `events` must include
    `source_file_loaded_at`. The percentiles are exact.
    """
    loaded_at = utc_clock_time(col("source_file_loaded_at"))
    delays = materialize(
        events.groupBy(
            loaded_at.cast("date").alias("load_date"),
            col("event_ts").cast("date").alias("event_date"),
            floor(seconds_between(col("event_ts"), loaded_at))
            .cast("bigint")
            .alias("delay"),
        ).count()
    )
    delay, count = col("delay"), col("count")
    daily_stats = delays.groupBy("load_date").agg(
        F.sum(count).alias("events"),
        F.sum(when(delay > late_after.total_seconds(), count).otherwise(0)).alias(
            "late_events"
        ),
        F.sum(when(delay < 0, count).otherwise(0)).alias("future_events"),
        count_distinct("event_date").alias("event_days"),
    )
    percentile_levels = {"p50_delay": 50, "p95_delay": 95, "max_delay": 100}
    percentiles = exact_percentiles(
        delays, ["load_date"], "delay", "count", percentile_levels
    )
    return daily_stats.join(percentiles, "load_date")


def payload_field_drift(raw: DataFrame, canonical: tuple[str, ...]) -> DataFrame:
    """Return each top-level payload field and JSON type with its first and last load dates.

    Payloads are grouped by shape first, so only the few distinct shapes need to be parsed.
    """
    shapes = raw.groupBy(shape(col("data")).alias("shape")).agg(
        F.count("*").alias("payloads"),
        utc_date(F.min("source_file_loaded_at")).alias("first_load_date"),
        utc_date(F.max("source_file_loaded_at")).alias("last_load_date"),
    )
    deduplicated_fields = (
        shapes.select(
            "*",
            posexplode(extract_field_types(col("shape"))).alias("position", "member"),
        )
        .groupBy(*shapes.columns, "member.field")
        .agg(max_by("member.json_type", "position").alias("json_type"))
    )
    return (
        deduplicated_fields.groupBy("field", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
        )
        .withColumn("canonical", col("field").isin(*canonical))
    )


class CheckHistory:
    """A table of check reports, partitioned by run date."""

    def __init__(self, location: Location):
        self._table = Table(location, f"run_date date, {CHECK_REPORT_SCHEMA}")

    def record(self, run_date: date, report: DataFrame) -> None:
        """Write a run's report, overwriting the partition for `run_date`."""
        replace_folder(
            report.coalesce(1), self._table.location / f"run_date={run_date:%Y-%m-%d}"
        )

    def read(self) -> DataFrame:
        """Return all runs, with each check's change in failure count since its previous run."""
        previous = lag("failures").over(
            Window.partitionBy(*CHECK_KEY_COLUMNS).orderBy("run_date")
        )
        return self._table.read().withColumn(
            "failures_change", col("failures") - previous
        )

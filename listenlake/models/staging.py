"""Staging layer: parse payloads into typed events and quarantine invalid rows with a reason."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    raise_error,
    replace,
    shiftright,
    when,
)

from listenlake.functions import parsing
from listenlake.functions.common import built_once, evaluate_once, surrogate_key
from listenlake.functions.json_text import (
    may_contain_string_prefix,
    extract_text_fields,
)
from listenlake.functions.times import timestamp_ntz_literal, interval, time_bucket

# Expected payload keys and accepted event types.
PAYLOAD_FIELDS = ("user_id", "episode_id", "timestamp", "event_type", "duration")
EVENT_TYPES = ("play", "pause", "seek", "complete")
# Quarantine reasons, in order of precedence.
ISSUE_TYPES = (
    "missing_event_type",
    "invalid_event_type",
    "missing_timestamp",
    "malformed_timestamp",
    "missing_user_id",
    "missing_episode_id",
    "other_issue",
)

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "episode_id",
    "event_ts",
    "event_type",
    "duration",
)
PARSED_EVENTS_SCHEMA = (
    "data string, user_id string, episode_id string, timestamp string, event_type string, "
    "event_ts timestamp_ntz, duration int, issue_type string"
)

_SECOND = timedelta(seconds=1)

# Per-field corrections applied to raw payload strings before validation.
Repairs = Mapping[str, Callable[[Column], Column]]

# Parsers for extra payload fields, keyed by target type.
FIELD_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "int": parsing.to_int,
    "date": parsing.to_date,
    "timestamp_ntz": parsing.to_clock_time,
}


def filter_by_value_prefix(raw: DataFrame, *prefixes: str) -> DataFrame:
    """Prefilter raw rows without parsing, keeping those where a value may start with a prefix."""
    return raw.filter(may_contain_string_prefix(col("data"), prefixes))


def parse_events(
    raw: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    extra_fields: Sequence[str] = (),
    repairs: Repairs | None = None,
) -> DataFrame:
    """Parse and validate the payload of every raw row.

    Adds the payload fields as strings (`duration` as an integer), the typed `event_ts`, and
    `issue_type`, which is null for valid rows. Split the result with `select_valid_events` and
    `select_invalid_events`.
    """
    verbatim = ("user_id", "episode_id", *extra_fields)
    return (
        raw.select(
            "*", _extract_payload_fields((*PAYLOAD_FIELDS, *extra_fields), verbatim)
        )
        .withColumns(
            {name: repair(col(name)) for name, repair in (repairs or {}).items()}
        )
        .select("*", _typed_fields())
        .withColumn("issue_type", _issue_type(tuple(event_types)))
        .drop("duration")
        .withColumnRenamed("typed_duration", "duration")
    )


def event_key() -> Column:
    """Return the surrogate key of a valid parsed row.

    The key hashes the raw timestamp string, so the same time in two formats yields two events. It
    excludes the duration, so an event resent with a different duration has the same key.
    """
    return surrogate_key("user_id", "episode_id", "timestamp", "event_type")


def select_valid_events(
    parsed: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select valid rows as events keyed by `event_id`, followed by `extra_cols`."""
    valid = parsed.filter(col("issue_type").isNull())
    return valid.withColumn("event_id", event_key()).select(*EVENT_COLUMNS, *extra_cols)


def select_valid_events_with_raw_timestamp(
    parsed: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select valid events with the raw `timestamp` string that `pack_events` needs."""
    return select_valid_events(parsed, ["timestamp", *extra_cols])


def pack_events(events: DataFrame) -> DataFrame:
    """Reduce shuffle size by dropping `event_id` and `event_ts` when they can be recomputed.

    The hashed id does not compress and is larger than all other columns combined.
    """
    return (
        events.drop("event_id", "event_ts") if "timestamp" in events.columns else events
    )


def unpack_events(df: DataFrame) -> DataFrame:
    """Recompute the columns dropped by `pack_events`."""
    if "event_id" in df.columns:
        return df
    event_ts = parsing.to_clock_time(col("timestamp"))
    return df.withColumns({"event_id": event_key(), "event_ts": event_ts})


def encode_events(events: DataFrame) -> DataFrame:
    """Encode events to about half their packed size, for shuffles that only repartition them.

    Expects the output of `select_valid_events_with_raw_timestamp`. The event's second and type are
    combined into one integer, `moment`, which sorts chronologically. The original strings are kept
    only when they cannot be recovered from it. Null durations are also encoded as integers, since
    shuffle compression works best on uniform rows.
    """
    event_type = col("event_type")
    known_types = lit(list(EVENT_TYPES))
    type_index = greatest(array_position(known_types, event_type) - 1, lit(0))
    moment = time_bucket(col("event_ts"), _SECOND) * len(EVENT_TYPES) + type_index
    encoded_cols = {
        "timestamp": _non_canonical_timestamp(_decode_event_second()),
        "event_type": when(~event_type.isin(*EVENT_TYPES), event_type),
        "duration": coalesce(col("duration").cast("bigint") * 2 + 1, lit(0)),
    }
    return pack_events(events.withColumn("moment", moment).withColumns(encoded_cols))


def decode_events(df: DataFrame) -> DataFrame:
    """Decode the output of `encode_events`, keeping the `moment` column."""
    raw_ts = col("timestamp")
    duration = col("duration")
    decoded_type = lit(list(EVENT_TYPES))[
        (col("moment") % len(EVENT_TYPES)).cast("int")
    ]
    decoded_cols = {
        "event_ts": when(raw_ts.isNull(), _decode_event_second()).otherwise(
            parsing.to_clock_time(raw_ts)
        ),
        "event_type": coalesce("event_type", decoded_type),
        "duration": when(duration != 0, shiftright(duration, 1).cast("int")),
    }
    return restore_raw_timestamp(df.withColumns(decoded_cols)).withColumn(
        "event_id", event_key()
    )


def select_invalid_events(
    parsed: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select invalid rows with their payload, raw field values and `issue_type`."""
    invalid = parsed.filter(col("issue_type").isNotNull())
    return invalid.select(
        "data",
        _extract_payload_fields(PAYLOAD_FIELDS, PAYLOAD_FIELDS),
        "issue_type",
        *extra_cols,
    )


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the payload of valid rows to save storage; only quarantined rows still need it."""
    return parsed.withColumn("data", when(col("issue_type").isNotNull(), col("data")))


def compact_parsed_rows(parsed: DataFrame) -> DataFrame:
    """Reduce the size of parsed rows on disk and in downstream shuffles.

    Each partition is sorted by listener and time, because arrival order compresses worse as the
    number of concurrent listeners grows. `timestamp` is set to null when it is just `event_ts` in
    canonical format.
    """
    raw_ts = _non_canonical_timestamp(col("event_ts"))
    return parsed.withColumn("timestamp", raw_ts).sortWithinPartitions(
        "user_id", "event_ts"
    )


def restore_raw_timestamp(df: DataFrame) -> DataFrame:
    """Restore `timestamp` values nulled by `compact_parsed_rows`. Other rows are unchanged."""
    canonical_ts = _format_canonical_timestamp(col("event_ts"))
    return df.withColumn("timestamp", coalesce("timestamp", canonical_ts))


def stg_user_events(
    raw: DataFrame, extra_cols: Sequence[str | Column] = (), strict: bool = False
) -> DataFrame:
    """Return one typed event per valid raw row, keeping duplicates and unknown or empty ids.

    If `strict`, a row whose only issue is an out-of-range timestamp or an unparseable duration
    fails the job instead of being quarantined.
    """
    parsed = parse_events(raw)
    if strict:
        issue = col("issue_type")
        error = raise_error(concat(lit("Unreadable time or duration in "), "data"))
        checked_issue = when(issue == "other_issue", error).otherwise(issue)
        parsed = parsed.withColumn("issue_type", checked_issue)
    return select_valid_events(parsed, extra_cols)


def stg_user_events_invalid(raw: DataFrame) -> DataFrame:
    """Build the quarantine table of raw rows rejected by `stg_user_events`."""
    return select_invalid_events(parse_events(raw))


def extend_events(
    raw: DataFrame, fields: Mapping[str, str], event_types: Sequence[str] = ()
) -> DataFrame:
    """Stage events with additional payload fields and event types, without reloading raw data.

    `fields` maps each top-level key to one of the types in `FIELD_PARSERS`. A value that cannot be
    parsed as its type becomes null and never invalidates the row.
    """
    if unknown := set(fields.values()) - set(FIELD_PARSERS):
        raise ValueError(
            f"Fields can be read as {sorted(FIELD_PARSERS)}, not {sorted(unknown)}"
        )
    extra_cols = [
        FIELD_PARSERS[dtype](col(f"`{name}`")).alias(name)
        for name, dtype in fields.items()
    ]
    return select_valid_events(
        parse_events(raw, (*EVENT_TYPES, *event_types), list(fields)), extra_cols
    )


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Parse each user's signup date. No rows are dropped and no strings are cleaned."""
    return raw_users.withColumn("signup_date", parsing.to_date(col("signup_date")))


def stg_episodes(raw_episodes: DataFrame) -> DataFrame:
    """Parse each episode's release date and duration. No rows are dropped."""
    return raw_episodes.withColumns(
        {
            "release_date": parsing.to_date(col("release_date")),
            "duration_seconds": parsing.to_int(col("duration_seconds")),
        }
    )


def _decode_event_second() -> Column:
    seconds = call_function("div", col("moment"), lit(len(EVENT_TYPES)))
    return timestamp_ntz_literal(date.min) + seconds * interval(_SECOND)


def _format_canonical_timestamp(ts: Column) -> Column:
    return concat(replace(ts.cast("string"), lit(" "), lit("T")), lit("Z"))


def _non_canonical_timestamp(ts: Column) -> Column:
    """Return the raw `timestamp`, or null if it equals `ts` in canonical format."""
    return when(
        ~col("timestamp").eqNullSafe(_format_canonical_timestamp(ts)), col("timestamp")
    )


@built_once
def _extract_payload_fields(
    names: tuple[str, ...], verbatim: tuple[str, ...]
) -> Column:
    return extract_text_fields(col("data"), names, verbatim)


@built_once
def _typed_fields() -> Column:
    return evaluate_once(
        parsing.to_clock_time(col("timestamp")).alias("event_ts"),
        parsing.to_int(col("duration")).alias("typed_duration"),
    )


@built_once
def _issue_type(event_types: tuple[str, ...]) -> Column:
    event_type = col("event_type")
    timestamp = col("timestamp")
    invalid_timestamp = col("event_ts").isNull()
    invalid_duration = col("duration").isNotNull() & col("typed_duration").isNull()
    return (
        when(event_type.isNull(), "missing_event_type")
        .when(~event_type.isin(*event_types), "invalid_event_type")
        .when(timestamp.isNull() | (timestamp == ""), "missing_timestamp")
        .when(
            invalid_timestamp & ~parsing.has_timestamp_prefix(timestamp),
            "malformed_timestamp",
        )
        .when(col("user_id").isNull(), "missing_user_id")
        .when(col("episode_id").isNull(), "missing_episode_id")
        .when(invalid_timestamp | invalid_duration, "other_issue")
    )

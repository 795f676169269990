"""Strict string parsers. Each returns null for malformed input, regardless of ANSI mode.

Spark's own casts are more lenient: they accept `2025` as a date and `12.5` as an integer.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lpad, regexp_extract, when

# ISO 8601 patterns for a date, an event timestamp prefix and a UTC offset.
_DATE = r"\d{4}-\d{2}-\d{2}"
_DATE_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
_OFFSET = r"([+-])(\d{2})(?::?(\d{2}))?"
_NOT_YEAR_ZERO = "(?!0000)"


def to_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, allowing leading and trailing spaces."""
    return when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast("int"))


def to_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, allowing leading and trailing spaces."""
    return when(text.rlike(rf"\A *{_NOT_YEAR_ZERO}{_DATE} *\z"), text.try_cast("date"))


def has_timestamp_prefix(text: Column) -> Column:
    """Check whether the text starts with the ISO 8601 date and time pattern."""
    return text.rlike(rf"\A{_DATE_TIME}")


def to_clock_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as `timestamp_ntz`. Any offset is dropped, not applied."""
    pattern = rf"\A{_NOT_YEAR_ZERO}{_DATE_TIME}(?:\.\d++)?+(?=Z?\z|{_OFFSET}\z)"
    return regexp_extract(text, pattern, 0).try_cast("timestamp_ntz")


def zone_offset_minutes(text: Column) -> Column:
    """Return the UTC offset of an ISO 8601 timestamp in minutes; 0 for Z or no offset."""
    sign, hours, minutes = (
        regexp_extract(text, rf"T[\d:.]++{_OFFSET}\z", group) for group in (1, 2, 3)
    )
    abs_offset = lpad(hours, 2, "0").cast("int") * 60 + lpad(minutes, 2, "0").cast(
        "int"
    )
    return when(sign == "", 0).when(sign == "-", -abs_offset).otherwise(abs_offset)

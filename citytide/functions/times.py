"""Parsing, formatting and arithmetic for wall-clock (``timestamp_ntz``) times.

``date_format``, ``date_trunc``, ``timestampdiff`` and ``to_timestamp`` convert through the session
time zone, which shifts values that fall in a daylight saving gap. These helpers avoid that conversion.
Parsers are strict: they return null unless the text is a valid time in exactly the stated format.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytide.functions.text import ColumnOrName, column, is_full_match

# Feed timestamps are in UTC+9.
FEED_TIMEZONE = "+09:00"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_COMPACT_TIME_PATTERN = r"(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)"
_MIN_TIMESTAMP = "0001-01-01 00:00:00"

TimestampLike = str | datetime


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. Raises ``ValueError`` for non-ISO text or a value with a time zone."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {timestamp}")
    return F.lit(parsed.isoformat(" ")).cast("timestamp_ntz")


def resolve_run_time(
    as_of: TimestampLike | None = None, timezone: str = FEED_TIMEZONE
) -> Column:
    """Return ``as_of`` if given, otherwise the current time in ``timezone``, evaluated once per query."""
    if as_of is not None:
        return timestamp_ntz_literal(as_of)
    since_epoch = F.current_timestamp().cast("decimal(18,6)").cast("interval second")
    return to_local_time(timestamp_ntz_literal("1970-01-01") + since_epoch, timezone)


def to_local_time(
    timestamp: ColumnOrName, timezone: str = FEED_TIMEZONE, source: str = "UTC"
) -> Column:
    """Convert a wall-clock timestamp from the ``source`` time zone to ``timezone``."""
    return F.convert_timezone(F.lit(source), F.lit(timezone), timestamp)


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return F.when(is_full_match(text, _DATE_PATTERN), column(text).try_cast("date"))


def parse_minute_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm``, the format of crowd readings and forecasts."""
    return F.when(
        is_full_match(text, _DATE_PATTERN + r" \d\d:\d\d"),
        column(text).try_cast("timestamp_ntz"),
    )


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with one to six fractional digits, the format of event start and end times."""
    pattern = _DATE_PATTERN + r" \d\d:\d\d:\d\d\.\d{1,6}"
    return F.when(is_full_match(text, pattern), column(text).try_cast("timestamp_ntz"))


def parse_compact_time(text: ColumnOrName) -> Column:
    """Parse ``yyyyMMddHHmm``, the format of air quality readings and weather bulletins."""
    iso_text = F.regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3 $4:$5")
    return F.when(
        is_full_match(text, _COMPACT_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def split_compact_time(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse ``yyyyMMddHHmm`` into a date and a time of day."""
    return split_date_and_time(parse_compact_time(text))


def parse_base_date(text: ColumnOrName) -> Column:
    """Parse a weather observation's ``yyyyMMdd`` base date as a date."""
    return extract_date(parse_compact_time(F.concat(text, F.lit("0000"))))


def parse_base_time(text: ColumnOrName) -> Column:
    """Parse a weather observation's ``HHmm`` base time into an ``HH:mm:ss`` string."""
    pattern = r"([01]\d|2[0-3])([0-5]\d)"
    return F.when(
        is_full_match(text, pattern), F.regexp_replace(text, pattern, "$1:$2:00")
    )


def format_base_time(timestamp: ColumnOrName) -> tuple[Column, Column]:
    """Format a timestamp as the weather feed's ``yyyyMMdd`` and ``HHmm`` strings, preserving minutes."""
    digits = F.translate(column(timestamp).cast("string"), "-: ", "")
    return F.substring(digits, 1, 8), F.substring(digits, 9, 4)


def extract_date(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time of day as ``HH:mm:ss``, dropping fractional seconds."""
    return F.substring(column(timestamp).cast("string"), 12, 8)


def split_date_and_time(timestamp: ColumnOrName) -> tuple[Column, Column]:
    return extract_date(timestamp), format_time_of_day(timestamp)


def combine_date_and_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm:ss`` time of day into a timestamp."""
    return F.concat(column(date).cast("string"), F.lit(" "), time).try_cast(
        "timestamp_ntz"
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), extract_date(timestamp).cast("timestamp_ntz")
    )


def hourly_sequence(start: Column, end: Column) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    offsets = F.when(
        start <= end,
        F.sequence(F.lit(0), floor_div_interval(end - start, HOUR).cast("int")),
    )
    return F.transform(offsets, lambda offset: F.timestamp_add("HOUR", offset, start))


def is_weekend(timestamp: ColumnOrName) -> Column:
    return F.weekday(extract_date(timestamp)) >= 5


def floor_div_interval(interval: Column, unit: timedelta) -> Column:
    """Return the floor of ``interval / unit``, including for negative intervals."""
    truncated_quotient = F.call_function("div", interval, F.lit(unit))
    return truncated_quotient - (F.lit(unit) * truncated_quotient > interval).cast(
        "long"
    )


def time_slot_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``, counting from 0001-01-01."""
    return F.call_function(
        "div", column(timestamp) - timestamp_ntz_literal(_MIN_TIMESTAMP), F.lit(width)
    )


def to_utc_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock time as UTC, because watermarks require a time-zone-aware timestamp."""
    since_epoch = column(timestamp) - timestamp_ntz_literal("1970-01-01")
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.lit(timedelta(microseconds=1)))
    )

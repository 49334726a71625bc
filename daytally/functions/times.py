"""UTC timestamp and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# UTC hour at which the daily run starts.
CLOSING_HOUR = 2

# The only format strict parsing accepts, e.g. 2025-01-09T14:03:27Z. Year 0000 is invalid.
_UTC_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Unambiguous formats for lenient parsing: general ISO 8601 and Unix epoch seconds.
_ISO_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
)
_EPOCH_PATTERN = r"\A\d{10}\z"


def parse_utc(text: Column) -> Column:
    """Parse a timestamp in the strict UTC format; return null for other formats or invalid dates.

    Spark's cast accepts many formats but rejects invalid dates, and is much faster than a
    pattern-based parser, so the format is validated with a regex before casting.
    """
    return F.when(text.rlike(_UTC_PATTERN), text.try_cast(TimestampType()))


def parse_leniently(text: Column) -> Column:
    """Parse an ISO 8601 or epoch timestamp to second precision; return null for anything else.

    The time zone defaults to UTC and date-only values default to midnight. Ambiguous formats such
    as 02/01/2025 are not parsed.
    """
    normalized = F.upper(F.trim(text))
    suffix = F.when(F.length(normalized) == 10, "T00:00:00Z").when(
        normalized.rlike(r":\d\d:[\d.]+$"), "Z"
    )
    iso_timestamp = F.concat_ws("", normalized, suffix).try_cast(TimestampType())
    return F.timestamp_seconds(
        F.when(normalized.rlike(_ISO_PATTERN), F.unix_seconds(iso_timestamp)).when(
            normalized.rlike(_EPOCH_PATTERN), normalized.try_cast("long")
        )
    )


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as the string that :func:`parse_utc` accepts."""
    second_of_hour = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_HOUR))
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        F.floor(second_of_hour / 60),
        second_of_hour % 60,
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return (second_of_day / SECONDS_PER_HOUR).cast("int")


def closing_time(date: Column) -> Column:
    """Return the daily run's cutoff for ``date``: ``CLOSING_HOUR`` UTC on the following day."""
    next_midnight = (F.unix_date(date).cast("long") + 1) * SECONDS_PER_DAY
    return F.timestamp_seconds(next_midnight + CLOSING_HOUR * SECONDS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down.

    Assumes ``start`` has no fractional seconds.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)

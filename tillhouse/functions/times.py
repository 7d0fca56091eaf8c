"""Time conversions. Days and hours are in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit microseconds. This is their range in milliseconds, minus a margin for day and window rounding.
TIMESTAMP_RANGE_MS = 2**63 // 1000 - 366 * DAY_MS

END_OF_9999_MS = 253_402_300_799_999

ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def duration_ms(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return duration_ms(timestamp - datetime(1970, 1, 1, tzinfo=UTC))


def from_millis_sql(column: str) -> str:
    """Return ``from_millis`` as a SQL expression for use in view definitions."""
    return f"IF({column} BETWEEN -{TIMESTAMP_RANGE_MS} AND {TIMESTAMP_RANGE_MS}, timestamp_millis({column}), NULL)"


def from_millis(column: str) -> Column:
    """Convert epoch milliseconds to a timestamp. Returns null beyond about 290,000 years, so compare times first."""
    return F.expr(from_millis_sql(column))


def partition_date_sql(millis: str) -> str:
    """Return SQL for the UTC partition date of epoch milliseconds. Years outside 1970-9999 use the null partition."""
    return f"IF({millis} BETWEEN 0 AND {END_OF_9999_MS}, date_from_unix_date(int({millis} div {DAY_MS})), NULL)"


def from_iso(column: Column | str) -> Column:
    """Parse an ISO-8601 timestamp ending in Z or a UTC offset. Any other string returns null."""
    with_seconds = F.regexp_replace(column, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    return F.when(
        F.rlike(column, F.lit(ISO_TIMESTAMP_PATTERN)),
        with_seconds.try_cast("timestamp_ltz"),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)

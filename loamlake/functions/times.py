"""Date and TIMESTAMP_NTZ expressions. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY = rf"[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})?"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_literal(day: date | None) -> Column:
    """Return a date literal. `lit` rejects years before 1000, which a sensor may report after a clock reset."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_days(date_col: Column, days: Iterable[date]) -> Column:
    """Return whether `date_col` is one of `days`."""
    return date_col.isin([day_literal(day) for day in sorted(days)])


def parse_sensor_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to second precision, returning null for invalid input.

    Fractional seconds and UTC offsets are ignored, because readings are stored in the sensor's local time.
    """
    truncated = F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.when(
        text.rlike(rf"\A{_DAY}(?:{_TIME_OF_DAY})?\z"),
        truncated.try_cast("timestamp_ntz"),
    )


def is_on_day(time: Column, day: date) -> Column:
    """Return whether `time` falls on `day`, expressed as a range to allow predicate pushdown."""
    return (time >= timestamp_literal(day)) & (
        time < timestamp_literal(day + timedelta(days=1))
    )


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(time)


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour for use as a grouping key. `date_trunc` would apply the session time zone."""
    return F.window(time, "1 hour")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def clock_seconds(time: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since the epoch, for arithmetic and window range frames."""
    return seconds_between(timestamp_literal(_EPOCH), time)

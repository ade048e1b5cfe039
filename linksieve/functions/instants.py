"""Timestamp expressions that do not depend on the current time or the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
_MICROS_PER_DAY = 24 * SECONDS_PER_HOUR * 1_000_000

_MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_CERTIFICATE_TIME_PATTERN = (
    r"\A[A-Z][a-z]{2} [ \d]?\d \d\d:\d\d:[0-5]\d (?!0000)\d{4} GMT\z"
)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored, so minus one hour gives -1."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    micros_per_day = F.lit(_MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    ).cast("int")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def parse_certificate_time(text: Column) -> Column:
    """Parse an expiry time such as 'Jun  5 12:00:00 2025 GMT'. Return null for other formats and invalid dates."""
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(_MONTH_NAMES))
    # Index from the end of the string: only the day varies in width, and the cast ignores its padding.
    day, hour, minute, second = (
        F.substring(text, start, 2).cast("int") for start in (-20, -17, -14, -11)
    )
    timestamp = F.try_make_timestamp(
        F.substring(text, -8, 4).cast("int"),
        month,
        day,
        hour,
        minute,
        second,
        F.lit("Z"),
    )
    return F.when(text.rlike(_CERTIFICATE_TIME_PATTERN), timestamp)

"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECOND = 1
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

# Spark's casts also accept looser formats, such as "2024-3" or a time zone suffix, so validate the format first.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d\z"


def floor_time(time: Column | str, interval_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_seconds``."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(interval_seconds)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")


def format_vote_time(time: Column | str) -> Column:
    """Format ``time`` for messages as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def parse_vote_time(text: Column) -> Column:
    """Parse ``format_vote_time`` output, returning null unless ``text`` is a valid timestamp in exactly that format."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of an ISO timestamp, returning null if it is not a valid date."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date: Column | str) -> Column:
        return month(date) * 100 + dayofmonth(date)

    return (
        year(as_of)
        - year(birth_date)
        - (to_month_day(as_of) < to_month_day(birth_date)).cast("int")
    )

"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Capture groups: date with hour and minute, optional seconds, offset. A trailing [Region] doesn't affect the timestamp.
_ZONED_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:\.\d{1,9})?)?(Z|[+-]\d\d(?::?\d\d)?)(?:\[[^\]]*\])?\z"


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of the given length."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the number of microseconds from ``start_ts`` to ``end_ts``."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return floor(pmod(unix_seconds(ts), lit(DAY)) / HOUR)


def arrival_day() -> Column:
    """Return the UTC date of ``arrival_ts``, aliased as ``arrival_day``."""
    return utc_day("arrival_ts").alias("arrival_day")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time(), UTC))


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset. Return null for any other input."""
    without_region = substring_index(text, "[", 1)
    has_seconds = substring(text, 17, 1) == ":"
    with_seconds = when(has_seconds, without_region).otherwise(
        regexp_replace(text, _ZONED_TIME_PATTERN, "$1:00$3")
    )
    return when(text.rlike(_ZONED_TIME_PATTERN), with_seconds.try_cast("timestamp"))

"""Epoch arithmetic. Buckets and dates are computed on integers, so they are always UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# The last millisecond of the year 9999.
LAST_EPOCH_MS = 253_402_300_799_999


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer down, towards negative infinity, to a multiple of ``step``."""
    return _to_column(value) - pmod(_to_column(value), lit(step))


def bucket_index(value: Column | str, step: Column | int) -> Column:
    """Return an integer's bucket index, using exact floor division by ``step``."""
    quotient = call_function("div", _to_column(value), lit(step))
    return quotient - (_to_column(value) % step < 0).cast("long")


def is_epoch_ms(value: Column | str) -> Column:
    """Check whether a number, read as epoch milliseconds, falls in the years 1970 to 9999."""
    return _to_column(value).between(0, LAST_EPOCH_MS)


def to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range (e.g. nanoseconds)."""
    return timestamp_millis(when(is_epoch_ms(epoch_ms), _to_column(epoch_ms)))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(bucket_index(epoch_ms, DAY_MS).cast("int"))


def floor_timestamp(timestamp: Column | str, step_us: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of ``step_us`` microseconds."""
    return timestamp_micros(floor_to(unix_micros(timestamp), step_us))

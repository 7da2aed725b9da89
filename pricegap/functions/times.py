"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, timestamp_micros

_EPOCH_MICROSECONDS = (datetime(1970, 1, 1) - datetime.min) // timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_day(time_col: str) -> Column:
    return col(time_col).cast("date")


def start_of_day(day: Column | date) -> Column:
    return lit(day).cast("timestamp_ntz")


def is_on_day(time_col: str, day: date | None) -> Column:
    """Check whether ``time_col`` falls on ``day``, using a range predicate so that scans can skip other days."""
    if day is None:
        return lit(False)
    return (col(time_col) >= start_of_day(day)) & (
        col(time_col) < start_of_day(day + timedelta(days=1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains ``timestamp``."""
    return call_function(
        "div", timestamp - timestamp_ntz_literal(datetime.min), lit(duration)
    )


def as_utc(time_col: str) -> Column:
    """Interpret a wall-clock timestamp as a UTC instant, avoiding daylight saving gaps and overlaps."""
    return timestamp_micros(
        time_slot(col(time_col), timedelta(microseconds=1)) - _EPOCH_MICROSECONDS
    )

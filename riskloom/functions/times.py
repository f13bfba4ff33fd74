"""Time buckets in UTC. They work on epoch microseconds, so the session's time zone has no effect."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(span: timedelta) -> int:
    """The length of a span in microseconds."""
    return span // timedelta(microseconds=1)


def format_interval(span: timedelta) -> str:
    """The span as text for watermarks, windows and triggers."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative if ``end`` comes first."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(instant: Column, span: timedelta) -> Column:
    """The start of the epoch-aligned bucket that holds the instant."""
    since_epoch = F.unix_micros(instant)
    return F.timestamp_micros(since_epoch - F.pmod(since_epoch, F.lit(to_micros(span))))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of the instant."""
    day = timedelta(days=1)
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(instant, day)) / day.total_seconds()).cast("int")
    )

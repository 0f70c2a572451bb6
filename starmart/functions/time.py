"""Calendar functions over epoch-millisecond timestamps, independent of the session time zone.

Every value is derived with integer arithmetic and ``DATE`` functions, which carry
no zone, so ``hour`` or ``day`` never move with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86_400
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(value: Column, divisor: int) -> Column:
    """Integral division truncating toward zero, like SQL ``div``."""
    return ((value - value % F.lit(divisor)) / F.lit(divisor)).cast("long")


def floor_div(value: Column, divisor: int) -> Column:
    """Integral division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value (``ts div 1000``)."""
    return trunc_div(_col(ts_ms), MS_PER_SECOND)


def date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(_col(ts_ms), MS_PER_DAY).cast("int"))


def utc_hour(ts_ms: Column | str) -> Column:
    """UTC hour of day, 0-23, of an epoch-millisecond value."""
    return floor_div(F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)), MS_PER_HOUR).cast("int")


def hour_start(ts_ms: Column | str) -> Column:
    """Start, in epoch ms, of the UTC hour holding an epoch-millisecond value."""
    c = _col(ts_ms)
    return c - F.pmod(c, F.lit(MS_PER_HOUR))


def weekday_sunday0(day: Column) -> Column:
    """Weekday of a date, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(day) - 1


def week_monday(day: Column) -> Column:
    """The Monday that starts the week holding a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def calendar_parts(ts_ms: Column | str) -> dict[str, Column]:
    """Hour, day, ISO week, month, calendar year and weekday of ``ts div 1000`` seconds.

    The week is the ISO-8601 week while the year is the calendar year, so
    2025-12-29 is week 1 of year 2025.  The weekday runs from Sunday 0 to
    Saturday 6.
    """
    seconds = epoch_seconds(ts_ms)
    day = date_of_seconds(seconds)
    return {
        "hour": floor_div(F.pmod(seconds, F.lit(SECONDS_PER_DAY)), 3600).cast("int"),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": weekday_sunday0(day),
    }

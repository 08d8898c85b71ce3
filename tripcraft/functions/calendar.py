"""Wall-clock time arithmetic on zone-less timestamps.

Trip times are ``timestamp_ntz``: the local clock reading with no zone.
Everything here stays zone-less, so results do not depend on the session
time zone, including trips that start inside a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A date-time written exactly as yyyy-MM-dd HH:mm:ss, nothing before or after.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_TO_1970 = 62_135_596_800


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, rounded down."""
    # Counted from year 1, so that cutting off the fraction rounds earlier times down too.
    return (ts - F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).cast("long") - SECONDS_TO_1970


def wallclock_as_instant(ts: Column) -> Column:
    """A zone-less time as the instant with the same reading in UTC (whole seconds).

    Event-time watermarks need instants; this mapping is the same under any
    session time zone.
    """
    return F.timestamp_seconds(epoch_seconds(ts))


def instant_as_wallclock(ts: Column) -> Column:
    """Inverse of :func:`wallclock_as_instant` for whole-second instants."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))


def trip_minutes(start: Column, end: Column) -> Column:
    """Trip length in minutes: both ends cut to whole seconds, difference floored.

    Thirty seconds backwards is -1 minute, not 0. Null when either end is null.
    """
    return F.floor((epoch_seconds(end) - epoch_seconds(start)) / 60)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (fractions cut off first)."""
    return epoch_seconds(end) - epoch_seconds(start)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar keys of a wall-clock time; weekday runs 1 (Sunday) to 7 (Saturday)."""
    day = ts.cast("date")
    return {
        "pickup_date": day,
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "weekday": F.dayofweek(day),
        "hour": F.hour(ts),
    }


def month_text(year: Column, month: Column) -> Column:
    """'yyyy-MM' from integer year and month; null when either is null."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))


def parse_wallclock(text: Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp.

    Anything else, including impossible dates such as 30 February or hour 24,
    gives null instead of failing the job.
    """
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))

"""The trip cube: one small summary from which every ride-hailing report rolls up.

Grouping by year, month, weekday, hour, company and shared flag leaves at
most a few tens of thousands of rows for the whole history, however many
trips there are. Spark aggregates partially on each map task, so the only
shuffle carries per-task partial sums, and a hot key (one company or one
month holding a third of all trips) never lands whole in one task. The
reports then aggregate the cube again, which is cheap.

Measures kept per group:

* ``rows`` -- every trip;
* ``hour_rows`` -- trips with a pickup time;
* ``minute_trips`` -- trips with a duration (both ends present);
* ``minutes_sum`` / ``minutes_min`` / ``minutes_max`` over those durations.

A mean duration is ``minutes_sum / minute_trips``. A single report can build
the cube over just the keys it reads, so the scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.operators.enrich import ENRICHED_TRIPS_SQL

CUBE_KEYS = ("year", "month", "weekday", "hour", "company", "shared_request_flag")
CUBE_COLUMNS = CUBE_KEYS + ("rows", "minute_trips", "minutes_sum", "minutes_min", "minutes_max")


def trip_cube(trips: DataFrame, keys=CUBE_KEYS) -> DataFrame:
    """Enriched trips -> one row per combination of ``keys`` (all six by default)."""
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("hour").alias("hour_rows"),
        F.count("trip_minutes").alias("minute_trips"),
        F.sum("trip_minutes").alias("minutes_sum"),
        F.min("trip_minutes").alias("minutes_min"),
        F.max("trip_minutes").alias("minutes_max"),
    )


def all_rows() -> Column:
    """Trips in a rolled-up group, every row counted."""
    return F.sum("rows")


def rows_with_hour() -> Column:
    """Trips in a rolled-up group that have a pickup time."""
    return F.sum("hour_rows")


def rows_with_minutes() -> Column:
    """Trips in a rolled-up group that have a duration."""
    return F.sum("minute_trips")


def mean_minutes() -> Column:
    """Mean duration of a rolled-up group; null when it has no duration."""
    return F.try_divide(F.sum("minutes_sum"), F.sum("minute_trips"))


def longest_hours() -> Column:
    """Longest duration in whole hours, halves rounded away from zero."""
    return F.round(F.max("minutes_max") / 60)


HAIL_TRIP_CUBE_SQL = f"""
WITH trips AS ({ENRICHED_TRIPS_SQL})
SELECT year, month, weekday, hour, company, shared_request_flag,
       count(*) AS rows, count(trip_minutes) AS minute_trips,
       CAST(sum(trip_minutes) AS BIGINT) AS minutes_sum,
       min(trip_minutes) AS minutes_min, max(trip_minutes) AS minutes_max
FROM trips
GROUP BY ALL
"""

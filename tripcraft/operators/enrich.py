"""Enrichment of raw ride-hailing trips.

One row out per row in. Adds the trip duration in minutes, the pickup's
calendar keys, a company label, the passenger's total fee and a three-hour
band, and drops the raw columns that were consumed or are not analysed.
Every step is a built-in expression, so the whole enrichment is one
code-generated projection fused with the Parquet scan, and Catalyst prunes
the columns a later report does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import calendar_columns, company_label, hour_band, total_fee, trip_minutes
from tripcraft.functions.labels import FEE_COLUMNS

# Raw columns never analysed: accessibility flags, base numbers, arrival time.
UNUSED_COLUMNS = ("access_a_ride_flag", "wav_request_flag", "wav_match_flag",
                  "dispatching_base_num", "originating_base_num", "on_scene_datetime")
# Raw columns consumed by the derived ones.
CONSUMED_COLUMNS = ("hvfhs_license_num", "request_datetime", "driver_pay", "PULocationID",
                    "DOLocationID", "dropoff_datetime") + FEE_COLUMNS

ENRICHED_COLUMNS = ("pickup_datetime", "trip_miles", "trip_time", "shared_request_flag",
                    "shared_match_flag", "landed_file", "trip_minutes", "pickup_date", "year",
                    "month", "day", "weekday", "hour", "company", "total_fee", "hour_band")


def drop_unused(df: DataFrame, names: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop columns that no report reads; names absent from ``df`` are ignored."""
    return df.drop(*names)


def drop_consumed(df: DataFrame, names: Sequence[str] = CONSUMED_COLUMNS) -> DataFrame:
    """Drop the raw columns that the derived columns replace."""
    return df.drop(*names)


def add_trip_columns(df: DataFrame) -> DataFrame:
    """Add the derived columns while keeping every raw column."""
    return df.withColumns(trip_columns())


def trip_columns() -> dict[str, F.Column]:
    """The derived columns of an enriched trip, by name, in output order."""
    pickup = F.col("pickup_datetime")
    derived = {"trip_minutes": trip_minutes(pickup, F.col("dropoff_datetime"))}
    derived.update(calendar_columns(pickup))
    derived["company"] = company_label(F.col("hvfhs_license_num"))
    derived["total_fee"] = total_fee()
    derived["hour_band"] = hour_band(F.hour(pickup))
    return derived


def enrich_trips(raw: DataFrame, unused: Sequence[str] = UNUSED_COLUMNS,
                 consumed: Sequence[str] = CONSUMED_COLUMNS) -> DataFrame:
    """Raw trips -> enriched trips (16 columns for the standard trip schema).

    The same result as dropping the unused columns, adding the derived ones and
    dropping the consumed ones, built as one projection.
    """
    dropped = set(unused) | set(consumed)
    kept = [c for c in raw.columns if c not in dropped]
    return raw.select(*kept, *[expr.alias(name) for name, expr in trip_columns().items()])


# Enriched trips in DuckDB over a view named hail_trips; the test oracle of the
# reports builds on it.
ENRICHED_TRIPS_SQL = """
SELECT pickup_datetime, trip_miles, trip_time, shared_request_flag, shared_match_flag, landed_file,
       CAST(floor((epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0)
            AS BIGINT) AS trip_minutes,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber'
            WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft' ELSE 'Others' END AS company,
       coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0)
         + coalesce(sales_tax, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
         + coalesce(tips, 0) AS total_fee,
       coalesce(CAST(hour(pickup_datetime) - hour(pickup_datetime) % 3 AS VARCHAR) || '-'
                || CAST(hour(pickup_datetime) - hour(pickup_datetime) % 3 + 3 AS VARCHAR), '21-24')
         AS hour_band
FROM hail_trips
"""

HAIL_TRIP_ENRICHMENT_SQL = ENRICHED_TRIPS_SQL

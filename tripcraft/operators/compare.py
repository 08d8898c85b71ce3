"""Ride-hailing against bike-share: trips by month, and how long like trips take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions import month_text
from tripcraft.functions.calendar import seconds_between
from tripcraft.operators.bike_clean import BIKE_CLASSIFIED_SQL
from tripcraft.operators.bike_counts import bike_monthly_trips
from tripcraft.operators.quality import month_range


def bike_hail_monthly_compare(spark: SparkSession, hail_raw: DataFrame, bike_trips: DataFrame,
                              first: str = "2019-02", last: str = "2022-06") -> DataFrame:
    """Per calendar month: hail trips by pickup, bike trips by start, and the bike share."""
    pickup = F.col("pickup_datetime")
    hail = (hail_raw.where(pickup.isNotNull())
            .groupBy(month_text(F.year(pickup), F.month(pickup)).alias("month"))
            .agg(F.count(F.lit(1)).alias("hail_trips")))
    both = (month_range(spark, first, last).join(hail, "month", "left")
            .join(bike_monthly_trips(bike_trips), "month", "left")
            .select("month", F.coalesce("hail_trips", F.lit(0)).alias("hail_trips"),
                    F.coalesce("bike_trips", F.lit(0)).alias("bike_trips")))
    return both.withColumn("bike_share", F.try_divide(
        F.col("bike_trips"), F.col("hail_trips") + F.col("bike_trips")))


BIKE_HAIL_MONTHLY_COMPARE_SQL = """
WITH c AS ({classified}),
b AS (SELECT substr(start_text, 1, 7) AS month, count(*) AS bike_trips FROM c WHERE reason IS NULL GROUP BY 1),
h AS (SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS hail_trips
      FROM hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1),
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM (SELECT unnest(generate_series(DATE '2019-02-01', DATE '2022-06-01', INTERVAL 1 MONTH)) AS d))
SELECT m.month, coalesce(h.hail_trips, 0) AS hail_trips, coalesce(b.bike_trips, 0) AS bike_trips,
       coalesce(b.bike_trips, 0) / nullif(coalesce(h.hail_trips, 0) + coalesce(b.bike_trips, 0), 0) AS bike_share
FROM m LEFT JOIN h USING (month) LEFT JOIN b USING (month)""".replace("{classified}", BIKE_CLASSIFIED_SQL)


EARTH_MILES = 3958.8


def _weekday_medians(trips: DataFrame, start: str, end: str, miles: F.Column, name: str) -> DataFrame:
    """Trips and median minutes by start hour and whole miles, Monday to Friday."""
    seconds = seconds_between(F.col(start), F.col(end))
    return (trips.where((seconds > 0) & F.dayofweek(start).between(2, 6) & miles.isNotNull())
            .groupBy(F.hour(start).alias("hour"), F.floor(miles).alias("miles"))
            .agg(F.count(F.lit(1)).alias(f"{name}_trips"), (F.median(seconds) / 60).alias(f"{name}_minutes")))


def commute_mode_compare(hail_raw: DataFrame, bike_trips: DataFrame) -> DataFrame:
    """How long weekday trips of like length take by each mode, per start hour and whole miles.

    Bike trips are as long as the great circle between their ends; those without
    coordinates on the globe are left out.
    """
    on_globe = (F.abs("start_lat") <= 90) & (F.abs("end_lat") <= 90) & \
        (F.abs("start_lng") <= 180) & (F.abs("end_lng") <= 180)
    lat, lng = ((F.radians(f"end_{x}") - F.radians(f"start_{x}")) / 2 for x in ("lat", "lng"))
    chord = F.pow(F.sin(lat), 2) + F.cos(F.radians("start_lat")) * F.cos(F.radians("end_lat")) * F.pow(F.sin(lng), 2)
    circle = 2 * EARTH_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))
    hail = _weekday_medians(hail_raw, "pickup_datetime", "dropoff_datetime", F.col("trip_miles"), "hail")
    bike = _weekday_medians(bike_trips.where(on_globe), "started_at", "ended_at", circle, "bike")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return hail.join(bike, ["hour", "miles"], "full").select(
        "hour", "miles", count("hail_trips"), "hail_minutes", count("bike_trips"), "bike_minutes")


COMMUTE_MODE_COMPARE_SQL = """
WITH c AS ({classified}),
k AS (SELECT started_at AS s, ended_at AS e, radians(try_cast(start_lat_text AS DOUBLE)) AS a,
             radians(try_cast(end_lat_text AS DOUBLE)) AS b, radians(try_cast(start_lng_text AS DOUBLE)) AS x,
             radians(try_cast(end_lng_text AS DOUBLE)) AS y FROM c WHERE reason IS NULL),
trips AS (
  SELECT 'bike' AS mode, s, e, 2 * 3958.8 * asin(least(1.0, sqrt(
           pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin((y - x) / 2), 2)))) AS miles
  FROM k WHERE greatest(abs(a), abs(b)) <= radians(90) AND greatest(abs(x), abs(y)) <= radians(180)
    AND a + b + x + y IS NOT NULL
  UNION ALL SELECT 'hail', pickup_datetime, dropoff_datetime, trip_miles FROM hail_trips),
t AS (
  SELECT mode, CAST(hour(s) AS INTEGER) AS hour, CAST(floor(miles) AS BIGINT) AS miles,
         epoch_us(e) // 1000000 - epoch_us(s) // 1000000 AS seconds
  FROM trips WHERE isodow(s) <= 5 AND miles IS NOT NULL)
SELECT hour, miles, count(*) FILTER (WHERE mode = 'hail') AS hail_trips,
       median(seconds) FILTER (WHERE mode = 'hail') / 60 AS hail_minutes,
       count(*) FILTER (WHERE mode = 'bike') AS bike_trips,
       median(seconds) FILTER (WHERE mode = 'bike') / 60 AS bike_minutes
FROM t WHERE seconds > 0 GROUP BY ALL""".replace("{classified}", BIKE_CLASSIFIED_SQL)

"""Reports that place trips in zones, boroughs and bases.

Trips are first aggregated by calendar period and zone or base, which
Spark does partially on every task; only then are the small lookups
joined. The join input is bounded by periods x keys, not by trips, and a
hot zone or base never concentrates raw trips in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import seconds_between
from tripcraft.operators.lookups import join_lookup

# service_zone values that mark an airport zone.
AIRPORT_SERVICE_ZONES = ("Airports", "EWR")


def _pickup_period(trips: DataFrame) -> dict[str, F.Column]:
    pickup = F.col("pickup_datetime")
    return {"year": F.year(pickup), "month": F.month(pickup)}


def borough_monthly_volume(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough and month; trips in unknown zones get a null borough."""
    per_zone = (trips.withColumns(_pickup_period(trips))
                .groupBy("year", "month", "PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    boroughs = zones.select(F.col("location_id").alias("PULocationID"), "borough")
    return (join_lookup(per_zone, boroughs, "PULocationID")
            .groupBy("year", "month", "borough").agg(F.sum("trips").alias("trips")))


def airport_trip_share(trips: DataFrame, zones: DataFrame,
                       airport_service_zones=AIRPORT_SERVICE_ZONES) -> DataFrame:
    """Per month, trips starting or ending at an airport zone and their share."""
    airports = (zones.where(F.col("service_zone").isin(*airport_service_zones))
                .select("location_id").distinct())
    pairs = (trips.withColumns(_pickup_period(trips))
             .groupBy("year", "month", "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips")))
    flagged = join_lookup(pairs, airports.select(F.col("location_id").alias("PULocationID"),
                                                 F.lit(True).alias("pu_airport")), "PULocationID")
    flagged = join_lookup(flagged, airports.select(F.col("location_id").alias("DOLocationID"),
                                                   F.lit(True).alias("do_airport")), "DOLocationID")
    airport = F.coalesce(F.col("pu_airport"), F.lit(False)) | F.coalesce(F.col("do_airport"), F.lit(False))
    return (flagged.groupBy("year", "month")
            .agg(F.sum("trips").alias("trips"),
                 F.sum(F.when(airport, F.col("trips")).otherwise(0)).alias("airport_trips"))
            .withColumn("airport_share", F.col("airport_trips") / F.col("trips")))


def top_od_pairs_monthly(trips: DataFrame, top: int = 10) -> DataFrame:
    """Each month's most travelled (pickup zone, dropoff zone) pairs, ranked."""
    pairs = (trips.where(F.col("pickup_datetime").isNotNull()).withColumns(_pickup_period(trips))
             .groupBy("year", "month", "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips")))
    window = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc_nulls_first(),
        F.col("DOLocationID").asc_nulls_first())
    return (pairs.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
            .select("year", "month", F.col("rank").cast("int"), "PULocationID", "DOLocationID", "trips"))


def base_monthly_volume(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per dispatching base and month with the base's name and licence."""
    per_base = (trips.withColumns(_pickup_period(trips))
                .groupBy("year", "month", "dispatching_base_num").agg(F.count(F.lit(1)).alias("trips")))
    names = bases.select(F.col("base_num").alias("dispatching_base_num"), "base_name", "hvfhs_license_num")
    return join_lookup(per_base, names, "dispatching_base_num").select(
        "year", "month", "dispatching_base_num", "base_name", "hvfhs_license_num", "trips")


# The same results as DuckDB SQL for the tests (over the raw views).
_P = "CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month"
BOROUGH_MONTHLY_VOLUME_SQL = f"""
SELECT {_P}, z.borough, count(*) AS trips
FROM hail_trips t LEFT JOIN taxi_zones z ON z.location_id = t.PULocationID GROUP BY ALL"""
AIRPORT_TRIP_SHARE_SQL = f"""
WITH a AS (SELECT location_id FROM taxi_zones WHERE service_zone IN ('Airports', 'EWR')),
t AS (SELECT {_P}, (PULocationID IN (SELECT location_id FROM a)
                    OR DOLocationID IN (SELECT location_id FROM a)) AS is_airport FROM hail_trips)
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE is_airport) AS airport_trips,
       count(*) FILTER (WHERE is_airport) / count(*) AS airport_share
FROM t GROUP BY ALL"""
TOP_OD_PAIRS_MONTHLY_SQL = f"""
WITH g AS (SELECT {_P}, PULocationID, DOLocationID, count(*) AS trips
           FROM hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
        ORDER BY trips DESC, PULocationID NULLS FIRST, DOLocationID NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT year, month, rank, PULocationID, DOLocationID, trips FROM r WHERE rank <= 10"""
BASE_MONTHLY_VOLUME_SQL = f"""
WITH g AS (SELECT {_P}, dispatching_base_num, count(*) AS trips FROM hail_trips GROUP BY ALL)
SELECT g.year, g.month, g.dispatching_base_num, b.base_name, b.hvfhs_license_num, g.trips
FROM g LEFT JOIN hail_bases b ON b.base_num = g.dispatching_base_num"""


def speed_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Speeds per pickup hour and pickup borough, a congestion profile.

    Over trips with a positive duration: ``avg_mph`` is the mean of each
    trip's miles per hour, ``flow_mph`` the total miles over the total hours.
    Trips are summed per (hour, zone) first; the borough lookup joins that.
    """
    seconds = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    timed = trips.select(F.hour("pickup_datetime").alias("hour"), "PULocationID", "trip_miles",
                         seconds.alias("seconds")).where(F.col("seconds") > 0)
    per_zone = timed.groupBy("hour", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("trip_miles") / (F.col("seconds") / 3600)).alias("mph_sum"),
        F.sum("trip_miles").alias("miles"), F.sum("seconds").alias("seconds"))
    boroughs = zones.select(F.col("location_id").alias("PULocationID"), "borough")
    return (join_lookup(per_zone, boroughs, "PULocationID")
            .groupBy("hour", "borough")
            .agg(F.sum("trips").alias("trips"), (F.sum("mph_sum") / F.sum("trips")).alias("avg_mph"),
                 (F.sum("miles") / F.sum("seconds") * 3600).alias("flow_mph")))


HAIL_SPEED_BY_HOUR_SQL = """
WITH t AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, PULocationID, trip_miles,
         epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000 AS seconds
  FROM hail_trips)
SELECT hour, z.borough, count(*) AS trips, avg(trip_miles / (seconds / 3600)) AS avg_mph,
       sum(trip_miles) / sum(seconds) * 3600 AS flow_mph
FROM t LEFT JOIN taxi_zones z ON z.location_id = t.PULocationID
WHERE seconds > 0 GROUP BY ALL"""

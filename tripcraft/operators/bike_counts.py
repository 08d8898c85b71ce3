"""Counts and reports over cleaned bike-share trips.

The five counts key trips by text cut from the start time written as
'yyyy-MM-dd HH:mm:ss' and are ordered by that key. Each is a partial
aggregation with a tiny sorted result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import month_text, seconds_between
from tripcraft.operators.bike_clean import BIKE_CLASSIFIED_SQL

# Key name -> (1-based start, length) of the key in 'yyyy-MM-dd HH:mm:ss'.
COUNT_KEYS = {"year": (1, 4), "month": (6, 2), "year_month": (1, 7), "hour": (12, 2)}


def start_text(trips: DataFrame) -> Column:
    """Start time as 'yyyy-MM-dd HH:mm:ss' (trip times carry no fraction)."""
    return F.col("started_at").cast("string")


def bike_total(trips: DataFrame) -> DataFrame:
    """Number of trips as one row, 0 when there are none."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def bike_count_by(trips: DataFrame, key: str, text: Column | None = None) -> DataFrame:
    """Trips per text key cut from the start time, ordered by the key."""
    start, length = COUNT_KEYS[key]
    text = start_text(trips) if text is None else text
    return (trips.groupBy(F.substring(text, start, length).alias(key))
            .agg(F.count(F.lit(1)).alias("trips")).orderBy(key))


def bike_by_year(trips: DataFrame) -> DataFrame:
    return bike_count_by(trips, "year")


def bike_by_month(trips: DataFrame) -> DataFrame:
    return bike_count_by(trips, "month")


def bike_by_year_month(trips: DataFrame) -> DataFrame:
    return bike_count_by(trips, "year_month")


def bike_by_hour(trips: DataFrame) -> DataFrame:
    return bike_count_by(trips, "hour")


def bike_duration_monthly(trips: DataFrame) -> DataFrame:
    """Trips, mean and longest duration in seconds per start month."""
    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    return (trips.select(F.substring(start_text(trips), 1, 7).alias("year_month"),
                         seconds.alias("seconds"))
            .groupBy("year_month").agg(F.count(F.lit(1)).alias("trips"),
                                       F.avg("seconds").alias("avg_seconds"),
                                       F.max("seconds").alias("max_seconds")))


def unquoted(field: Column) -> Column:
    """A text field without one pair of surrounding double quotes; empty gives null."""
    text = F.regexp_replace(field, r'^"(.*)"\z', "$1")
    return F.when(text != "", text)


def station_name(field: Column) -> Column:
    """A station name as compared by the station reports."""
    return unquoted(field)


def bike_top_start_stations(kept: DataFrame, top: int = 10) -> DataFrame:
    """Each start year's busiest start stations by trips, ties by name.

    ``kept`` is the classified lines that passed cleaning. Counting happens
    per (year, station) with partial aggregation first; the ranking window
    then runs over one small row per station and year.
    """
    counts = (kept.select(F.year("started_at").alias("year"),
                          station_name(F.get(F.col("fields"), 4)).alias("station_name"))
              .where(F.col("station_name").isNotNull())
              .groupBy("year", "station_name").agg(F.count(F.lit(1)).alias("trips")))
    window = Window.partitionBy("year").orderBy(F.col("trips").desc(), F.col("station_name"))
    return (counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int"), "station_name", "trips"))


def bike_monthly_trips(trips: DataFrame) -> DataFrame:
    """Trips per start month as 'yyyy-MM'."""
    return (trips.groupBy(month_text(F.year("started_at"), F.month("started_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("bike_trips")))


# The same results as DuckDB SQL for the tests (over the bike_lines view).
_K = f"WITH c AS ({BIKE_CLASSIFIED_SQL}), k AS (SELECT * FROM c WHERE reason IS NULL)"
BIKE_TOTAL_SQL = f"{_K} SELECT count(*) AS trips FROM k"
BIKE_BY_YEAR_SQL = f"{_K} SELECT substr(start_text, 1, 4) AS year, count(*) AS trips FROM k GROUP BY 1"
BIKE_BY_MONTH_SQL = f"{_K} SELECT substr(start_text, 6, 2) AS month, count(*) AS trips FROM k GROUP BY 1"
BIKE_BY_YEAR_MONTH_SQL = (f"{_K} SELECT substr(start_text, 1, 7) AS year_month, count(*) AS trips "
                          "FROM k GROUP BY 1")
BIKE_BY_HOUR_SQL = f"{_K} SELECT substr(start_text, 12, 2) AS hour, count(*) AS trips FROM k GROUP BY 1"
BIKE_DURATION_MONTHLY_SQL = f"""{_K}, d AS (
  SELECT substr(start_text, 1, 7) AS year_month,
         epoch_us(ended_at) // 1000000 - epoch_us(started_at) // 1000000 AS s FROM k)
SELECT year_month, count(*) AS trips, avg(s) AS avg_seconds, max(s) AS max_seconds FROM d GROUP BY 1"""
BIKE_TOP_START_STATIONS_SQL = rf"""{_K}, n AS (
  SELECT CAST(year(started_at) AS INTEGER) AS year,
         regexp_replace(f[5], '^"(.*)"$', '\1') AS station_name FROM k),
g AS (SELECT year, station_name, count(*) AS trips FROM n WHERE station_name <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY trips DESC, station_name) AS INTEGER)
               AS rank FROM g)
SELECT year, rank, station_name, trips FROM r WHERE rank <= 10"""


# Older files name rider types Subscriber and Customer; newer files use member and casual.
RIDER_TYPES = {"Subscriber": "member", "Customer": "casual"}


def rider_type(fields: Column) -> Column:
    """Rider type of a kept line on the newer scale: field 12 of either layout, unquoted."""
    raw = unquoted(F.get(fields, 12))
    mapped = None
    for old, new in RIDER_TYPES.items():
        mapped = F.when(raw == old, new) if mapped is None else mapped.when(raw == old, new)
    return mapped.otherwise(raw)


def bike_rider_type_monthly(kept: DataFrame) -> DataFrame:
    """Trips per start month ('yyyy-MM') and rider type; an empty type is null."""
    return (kept.groupBy(F.substring(F.col("start_text"), 1, 7).alias("year_month"),
                         rider_type(F.col("fields")).alias("rider_type"))
            .agg(F.count(F.lit(1)).alias("trips")))


BIKE_RIDER_TYPE_MONTHLY_SQL = rf"""{_K}, r AS (
  SELECT substr(start_text, 1, 7) AS year_month,
         nullif(regexp_replace(f[13], '^"(.*)"$', '\1'), '') AS raw FROM k)
SELECT year_month, CASE raw WHEN 'Subscriber' THEN 'member' WHEN 'Customer' THEN 'casual' ELSE raw END
         AS rider_type, count(*) AS trips
FROM r GROUP BY 1, 2"""


def bike_station_flows(kept: DataFrame, top: int = 10) -> DataFrame:
    """Each start month's busiest (start station, end station) pairs, ranked.

    Start station is field 4 in both layouts, end station field 6 (13 fields)
    or 8 (15 fields), each without surrounding quotes; pairs with an empty name
    are left out. Ties are broken by the names in code-point order.
    """
    fields = F.col("fields")
    end_field = F.when(F.size(fields) == 13, F.get(fields, 6)).otherwise(F.get(fields, 8))
    pairs = (kept.select(F.substring("start_text", 1, 7).alias("year_month"),
                         unquoted(F.get(fields, 4)).alias("start_station"),
                         unquoted(end_field).alias("end_station"))
             .where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
             .groupBy("year_month", "start_station", "end_station").agg(F.count(F.lit(1)).alias("trips")))
    window = Window.partitionBy("year_month").orderBy(F.col("trips").desc(), "start_station", "end_station")
    return (pairs.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
            .select("year_month", F.col("rank").cast("int"), "start_station", "end_station", "trips"))


BIKE_STATION_FLOWS_SQL = rf"""{_K}, p AS (
  SELECT substr(start_text, 1, 7) AS year_month,
         nullif(regexp_replace(f[5], '^"(.*)"$', '\1'), '') AS start_station,
         nullif(regexp_replace(CASE WHEN len(f) = 13 THEN f[7] ELSE f[9] END, '^"(.*)"$', '\1'), '') AS end_station
  FROM k),
g AS (SELECT year_month, start_station, end_station, count(*) AS trips FROM p
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY trips DESC, start_station, end_station)
               AS INTEGER) AS rank FROM g)
SELECT year_month, rank, start_station, end_station, trips FROM r WHERE rank <= 10"""

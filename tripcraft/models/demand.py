"""Where and when the next pickups will be: expected trips per zone and hour of the week.

The model is a small table that Spark sums up from the history in one pass. Recent
weeks count more, by half for every ``half_life`` weeks back, so the table follows a
change of level. Most zones have few trips in any single hour; their hours are drawn
towards the pattern of their borough, the more so the fewer trips they have.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 6.0
# A zone's own pattern counts as much as its borough's once it has so many (weighted) trips.
BOROUGH_TRIPS = 150.0
MODEL_SCHEMA = "location_id long, weekday int, hour int, pickups double"


def _hours(zones: DataFrame) -> DataFrame:
    """Every hour of the week for every zone."""
    return zones.select("location_id", "borough", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def train_demand(trips: DataFrame, zones: DataFrame, until: datetime.date,
                 half_life: float = HALF_LIFE_WEEKS, borough_trips: float = BOROUGH_TRIPS) -> DataFrame:
    """Expected pickups of each zone in each hour of the week, learned from the trips before ``until``."""
    pickup = F.col("pickup_datetime")
    weeks_back = F.floor((F.datediff(F.lit(until), F.to_date(pickup)) - 1) / 7)
    weight = F.pow(F.lit(0.5), weeks_back / half_life)
    seen = trips.where(pickup < F.lit(until).cast("timestamp_ntz")).groupBy(
        F.col("PULocationID").alias("location_id"), F.dayofweek(pickup).alias("weekday"), F.hour(pickup).alias("hour")) \
        .agg(F.sum(weight).alias("own"))
    cells = _hours(zones).join(seen, ["location_id", "weekday", "hour"], "left").fillna(0.0, ["own"])
    # From here on there are 168 rows per zone.
    zone = cells.groupBy("location_id").agg(F.sum("own").alias("zone"))
    pattern = cells.groupBy("borough", "weekday", "hour").agg(F.sum("own").alias("at_hour"))
    borough = cells.groupBy("borough").agg(F.sum("own").alias("borough_total"))
    share = F.coalesce(F.try_divide("at_hour", "borough_total"), F.lit(1 / 168))
    smoothed = F.coalesce(F.try_divide(F.col("zone") * (F.col("own") + borough_trips * share),
                                       F.col("zone") + borough_trips), F.lit(0.0))
    weeks = 1 / (1 - 0.5 ** (1 / half_life))  # the sum of all weights of one hour of the week
    return cells.join(zone, "location_id").join(pattern, ["borough", "weekday", "hour"]).join(borough, "borough") \
        .select("location_id", "weekday", "hour", (smoothed / weeks).alias("pickups"))


def forecast_demand(model: DataFrame, zones: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """``date``, ``hour``, ``location_id`` and ``forecast`` for every hour of every zone from ``first`` to ``last``.

    Zones that the model doesn't know have a forecast of 0.
    """
    cells = zones.select("location_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.dayofweek("date").alias("weekday"))
    return cells.join(model, ["location_id", "weekday", "hour"], "left").select(
        "date", "hour", "location_id", F.coalesce("pickups", F.lit(0.0)).alias("forecast"))


def busiest_cells(ranked: DataFrame, trips: DataFrame, share: float = 0.1) -> DataFrame:
    """How many of the actual pickups fall into the first ``share`` of the ranked cells.

    One row: ``test_cells``, ``test_trips`` and ``hit_share``, null without trips.
    """
    pickup = F.col("pickup_datetime")
    actual = trips.groupBy(F.to_date(pickup).alias("date"), F.hour(pickup).alias("hour"),
                           F.col("PULocationID").alias("location_id")).agg(F.count(F.lit(1)).alias("n"))
    cells = ranked.count()
    hit = F.coalesce(F.sum(F.when(F.col("rank") <= int(cells * share), F.col("n"))), F.lit(0))
    return ranked.join(actual, ["date", "hour", "location_id"]).agg(
        F.lit(cells).cast("long").alias("test_cells"), F.coalesce(F.sum("n"), F.lit(0)).alias("test_trips"),
        F.try_divide(hit, F.sum("n")).alias("hit_share"))

"""How many car trips passengers could have shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import company_label

#: Pickups this many minutes apart or less can share a car. It divides an hour.
WAIT_MINUTES = 10


def pooling_potential(trips: DataFrame) -> DataFrame:
    """The largest number of trip pairs that could have shared a car, per company and month.

    Two trips that weren't matched can share one if they run between the same zones and
    start at most ten minutes apart. Exact repeats of a row count once.

    Ordered by pickup, trips whose neighbours are near form a run, and a run of n trips gives
    n // 2 pairs. All trips within ten minutes of the clock belong to one run, so these are
    counted first; only their first and last pickups are ordered, at most 4,464 for two
    zones and a month, however many trips there are.
    """
    pickup = F.col("pickup_datetime")
    alone = trips.where(pickup.isNotNull() & ~F.col("shared_match_flag").eqNullSafe("Y")).distinct()
    zones = ["year", "month", "company", "PULocationID", "DOLocationID"]
    parts = alone.select(
        F.year(pickup).alias("year"), F.month(pickup).alias("month"),
        company_label(F.col("hvfhs_license_num")).alias("company"), "PULocationID", "DOLocationID",
        F.dayofmonth(pickup).alias("day"), F.hour(pickup).alias("hour"),
        F.floor(F.minute(pickup) / WAIT_MINUTES).alias("part"), pickup.alias("at")) \
        .groupBy(*zones, "day", "hour", "part") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy(*zones).orderBy("first")
    near = F.col("first") <= F.lag("last").over(order) + F.make_dt_interval(mins=F.lit(WAIT_MINUTES))
    runs = parts.withColumn("new", F.when(near, 0).otherwise(1)).withColumn("run", F.sum("new").over(order)) \
        .groupBy(*zones, "run").agg(F.sum("n").alias("n"))
    return runs.groupBy("year", "month", "company").agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("pairs")) \
        .withColumn("saved_share", F.col("pairs") / F.col("trips"))


# The same result as DuckDB SQL for the tests: every trip is compared with the one before it.
HAIL_POOLING_POTENTIAL_SQL = """
WITH t AS (
  SELECT year(pickup_datetime) AS y, month(pickup_datetime) AS m, PULocationID AS a, DOLocationID AS b,
         CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END AS company,
         pickup_datetime AS p
  FROM (SELECT DISTINCT * FROM hail_trips)
  WHERE pickup_datetime IS NOT NULL AND shared_match_flag IS DISTINCT FROM 'Y'),
g AS (SELECT *, row_number() OVER w AS place, coalesce(p - lag(p) OVER w > INTERVAL 10 MINUTES, true) AS new
      FROM t WINDOW w AS (PARTITION BY y, m, company, a, b ORDER BY p)),
r AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY y, m, company, a, b ORDER BY place) AS run FROM g),
n AS (SELECT y, m, company, count(*) AS n FROM r GROUP BY y, m, company, a, b, run)
SELECT y AS year, m AS month, company, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS pairs,
       sum(n // 2) / sum(n) AS saved_share
FROM n GROUP BY ALL"""

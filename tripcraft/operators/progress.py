"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import company_label


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Each date's largest number of trips under way at the same moment, per company.

    A trip counts from its pickup up to, but not including, its dropoff, on every date
    it touches. ``peak_at`` is the first moment with the largest number. Starts and ends
    are added up by moment before they are ordered, and each date is ordered by itself,
    so no task handles more than one company's day.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    last_moment = end - F.expr("INTERVAL '0.000001' SECOND")
    days = trips.where(end > start).select(
        company_label(F.col("hvfhs_license_num")).alias("company"), start.alias("start"), end.alias("end"),
        F.explode(F.sequence(start.cast("date"), last_moment.cast("date"))).alias("date"))
    began = F.struct(F.greatest("start", F.col("date").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = (days.select("date", "company", F.inline(F.array(began, ended)))
               .where(F.col("at").cast("date") == F.col("date"))
               .groupBy("date", "company", "at").agg(F.sum("change").alias("change")))
    under_way = F.sum("change").over(Window.partitionBy("date", "company").orderBy("at"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "at"))
    return (changes.withColumn("n", under_way).groupBy("date", "company").agg(best.alias("best"))
            .select("date", "company", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at")))


# The same result as DuckDB SQL for the tests: trips are counted anew at every moment at which one begins.
HAIL_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END AS company,
         pickup_datetime AS p, dropoff_datetime AS d
  FROM hail_trips WHERE dropoff_datetime > pickup_datetime),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t),
moments AS (SELECT DISTINCT company, day, greatest(p, day) AS moment FROM days),
counted AS (
  SELECT m.company, m.day, m.moment, count(*) AS n
  FROM moments m JOIN days x ON x.company = m.company AND x.day = m.day AND x.p <= m.moment AND x.d > m.moment
  GROUP BY ALL)
SELECT CAST(day AS DATE) AS date, company, n AS peak, moment AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY day, company ORDER BY n DESC, moment) = 1"""
